"""Tests that lake rewrites sort a bounded number of values per task, regardless of compression ratio."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from platterlake.plans import compaction
from platterlake.plans.retention import RetainedLake
from platterlake.sources.lakes import Lake
from tests import brute_force
from tests.test_lake import make_skewed_date_df, get_scanned_files


@pytest.fixture(autouse=True)
def sorts_of_4000_rows(monkeypatch):
    monkeypatch.setattr(compaction, "SORTED_VALUES", 5 * 4000, raising=False)
    monkeypatch.setattr(compaction, "SMALLEST_FILE_BYTES", 1)


def assert_sorted_in_small_runs(table, expected_count):
    dates_per_file = [
        pq.ParquetFile(file).read()["date"].to_pylist()
        for file in sorted(get_scanned_files(table.read()))
    ]
    days = [
        brute_force.real_date(date_str) or date.max
        for file_dates in dates_per_file
        for date_str in file_dates
    ]
    assert days == sorted(days) and max(map(len, dates_per_file)) < 4400
    assert (
        table.read().select("serial_number").distinct().count()
        == len(days)
        == expected_count
    )


@pytest.mark.parametrize("rewrite", [compaction.cluster_lake, compaction.compact_lake])
def test_rewrite_caps_file_size_at_sort_limit_and_is_idempotent(
    spark, tmp_path, rewrite
):
    table = Lake(spark, str(tmp_path / "lake"))
    make_skewed_date_df(spark, 40_000, 50).write.partitionBy("source_archive").parquet(
        table.path
    )
    rewrite(table)
    assert_sorted_in_small_runs(table, 40_000)
    before = get_scanned_files(table.read())
    rewrite(table)
    assert get_scanned_files(table.read()) == before


def test_expiry_sorts_retained_rows_in_bounded_tasks(spark, tmp_path):
    retained = RetainedLake(spark, str(tmp_path / "lake"), str(tmp_path / "counts"))
    df = make_skewed_date_df(spark, 40_000, 1)
    df.write.partitionBy("source_archive").parquet(retained.lake_path)
    retained.expire(date(2019, 2, 1))
    assert_sorted_in_small_runs(
        retained.lake, 40_000 - df.where("date LIKE '2019-01-%'").count()
    )
