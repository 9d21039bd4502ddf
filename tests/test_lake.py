"""Tests for lake tables: in-place updates, interrupted writes and crash recovery."""

import shutil
from collections import defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from platterlake.errors import InputError, MissingInputError
from platterlake.plans import compaction, lake
from platterlake.plans.corrections import CorrectedDriveDays
from platterlake.plans.retention import RetainedLake, is_before
from platterlake.sources import storage
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.lakes import Lake
from platterlake.sources.tables import PartitionedTable, VersionedTable
from platterlake.statements import load_statement
from tests import brute_force, sessions
from tests.comparison import assert_matches_sql, assert_rows_equal

SCHEMA = "key string, value int, part string"


def list_data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, partition_by="part"
    )
    table.replace(
        spark.createDataFrame([("a", 1, "x"), (None, 2, "x"), ("c", 3, "y")], SCHEMA)
    )
    unaffected_files = list_data_files(tmp_path / "table" / "part=y")
    table.upsert(
        spark.createDataFrame([(None, 20, "x"), ("d", 4, "z")], SCHEMA), ["key"]
    )
    assert_rows_equal(
        table.read(), [("a", 1, "x"), (None, 20, "x"), ("c", 3, "y"), ("d", 4, "z")]
    )
    assert list_data_files(tmp_path / "table" / "part=y") == unaffected_files


def test_rewrite_recovers_from_crash_mid_copy_and_is_idempotent(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), SCHEMA, partition_by="part"
    )
    table.replace(spark.createDataFrame([("a", 1, "x"), ("c", 3, "y")], SCHEMA))

    def increment(df):
        return df.withColumn("value", F.col("value") + 1)

    table.stage(increment, "first")
    # Simulate the worst-case crash: an old partition is deleted but its replacement is not yet written.
    shutil.rmtree(tmp_path / "table" / "part=x")
    table.rewrite(increment, "first")
    table.rewrite(increment, "second")
    table.rewrite(increment, "first")
    assert_rows_equal(table.read(), [("a", 3, "x"), ("c", 5, "y")])


def test_failed_rewrite_leaves_table_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA)
    table.replace(spark.createDataFrame([("a", 1, "x")], SCHEMA))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.rewrite(lambda df: df.where(1 / (F.col("value") - 1) > 0))
    table.finish()
    assert_rows_equal(table.read(), [("a", 1, "x")])


def test_scratch_folder_is_created_under_shared_dir_and_cleaned_up(spark):
    shared_dir = spark.conf.get(storage.SCRATCH_DIR_CONFIG_KEY)
    with storage.scratch_folder(spark, "test") as folder:
        assert folder.startswith(storage.qualify_path(spark, shared_dir))
        assert storage.exists(spark, folder)
    assert not storage.exists(spark, folder)


@pytest.fixture
def fragmented(spark, tmp_path, odd_dir):
    """Write a lake of small files, some with an extra column, and return its path and expected rows."""
    path = str(tmp_path / "lake")
    raw_df = read_reports(spark, odd_dir)
    raw_df.repartition(6).write.partitionBy("source_archive").parquet(path)
    extra_df = raw_df.limit(3).withColumns(
        {"added": F.lit("later"), "source_archive": F.lit(None).cast("string")}
    )
    extra_df.repartition(2).write.mode("append").partitionBy("source_archive").parquet(
        path
    )
    return path, raw_df.unionByName(extra_df, allowMissingColumns=True)


def get_scanned_files(df):
    return {
        Path(unquote(urlparse(row[0]).path))
        for row in df.select("_metadata.file_path").distinct().collect()
    }


def get_total_size(files):
    return sum(file.stat().st_size for file in files)


def test_compaction_preserves_rows_and_merges_small_files_in_one_write(
    spark, fragmented
):
    (path, expected_df), table = fragmented, Lake(spark, fragmented[0])
    before = list_data_files(path)
    with sessions.bytes_moved(spark) as io_bytes:
        compaction.compact_lake(table)
    after = get_scanned_files(spark.table(table.table_name))
    assert not before & after and len(after) == len({file.parent for file in before})
    assert_rows_equal(
        spark.table(table.table_name).select(expected_df.columns), expected_df.collect()
    )
    assert list_data_files(path) == before | after and io_bytes[
        "written"
    ] < 1.1 * get_total_size(after)

    assert {Path(folder.removeprefix("file:")) for folder in table.superseded()} == {
        file.parent for file in before
    }
    for folder in {file.parent for file in before}:
        shutil.rmtree(folder)
    compaction.compact_lake(table)
    assert (
        list_data_files(path) == get_scanned_files(table.read()) == after
        and table.superseded() == []
    )


@pytest.mark.parametrize("stop_at", ["before taking effect", "between two partitions"])
def test_compaction_resumes_after_crash(spark, fragmented, monkeypatch, stop_at):
    (path, expected_df), original_sql = fragmented, spark.sql
    table = Lake(spark, path)
    num_partitions = len({file.parent for file in list_data_files(path)})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        if stop_at == "before taking effect":
            patch.setattr(storage, "commit_text", lambda *_: 1 / 0)
        patch.setattr(
            spark,
            "sql",
            lambda statement: (
                original_sql(statement),
                1 / ("SET LOCATION" not in statement),
            )[0],
        )
        compaction.compact_lake(table)
    assert_rows_equal(
        spark.table(table.table_name).select(expected_df.columns), expected_df.collect()
    )

    compaction.compact_lake(table)
    # A fresh catalog entry for the same lake resolves to the same files.
    for restarted in (table, Lake(spark, path, name=f"{table.table_name}_again")):
        assert_rows_equal(
            restarted.read().select(expected_df.columns), expected_df.collect()
        )
        assert len(get_scanned_files(restarted.read())) == num_partitions
    assert len(table.superseded()) == num_partitions + (
        stop_at == "before taking effect"
    )


def make_skewed_date_df(spark, num_rows, num_partitions):
    """Build rows spanning 400 days in random order, with a third on a single day and a few invalid or null dates."""
    day_expr = "date_add(DATE '2019-01-01', if(id % 3 = 0, 200, pmod(hash(id), 400)))"
    date_expr = f"if(id % 500 = 0, elt(int(id % 3) + 1, '2018-02-30', '1/7/19', null), string({day_expr})) AS date"
    other_exprs = [
        "string(id) AS serial_number",
        "'ST1' AS model",
        "'0' AS failure",
        "'007' AS source_archive",
    ]
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        date_expr, *other_exprs
    )


def test_compaction_splits_large_partition_into_balanced_date_ranges(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "lake"))
    make_skewed_date_df(spark, 40_000, 40).write.partitionBy("source_archive").parquet(
        table.path
    )
    compaction.compact_lake(
        table, file_bytes=get_total_size(list_data_files(table.path)) // 6 + 1
    )
    dates_per_file = [
        pq.ParquetFile(file).read()["date"].to_pylist()
        for file in sorted(get_scanned_files(table.read()))
    ]
    days = [
        brute_force.real_date(date_str) or date.max
        for file_dates in dates_per_file
        for date_str in file_dates
    ]
    assert (
        len(dates_per_file) == 6
        and days == sorted(days)
        and max(map(len, dates_per_file)) < 7000
    )
    assert (
        table.read().select("serial_number").distinct().count()
        == table.read().count()
        == 40_000
    )


def test_clustering_rewrites_only_partitions_not_clustered_by_date(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "lake"))
    df = make_skewed_date_df(spark, 9000, 1)
    df.write.partitionBy("source_archive").parquet(table.path)
    table.append(df.withColumn("source_archive", F.lit("sorted")))
    before = get_scanned_files(table.read())
    stats_df = compaction.get_date_layout_stats(table).select(
        "source_archive", "rows_spanned"
    )
    assert dict(stats_df.collect()) == {
        "sorted": 9000,
        "007": pytest.approx(350 * 9000, rel=0.1),
    }

    compaction.cluster_lake(table)
    expected_stats = (9000, date(2019, 1, 1), date(2020, 2, 4), 9000)
    assert_rows_equal(
        compaction.get_date_layout_stats(table),
        [("007", *expected_stats), ("sorted", *expected_stats)],
    )
    assert {file.parent.name for file in before & get_scanned_files(table.read())} == {
        "source_archive=sorted"
    }


def test_noop_expiry_scans_few_rows_and_leaves_files_unchanged(spark, tmp_path):
    retained = RetainedLake(spark, str(tmp_path / "lake"), str(tmp_path / "counts"))
    retained.lake.append(make_skewed_date_df(spark, 300_000, 4))
    for cutoff, max_scan_fraction in (
        (date(2019, 1, 1), 0.02),
        (date(2019, 2, 1), 0.1),
    ):
        expired_df = retained.lake.read().where(is_before(cutoff))
        expired_df.collect()
        scan = expired_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert (
            0
            < scan.metrics().apply("numOutputRows").value()
            < max_scan_fraction * 300_000
        )
    before = list_data_files(tmp_path)
    retained.expire(date(2019, 1, 1))
    assert list_data_files(tmp_path) == before


def test_appends_to_relocated_partition_and_detects_orphan_files(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "it's a lake"), "part")
    special_chars = "${x}'\\"
    table.append(
        spark.createDataFrame([("a", 1, special_chars), ("b", 2, None)], SCHEMA)
    )
    table.replace_partitions(
        table.read().where("key = 'a'").withColumn("value", F.lit(5)),
        [special_chars, None],
    )
    table.append(
        spark.createDataFrame(
            [("c", special_chars, "new"), ("d", None, "new")],
            "key string, part string, more string",
        )
    )
    expected = [
        ("a", 5, None, special_chars),
        ("c", None, "new", special_chars),
        ("d", None, "new", None),
    ]
    assert_rows_equal(table.read().select("key", "value", "more", "part"), expected)

    assert len(table.superseded()) == 2
    spark.createDataFrame([("e", 1, None)], SCHEMA).write.mode("append").partitionBy(
        "part"
    ).parquet(table.path)
    with pytest.raises(InputError, match="after its partition was moved"):
        table.superseded()


def test_replace_partitions_aborts_on_concurrent_append(spark, tmp_path, monkeypatch):
    table = Lake(spark, str(tmp_path / "lake"), "part")
    original_write = DataFrameWriter.parquet
    table.append(spark.createDataFrame([("a", 1, "x")], SCHEMA))

    def write_and_append(*args):
        original_write(*args)
        table.append(spark.createDataFrame([("b", 2, "x")], SCHEMA))

    with pytest.raises(ValueError, match="also replace"):
        table.replace_partitions(table.read(), ["y"])
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_append)
    with pytest.raises(RuntimeError, match="meanwhile"):
        table.replace_partitions(table.read(), ["x"])
    assert_rows_equal(table.read(), [("a", 1, "x"), ("b", 2, "x")])
    assert table.superseded() == []


def test_recognizes_partition_path_escaped_differently_by_another_writer(
    spark, tmp_path
):
    arrow_table = pa.table(
        {"date": ["2019-01-01", "2019-02-02"], "source_archive": ["site (1).zip"] * 2}
    )
    pq.write_to_dataset(arrow_table, tmp_path / "lake", ["source_archive"])
    table = Lake(spark, str(tmp_path / "lake"))
    table.replace_partitions(table.read().where("date > '2019-02'"), ["site (1).zip"])
    assert_rows_equal(table.read(), [("2019-02-02", "site (1).zip")])
    assert table.files().count() == len(table.superseded()) == 1


def test_compaction_raises_on_missing_lake(spark, tmp_path):
    with pytest.raises(MissingInputError):
        compaction.compact_lake(Lake(spark, str(tmp_path / "absent")))


def test_reads_and_replaces_single_quarter_of_typed_lake(spark, tmp_path, odd_dir):
    path = str(tmp_path / "typed")
    raw_df = read_reports(spark, odd_dir)
    typed_df = lake.load_typed_lake(raw_df, path)
    assert set(raw_df.columns) < set(typed_df.columns)
    unaffected_count = typed_df.where("NOT (year <=> 2019 AND quarter <=> 4)").count()

    replacement_df = raw_df.where("serial_number = 'flood'")
    lake.replace_quarter(replacement_df, path, 2019, 4)
    quarter_df = lake.read_quarter(spark, path, 2019, 4)
    assert (
        quarter_df.count()
        == lake.filter_by_periods(replacement_df, [2019], [4]).count()
        > 0
    )
    assert spark.read.parquet(path).count() == unaffected_count + quarter_df.count()


def test_validation_either_accepts_or_quarantines_each_row(spark, tmp_path, odd_dir):
    raw_df = read_reports(spark, odd_dir)
    result = lake.validate(raw_df, str(tmp_path / "validated"))
    assert result.accepted_count > 0 and result.quarantined_count > 0
    assert_rows_equal(
        result.accepted.union(result.quarantined.drop("reasons")), raw_df.collect()
    )


def test_corrections_merge_is_order_independent_and_idempotent(
    spark, tmp_path, odd_dir
):
    corrections_df = read_table(spark, odd_dir, "drive_corrections")
    rejects_path = str(tmp_path / "rejects")
    table = CorrectedDriveDays(spark, str(tmp_path / "table"))
    table.load(read_reports(spark, odd_dir))
    for predicate in (
        "day(issued_at) = 3",
        "day(issued_at) < 3",
        "correction_id % 2 = 0",
    ):
        table.merge(corrections_df.where(predicate), rejects_path)
    assert_matches_sql(
        table.read(), load_statement("platterlake.plans", "corrections_upsert"), odd_dir
    )
    assert {row.reasons for row in spark.read.parquet(rejects_path).collect()} >= {
        "bad_kind",
        "bad_key",
    }


def test_corrections_merge_writes_only_affected_month_once(spark, tmp_path, odd_dir):
    table = CorrectedDriveDays(spark, str(tmp_path / "table"))
    table.load(read_reports(spark, odd_dir))
    before = get_scanned_files(table.lake.read())
    table.merge(
        read_table(spark, odd_dir, "drive_corrections").where("date LIKE '2019-10-%'"),
        f"{tmp_path}/rejects",
    )
    after = get_scanned_files(table.lake.read())
    assert [file.parent.name for file in before ^ after] == ["month=2019-10-01"] * 2
    assert list_data_files(tmp_path / "table") == before | after


def test_versioned_table_returns_latest_row_per_key_across_snapshots_and_replays(
    spark, tmp_path
):
    schema, expected = "key string, value int", {}
    table = VersionedTable(
        spark, str(tmp_path / "table"), schema, ["key"], batches_per_base=2
    )
    for batch_id in range(7):
        updates = {f"new {batch_id}": batch_id, f"often {batch_id % 3}": batch_id}
        for rows in ({"lost": -1}, updates):
            assert_rows_equal(table.read(before=batch_id), expected.items())
            table.upsert(batch_id, spark.createDataFrame(list(rows.items()), schema))
        expected |= updates
    assert_rows_equal(table.read(), expected.items())
    assert len(list((tmp_path / "table").iterdir())) == 4


def expected_tiers(rows, cutoff):
    groups = defaultdict(list)
    for row in rows:
        groups[brute_force.real_date(row["date"]), row["model"]].append(row)
    for (day, model), group_rows in groups.items():
        yield day, model, (
            "expired" if day and day < cutoff else "live"
        ), *brute_force.counts(group_rows)


@pytest.mark.parametrize(
    "stop_at",
    [
        None,
        (Lake, "replace_partitions"),
        (storage, "commit_text"),
        (PartitionedTable, "stage"),
        (PartitionedTable, "_scan"),
    ],
)
def test_incremental_expiry_preserves_counts_with_late_data_and_crashes(
    spark, tmp_path, odd_dir, monkeypatch, stop_at
):
    raw_df, cutoff = read_reports(spark, odd_dir), date(2019, 12, 15)
    is_old = F.col("date").between("2019-10-01", "2019-10-20") & (
        F.length("date") == 10
    )
    archive_col = F.when(is_old, "old: 1/2").otherwise(
        F.nullif("source_archive", F.lit("007"))
    )
    raw_df = raw_df.withColumn("source_archive", archive_col)
    retained = RetainedLake(spark, str(tmp_path / "lake"), str(tmp_path / "counts"))
    retained.lake.append(raw_df)
    if stop_at:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(*stop_at, lambda *_: 1 / 0)
            retained.expire(date(2019, 10, 25))
    else:
        retained.expire(date(2019, 10, 25))
    late_df = raw_df.where("serial_number = 'D03'")
    retained.lake.append(late_df)
    for _ in range(2):
        retained.expire(cutoff)
    rows = [row.asDict() for row in raw_df.union(late_df).collect()]
    assert_rows_equal(retained.tiers(), expected_tiers(rows, cutoff))
    live_rows = [
        row for row in rows if (brute_force.real_date(row["date"]) or cutoff) >= cutoff
    ]
    assert_rows_equal(
        retained.lake.read().select(raw_df.columns),
        [tuple(row.values()) for row in live_rows],
    )
