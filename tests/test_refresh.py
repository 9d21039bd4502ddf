"""Tests for the reporting refresh, from CSV files or archives to published tables and dashboard schemas."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from platterlake.errors import InputError, MissingInputError, SchemaError
from platterlake.operators import summaries
from platterlake.plans import refresh
from platterlake.sources import storage
from platterlake.sources.database import Database
from platterlake.sources.datasets import read_reports
from platterlake.sources.layouts import (
    DAILY_SUMMARY,
    SUMMARY_LAYOUTS,
    YEARLY_SUMMARY,
    conform_to_layout,
)
from platterlake.sources.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import PUBLISHED_DAILY, PUBLISHED_YEARLY, PUBLISHED_YEARLY_BRAND


@pytest.fixture
def source(tmp_path):
    return made_up.write_files(tmp_path / "merged", {"all.csv": made_up.SUMMARY_CSV})


def assert_all_published(warehouse):
    for layout, expected in zip(
        SUMMARY_LAYOUTS, (PUBLISHED_DAILY, PUBLISHED_YEARLY, PUBLISHED_YEARLY_BRAND)
    ):
        assert_rows_equal(warehouse.read(layout), expected)


def test_failed_step_is_retried_once_and_rerun_recovers(
    spark, tmp_path, source, warehouse, monkeypatch
):
    original_publish = Warehouse.publish_together
    attempt_results = iter([False, False, False, True])

    def flaky_publish(self, tables):
        if not next(attempt_results):
            raise OSError("storage is away")
        original_publish(self, tables)

    monkeypatch.setattr(Warehouse, "publish_together", flaky_publish)
    with pytest.raises(OSError):
        refresh.full_refresh(spark, source, str(tmp_path / "lake"), warehouse)
    assert [warehouse.version(layout).number for layout in SUMMARY_LAYOUTS] == [0, 0, 0]
    refresh.full_refresh(spark, source, str(tmp_path / "lake"), warehouse)
    assert_all_published(warehouse)


@pytest.mark.parametrize(
    ("files", "error"),
    [({}, MissingInputError), ({"a.csv": "date,model\n"}, SchemaError)],
)
def test_invalid_input_fails_refresh_before_writing_output(
    spark, tmp_path, warehouse, files, error
):
    with pytest.raises(error):
        refresh.full_refresh(
            spark,
            made_up.write_files(tmp_path / "in", files),
            str(tmp_path / "lake"),
            warehouse,
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["in"]


@pytest.mark.parametrize(
    ("source", "lake"), [("tables/daily_summary", "lake"), ("merged", "tables")]
)
def test_refresh_rejects_table_paths_overlapping_input_or_lake(
    spark, tmp_path, warehouse, source, lake
):
    source = made_up.write_files(tmp_path / source, {"all.csv": made_up.SUMMARY_CSV})
    with pytest.raises(InputError, match="overlaps"):
        refresh.full_refresh(spark, source, str(tmp_path / lake), warehouse)
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["all.csv"]


def test_archive_refresh_publishes_summaries_and_returns_unreadable_archives(
    spark, tmp_path, warehouse
):
    header, *lines = made_up.SUMMARY_CSV.splitlines(keepends=True)
    downloads = {
        "data_Q4_2018.zip": made_up.make_zip(
            {"a.csv": "".join([header, *lines[:5]]).encode()}
        ),
        "site/data_Q1_2019.zip": made_up.make_zip(
            {"a.csv": "".join([header, *lines[5:]]).encode()}
        ),
        "data_Q2_2019.zip": made_up.make_corrupted_zip(),
        "data_Q1_2021.zip": made_up.make_zip({"a.csv": made_up.MARCH_CSV}),
    }
    source = made_up.write_files(tmp_path / "in", downloads)
    unreadable_df = refresh.refresh_from_archives(
        spark, source, str(tmp_path / "lake"), warehouse, [2018, 2019]
    )
    assert [row.archive_path for row in unreadable_df.collect()] == ["data_Q2_2019.zip"]
    assert_all_published(warehouse)


def test_duplicating_input_doubles_drive_and_failure_counts(spark, odd_dir):
    raw_df = read_reports(spark, odd_dir)
    expected = [
        (day, 2 * drives, 2 * failures)
        for day, drives, failures in summaries.daily_summary(raw_df).collect()
    ]
    assert_rows_equal(
        summaries.daily_summary(raw_df.union(raw_df).repartition(5)), expected
    )


def test_conform_to_layout_rejects_fractional_counts(spark):
    fractional_df = spark.createDataFrame(
        [(2019, 1.5, 1.0)], "year long, drive_count double, drive_failures double"
    )
    with pytest.raises(SchemaError, match="1.5"):
        conform_to_layout(fractional_df, YEARLY_SUMMARY)


def test_readers_see_consistent_snapshot_during_table_replacement(spark, warehouse):
    def publish(*drive_counts):
        for count in drive_counts:
            warehouse.publish(
                YEARLY_SUMMARY,
                spark.range(3).selectExpr("int(id)", f"{count}L", "0L").toDF(*columns),
            )

    columns = YEARLY_SUMMARY.schema.names
    snapshots = set()
    publish(0)
    initial_df = spark.table(warehouse.table_name(YEARLY_SUMMARY))
    with ThreadPoolExecutor() as pool:
        writer = pool.submit(publish, 1, 2)
        while not writer.done():
            snapshots.add(
                tuple(
                    row.drive_count
                    for row in spark.table(
                        warehouse.table_name(YEARLY_SUMMARY)
                    ).collect()
                )
            )
    assert writer.result() is None and snapshots <= {(0, 0, 0), (1, 1, 1), (2, 2, 2)}
    assert {row.drive_count for row in initial_df.collect()} == {0}


def inject_duplicate_inserts(monkeypatch, times):
    """Duplicate the next `times` inserts, simulating a task that is lost after committing and then retried."""
    original_save = DataFrameWriter.save
    remaining = iter(range(times))

    def save_with_duplicate(writer):
        original_save(writer)
        if next(remaining, None) is not None:
            original_save(writer.mode("append"))

    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicate)


def test_refresh_publishes_to_database_with_credentials(spark, tmp_path, source):
    # These are dummy credentials.
    database = Database(spark, Database.from_session(spark).url, "dashboard", "made-up")
    database.publish(
        DAILY_SUMMARY,
        spark.createDataFrame([("1999-01-01", 1, 1)], DAILY_SUMMARY.columns),
    )
    for _ in range(2):
        refresh.full_refresh(spark, source, str(tmp_path / "lake"), database)
    assert_all_published(database)
    output_names = {entry.name for entry in (tmp_path / "lake").glob("[!.]*")}
    assert output_names == {
        "branded",
        "reconciliation.json",
        *(layout.name for layout in SUMMARY_LAYOUTS),
    }
