"""Tests that jobs write every row exactly once when tasks fail midway and are retried."""

from pyspark import TaskContext

from platterlake.plans import curation, lake
from platterlake.plans.incremental_load import ArchiveLake
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.files import get_archive_file_set
from platterlake.sources.lakes import Lake
from platterlake.statements import load_statement
from tests.comparison import assert_matches_sql, assert_rows_equal


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all of its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_archive_load_tolerates_task_retries(spark, tmp_path, odd_dir):
    archives_df = read_table(spark, odd_dir, "quarter_archives")
    baseline_lake, retried_lake = (
        ArchiveLake(spark, str(tmp_path / name)) for name in ("steady", "shaken")
    )
    expected = baseline_lake.load(get_archive_file_set(archives_df)).collect()
    assert_rows_equal(
        retried_lake.load(get_archive_file_set(fail_first_task_attempt(archives_df))),
        expected,
    )
    assert_rows_equal(retried_lake.records(), baseline_lake.records().collect())


def test_validation_tolerates_task_retries(spark, tmp_path, odd_dir):
    raw_df = read_reports(spark, odd_dir)
    result = lake.validate(fail_first_task_attempt(raw_df), str(tmp_path / "validated"))
    assert_rows_equal(
        result.accepted.union(result.quarantined.drop("reasons")), raw_df.collect()
    )


def test_reconciliation_tolerates_task_retries(spark, tmp_path, warehouse, odd_dir):
    raw_df, corrections_df = (
        fail_first_task_attempt(read_table(spark, odd_dir, name))
        for name in ("drive_days", "drive_corrections")
    )
    reconciliation_df = curation.curated_refresh(
        raw_df, corrections_df, str(tmp_path / "curated"), warehouse
    )
    assert_matches_sql(
        reconciliation_df,
        load_statement("platterlake.plans", "curated_refresh"),
        odd_dir,
    )


def test_lake_append_and_replace_tolerate_task_retries(spark, tmp_path, odd_dir):
    raw_df = read_reports(spark, odd_dir)
    table = Lake(spark, str(tmp_path / "lake"))
    table.append(fail_first_task_attempt(raw_df))
    table.replace(fail_first_task_attempt(table.read()))
    assert_rows_equal(table.read().select(raw_df.columns), raw_df.collect())
