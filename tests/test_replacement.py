"""Tests that replacing an archive produces the same lake and tables as a full load and refresh."""

import pytest
from pyspark.sql import functions as F

from platterlake.errors import InputError, SchemaError
from platterlake.plans import refresh
from platterlake.plans.replacement import replace_archive
from platterlake.sources.datasets import SCHEMAS
from platterlake.sources.lakes import Lake
from platterlake.sources.layouts import DAILY_SUMMARY, SUMMARY_LAYOUTS
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import report

FAULTY_REPORTS = [
    report("w", day, "1", source_archive="q.zip")
    for day in ("2018-05-05", "2019-03-01", "2019-03-02")
]
OTHER_REPORTS = [report(None, "2019-03-01"), report("o", "2019-03-09")]
CORRECTED_REPORTS = [
    *[report("w", "2019-03-02")] * 2,
    report(None, "2019-03-03"),
    report("w", "unknown", "1"),
]


def make_reports_df(spark, reports):
    return spark.createDataFrame(
        made_up.make_arrow_table("drive_days", reports), SCHEMAS["drive_days"]
    )


def loaded(tmp_path, warehouse, df):
    lake = Lake(warehouse.spark, str(tmp_path / "lake"))
    lake.append(df)
    refresh.publish_summaries(df, warehouse)
    return lake


@pytest.fixture
def lake(spark, tmp_path, warehouse):
    return loaded(
        tmp_path, warehouse, make_reports_df(spark, FAULTY_REPORTS + OTHER_REPORTS)
    )


def test_replace_archive_inserts_updates_and_deletes_daily_summary_rows(
    spark, lake, warehouse
):
    corrected_df = (
        make_reports_df(spark, CORRECTED_REPORTS)
        .drop("smart_5_raw", "source_archive")
        .withColumn("note", F.lit("resent"))
    )
    changes_df = (
        replace_archive(lake, warehouse, "q.zip", corrected_df)
        .where("report = 'daily'")
        .drop("report", "brand")
    )
    assert_rows_equal(
        changes_df,
        [
            ("", None, None, 1, 1, "inserted"),
            ("2018-05-05", 1, 1, None, None, "deleted"),
            ("2019-03-01", 1, 1, 0, 0, "updated"),
            ("2019-03-02", 1, 1, 2, 0, "updated"),
            ("2019-03-03", None, None, 0, 0, "inserted"),
            ("2019-03-09", 1, 0, 1, 0, "unchanged"),
        ],
    )
    note_counts_df = (
        lake.read().groupBy(F.col("source_archive") == "q.zip", "note").count()
    )
    assert_rows_equal(note_counts_df, [(True, "resent", 4), (False, None, 2)])
    assert [warehouse.version(layout).number for layout in SUMMARY_LAYOUTS] == [2, 2, 2]


def test_schema_mismatch_and_stale_tables_are_rejected_before_writing(
    spark, lake, warehouse
):
    corrected_df = make_reports_df(spark, CORRECTED_REPORTS)
    with pytest.raises(SchemaError, match="model"):
        replace_archive(lake, warehouse, "q.zip", corrected_df.drop("model"))
    with pytest.raises(SchemaError, match="capacity_bytes"):
        replace_archive(
            lake,
            warehouse,
            "q.zip",
            corrected_df.withColumn("capacity_bytes", F.lit("4 TB")),
        )
    lake.append(make_reports_df(spark, FAULTY_REPORTS))
    with pytest.raises(InputError, match="do not hold all rows"):
        replace_archive(lake, warehouse, "q.zip", corrected_df)
    assert (
        lake.read().count() == len(FAULTY_REPORTS * 2 + OTHER_REPORTS)
        and warehouse.version(DAILY_SUMMARY).number == 1
    )
