"""Batch jobs exposed as queries over a data directory. Output is written to shared scratch storage and read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.operators.reports import SERIAL
from platterlake.plans import curation, lake, publications, refresh
from platterlake.plans.corrections import CorrectedDriveDays
from platterlake.plans.incremental_load import ArchiveLake
from platterlake.plans.summary_update import merge_delivery
from platterlake.sources.database import Database
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.files import get_archive_file_set
from platterlake.sources.layouts import (
    DAILY_SUMMARY,
    YEARLY_BRAND_SUMMARY,
    YEARLY_SUMMARY,
    TableLayout,
)
from platterlake.sources.storage import create_session_folder
from platterlake.sources.warehouse import Warehouse

_SUMMARY_FILES = 3


def _publish_to_warehouse(
    spark: SparkSession, data_dir: str, *tables: TableLayout
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    refresh.publish_summaries(read_reports(spark, data_dir), warehouse, tables)
    return warehouse


def _publish_via_folder(
    spark: SparkSession, data_dir: str, layout: TableLayout
) -> DataFrame:
    folder = create_session_folder(spark, layout.name)
    warehouse = Warehouse.temporary(spark)
    refresh.write_summary(
        read_reports(spark, data_dir), layout, folder, files=_SUMMARY_FILES
    )
    refresh.publish_folder(folder, layout, warehouse)
    return warehouse.read(layout)


def archive_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives not yet marked as loaded in the load log, and report what each one added."""
    available_archives = get_archive_file_set(
        read_table(spark, data_dir, "quarter_archives")
    )
    return ArchiveLake(spark, create_session_folder(spark, "lake")).load(
        available_archives, read_table(spark, data_dir, "load_log")
    )


def yearly_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drive-days and failures by year and brand, and write the result to a CSV folder."""
    folder = create_session_folder(spark, YEARLY_BRAND_SUMMARY.name)
    return refresh.write_summary(
        read_reports(spark, data_dir), YEARLY_BRAND_SUMMARY, folder
    )


def daily_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily summary folder as a typed table sorted by date."""
    return _publish_via_folder(spark, data_dir, DAILY_SUMMARY)


def yearly_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly summary folder as a typed table sorted by year."""
    return _publish_via_folder(spark, data_dir, YEARLY_SUMMARY)


def summary_incremental_update(
    spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01"
) -> DataFrame:
    """Publish the rows received before the cutoff, then merge the remaining rows as a single delivery."""
    raw_df = read_reports(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    refresh.publish_summaries(
        raw_df.where(is_before_cutoff), warehouse, [DAILY_SUMMARY]
    )
    changes_df = merge_delivery(
        warehouse, raw_df.where(~is_before_cutoff), delivery_id=cutoff
    )
    return warehouse.read(DAILY_SUMMARY).join(
        changes_df.drop("drive_count", "drive_failures"), "date"
    )


def publication_changes(
    spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01"
) -> DataFrame:
    """Publish the rows received before the cutoff, refresh from all rows, and return the published rows that changed."""
    raw_df = read_reports(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh.publish_summaries(
        raw_df.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")),
        warehouse,
    )
    refresh.publish_summaries(raw_df, warehouse)
    return publications.get_last_changes(warehouse)


def typed_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows to a typed table partitioned by year and quarter."""
    typed_df = lake.load_typed_lake(
        read_reports(spark, data_dir), create_session_folder(spark, "typed")
    )
    return typed_df.select(
        "day", "year", "quarter", SERIAL, "model", "failure_value", "failed"
    )


def period_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows dated in the first or third quarter of 2019 or 2020."""
    filtered_df = lake.filter_by_periods(
        read_reports(spark, data_dir), years=[2019, 2020], quarters=[1, 3]
    )
    return filtered_df.select("day", SERIAL, "model", "failure", "source_archive")


def drive_day_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports, keeping the latest for each drive and day."""
    latest_df = lake.write_latest_reports(
        read_reports(spark, data_dir), create_session_folder(spark, "latest")
    )
    return latest_df.select(
        SERIAL, "day", "model", "failed", "smart_194_raw", "received_at", "copies"
    )


def corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drive-day table and upsert the late-arriving corrections into it."""
    folder = create_session_folder(spark, "corrected")
    table = CorrectedDriveDays(spark, f"{folder}/drive_days")
    table.load(read_reports(spark, data_dir))
    table.merge(read_table(spark, data_dir, "drive_corrections"), f"{folder}/rejected")
    return table.read()


def row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw rows and return the quarantined rows with their rejection reasons."""
    quarantined_df = lake.validate(
        read_reports(spark, data_dir), create_session_folder(spark, "validated")
    ).quarantined
    return quarantined_df.select(
        "date",
        SERIAL,
        "model",
        "capacity_bytes",
        "failure",
        "source_archive",
        "reasons",
    )


def curated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and correct the reports, publish their summaries, and reconcile row counts by day and brand."""
    raw_df = read_reports(spark, data_dir)
    corrections_df = read_table(spark, data_dir, "drive_corrections")
    return curation.curated_refresh(
        raw_df,
        corrections_df,
        create_session_folder(spark, "curated"),
        Warehouse.temporary(spark),
    )
