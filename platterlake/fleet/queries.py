"""Fleet report queries that read from a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from platterlake.fleet import growth, inventory, service, usage
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.storage import create_session_folder


def drive_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drive inventory, with each drive's time in service and status."""
    return inventory.write_drive_inventory(
        read_reports(spark, data_dir), create_session_folder(spark, "register")
    )


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active drives as of 2019-12-31, using reports received before noon on 2020-01-01."""
    return inventory.snapshot(
        read_reports(spark, data_dir),
        date(2019, 12, 31),
        known_at=datetime(2020, 1, 1, 12),
    )


def placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drive's pod and slot history, with validity intervals."""
    return inventory.placement_history(read_reports(spark, data_dir))


def yearly_distinct_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct drives and drive-days per year."""
    return growth.yearly_drive_counts(read_reports(spark, data_dir))


def fleet_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drives that joined, failed or were retired each month, with the resulting fleet size."""
    return growth.monthly_churn(read_reports(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reporting and failed drives in each monthly cohort over time."""
    return growth.cohort_retention(read_reports(spark, data_dir))


def fleet_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installed storage capacity per day and datacenter."""
    return usage.daily_capacity(read_reports(spark, data_dir))


def write_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume of data written per model and month."""
    return usage.write_workload(read_reports(spark, data_dir))


def warranty_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drives that failed under warranty, with the claimable price."""
    return service.warranty_claims(
        read_reports(spark, data_dir), read_table(spark, data_dir, "drive_models")
    )


def failure_swap_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed drive's swap delay and its replacement's first report date."""
    return service.swap_delays(
        read_reports(spark, data_dir), read_table(spark, data_dir, "drive_swaps")
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each drive to the root of its replacement chain."""
    return service.replacement_chains(read_table(spark, data_dir, "drive_swaps"))
