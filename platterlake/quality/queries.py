"""Query entry points that run the data quality audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from platterlake.quality import (
    consistency,
    coverage,
    deliveries,
    naming,
    restatements,
    slots,
    tickets,
)
from platterlake.quality.stale_listings import find_stale_listings
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.files import get_archive_file_set, get_extracted_file_set
from platterlake.sources.storage import create_session_folder


def _read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_extracted_file_set(read_table(spark, data_dir, "extracted_files"))


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each archive and whether a load reads or skips them."""
    return deliveries.archive_manifest(
        get_archive_file_set(read_table(spark, data_dir, "quarter_archives"))
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that are added, removed or reordered between delivered files."""
    return deliveries.detect_header_drift(_read_delivered_files(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type across all delivered files and write the records with those types."""
    return deliveries.write_typed_records(
        _read_delivered_files(spark, data_dir), create_session_folder(spark, "typed")
    )


def duplicate_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were delivered more than once and would inflate the counts."""
    return deliveries.find_duplicate_files(_read_delivered_files(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late rows arrive and how many past days each archive changes."""
    return coverage.summarise_late_arrivals(read_reports(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days with no reports or an unusually low report count."""
    return coverage.compute_calendar_coverage(read_reports(spark, data_dir))


def drive_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each drive's reporting gaps and how much of each gap was a fleet-wide outage."""
    return coverage.find_reporting_gaps(read_reports(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and value range of each health attribute per model."""
    return coverage.compute_sensor_coverage(read_reports(spark, data_dir))


def brand_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify models with user-defined prefix rules and count their drive-days and failures."""
    return naming.classify_models(
        read_reports(spark, data_dir), read_table(spark, data_dir, "brand_rules")
    )


def unbranded_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find models without a brand, and the brand they would match after normalization."""
    return naming.find_unbranded_models(read_reports(spark, data_dir))


def serial_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial number variants whose case or padding makes one drive count as several."""
    return naming.find_serial_variants(read_reports(spark, data_dir))


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers reported with more than one model or capacity."""
    return consistency.find_identity_conflicts(read_reports(spark, data_dir))


def reports_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drives that keep reporting, or fail again, after their first failure."""
    return consistency.find_reports_after_failure(read_reports(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a drive's cumulative counters decreased."""
    return consistency.find_counter_regressions(read_reports(spark, data_dir))


def slot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a pod lists multiple drives in one slot."""
    return slots.find_slot_conflicts(read_table(spark, data_dir, "slot_reports"))


def stale_slot_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drives that a pod still lists after they have failed, retired or moved to another slot."""
    return find_stale_listings(
        read_table(spark, data_dir, "slot_reports"), read_reports(spark, data_dir)
    )


def swap_ticket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service tickets that are incomplete, duplicated or inconsistent with the drive reports."""
    return tickets.find_suspect_tickets(
        read_reports(spark, data_dir), read_table(spark, data_dir, "drive_swaps")
    )


def unticketed_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slots whose drive changed without a service ticket."""
    return tickets.find_unticketed_swaps(
        read_reports(spark, data_dir), read_table(spark, data_dir, "drive_swaps")
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drive-days and failures that late corrections add or remove in each month."""
    corrections = read_table(spark, data_dir, "drive_corrections")
    return restatements.compute_correction_impact(
        read_reports(spark, data_dir), corrections
    )
