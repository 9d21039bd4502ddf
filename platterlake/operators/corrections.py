"""Validate corrections, deduplicate them to the latest per drive-day, and compute their deltas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.functions.text import is_non_empty, parse_date
from platterlake.operators.reports import DRIVE_DAY_KEY, SERIAL, get_valid_reports

UPSERT, DELETE = "upsert", "delete"
# Corrections are compared by these columns in order, and the greatest takes precedence.
PRECEDENCE_COLUMNS = ("issued_at", "correction_id")


def get_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the upserts and deletes that have a serial number and a valid date, adding ``day`` and ``failed``."""
    return get_valid_reports(
        corrections.where(F.col("change_kind").isin(UPSERT, DELETE))
    )


def get_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that fail validation, with ``reasons``: ``bad_key``, ``bad_kind`` or both."""
    reasons = F.concat_ws(
        ",",
        F.when(~is_non_empty(SERIAL) | parse_date("date").isNull(), "bad_key"),
        F.when(
            ~F.coalesce(F.col("change_kind").isin(UPSERT, DELETE), F.lit(False)),
            "bad_kind",
        ),
    )
    return corrections.withColumn("reasons", reasons).where(F.col("reasons") != "")


def winner(*value_columns: str) -> Column:
    """Build an aggregate that returns the latest correction's precedence and value columns as the struct ``winner``."""
    return F.max(F.struct(*PRECEDENCE_COLUMNS, *value_columns)).alias("winner")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per drive-day, with its precedence columns, ``change_kind`` and ``failed``."""
    latest = (
        get_valid_corrections(corrections)
        .groupBy(*DRIVE_DAY_KEY)
        .agg(winner("change_kind", "failed"))
    )
    return latest.select(*DRIVE_DAY_KEY, "winner.*")


def compute_correction_deltas(
    latest_corrections: DataFrame, drive_days: DataFrame
) -> DataFrame:
    """Add each correction's delta to its day's ``drives`` and ``failures`` counts: 1, 0 or -1.

    ``drive_days`` has one row per drive and day, before corrections. The semi join comes first because, unlike
    the outer join, it lets Spark broadcast the corrections when they are small enough.
    """
    affected_drive_days = drive_days.join(
        latest_corrections, list(DRIVE_DAY_KEY), "left_semi"
    )
    previous_state = affected_drive_days.select(
        *DRIVE_DAY_KEY, F.col("failed").alias("had_failed")
    )
    is_upsert = F.col("change_kind") == UPSERT
    existed = F.col("had_failed").isNotNull()
    return previous_state.join(
        latest_corrections, list(DRIVE_DAY_KEY), "right"
    ).withColumns(
        {
            "drives": is_upsert.cast("int") - existed.cast("int"),
            "failures": (is_upsert & F.col("failed")).cast("int")
            - (existed & F.col("had_failed")).cast("int"),
        }
    )
