"""Drive inventory, point-in-time snapshots and placement history."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.columns import latest_non_null, most_frequent
from platterlake.functions.periods import first_day_in_mask, last_day_in_mask
from platterlake.operators.drives import RETIRED_AFTER_DAYS
from platterlake.operators.reports import (
    DRIVE_DAY_KEY,
    SERIAL,
    drive_history_window,
    aggregate_by_drive_month,
    get_valid_reports,
)
from platterlake.sources import storage


def build_drive_inventory(raw_df: DataFrame) -> DataFrame:
    """Return one row per drive with its most frequent model, time in service and ``status``.

    The status is ``failed``, ``retired`` (no reports for over a week) or ``active``.
    """
    drive_months_df = aggregate_by_drive_month(
        get_valid_reports(raw_df),
        F.count("*").alias("row_count"),
        F.max("smart_9_raw").alias("hours"),
        by=("model",),
    )
    # Use grouping sets: the most frequent model needs totals by model, while the day columns need totals by month.
    totals_df = drive_months_df.groupingSets(
        [[SERIAL, "model"], [SERIAL, "month"]], SERIAL, "model", "month"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.bit_or("seen_days").alias("seen_days"),
        F.bit_or("failed_days").alias("failed_days"),
        F.max("hours").alias("hours"),
    )
    drives_df = totals_df.groupBy(SERIAL).agg(
        most_frequent("model", "row_count").alias("model"),
        F.min(first_day_in_mask("month", "seen_days")).alias("first_day"),
        F.max(last_day_in_mask("month", "seen_days")).alias("last_day"),
        F.sum(F.when(F.col("month").isNotNull(), F.bit_count("seen_days"))).alias(
            "days_seen"
        ),
        F.min(first_day_in_mask("month", "failed_days")).alias("failed_day"),
        F.max("hours").alias("power_on_hours"),
    )
    # Materializing one row per drive is far cheaper than rescanning the reports for the latest date.
    drives_df = storage.materialize(drives_df)
    latest_day = drives_df.agg(F.max("last_day")).scalar()
    status = (
        F.when(F.col("failed_day").isNotNull(), "failed")
        .when(F.datediff(latest_day, "last_day") > RETIRED_AFTER_DAYS, "retired")
        .otherwise("active")
    )
    return drives_df.withColumn("status", status)


def write_drive_inventory(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the output of ``build_drive_inventory`` and return the written table."""
    return storage.materialize(build_drive_inventory(raw_df), path)


def snapshot(
    raw_df: DataFrame, day: date, known_at: datetime, recent_days: int = 7
) -> DataFrame:
    """Return the active drives as of ``day``, using only rows up to that day received before ``known_at``.

    A drive is active if it reported in the last ``recent_days`` and has not failed. Each attribute takes its
    latest non-null value, so an incomplete report does not overwrite it with null.
    """
    received_before_cutoff = F.col("received_at") < F.lit(known_at.isoformat()).cast(
        "timestamp_ntz"
    )
    reports_df = get_valid_reports(
        raw_df.where(received_before_cutoff & (F.col("date") <= day.isoformat()))
    )
    attributes = {
        "model": "model",
        "datacenter": "datacenter",
        "pod_id": "pod_id",
        "power_on_hours": "smart_9_raw",
    }
    drives_df = reports_df.groupBy(SERIAL).agg(
        F.max("failed").alias("failed"),
        F.max("day").alias("last_day"),
        *(
            latest_non_null(source_col, "day").alias(name)
            for name, source_col in attributes.items()
        ),
    )
    return drives_df.where(
        ~F.col("failed") & (F.col("last_day") > day - timedelta(recent_days))
    ).drop("failed")


def placement_history(raw_df: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each drive's pod and slot, with each row valid until the next one starts.

    The last report received for a day determines that day's placement. Days without a report do not end an interval.
    """
    reports_df = get_valid_reports(raw_df).dropna(subset=["pod_id", "pod_slot_num"])
    latest_placement = F.max(
        F.struct("received_at", "pod_id", "pod_slot_num")
    ).dropFields("received_at")
    drive_days_df = reports_df.groupBy(*DRIVE_DAY_KEY).agg(
        latest_placement.alias("place")
    )

    history_window = drive_history_window()
    has_moved = ~F.col("place").eqNullSafe(F.lag("place").over(history_window))
    cumulative_window = history_window.rowsBetween(Window.unboundedPreceding, 0)
    intervals_df = (
        drive_days_df.withColumn("moved", has_moved)
        .withColumn(
            "valid_from",
            F.max(F.when(F.col("moved"), F.col("day"))).over(cumulative_window),
        )
        .groupBy(SERIAL, "valid_from", "place.pod_id", "place.pod_slot_num")
        .agg(F.max("day").alias("last_day"), F.count("*").alias("days_seen"))
    )
    valid_to = (
        F.lead("valid_from").over(drive_history_window("valid_from")).alias("valid_to")
    )
    return intervals_df.select(
        SERIAL,
        "valid_from",
        valid_to,
        "last_day",
        "pod_id",
        "pod_slot_num",
        "days_seen",
    )
