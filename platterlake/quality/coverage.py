"""Timeliness and completeness checks: late rows, missing days, per-drive reporting gaps and missing readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.periods import days_before, last_day_in_mask
from platterlake.operators.calendar import day_window, fill_calendar
from platterlake.operators.reports import (
    SERIAL,
    get_dated_reports,
    drive_history_window,
    explode_day_mask,
    aggregate_by_drive_month,
    get_valid_reports,
)
from platterlake.sources import storage


def summarise_late_arrivals(raw_df: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Return the late row count, arrival delays and number of affected days for each archive and datacenter."""
    delay = F.datediff(F.to_date("received_at"), "day")
    # Distinct days and delays per group are bounded by the calendar range, which limits the cost of the median.
    delay_counts_df = (
        get_dated_reports(raw_df)
        .groupBy("source_archive", "datacenter", "day", delay.alias("delay"))
        .agg(F.count("*").alias("row_count"), F.count_if("failed").alias("failures"))
    )
    is_late = F.col("delay") > on_time_days
    return delay_counts_df.groupBy("source_archive", "datacenter").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.when(is_late, F.col("row_count")).otherwise(0)).alias("late_rows"),
        F.sum(F.when(is_late, F.col("failures")).otherwise(0)).alias("late_failures"),
        F.size(F.collect_set(F.when(is_late, F.col("day"))))
        .cast("bigint")
        .alias("days_touched"),
        F.max("delay").alias("max_delay"),
        F.percentile(F.when(is_late, F.col("delay")), 0.5, F.col("row_count")).alias(
            "median_late_delay"
        ),
    )


def _count_drives_per_day(drive_months_df: DataFrame) -> DataFrame:
    mask_counts_df = drive_months_df.groupBy("month", "seen_days").count()
    return (
        explode_day_mask(mask_counts_df, "seen_days")
        .groupBy("day")
        .agg(F.sum("count").alias("drives"))
    )


def compute_calendar_coverage(raw_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Classify each calendar day as ``missing``, ``thin`` (under half the trailing peak drive count) or ``ok``."""
    daily_counts_df = fill_calendar(
        _count_drives_per_day(aggregate_by_drive_month(get_valid_reports(raw_df))),
        "day",
    )
    status = (
        F.when(F.col("drives") == 0, "missing")
        .when(F.col("drives") * 2 < F.col("baseline"), "thin")
        .otherwise("ok")
    )
    baseline = F.max("drives").over(day_window(-baseline_days, -1))
    return daily_counts_df.withColumn("baseline", baseline).withColumn("status", status)


def find_reporting_gaps(raw_df: DataFrame) -> DataFrame:
    """Find gaps between a drive's consecutive reports. ``outage_days`` counts the gap days on which no drive reported."""
    drive_months_df = storage.materialize(
        aggregate_by_drive_month(get_valid_reports(raw_df)).drop("failed_days")
    )
    seen_mask = F.col("seen_days")
    last_seen = F.lag(last_day_in_mask("month", seen_mask)).over(
        drive_history_window("month")
    )
    # A gap can only end on a day whose bit is set while the previous day's bit is not.
    streak_starts_df = explode_day_mask(
        drive_months_df.withColumn("last_seen", last_seen),
        seen_mask.bitwiseAND(F.bitwise_not(seen_mask * 2)),
    )
    gaps_df = streak_starts_df.select(
        SERIAL,
        F.coalesce(
            last_day_in_mask("month", days_before(seen_mask, "day")), "last_seen"
        ).alias("before"),
        F.col("day").alias("after"),
    ).where(F.datediff("after", "before") > 1)

    # Number the days that have reports, so those within a gap can be counted by subtracting row numbers.
    fleet_days_df = explode_day_mask(
        drive_months_df.groupBy("month").agg(F.bit_or(seen_mask).alias("any_days")),
        "any_days",
    )
    day_index_df = fleet_days_df.select(
        "day", F.row_number().over(Window.orderBy("day"))
    )
    for boundary in ("before", "after"):
        gaps_df = gaps_df.join(
            F.broadcast(day_index_df.toDF(boundary, f"{boundary}_number")), boundary
        )
    missing_days = F.datediff("after", "before") - 1
    return gaps_df.select(
        SERIAL,
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub("after", 1).alias("gap_end"),
        missing_days.alias("missing_days"),
        (missing_days - (F.col("after_number") - F.col("before_number") - 1)).alias(
            "outage_days"
        ),
    )


def compute_sensor_coverage(raw_df: DataFrame) -> DataFrame:
    """Profile each ``smart_*`` column by model: non-null count, non-zero count, fill rate and value range."""
    profiles = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.count(name).alias("filled_count"),
            F.count_if(F.col(name) != 0).alias("nonzero_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in raw_df.columns
        if name.startswith("smart_")
    ]
    model_stats_df = raw_df.groupBy("model").agg(
        F.count("*").alias("row_count"), F.array(*profiles).alias("profiles")
    )
    return model_stats_df.select("model", "row_count", F.inline("profiles")).select(
        "model",
        "attribute",
        "row_count",
        "filled_count",
        "nonzero_count",
        (F.col("filled_count") / F.col("row_count")).alias("filled_share"),
        "min_value",
        "max_value",
    )
