"""Fleet capacity and write volume. Byte totals can overflow 64-bit integers, so they are summed as decimals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.columns import positive_or_null
from platterlake.functions.periods import month_start
from platterlake.operators.drives import get_service_spans_with_model
from platterlake.operators.reports import (
    SERIAL,
    drive_history_window,
    aggregate_by_drive_day,
    get_valid_reports,
)

TERABYTE = 1e12
BLOCK_BYTES = 512
_WIDE_DECIMAL = "decimal(28, 0)"


def daily_capacity(raw_df: DataFrame) -> DataFrame:
    """Return installed terabytes per day and datacenter. Missing capacities are forward-filled per drive."""
    drive_days_df = aggregate_by_drive_day(
        get_valid_reports(raw_df),
        F.max(positive_or_null("capacity_bytes")).alias("capacity"),
        F.max("datacenter").alias("datacenter"),
    )
    cumulative_window = drive_history_window().rowsBetween(Window.unboundedPreceding, 0)
    filled_df = drive_days_df.withColumn(
        "capacity", F.last("capacity", ignorenulls=True).over(cumulative_window)
    )
    total_bytes = F.coalesce(
        F.sum(F.col("capacity").cast(_WIDE_DECIMAL)).cast("double"), F.lit(0.0)
    )
    return filled_df.groupBy("day", "datacenter").agg(
        F.count("*").alias("drives"),
        F.count_if(F.col("capacity").isNull()).alias("unknown_drives"),
        (total_bytes / TERABYTE).alias("capacity_tb"),
    )


def write_workload(raw_df: DataFrame) -> DataFrame:
    """Return data written per model and month, from the deltas between each drive's ``smart_241_raw`` readings.

    Negative deltas are counter resets and are dropped. A delta that spans a gap is attributed to the later day.
    """
    reports_df = get_valid_reports(raw_df)
    readings_df = aggregate_by_drive_day(
        reports_df.where(F.col("smart_241_raw") >= 0),
        F.max("smart_241_raw").alias("total"),
    )
    deltas_df = readings_df.select(
        SERIAL,
        month_start("day").alias("month"),
        (F.col("total") - F.lag("total").over(drive_history_window())).alias("blocks"),
        F.datediff("day", F.lag("day").over(drive_history_window())).alias("days"),
    )
    drive_months_df = (
        deltas_df.where(F.col("blocks") >= 0)
        .groupBy(SERIAL, "month")
        .agg(
            F.sum(F.col("blocks").cast(_WIDE_DECIMAL)).alias("blocks"),
            F.sum("days").alias("days"),
        )
    )
    workload_df = (
        drive_months_df.join(
            get_service_spans_with_model(reports_df).select(SERIAL, "model"), SERIAL
        )
        .groupBy("model", "month")
        .agg(
            F.count("*").alias("drives"),
            F.sum("days").alias("days_covered"),
            (F.sum("blocks").cast("double") * BLOCK_BYTES / TERABYTE).alias(
                "written_tb"
            ),
        )
    )
    return workload_df.withColumn(
        "gb_per_day", 1000 * F.col("written_tb") / F.col("days_covered")
    )
