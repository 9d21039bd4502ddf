"""Consistency checks that find drives with conflicting reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.columns import most_frequent, positive_or_null
from platterlake.functions.periods import (
    day_bit,
    first_day_in_mask,
    last_day_in_mask,
    month_start,
)
from platterlake.functions.sensors import CUMULATIVE_COUNTERS
from platterlake.functions.text import is_non_empty
from platterlake.operators.reports import (
    SERIAL,
    drive_history_window,
    aggregate_by_drive_day,
    aggregate_by_drive_month,
    get_valid_reports,
)


def find_identity_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find serial numbers with multiple models or positive capacities, with the mode of each and a mismatched row count."""
    variants_df = (
        raw_df.where(is_non_empty(SERIAL))
        .groupBy(SERIAL, "model", positive_or_null("capacity_bytes").alias("capacity"))
        .agg(F.count("*").alias("row_count"))
    )
    # One row per drive and model (null capacity), plus one row per drive and capacity (null model).
    value_counts_df = variants_df.groupingSets(
        [[SERIAL, "model"], [SERIAL, "capacity"]], SERIAL, "model", "capacity"
    ).agg(F.sum("row_count").alias("row_count"))
    identities_df = value_counts_df.groupBy(SERIAL).agg(
        F.count("model").alias("model_count"),
        F.count("capacity").alias("capacity_count"),
        most_frequent("model", "row_count").alias("usual_model"),
        most_frequent("capacity", "row_count").alias("usual_capacity"),
    )
    conflicts_df = identities_df.where(
        (F.col("model_count") > 1) | (F.col("capacity_count") > 1)
    )
    is_mismatch = (F.col("model") != F.col("usual_model")) | (
        F.col("capacity") != F.col("usual_capacity")
    )
    return (
        variants_df.join(conflicts_df, SERIAL)
        .groupBy(*conflicts_df.columns)
        .agg(
            F.sum(F.when(is_mismatch, F.col("row_count")).otherwise(0)).alias(
                "odd_rows"
            )
        )
    )


def find_reports_after_failure(raw_df: DataFrame) -> DataFrame:
    """Find drives that report after their first failure, and count their subsequent reporting days and failures."""
    first_failure = F.min(first_day_in_mask("month", "failed_days")).over(
        Window.partitionBy(SERIAL)
    )
    drive_months_df = aggregate_by_drive_month(get_valid_reports(raw_df)).withColumn(
        "first_failure", first_failure
    )
    failure_month = month_start("first_failure")
    post_failure_mask = F.when(
        F.col("month") == failure_month, -2 * day_bit("first_failure")
    ).otherwise(-1)
    return (
        drive_months_df.where(F.col("month") >= failure_month)
        .groupBy(SERIAL, "first_failure")
        .agg(
            F.max(last_day_in_mask("month", "seen_days")).alias("last_day"),
            F.sum(F.bit_count(F.col("seen_days").bitwiseAND(post_failure_mask))).alias(
                "days_after"
            ),
            F.sum(
                F.bit_count(F.col("failed_days").bitwiseAND(post_failure_mask))
            ).alias("later_failures"),
        )
        .where(F.col("days_after") > 0)
    )


def find_counter_regressions(
    raw_df: DataFrame, counters: Sequence[str] = CUMULATIVE_COUNTERS
) -> DataFrame:
    """Find days on which a cumulative counter is below the drive's previous non-null reading, regardless of its age."""
    drive_days_df = aggregate_by_drive_day(
        get_valid_reports(raw_df), *(F.max(name).alias(name) for name in counters)
    )
    preceding_window = drive_history_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_cols = {}
    for name in counters:
        reading_day = F.when(F.col(name).isNotNull(), F.col("day"))
        previous_cols[f"{name}_day"] = F.last(reading_day, ignorenulls=True).over(
            preceding_window
        )
        previous_cols[f"{name}_before"] = F.last(name, ignorenulls=True).over(
            preceding_window
        )
    counter_structs = [
        F.struct(
            F.lit(name).alias("counter"),
            F.col("day"),
            F.col(name).alias("reading"),
            F.col(f"{name}_day").alias("previous_day"),
            F.col(f"{name}_before").alias("previous_reading"),
        )
        for name in counters
    ]
    has_regression = F.greatest(
        F.lit(False), *(F.col(name) < F.col(f"{name}_before") for name in counters)
    )
    candidates_df = (
        drive_days_df.withColumns(previous_cols)
        .where(has_regression)
        .select(SERIAL, F.inline(F.array(*counter_structs)))
    )
    return candidates_df.where(F.col("reading") < F.col("previous_reading"))
