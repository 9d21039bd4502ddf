"""Post-failure analysis: warranty claims, swap tickets and replacement chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.columns import most_frequent, non_negative_or_null
from platterlake.functions.periods import mask_from_day, first_day_in_mask, month_start
from platterlake.functions.text import is_non_empty
from platterlake.operators.drives import get_first_failures, prefilter_by_drives
from platterlake.operators.graphs import find_roots
from platterlake.operators.reports import (
    SERIAL,
    aggregate_by_drive_day,
    aggregate_by_drive_month,
    get_valid_reports,
)
from platterlake.sources import storage

HOURS_PER_MONTH = 730


def warranty_claims(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the drives whose power-on hours at first failure were within their model's warranty period."""
    failures_df = storage.materialize(get_first_failures(raw_df))
    drive_days_df = aggregate_by_drive_day(
        get_valid_reports(prefilter_by_drives(raw_df, failures_df)),
        F.count("*").alias("row_count"),
        F.max(non_negative_or_null("smart_9_raw")).alias("hours"),
        by=("model",),
    )
    hours_until_failure = F.when(F.col("day") <= F.col("failed_day"), F.col("hours"))
    drives_df = (
        drive_days_df.join(failures_df, SERIAL)
        .groupBy(SERIAL, "failed_day", "model")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.max(hours_until_failure).alias("hours"),
        )
        .groupBy(SERIAL, "failed_day")
        .agg(
            most_frequent("model", "row_count").alias("model"),
            F.max("hours").alias("power_on_hours"),
        )
    )
    hours_left = HOURS_PER_MONTH * F.col("warranty_months").cast("bigint") - F.col(
        "power_on_hours"
    )
    claims_df = (
        drives_df.join(catalog_df, "model")
        .withColumn("hours_left", hours_left)
        .where(F.col("hours_left") > 0)
    )
    return claims_df.select(
        SERIAL, "model", "failed_day", "power_on_hours", "hours_left", "price_cents"
    )


def swap_delays(raw_df: DataFrame, swaps_df: DataFrame) -> DataFrame:
    """Match each failed drive to its first swap ticket on or after failure, and its replacement's first report date."""
    # Only the earliest ticket of a day can be selected, so deduplicate to one per drive and day to bound join fan-out.
    tickets_df = (
        swaps_df.dropna(subset=["old_serial", "swapped_at"])
        .groupBy("old_serial", F.to_date("swapped_at").alias("swap_day"))
        .agg(F.min(F.struct("swapped_at", "swap_id", "new_serial")).alias("ticket"))
    )
    join_condition = (F.col(SERIAL) == F.col("old_serial")) & (
        F.col("swap_day") >= F.col("failed_day")
    )
    failure_swaps_df = storage.materialize(
        get_first_failures(raw_df)
        .join(tickets_df, join_condition, "left")
        .groupBy(SERIAL, "failed_day")
        .agg(F.min("swap_day").alias("swap_day"), F.min("ticket").alias("ticket"))
        .select(SERIAL, "failed_day", "swap_day", "ticket.swap_id", "ticket.new_serial")
    )

    replacements_df = failure_swaps_df.select(
        F.col("new_serial").alias(SERIAL), "swap_day"
    ).dropna()
    drive_months_df = aggregate_by_drive_month(
        get_valid_reports(prefilter_by_drives(raw_df, replacements_df))
    )
    swap_month = month_start("swap_day")
    day_mask = F.when(
        F.col("month") == swap_month, mask_from_day("seen_days", "swap_day")
    ).otherwise(F.col("seen_days"))
    first_reports_df = (
        replacements_df.distinct()
        .join(drive_months_df, SERIAL)
        .where(F.col("month") >= swap_month)
        .groupBy(F.col(SERIAL).alias("new_serial"), "swap_day")
        .agg(F.min(first_day_in_mask("month", day_mask)).alias("back_in_service"))
    )
    return failure_swaps_df.join(
        storage.materialize(first_reports_df), ["new_serial", "swap_day"], "left"
    ).select(
        SERIAL,
        "failed_day",
        "swap_id",
        "new_serial",
        F.datediff("swap_day", "failed_day").alias("delay_days"),
        "back_in_service",
    )


def replacement_chains(swaps_df: DataFrame) -> DataFrame:
    """Return each drive on a swap ticket with its ``predecessor``, chain root (``origin``) and ``depth``.

    A drive's predecessor is the first drive it replaced. Drives can be reused, so a chain may contain a cycle,
    in which case it has no origin.
    """
    is_valid_edge = is_non_empty("old_serial") & (
        F.col("old_serial") != F.col("new_serial")
    )
    edge = F.struct(
        F.col("swapped_at").isNull().alias("undated"),
        "swapped_at",
        "swap_id",
        "old_serial",
    )
    nodes_df = swaps_df.withColumn(
        "node", F.explode(F.array("old_serial", "new_serial"))
    ).where(is_non_empty("node"))
    earliest_edge = F.min(
        F.when(is_valid_edge & (F.col("node") == F.col("new_serial")), edge)
    )
    parents_df = nodes_df.groupBy("node").agg(
        earliest_edge["old_serial"].alias("parent")
    )
    return find_roots(parents_df).toDF(SERIAL, "predecessor", "origin", "depth")
