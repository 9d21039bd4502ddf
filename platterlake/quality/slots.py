"""Consistency checks on the pod inventory: a slot can hold only one drive at a time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.periods import day_bit, month_start
from platterlake.functions.text import is_non_empty, parse_date
from platterlake.operators.reports import SERIAL, explode_day_mask
from platterlake.sources import storage

SLOT_KEY = ("pod_id", "pod_slot_num")


def build_listing_day_masks(listings: DataFrame) -> DataFrame:
    """Build a bitmask of the ``days`` on which a drive is listed, per slot, drive and ``month``."""
    valid_listings = (
        listings.where(is_non_empty(SERIAL))
        .withColumn("day", parse_date("date"))
        .dropna(subset=[*SLOT_KEY, "day"])
    )
    return valid_listings.groupBy(
        *SLOT_KEY, month_start("day").alias("month"), SERIAL
    ).agg(F.bit_or(day_bit("day")).alias("days"))


def find_slot_conflicts(listings: DataFrame) -> DataFrame:
    """Find runs of consecutive reported days on which a slot lists two or more drives.

    Only a day with a single drive ends a run; days with no listing do not. A run is ``ongoing`` if it includes the
    slot's latest day. Listings are first aggregated to a day bitmask per slot, drive and month, which removes
    duplicates early. Each slot's window partition has one row per day, however many drives share the slot's id.
    """
    masks = storage.materialize(build_listing_day_masks(listings))
    daily_counts = (
        explode_day_mask(masks, "days")
        .groupBy(*SLOT_KEY, "month", "day")
        .agg(F.count("*").alias("drives"))
    )

    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("day")
    with_run_ids = daily_counts.withColumns(
        {
            "run": F.count_if(F.col("drives") == 1).over(slot_window),
            "is_last": F.lead("day").over(slot_window).isNull(),
        }
    )
    run_months = (
        with_run_ids.where(F.col("drives") > 1)
        .groupBy(*SLOT_KEY, "month", "run")
        .agg(
            F.bit_or(day_bit("day")).alias("run_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("drives").alias("peak_drives"),
            F.max("is_last").alias("ongoing"),
        )
    )
    run_months = storage.materialize(run_months)
    runs = run_months.groupBy(*SLOT_KEY, "run").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(F.bit_count("run_days")).alias("conflict_days"),
        F.max("peak_drives").alias("peak_drives"),
        F.max("ongoing").alias("ongoing"),
    )
    conflicting_listings = masks.join(run_months, [*SLOT_KEY, "month"]).where(
        F.col("days").bitwiseAND(F.col("run_days")) != 0
    )
    serials = conflicting_listings.groupBy(*SLOT_KEY, "run").agg(
        F.sort_array(F.collect_set(SERIAL)).alias("serials")
    )
    return runs.join(serials, [*SLOT_KEY, "run"]).select(
        *SLOT_KEY,
        "first_day",
        "last_day",
        "conflict_days",
        "serials",
        "peak_drives",
        "ongoing"
    )
