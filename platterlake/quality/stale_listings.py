"""Reconcile the pod inventory with the drive reports to find listed drives that are no longer present."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.periods import first_day_in_mask, last_day_in_mask
from platterlake.operators.reports import (
    SERIAL,
    drive_history_window,
    explode_day_mask,
    aggregate_by_drive_month,
    get_valid_reports,
)
from platterlake.quality.slots import SLOT_KEY, build_listing_day_masks
from platterlake.sources import storage

SILENT_DAYS = 7

_DRIVE_SLOT_KEY = [SERIAL, *SLOT_KEY]


def find_stale_listings(
    listings: DataFrame, raw: DataFrame, max_inactive_days: int = SILENT_DAYS
) -> DataFrame:
    """Count the days on which a pod listed a drive that the reports show was gone, per drive, slot and ``reason``.

    The first matching reason is used. ``failed``: the drive failed on an earlier day. ``retired``: its last report is
    earlier, and more than ``max_inactive_days`` before the fleet's latest report. ``elsewhere``: it reported from this
    slot before, but only from other slots on its latest day with a known slot. A drive with no reports is never stale.
    ``still_listed`` is true if the stale days include the pod's latest listing date.

    Both tables are first aggregated to day bitmasks per drive, slot and month. Only months that can contain a stale day
    are exploded back into days, and only drives that changed slots are tracked at daily granularity.
    """
    report_masks = storage.materialize(
        aggregate_by_drive_month(get_valid_reports(raw), by=SLOT_KEY)
    )
    listing_masks = storage.materialize(build_listing_day_masks(listings))
    enriched = listing_masks.join(
        storage.materialize(_ends(report_masks, max_inactive_days)), SERIAL, "left"
    )
    enriched = enriched.join(
        storage.materialize(_find_slot_absences(report_masks.dropna(subset=SLOT_KEY))),
        _DRIVE_SLOT_KEY,
        "left",
    )

    def contains_day(absence: Column) -> Column:
        return (absence["since"] <= day) & ~(absence["until"] <= day).eqNullSafe(True)

    day = F.col("day")
    last_listed_day = last_day_in_mask("month", "days")
    reason = (
        F.when(F.col("failed_day") < day, "failed")
        .when(F.col("retired_day") < day, "retired")
        .when(F.exists("absences", contains_day), "elsewhere")
    )
    candidates = enriched.where(
        last_listed_day
        >= F.least("failed_day", "retired_day", F.array_min("absences.since"))
    )
    stale_days = (
        explode_day_mask(candidates, "days")
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    spans = stale_days.groupBy(*_DRIVE_SLOT_KEY, "reason").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("stale_days"),
    )
    latest_listing_days = storage.materialize(
        listing_masks.groupBy("pod_id").agg(F.max(last_listed_day).alias("latest_list"))
    )
    still_listed = (F.col("last_day") == F.col("latest_list")).alias("still_listed")
    return spans.join(latest_listing_days, "pod_id").select(
        *spans.columns, still_listed
    )


def _ends(report_masks: DataFrame, max_inactive_days: int) -> DataFrame:
    """Return failed or retired drives with their first ``failed_day`` and their ``retired_day`` (last report date)."""
    last_day = F.max(last_day_in_mask("month", "seen_days")).alias("last_day")
    drives = report_masks.groupBy(SERIAL).agg(
        F.min(first_day_in_mask("month", "failed_days")).alias("failed_day"), last_day
    )
    is_inactive = (
        F.datediff(report_masks.agg(last_day).scalar(), "last_day") > max_inactive_days
    )
    end_dates = drives.select(
        SERIAL,
        "failed_day",
        F.when(is_inactive, F.col("last_day")).alias("retired_day"),
    )
    return end_dates.dropna(how="all", subset=["failed_day", "retired_day"])


def _find_slot_absences(report_masks: DataFrame) -> DataFrame:
    """Collect, per drive and slot, the intervals ``since`` it reported only from other slots ``until`` it returned."""
    slot_counts = (
        report_masks.select(_DRIVE_SLOT_KEY).distinct().groupBy(SERIAL).count()
    )
    slot_days = explode_day_mask(
        report_masks.join(slot_counts.where("count > 1"), SERIAL, "left_semi"),
        "seen_days",
    ).select(*_DRIVE_SLOT_KEY, "day")
    next_report_days = (
        slot_days.select(SERIAL, "day")
        .distinct()
        .withColumn("since", F.lead("day").over(drive_history_window()))
    )
    next_slot_days = slot_days.withColumn(
        "until", F.lead("day").over(Window.partitionBy(_DRIVE_SLOT_KEY).orderBy("day"))
    )
    absences = next_slot_days.join(next_report_days, [SERIAL, "day"]).where(
        ~F.col("since").eqNullSafe(F.col("until"))
    )
    return absences.groupBy(_DRIVE_SLOT_KEY).agg(
        F.collect_list(F.struct("since", "until")).alias("absences")
    )
