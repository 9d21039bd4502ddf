"""Reconcile service tickets with the drive reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.text import empty_to_null, is_non_empty, normalize_serial
from platterlake.operators.drives import get_service_spans
from platterlake.operators.reports import get_valid_reports
from platterlake.sources import storage

# Maximum gap between consecutive drives in a slot to count as a swap, and between that swap and a matching ticket.
SWAP_TOLERANCE_DAYS = 30

_SLOT_KEY = ("pod_id", "pod_slot_num")
_SWAP_DEDUP_KEY = ("old_serial", "new_serial", "swap_day")


def find_suspect_tickets(raw: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return tickets that fail validation, with a comma-separated list of their ``issues``.

    ``no_drive`` means both serials are missing. A first install has no old drive and a final removal has no new one,
    but the ticket's reason does not reliably identify these cases. ``no_old`` and ``no_new`` therefore rely on the
    reports: the only drive on the ticket replaced, or was replaced by, another in its slot around the ticket date.
    ``unknown_old`` and ``unknown_new`` mean the drive never reported, which usually indicates a typo.
    ``reversed`` means the new drive had stopped reporting by the swap date and the old one had not yet started.
    ``repeated`` means a ticket with a lower id has the same drives and day.
    """
    tickets = swaps.select(
        "swap_id",
        *_SLOT_KEY,
        "old_serial",
        "new_serial",
        F.to_date("swapped_at").alias("swap_day"),
    )
    tickets = tickets.withColumn("swap", F.struct(*_SWAP_DEDUP_KEY))
    ticket_counts = tickets.groupBy("swap").agg(
        F.min("swap_id").alias("first_id"), F.count("*").alias("copies")
    )
    enriched = tickets.join(
        storage.materialize(ticket_counts.where(F.col("copies") > 1)), "swap", "left"
    )
    spans = storage.materialize(
        get_service_spans(get_valid_reports(raw)).drop("failed_day")
    )
    changes = _detect_drive_changes(raw, swaps)
    changes = storage.materialize(
        changes.where(
            F.datediff("new_first_day", "old_last_day") <= SWAP_TOLERANCE_DAYS
        )
    )
    for side, day in (("old", "old_last_day"), ("new", "new_first_day")):
        side_spans = spans.toDF(f"{side}_serial", f"{side}_first", f"{side}_last")
        # collect_set is bounded here: a drive has at most one entry per calendar day.
        swap_days = changes.groupBy(F.col(f"{side}_serial").alias("drive")).agg(
            F.collect_set(day).alias(f"{side}_swaps")
        )
        enriched = enriched.join(side_spans, f"{side}_serial", "left").withColumn(
            "drive", normalize_serial(f"{side}_serial")
        )
        enriched = enriched.join(storage.materialize(swap_days), "drive", "left")

    has_old, has_new, day = (
        is_non_empty("old_serial"),
        is_non_empty("new_serial"),
        F.col("swap_day"),
    )
    same_drive = has_old & (F.col("old_serial") == F.col("new_serial"))

    def is_within_tolerance(reported_day: Column) -> Column:
        return day.isNull() | (
            F.abs(F.datediff(reported_day, day)) <= SWAP_TOLERANCE_DAYS
        )

    checks = {
        "no_time": day.isNull(),
        "no_place": F.col("pod_id").isNull() | F.col("pod_slot_num").isNull(),
        "no_drive": ~has_old & ~has_new,
        "no_old": ~has_old & has_new & F.exists("new_swaps", is_within_tolerance),
        "no_new": has_old & ~has_new & F.exists("old_swaps", is_within_tolerance),
        "same_drive": same_drive,
        "unknown_old": has_old & F.col("old_first").isNull(),
        "unknown_new": has_new & F.col("new_first").isNull(),
        "reversed": ~same_drive
        & (F.col("new_last") <= day)
        & (F.col("old_first") >= day),
        "repeated": F.col("swap_id") > F.col("first_id"),
    }
    issues = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    return enriched.select(
        "swap_id", *_SWAP_DEDUP_KEY, empty_to_null(issues).alias("issues")
    ).dropna(subset="issues")


def find_unticketed_swaps(raw: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return drive changes in a slot that have no matching service ticket.

    A ticket matches if it is for the same slot and dated between the old drive's last day and the new drive's first,
    inclusive, or if it names the same two drives in either order, regardless of its location and date.
    """
    changes = _detect_drive_changes(raw, swaps)
    no_ticket = F.col("latest_ticket").isNull() | (
        F.col("latest_ticket") < F.col("old_last_day")
    )
    serial_pair = F.sort_array(
        F.array(normalize_serial("old_serial"), normalize_serial("new_serial"))
    )
    ticketed_pairs = swaps.select(serial_pair.alias("pair")).distinct()
    unticketed = (
        changes.where(no_ticket)
        .withColumn("pair", serial_pair)
        .join(ticketed_pairs, "pair", "left_anti")
    )
    return unticketed.drop("pair", "latest_ticket")


def _detect_drive_changes(raw: DataFrame, swaps: DataFrame) -> DataFrame:
    """Return each change of drive in a slot, with the date of the slot's ``latest_ticket`` as of that change.

    The last report received determines a slot's drive for the day. Serial numbers are normalized first, so that
    a difference in case or padding is not mistaken for a swap.
    """
    observation = F.struct("received_at", normalize_serial().alias("serial")).alias(
        "sighting"
    )
    observations = get_valid_reports(raw).select(*_SLOT_KEY, "day", observation)
    tickets = swaps.select(
        *_SLOT_KEY, F.to_date("swapped_at").alias("day"), F.lit(True).alias("ticketed")
    )
    # Union the tickets with the slot's reports so that a running maximum can replace a date range join.
    slot_days = (
        observations.unionByName(tickets, allowMissingColumns=True)
        .dropna(subset=[*_SLOT_KEY, "day"])
        .groupBy(*_SLOT_KEY, "day")
        .agg(
            F.max("sighting")["serial"].alias("serial"),
            F.max("ticketed").alias("ticketed"),
        )
    )
    slot_window = Window.partitionBy(*_SLOT_KEY).orderBy("day")
    preceding_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    changes = slot_days.select(
        *_SLOT_KEY,
        F.last("serial", ignorenulls=True).over(preceding_window).alias("old_serial"),
        F.max(F.when(F.col("serial").isNotNull(), F.col("day")))
        .over(preceding_window)
        .alias("old_last_day"),
        F.col("serial").alias("new_serial"),
        F.col("day").alias("new_first_day"),
        F.max(F.when(F.col("ticketed"), F.col("day")))
        .over(slot_window)
        .alias("latest_ticket"),
    )
    return changes.where(F.col("old_serial") != F.col("new_serial"))
