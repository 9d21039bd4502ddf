"""Cluster failures that are close in location and time and may share a root cause."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.operators.graphs import connected_components
from platterlake.operators.reports import (
    DRIVE_DAY_KEY,
    SERIAL,
    drive_history_window,
    get_failed_reports,
)
from platterlake.sources import storage


def group_failures_into_incidents(
    raw: DataFrame, vault_days: int = 2, pod_days: int = 14
) -> DataFrame:
    """Assign each drive's first failure to an ``incident``, identified by the incident's smallest serial number.

    Failures are linked if they share a vault within ``vault_days`` or a pod within ``pod_days``, and an
    incident is a connected component of those links. To avoid a pairwise self-join, each location's failures are
    sessionized into *bursts*. Each failure is then an edge between its vault burst and its pod burst, so the
    connected components search runs on bursts only.
    """
    failed_days = (
        get_failed_reports(raw)
        .groupBy(*DRIVE_DAY_KEY)
        .agg(*(F.max(c).alias(c) for c in ("vault_id", "pod_id")))
    )
    failures = storage.materialize(
        failed_days.withColumn("number", F.row_number().over(drive_history_window()))
        .where(F.col("number") == 1)
        .drop("number")
    )
    for location, max_gap_days in (("vault", vault_days), ("pod", pod_days)):
        failures = _with_burst_id(failures, location, max_gap_days)
    failures = storage.materialize(failures)

    edges = failures.select(
        F.col("vault_burst").alias("a"), F.col("pod_burst").alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "burst")
    # A failure with no location gets its own burst, with an id that cannot collide with a vault or pod burst.
    burst_id = F.coalesce("vault_burst", "pod_burst", F.concat(F.lit("drive "), SERIAL))
    members = failures.withColumn("burst", burst_id).join(components, "burst", "left")
    members = members.select(
        SERIAL,
        F.col("day").alias("failed_day"),
        F.coalesce("component", "burst").alias("group"),
    )
    incidents = members.groupBy("group").agg(
        F.min(SERIAL).alias("incident"),
        F.count("*").alias("incident_size"),
        F.min("failed_day").alias("incident_start"),
        F.max("failed_day").alias("incident_end"),
    )
    return members.join(storage.materialize(incidents), "group").drop("group")


def _with_burst_id(failures: DataFrame, location: str, max_gap_days: int) -> DataFrame:
    """Add ``<location>_burst``, the id of a run of failure days at most ``max_gap_days`` apart at one location."""
    key = f"{location}_id"
    location_window = Window.partitionBy(key).orderBy("day")
    continues_burst = (
        F.datediff("day", F.lag("day").over(location_window)) <= max_gap_days
    )
    failure_days = failures.select(key, "day").dropna().distinct()
    burst_starts = failure_days.withColumn(
        "start", F.when(~continues_burst.eqNullSafe(True), F.col("day"))
    )
    burst_id = F.concat_ws(
        " ", F.lit(location), key, F.max("start").over(location_window)
    )
    return failures.join(
        burst_starts.select(key, "day", burst_id.alias(f"{location}_burst")),
        [key, "day"],
        "left",
    )
