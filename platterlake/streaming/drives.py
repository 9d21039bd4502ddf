"""Streaming tables with one row per drive, where each batch upserts only the drives it contains.

Spark partially aggregates a drive's rows in each task before the shuffle, so a heavily skewed drive contributes
only one row per task and month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterlake.operators.reports import (
    SERIAL,
    drive_history_window,
    explode_day_mask,
    first_failed_day,
    aggregate_by_drive_month,
    get_valid_reports,
)
from platterlake.sources.tables import VersionedTable
from platterlake.streaming.job import StreamJob, arrived_within

SILENT_DAYS = 7
MAX_LATENESS_DAYS = 3

_LATEST_VALUE_COLUMNS = ("model", "pod_id", "smart_5_raw")
_STATUS_SCHEMA = """
    serial_number string, first_day date, last_day date, failed_day date,
    model string, pod_id bigint, smart_5_raw bigint"""
_RUNS_SCHEMA = """
    serial_number string, failed_day date, last_day date,
    runs array<struct<first_day: date, last_seen: date, resumed_day: date>>"""


class DriveStatus(StreamJob):
    """Track each drive's reporting date range and latest report, regardless of arrival order."""

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/status", _STATUS_SCHEMA, [SERIAL]
        )

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw rows, upserting the drives in each batch."""
        latest_report = F.max(F.struct("day", "received_at", *_LATEST_VALUE_COLUMNS))
        drives_df = (
            get_valid_reports(raw_df)
            .groupBy(SERIAL)
            .agg(
                F.min("day").alias("first_day"),
                latest_report["day"].alias("last_day"),
                first_failed_day(),
                *(latest_report[name].alias(name) for name in _LATEST_VALUE_COLUMNS),
            )
        )
        return self._start(
            drives_df,
            lambda updates_df, batch_id: self._table.upsert(batch_id, updates_df),
            "update",
        )

    def read(self) -> DataFrame:
        return self._table.read()


class SilentDrives(StreamJob):
    """Detect drives that stop reporting for a week without having failed.

    The table sessionizes each drive's reports into *runs* and stores the day on which reporting resumed after each.
    A reporting gap starts where a run ends. A late report that bridges two runs merges them, retracting the gap
    between them. The gap after a drive's last run is detected at read time, once the fleet has reported for another
    week, so a silent drive needs no write.
    """

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/silences", _RUNS_SCHEMA, [SERIAL]
        )

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw rows, ignoring those that arrive more than three days late."""
        return self._start(
            get_valid_reports(raw_df).where(arrived_within(MAX_LATENESS_DAYS)),
            self._store,
        )

    def _store(self, reports_df: DataFrame, batch_id: int) -> None:
        with self._computed(
            aggregate_by_drive_month(reports_df, first_failed_day())
        ) as drive_months_df:
            days_df = explode_day_mask(drive_months_df, "seen_days").select(
                SERIAL, "failed_day", "day", "day"
            )
            existing_df = self._table.read(before=batch_id).join(
                drive_months_df, SERIAL, "left_semi"
            )
            spans_df = (
                existing_df.select(SERIAL, "failed_day", F.inline("runs"))
                .drop("resumed_day")
                .union(days_df)
            )
            self._table.upsert(batch_id, _merge_spans_into_runs(spans_df))

    def read(self) -> DataFrame:
        """Return each reporting gap with the drive's ``last_seen`` day and, if it resumed, its ``resumed_day``."""
        drives_df = self._table.read()
        runs_df = drives_df.select(SERIAL, "failed_day", F.inline("runs"))
        is_operational = F.col("failed_day").isNull() | (
            F.col("failed_day") > F.col("last_seen")
        )
        meets_gap_threshold = (
            F.datediff(drives_df.agg(F.max("last_day")).scalar(), "last_seen")
            >= SILENT_DAYS
        )
        return runs_df.where(is_operational & meets_gap_threshold).select(
            SERIAL, "last_seen", "resumed_day"
        )


def _merge_spans_into_runs(spans_df: DataFrame) -> DataFrame:
    """Merge date ranges (``first_day`` to ``last_seen``) into runs and return one row per drive.

    The number of ranges per drive is bounded by the number of calendar days.
    """
    drive_window = Window.partitionBy(SERIAL).orderBy("first_day", "last_seen")
    previous_last_seen = F.max("last_seen").over(
        drive_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.datediff("first_day", previous_last_seen) > SILENT_DAYS
    sessionized_df = spans_df.withColumn("begins", is_run_start).withColumn(
        "run", F.count_if("begins").over(drive_window)
    )
    runs_df = sessionized_df.groupBy(SERIAL, "run").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_seen").alias("last_seen"),
        F.min("failed_day").alias("failed_day"),
    )
    return (
        runs_df.withColumn(
            "resumed_day", F.lead("first_day").over(drive_history_window("run"))
        )
        .groupBy(SERIAL)
        .agg(
            F.min("failed_day").alias("failed_day"),
            F.max("last_seen").alias("last_day"),
            F.collect_list(F.struct("first_day", "last_seen", "resumed_day")).alias(
                "runs"
            ),
        )
    )
