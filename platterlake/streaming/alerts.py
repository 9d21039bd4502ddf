"""Streaming alerts for clusters of failures within a vault and for drives with rising bad sector counts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterlake.functions.periods import month_start
from platterlake.functions.text import is_non_empty
from platterlake.operators.reports import (
    SERIAL,
    drive_history_window,
    get_failed_reports,
)
from platterlake.sources.tables import (
    BatchTable,
    PartitionedTable,
    VersionedTable,
    get_nearby_months,
)
from platterlake.streaming.job import StreamJob, arrived_within

MAX_LATENESS_DAYS = 30

_FAILURES_SCHEMA = "vault_id bigint, day date, serial_number string, pod_id bigint"
_VAULT_ALERTS_SCHEMA = "vault_id bigint, window_start date, window_end date, failed_drives bigint, pods bigint, month date"
_VAULT_WINDOW_KEY = ["vault_id", "window_start"]
_HIGH_READINGS_SCHEMA = "serial_number string, received_at timestamp_ntz, reading bigint, previous_high bigint"
_DELIVERY_KEY = [SERIAL, "received_at"]


@dataclass(frozen=True)
class VaultAlerts(StreamJob):
    """Emit an alert for each vault and sliding window in which at least ``min_drives`` distinct drives failed.

    An exact distinct count in a streaming aggregation would require keeping a vault's entire set in one state row.
    Failures are rare, so they are appended to a log instead, and each batch recomputes only the affected windows.
    """

    window_days: int = 7
    min_drives: int = 2

    @property
    def _alerts(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.path}/alerts",
            _VAULT_ALERTS_SCHEMA,
            partition_by="month",
        )

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw rows, ignoring those that arrive more than 30 days late."""
        failures_df = get_failed_reports(raw_df).where(
            F.col("vault_id").isNotNull() & arrived_within(MAX_LATENESS_DAYS)
        )
        return self._start(
            failures_df.select("vault_id", "day", SERIAL, "pod_id"), self._store
        )

    def _store(self, failures_df: DataFrame, batch_id: int) -> None:
        failure_log = BatchTable(
            self.spark, f"{self.path}/failures", _FAILURES_SCHEMA, by_month=True
        )
        with self._computed(failures_df.distinct()) as new_failures_df:
            failure_log.append(batch_id, new_failures_df)
            nearby_failures_df = failure_log.read(
                months=get_nearby_months(new_failures_df, self.window_days - 1)
            )
            affected_windows_df = (
                self._windows(new_failures_df).select(*_VAULT_WINDOW_KEY).distinct()
            )
            counts_df = (
                self._windows(nearby_failures_df)
                .join(affected_windows_df, _VAULT_WINDOW_KEY, "left_semi")
                .groupBy(*_VAULT_WINDOW_KEY)
                .agg(
                    F.count_distinct(SERIAL).alias("failed_drives"),
                    F.count_distinct("pod_id").alias("pods"),
                )
            )
            alerts_df = counts_df.where(
                F.col("failed_drives") >= self.min_drives
            ).withColumns(
                {
                    "window_end": F.date_add("window_start", self.window_days - 1),
                    "month": month_start("window_start"),
                }
            )
            with self._computed(alerts_df) as updates_df:
                self._alerts.upsert(updates_df, _VAULT_WINDOW_KEY)

    def _windows(self, failures_df: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(F.date_sub("day", offset) for offset in range(self.window_days))
        )
        return failures_df.withColumn("window_start", F.explode(window_starts))

    def read(self) -> DataFrame:
        """Return all alerts so far, including those for windows that are still open."""
        return self._alerts.read().drop("month")


@dataclass(frozen=True)
class ErrorAlerts(StreamJob):
    """Emit an alert when a drive's ``counter`` exceeds its previous maximum by at least ``jump``.

    The state table stores every delivery that set a new maximum for its drive, and alerts are those whose increase
    meets the threshold. Each batch upserts only new or revised rows. The result is therefore independent of row
    order and batch boundaries, even when a delivery is split across batches.
    """

    counter: str = "smart_5_raw"
    jump: int = 5

    @property
    def _highs(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/highs", _HIGH_READINGS_SCHEMA, _DELIVERY_KEY
        )

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw rows."""
        readings_df = raw_df.where(is_non_empty(SERIAL)).select(
            SERIAL, "received_at", F.col(self.counter).alias("reading")
        )
        return self._start(readings_df.dropna(), self._store)

    def _store(self, readings_df: DataFrame, batch_id: int) -> None:
        # Only the first occurrence of a value can set a new maximum.
        first_arrivals_df = readings_df.groupBy(SERIAL, "reading").agg(
            F.min("received_at").alias("received_at")
        )
        with self._computed(first_arrivals_df) as candidates_df:
            stored_df = self._highs.read(before=batch_id).dropna(subset="reading")
            with self._computed(
                stored_df.join(candidates_df, SERIAL, "left_semi")
            ) as existing_df:
                highs_df = _find_new_highs(
                    existing_df.drop("previous_high").unionByName(candidates_df)
                )
                # A maximum invalidated by an earlier, larger reading is kept as a tombstone with a null reading.
                previous_df = existing_df.select(
                    *_DELIVERY_KEY, F.struct("reading", "previous_high").alias("before")
                )
                is_unchanged = F.col("before").eqNullSafe(
                    F.struct("reading", "previous_high")
                )
                self._highs.upsert(
                    batch_id,
                    highs_df.join(previous_df, _DELIVERY_KEY, "full").where(
                        ~is_unchanged
                    ),
                )

    def read(self) -> DataFrame:
        return self._highs.read().where(
            F.try_subtract("reading", F.lit(self.jump)) >= F.col("previous_high")
        )


def _find_new_highs(readings_df: DataFrame) -> DataFrame:
    """Return the deliveries that set a new maximum reading for their drive, with the ``previous_high`` if any."""
    deliveries_df = readings_df.groupBy(
        *_DELIVERY_KEY, F.to_date("received_at").alias("day")
    ).agg(F.max("reading").alias("reading"))
    # Compute the running maximum within each day and across days, so no single task sorts all of a drive's rows.
    preceding_rows = (Window.unboundedPreceding, -1)
    daily_highs_df = deliveries_df.groupBy(SERIAL, "day").agg(
        F.max("reading").alias("reading")
    )
    prior_days_max = F.max("reading").over(
        drive_history_window().rowsBetween(*preceding_rows)
    )
    prior_days_df = daily_highs_df.select(
        SERIAL, "day", prior_days_max.alias("earlier_days")
    )
    same_day_window = (
        Window.partitionBy(SERIAL, "day")
        .orderBy("received_at")
        .rowsBetween(*preceding_rows)
    )
    previous_high = F.greatest("earlier_days", F.max("reading").over(same_day_window))
    running_max_df = deliveries_df.join(prior_days_df, [SERIAL, "day"]).select(
        SERIAL, "received_at", "reading", previous_high.alias("previous_high")
    )
    return running_max_df.where(
        F.col("previous_high").isNull() | (F.col("reading") > F.col("previous_high"))
    )
