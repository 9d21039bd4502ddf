"""Streaming join of drive failures with their service tickets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterlake.functions.periods import month_start
from platterlake.operators.reports import DRIVE_DAY_KEY, SERIAL, get_failed_reports
from platterlake.sources.tables import BatchTable, PartitionedTable, get_nearby_months
from platterlake.streaming.job import StreamJob

_EVENTS_SCHEMA = "serial_number string, day date, swap_id bigint"
_MATCHES_SCHEMA = (
    "serial_number string, day date, swap_id bigint, delay_days int, month date"
)


@dataclass(frozen=True)
class FailureSwaps(StreamJob):
    """Left join each failure to every ticket that removed its drive within ``max_delay`` days.

    Spark's stream-stream outer join emits an unmatched row only after the watermark has passed it. This job
    never drops late data and emits unmatched failures immediately: both sides are appended to an event log,
    and each micro-batch rejoins the failures that it could affect and upserts their rows.
    """

    max_delay: int = 7

    @property
    def _matches(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.path}/matches", _MATCHES_SCHEMA, partition_by="month"
        )

    def start(self, raw_reports: DataFrame, swaps: DataFrame) -> StreamingQuery:
        """Consume a stream of raw reports and a stream of tickets. Either side may arrive first."""
        failures = get_failed_reports(raw_reports).select(*DRIVE_DAY_KEY)
        tickets = swaps.select(
            F.col("old_serial").alias(SERIAL),
            F.to_date("swapped_at").alias("day"),
            "swap_id",
        )
        return self._start(
            failures.unionByName(tickets.dropna(), allowMissingColumns=True),
            self._store,
        )

    def follow(self, data_dir: str) -> StreamingQuery:
        return self.start(
            self._landing(data_dir, "drive_days"),
            self._landing(data_dir, "drive_swaps"),
        )

    def _store(self, events: DataFrame, batch_id: int) -> None:
        event_log = BatchTable(
            self.spark, f"{self.path}/events", _EVENTS_SCHEMA, by_month=True
        )
        with self._computed(events.distinct()) as new_events:
            event_log.append(batch_id, new_events)
            nearby_events = event_log.read(
                months=get_nearby_months(new_events, self.max_delay)
            )
            affected_keys = (
                self._failures(new_events)
                .union(self._offers(new_events).select(*DRIVE_DAY_KEY))
                .distinct()
            )
            failures = (
                self._failures(nearby_events)
                .distinct()
                .join(affected_keys, list(DRIVE_DAY_KEY), "left_semi")
            )
            matches = failures.join(
                self._offers(nearby_events).distinct(), list(DRIVE_DAY_KEY), "left"
            )
            with self._computed(
                matches.withColumn("month", month_start("day"))
            ) as updates:
                self._matches.upsert(updates, DRIVE_DAY_KEY)

    def _failures(self, events: DataFrame) -> DataFrame:
        return events.where(F.col("swap_id").isNull()).select(*DRIVE_DAY_KEY)

    def _offers(self, events: DataFrame) -> DataFrame:
        """Explode each ticket into one row per failure ``day`` it could match, which allows an equi-join."""
        tickets = events.where(F.col("swap_id").isNotNull())
        exploded = tickets.withColumn(
            "delay_days", F.explode(F.sequence(F.lit(0), F.lit(self.max_delay)))
        )
        return exploded.withColumn("day", F.date_sub("day", "delay_days"))

    def read(self) -> DataFrame:
        return self._matches.read().drop("month")
