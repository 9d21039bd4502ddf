"""Streaming daily counts that stay correct under late and out-of-order rows and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterlake.functions.periods import month_start
from platterlake.functions.text import parse_date
from platterlake.operators.corrections import (
    compute_correction_deltas,
    winner,
    get_latest_corrections,
)
from platterlake.operators.reports import (
    DRIVE_DAY_KEY,
    aggregate_by_drive_day,
    get_valid_reports,
)
from platterlake.operators.summaries import measure_aggs
from platterlake.sources import storage
from platterlake.sources.datasets import read_reports
from platterlake.sources.layouts import DAILY_SUMMARY
from platterlake.sources.tables import BatchTable, PartitionedTable, get_nearby_months
from platterlake.sources.warehouse import Warehouse
from platterlake.streaming.job import StreamJob

_COUNTS_SCHEMA = "day date, drives bigint, failures bigint"
_DRIVE_DAYS_SCHEMA = "serial_number string, day date, failed boolean, month date"
_CORRECTION_EFFECTS_SCHEMA = """
    serial_number string, day date, issued_at timestamp_ntz, correction_id bigint, drives int, failures int"""


class LiveDailySummary(StreamJob):
    """Keep the published daily table up to date. State is only two counts per day, so late rows are never dropped."""

    def start(self, raw_reports: DataFrame, warehouse: Warehouse) -> StreamingQuery:
        """Consume a stream of raw reports and upsert the days that each micro-batch changes."""

        def upsert_batch(changed_days: DataFrame, _batch_id: int) -> None:
            # The rows are totals rather than increments, so the upsert is idempotent.
            with self._computed(changed_days) as totals:
                warehouse.upsert(DAILY_SUMMARY, totals)

        return self._start(
            raw_reports.groupBy(parse_date("date").alias("date")).agg(*measure_aggs()),
            upsert_batch,
            "update",
        )

    def follow(self, data_dir: str) -> StreamingQuery:
        """Stream from a data directory, using the job's own directory as the warehouse."""
        return self.start(
            self._landing(data_dir, "drive_days"), Warehouse(self.spark, self.path)
        )


class CorrectedDailySummary(StreamJob):
    """Maintain daily counts of distinct drives and failures by applying streamed corrections to static reports.

    Every correction is logged with its delta against the *uncorrected* counts. A day's counts are then its
    uncorrected counts plus the delta of each drive's latest correction. Superseded corrections no longer
    contribute, and an older correction that arrives late never overrides a newer one.
    """

    @property
    def _base(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.path}/drive_days",
            _DRIVE_DAYS_SCHEMA,
            partition_by="month",
        )

    @property
    def _base_counts(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.path}/uncorrected", _COUNTS_SCHEMA)

    @property
    def _summary(self) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.path}/summary", _COUNTS_SCHEMA)

    def start(self, raw_reports: DataFrame, corrections: DataFrame) -> StreamingQuery:
        """Consume a stream of corrections. The static ``raw_reports`` are read on the first start only."""
        if not storage.exists(self.spark, marker_path := f"{self.path}/_PREPARED"):
            self._base.replace(
                aggregate_by_drive_day(get_valid_reports(raw_reports)).withColumn(
                    "month", month_start("day")
                )
            )
            count_aggs = [
                F.count("*").alias("drives"),
                F.count_if("failed").alias("failures"),
            ]
            self._base_counts.replace(self._base.read().groupBy("day").agg(*count_aggs))
            self._summary.replace(self._base_counts.read())
            storage.write_marker(self.spark, marker_path)
        return self._start(corrections, self._store)

    def follow(self, data_dir: str) -> StreamingQuery:
        return self.start(
            read_reports(self.spark, data_dir),
            self._landing(data_dir, "drive_corrections"),
        )

    def _store(self, corrections: DataFrame, batch_id: int) -> None:
        delta_log = BatchTable(
            self.spark,
            f"{self.path}/effects",
            _CORRECTION_EFFECTS_SCHEMA,
            by_month=True,
        )
        with self._computed(get_latest_corrections(corrections)) as latest_corrections:
            months = get_nearby_months(latest_corrections)
            delta_log.append(
                batch_id,
                compute_correction_deltas(
                    latest_corrections,
                    self._base.read().where(F.col("month").isin(months)),
                ),
            )

            affected_days = latest_corrections.select("day").distinct()
            logged_deltas = delta_log.read(months=months).join(
                affected_days, "day", "left_semi"
            )
            latest_deltas = logged_deltas.groupBy(*DRIVE_DAY_KEY).agg(
                winner("drives", "failures")
            )
            base_counts = self._base_counts.read().join(
                affected_days, "day", "left_semi"
            )
            counts_and_deltas = base_counts.unionByName(
                latest_deltas.select("day", "winner.drives", "winner.failures")
            )
            totals = counts_and_deltas.groupBy("day").agg(
                F.sum("drives").alias("drives"), F.sum("failures").alias("failures")
            )
            self._summary.rewrite(
                lambda current: current.join(
                    affected_days, "day", "left_anti"
                ).unionByName(totals.where(F.col("drives") > 0))
            )

    def read(self) -> DataFrame:
        """Return ``drives`` and ``failures`` for every day that still has drive-days after corrections."""
        return self._summary.read()
