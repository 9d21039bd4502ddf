"""Exactly-once ingestion of incoming files and the reports they contain."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterlake.functions.text import is_non_empty
from platterlake.operators.grouping import aggregate_by_key
from platterlake.operators.reports import SERIAL, get_valid_reports, with_day
from platterlake.operators.summaries import measure_aggs
from platterlake.sources import csv_files, storage
from platterlake.sources.files import get_extracted_file_set
from platterlake.sources.landing import stream_csv_files
from platterlake.sources.tables import BatchTable, create_empty_df
from platterlake.streaming.job import StreamJob, arrived_within

DEDUPE_WINDOW_DAYS = 30

_REPORT_KEY = (SERIAL, "day", "model", "failed")
_DISTINCT_REPORTS_SCHEMA = "serial_number string, day date, model string, failed boolean, first_received timestamp_ntz"


class FileIngest(StreamJob):
    """Append records from incoming CSV files to a lake table, even if their headers differ."""

    def start(self, landed_files_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream with the schema of the ``extracted_files`` table."""

        def write_batch(files_df: DataFrame, batch_id: int) -> None:
            self._store(csv_files.read_files(files_df).blocks, batch_id)

        return self._start(get_extracted_file_set(landed_files_df), write_batch)

    def follow(self, data_dir: str) -> StreamingQuery:
        return self.start(self._landing(data_dir, "extracted_files"))

    def _store(self, blocks_df: DataFrame, batch_id: int) -> None:
        with storage.scratch_folder(self.spark, "landed") as scratch_dir:
            records_df = (
                csv_files.CsvDelivery(blocks_df)
                .stored_in(scratch_dir)
                .records(reserved=["batch_id"])
            )
            records_df.write.mode("overwrite").parquet(
                f"{self.path}/records/batch_id={batch_id}"
            )

    def read(self) -> DataFrame:
        """Return all ingested records with their ``file_path``, merging the schemas of all files."""
        if not storage.exists(self.spark, f"{self.path}/records"):
            return create_empty_df(
                self.spark,
                ", ".join(
                    f"{name} string"
                    for name in ("file_path", *csv_files.REPORT_COLUMNS)
                ),
            )
        return (
            self.spark.read.option("mergeSchema", True)
            .parquet(f"{self.path}/records")
            .drop("batch_id")
        )

    def file_counts(self) -> DataFrame:
        """Return the record, drive and failure counts for each file."""
        return (
            self.read()
            .groupBy("file_path")
            .agg(F.count("*").alias("row_count"), *measure_aggs())
        )


class FolderIngest(FileIngest):
    """A ``FileIngest`` for plain CSV files that arrive anywhere under a directory.

    To avoid partial reads, upload each file under a name that does not end in ``.csv`` and then rename it. Each path
    is ingested once, even if the file is overwritten later.
    """

    def follow(self, data_dir: str) -> StreamingQuery:
        """Ingest from ``data_dir``. Without a trigger interval, block until caught up and return the stopped query."""
        blocks_df = stream_csv_files(
            self.spark, data_dir, f"{self.path}/checkpoint/landed", self.batch_bytes
        )
        if self.every:
            return self._start(blocks_df, self._store)
        # With the availableNow trigger, Spark would run only a single batch for a Python data source.
        query = replace(self, every="0 seconds")._start(blocks_df, self._store)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query


class ReportDedupe(StreamJob):
    """Deduplicate reports, and quarantine rows that are invalid or arrive too late to be deduplicated.

    The job's output is its only state, and each batch is compared only against stored reports for the same days.
    """

    @property
    def _distinct(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.path}/reports", _DISTINCT_REPORTS_SCHEMA, by_month=True
        )

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw rows ordered by ``received_at``."""
        return self._start(raw_df, self._store)

    def _store(self, raw_df: DataFrame, batch_id: int) -> None:
        reason = F.when(~is_non_empty(SERIAL) | F.col("day").isNull(), "unusable").when(
            ~arrived_within(DEDUPE_WINDOW_DAYS), "too_late"
        )
        quarantined_df = (
            with_day(raw_df)
            .select(*raw_df.columns, reason.alias("reason"))
            .dropna(subset="reason")
        )
        quarantined_df.write.mode("overwrite").parquet(
            f"{self.path}/diverted/batch_id={batch_id}"
        )

        valid_df = get_valid_reports(raw_df).where(arrived_within(DEDUPE_WINDOW_DAYS))
        with self._computed(
            aggregate_by_key(
                valid_df, _REPORT_KEY, F.min("received_at").alias("first_received")
            )
        ) as new_df:
            # Safe to collect: there is at most one row per calendar day.
            days = [row.day for row in new_df.select("day").distinct().collect()]
            existing_df = self._distinct.read(
                before=batch_id, months={day.replace(day=1) for day in days}
            )
            existing_df = existing_df.where(F.col("day").isin(days)).alias("passed")
            join_condition = [
                F.col(f"new.{name}").eqNullSafe(F.col(f"passed.{name}"))
                for name in _REPORT_KEY
            ]
            self._distinct.append(
                batch_id,
                new_df.alias("new").join(existing_df, join_condition, "left_anti"),
            )

    def read(self) -> DataFrame:
        """Return the deduplicated reports, each with the time it was first received."""
        return self._distinct.read()

    def diverted(self) -> DataFrame:
        """Return the quarantined raw rows with their ``reason``: ``unusable`` or ``too_late``."""
        return self.spark.read.parquet(f"{self.path}/diverted").drop("batch_id")
