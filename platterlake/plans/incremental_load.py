"""Incrementally load archives that are not yet in the lake."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.operators.summaries import MEASURES, measure_aggs
from platterlake.sources import archives, storage
from platterlake.sources.csv_files import REPORT_COLUMNS, Delivery
from platterlake.sources.tables import create_empty_df

_LOG_SCHEMA = "archive_path string, load_status string, problem string, logged_at timestamp_ntz, load_id int"
_OUTCOME_SCHEMA = "archive_path string, outcome string, row_count bigint, drive_count bigint, drive_failures bigint"
_COMMITTED = "_COMMITTED"

DeliveryTransform = Callable[[Delivery, DataFrame], DataFrame]


@dataclass(frozen=True)
class ArchiveLake:
    """A lake that stores archive records in ``records/`` and each archive's load status in ``log/``.

    Every load gets a sequential ID and one partition in each folder. It writes its records, then its log, then a
    commit marker. A load without the marker is ignored, and the next run reuses its ID and overwrites
    it, so an interruption at any point neither loses nor duplicates records.
    """

    spark: SparkSession
    path: str

    def load(
        self, available_df: DataFrame, previous_log_df: DataFrame | None = None
    ) -> DataFrame:
        """Load the pending archives in a file listing and return each one's ``outcome`` and stored counts.

        An archive is pending unless this lake's log or ``previous_log_df`` marks it as ``loaded``. An unreadable
        archive is logged as ``failed``, adds no records and stays pending. If nothing is pending, the lake is unchanged.
        """
        load_id = self.commit(
            available_df,
            lambda delivery, _: delivery.records(reserved=["load_id"]),
            previous_log_df,
        )
        return (
            self._outcomes(load_id)
            if load_id
            else create_empty_df(self.spark, _OUTCOME_SCHEMA)
        )

    def commit(
        self,
        available_df: DataFrame,
        transform: DeliveryTransform,
        previous_log_df: DataFrame | None = None,
    ) -> int | None:
        """Like ``load``, but write ``transform(delivery, pending_df)``. Return the load ID, or None if nothing is pending."""
        log_df = self.log().select("archive_path", "load_status")
        if previous_log_df is not None:
            log_df = log_df.unionByName(previous_log_df.select(*log_df.columns))
        loaded_df = log_df.where(F.col("load_status") == "loaded").select(
            F.col("archive_path").alias("path")
        )
        # Snapshot the listing so that an archive arriving mid-load is neither read nor logged by this load.
        pending_df = available_df.select("path", "landed_at").join(
            loaded_df.distinct(), "path", "left_anti"
        )
        pending_df = storage.materialize(pending_df)
        if pending_df.isEmpty():
            return None

        load_id = max(self.loads(), default=0) + 1
        with storage.scratch_folder(self.spark, "survey") as scratch_dir:
            scan_result = archives.survey(
                available_df.join(pending_df, "path", "left_semi"), scratch_dir
            )
            scan_result.log_unreadable()
            records_df = transform(scan_result.delivery, pending_df)
            records_df.write.mode("overwrite").parquet(self.folder("records", load_id))
            log_entries_df = pending_df.select(
                F.col("path").alias("archive_path")
            ).join(scan_result.unreadable, "archive_path", "left")
            log_entries_df.select(
                "archive_path",
                F.when(F.col("problem").isNull(), "loaded")
                .otherwise("failed")
                .alias("load_status"),
                "problem",
                F.localtimestamp().alias("logged_at"),
            ).write.mode("overwrite").parquet(self.folder("log", load_id))
        storage.write_marker(
            self.spark, f"{self.folder('log', load_id)}/{_COMMITTED}-{load_id}"
        )
        return load_id

    def records(self) -> DataFrame:
        """Return the records of all committed loads, with the merged schema of all archives."""
        folders = [self.folder("records", load_id) for load_id in self.loads()]
        if not folders:
            column_names = ("archive_path", "member", *REPORT_COLUMNS)
            return create_empty_df(
                self.spark,
                ", ".join(f"{name} string" for name in column_names) + ", load_id int",
            )
        return self.spark.read.options(
            mergeSchema=True, basePath=f"{self.path}/records"
        ).parquet(*folders)

    def log(self) -> DataFrame:
        """Return one log entry for every archive attempted by a committed load."""
        folders = [self.folder("log", load_id) for load_id in self.loads()]
        if not folders:
            return create_empty_df(self.spark, _LOG_SCHEMA)
        return (
            self.spark.read.schema(_LOG_SCHEMA)
            .option("basePath", f"{self.path}/log")
            .parquet(*folders)
        )

    def loads(self) -> list[int]:
        """Return the IDs of the committed loads."""
        return storage.list_numeric_suffixes(
            self.spark, f"{self.path}/log/load_id=*/{_COMMITTED}-*"
        )

    def folder(self, subdir: str, load_id: int) -> str:
        return f"{self.path}/{subdir}/load_id={load_id}"

    def _outcomes(self, load_id: int) -> DataFrame:
        read_schema = "archive_path string, serial_number string, failure string"
        stored_df = self.spark.read.schema(read_schema).parquet(
            self.folder("records", load_id)
        )
        counts_df = stored_df.groupBy("archive_path").agg(
            F.count("*").alias("row_count"), *measure_aggs()
        )
        attempts_df = self.log().where(F.col("load_id") == load_id)
        return attempts_df.join(counts_df, "archive_path", "left").select(
            "archive_path",
            F.when(F.col("load_status") == "loaded", "loaded")
            .otherwise("unreadable")
            .alias("outcome"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("row_count", *MEASURES)
            ),
        )
