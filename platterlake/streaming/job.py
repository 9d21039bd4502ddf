"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platterlake.sources import storage
from platterlake.sources.datasets import stream_table, table_path

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path`` and resumes from there on restart.

    ``every`` is the trigger interval, such as ``10 minutes``. If it is unset, the job processes all available data
    and stops, which suits scheduled runs. ``batch_bytes`` sets the batch size ``follow`` uses to process a backlog.
    """

    spark: SparkSession
    path: str
    every: str | None = None
    batch_bytes: int | None = None

    @abstractmethod
    def start(self, *inputs) -> StreamingQuery:
        """Start the query on the given input streams."""

    def follow(self, data_dir: str) -> StreamingQuery:
        """Start the query on the Parquet files that arrive in the table directories under ``data_dir``."""
        return self.start(self._landing(data_dir, "drive_days"))

    def _landing(self, data_dir: str, table_name: str) -> DataFrame:
        return stream_table(
            self.spark, table_path(data_dir, table_name), table_name, self.batch_bytes
        )

    def _start(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch. It must be idempotent because Spark replays interrupted batches."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        return writer.option("checkpointLocation", f"{self.path}/checkpoint").start()

    @contextmanager
    def _computed(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialize ``df`` for the duration of a ``with`` block. For a stateful batch, this also commits all its state.

        The result is read back in the job's own session, which, unlike the stream's session, can use adaptive query
        execution to optimize joins for size and skew.
        """
        with storage.scratch_folder(self.spark, "batch") as scratch_dir:
            df.write.mode("append").parquet(scratch_dir)
            yield self.spark.read.schema(df.schema).parquet(scratch_dir)


def arrived_within(days: int) -> Column:
    """Return a condition that is true if a report was received at most ``days`` calendar days after its ``day``."""
    return F.datediff(F.to_date("received_at"), "day") <= days
