"""Expire old drive rows from a lake, retaining counts by day and model from which every summary can be rebuilt.

The counts of the expiring rows are staged first, under the id of the lake change that removes them. They are merged
into the counts table once the lake has applied that change, and the table applies each change id only once. A rerun
after an interruption at any point therefore neither loses nor double-counts rows.
"""

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.functions.columns import named
from platterlake.functions.text import parse_date
from platterlake.operators.summaries import MEASURES, compute_partial_counts
from platterlake.plans.compaction import overwrite_partitions
from platterlake.sources import storage
from platterlake.sources.lakes import Lake
from platterlake.sources.tables import PartitionedTable

_SUM_COLUMNS = ("row_count", *MEASURES)
_COUNTS_SCHEMA = "day date, model string, row_count bigint, drive_count bigint, drive_failures bigint"


@dataclass(frozen=True)
class RetainedLake:
    """A lake of raw drive rows partitioned by ``partition_by``, with a counts table for its expired rows."""

    spark: SparkSession
    lake_path: str
    counts_path: str
    partition_by: str = "source_archive"
    table_name: str | None = None

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.lake_path, self.partition_by, name=self.table_name)

    @property
    def _counts(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.counts_path, _COUNTS_SCHEMA)

    @property
    def _pending(self) -> str:
        return f"{self._counts.journal}/expiring"

    def expire(self, cutoff: date) -> None:
        """Replace rows that have a valid date before ``cutoff`` with their counts, regardless of arrival time.

        The lake's files are sorted by date, so the scan skips most other rows. Only partitions containing expired rows
        are rewritten. Add late-arriving rows with ``lake.append``; the next run merges those for expired days into the
        counts.
        """
        storage.validate_no_path_overlap(self.spark, self.lake_path, self.counts_path)
        lake_df = self.lake.read()
        partition_col = named(self.partition_by)
        self._settle()
        with storage.scratch_folder(self.spark, "retention") as scratch_dir:
            expired_df = compute_partial_counts(
                lake_df.where(is_before(cutoff)),
                *{"model", self.partition_by},
                with_rows=True,
            )
            expired_df = storage.materialize(expired_df, f"{scratch_dir}/counts")
            # Safe to collect: a lake has a bounded number of partitions.
            if not (
                affected_partitions := [
                    value
                    for (value,) in expired_df.select(partition_col)
                    .distinct()
                    .collect()
                ]
            ):
                return
            _sum_counts(expired_df).write.mode("overwrite").parquet(self._pending)
        change_id = uuid.uuid4().hex
        storage.write_marker(self.spark, f"{self._pending}/_CHANGE-{change_id}")

        overwrite_partitions(
            self.lake,
            lake_df.where(~is_before(cutoff).eqNullSafe(True)),
            affected_partitions,
            [change_id],
        )
        self._settle()

    def tiers(self) -> DataFrame:
        """Return counts by ``day``, ``model`` and ``tier``: ``expired`` from the counts table, ``live`` from the lake."""
        expired_df = self._counts.read().withColumn("tier", F.lit("expired"))
        live_df = _sum_counts(
            compute_partial_counts(self.lake.read(), "model", with_rows=True)
        ).withColumn("tier", F.lit("live"))
        return expired_df.unionByName(live_df).select(
            "day", "model", "tier", *_SUM_COLUMNS
        )

    def _settle(self) -> None:
        """Merge the staged counts into the counts table if the lake has applied the corresponding change."""
        for marker in storage.list_matching_names(
            self.spark, f"{self._pending}/_CHANGE-*"
        ):
            if self.lake.has_applied(change_id := marker.removeprefix("_CHANGE-")):
                staged_df = self.spark.read.schema(_COUNTS_SCHEMA).parquet(
                    self._pending
                )
                self._counts.rewrite(
                    lambda counts_df: _sum_counts(counts_df.unionByName(staged_df)),
                    change_id,
                )


def is_before(cutoff: date) -> Column:
    """Match rows with a valid date before ``cutoff``. The string range check enables Parquet predicate pushdown."""
    in_range = (F.col("date") >= date.min.isoformat()) & (
        F.col("date") < cutoff.isoformat()
    )
    return in_range & parse_date("date").isNotNull()


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("day", "model").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
