"""Merge late-arriving upserts and deletes into a drive-day table.

Each row records the last correction applied to it, and deleted rows are retained as tombstones. Merges are
therefore idempotent and independent of the order in which corrections arrive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.functions.periods import month_start
from platterlake.operators.corrections import (
    DELETE,
    PRECEDENCE_COLUMNS,
    get_invalid_corrections,
    get_valid_corrections,
    winner,
)
from platterlake.operators.reports import (
    DRIVE_DAY_KEY,
    aggregate_by_drive_day,
    get_valid_reports,
)
from platterlake.sources import storage
from platterlake.sources.lakes import Lake
from platterlake.sources.tables import get_nearby_months

_VALUE_COLUMNS = ("model", "capacity_bytes", "failed")
_SCHEMA = """
    serial_number string, day date, in_base boolean, issued_at timestamp_ntz, correction_id bigint,
    change_kind string, model string, capacity_bytes bigint, failed boolean, month date"""


@dataclass(frozen=True)
class CorrectedDriveDays:
    """A table with one row per drive and day, partitioned by month so that a merge rewrites only affected months."""

    spark: SparkSession
    path: str

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.path, "month", _SCHEMA)

    def load(self, raw_df: DataFrame) -> None:
        """Overwrite the table from raw rows, taking the maximum model, capacity and ``failed`` per drive-day."""
        max_aggs = [F.max(name).alias(name) for name in ("model", "capacity_bytes")]
        self.lake.replace(
            _repartition_by_month(
                aggregate_by_drive_day(get_valid_reports(raw_df), *max_aggs).withColumn(
                    "in_base", F.lit(True)
                )
            )
        )

    def merge(self, corrections_df: DataFrame, rejects_path: str) -> None:
        """Apply the corrections, overwriting ``rejects_path`` with those that have an invalid key or change kind.

        Affected month partitions are read and written once. No other partition is read.
        """
        get_invalid_corrections(corrections_df).write.mode("overwrite").parquet(
            rejects_path
        )
        latest_corrections_df = (
            get_valid_corrections(corrections_df)
            .groupBy(*DRIVE_DAY_KEY)
            .agg(winner("change_kind", *_VALUE_COLUMNS))
        )
        with storage.scratch_folder(self.spark, "corrections") as scratch_dir:
            latest_corrections_df = storage.materialize(
                latest_corrections_df, f"{scratch_dir}/winners"
            )
            if months := get_nearby_months(latest_corrections_df):
                current_df = self.lake.read().where(F.col("month").isin(months))
                self.lake.replace_partitions(
                    _repartition_by_month(
                        _settle(
                            current_df.join(
                                latest_corrections_df, list(DRIVE_DAY_KEY), "full"
                            )
                        )
                    ),
                    months,
                )

    def read(self) -> DataFrame:
        """Return the non-deleted drive-days, each with its ``origin``: ``base``, ``updated`` or ``inserted``."""
        origin = (
            F.when(F.col("change_kind").isNull(), "base")
            .when(F.col("in_base"), "updated")
            .otherwise("inserted")
        )
        active_df = self.lake.read().where(~F.col("change_kind").eqNullSafe(DELETE))
        return active_df.select(*DRIVE_DAY_KEY, *_VALUE_COLUMNS, origin.alias("origin"))


def _settle(joined_df: DataFrame) -> DataFrame:
    """Keep the newer of each stored row and its ``winner``. Base rows have no ``issued_at``, so any correction overrides them."""
    incoming_version, stored_version = (
        F.struct(*(F.col(f"{prefix}{name}") for name in PRECEDENCE_COLUMNS))
        for prefix in ("winner.", "")
    )
    column_names = (*PRECEDENCE_COLUMNS, "change_kind", *_VALUE_COLUMNS)
    merged_cols = (
        F.when(incoming_version > stored_version, F.col(f"winner.{name}"))
        .otherwise(F.col(name))
        .alias(name)
        for name in column_names
    )
    return joined_df.select(
        *DRIVE_DAY_KEY,
        F.coalesce("in_base", F.lit(False)).alias("in_base"),
        *merged_cols,
    )


def _repartition_by_month(drive_days_df: DataFrame) -> DataFrame:
    """Rebalance by month, so that a small month is written as one file and a large one is split across tasks."""
    return drive_days_df.withColumn("month", month_start("day")).hint(
        "rebalance", "month"
    )
