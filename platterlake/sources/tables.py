"""Crash-safe Parquet tables for job state. For large tables of drive rows, see ``lakes``.

All three table types are plain Parquet directories, and each assumes a single writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from platterlake.functions.periods import month_start
from platterlake.sources import storage


def to_struct_type(schema: StructType | str) -> StructType:
    """Convert a DDL string to a ``StructType``, or return an existing ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the Spark optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(1).select(*null_columns).limit(0)


def get_nearby_months(df: DataFrame, days: int = 0) -> list[date]:
    """Return the months of each row's ``day`` and of the dates ``days`` before and after it, for partition pruning.

    The result is safe to collect because it has at most one entry per calendar month.
    """
    nearby_month = F.explode(
        F.array(
            *(month_start(F.date_add("day", offset)) for offset in {-days, 0, days})
        )
    )
    return [row[0] for row in df.select(nearby_month).distinct().collect()]


@dataclass(frozen=True)
class PartitionedTable:
    """A small table of counts or alerts, updated in place by overwriting whole partitions.

    Overwriting a partition with a result read from that same partition would lose data if the job failed
    mid-write. New partitions are therefore staged in a journal next to the table and marked ready, then copied
    into the table, after which the staged copy is removed. The next writer completes any interrupted copy.
    The journal also stores a marker for each applied change ID, which makes changes with an ID idempotent.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str | None = None

    @property
    def journal(self) -> str:
        return f"{self.path.rstrip('/')}_journal"

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        return (
            self._scan(self.path)
            if storage.exists(self.spark, self.path)
            else create_empty_df(self.spark, self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` must not be derived from this table."""
        self.finish()
        self._write(self._clustered(df), self.path, "static")

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Replace all rows whose keys match a row in ``updates_df``, and insert the remaining updates.

        Only the affected partitions are read and written, so the keys must determine the partition.
        Partition values are collected to the driver, so use a low-cardinality partition column such as a month.
        ``updates_df`` is evaluated more than once.
        """

        def merge(current_df: DataFrame) -> DataFrame:
            if self.partition_by:
                affected_partitions = [
                    row[0]
                    for row in updates_df.select(self.partition_by).distinct().collect()
                ]
                current_df = current_df.where(
                    F.col(self.partition_by).isin(affected_partitions)
                )
            join_condition = [
                F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys
            ]
            unchanged_df = current_df.alias("old").join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
            return self._clustered(unchanged_df.unionByName(updates_df))

        self.rewrite(merge)

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], change_id: str | None = None
    ) -> None:
        """Apply ``transform`` to the current rows and overwrite only the partitions present in its result.

        An unpartitioned table is overwritten in full. The table is left unchanged if ``transform`` or its
        query plan fails, or if ``change_id`` has already been applied.
        """
        if staging_dir := self.stage(transform, change_id):
            self.finish()
            staging_dir.remove()

    def stage(
        self, transform: Callable[[DataFrame], DataFrame], change_id: str | None
    ) -> storage.ManagedFolder | None:
        """Write the change to the journal and mark it ready. This is the first phase of ``rewrite``."""
        self.finish()
        if change_id and storage.exists(self.spark, self._receipt(change_id)):
            return None
        staging_dir = storage.ManagedFolder(self.spark, self.journal, "staged")
        try:
            self._write(transform(self.read()), f"{staging_dir.path}/rows", "static")
            storage.write_text(
                self.spark, f"{staging_dir.path}/change_id", change_id or ""
            )
        except Exception:
            staging_dir.remove()
            raise
        storage.write_marker(self.spark, f"{staging_dir.path}/ready-{staging_dir.name}")
        return staging_dir

    def finish(self) -> None:
        """Commit any staged change that is marked ready. This is the second phase of ``rewrite``."""
        for marker in storage.list_matching_names(
            self.spark, f"{self.journal}/staged-*/ready-*"
        ):
            staging_path = f"{self.journal}/{marker.removeprefix('ready-')}"
            if storage.exists(self.spark, f"{staging_path}/done"):
                continue
            if not self.partition_by or storage.list_matching_names(
                self.spark, f"{staging_path}/rows/{self.partition_by}=*"
            ):
                self._write(
                    self._scan(f"{staging_path}/rows"),
                    self.path,
                    "dynamic" if self.partition_by else "static",
                )
            if change_id := storage.read_text(self.spark, f"{staging_path}/change_id"):
                storage.write_marker(self.spark, self._receipt(change_id))
            storage.write_marker(self.spark, f"{staging_path}/done")

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each small partition is written as one file and large ones are split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def _receipt(self, change_id: str) -> str:
        return f"{self.journal}/applied/change-{quote(change_id, safe='')}"

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _write(self, df: DataFrame, path: str, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(path, partitionBy=self.partition_by)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID.

    Rewriting a batch overwrites its partitions, so replays are idempotent. With ``by_month``, the table is first
    partitioned by the month of each row's ``day``, so a lookup of recent rows lists and reads only the requested
    months. Those files are also sorted by ``day``, so a filter on it skips most of each file.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    by_month: bool = False

    def append(self, batch_id: int, df: DataFrame) -> None:
        df = df.select(*self._names()).withColumn("batch_id", F.lit(batch_id))
        partition_columns = ["batch_id"]
        if self.by_month:
            df = df.withColumn("month", month_start("day")).hint("rebalance", "month")
            df = df.sortWithinPartitions("month", "day")
            partition_columns.insert(0, "month")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_columns).parquet(self.path)

    def read(
        self, before: int | None = None, months: Collection[date] | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to batch IDs below ``before`` and to the given ``months``."""
        if months is None:
            paths = [self.path] if storage.exists(self.spark, self.path) else []
        else:
            existing_partitions = set(
                storage.list_matching_names(self.spark, f"{self.path}/month=*")
            )
            paths = [
                f"{self.path}/{name}"
                for name in sorted(existing_partitions & {f"month={m}" for m in months})
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        schema = StructType(list(to_struct_type(self.schema))).add(
            "batch_id", LongType()
        )
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        return df.select(*self._names())

    def _names(self) -> list[str]:
        return to_struct_type(self.schema).names


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with one row per key, where each batch writes only the rows it changes.

    Reads return the latest version of each key. Every ``batches_per_base`` batches, the deltas are compacted into
    a new base snapshot and their directories are reused. Two bases alternate, so one is always complete.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    batches_per_base: int = 16

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's changed rows. Replaying the batch overwrites them."""
        base, first_batch_id = self._base()
        if batch_id - first_batch_id >= self.batches_per_base:
            next_base = "odd" if base == "even" else "even"
            self._write(self.read(before=batch_id), f"base_{next_base}", batch_id - 1)
            storage.write_marker(
                self.spark, f"{self.path}/part=base_{next_base}/_{next_base}-{batch_id}"
            )
            first_batch_id = batch_id
        self._write(df, f"batch_{batch_id - first_batch_id}", batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table state just before batch ID ``before``."""
        (base, first_batch_id), columns = (
            self._base(),
            to_struct_type(self.schema).names,
        )
        slots = storage.list_numeric_suffixes(
            self.spark, f"{self.path}/part=batch_*", "_"
        )
        deltas_df = self._scan(
            [
                f"batch_{slot}"
                for slot in slots
                if before is None or first_batch_id + slot < before
            ]
        )
        deltas_df = deltas_df.where(F.col("batch_id") >= first_batch_id)
        latest_df = (
            deltas_df.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
            .select("row.*")
        )
        if not base:
            return latest_df
        unchanged_df = self._scan([f"base_{base}"]).join(
            deltas_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return latest_df.unionByName(unchanged_df.select(*columns))

    def _base(self) -> tuple[str | None, int]:
        """Return the name of the latest complete base snapshot and the first batch ID it does not include."""
        bases = [
            name[1:].split("-")
            for name in storage.list_matching_names(
                self.spark, f"{self.path}/part=base_*/_*-*"
            )
        ]
        return max(
            ((base, int(first_batch_id)) for base, first_batch_id in bases),
            key=lambda x: x[1],
            default=(None, 0),
        )

    def _scan(self, partitions: list[str]) -> DataFrame:
        schema = StructType(list(to_struct_type(self.schema))).add(
            "batch_id", LongType()
        )
        if not partitions:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/part={partition}" for partition in partitions)
        )

    def _write(self, df: DataFrame, partition: str, batch_id: int) -> None:
        versioned_df = df.select(
            *to_struct_type(self.schema).names,
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        versioned_df.write.mode("overwrite").parquet(f"{self.path}/part={partition}")
