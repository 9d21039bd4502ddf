"""Compact a lake's small or unsorted files into large ones, each holding one sorted date range."""

import math
from collections.abc import Callable, Collection, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from platterlake.functions.columns import isin_null_safe, named
from platterlake.functions.text import is_failure, is_non_empty, parse_date
from platterlake.operators.grouping import aggregate_by_key
from platterlake.operators.summaries import MEASURES
from platterlake.sources import storage
from platterlake.sources.lakes import Lake, sort_partitions_by_date, with_sort_date

MAX_FILE_BYTES = 128 << 20
SMALLEST_FILE_BYTES = 8 << 20
# A single task sorts each file. A value takes about 15 bytes in memory, regardless of its compression on disk.
SORTED_VALUES = 25_000_000

# Number of 64-bit words in the Bloom filter that finds duplicate candidates. This bounds the broadcast size.
_FILTER_WORDS = 1 << 19


def compact_lake(lake: Lake, file_bytes: int | None = None) -> None:
    """Compact each partition whose average file size is under a quarter of ``file_bytes``.

    The default is the largest size, within the limits above, that gives every core a file to write and lets a task sort
    one in memory. Every row is written once. The rewrite is atomic: a partition's old and new files are never visible
    together, and an interrupted run applies either all changes or none. Fails if rows are concurrently added to those
    partitions.
    """
    _rewrite_partitions(
        lake,
        file_bytes,
        lambda stats, target: stats.file_count > 1
        and stats.bytes / stats.file_count < target / 4,
    )


def cluster_lake(
    lake: Lake, file_bytes: int | None = None, tolerance: float = 2.0
) -> None:
    """Sort, as compaction does, each partition whose ``rows_spanned`` exceeds ``tolerance`` times its row count.

    A date filter can then skip nearly all non-matching rows. Files written by the lake itself are already sorted.
    """
    unclustered_df = get_date_layout_stats(lake).where(
        F.col("rows_spanned") > tolerance * F.col("row_count")
    )
    partition_values = {
        value for (value,) in unclustered_df.select(named(lake.partition_by)).collect()
    }
    _rewrite_partitions(lake, file_bytes, lambda stats, _: stats[0] in partition_values)


def get_date_layout_stats(lake: Lake) -> DataFrame:
    """Return each partition's ``row_count``, ``first_day``, ``last_day`` and data-skipping metric ``rows_spanned``.

    ``rows_spanned`` sums, over all files and days, the span from a day's first row in the file to its last, which is the
    number of rows scanned to fetch each day once. It equals ``row_count`` if days are contiguous. Only ``date`` is read.
    """
    partition_col = named(lake.partition_by).cast("string").alias(lake.partition_by)
    row_index = F.col("_metadata.row_index")
    spans_df = (
        lake.read()
        .groupBy(partition_col, "_metadata.file_name", parse_date("date").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            (F.max(row_index) - F.min(row_index) + 1).alias("rows_spanned"),
        )
    )
    return spans_df.groupBy(named(lake.partition_by)).agg(
        F.sum("row_count").alias("row_count"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("rows_spanned").alias("rows_spanned"),
    )


def overwrite_partitions(
    lake: Lake,
    df: DataFrame,
    partition_values: Sequence[str | None],
    change_ids: Collection[str] = (),
) -> None:
    """Overwrite the given partitions with sorted files of their rows in ``df``, which must be a filtered ``lake.read()``."""
    row_counts = _count_rows_by_partition(df, lake.partition_by, partition_values)
    max_rows = _max_rows_per_sort(df)
    files_per_partition = {
        value: math.ceil(row_counts.get(value, 1) / max_rows)
        for value in partition_values
    }
    with storage.scratch_folder(lake.spark, "compaction") as scratch_dir:
        lake.replace_partitions(
            _repartition_by_output_file(
                df, lake.partition_by, files_per_partition, scratch_dir
            ),
            partition_values,
            change_ids,
        )


def _rewrite_partitions(
    lake: Lake, file_bytes: int | None, needs_rewrite: Callable[[Row, float], bool]
) -> None:
    """Rewrite the partitions for which ``needs_rewrite`` holds, given their ``get_file_inventory`` row and target file size."""
    # Safe to collect: a lake has a bounded number of partitions.
    partition_stats = get_file_inventory(lake).collect()
    bytes_per_core = (
        sum(stats.bytes for stats in partition_stats)
        // lake.spark.sparkContext.defaultParallelism
    )
    max_size = file_bytes or min(
        max(bytes_per_core, SMALLEST_FILE_BYTES), MAX_FILE_BYTES
    )
    if not (
        target_sizes := {
            stats: max_size
            for stats in partition_stats
            if needs_rewrite(stats, max_size)
        }
    ):
        return
    df = lake.read()
    if not file_bytes and max_size > SMALLEST_FILE_BYTES:
        row_counts = _count_rows_by_partition(
            df, lake.partition_by, [stats[0] for stats in target_sizes]
        )
        max_rows = _max_rows_per_sort(df)
        sortable_sizes = {
            stats: stats.bytes * max_rows / row_counts.get(stats[0], 1)
            for stats in target_sizes
        }
        target_sizes = {
            stats: min(max(size, SMALLEST_FILE_BYTES), max_size)
            for stats, size in sortable_sizes.items()
        }
    if files_per_partition := {
        stats[0]: math.ceil(stats.bytes / target)
        for stats, target in target_sizes.items()
        if needs_rewrite(stats, target)
    }:
        with storage.scratch_folder(lake.spark, "compaction") as scratch_dir:
            lake.replace_partitions(
                _repartition_by_output_file(
                    df, lake.partition_by, files_per_partition, scratch_dir
                ),
                files_per_partition,
            )


def _max_rows_per_sort(df: DataFrame) -> int:
    return math.ceil(SORTED_VALUES / len(df.columns))


def _count_rows_by_partition(
    df: DataFrame, partition_by: str, partition_values: Sequence[str | None]
) -> dict[str | None, int]:
    partition_col = named(partition_by)
    return dict(
        df.where(isin_null_safe(partition_col, partition_values))
        .groupBy(partition_col.cast("string"))
        .count()
        .collect()
    )


def _repartition_by_output_file(
    df: DataFrame,
    partition_by: str,
    files_per_partition: dict[str | None, int],
    scratch_dir: str,
) -> DataFrame:
    """Repartition to one task per output file, splitting each lake partition by day into ranges of equal row count.

    Spark's range partitioning would scan all columns again for sampling and could split a small partition in two.
    Instead, rows per day are counted from the date column alone, and only for partitions that need several files.
    """
    partition_values = list(files_per_partition)
    file_counts = list(files_per_partition.values())
    *first_file_ids, total_files = accumulate(file_counts, initial=0)
    file_plan = pa.table(
        {
            "_value": pa.array(partition_values, pa.string()),
            "_files": file_counts,
            "_first_file": first_file_ids,
        }
    )

    partition_col = named(partition_by)
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    selected_df = with_sort_date(
        df.where(isin_null_safe(partition_col, partition_values)).withColumn(
            "_draw", salt
        )
    )
    planned_df = selected_df.join(
        F.broadcast(df.sparkSession.createDataFrame(file_plan)),
        partition_col.eqNullSafe(F.col("_value")),
    )
    output_file_id = F.col("_first_file")
    if multi_file_partitions := [
        value for value, count in files_per_partition.items() if count > 1
    ]:
        offsets_df = _compute_daily_row_offsets(
            selected_df.where(isin_null_safe(partition_col, multi_file_partitions)),
            partition_by,
        )
        offsets_df = storage.materialize(offsets_df, f"{scratch_dir}/days")
        join_condition = partition_col.eqNullSafe(F.col("_partition")) & F.col(
            "_day"
        ).eqNullSafe(F.col("_counted_day"))
        planned_df = planned_df.join(offsets_df, join_condition, "left")
        # The salt spreads a day's rows randomly over its offset range, so a skewed day is split across several files.
        relative_position = (F.col("_before") + F.pmod("_draw", "_rows")) / F.col(
            "_total"
        )
        output_file_id += F.coalesce(
            F.floor(relative_position * F.col("_files")), F.lit(0)
        )
    repartitioned_df = planned_df.repartitionById(
        total_files, output_file_id.cast("int")
    ).select(*map(named, df.columns), "_day")
    return sort_partitions_by_date(repartitioned_df, partition_by)


def _compute_daily_row_offsets(df: DataFrame, partition_by: str) -> DataFrame:
    """Return the row count (``_rows``), start offset (``_before``) and partition ``_total`` per partition and day."""
    keys = named(partition_by).alias("_partition"), F.col("_day").alias("_counted_day")
    daily_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    window = Window.partitionBy("_partition")
    running_total = F.sum("_rows").over(
        window.orderBy(F.asc_nulls_last("_counted_day"))
    )
    return daily_counts_df.withColumns(
        {
            "_before": running_total - F.col("_rows"),
            "_total": F.sum("_rows").over(window),
        }
    )


def get_file_inventory(lake: Lake) -> DataFrame:
    """Return each partition's ``file_count`` and ``bytes`` without opening any file."""
    aggs = F.count("*").alias("file_count"), F.sum("bytes").alias("bytes")
    return lake.files().groupBy(named(lake.partition_by)).agg(*aggs)


def summarise_partitions(
    df: DataFrame, files: DataFrame, partition_by: str = "source_archive"
) -> DataFrame:
    """Return each partition's row count, distinct row count, measures and file count. Compaction changes only the last."""
    measure_conditions = (is_non_empty("serial_number"), is_failure())
    totals_df = df.groupBy(partition_by).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in zip(MEASURES, measure_conditions)
        ),
    )
    occurrences_df = (
        _find_duplicate_candidates(df)
        .groupBy(*map(named, df.columns))
        .agg(F.count("*").alias("_copies"))
    )
    duplicate_counts_df = occurrences_df.groupBy(
        named(partition_by).alias("_partition")
    ).agg(F.sum(F.col("_copies") - 1).alias("_surplus"))
    distinct_rows = F.col("row_count") - F.coalesce("_surplus", F.lit(0))
    summary_df = totals_df.join(
        duplicate_counts_df, named(partition_by).eqNullSafe(F.col("_partition")), "left"
    )
    summary_df = summary_df.select(
        partition_by, "row_count", distinct_rows.alias("distinct_rows"), *MEASURES
    )
    join_condition = summary_df[partition_by].eqNullSafe(files[partition_by])
    return summary_df.join(files, join_condition).select(summary_df["*"], "file_count")


def _find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return all duplicated rows, plus a few false positives. Only row hashes are shuffled.

    Each repeated hash sets one bit in a Bloom filter. The caller compares full rows, so collisions are harmless.
    """

    def word_index(digest: Column) -> Column:
        return F.pmod(F.shiftright(digest, 6), F.lit(_FILTER_WORDS))

    def bit_mask(digest: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(digest, F.lit(64)).cast("int")
        )

    row_hash = F.xxhash64(*map(named, df.columns))
    digest_col = F.col("_digest")
    with storage.scratch_folder(df.sparkSession, "digests") as scratch_dir:
        digests_df = storage.materialize(
            df.select(row_hash.alias("_digest")), f"{scratch_dir}/digests"
        )
        duplicate_digests_df = aggregate_by_key(
            digests_df, ["_digest"], F.count("*").alias("copies")
        ).where(F.col("copies") > 1)
        bloom_filter_df = duplicate_digests_df.groupBy(
            word_index(digest_col).alias("_word")
        ).agg(F.bit_or(bit_mask(digest_col)).alias("_bits"))
        bloom_filter_df = storage.materialize(bloom_filter_df)
    joined_df = df.withColumn("_digest", row_hash).join(
        F.broadcast(bloom_filter_df), word_index(digest_col) == F.col("_word")
    )
    return joined_df.where(F.col("_bits").bitwiseAND(bit_mask(digest_col)) != 0).select(
        *map(named, df.columns)
    )
