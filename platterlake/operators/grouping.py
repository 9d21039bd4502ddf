"""Aggregation over high-cardinality keys with bounded memory per task.

Spark partially aggregates each input split before the shuffle. If nearly every key is unique, that saves
nothing, and the task holds a whole Parquet split, millions of rows, in a hash table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.functions.columns import ColumnOrName, column

ROWS_PER_TASK = 500_000
_NUM_HASH_BUCKETS = 4096


def aggregate_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], *aggs: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggs)`` in tasks of about ``ROWS_PER_TASK`` rows.

    The rows are counted eagerly and then repartitioned by the first key, so a window over that key needs no further
    shuffle. Skewed keys with too many rows for one task skip the repartition and use map-side partial aggregation.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggs)

    bucket = F.pmod(F.xxhash64(column(keys[0])), F.lit(_NUM_HASH_BUCKETS))
    bucket_counts = {} if df.isStreaming else dict(df.groupBy(bucket).count().collect())
    if (total_rows := sum(bucket_counts.values())) <= ROWS_PER_TASK:
        return aggregate(df)
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if not (
        skewed_buckets := [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > ROWS_PER_TASK + 2 * total_rows / _NUM_HASH_BUCKETS
        ]
    ):
        return aggregate(df.repartition(num_partitions, keys[0]))
    is_skewed = bucket.isin(skewed_buckets)
    return aggregate(df.where(~is_skewed).repartition(num_partitions, keys[0])).union(
        aggregate(df.where(is_skewed))
    )
