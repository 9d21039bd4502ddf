"""Rank the top-scoring rows when they are too many for one task but too few to justify sorting the full dataset.

A quantile sketch estimates lower and upper bounds for the cutoff score. Exact counts of the rows above and within those
bounds either confirm them or cause them to be widened. Only rows within the bounds are sorted to locate the cutoff.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterlake.sources import storage

_MARGIN_GROWTH_FACTOR = 4
# monotonically_increasing_id() stores the row's index within its partition in this many low bits, and the partition ID
# in the bits above.
_ROW_INDEX_BITS = 33


class CutoffBounds(NamedTuple):
    """Inclusive ``low`` and ``high`` bounds on the cutoff score, and the number of rows ``above`` the upper bound."""

    low: int
    high: int
    above: int


def rank_top_fraction(
    df: DataFrame,
    fraction: float,
    *,
    is_eligible: Column,
    ties: list[Column],
    sketch_accuracy: int = 10_000,
) -> DataFrame:
    """Return all rows, adding a 1-based ``rank`` for the top ``fraction`` of eligible rows by ``score``.

    The number of ranked rows is rounded down, ties are broken by ``ties``, and all other rows get a null rank. ``df``
    is read several times, so it should be materialized. ``sketch_accuracy`` affects performance but never the result.
    """
    eligible_df = df.where(is_eligible)
    null_rank = F.lit(None).cast("bigint")
    eligible_count = eligible_df.count()
    if not (top_k := math.floor(Fraction(str(fraction)) * eligible_count)):
        return df.withColumn("rank", null_rank)

    bounds = find_cutoff_bounds(eligible_df, top_k, eligible_count, sketch_accuracy)
    score = F.col("score")
    sort_cols = [score.desc(), *ties]
    within_bounds_df = _with_global_rank(
        eligible_df.where(score.between(bounds.low, bounds.high)), sort_cols
    )
    rank = bounds.above + F.col("rank")
    within_bounds_df = within_bounds_df.withColumn("rank", F.when(rank <= top_k, rank))
    # Rows above the upper bound are always selected. They are sorted only to assign ranks.
    above_bounds_df = _with_global_rank(
        eligible_df.where(score > bounds.high), sort_cols
    )
    unranked_df = df.where(
        ~is_eligible.eqNullSafe(True) | (score < bounds.low)
    ).withColumn("rank", null_rank)
    return above_bounds_df.unionByName(within_bounds_df).unionByName(unranked_df)


def find_cutoff_bounds(
    df: DataFrame, top_k: int, row_count: int, accuracy: int, margin: float = 0.0005
) -> CutoffBounds:
    """Find bounds on the ``top_k``-th highest of ``row_count`` scores, with a quantile ``margin`` on each side."""
    score = F.col("score")
    cutoff_quantile = 1 - top_k / row_count
    margin += 1 / row_count
    while True:
        low = cutoff_quantile - margin
        high = cutoff_quantile + margin
        low, high = df.agg(
            F.percentile_approx(score, low, accuracy) if low > 0 else F.min(score),
            F.percentile_approx(score, high, accuracy) if high < 1 else F.max(score),
        ).first()
        num_above_high, num_at_least_low = (
            df.where(score >= low).agg(F.count_if(score > high), F.count("*")).first()
        )
        if num_above_high < top_k <= num_at_least_low:
            return CutoffBounds(low, high, num_above_high)
        margin *= _MARGIN_GROWTH_FACTOR


def _with_global_rank(df: DataFrame, sort_cols: list[Column]) -> DataFrame:
    """Add a global ``rank`` by ``sort_cols``, using a range-partitioned sort and cumulative partition row counts."""
    sorted_df = df.orderBy(*sort_cols).select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")
    )
    sorted_df = storage.materialize(sorted_df).withColumn(
        "part", F.shiftright("id", _ROW_INDEX_BITS)
    )
    # The unpartitioned window is cheap because it sees only one row per sort partition.
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets_df = F.broadcast(
        sorted_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("before"))
    )
    rank = F.col("before") + F.col("id") % (1 << _ROW_INDEX_BITS) + 1
    return sorted_df.join(offsets_df, "part").select("row.*", rank.alias("rank"))
