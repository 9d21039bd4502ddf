"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.sources import storage

_SKETCH_ACCURACY = 20_000
# Ten times the sketch's rank error on either side, so the bounds are guaranteed to contain the middle values.
_QUANTILE_MARGIN = 10 / _SKETCH_ACCURACY


def aggregate_with_exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, *extra_aggs: Column
) -> DataFrame:
    """Group by non-null keys and compute the exact ``median`` of ``value_column``, along with ``extra_aggs``.

    Spark's ``median`` collects a group's distinct values in one task. Here a quantile sketch first finds bounds
    around the median. Clamping the values to those bounds preserves the median and leaves about a thousandth of
    the distinct values. ``df`` is read twice, so it should be materialized.
    """
    bounds = F.percentile_approx(
        value_column, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _SKETCH_ACCURACY
    )
    group_bounds = storage.materialize(df.groupBy(*keys).agg(bounds.alias("bracket")))
    low = F.col("bracket")[0]
    high = F.col("bracket")[1]
    clamped = (
        F.when(F.col(value_column) < low, low)
        .when(F.col(value_column) > high, high)
        .otherwise(F.col(value_column))
    )
    return (
        df.join(group_bounds, list(keys))
        .groupBy(*keys)
        .agg(F.median(clamped).alias("median"), *extra_aggs)
    )
