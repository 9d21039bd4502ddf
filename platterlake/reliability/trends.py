"""Failure trends over time. These use the daily summary's measures, so duplicate rows are counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.rates import annualized_failure_rate
from platterlake.operators.calendar import day_window
from platterlake.operators.summaries import (
    MEASURES,
    compute_brand_counts,
    filter_dated_counts,
    compute_partial_counts,
)


def compute_rolling_brand_rates(raw: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each brand's counts and annualized rate over the trailing ``window_days``, for each day with data."""
    trailing_window = day_window(1 - window_days, 0, within=["brand"])
    totals = filter_dated_counts(compute_brand_counts(raw)).select(
        "brand",
        "day",
        *(F.sum(name).over(trailing_window).alias(name) for name in MEASURES)
    )
    return totals.withColumn(
        "afr", annualized_failure_rate("drive_failures", "drive_count")
    )


def detect_spike_days(
    raw: DataFrame,
    baseline_days: int = 28,
    min_score: float = 3.0,
    min_failures: int = 2,
) -> DataFrame:
    """Find days whose failures are more than ``min_score`` Poisson standard deviations above the trailing baseline."""
    baseline_window = day_window(-baseline_days, -1)
    baseline_rate = F.try_divide(
        F.sum("drive_failures").over(baseline_window),
        F.sum("drive_count").over(baseline_window),
    )
    daily_counts = filter_dated_counts(compute_partial_counts(raw)).withColumn(
        "expected", baseline_rate * F.col("drive_count")
    )
    scored = daily_counts.withColumn(
        "score",
        F.try_divide(F.col("drive_failures") - F.col("expected"), F.sqrt("expected")),
    )
    return scored.where(
        (F.col("drive_failures") >= min_failures) & (F.col("score") > min_score)
    )
