"""Survival analysis of drive lifetimes. Drives that had not failed by their last report are right-censored."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.operators.drives import count_service_durations
from platterlake.operators.reports import get_valid_reports

_WEIBULL_SCHEMA = (
    "model string, drives bigint, failures bigint, shape double, scale_days double"
)
_LOG_SHAPE_RANGE = (-20.0, 30.0)
_BISECTION_ITERATIONS = 60


def estimate_survival_curves(raw: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each model at every ``duration``, in days, at which a drive failed."""
    at_risk_window = Window.partitionBy("model").orderBy(F.desc("duration"))
    risk_table = (
        count_service_durations(get_valid_reports(raw))
        .select(
            "model",
            "duration",
            F.sum("drives").over(at_risk_window).alias("at_risk"),
            "failures",
        )
        .where(F.col("failures") > 0)
    )
    survival_window = Window.partitionBy("model").orderBy("duration")
    return risk_table.withColumn(
        "survival",
        F.product(1 - F.col("failures") / F.col("at_risk")).over(survival_window),
    )


def fit_weibull_by_model(raw: DataFrame, min_failures: int = 3) -> DataFrame:
    """Fit a Weibull distribution by maximum likelihood for each model, and fleet-wide in a row with a null ``model``.

    A ``shape`` below 1 indicates early failures, and above 1 wear-out. A group is only fitted if it has at least
    ``min_failures`` failures, not all at the same duration.
    """
    group_keys = F.array_distinct(F.array("model", F.lit(None)))
    durations = (
        count_service_durations(get_valid_reports(raw))
        .withColumn("model", F.explode(group_keys))
        .groupBy("model", "duration")
        .agg(F.sum("drives").alias("drives"), F.sum("failures").alias("failures"))
    )
    model_window = Window.partitionBy("model")
    is_fittable = (F.sum("failures").over(model_window) >= min_failures) & (
        F.count_if(F.col("failures") > 0).over(model_window) > 1
    )
    # Each group has one row per duration, so its size in pandas is bounded by the number of days in the dataset.
    fits = (
        durations.withColumn("fittable", is_fittable)
        .where("fittable")
        .groupBy("model")
        .applyInPandas(_fit_weibull_group, _WEIBULL_SCHEMA)
    )
    return fits.withColumn(
        "median_days",
        F.col("scale_days") * F.pow(F.log(F.lit(2.0)), 1 / F.col("shape")),
    )


def _fit_weibull_group(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("duration")
    duration, drives, failures = (
        counts[name].to_numpy(float) for name in ("duration", "drives", "failures")
    )
    # Normalize by the longest duration to avoid overflow: no power exceeds 1, however large the shape.
    log_time = np.log(duration / duration[-1])
    mean_log_failure_time = np.average(log_time, weights=failures)

    # The scale has a closed form given the shape, and the profile likelihood's derivative is decreasing, so bisect.
    low, high = _LOG_SHAPE_RANGE
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        shape = np.exp(middle)
        weights = drives * np.exp(shape * log_time)
        if 1 / shape + mean_log_failure_time > np.average(log_time, weights=weights):
            low = middle
        else:
            high = middle
    scale = duration[-1] * (weights.sum() / failures.sum()) ** (1 / shape)
    return pd.DataFrame(
        [(*key, counts["drives"].sum(), counts["failures"].sum(), shape, scale)]
    )
