"""Detect drive-days whose sensor readings are outliers for their drive model."""

from datetime import date
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.sensors import log_count
from platterlake.operators.reports import (
    DRIVE_DAY_KEY,
    aggregate_by_drive_day,
    get_valid_reports,
)
from platterlake.sources import storage

# Reallocated sectors, pending sectors and temperature.
FEATURE_COLUMNS = ("smart_5_raw", "smart_197_raw", "smart_194_raw")
# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27
# Added to every variance so that a change in a previously constant feature does not get an infinite score.
VARIANCE_FLOOR = 0.01


def _units(raw: DataFrame) -> DataFrame:
    """Build one feature vector ``x0, x1, x2`` per drive, day and model with a temperature reading."""
    reports = get_valid_reports(raw.dropna(subset="model"))
    drive_days = aggregate_by_drive_day(
        reports, *(F.max(name).alias(name) for name in FEATURE_COLUMNS), by=("model",)
    )
    features = (
        log_count(name).alias(f"x{i}") for i, name in enumerate(FEATURE_COLUMNS)
    )
    return drive_days.where(F.col("smart_194_raw") >= 0).select(
        *DRIVE_DAY_KEY, "model", *features
    )


def fit_baselines(raw: DataFrame, before: date, min_samples: int = 100) -> DataFrame:
    """Compute feature means ``mean<i>`` and covariances ``cov<i><j>`` for each model with enough history."""
    dims = range(len(FEATURE_COLUMNS))
    means = [F.avg(f"x{i}").alias(f"mean{i}") for i in dims]
    covariances = [
        (F.covar_pop(f"x{i}", f"x{j}") + (VARIANCE_FLOOR if i == j else 0.0)).alias(
            f"cov{i}{j}"
        )
        for i, j in combinations_with_replacement(dims, 2)
    ]
    history = _units(raw.where(F.col("date") < before.isoformat()))
    baselines = history.groupBy("model").agg(
        F.count("*").alias("units"), *means, *covariances
    )
    return baselines.where(F.col("units") >= min_samples)


def score_drive_days(raw: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each drive-day's ``score``: its squared Mahalanobis distance from its model's baseline.

    Given the Cholesky factor L of the covariance matrix, the score is the squared norm of the solution of
    L z = x - mean. L is computed once per model, so each row only needs forward substitution.
    """
    dims = range(len(FEATURE_COLUMNS))
    for j, i in combinations_with_replacement(dims, 2):
        residual = F.col(f"cov{j}{i}") - sum(
            F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)
        )
        baselines = baselines.withColumn(
            f"l{i}{j}", F.sqrt(residual) if i == j else residual / F.col(f"l{j}{j}")
        )
    features = _units(raw).join(baselines, "model")
    for i in dims:
        residual = (
            F.col(f"x{i}")
            - F.col(f"mean{i}")
            - sum(F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i))
        )
        features = features.withColumn(f"z{i}", residual / F.col(f"l{i}{i}"))
    return features.select(
        *DRIVE_DAY_KEY,
        "model",
        sum(F.col(f"z{i}") * F.col(f"z{i}") for i in dims).alias("score"),
    )


def sensor_anomalies(
    raw: DataFrame, since: date, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return drive-days on or after ``since`` that score above ``threshold`` against baselines fit on earlier data."""
    baselines = storage.materialize(fit_baselines(raw, since))
    return score_drive_days(
        raw.where(F.col("date") >= since.isoformat()), baselines
    ).where(F.col("score") > threshold)
