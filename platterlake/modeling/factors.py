"""Estimate the separate effects of model, datacenter and age on the failure rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.sensors import HOURS_PER_YEAR
from platterlake.modeling.poisson import fit_rates
from platterlake.operators.reports import (
    exposure_aggs,
    aggregate_by_drive_month,
    get_valid_reports,
)
from platterlake.sources import storage

_FACTORS = ("model", "datacenter", "age")


def fit_rate_factors(raw: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate each factor level's ``rate_ratio``: its failure rate multiplier, controlling for the other factors.

    Age is in whole years of power-on time. ``penalty`` shrinks the ratios of levels with few failures towards 1.
    """
    reports = get_valid_reports(
        raw.dropna(subset=["model", "datacenter"]).where(F.col("smart_9_raw") >= 0)
    )
    reports_with_age = reports.withColumn(
        "age", F.call_function("div", F.col("smart_9_raw"), F.lit(HOURS_PER_YEAR))
    )
    cells = (
        aggregate_by_drive_month(reports_with_age, by=_FACTORS)
        .groupBy(*_FACTORS)
        .agg(*exposure_aggs())
    )
    cells = storage.materialize(cells.withColumn("age", F.col("age").cast("string")))
    fit = fit_rates(cells, dict.fromkeys(_FACTORS, penalty))
    return fit.effects.select(
        "factor",
        "level",
        "days_observed",
        "failures",
        F.exp("effect").alias("rate_ratio"),
    )
