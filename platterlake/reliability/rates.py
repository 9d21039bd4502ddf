"""Annualized failure rates (``afr``, in percent) by model, hardware, location, age and temperature.

All rates count distinct drive-days, so duplicate rows do not affect the results.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.columns import non_negative_or_null
from platterlake.functions.rates import (
    AFR_SCALE_FACTOR,
    annualized_failure_rate,
    wilson_bounds,
)
from platterlake.functions.sensors import celsius
from platterlake.operators.calendar import day_window
from platterlake.operators.reports import (
    SERIAL,
    exposure_aggs,
    aggregate_by_drive_day,
    aggregate_by_drive_month,
    get_valid_reports,
)

HALF_YEAR_HOURS = 4380


def compute_model_rates(raw: DataFrame) -> DataFrame:
    """Compute each model's failure rate with its 95% Wilson confidence interval."""
    model_totals = (
        aggregate_by_drive_month(get_valid_reports(raw), by=("model",))
        .groupBy("model")
        .agg(F.count_distinct(SERIAL).alias("drives"), *exposure_aggs())
    )
    lower_bound, upper_bound = wilson_bounds("failures", "days_observed")
    return model_totals.withColumns(
        {
            "afr": annualized_failure_rate(),
            "afr_low": AFR_SCALE_FACTOR * lower_bound,
            "afr_high": AFR_SCALE_FACTOR * upper_bound,
        }
    )


def rank_models_by_quarter(raw: DataFrame, min_days: int = 90) -> DataFrame:
    """Rank models with at least ``min_days`` drive-days in each quarter by ascending failure rate.

    ``lifetime_afr`` covers all of the model's drive-days up to the end of the quarter.
    """
    quarterly_totals = (
        aggregate_by_drive_month(
            get_valid_reports(raw).dropna(subset="model"), by=("model",)
        )
        .groupBy(
            F.year("month").alias("year"), F.quarter("month").alias("quarter"), "model"
        )
        .agg(*exposure_aggs())
    )
    cumulative_window = Window.partitionBy("model").orderBy("year", "quarter")
    lifetime_afr = annualized_failure_rate(
        F.sum("failures").over(cumulative_window),
        F.sum("days_observed").over(cumulative_window),
    )
    quarterly_rates = quarterly_totals.withColumns(
        {"afr": annualized_failure_rate(), "lifetime_afr": lifetime_afr}
    )
    rank = F.rank().over(Window.partitionBy("year", "quarter").orderBy("afr"))
    return quarterly_rates.where(F.col("days_observed") >= min_days).withColumn(
        "afr_rank", rank
    )


def compute_catalog_rates(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute failure rates and failed-drive cost by media type and capacity. Models not in the catalog share a row."""
    model_totals = (
        aggregate_by_drive_month(get_valid_reports(raw), by=("model",))
        .groupBy("model")
        .agg(*exposure_aggs())
    )
    enriched = model_totals.join(
        catalog.withColumn("listed", F.lit(True)), "model", "left"
    ).fillna({"listed": False, "price_cents": 0})
    return enriched.groupBy("listed", "media", "rated_gb").agg(
        F.count("model").alias("models"),
        F.sum("days_observed").alias("days_observed"),
        F.sum("failures").alias("failures"),
        annualized_failure_rate(F.sum("failures"), F.sum("days_observed")).alias("afr"),
        F.sum(F.col("failures") * F.col("price_cents")).alias("loss_cents"),
    )


def compute_datacenter_ratios(raw: DataFrame) -> DataFrame:
    """Compute each datacenter's ratio of observed failures to those ``expected`` at its models' fleet-wide rates."""
    keys = ("model", "datacenter")
    totals = (
        aggregate_by_drive_month(get_valid_reports(raw).dropna(subset=keys), by=keys)
        .groupBy(*keys)
        .agg(*exposure_aggs())
    )
    model_window = Window.partitionBy("model")
    model_rate = F.sum("failures").over(model_window) / F.sum("days_observed").over(
        model_window
    )
    datacenters = (
        totals.withColumn("expected", model_rate * F.col("days_observed"))
        .groupBy("datacenter")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("days_observed", "failures", "expected")
            )
        )
    )
    return datacenters.withColumn("ratio", F.try_divide("failures", "expected"))


def compute_age_curve(raw: DataFrame, band_hours: int = HALF_YEAR_HOURS) -> DataFrame:
    """Compute the failure rate by ``age_band``: power-on hours bucketed by ``band_hours``, or null if unknown."""
    age_band = F.call_function(
        "div", F.max(non_negative_or_null("smart_9_raw")), F.lit(band_hours)
    )
    band_totals = (
        aggregate_by_drive_day(get_valid_reports(raw), age_band.alias("age_band"))
        .groupBy("age_band")
        .agg(
            F.count_distinct(SERIAL).alias("drives"),
            F.count("*").alias("days_observed"),
            F.count_if("failed").alias("failures"),
        )
    )
    return band_totals.withColumn("afr", annualized_failure_rate())


def compute_temperature_rates(
    raw: DataFrame, lookback_days: int = 7, band_celsius: int = 5
) -> DataFrame:
    """Compute the failure rate by mean drive temperature over the preceding days, with a null band if unknown.

    The current day is excluded because the failure itself may cause a drive to run hot.
    """
    drive_days = aggregate_by_drive_day(
        get_valid_reports(raw), F.max(celsius()).alias("celsius")
    )
    avg_temperature = F.avg("celsius").over(
        day_window(-lookback_days, -1, within=[SERIAL])
    )
    band_totals = (
        drive_days.withColumn(
            "band_celsius",
            (F.floor(avg_temperature / band_celsius) * band_celsius).cast("int"),
        )
        .groupBy("band_celsius")
        .agg(
            F.count("*").alias("days_observed"), F.count_if("failed").alias("failures")
        )
    )
    return band_totals.withColumn("afr", annualized_failure_rate())
