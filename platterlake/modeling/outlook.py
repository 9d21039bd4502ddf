"""Forecast failures and remaining life for in-service drives.

Both forecasts use one hazard model trained on historical snapshots. Each in-service drive is snapshotted every
30 days going back from the as-of date, then followed for six months. The daily hazard is fitted as a product of
effects for drive model, age, temperature, warning level and forecast horizon. The horizon is included because a
warning is highly predictive for the next few weeks but much less so for the next year.
The model cannot predict events that cause many healthy drives to fail at once.
"""

import math
import statistics
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.columns import most_frequent, non_negative_or_null
from platterlake.functions.sensors import (
    HOURS_PER_YEAR,
    TREND_WINDOW_DAYS,
    SECTOR_COUNTERS,
    celsius,
    count_or_zero,
)
from platterlake.modeling.poisson import RateFit, fit_rates
from platterlake.operators.drives import RETIRED_AFTER_DAYS, get_first_failures
from platterlake.operators.reports import SERIAL, first_failed_day, get_valid_reports
from platterlake.sources import storage

PERIOD_DAYS = 30
# The hazard is piecewise constant over these intervals of days ahead. The last one is extrapolated indefinitely.
HORIZON_INTERVALS = ((0, 15), (15, 45), (45, 91), (91, 182))
# Stable error counts carry little risk, so the warning level is based on their increase over the last week.
# It is 0 with no errors and 1 with any, plus one for each of these thresholds that the increase reaches.
WARNING_INCREASE_THRESHOLDS = (1, 4, 16, 48)

# Drive models get the strongest shrinkage towards the mean, since there are many and each failure is counted in
# several snapshots.
_PENALTIES = {
    "make": 20.0,
    "age": 5.0,
    "warmth": 20.0,
    "warning": 0.5,
    "span": 0.5,
    "warning_span": 2.0,
}
_INFANT_HOURS = HOURS_PER_YEAR // 4
_MAX_AGE_YEARS = 10
_TEMPERATURE_BIN_CELSIUS = 5


@dataclass(frozen=True)
class HazardForecast:
    """In-service ``drives`` with a daily ``hazard_<n>`` per horizon interval, and the daily retirement rate."""

    drives: DataFrame
    retirement_rate: float

    def failure_chance(self, days: int, retiring: bool) -> Column:
        """Return the probability of failure within ``days``. If ``retiring``, retirement is a competing risk."""
        probability, survival = F.lit(0.0), F.lit(1.0)
        for hazard, start, end in _get_hazard_intervals():
            if start < days:
                total_hazard = hazard + (self.retirement_rate if retiring else 0.0)
                interval_survival = F.exp(total_hazard * (start - min(end, days)))
                probability += (
                    survival * (1 - interval_survival) * hazard / total_hazard
                )
                survival *= interval_survival
        return probability

    def life_quantile(self, quantile: float) -> Column:
        """Return the given quantile of a drive's time to failure in days, assuming no retirement."""
        remaining_hazard = F.lit(-math.log(1 - quantile))
        candidates = []
        for hazard, start, end in _get_hazard_intervals():
            days = start + remaining_hazard / hazard
            candidates.append(F.when(days <= end, days))
            remaining_hazard -= hazard * (end - start)
        return F.coalesce(*candidates)


def _get_hazard_intervals() -> list[tuple[Column, int, float]]:
    intervals = [*HORIZON_INTERVALS[:-1], (HORIZON_INTERVALS[-1][0], math.inf)]
    return [
        (F.col(f"hazard_{i}"), start, end) for i, (start, end) in enumerate(intervals)
    ]


def fit_hazard_forecast(
    raw: DataFrame, as_of: date, silent_days: int = RETIRED_AFTER_DAYS - 1
) -> HazardForecast:
    """Fit the hazard model on rows dated up to ``as_of``, and score the drives in service on that day.

    A drive is in service if it has not failed and last reported at most ``silent_days`` before ``as_of``: by
    default, within the seven days ending on ``as_of``.
    """
    history = get_valid_reports(raw.where(F.col("date") <= as_of.isoformat()))
    snapshots = storage.materialize(_build_drive_snapshots(history, as_of, silent_days))
    cells = storage.materialize(_aggregate_outcomes(snapshots, as_of))
    fit = fit_rates(cells, _PENALTIES)
    retirements, days = cells.agg(F.sum("retirements"), F.sum("days_observed")).first()
    return HazardForecast(
        _with_hazards(snapshots.where(F.col("on_day") == as_of), fit),
        retirements / days if days else 0.0,
    )


def _build_drive_snapshots(
    reports: DataFrame, as_of: date, silent_days: int
) -> DataFrame:
    """Build a snapshot of each drive on the last day (``on_day``) of every period, if it was still in service."""
    days_to_snapshot = F.datediff(F.lit(as_of), "day") % PERIOD_DAYS
    on_day = F.date_add("day", days_to_snapshot).alias("on_day")
    recent_readings = {
        name: F.when(days_to_snapshot < TREND_WINDOW_DAYS, F.col(name))
        for name in SECTOR_COUNTERS
    }
    max_aggs = [
        F.max(reading).alias(f"{name}_high")
        for name, reading in recent_readings.items()
    ]
    min_aggs = [
        F.min(reading).alias(f"{name}_low") for name, reading in recent_readings.items()
    ]
    by_model = storage.materialize(
        reports.groupBy(SERIAL, "model", on_day).agg(
            F.count("*").alias("row_count"),
            F.max("day").alias("seen_until"),
            first_failed_day(),
            F.max(non_negative_or_null("smart_9_raw")).alias("hours"),
            F.sum(celsius()).alias("degrees"),
            F.count(celsius()).alias("temperatures"),
            *max_aggs,
            *min_aggs,
        )
    )
    models = (
        by_model.groupBy(SERIAL, "model")
        .agg(F.sum("row_count").alias("row_count"))
        .groupBy(SERIAL)
        .agg(most_frequent("model", "row_count").alias("model"))
    )
    periods = by_model.groupBy(SERIAL, "on_day").agg(
        F.max("seen_until").alias("seen_until"),
        F.min("failed_day").alias("failed_day"),
        F.max("hours").alias("hours"),
        F.floor(
            F.try_divide(
                F.sum("degrees"), F.sum("temperatures") * _TEMPERATURE_BIN_CELSIUS
            )
        ).alias("warmth"),
        sum(count_or_zero(F.max(f"{name}_high")) for name in SECTOR_COUNTERS).alias(
            "errors"
        ),
        sum(count_or_zero(F.min(f"{name}_low")) for name in SECTOR_COUNTERS).alias(
            "errors_before"
        ),
    )

    drive_window = Window.partitionBy(SERIAL)
    hours = F.col("hours")
    error_increase = F.col("errors") - F.col("errors_before")
    years = F.least(F.floor(hours / HOURS_PER_YEAR), F.lit(_MAX_AGE_YEARS)).cast(
        "string"
    )
    warnings = [
        F.col("errors") > 0,
        *(error_increase >= threshold for threshold in WARNING_INCREASE_THRESHOLDS),
    ]
    snapshots = periods.join(models, SERIAL).select(
        SERIAL,
        "model",
        "on_day",
        (F.datediff("on_day", "seen_until") <= silent_days).alias("reporting"),
        F.max("seen_until").over(drive_window).alias("last_day"),
        F.min("failed_day").over(drive_window).alias("failed_day"),
        F.coalesce("model", F.lit("")).alias("make"),
        F.when(hours.isNull(), "unknown")
        .when(hours < _INFANT_HOURS, "new")
        .otherwise(years)
        .alias("age"),
        F.coalesce(F.col("warmth").cast("string"), F.lit("unknown")).alias("warmth"),
        sum(warning.cast("int") for warning in warnings).alias("warning_level"),
    )
    not_yet_failed = F.col("failed_day").isNull() | (
        F.col("failed_day") > F.col("on_day")
    )
    return snapshots.where(F.col("reporting") & not_yet_failed).drop("reporting")


def _interval_factor_levels(interval: Column) -> dict[str, Column]:
    warning = F.col("warning_level").cast("string")
    interval = interval.cast("string")
    return {
        "warning": warning,
        "span": interval,
        "warning_span": F.concat_ws("/", warning, interval),
    }


def _aggregate_outcomes(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Aggregate days at risk, failures and retirements after each snapshot, by factor level and horizon interval."""
    failed = F.col("failed_day").isNotNull()
    retired = ~failed & (F.datediff(F.lit(as_of), "last_day") > RETIRED_AFTER_DAYS)
    # A retired drive last seen just before ``on_day`` still counted as in service, so it exits one day later.
    days_at_risk = F.greatest(
        F.datediff(F.coalesce("failed_day", "last_day"), "on_day"), retired.cast("int")
    )
    intervals = F.array(
        *(
            F.struct(F.lit(start).alias("start"), F.lit(end).alias("end"))
            for start, end in HORIZON_INTERVALS
        )
    )
    outcomes = snapshots.withColumns(
        {"failed": failed, "retired": retired, "served": days_at_risk}
    )
    outcomes = outcomes.select("*", F.posexplode(intervals).alias("number", "days"))
    ends_in_interval = F.col("served") <= F.col("days.end")
    return (
        outcomes.where(F.col("served") > F.col("days.start"))
        .withColumns(_interval_factor_levels(F.col("number")))
        .groupBy(*_PENALTIES)
        .agg(
            F.sum(F.least("served", "days.end") - F.col("days.start")).alias(
                "days_observed"
            ),
            F.count_if(F.col("failed") & ends_in_interval).alias("failures"),
            F.count_if(F.col("retired") & ends_in_interval).alias("retirements"),
        )
    )


def _with_hazards(drives: DataFrame, fit: RateFit) -> DataFrame:
    """Add a hazard column per horizon interval. Factor levels not seen in training have no effect."""
    effects = storage.materialize(fit.effects)
    model_effects = effects.where(F.col("factor") == "make").select(
        F.col("level").alias("make"), "effect"
    )
    # The other factors fit in one map: they have a few dozen levels in total, bounded by the constants above.
    other_effects = effects.where(F.col("factor") != "make").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.concat_ws(" ", "factor", "level"), "effect"))
        )
    )
    drives_with_effects = drives.join(model_effects, "make", "left").withColumn(
        "effect_of", other_effects.scalar()
    )

    def predict_hazard(interval: int) -> Column:
        levels = {
            "age": F.col("age"),
            "warmth": F.col("warmth"),
            **_interval_factor_levels(F.lit(interval)),
        }
        terms = [
            F.try_element_at("effect_of", F.concat(F.lit(f"{name} "), level))
            for name, level in levels.items()
        ]
        return F.exp(
            fit.intercept + sum(F.zeroifnull(term) for term in ["effect", *terms])
        )

    hazards = (
        predict_hazard(interval).alias(f"hazard_{interval}")
        for interval in range(len(HORIZON_INTERVALS))
    )
    return drives_with_effects.select(SERIAL, "model", "warning_level", *hazards)


def forecast_failures(raw: DataFrame, start: date, end: date) -> DataFrame:
    """Return, per model, the drives in service the day before a period and their forecast and actual failures in it.

    The ``forecast`` uses only rows dated before ``start``.
    """
    forecast = fit_hazard_forecast(raw, as_of=start - timedelta(days=1))
    failure_probability = forecast.failure_chance((end - start).days + 1, retiring=True)
    outcomes = forecast.drives.join(get_first_failures(raw), SERIAL, "left")
    return outcomes.groupBy("model").agg(
        F.count("*").alias("drives"),
        F.count_if(F.col("failed_day") <= end).alias("actual"),
        F.sum(failure_probability).alias("forecast"),
    )


def infer_as_of_date(raw: DataFrame) -> date | None:
    """Return the fleet's latest reporting day, robust to a few rows with a bad date or clock skew.

    Rows dated after their arrival are ignored. The result is at most a week after the last day with at least
    10% of the median daily report count.
    """
    reports = get_valid_reports(raw).where(F.col("day") <= F.to_date("received_at"))
    # Safe to collect: there is one row per calendar day.
    daily_counts = dict(reports.groupBy("day").count().collect())
    if not daily_counts:
        return None
    median_count = statistics.median(daily_counts.values())
    last_active_day = max(
        day for day, count in daily_counts.items() if count >= median_count / 10
    )
    return max(
        day
        for day in daily_counts
        if (day - last_active_day).days <= RETIRED_AFTER_DAYS
    )


def estimate_remaining_life(raw: DataFrame, as_of: date | None = None) -> DataFrame:
    """Estimate each in-service drive's days to failure, assuming no retirement, and its 90-day failure probability.

    ``days_left`` is the median, and ``days_left_low`` and ``days_left_high`` bound an 80% prediction interval.
    Days are counted from ``as_of``, which defaults to the result of ``infer_as_of_date``. As in the drive register,
    a drive is in service unless it has failed or has not reported for over a week. Estimates beyond six months
    extrapolate a constant hazard.
    """
    # With no reports there are no drives to score, so the fallback date is arbitrary.
    as_of = as_of or infer_as_of_date(raw) or date(1970, 1, 1)
    forecast = fit_hazard_forecast(raw, as_of, silent_days=RETIRED_AFTER_DAYS)
    quantiles = {"days_left_low": 0.1, "days_left": 0.5, "days_left_high": 0.9}
    return forecast.drives.select(
        SERIAL,
        "model",
        F.lit(as_of).alias("as_of"),
        "warning_level",
        *(
            F.ceil(forecast.life_quantile(quantile)).alias(name)
            for name, quantile in quantiles.items()
        ),
        forecast.failure_chance(90, retiring=False).alias("failure_chance_90_days"),
    )
