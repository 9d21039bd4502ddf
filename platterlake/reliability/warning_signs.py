"""Error counters as early indicators of drive failure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.sensors import ERROR_COUNTERS, SECTOR_COUNTERS
from platterlake.operators.drives import get_first_failures, prefilter_by_drives
from platterlake.operators.medians import aggregate_with_exact_median
from platterlake.operators.reports import (
    SERIAL,
    first_failed_day,
    latest_day,
    aggregate_by_drive_day,
    get_valid_reports,
)
from platterlake.sources import storage


def warning_sign_table(
    raw: DataFrame, counters: Sequence[str] = ERROR_COUNTERS
) -> DataFrame:
    """Compute the recall and precision of a counter above zero as a failure predictor, per counter and for ``any``.

    For a failed drive, only the days before its first failure are considered.
    """
    readings = {name: F.col(name) for name in counters} | {
        "any": F.greatest(F.lit(None), *counters)
    }
    # The earliest dates are enough to tell whether a drive had a reading or a warning before it failed.
    first_day_aggs = []
    for name, reading in readings.items():
        first_day_aggs.append(
            F.min(F.when(reading.isNotNull(), F.col("day"))).alias(f"{name}_covered")
        )
        first_day_aggs.append(
            F.min(F.when(reading > 0, F.col("day"))).alias(f"{name}_warned")
        )
    drives = (
        get_valid_reports(raw).groupBy(SERIAL).agg(first_failed_day(), *first_day_aggs)
    )

    def count_failed_after(first_day_col: str) -> Column:
        return F.count_if(F.col(first_day_col) < F.col("failed_day"))

    def count_never_failed(first_day_col: str) -> Column:
        return F.count_if(
            F.col(first_day_col).isNotNull() & F.col("failed_day").isNull()
        )

    count_aggs = [
        F.struct(
            F.lit(name).alias("counter"),
            count_failed_after(f"{name}_covered").alias("failed_drives"),
            count_failed_after(f"{name}_warned").alias("failed_warned"),
            count_never_failed(f"{name}_covered").alias("other_drives"),
            count_never_failed(f"{name}_warned").alias("other_warned"),
        )
        for name in readings
    ]
    per_counter = drives.agg(F.array(*count_aggs).alias("tallies")).select(
        F.inline("tallies")
    )
    return per_counter.withColumns(
        {
            "recall": F.try_divide("failed_warned", "failed_drives"),
            "precision": F.try_divide(
                "failed_warned", F.col("failed_warned") + F.col("other_warned")
            ),
        }
    )


def compute_pre_failure_trend(
    raw: DataFrame, lookback_days: int = 30, counters: Sequence[str] = ERROR_COUNTERS
) -> DataFrame:
    """Compute the share of drives above zero, the median and the maximum, per counter and day before first failure."""
    failures = storage.materialize(get_first_failures(raw))
    drive_days = aggregate_by_drive_day(
        get_valid_reports(prefilter_by_drives(raw, failures)),
        *(F.max(c).alias(c) for c in counters),
    )
    failed_drive_history = drive_days.join(failures, SERIAL).withColumn(
        "days_before", F.datediff("failed_day", "day")
    )
    readings = storage.materialize(
        failed_drive_history.where(F.col("days_before").between(0, lookback_days))
        .unpivot("days_before", list(counters), "counter", "reading")
        .dropna(subset="reading")
    )
    trend = aggregate_with_exact_median(
        readings,
        ["counter", "days_before"],
        "reading",
        F.count("*").alias("drives"),
        F.avg((F.col("reading") > 0).cast("int")).alias("nonzero_share"),
        F.max("reading").alias("max_reading"),
    )
    median = F.col("median").alias("median_reading")
    return trend.select(
        "counter", "days_before", "drives", "nonzero_share", median, "max_reading"
    )


def at_risk_drives(
    raw: DataFrame,
    lookback_days: int = 14,
    top_n: int = 20,
    counters: Sequence[str] = SECTOR_COUNTERS,
) -> DataFrame:
    """Return each datacenter's ``top_n`` drives that never failed, by counter growth in the last ``lookback_days``."""
    reports = get_valid_reports(raw)
    # Older rows matter only if they are failures, so nearly all are dropped before the shuffle.
    recent_or_failed = reports.where(
        F.col("failed") | (F.datediff(latest_day(reports), "day") < lookback_days)
    )
    drive_days = aggregate_by_drive_day(
        recent_or_failed,
        *(F.max(name).alias(name) for name in ("datacenter", *counters)),
    )

    def compute_growth(counter: str) -> Column:
        reading_day = F.when(F.col(counter).isNotNull(), F.col("day"))
        return F.greatest(
            F.max_by(counter, reading_day) - F.min_by(counter, reading_day), F.lit(0)
        )

    drives = drive_days.groupBy(SERIAL).agg(
        F.max("failed").alias("failed"),
        F.max("datacenter").alias("datacenter"),
        sum(map(compute_growth, counters)).alias("growth"),
    )
    # Spark applies the rank limit in each task before the shuffle, so a large datacenter does not cause skew.
    position = F.row_number().over(
        Window.partitionBy("datacenter").orderBy(F.desc("growth"), SERIAL)
    )
    ranked = drives.where(~F.col("failed") & (F.col("growth") > 0)).withColumn(
        "position", position
    )
    return ranked.where(F.col("position") <= top_n).select(
        "datacenter", "position", SERIAL, "growth"
    )
