"""Approximate aggregations that use bounded-size sketches to avoid shuffling every row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.periods import enclosing_periods, month_start
from platterlake.operators.reports import SERIAL, get_valid_reports
from platterlake.sources import storage

# A sketch keeps the 2^14 smallest hashes (at most 128 KB): exact up to that many drives, about 0.8% error beyond.
SKETCH_SIZE_LOG2 = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
THRESHOLD_ATTRIBUTES = ("smart_1_raw", "smart_5_raw", "smart_9_raw", "smart_194_raw")


def write_monthly_sketches(raw: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with one serial number sketch per model and month, and return it.

    A theta sketch depends only on the set of values, so duplicates and row order do not affect the estimates.
    """
    sketches = (
        get_valid_reports(raw)
        .groupBy("model", month_start("day").alias("month"))
        .agg(
            F.count("*").alias("drive_count"),
            F.theta_sketch_agg(SERIAL, SKETCH_SIZE_LOG2).alias("drives"),
        )
    )
    return storage.materialize(sketches, path)


def estimate_distinct_drives(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct drives per model for each month, quarter, year and ``all`` by merging monthly sketches."""
    periods = monthly_sketches.select("*", F.inline(enclosing_periods("month")))
    return periods.groupBy("model", "period").agg(
        F.sum("drive_count").alias("drive_count"),
        F.theta_sketch_estimate(F.theta_union_agg("drives", SKETCH_SIZE_LOG2)).alias(
            "approx_drives"
        ),
    )


def estimate_sensor_quantiles(
    raw: DataFrame, attributes: Sequence[str] = THRESHOLD_ATTRIBUTES
) -> DataFrame:
    """Estimate the median and upper quantiles of each attribute per model. Values are not interpolated."""
    profiles = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                name, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for name in attributes
    ]
    per_model = (
        raw.groupBy("model")
        .agg(F.array(*profiles).alias("profiles"))
        .select("model", F.inline("profiles"))
    )
    quantiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return per_model.where(F.col("value_count") > 0).select(
        "model", "attribute", "value_count", *quantiles
    )
