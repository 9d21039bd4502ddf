"""Impact of late corrections on previously reported figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.periods import month_start
from platterlake.operators.corrections import (
    compute_correction_deltas,
    get_latest_corrections,
)
from platterlake.operators.drives import prefilter_by_drives
from platterlake.operators.reports import aggregate_by_drive_day, get_valid_reports
from platterlake.sources import storage


def compute_correction_impact(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Count, per month, the corrected drive-days and the days and failures that the corrections add or remove.

    No table is modified, so this can be used as a dry run before a merge to see which months need restating.
    """
    latest_corrections = storage.materialize(get_latest_corrections(corrections))
    deltas = compute_correction_deltas(
        latest_corrections,
        aggregate_by_drive_day(
            get_valid_reports(prefilter_by_drives(raw, latest_corrections))
        ),
    )
    return deltas.groupBy(month_start("day").alias("month")).agg(
        F.count("*").alias("corrected_days"),
        F.count_if(F.col("drives") > 0).alias("days_added"),
        F.count_if(F.col("drives") < 0).alias("days_withdrawn"),
        F.count_if(F.col("failures") > 0).alias("failures_added"),
        F.count_if(F.col("failures") < 0).alias("failures_withdrawn"),
    )
