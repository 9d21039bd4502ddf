"""Filter raw rows to valid reports and aggregate them to drive-days and drive-months.

Raw rows have no unique key and can be arbitrarily skewed by serial number, so windows and joins never run on
raw rows by drive. Rows are first aggregated to one per drive and day or month. This combines a hot key's
duplicates before the shuffle and limits each drive to at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platterlake.functions.columns import ColumnOrName
from platterlake.functions.periods import day_bit, month_start
from platterlake.functions.text import (
    matches_date_format,
    is_failure,
    is_non_empty,
    parse_date,
)
from platterlake.operators.grouping import aggregate_by_key

SERIAL = "serial_number"
DRIVE_DAY_KEY = (SERIAL, "day")


def with_day(raw_df: DataFrame) -> DataFrame:
    """Add the parsed ``day`` (null for an invalid date) and the ``failed`` flag to every row."""
    return raw_df.withColumns({"day": parse_date("date"), "failed": is_failure()})


def get_dated_reports(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a valid date, adding ``day`` and ``failed``."""
    # Filtering on the date format first keeps Spark from repeating the pattern match wherever ``day`` is used.
    well_formed_df = raw_df.where(matches_date_format("date"))
    typed_df = well_formed_df.withColumns(
        {"day": F.col("date").try_cast("date"), "failed": is_failure()}
    )
    return typed_df.where(F.col("day").isNotNull())


def get_valid_reports(raw_df: DataFrame) -> DataFrame:
    """Return the rows with a non-empty serial number and a valid date, adding ``day`` and ``failed``."""
    return get_dated_reports(raw_df.where(is_non_empty(SERIAL)))


def get_failed_reports(raw_df: DataFrame) -> DataFrame:
    """Return the valid failure reports. Failures are rare, so that filter is applied first."""
    return get_valid_reports(raw_df.where(is_failure()))


def latest_day(reports_df: DataFrame) -> Column:
    """Return the latest report day as a scalar subquery."""
    return reports_df.agg(F.max("day")).scalar()


def first_failed_day() -> Column:
    """Return the aggregate expression for ``failed_day``, the earliest day with a failure."""
    return F.min(F.when(F.col("failed"), F.col("day"))).alias("failed_day")


def aggregate_by_drive_day(
    reports_df: DataFrame, *aggs: Column, by: tuple[ColumnOrName, ...] = ()
) -> DataFrame:
    """Aggregate by drive, day and ``by``, computing ``failed`` (true if any row failed) and any extra ``aggs``."""
    return aggregate_by_key(
        reports_df, (*DRIVE_DAY_KEY, *by), F.max("failed").alias("failed"), *aggs
    )


def aggregate_by_drive_month(
    reports_df: DataFrame, *aggs: Column, by: tuple[ColumnOrName, ...] = ()
) -> DataFrame:
    """Aggregate by drive, ``month`` and ``by``, computing the day bitmasks ``seen_days`` and ``failed_days``.

    The bitmasks are enough to count distinct drive-days, using about 1/30 of the rows.
    """
    return reports_df.groupBy(SERIAL, month_start("day").alias("month"), *by).agg(
        F.bit_or(day_bit("day")).alias("seen_days"),
        F.bit_or(F.when(F.col("failed"), day_bit("day")).otherwise(0)).alias(
            "failed_days"
        ),
        *aggs,
    )


def exposure_aggs() -> list[Column]:
    """Return aggregates over drive-months: ``days_observed`` (distinct drive-days) and ``failures`` (failed ones)."""
    return [
        F.sum(F.bit_count("seen_days")).alias("days_observed"),
        F.sum(F.bit_count("failed_days")).alias("failures"),
    ]


def explode_day_mask(df: DataFrame, mask: ColumnOrName) -> DataFrame:
    """Explode each row into one row per ``day`` of its ``month`` that is set in the bitmask."""
    days_df = df.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(30))))
    days_df = days_df.where(F.bit_get(mask, "day_offset") == 1)
    return days_df.withColumn("day", F.date_add("month", "day_offset")).drop(
        "day_offset"
    )


def drive_history_window(order_by: ColumnOrName = "day") -> WindowSpec:
    """Return a window partitioned by drive and ordered by day or month. Use it on aggregated rows only."""
    return Window.partitionBy(SERIAL).orderBy(order_by)
