"""Daily, yearly and per-brand summaries, and the two measures they share.

``drive_count`` counts rows with a non-empty serial number, including duplicates, so over a year it counts
drive-days rather than drives. ``drive_failures`` counts rows whose ``failure`` parses as 1, with or without a
serial number. Both are additive: partial counts from any partitioning of the rows sum to the total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.functions.brands import BRAND_RULES, BrandRules, brand
from platterlake.functions.columns import ColumnOrName
from platterlake.functions.text import is_failure, is_non_empty, parse_date

MEASURES = ("drive_count", "drive_failures")


def measure_aggs() -> list[Column]:
    """Return the aggregate expressions that compute both measures from raw rows."""
    return [
        F.count_if(is_non_empty("serial_number")).alias("drive_count"),
        F.count_if(is_failure()).alias("drive_failures"),
    ]


def add_up(counts: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum partial counts by the given keys."""
    return counts.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))


def with_brand(df: DataFrame, rules: BrandRules = BRAND_RULES) -> DataFrame:
    """Add a ``brand`` column derived from each row's model."""
    return df.withColumn("brand", brand("model", rules))


def compute_partial_counts(
    df: DataFrame, *keys: str, with_rows: bool = False
) -> DataFrame:
    """Compute both measures by ``day`` and ``keys``. Unparseable dates get a null day, which may span several rows.

    Rows are grouped by the raw date string, so each distinct date is parsed once rather than once per row.
    ``with_rows`` adds ``row_count``, the total number of rows in each group.
    """
    by_date_df = df.groupBy("date", *keys).agg(
        *measure_aggs(), F.count("*").alias("row_count")
    )
    counts = by_date_df.select(
        parse_date("date").alias("day"), *keys, *MEASURES, "row_count"
    )
    return counts if with_rows else counts.drop("row_count")


def filter_dated_counts(counts: DataFrame) -> DataFrame:
    """Drop partial counts with a null day. A day has one valid date string, so the rest are already daily totals."""
    return counts.where(F.col("day").isNotNull())


def daily(counts: DataFrame) -> DataFrame:
    """Roll up partial counts to one row per ``date`` in the data, with a null date for rows without a day."""
    return add_up(counts, F.col("day").alias("date"))


def yearly(counts: DataFrame) -> DataFrame:
    """Roll up partial counts to one row per calendar ``year``, with a null year for rows without a day."""
    return add_up(counts, F.year("day").alias("year"))


def yearly_by_brand(counts: DataFrame) -> DataFrame:
    """Roll up per-brand partial counts to one row per ``year`` and ``brand``."""
    return add_up(counts, F.year("day").alias("year"), "brand")


def daily_summary(df: DataFrame) -> DataFrame:
    """Count drives and failures per day."""
    return daily(compute_partial_counts(df))


def yearly_summary(df: DataFrame) -> DataFrame:
    """Count drive-days and failures per calendar year."""
    return yearly(compute_partial_counts(df))


def compute_brand_counts(df: DataFrame, rules: BrandRules = BRAND_RULES) -> DataFrame:
    """Compute partial counts by day and brand, from which every summary can be rolled up."""
    return compute_partial_counts(with_brand(df, rules), "brand")


def yearly_brand_summary(df: DataFrame, rules: BrandRules = BRAND_RULES) -> DataFrame:
    """Count drive-days and failures per calendar year and brand."""
    return yearly_by_brand(compute_brand_counts(df, rules))
