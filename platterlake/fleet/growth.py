"""Fleet growth, churn and retention, measured in distinct drives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.functions.periods import month_start, months_apart
from platterlake.operators.calendar import fill_calendar
from platterlake.operators.drives import RETIRED_AFTER_DAYS, get_service_spans
from platterlake.operators.reports import (
    SERIAL,
    exposure_aggs,
    aggregate_by_drive_month,
    get_valid_reports,
)


def yearly_drive_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows, distinct drive-days, and total, new and failed drives per year."""
    drive_months_df = aggregate_by_drive_month(
        get_valid_reports(raw_df), F.count("*").alias("row_count")
    )
    drive_months_df = drive_months_df.withColumn(
        "first_year", F.year(F.min("month").over(Window.partitionBy(SERIAL)))
    )
    drive_years_df = drive_months_df.groupBy(
        SERIAL, "first_year", F.year("month").alias("year")
    ).agg(F.sum("row_count").alias("row_count"), *exposure_aggs())
    return drive_years_df.groupBy("year").agg(
        F.sum("row_count").alias("drive_count"),
        F.sum("days_observed").alias("days_observed"),
        F.count("*").alias("drives"),
        F.count_if(F.col("year") == F.col("first_year")).alias("new_drives"),
        F.count_if(F.col("failures") > 0).alias("failed_drives"),
    )


def monthly_churn(raw_df: DataFrame) -> DataFrame:
    """Count the drives that joined, failed or were retired each month, with the month-end ``fleet_size``.

    A drive churns at most once: on its first failure, or on its last report date if it is then inactive for over
    a week.
    """
    end_event = F.when(F.col("failed_day").isNull(), "went_silent").otherwise(
        "last_seen"
    )
    events_df = get_service_spans(get_valid_reports(raw_df)).select(
        F.stack(
            F.lit(3),
            F.lit("joined"),
            "first_day",
            F.lit("failed"),
            "failed_day",
            end_event,
            "last_day",
        ).alias("event", "day")
    )
    daily_df = (
        events_df.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            *(
                F.count_if(F.col("event") == name).alias(name)
                for name in ("joined", "failed", "went_silent")
            )
        )
    )
    daily_df = daily_df.withColumn(
        "days_ago", F.datediff(F.max("day").over(Window.partitionBy()), "day")
    )
    retired_count = F.when(
        F.col("days_ago") > RETIRED_AFTER_DAYS, F.col("went_silent")
    ).otherwise(0)
    monthly_df = daily_df.groupBy(month_start("day").alias("month")).agg(
        F.sum("joined").alias("joined"),
        F.sum("failed").alias("failed"),
        F.sum(retired_count).alias("retired"),
    )
    fleet_size = F.sum(F.col("joined") - F.col("failed") - F.col("retired")).over(
        Window.orderBy("month")
    )
    return fill_calendar(monthly_df, "month").withColumn("fleet_size", fleet_size)


def cohort_retention(raw_df: DataFrame) -> DataFrame:
    """Count reporting drives and cumulative failures per cohort and month, with cohorts by first-seen month."""
    drive_window = Window.partitionBy(SERIAL)
    drive_months_df = aggregate_by_drive_month(get_valid_reports(raw_df)).select(
        "month",
        F.min("month").over(drive_window).alias("cohort"),
        F.min(F.when(F.col("failed_days") != 0, F.col("month")))
        .over(drive_window)
        .alias("failure_month"),
    )
    counts_df = drive_months_df.groupBy("cohort", "month").agg(
        F.count("*").alias("reporting"),
        F.count_if(F.col("month") == F.col("failure_month")).alias("failed"),
    )
    filled_df = fill_calendar(
        counts_df,
        "month",
        within=["cohort"],
        until=F.max("month").over(Window.partitionBy()),
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = F.first("reporting").over(cumulative_window)
    return filled_df.select(
        "cohort",
        months_apart("month", "cohort").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "reporting",
        F.sum("failed").over(cumulative_window).alias("failed_so_far"),
        (F.col("reporting") / cohort_size).alias("retention"),
    )
