"""Build clean lake tables from raw rows: cast types, partition by period, deduplicate and validate."""

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.functions.columns import named
from platterlake.functions.periods import validate_quarters
from platterlake.functions.text import (
    parse_number,
    empty_to_null,
    is_failure,
    is_non_empty,
    parse_date,
)
from platterlake.operators.reports import (
    DRIVE_DAY_KEY,
    SERIAL,
    get_dated_reports,
    get_valid_reports,
)
from platterlake.sources import storage

# Deduplication keeps the report that sorts highest by these columns for each drive-day.
_REPORT_PRECEDENCE = ("received_at", "failed", "model", "smart_194_raw")


def with_typed_columns(raw_df: DataFrame) -> DataFrame:
    """Add ``day``, ``year``, ``quarter``, ``failure_value`` and the 0/1 ``failed`` flag, keeping all rows and columns."""
    parsed_cols = {
        SERIAL: empty_to_null(SERIAL),
        "model": empty_to_null("model"),
        "day": parse_date("date"),
        "failure_value": parse_number("failure"),
        "failed": is_failure().cast("int"),
    }
    return raw_df.withColumns(parsed_cols).withColumns(
        {"year": F.year("day"), "quarter": F.quarter("day")}
    )


def load_typed_lake(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the typed table, partitioned by year and quarter, and return it as read back from storage."""
    typed_df = with_typed_columns(raw_df)
    writer = typed_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("year", "quarter").parquet(path)
    return raw_df.sparkSession.read.schema(typed_df.schema).parquet(path)


def replace_quarter(raw_df: DataFrame, path: str, year: int, quarter: int) -> None:
    """Overwrite one quarter partition of the typed table with that quarter's raw rows. Other partitions are unchanged."""
    typed_df = with_typed_columns(filter_by_periods(raw_df, [year], [quarter])).drop(
        "year", "quarter"
    )
    typed_df.write.mode("overwrite").parquet(f"{path}/year={year}/quarter={quarter}")


def read_quarter(spark: SparkSession, path: str, year: int, quarter: int) -> DataFrame:
    """Read one quarter partition of the typed table without listing the others."""
    return spark.read.option("basePath", path).parquet(
        f"{path}/year={year}/quarter={quarter}"
    )


def filter_by_periods(
    raw_df: DataFrame, years: Sequence[int], quarters: Sequence[int]
) -> DataFrame:
    """Return the rows whose ``day`` falls in any combination of the given years and quarters.

    Valid dates sort lexicographically, so the periods become ``date`` range predicates that let Parquet skip row groups.
    """
    validate_quarters(quarters)
    range_filters = []
    for year, quarter in product(years, quarters):
        end_month = quarter * 3
        last_day = calendar.monthrange(year, end_month)[1]
        range_filters.append(
            F.col("date").between(
                f"{year:04}-{end_month - 2:02}-01",
                f"{year:04}-{end_month:02}-{last_day}",
            )
        )
    return get_dated_reports(
        raw_df.where(reduce(or_, range_filters, F.lit(False)))
    ).drop("failed")


def get_latest_reports(raw_df: DataFrame) -> DataFrame:
    """Deduplicate to the last received row per drive and day, adding ``copies``, the row count before deduplication.

    Ties prefer a failed row, then the highest model and temperature, then the remaining columns. A later
    report can therefore retract a failure.
    """
    reports_df = get_valid_reports(raw_df)
    other_columns = [
        name
        for name in reports_df.columns
        if name not in (*DRIVE_DAY_KEY, *_REPORT_PRECEDENCE)
    ]
    latest_report = F.max(F.struct(*_REPORT_PRECEDENCE, *map(named, other_columns)))
    deduplicated_df = reports_df.groupBy(*DRIVE_DAY_KEY).agg(
        latest_report.alias("kept"), F.count("*").alias("copies")
    )
    return deduplicated_df.select(*DRIVE_DAY_KEY, "kept.*", "copies")


def write_latest_reports(raw_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with the result of ``get_latest_reports`` and return it as read back from storage."""
    return storage.materialize(get_latest_reports(raw_df), path)


@dataclass(frozen=True)
class Validation:
    """The two outputs of ``validate``, as read back from storage, and their row counts."""

    accepted: DataFrame
    quarantined: DataFrame
    accepted_count: int
    quarantined_count: int


def with_rejection_reasons(raw_df: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the checks that each row fails, or null if it passes all of them."""
    checks = {
        "bad_date": parse_date("date").isNotNull(),
        "no_serial": is_non_empty(SERIAL),
        "no_model": is_non_empty("model"),
        "bad_failure": parse_number("failure").isin(0, 1),
        "bad_capacity": F.col("capacity_bytes").try_cast("bigint") > 0,
    }
    failed_checks = [
        F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items()
    ]
    return raw_df.withColumn("reasons", F.concat_ws(",", *failed_checks)).withColumn(
        "reasons", empty_to_null("reasons")
    )


def validate(raw_df: DataFrame, path: str) -> Validation:
    """Split the rows in one pass into the ``verdict=accepted`` and ``verdict=quarantined`` partitions under ``path``.

    Fails if the stored row counts do not sum to the input row count.
    """
    verdict = F.when(F.col("reasons").isNull(), "accepted").otherwise("quarantined")
    validated_df = with_rejection_reasons(raw_df).withColumn("verdict", verdict)
    validated_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("verdict").parquet(path)

    stored_df = raw_df.sparkSession.read.schema(validated_df.schema).parquet(path)
    counts = dict(stored_df.groupBy("verdict").count().collect())
    if sum(counts.values()) != (expected := raw_df.count()):
        raise RuntimeError(
            f"Validation stored {counts}, which does not add up to the {expected} input rows"
        )
    return Validation(
        accepted=stored_df.where(F.col("verdict") == "accepted").drop(
            "verdict", "reasons"
        ),
        quarantined=stored_df.where(F.col("verdict") == "quarantined").drop("verdict"),
        accepted_count=counts.get("accepted", 0),
        quarantined_count=counts.get("quarantined", 0),
    )
