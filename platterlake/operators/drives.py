"""Per-drive aggregations: model, time in service and first failure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.functions.columns import most_frequent
from platterlake.operators.reports import SERIAL, get_failed_reports, first_failed_day

# A drive that never failed is considered retired once it has not reported for more than this many days.
RETIRED_AFTER_DAYS = 7
# Maximum number of serial numbers to broadcast as a filter. Each is hashed to eight bytes.
MAX_BROADCAST_SERIALS = 1_000_000


def _service_span_aggs() -> list[Column]:
    return [
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        first_failed_day(),
    ]


def get_service_spans(reports: DataFrame) -> DataFrame:
    """Return each drive's ``first_day``, ``last_day`` and ``failed_day`` (null if it never failed)."""
    return reports.groupBy(SERIAL).agg(*_service_span_aggs())


def get_service_spans_with_model(
    reports: DataFrame, **max_columns: Column
) -> DataFrame:
    """Extend ``get_service_spans`` with each drive's most frequent ``model`` and the maximum of each named column.

    The model is chosen by row count, with ties broken by ascending code point order.
    """
    max_aggs = [F.max(value).alias(name) for name, value in max_columns.items()]
    by_model = reports.groupBy(SERIAL, "model").agg(
        F.count("*").alias("row_count"), *_service_span_aggs(), *max_aggs
    )
    return by_model.groupBy(SERIAL).agg(
        most_frequent("model", "row_count").alias("model"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min("failed_day").alias("failed_day"),
        *(F.max(name).alias(name) for name in max_columns),
    )


def count_service_durations(reports: DataFrame) -> DataFrame:
    """Count ``drives`` and ``failures`` per ``model`` and service ``duration``.

    A duration runs from a drive's first day to its first failure, or to its last day if it never failed, inclusive.
    """
    duration = F.datediff(F.coalesce("failed_day", "last_day"), "first_day") + 1
    return (
        get_service_spans_with_model(reports)
        .groupBy("model", duration.alias("duration"))
        .agg(F.count("*").alias("drives"), F.count("failed_day").alias("failures"))
    )


def get_first_failures(raw: DataFrame) -> DataFrame:
    """Return the first failure date, ``failed_day``, of each drive that failed."""
    return get_failed_reports(raw).groupBy(SERIAL).agg(first_failed_day())


def prefilter_by_drives(
    raw: DataFrame, drives: DataFrame, limit: int = MAX_BROADCAST_SERIALS
) -> DataFrame:
    """Prefilter ``raw`` to ``drives`` before a shuffle, using a broadcast semi join on hashed serial numbers.

    This is only an optimization. Hash collisions can let other drives through, and nothing is filtered if there
    are more than ``limit`` drives, so the caller still needs an exact join after aggregating. ``drives`` is
    counted, so it should be materialized.
    """
    if drives.count() > limit:
        return raw
    serial_hashes = F.broadcast(drives.select(F.xxhash64(SERIAL).alias("serial_hash")))
    return raw.join(
        serial_hashes, F.xxhash64(SERIAL) == F.col("serial_hash"), "left_semi"
    )
