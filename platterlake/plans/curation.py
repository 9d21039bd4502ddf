"""Curate raw reports and late corrections into published summaries, with an audit ledger covering every row.

Each report has one of four outcomes. It is *quarantined* if it lacks a serial number or a valid date, and *superseded*
if its drive-day has a later report. Otherwise it is *removed* if a correction applies to that drive-day, or else retained.
An upsert that is a drive-day's latest correction is *added* as a new row. The ledger counts all of these by day and brand.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.functions.columns import named
from platterlake.functions.text import is_non_empty, parse_date
from platterlake.operators.corrections import (
    UPSERT,
    get_invalid_corrections,
    get_valid_corrections,
    winner,
)
from platterlake.operators.reports import DRIVE_DAY_KEY, SERIAL
from platterlake.operators.summaries import MEASURES, compute_brand_counts, with_brand
from platterlake.plans import refresh
from platterlake.plans.lake import get_latest_reports
from platterlake.plans.reconciliation import Reconciliation, row_totals, sums_of
from platterlake.sources import storage

LEDGER_COUNTS = (
    "rows_read",
    "quarantined",
    "superseded",
    "removed",
    "added",
    *MEASURES,
)

_CORRECTED_COLUMNS = ("date", "model", "capacity_bytes", "failure", "failed")
_TABLES = (
    "drive_days",
    "quarantined_reports",
    "removed_reports",
    "unusable_corrections",
    "ledger",
)


def curated_refresh(
    raw_df: DataFrame,
    corrections_df: DataFrame,
    target: str,
    destination: refresh.Destination,
) -> DataFrame:
    """Overwrite the tables under ``target``, publish the three summaries of the curated rows, and return the ledger.

    ``drive_days`` has one row per drive and day, with all columns plus ``brand``. ``copies`` is the number of reports
    deduplicated into a row; an added row has a ``correction_id`` instead, and uses its issue time as ``received_at``.
    ``quarantined_reports`` and ``unusable_corrections`` include their rejection ``reasons``. ``removed_reports``,
    ``ledger`` and a CSV folder for each summary are written alongside them.

    The ledger is built from the stored tables. Unless they reconcile with each day's input rows and with the summary
    totals, ``ReconciliationError`` is raised and nothing is published. Rerun the job after an interruption.
    """
    spark = raw_df.sparkSession
    reconciliation = Reconciliation()
    paths = {name: f"{target}/{name}" for name in _TABLES}
    for source in {
        storage.get_source_folder(raw_df),
        storage.get_source_folder(corrections_df),
    }:
        refresh.require_disjoint_paths(source, target, destination, *_TABLES)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return storage.materialize(df, paths[name])

    write_table("unusable_corrections", get_invalid_corrections(corrections_df))
    with storage.scratch_folder(spark, "curation") as scratch_dir:
        latest_corrections_df = storage.materialize(
            _get_latest_corrections(corrections_df), f"{scratch_dir}/winners"
        )
        excluded_df = storage.materialize(
            _set_aside(raw_df, latest_corrections_df), f"{scratch_dir}/set-aside"
        )
        quarantined = write_table(
            "quarantined_reports", excluded_df.dropna(subset="reasons")
        )
        removed = write_table(
            "removed_reports", get_latest_reports(excluded_df.drop("reasons"))
        )
        curated_df = reconciliation.counted(
            "curated",
            _clean(raw_df, latest_corrections_df),
            row_totals(),
            lambda df: write_table("drive_days", df),
        )
        reconciliation.record(
            "corrections",
            {
                "added": latest_corrections_df.where(
                    F.col("change_kind") == UPSERT
                ).count()
            },
        )

        entries_df = storage.materialize(
            _build_ledger_entries(raw_df, quarantined, removed, curated_df),
            f"{scratch_dir}/entries",
        )
        ledger_df = write_table(
            "ledger", entries_df.select("day", "brand", *LEDGER_COUNTS)
        )
        _record_reconciliation(reconciliation, entries_df, ledger_df)
        counts_df = storage.materialize(
            compute_brand_counts(curated_df), f"{scratch_dir}/counts"
        )
        refresh.publish_reconciled(counts_df, reconciliation, target, destination)
    return ledger_df


def _get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    latest_df = (
        get_valid_corrections(corrections_df)
        .groupBy(*DRIVE_DAY_KEY)
        .agg(winner("change_kind", *_CORRECTED_COLUMNS))
    )
    return latest_df.select(*DRIVE_DAY_KEY, "winner.*")


def _set_aside(raw_df: DataFrame, latest_corrections_df: DataFrame) -> DataFrame:
    """Return, in one scan, invalid reports with their ``reasons`` and reports of corrected drive-days with null ``reasons``."""
    failed_checks = F.when(parse_date("date").isNull(), "bad_date"), F.when(
        ~is_non_empty(SERIAL), "no_serial"
    )
    validated_df = raw_df.withColumn(
        "reasons", F.nullif(F.concat_ws(",", *failed_checks), F.lit(""))
    )
    flagged_df = validated_df.join(
        latest_corrections_df.select(SERIAL, "date", F.lit(True).alias("_corrected")),
        [SERIAL, "date"],
        "left",
    )
    return flagged_df.where(F.col("reasons").isNotNull() | F.col("_corrected")).select(
        *map(named, validated_df.columns)
    )


def _clean(raw_df: DataFrame, latest_corrections_df: DataFrame) -> DataFrame:
    retained_df = get_latest_reports(raw_df).join(
        latest_corrections_df, list(DRIVE_DAY_KEY), "left_anti"
    )
    upserts_df = latest_corrections_df.where(F.col("change_kind") == UPSERT).drop(
        "change_kind"
    )
    added_df = upserts_df.withColumnRenamed("issued_at", "received_at").withColumn(
        "copies", F.lit(0)
    )
    return with_brand(retained_df.unionByName(added_df, allowMissingColumns=True))


def _build_ledger_entries(
    raw_df: DataFrame, quarantined: DataFrame, removed: DataFrame, curated_df: DataFrame
) -> DataFrame:
    """Build the ledger counts by day and brand, plus the total ``copies`` of the removed and retained rows."""

    def aggregate_by_date_and_brand(df: DataFrame, **aggs: Column) -> DataFrame:
        by_date_df = (
            with_brand(df)
            .groupBy("date", "brand")
            .agg(*(expr.alias(name) for name, expr in aggs.items()))
        )
        return by_date_df.withColumn("day", parse_date("date"))

    row_count = F.count("*")
    total_copies = F.sum("copies")
    is_added = F.col("copies") == 0
    count_dfs = [
        aggregate_by_date_and_brand(raw_df, rows_read=row_count),
        aggregate_by_date_and_brand(quarantined, quarantined=row_count),
        aggregate_by_date_and_brand(removed, removed=row_count, copies=total_copies),
        aggregate_by_date_and_brand(
            curated_df,
            copies=total_copies,
            added=F.count_if(is_added),
            drive_count=row_count,
            drive_failures=F.count_if("failed"),
        ),
    ]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    entries_df = unioned_df.groupBy("day", "brand").agg(
        *sums_of(*unioned_df.drop("date", "day", "brand").columns)
    )
    # A superseded row's brand may differ from its replacement's, so the count per brand is derived by subtraction.
    retained_count = F.col("drive_count") - F.col("added")
    return entries_df.withColumn(
        "superseded",
        F.col("rows_read") - F.col("quarantined") - F.col("removed") - retained_count,
    )


def _record_reconciliation(
    reconciliation: Reconciliation, entries_df: DataFrame, ledger_df: DataFrame
) -> None:
    """Record the totals used to verify that the stored tables account for exactly the input rows of each day."""
    accounted_rows = F.sum(F.col("quarantined") + F.col("copies"))
    is_unbalanced = (accounted_rows != F.sum("rows_read")) | (F.min("superseded") < 0)
    daily_df = entries_df.groupBy("day").agg(
        accounted_rows.alias("rows_read"),
        is_unbalanced.cast("int").alias("unbalanced_days"),
    )
    reconciliation.record(
        "stored",
        daily_df.agg(*sums_of("rows_read", "unbalanced_days")).first().asDict(),
    )
    totals = ledger_df.agg(*sums_of("rows_read", "added", *MEASURES)).first().asDict()
    reconciliation.record(
        "ledger", totals | {"row_count": totals["drive_count"], "unbalanced_days": 0}
    )
