"""Reporting pipeline: add a brand column to the merged rows, aggregate them and publish the summaries.

Each step can run independently, passing its output to the next as a CSV folder. ``full_refresh`` and
``refresh_from_archives`` run every step, aggregate the drive rows only once, and publish only if the counts of all
steps reconcile. The tables are then replaced together, so a failed run never leaves a mix of old and new tables. Every
step fully overwrites its output, so an interrupted run can be recovered by rerunning it.
"""

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from platterlake.operators import summaries
from platterlake.plans.reconciliation import Reconciliation, row_totals, sums_of
from platterlake.plans.retry import retry_once
from platterlake.sources import archives, layouts, storage
from platterlake.sources.csv_datasets import open_dataset
from platterlake.sources.csv_files import REPORT_COLUMNS, read_summary_folder
from platterlake.sources.csv_folders import GZIP, read_csv, write_csv
from platterlake.sources.database import Database
from platterlake.sources.files import list_files
from platterlake.sources.layouts import TableLayout
from platterlake.sources.warehouse import Warehouse

DatasetFormat = Literal["parquet", "csv"]
Destination = Warehouse | Database

# Maps each summary table to the function that rolls it up from the counts by day and brand.
ROLL_UPS = {
    layouts.DAILY_SUMMARY: summaries.daily,
    layouts.YEARLY_SUMMARY: summaries.yearly,
    layouts.YEARLY_BRAND_SUMMARY: summaries.yearly_by_brand,
}

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def write_branded_dataset(spark: SparkSession, source: str, target: str) -> None:
    """Add a brand column to the CSV dataset ``source`` and overwrite the CSV folder ``target`` with the result.

    Compressed input is written as ``.csv.gz`` files to avoid output many times the size of the input.
    """
    storage.validate_no_path_overlap(spark, source, target)
    with open_dataset(spark, source) as dataset:
        dataset.require(["model"])
        # Defer the _SUCCESS marker until the scan is known not to need a retry.
        options = _NO_SUCCESS_MARKER_OPTIONS | (GZIP if dataset.is_compressed else {})
        dataset.scan(
            lambda rows: write_csv(summaries.with_brand(rows), target, **options)
        )
    storage.write_marker(spark, f"{target}/_SUCCESS")


def _compute_counts_for_tables(
    rows: DataFrame, tables: Sequence[TableLayout]
) -> DataFrame:
    needs_brand = layouts.YEARLY_BRAND_SUMMARY in tables
    return (
        summaries.compute_brand_counts(rows)
        if needs_brand
        else summaries.compute_partial_counts(rows)
    )


def summarise(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """Aggregate drive rows into the daily, yearly or yearly brand summary."""
    return ROLL_UPS[layout](_compute_counts_for_tables(rows, [layout]))


def write_summary(
    rows: DataFrame, layout: TableLayout, target: str, files: int = 1
) -> DataFrame:
    """Overwrite the CSV folder ``target`` with one summary of ``rows``, and return the reloaded output."""
    return _write_and_reload(summarise(rows, layout), target, files)


def summarise_dataset(
    spark: SparkSession, source: str, layout: TableLayout, target: str
) -> DataFrame:
    """Write one summary of a merged or branded CSV dataset, as ``write_summary`` does for a DataFrame."""
    storage.validate_no_path_overlap(spark, source, target)
    required_columns = [
        name for name in REPORT_COLUMNS if name != "model" or "brand" in layout.sort_by
    ]
    with open_dataset(spark, source) as dataset:
        path = f"{dataset.scratch}/counts"
        counts_df = dataset.scan(
            lambda rows: storage.materialize(
                _compute_counts_for_tables(rows, [layout]), path
            ),
            required_columns,
        )
        return _write_and_reload(ROLL_UPS[layout](counts_df), target, files=1)


def _write_and_reload(
    rows: DataFrame, target: str, files: int | None = None
) -> DataFrame:
    write_csv(rows, target, files=files)
    return read_csv(rows.sparkSession, target, rows.schema)


def publish_folder(source: str, layout: TableLayout, destination: Destination) -> None:
    """Overwrite a published table from a summary folder, unless it has no CSV files or contains an invalid value."""
    if isinstance(destination, Warehouse):
        storage.validate_no_path_overlap(
            destination.spark, source, destination.folder(layout)
        )
    destination.publish(layout, read_summary_folder(destination.spark, source))


def publish_summaries(
    rows: DataFrame,
    destination: Destination,
    tables: Sequence[TableLayout] = layouts.SUMMARY_LAYOUTS,
) -> None:
    """Overwrite the published tables directly from drive rows, scanning the input only once."""
    if len(tables) == 1:
        destination.publish(tables[0], summarise(rows, tables[0]))
        return
    with storage.scratch_folder(destination.spark, "counts") as scratch_dir:
        counts_df = storage.materialize(
            _compute_counts_for_tables(rows, tables), f"{scratch_dir}/counts"
        )
        destination.publish_together(
            {layout: ROLL_UPS[layout](counts_df) for layout in tables}
        )


def full_refresh(
    spark: SparkSession,
    source: str,
    lake: str,
    destination: Destination,
    branded_format: DatasetFormat = "parquet",
) -> None:
    """Rebuild the three published tables from the merged CSV dataset, in a warehouse or an SQL database.

    Writes the branded dataset (``branded``), one CSV folder per summary, and the counts of every step
    (``reconciliation.json``) under ``lake``. If the read, stored and aggregated counts differ, raises
    ``ReconciliationError`` and publishes nothing. Missing input fails before any output is modified, and a failed step
    is retried once.
    """
    require_disjoint_paths(source, lake, destination, "branded")
    reconciliation = Reconciliation()
    with open_dataset(spark, source) as dataset:
        dataset.require(REPORT_COLUMNS)
        branded_df = retry_once(
            dataset.scan,
            lambda rows: _write_branded_rows(
                rows, lake, branded_format, reconciliation
            ),
        )
    _summarise_and_publish(branded_df, reconciliation, lake, destination)


def refresh_from_archives(
    spark: SparkSession,
    source: str,
    lake: str,
    destination: Destination,
    years: Sequence[int],
    quarters: Sequence[int] = (1, 2, 3, 4),
    branded_format: DatasetFormat = "parquet",
) -> DataFrame:
    """Run a full refresh directly from the archives under ``source`` for the given years and quarters.

    Unreadable archives are skipped. They are logged, listed in ``unreadable_archives`` in the lake, and
    returned. See ``full_refresh`` for the other outputs.
    """
    require_disjoint_paths(source, lake, destination, "branded", "unreadable_archives")
    selected_archives = archives.filter_by_quarters(
        list_files(spark, source), years, quarters
    )
    reconciliation = Reconciliation()
    with storage.scratch_folder(spark, "survey") as scratch_dir:
        scan_result = archives.survey(selected_archives, scratch_dir)
        scan_result.log_unreadable()
        scan_result.delivery.require_files(f"the chosen archives of {source}")
        branded_df = retry_once(
            _write_branded_rows,
            scan_result.delivery.records(reserved=["brand"]),
            lake,
            branded_format,
            reconciliation,
        )
        _summarise_and_publish(branded_df, reconciliation, lake, destination)
        return retry_once(
            _write_and_reload, scan_result.unreadable, f"{lake}/unreadable_archives"
        )


def require_disjoint_paths(
    source: str | None, lake: str, destination: Destination, *outputs: str
) -> None:
    """Raise if the paths of the input, tables, summary folders and other ``outputs`` would overwrite one another."""
    output_paths = [
        f"{lake}/{name}"
        for name in (*outputs, *(layout.name for layout in layouts.SUMMARY_LAYOUTS))
    ]
    table_paths = (
        list(map(destination.folder, layouts.SUMMARY_LAYOUTS))
        if isinstance(destination, Warehouse)
        else []
    )
    if source:
        storage.validate_no_path_overlap(
            destination.spark, source, *output_paths, *table_paths
        )
    for table_path in table_paths:
        storage.validate_no_path_overlap(destination.spark, table_path, *output_paths)


def publish_reconciled(
    counts_df: DataFrame, accounts: Reconciliation, lake: str, destination: Destination
) -> None:
    """Write the three summaries from materialized counts by day and brand, and publish them if all steps reconcile."""
    for layout, roll_up in ROLL_UPS.items():
        write_fn = partial(write_csv, path=f"{lake}/{layout.name}")
        retry_once(
            accounts.counted,
            layout.name,
            roll_up(counts_df),
            sums_of(*summaries.MEASURES),
            write_fn,
        )
    accounts.settle(destination.spark, lake)
    retry_once(
        destination.publish_together,
        {layout: roll_up(counts_df) for layout, roll_up in ROLL_UPS.items()},
    )


def _write_branded_rows(
    rows: DataFrame, lake: str, dataset_format: DatasetFormat, accounts: Reconciliation
) -> DataFrame:
    write_fn = storage.materialize if dataset_format == "parquet" else _write_and_reload
    path = f"{lake}/branded"
    return accounts.counted(
        "read", rows, row_totals(), lambda df: write_fn(summaries.with_brand(df), path)
    )


def _summarise_and_publish(
    branded_df: DataFrame, accounts: Reconciliation, lake: str, destination: Destination
) -> None:
    with storage.scratch_folder(destination.spark, "counts") as scratch_dir:
        counts_df = summaries.compute_partial_counts(
            branded_df, "brand", with_rows=True
        )
        write_fn = partial(storage.materialize, path=f"{scratch_dir}/counts")
        counts_df = retry_once(
            accounts.counted,
            "branded",
            counts_df,
            sums_of("row_count", *summaries.MEASURES),
            write_fn,
        )
        publish_reconciled(counts_df, accounts, lake, destination)
