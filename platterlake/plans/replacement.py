"""Replace a loaded archive with its corrected download, in both the lake and the published summaries.

Rolling back the archive and reloading it would temporarily publish an empty quarter. Instead, a single change to all
three tables subtracts the old counts and adds the new ones, and the archive's lake partition is then overwritten. Other
archives are never written, and are read only for days whose counts came entirely from the old archive.

The change id recorded in the tables includes a hash of the new counts. A run interrupted before the lake is updated can
therefore be completed by rerunning it, and cannot be confused with a run that has different input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.errors import SchemaError
from platterlake.operators.summaries import MEASURES, add_up, compute_brand_counts
from platterlake.plans import dashboard, rollback
from platterlake.plans.publications import compare_reports
from platterlake.plans.refresh import ROLL_UPS
from platterlake.sources import storage
from platterlake.sources.csv_files import REPORT_COLUMNS
from platterlake.sources.lakes import Lake, repartition_by_date_range
from platterlake.sources.layouts import conform_to_layout
from platterlake.sources.warehouse import Warehouse


def replace_archive(
    lake: Lake, warehouse: Warehouse, archive: str, df: DataFrame
) -> DataFrame:
    """Overwrite the lake partition ``archive`` with ``df``, and restate the three published tables.

    The tables then match a full refresh of the lake. An archive not yet in the lake is added, and an empty ``df``
    removes it. ``df`` is evaluated more than once, so its data must not change during the run. It may omit lake
    columns, and its new columns are added to a lake that has no explicit schema. Rows that have expired from the lake
    remain counted, so exclude their days from ``df``.

    Raises ``InputError`` before making any changes if a column's type differs from the lake's, or if the tables do not
    include the archive's old rows. Returns the published rows before and after, as produced by ``compare_reports``.
    """
    lake_df = lake.read()
    df = _align_to_lake_schema(df, lake_df, lake.partition_by, archive)
    before_df = storage.materialize(dashboard.all_reports(warehouse))
    with storage.scratch_folder(lake.spark, "replacement") as scratch_dir:
        new_counts_df = storage.materialize(
            compute_brand_counts(df), f"{scratch_dir}/new"
        )
        change_id = rollback.next_change_id(
            lake, f"replacement {_hash_counts(new_counts_df)}", archive
        )
        rollback.require_no_pending_change(lake, warehouse, [archive], [change_id])

        pending_archives = {
            layout: [archive]
            for layout in ROLL_UPS
            if change_id not in warehouse.version(layout).changes
        }
        old_counts_df = rollback.compute_archive_counts(
            lake, lake_df, [archive], scratch_dir
        )
        restated_tables = {}
        for layout, remaining_df in rollback.restate_without_archives(
            lake, warehouse, old_counts_df, [archive], pending_archives, scratch_dir
        ).items():
            restated_tables[layout] = add_up(
                remaining_df.unionByName(
                    conform_to_layout(ROLL_UPS[layout](new_counts_df), layout)
                ),
                *layout.sort_by,
            )
        warehouse.amend_together(restated_tables, [change_id])
    lake.replace_partitions(
        repartition_by_date_range(df, lake.partition_by), [archive], [change_id]
    )
    return compare_reports(before_df, dashboard.all_reports(warehouse))


def _align_to_lake_schema(
    df: DataFrame, lake_df: DataFrame, partition_by: str, archive: str
) -> DataFrame:
    """Set the partition column to ``archive`` and return ``df`` with all lake columns followed by any new ones."""
    if missing_columns := [name for name in REPORT_COLUMNS if name not in df.columns]:
        raise SchemaError(
            f"The new rows of {archive} lack the columns {missing_columns}"
        )
    df = df.withColumn(
        partition_by, F.lit(archive).cast(lake_df.schema[partition_by].dataType)
    )
    lake_types = {name.lower(): dtype for name, dtype in lake_df.dtypes}
    if mismatched_columns := [
        name
        for name, dtype in df.dtypes
        if lake_types.get(name.lower(), dtype) != dtype
    ]:
        raise SchemaError(
            f"The new rows of {archive} have other types than the lake in {mismatched_columns}"
        )
    return lake_df.limit(0).unionByName(df, allowMissingColumns=True)


def _hash_counts(counts_df: DataFrame) -> str:
    """Return an order-independent hash of the counts by day and brand."""
    hashes_df = add_up(counts_df, "day", "brand").select(
        F.xxhash64("day", "brand", *MEASURES).alias("hash")
    )
    return f"{(hashes_df.agg(F.bit_xor('hash')).first()[0] or 0) % 2**64:016x}"
