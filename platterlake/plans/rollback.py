"""Roll back incorrectly loaded archives from a lake and from the summaries published from it.

Both measures are additive, so only the archives' own rows are read and their counts subtracted. Each table records the
rollbacks it has applied, and the rows are deleted from the lake last. This makes a rollback idempotent: a repeated or
resumed run computes the same counts and subtracts them only from tables that have not yet been updated.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.errors import InputError
from platterlake.functions.columns import isin_null_safe, named
from platterlake.operators.reports import SERIAL
from platterlake.operators.summaries import (
    MEASURES,
    compute_brand_counts,
    compute_partial_counts,
    with_brand,
)
from platterlake.plans import dashboard
from platterlake.plans.refresh import ROLL_UPS
from platterlake.sources import storage
from platterlake.sources.lakes import Lake
from platterlake.sources.layouts import TableLayout, conform_to_layout
from platterlake.sources.warehouse import Warehouse


def rollback_archives(
    lake: Lake, warehouse: Warehouse, archives: Sequence[str]
) -> DataFrame:
    """Delete the lake partitions of the given archives, and restate the three published tables.

    The tables then match a full refresh of the remaining rows: a published row is deleted if it has no source rows
    left. Archives not in the lake are ignored, and rows that have expired from it remain counted. Raises ``InputError``
    before making any changes if the subtraction would leave a table with a negative drive or failure count.

    Returns every row published at the start of the run, keyed by ``report``, ``period`` and ``brand``, with its
    ``previous_count``, ``previous_failures`` and both current measures, which are null if the row was deleted.
    """
    before_df = storage.materialize(dashboard.all_reports(warehouse))
    lake_df = lake.read()
    with storage.scratch_folder(lake.spark, "rollback") as scratch_dir:
        counts_df = compute_archive_counts(lake, lake_df, archives, scratch_dir)
        loaded_archives = (
            counts_df.select(named(lake.partition_by)).distinct().collect()
        )
        change_ids = {
            name: next_change_id(lake, "withdrawal", name)
            for (name,) in loaded_archives
        }
        require_no_pending_change(lake, warehouse, archives, change_ids.values())

        pending_archives = {}
        for layout in ROLL_UPS:
            applied_ids = warehouse.version(layout).changes
            if archive_names := [
                name
                for name, change_id in change_ids.items()
                if change_id not in applied_ids
            ]:
                pending_archives[layout] = archive_names
        for layout, remaining_df in restate_without_archives(
            lake, warehouse, counts_df, archives, pending_archives, scratch_dir
        ).items():
            warehouse.amend(
                layout,
                remaining_df,
                [change_ids[name] for name in pending_archives[layout]],
            )
    if change_ids:
        lake.replace_partitions(lake_df.limit(0), change_ids, change_ids.values())
    return _compare_counts(before_df, dashboard.all_reports(warehouse))


def compute_archive_counts(
    lake: Lake, lake_df: DataFrame, archives: Sequence[str], scratch_dir: str
) -> DataFrame:
    """Filter ``lake_df`` to the given archives and aggregate both measures by day, brand and archive."""
    archive_df = with_brand(
        lake_df.where(named(lake.partition_by).isin(list(archives)))
    )
    return storage.materialize(
        compute_partial_counts(archive_df, "brand", lake.partition_by),
        f"{scratch_dir}/withdrawn",
    )


def restate_without_archives(
    lake: Lake,
    warehouse: Warehouse,
    counts_df: DataFrame,
    archives: Sequence[str],
    pending_archives: Mapping[TableLayout, Sequence[str]],
    scratch_dir: str,
) -> dict[TableLayout, DataFrame]:
    """Return each table minus the archives' counts. ``pending_archives`` lists the archives each table still includes."""
    subtracted_tables = {}
    archive_col = named(lake.partition_by)
    for layout, archive_names in pending_archives.items():
        delta_df = conform_to_layout(
            ROLL_UPS[layout](counts_df.where(archive_col.isin(list(archive_names)))),
            layout,
        )
        remaining_df = _subtract_counts(warehouse.read(layout), delta_df, layout)
        subtracted_tables[layout] = storage.materialize(
            remaining_df, f"{scratch_dir}/{layout.name}"
        )
    if not subtracted_tables:
        return {}

    retained_df = lake.read().where(
        archive_col.isNull() | ~archive_col.isin(list(archives))
    )
    no_serial_df = retained_df.where(
        isin_null_safe(SERIAL, [None, ""])
        & _build_emptied_periods_filter(subtracted_tables)
    )
    no_serial_df = storage.materialize(
        compute_brand_counts(no_serial_df), f"{scratch_dir}/uncounted"
    )
    restated_tables = {}
    for layout, remaining_df in subtracted_tables.items():
        retained_keys_df = conform_to_layout(
            ROLL_UPS[layout](no_serial_df), layout
        ).alias("other")
        zero_count_df = (
            remaining_df.where("is_emptied")
            .alias("own")
            .join(retained_keys_df, _key_join_conditions(layout), "left_semi")
        )
        restated_tables[layout] = (
            remaining_df.where("NOT is_emptied").union(zero_count_df).drop("is_emptied")
        )
    return restated_tables


def next_change_id(lake: Lake, change_type: str, archive: str) -> str:
    """Return the first unapplied change id. Ids are numbered because an archive can undergo the same change repeatedly."""
    change_ids = (f"{change_type} {number} of {archive}" for number in count(1))
    return next(
        change_id for change_id in change_ids if not lake.has_applied(change_id)
    )


def require_no_pending_change(
    lake: Lake,
    warehouse: Warehouse,
    archives: Sequence[str],
    current_change_ids: Collection[str],
) -> None:
    """Raise if an interrupted run changed these archives in the tables but not the lake, unless this run retries it."""
    archive_names = set(map(str, archives))
    for change_id in {
        applied_id
        for layout in ROLL_UPS
        for applied_id in warehouse.version(layout).changes
    }:
        if (
            change_id.partition(" of ")[2] in archive_names
            and change_id not in current_change_ids
            and not lake.has_applied(change_id)
        ):
            raise InputError(
                f"The {change_id} was stopped halfway; run it again, or refresh the tables in full"
            )


def _key_join_conditions(layout: TableLayout) -> list[Column]:
    return [
        F.col(f"own.{key}").eqNullSafe(F.col(f"other.{key}")) for key in layout.sort_by
    ]


def _subtract_counts(
    published_df: DataFrame, delta_df: DataFrame, layout: TableLayout
) -> DataFrame:
    """Subtract ``delta_df`` from the published counts. ``is_emptied`` flags affected rows with both measures at zero."""
    differences = [
        F.col(f"own.{name}") - F.coalesce(f"other.{name}", F.lit(0))
        for name in MEASURES
    ]
    is_emptied = (
        F.col("other.drive_count").isNotNull()
        & (differences[0] == 0)
        & (differences[1] == 0)
    )
    return (
        published_df.alias("own")
        .join(delta_df.alias("other"), _key_join_conditions(layout), "full")
        .select(
            *(f"own.{key}" for key in layout.sort_by),
            *(
                difference.alias(name)
                for difference, name in zip(differences, MEASURES)
            ),
            is_emptied.alias("is_emptied"),
        )
    )


def _build_emptied_periods_filter(
    subtracted_tables: dict[TableLayout, DataFrame],
) -> Column:
    """Build a ``date`` range filter covering the emptied rows of all tables. Raise if any count is negative or null.

    Rows with no serial number and no failure contribute to neither measure, but keep their period in the published
    tables. They must be looked up in the lake, and the range filter lets Parquet skip all other days.
    """
    periods = (
        df.withColumn("period", F.col(layout.sort_by[0]).cast("string"))
        for layout, df in subtracted_tables.items()
    )
    periods = reduce(
        DataFrame.union,
        (df.select("period", *MEASURES, "is_emptied") for df in periods),
    )
    emptied_period = F.when(F.col("is_emptied"), F.coalesce("period", F.lit("")))
    invalid_count = F.count_if(~(F.least(*MEASURES) >= 0).eqNullSafe(True))
    min_period, max_period, invalid_count = periods.agg(
        F.min(emptied_period), F.max(emptied_period), invalid_count
    ).first()
    if invalid_count:
        raise InputError(
            "The published tables do not hold all rows of these archives; refresh them in full instead"
        )
    if not min_period:
        return F.lit(min_period is not None)
    # A period is a day or a year. "~" sorts after any date suffix, so the upper bound covers the whole year.
    return F.col("date").between(min_period, f"{max_period}~")


def _compare_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    join_keys = ["report", "period", "brand"]
    previous_df = before_df.toDF(
        *join_keys, "previous_count", "previous_failures"
    ).alias("own")
    join_conditions = [
        F.col(f"own.{key}").eqNullSafe(F.col(f"other.{key}")) for key in join_keys
    ]
    return previous_df.join(after_df.alias("other"), join_conditions, "left").select(
        "own.*", *MEASURES
    )
