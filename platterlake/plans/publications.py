"""Diff the published tables against their previous versions, and roll back a bad publication.

A refresh can pass reconciliation even though its input was incomplete, in which case the tables lose days. Both
jobs read only stored table versions, never drive-level rows, so their cost does not grow with the lake.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.operators.summaries import MEASURES
from platterlake.plans import dashboard
from platterlake.sources import storage
from platterlake.sources.layouts import SUMMARY_LAYOUTS
from platterlake.sources.warehouse import Warehouse

_KEY_COLUMNS = ("report", "period", "brand")
_PREVIOUS_MEASURES = ("previous_count", "previous_failures")


def compare_reports(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two snapshots of ``all_reports``, returning every row with its counts in each, or nulls where it is absent.

    The ``change`` column is ``inserted``, ``deleted``, ``updated`` or ``unchanged``.
    """
    join_conditions = [
        F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in _KEY_COLUMNS
    ]
    change_type = (
        F.when(F.col("old.report").isNull(), "inserted")
        .when(F.col("new.report").isNull(), "deleted")
        .when(F.array(*_PREVIOUS_MEASURES) == F.array(*MEASURES), "unchanged")
        .otherwise("updated")
    )
    key_cols = (
        F.coalesce(f"old.{key}", f"new.{key}").alias(key) for key in _KEY_COLUMNS
    )
    joined_df = (
        before_df.toDF(*_KEY_COLUMNS, *_PREVIOUS_MEASURES)
        .alias("old")
        .join(after_df.alias("new"), join_conditions, "full")
    )
    return joined_df.select(
        *key_cols, *_PREVIOUS_MEASURES, *MEASURES, change_type.alias("change")
    )


def get_last_changes(warehouse: Warehouse) -> DataFrame:
    """Return the rows inserted, deleted or updated by each table's last change, in the ``compare_reports`` schema."""
    diff_df = compare_reports(
        dashboard.as_reports(warehouse.read_previous), dashboard.all_reports(warehouse)
    )
    return diff_df.where(F.col("change") != "unchanged")


def rollback_publication(warehouse: Warehouse) -> DataFrame:
    """Restore all three tables to their state before the last publication, and return the resulting diff.

    The rollback is idempotent. See ``Warehouse.undo`` for the cases in which it is rejected.
    """
    before_df = storage.materialize(dashboard.all_reports(warehouse))
    warehouse.undo(SUMMARY_LAYOUTS)
    return compare_reports(before_df, dashboard.all_reports(warehouse))
