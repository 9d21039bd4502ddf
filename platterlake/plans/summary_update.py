"""Incrementally merge a delivery of new rows into the published daily table without rescanning earlier rows."""

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.operators.summaries import MEASURES, daily_summary
from platterlake.sources import storage
from platterlake.sources.layouts import DAILY_SUMMARY, conform_to_layout
from platterlake.sources.warehouse import Warehouse

_CHANGES_SCHEMA = f"{DAILY_SUMMARY.columns}, previous_count bigint, previous_failures bigint, change string"


def merge_delivery(warehouse: Warehouse, df: DataFrame, delivery_id: str) -> DataFrame:
    """Add the counts from ``df`` to the daily table, however old the dates, and return the values before and after.

    ``change`` marks each date as ``inserted``, ``updated`` or ``unchanged``. The merge is idempotent per delivery id:
    a redelivery or restart only returns the original changes. Republishing the table clears the delivery history,
    except for deliveries that the warehouse records as included in the new rows; merging those is a no-op.
    """
    version = warehouse.version(DAILY_SUMMARY)
    folder_name = f"delivery-{quote(delivery_id, safe='')}"
    changes_path = (
        f"{warehouse.folder(DAILY_SUMMARY)}_changes/{version.generation}/{folder_name}"
    )
    is_new = delivery_id not in version.changes
    if is_new or not storage.exists(warehouse.spark, f"{changes_path}/_SUCCESS"):
        delta_df = conform_to_layout(
            daily_summary(df if is_new else df.limit(0)), DAILY_SUMMARY
        )
        published_df = (
            warehouse.read(DAILY_SUMMARY) if version.number else delta_df.limit(0)
        )
        _merge_counts(published_df, delta_df).write.mode("overwrite").parquet(
            changes_path
        )
    changes_df = warehouse.spark.read.schema(_CHANGES_SCHEMA).parquet(changes_path)
    warehouse.upsert(
        DAILY_SUMMARY, changes_df.where(F.col("change") != "unchanged"), delivery_id
    )
    return changes_df


def _merge_counts(published_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    previous_df = published_df.toDF("date", "previous_count", "previous_failures")
    added_count, added_failures = (F.coalesce(name, F.lit(0)) for name in MEASURES)
    change_type = (
        F.when(F.col("previous_count").isNull(), "inserted")
        .when(added_count + added_failures > 0, "updated")
        .otherwise("unchanged")
    )
    return previous_df.join(delta_df, "date", "full").select(
        "date",
        (F.coalesce("previous_count", F.lit(0)) + added_count).alias("drive_count"),
        (F.coalesce("previous_failures", F.lit(0)) + added_failures).alias(
            "drive_failures"
        ),
        "previous_count",
        "previous_failures",
        change_type.alias("change"),
    )
