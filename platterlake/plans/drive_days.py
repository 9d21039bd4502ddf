"""Load downloaded archives into the typed table of drive reports that every analysis reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from platterlake.functions.text import parse_integer
from platterlake.plans.incremental_load import ArchiveLake
from platterlake.sources import storage
from platterlake.sources.archives import parse_archive_period
from platterlake.sources.csv_files import Delivery
from platterlake.sources.datasets import SCHEMAS, table_path
from platterlake.sources.files import file_name, list_files
from platterlake.sources.tables import to_struct_type, create_empty_df


def load_drive_days(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Incrementally load new quarterly archives under ``source`` into the ``drive_days`` table in ``data_dir``.

    Every record becomes a row, with the archive's name as ``source_archive`` and its modification time as
    ``received_at``. Strings are unchanged, and a numeric column is null unless its value is an integer within range.
    Returns the ``archive_path`` and ``problem`` of unreadable archives, which the next run retries.

    Each load is committed to a staging folder next to the table and its files are then moved in, so they are written
    once and the table can be used as a streaming source. Files left staged by an interrupted run are moved by the next.
    """
    table_dir = table_path(data_dir, "drive_days")
    storage.validate_no_path_overlap(spark, source, table_dir, f"{table_dir}_loads")
    staging_lake = ArchiveLake(spark, f"{table_dir}_loads")
    load_id = staging_lake.commit(
        list_files(spark, source).where(parse_archive_period()[0].isNotNull()),
        _cast_records,
    )
    for folder in (
        staging_lake.folder("records", committed_id)
        for committed_id in staging_lake.loads()
    ):
        for name in storage.list_matching_names(spark, f"{folder}/*.parquet"):
            storage.move(spark, f"{folder}/{name}", table_dir)
    if not storage.exists(spark, table_dir):
        create_empty_df(spark, SCHEMAS["drive_days"]).write.parquet(table_dir)
    failed_in_this_load = (F.col("load_id") == load_id) & (
        F.col("load_status") == "failed"
    )
    return (
        staging_lake.log().where(failed_in_this_load).select("archive_path", "problem")
    )


def _cast_records(delivery: Delivery, archives: DataFrame) -> DataFrame:
    lineage_cols = {
        "source_archive": file_name("archive_path"),
        "received_at": F.col("landed_at"),
    }
    schema = to_struct_type(SCHEMAS["drive_days"])

    def cast_field(field: StructField) -> Column:
        if field.name in lineage_cols:
            return lineage_cols[field.name]
        return (
            F.col(field.name)
            if field.dataType == StringType()
            else parse_integer(field.name, field.dataType)
        )

    records_df = delivery.records(
        [name for name in schema.names if name not in lineage_cols]
    )
    records_df = records_df.join(
        archives.withColumnRenamed("path", "archive_path"), "archive_path"
    )
    return records_df.select(*(cast_field(field).alias(field.name) for field in schema))
