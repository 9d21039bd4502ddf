"""Schemas and readers for the drive fleet tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "drive_days": """
        date string, serial_number string, model string, capacity_bytes bigint, failure string,
        datacenter string, vault_id bigint, pod_id bigint, pod_slot_num int,
        smart_1_normalized bigint, smart_1_raw bigint, smart_5_normalized bigint, smart_5_raw bigint,
        smart_9_raw bigint, smart_12_raw bigint, smart_187_raw bigint, smart_188_raw bigint,
        smart_194_raw bigint, smart_197_raw bigint, smart_198_raw bigint, smart_241_raw bigint,
        source_archive string, received_at timestamp_ntz""",
    "drive_corrections": """
        correction_id bigint, issued_at timestamp_ntz, change_kind string, date string,
        serial_number string, model string, capacity_bytes bigint, failure string""",
    "drive_swaps": """
        swap_id bigint, swapped_at timestamp_ntz, logged_at timestamp_ntz, pod_id bigint, pod_slot_num int,
        old_serial string, new_serial string, reason string, note string""",
    "drive_models": """
        model string, media string, rated_gb int, rpm int, warranty_months int, price_cents bigint""",
    "brand_rules": "rule_id bigint, model_prefix string, label string",
    "quarter_archives": "archive_path string, fetched_at timestamp_ntz, zip_bytes binary",
    "extracted_files": "file_path string, landed_at timestamp_ntz, file_bytes binary",
    "slot_reports": "date string, serial_number string, pod_id bigint, pod_slot_num int, received_at timestamp_ntz",
    "spare_stock": "lot_id bigint, datacenter string, model string, quantity int, lead_days int",
    "load_log": "entry_id bigint, archive_path string, load_status string, logged_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily drive reports."""
    return read_table(spark, data_dir, "drive_days")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the named table's declared schema.

    ``max_bytes`` limits the size of each micro-batch, in which case files are processed oldest first.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(folder)
