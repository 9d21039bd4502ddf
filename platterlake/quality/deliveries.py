"""Data quality checks on delivered files and archives. Each takes a file set (see ``sources.files``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterlake.functions.columns import named
from platterlake.functions.text import is_integer, is_number, parse_date
from platterlake.sources import archives, csv_files, storage
from platterlake.sources.files import filter_data_files, classify_path


def archive_manifest(files_df: DataFrame) -> DataFrame:
    """List the members of every archive, with a ``verdict`` indicating whether each would be loaded.

    A truncated or non-ZIP archive produces a single row with the verdict ``unreadable``.
    """
    year, quarter = archives.parse_archive_period()
    verdict = F.when(F.col("member").isNull(), "unreadable").otherwise(
        classify_path("member")
    )
    return archives.list_members(files_df).select(
        F.col("path").alias("archive_path"),
        year.alias("year"),
        quarter.alias("quarter"),
        "member",
        "size_bytes",
        verdict.alias("verdict"),
    )


def detect_header_drift(files_df: DataFrame) -> DataFrame:
    """Return each column's file and header layout counts, position range, and first and last landing times."""
    header_stats_df = (
        csv_files.read_headers(files_df)
        .groupBy("header")
        .agg(
            F.count("*").alias("files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    layouts_df = storage.materialize(header_stats_df)
    total_files = layouts_df.agg(F.sum("files")).scalar()

    columns_df = layouts_df.withColumn(
        "column_name", F.explode(F.array_distinct("header"))
    )
    position = F.array_position("header", F.col("column_name")).cast("int")
    column_stats_df = columns_df.groupBy("column_name").agg(
        F.sum("files").alias("file_count"),
        F.count("*").alias("layout_count"),
        F.min(position).alias("min_position"),
        F.max(position).alias("max_position"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
    missing_count = (total_files - F.col("file_count")).alias("missing_count")
    return column_stats_df.select(
        "column_name", "file_count", missing_count, *column_stats_df.columns[2:]
    )


def infer_column_types(delivery: csv_files.CsvDelivery) -> DataFrame:
    """For each column in any header, count the values that parse as each type and infer the narrowest common type."""
    value = F.col("value")
    occurrences = F.col("occurrences")
    type_checks = {
        "value_count": value.isNotNull(),
        "integer_count": is_integer(value),
        "number_count": is_number(value),
        "date_count": parse_date(value).isNotNull(),
    }
    counts_df = (
        delivery.value_counts()
        .groupBy("column_name")
        .agg(
            *(
                F.sum(F.when(condition, occurrences).otherwise(0)).alias(name)
                for name, condition in type_checks.items()
            )
        )
    )
    value_count = F.col("value_count")
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(F.col("integer_count") == value_count, "bigint")
        .when(F.col("number_count") == value_count, "double")
        .when(F.col("date_count") == value_count, "date")
        .otherwise("string")
    )
    return counts_df.withColumn("inferred_type", inferred_type)


def write_typed_records(files_df: DataFrame, target: str) -> DataFrame:
    """Overwrite a Parquet table with the merged records cast to their inferred types.

    Inference scans every value, so no value is lost in a cast. Returns the result of ``infer_column_types``.
    """
    with storage.scratch_folder(files_df.sparkSession, "delivered") as scratch_dir:
        delivery = csv_files.read_files(files_df).stored_in(scratch_dir)
        column_names = delivery.names()
        types_df = storage.materialize(infer_column_types(delivery))
        # Safe to collect: there is one row per column, and ``delivery.names()`` has validated the column count.
        type_by_column = dict(types_df.select("column_name", "inferred_type").collect())
        records_df = delivery.records(column_names)
        fields = records_df.columns[len(delivery.origin) :]
        typed_cols = [
            named(field).cast(type_by_column[name]).alias(field)
            for name, field in zip(column_names, fields)
        ]
        records_df.select(*delivery.origin, *typed_cols).write.mode(
            "overwrite"
        ).parquet(target)
    return types_df


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find stored data files that are byte-identical to an earlier file, whose path is returned as ``original_path``.

    Files with no records are ignored, since they would match each other but cannot inflate any counts. Only each
    file's SHA-256 digest is shuffled, not its content.
    """
    text = F.replace(F.decode("content", "ISO-8859-1"), F.lit("\r\n"), F.lit("\n"))
    has_records = F.btrim(text, F.lit("\n")).contains("\n")
    non_empty_df = (
        filter_data_files(files_df)
        .where(has_records)
        .withColumn("digest", F.sha2("content", 256))
    )
    digests_df = storage.materialize(non_empty_df.drop("content"))

    originals_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("landed_at", "path"))["path"].alias("original_path"),
        F.count("*").alias("copy_count"),
    )
    duplicates_df = digests_df.join(
        storage.materialize(originals_df.where(F.col("copy_count") > 1)), "digest"
    )
    return duplicates_df.where(F.col("path") != F.col("original_path")).select(
        F.col("path").alias("file_path"),
        "original_path",
        F.col("size").alias("size_bytes"),
        "copy_count",
    )
