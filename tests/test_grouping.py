"""Tests that aggregating high-cardinality keys matches a plain groupBy while keeping task sizes bounded."""

import pytest
from pyspark.sql import functions as F

from platterlake.operators import grouping
from platterlake.plans import compaction
from tests import sessions
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("busy", ["false", "id % 2 = 0"])
def test_repartitions_by_key_but_aggregates_hot_key_map_side(spark, monkeypatch, busy):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1000)
    drive_expr = f"if({busy}, null, string(id div 4)) AS drive"
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        drive_expr, "nullif(id % 3, 0) AS day", "id"
    )
    aggregations = F.count("*"), F.min("id")
    grouped_df = grouping.aggregate_by_key(df, ["drive", "day"], *aggregations)
    assert_rows_equal(
        grouped_df, df.groupBy("drive", "day").agg(*aggregations).collect()
    )

    partition_sizes = grouped_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partition_sizes) >= 20 and max(size for _, size in partition_sizes) < 1500
    )


def make_wide_df(spark):
    """Build 20,000 incompressible rows, plus 100 duplicates and two rows that differ only in which column is null."""
    archive_expr = "nullif(string(id % 2), '0') AS source_archive"
    columns = archive_expr, "string(id) AS serial_number", "string(id % 4) AS failure"
    df = (
        spark.range(20_000)
        .union(spark.range(100))
        .selectExpr(*columns, "sha2(string(id), 512) AS note")
    )
    return df.union(
        spark.createDataFrame(
            [("1", None, None, "x"), ("1", None, "x", None)], df.schema.toNullable()
        )
    )


@pytest.mark.parametrize("words", [None, 1])
def test_distinct_count_is_exact_without_shuffling_full_rows(spark, monkeypatch, words):
    if words:
        monkeypatch.setattr(compaction, "_FILTER_WORDS", words)
    file_counts_df = spark.createDataFrame(
        [(None, 1), ("1", 2)], "source_archive string, file_count bigint"
    )
    with sessions.bytes_shuffled(spark) as shuffle_bytes:
        summary_df = compaction.summarise_partitions(
            make_wide_df(spark), file_counts_df
        )
        assert_rows_equal(
            summary_df,
            [
                (None, 10_050, 10_000, 10_050, 0, 1),
                ("1", 10_052, 10_002, 10_050, 5025, 2),
            ],
        )
    assert words or 0 < sum(shuffle_bytes) < 20_000 * 40
