"""Tests that physical plans keep the properties they need to run efficiently on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from platterlake.cli import discover_reports
from platterlake.operators import summaries
from platterlake.plans.lake import filter_by_periods
from platterlake.quality.deliveries import find_duplicate_files
from platterlake.sources.archives import survey
from platterlake.sources.datasets import read_reports, read_table
from platterlake.sources.files import get_archive_file_set
from tests.sessions import settings

# These queries need Python workers to open archives or run numerical code on bounded-size aggregates.
_PYTHON_WORKER_QUERIES = {
    "archive_manifest",
    "bootstrap_failure_rates",
    "rate_factor_fit",
    "weibull_life_fit",
}
_ANALYSIS_NAMES = [
    name
    for name, query in discover_reports().items()
    if ".plans." not in query.__module__
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize("name", _ANALYSIS_NAMES)
def test_analyses_avoid_cross_joins_and_python_udfs(spark, odd_dir, name):
    plan = get_executed_plan(discover_reports()[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert name in _PYTHON_WORKER_QUERIES or not re.search(
        "InPandas|InArrow|ArrowEvalPython", plan
    )


def test_daily_summary_prunes_columns_and_aggregates_before_shuffle(
    spark, sample_dir, whole_plans
):
    plan = get_executed_plan(summaries.daily_summary(read_reports(spark, sample_dir)))
    assert "ReadSchema: struct<date:string,serial_number:string,failure:string>" in plan
    assert "partial_count" in plan.split("Exchange")[-1] and "SortAggregate" not in plan


def test_period_filter_is_pushed_down_to_parquet_scan(spark, sample_dir, whole_plans):
    plan = get_executed_plan(
        filter_by_periods(read_reports(spark, sample_dir), [2019], [3])
    )
    assert (
        "GreaterThanOrEqual(date,2019-07-01), LessThanOrEqual(date,2019-09-30)" in plan
    )
    assert "Exchange" not in plan


def test_excluding_corrupt_archives_uses_broadcast_join(spark, tmp_path, odd_dir):
    scan_result = survey(
        get_archive_file_set(read_table(spark, odd_dir, "quarter_archives")),
        str(tmp_path),
    )
    records_df = scan_result.delivery.records()
    assert scan_result.unreadable_count and records_df.collect()
    assert "BroadcastHashJoin" in get_executed_plan(
        records_df
    ) and "SortMergeJoin" not in get_executed_plan(records_df)


def test_duplicate_file_detection_splits_skewed_join_partitions(spark):
    content = F.when(F.col("id") % 3 == 0, "a\nhot").otherwise(
        F.concat(F.lit("a\n"), F.floor(F.col("id") / 3))
    )
    files_df = spark.range(0, 9000, 1, 4).select(
        F.concat("id", F.lit(".csv")).alias("path"),
        F.col("id").alias("size"),
        F.timestamp_seconds("id").alias("landed_at"),
        content.cast("binary").alias("content"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        duplicates_df = find_duplicate_files(files_df)
        assert len(duplicates_df.collect()) == 2999 + 3000
    assert "skew=true" in get_executed_plan(duplicates_df)


def test_at_risk_drives_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(discover_reports()["at_risk_drives"](spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(datacenter.*\n.*WindowGroupLimit.*Partial", plan
    )
