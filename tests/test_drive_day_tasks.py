"""Tests that jobs operating at drive-day grain size their partitions by input row count."""

from datetime import date

import pytest

from platterlake.modeling import anomalies, prediction
from platterlake.operators import grouping
from platterlake.sources.datasets import read_reports, stream_table
from platterlake.statements import load_statement
from platterlake.streaming.ingest import ReportDedupe
from tests import made_up
from tests.brute_force import area_under_roc
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture
def small_tasks(monkeypatch):
    return lambda: monkeypatch.setattr(grouping, "ROWS_PER_TASK", 1000)


def test_anomalies_are_unchanged_with_small_partitions(spark, sample_dir, small_tasks):
    small_tasks()
    raw_df = read_reports(spark, sample_dir)
    assert max(anomalies._units(raw_df).rdd.glom().map(len).collect()) < 4000
    anomalies_df = anomalies.sensor_anomalies(raw_df, date(2020, 1, 1))
    assert_matches_sql(
        anomalies_df,
        load_statement("platterlake.modeling", "sensor_anomalies"),
        sample_dir,
    )


def test_report_batch_is_deduplicated_in_small_partitions(
    spark, tmp_path, sample_dir, small_tasks, monkeypatch
):
    small_tasks()
    original_computed = ReportDedupe._computed
    partition_sizes = []

    def spy_computed(job, df):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_computed(job, df)

    monkeypatch.setattr(ReportDedupe, "_computed", spy_computed)
    read_reports(spark, sample_dir).write.parquet(input_dir := str(tmp_path / "inbox"))
    job = ReportDedupe(spark, str(tmp_path / "job"))
    job.start(stream_table(spark, input_dir, "drive_days")).awaitTermination()
    assert (
        max(partition_sizes) < 4000
        and job.read().count()
        == job.read().distinct().count()
        == sum(partition_sizes)
        > 40_000
    )


def test_labeled_examples_are_unchanged_with_small_partitions(
    spark, sample_dir, small_tasks
):
    raw_df = read_reports(spark, sample_dir)
    end_date = date(2020, 3, 1)
    expected = prediction._build_labeled_examples(raw_df, None, end_date).collect()
    small_tasks()
    partitions = (
        prediction._build_labeled_examples(raw_df, None, end_date).rdd.glom().collect()
    )
    assert max(map(len, partitions)) < 4000
    assert_rows_equal((row for partition in partitions for row in partition), expected)


def test_labeled_examples_join_failures_without_broadcast(spark, small_tasks, capsys):
    small_tasks()
    days = date(2019, 1, 1), date(2019, 1, 2), date(2019, 3, 1)
    rows = [made_up.report(f"d{drive}", day) for drive in range(1000) for day in days]
    rows += [
        made_up.report(f"d{drive}", days[drive % 3], failure="1")
        for drive in range(600)
    ]
    examples_df = prediction._build_labeled_examples(
        spark.createDataFrame(made_up.make_arrow_table("drive_days", rows)),
        None,
        days[-1],
    )

    labels_by_failure_day = {0: [], 1: [1], 2: [0, 0]}
    expected = [
        labels_by_failure_day[drive % 3] if drive < 600 else [0, 0, 0]
        for drive in range(1000)
    ]
    assert_rows_equal(
        [row[:3] for row in examples_df.collect()],
        [
            (f"d{drive}", day, label)
            for drive, labels in enumerate(expected)
            for day, label in zip(days, labels)
        ],
    )
    examples_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    # Expect one shuffle for the reports and one for the failures.
    assert "Broadcast" not in plan and plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("tied", [0, 10_000])
def test_area_under_roc_is_computed_in_small_partitions(
    spark, small_tasks, monkeypatch, tied
):
    small_tasks()
    original_evaluate = prediction.BinaryClassificationEvaluator.evaluate
    partition_sizes = []

    def spy_evaluate(evaluator, df):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return original_evaluate(evaluator, df)

    monkeypatch.setattr(
        prediction.BinaryClassificationEvaluator, "evaluate", spy_evaluate
    )
    risk_expr = f"greatest(id, {tied}) / 20000 AS risk"
    label_expr = "int(id * 7919 % 20000 < id) AS label"
    scores_df = spark.range(20_000, numPartitions=1).selectExpr(risk_expr, label_expr)
    scores_pdf = scores_df.toPandas()
    assert prediction.area_under_roc(scores_df) == pytest.approx(
        area_under_roc(scores_pdf.label, scores_pdf.risk), abs=1e-9
    )
    assert max(partition_sizes) < 1500
