"""End-to-end CLI tests, from downloaded archives to the dashboard JSON."""

import json
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest

from platterlake import cli
from platterlake.sources.lakes import Lake
from platterlake.sources.layouts import YEARLY_SUMMARY
from tests import made_up
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a function that runs a CLI command and returns its output. ``@`` expands to the test's temp directory."""
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    made_up.write_files(
        tmp_path,
        {
            "in/data_Q1_2019.zip": made_up.make_zip(
                {"a.csv": made_up.SUMMARY_CSV.encode()}
            )
        },
    )

    def run_command(command: str, exit_code: int = 0) -> str:
        assert (
            cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == exit_code
        )
        return "".join(capsys.readouterr())

    return run_command


def read_published_rows(run, table, database):
    return [
        tuple(record.values())
        for record in json.loads(run(f"json {table} @tables --database {database}"))
    ]


def test_report_runs_on_loaded_archives(spark, run, tmp_path):
    run("load-drive-days @in @data")
    run("report yearly_brand_summary @data --output @brands")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "brands")), made_up.PUBLISHED_YEARLY_BRAND
    )


def test_jobs_write_to_given_output_paths(spark, run, tmp_path, odd_dir):
    run(f"type-rows {odd_dir} @typed")
    assert "more columns than year" in run(
        "expire @typed @counts 2019-10-01 --partition-by year", exit_code=1
    )
    spark.read.parquet(str(tmp_path / "typed")).write.partitionBy("year").parquet(
        str(tmp_path / "lake")
    )
    run("expire @lake @counts 2019-10-01 --partition-by year")
    run(f"correct {odd_dir} @corrected")
    run(f"train {odd_dir} 2020-01-01 @predictor")
    run(f"predict {odd_dir} 2020-01-01 2020-01-10 @predictor @risks")
    run(f"plan-spares {odd_dir} 2020-01-01 2020-03-31 @spares --service-level 0.99")
    run(f"plan-transfers {odd_dir} 2020-01-01 2020-03-31 @transfers")
    for output_dir in (
        "typed",
        "counts",
        "corrected/rejected",
        "risks",
        "spares",
        "transfers",
    ):
        assert not spark.read.parquet(str(tmp_path / output_dir)).isEmpty()
    for output_dir, partition_column in (
        ("lake", "year"),
        ("corrected/drive_days", "month"),
    ):
        assert (
            not Lake(spark, str(tmp_path / output_dir), partition_column)
            .read()
            .isEmpty()
        )


def test_curate_prints_ledger_by_brand(run, odd_dir):
    assert "superseded" in run(
        f"curate {odd_dir} @curated @tables --database cli_{uuid.uuid4().hex}"
    )


def test_load_archives_lists_only_newly_loaded_archives(run):
    assert "data_Q1_2019.zip" in run("load-archives @in @lake")
    assert "data_Q1_2019.zip" not in run("load-archives @in @lake")


def test_report_prints_to_console_or_writes_parquet(spark, run, tmp_path, odd_dir):
    assert "fleet_size" in run(f"report fleet_churn {odd_dir}")
    run(f"report warning_sign_table {odd_dir} --output @signs")
    assert spark.read.parquet(str(tmp_path / "signs")).count() == 6


@pytest.mark.parametrize(
    ("job", "table", "row_count"),
    [("drive_status", "status", 2), ("failure_swaps", "matches", 1)],
)
def test_streaming_job_processes_available_data_and_stops(
    spark, run, tmp_path, job, table, row_count
):
    reports = [
        made_up.report("a", date(2019, 1, 1), "1"),
        made_up.report("b", date(2019, 1, 1)),
    ]
    pq.write_to_dataset(
        made_up.make_arrow_table("drive_days", reports),
        tmp_path / "data" / "drive_days.parquet",
    )
    (tmp_path / "data" / "drive_swaps.parquet").mkdir()
    run(f"follow {job} @data @job")
    assert spark.read.parquet(str(tmp_path / "job" / table)).count() == row_count


def test_invalid_input_exits_with_error_message(run):
    assert "No CSV data" in run("refresh @absent @lake @tables", exit_code=1)
