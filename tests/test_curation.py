"""Tests that the curated refresh reconciles every row and that an archive rollback matches a full refresh."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from platterlake.errors import InputError, ReconciliationError
from platterlake.plans import curation, refresh
from platterlake.plans.rollback import rollback_archives
from platterlake.sources.database import Database
from platterlake.sources.datasets import read_table
from platterlake.sources.lakes import Lake
from platterlake.sources.layouts import (
    DAILY_SUMMARY,
    YEARLY_BRAND_SUMMARY,
    YEARLY_SUMMARY,
)
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import report

DAY = date(2019, 3, 1)
LATER = datetime(2019, 6, 1)
REPORTS = [
    report("resent", DAY, "1", model="ST1"),
    report("resent", DAY, "0", model="CT1", received_at=LATER, smart_5_raw=7),
    *[report("deleted", DAY, model="ST1")] * 2,
    report("restated", DAY, model="ST1"),
    report("", DAY, "1", model="ST1"),
    report(None, "2019-02-30"),
]
CORRECTIONS = [
    {
        "correction_id": i,
        "issued_at": LATER,
        "change_kind": kind,
        "date": str(DAY),
        "serial_number": serial,
    }
    | {"model": "WDC 1", "failure": "1"}
    for i, (kind, serial) in enumerate(
        [
            ("upsert", "deleted"),
            ("delete", "deleted"),
            ("upsert", "restated"),
            ("upsert", "new"),
            ("hold", "resent"),
        ]
    )
]


def make_df(spark, table_name, rows):
    return spark.createDataFrame(made_up.make_arrow_table(table_name, rows))


def curate(spark, output_dir, database):
    raw_df = make_df(spark, "drive_days", REPORTS)
    corrections_df = make_df(spark, "drive_corrections", CORRECTIONS * 2)
    return curation.curated_refresh(raw_df, corrections_df, str(output_dir), database)


def test_refresh_routes_rows_by_outcome_and_is_idempotent(spark, tmp_path):
    database = Database.from_session(spark)
    for _ in range(2):
        ledger_df = curate(spark, tmp_path, database)
    assert_rows_equal(
        ledger_df,
        [
            (DAY, "Seagate", 5, 1, 2, 2, 0, 0, 0),
            (DAY, "Crucial", 1, 0, 0, 0, 0, 1, 0),
            (DAY, "Western Digital", 0, 0, 0, 0, 2, 2, 2),
            (None, "Others", 1, 1, 0, 0, 0, 0, 0),
        ],
    )

    def read_output(table_name, *columns):
        return spark.read.parquet(str(tmp_path / table_name)).select(*columns)

    assert_rows_equal(
        read_output(
            "drive_days", "serial_number", "smart_5_raw", "copies", "correction_id"
        ),
        [("resent", 7, 2, None), ("restated", None, 0, 2), ("new", None, 0, 3)],
    )
    assert {*made_up.make_arrow_table("drive_days", []).column_names, "brand"} <= set(
        read_output("drive_days", "*").columns
    )
    assert_rows_equal(
        read_output("quarantined_reports", "reasons"),
        [("no_serial",), ("bad_date,no_serial",)],
    )
    assert_rows_equal(
        read_output("removed_reports", "serial_number", "copies"),
        [("deleted", 2), ("restated", 1)],
    )
    assert_rows_equal(
        read_output("unusable_corrections", "correction_id", "reasons"),
        [(4, "bad_kind")] * 2,
    )
    assert_rows_equal(
        database.read(YEARLY_BRAND_SUMMARY),
        [(2019, "Crucial", 1, 0), (2019, "Western Digital", 2, 2)],
    )


@pytest.mark.parametrize(
    ("step", "lost", "total"),
    [
        ("_clean", "resent", "rows_read"),
        ("_clean", "new", "added"),
        ("_set_aside", "deleted", "unbalanced_days"),
    ],
)
def test_dropped_row_fails_reconciliation_and_keeps_summaries(
    spark, tmp_path, warehouse, monkeypatch, step, lost, total
):
    warehouse.publish(
        DAILY_SUMMARY,
        spark.createDataFrame([("1999-01-01", 1, 1)], DAILY_SUMMARY.columns),
    )
    original_step = getattr(curation, step)
    monkeypatch.setattr(
        curation,
        step,
        lambda *dfs: original_step(*dfs).where(
            ~F.col("serial_number").eqNullSafe(lost)
        ),
    )
    with pytest.raises(ReconciliationError, match=total):
        curate(spark, tmp_path / "curated", warehouse)
    assert_rows_equal(warehouse.read(DAILY_SUMMARY), [("1999-01-01", 1, 1)])
    assert not json.loads((tmp_path / "curated" / "reconciliation.json").read_text())[
        "agrees"
    ]


def test_refresh_rejects_output_path_overlapping_input(
    spark, tmp_path, warehouse, odd_dir
):
    make_df(spark, "drive_days", REPORTS).write.partitionBy("source_archive").parquet(
        str(tmp_path / "drive_days")
    )
    raw_df = spark.read.parquet(str(tmp_path / "drive_days"))
    corrections_df = read_table(spark, odd_dir, "drive_corrections")
    with pytest.raises(InputError, match="overlaps"):
        curation.curated_refresh(raw_df, corrections_df, str(tmp_path), warehouse)


def loaded(spark, tmp_path, warehouse, df):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.append(df)
    refresh.publish_summaries(df, warehouse)
    return lake


def test_rollback_keeps_non_empty_periods_and_can_repeat_after_reload(
    spark, tmp_path, warehouse
):
    bad_rows = [
        report("w", day, "1", source_archive="wrong.zip")
        for day in (date(2018, 5, 5), DAY, date(2019, 3, 2))
    ]
    lake = loaded(
        spark,
        tmp_path,
        warehouse,
        make_df(spark, "drive_days", [*bad_rows, report(None, DAY)]),
    )
    changes_df = rollback_archives(lake, warehouse, ["wrong.zip"]).where(
        "report = 'yearly'"
    )
    assert_rows_equal(
        changes_df.drop("report", "brand"),
        [("2018", 1, 1, None, None), ("2019", 2, 2, 0, 0)],
    )
    assert_rows_equal(warehouse.read(DAILY_SUMMARY), [(str(DAY), 0, 0)])

    lake.append(make_df(spark, "drive_days", bad_rows[:1]))
    with pytest.raises(InputError, match="do not hold all rows"):
        rollback_archives(lake, warehouse, ["wrong.zip"])
    assert lake.read().count() == 2
    refresh.publish_summaries(lake.read(), warehouse)
    rollback_archives(lake, warehouse, ["wrong.zip"])
    assert_rows_equal(warehouse.read(YEARLY_SUMMARY), [(2019, 0, 0)])
