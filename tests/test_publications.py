"""Tests that tables are published atomically and that a publication can be inspected and rolled back."""

from dataclasses import replace

import pytest

from platterlake.errors import InputError
from platterlake.plans import publications, refresh
from platterlake.plans.summary_update import merge_delivery
from platterlake.sources import storage
from platterlake.sources.database import SWAP_ROWS_SQL, Database
from platterlake.sources.layouts import (
    DAILY_SUMMARY,
    SUMMARY_LAYOUTS,
    YEARLY_BRAND_SUMMARY,
    YEARLY_SUMMARY,
)
from platterlake.sources.warehouse import Warehouse
from tests import made_up
from tests.comparison import assert_rows_equal
from tests.made_up import report

OLD_REPORTS = [
    report("a", "2018-12-31", "1", model="ST1"),
    report("a", "unknown", model="ST1"),
]
NEW_REPORTS = [
    report("b", "2019-01-01", model="WDC 1"),
    report("a", "unknown", "1", model="ST1"),
]
OLD_TABLES = [
    [("", 1, 0), ("2018-12-31", 1, 1)],
    [(None, 1, 0), (2018, 1, 1)],
    [(None, "Seagate", 1, 0), (2018, "Seagate", 1, 1)],
]
NEW_TABLES = [
    [("", 1, 1), ("2019-01-01", 1, 0)],
    [(None, 1, 1), (2019, 1, 0)],
    [(None, "Seagate", 1, 1), (2019, "Western Digital", 1, 0)],
]


def make_reports_df(spark, reports):
    return spark.createDataFrame(made_up.make_arrow_table("drive_days", reports))


def publish(destination, reports, layouts=SUMMARY_LAYOUTS):
    refresh.publish_summaries(
        make_reports_df(destination.spark, reports), destination, layouts
    )


def assert_tables(destination, expected):
    for layout, rows in zip(SUMMARY_LAYOUTS, expected):
        assert_rows_equal(destination.read(layout), rows)


@pytest.mark.parametrize("step", ["commit_text", "write_marker"])
def test_failure_at_last_table_or_release_marker_leaves_tables_unchanged(
    spark, warehouse, monkeypatch, step
):
    publish(warehouse, OLD_REPORTS)
    original_step = getattr(storage, step)

    def failing_step(session, path, *args):
        if YEARLY_BRAND_SUMMARY.name in path or "_releases" in path:
            raise OSError("storage is away")
        original_step(session, path, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, step, failing_step)
        publish(warehouse, NEW_REPORTS)
    assert_tables(warehouse, OLD_TABLES)
    assert_tables(replace(warehouse, database=f"{warehouse.database}_2"), OLD_TABLES)

    publish(warehouse, NEW_REPORTS, [YEARLY_SUMMARY])
    assert_tables(warehouse, [OLD_TABLES[0], NEW_TABLES[1], OLD_TABLES[2]])
    publish(warehouse, NEW_REPORTS)
    assert_tables(warehouse, NEW_TABLES)
    assert_rows_equal(warehouse.read_previous(DAILY_SUMMARY), OLD_TABLES[0])


def test_failure_after_release_marker_still_updates_all_tables(warehouse, monkeypatch):
    publish(warehouse, OLD_REPORTS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "_point", lambda *_: 1 / 0)
        publish(warehouse, NEW_REPORTS)
    assert_tables(warehouse, NEW_TABLES)


@pytest.mark.parametrize("swap", [(), SWAP_ROWS_SQL], ids=["tables", "rows"])
def test_database_keeps_old_tables_if_last_insert_or_swap_fails(
    spark, monkeypatch, swap
):
    database = replace(Database.from_session(spark), swap=swap)
    original_swap_statements = Database._swap_statements
    publish(database, OLD_REPORTS)
    with pytest.raises(Exception, match="truncation"):
        # VARCHAR(10) fits a date but not the new brand name.
        publish(replace(database, text_type="VARCHAR(10)"), NEW_REPORTS)
    assert_tables(database, OLD_TABLES)

    def invalid_swap_statements(self, connection, layout, is_new):
        return original_swap_statements(self, connection, layout, is_new) + ["junk"] * (
            layout == YEARLY_BRAND_SUMMARY
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Syntax"):
        patch.setattr(Database, "_swap_statements", invalid_swap_statements)
        publish(database, NEW_REPORTS)
    assert_tables(database, OLD_TABLES)
    publish(database, NEW_REPORTS)
    assert_tables(database, NEW_TABLES)


def test_last_changes_lists_inserts_updates_and_deletes(warehouse):
    publish(warehouse, OLD_REPORTS)
    assert [
        row.change for row in publications.get_last_changes(warehouse).collect()
    ] == ["inserted"] * 6
    publish(warehouse, NEW_REPORTS)
    assert_rows_equal(
        publications.get_last_changes(warehouse)
        .where("report = 'yearly_brand'")
        .drop("report"),
        [
            ("", "Seagate", 1, 0, 1, 1, "updated"),
            ("2018", "Seagate", 1, 1, None, None, "deleted"),
            ("2019", "Western Digital", None, None, 1, 0, "inserted"),
        ],
    )
    publish(warehouse, NEW_REPORTS)
    assert publications.get_last_changes(warehouse).isEmpty()


def test_undo_requires_single_publication_that_replaced_existing_rows(spark, warehouse):
    publish(warehouse, OLD_REPORTS)
    with pytest.raises(InputError, match="no publication over rows"):
        warehouse.undo(SUMMARY_LAYOUTS)
    warehouse.amend_together(
        {layout: warehouse.read(layout) for layout in SUMMARY_LAYOUTS}, ["restated"]
    )
    with pytest.raises(InputError, match="no publication over rows"):
        warehouse.undo(SUMMARY_LAYOUTS)
    publish(warehouse, NEW_REPORTS)
    merge_delivery(warehouse, make_reports_df(spark, OLD_REPORTS), "late")
    with pytest.raises(InputError, match="one publication"):
        warehouse.undo(SUMMARY_LAYOUTS)
    assert_rows_equal(warehouse.read(YEARLY_SUMMARY), NEW_TABLES[1])
