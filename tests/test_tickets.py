"""Test the ticket and slot audits on small synthetic datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from platterlake.quality import slots, tickets
from tests import made_up
from tests.comparison import assert_rows_equal

# In each slot the first drive reports on 1 March and the second on 3 March.
SLOTS = {1: "AB", 2: "CD", 3: "EF", 4: "GH", 5: "IJ", 6: "KL", 7: "M", 8: " N"}
SWAPPED_AT = datetime(2019, 3, 2, 12)
TICKETS = {
    1: (1, SWAPPED_AT, "A", "B"),
    2: (None, SWAPPED_AT, " c", "D"),
    3: (3, None, "F", "E"),
    4: (4, SWAPPED_AT, None, "H"),
    5: (None, None, "I", ""),
    6: (9, SWAPPED_AT, None, None),
    7: (7, SWAPPED_AT, "M", None),
    8: (8, SWAPPED_AT, None, "N"),
    9: (6, datetime(2018, 1, 1), None, "L"),
}


@pytest.fixture(scope="module")
def tables(spark):
    reports = [
        made_up.report(serial, date(2019, 3, day), pod_id=pod_id, pod_slot_num=0)
        for pod_id, serials in SLOTS.items()
        for day, serial in zip((1, 3), serials)
        if serial != " "
    ]
    columns = (
        "swap_id",
        "pod_slot_num",
        "pod_id",
        "swapped_at",
        "old_serial",
        "new_serial",
    )
    swaps = [
        dict(zip(columns, (swap_id, 0, *ticket))) for swap_id, ticket in TICKETS.items()
    ]
    arrow_tables = made_up.make_arrow_table(
        "drive_days", reports
    ), made_up.make_arrow_table("drive_swaps", swaps)
    return list(map(spark.createDataFrame, arrow_tables))


def test_unticketed_swaps_exclude_swaps_matched_by_ticket_serials(tables):
    unticketed_df = tickets.find_unticketed_swaps(*tables).select(
        "pod_id", "old_serial", "new_serial"
    )
    assert_rows_equal(unticketed_df, [(5, "I", "J"), (6, "K", "L")])


def test_missing_ticket_serials_are_validated_against_reports(tables):
    assert dict(
        tickets.find_suspect_tickets(*tables).select("swap_id", "issues").collect()
    ) == {
        2: "no_place,unknown_old",
        3: "no_time",
        4: "no_old",
        5: "no_time,no_place,no_new",
        6: "no_drive",
    }


def test_slot_conflict_ends_only_on_single_drive_day(spark):
    serials_by_day = {
        "01-30": "ab",
        "01-31": "aabA",
        "02-20": "cd",
        "02-21": "cc",
        "02-22": "ce",
        "02-30": "xy",
    }
    rows = [
        {"date": f"2019-{day}", "serial_number": serial, "pod_id": 1, "pod_slot_num": 2}
        for day, serials in serials_by_day.items()
        for serial in [*serials, "", None]
    ]
    assert_rows_equal(
        slots.find_slot_conflicts(
            spark.createDataFrame(made_up.make_arrow_table("slot_reports", rows))
        ),
        [
            (
                1,
                2,
                date(2019, 1, 30),
                date(2019, 2, 20),
                3,
                ["A", "a", "b", "c", "d"],
                3,
                False,
            ),
            (1, 2, date(2019, 2, 22), date(2019, 2, 22), 1, ["c", "e"], 2, True),
        ],
    )
