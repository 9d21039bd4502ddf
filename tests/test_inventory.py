"""Tests for stale listings and spare transfers, using hand-computed cases and transfer plan invariants."""

import random
from collections import Counter
from datetime import date, timedelta

from platterlake.modeling import queries
from platterlake.modeling.transfers import shipments
from platterlake.quality.stale_listings import find_stale_listings
from tests import brute_force, made_up
from tests.comparison import assert_rows_equal


def day(offset):
    return date(2019, 1, 25) + timedelta(offset)


def seen(serial, day_offsets, slot=1, failure="0"):
    return [
        made_up.report(serial, day(offset), failure, pod_id=9, pod_slot_num=slot)
        for offset in day_offsets
    ]


def test_stale_listing_uses_first_matching_reason(spark):
    reports = [
        *seen("failed", [0, 3]) + seen("failed", [2], failure="1"),
        *seen("retired", [0, 12]) + seen("only silent", [0, 13]),
        *seen("moved", [0, 4, 10])
        + seen("moved", [4, 6, 20], slot=2)
        + seen("moved", [7], slot=None),
        *seen("never here", [0, 20], slot=2),
    ]
    serials = ("failed", "retired", "only silent", "moved", "never here", "unknown")
    listings = [row for serial in serials for row in seen(serial, [*range(16), 15])]
    stale_df = find_stale_listings(
        spark.createDataFrame(made_up.make_arrow_table("slot_reports", listings)),
        spark.createDataFrame(made_up.make_arrow_table("drive_days", reports)),
    )
    assert_rows_equal(
        stale_df.drop("pod_id", "pod_slot_num"),
        [
            ("failed", "failed", day(3), day(15), 13, True),
            ("retired", "retired", day(13), day(15), 3, True),
            ("moved", "elsewhere", day(6), day(9), 4, False),
        ],
    )


def assert_transfers_are_maximal(balances, transfers):
    """Assert that transfers are valid and maximal, given ``balances`` of stock minus need per datacenter and model."""
    remaining = Counter(balances)
    for model, supplier, receiver, quantity in transfers:
        assert (
            quantity > 0
            and remaining[supplier, model] >= quantity
            and remaining[receiver, model] <= -quantity
        )
        remaining.update({(supplier, model): -quantity, (receiver, model): quantity})
    surplus_models, deficit_models = (
        {model for (_, model), balance in remaining.items() if balance * sign > 0}
        for sign in (1, -1)
    )
    assert not surplus_models & deficit_models


def test_shipment_count_is_less_than_datacenter_count(spark):
    rng = random.Random(0)
    stock_levels = [
        (f"site {n}", f"model {n % 7}", rng.randrange(5), rng.randrange(2 + n % 7))
        for n in range(700)
    ]
    transfers = shipments(
        spark.createDataFrame(
            stock_levels, ["datacenter", "model", "in_stock", "needed"]
        )
    ).collect()
    assert_transfers_are_maximal(
        {row[:2]: row[2] - row[3] for row in stock_levels}, transfers
    )
    assert (
        len({transfer[:3] for transfer in transfers})
        == len(transfers)
        < len(stock_levels)
    )


def test_transfers_are_consistent_with_spare_stock_plan(spark, data_dir):
    rows = {row[:2]: row for row in queries.spare_transfers(spark, data_dir).collect()}
    planned = {
        row[:2]: row[:7]
        for row in queries.spare_stock_plan(spark, data_dir).collect()
        if None not in row[:2]
    }
    lots = [
        lot
        for lot in brute_force.table(data_dir, "spare_stock")
        if None not in (lot["datacenter"], lot["model"])
    ]
    for key in {
        (lot["datacenter"], lot["model"]) for lot in lots if (lot["quantity"] or 0) > 0
    } - planned.keys():
        matching_lots = [
            lot for lot in lots if (lot["datacenter"], lot["model"]) == key
        ]
        lead_days = max(
            (
                lot["lead_days"]
                for lot in matching_lots
                if 1 <= (lot["lead_days"] or 0) <= 365
            ),
            default=30,
        )
        planned[key] = (
            *key,
            0,
            sum(max(lot["quantity"] or 0, 0) for lot in matching_lots),
            lead_days,
            0.0,
            0,
        )
    assert_rows_equal([row[:7] for row in rows.values()], planned.values())

    transfers = [
        (r.model, supplier, r.datacenter, n)
        for r in rows.values()
        for supplier, n in zip(r.suppliers, r.quantities)
    ]
    assert_transfers_are_maximal(
        {key: row.in_stock - row.needed for key, row in rows.items()}, transfers
    )
    for row in rows.values():
        assert row.suppliers == sorted(set(row.suppliers)) and row.received == sum(
            row.quantities
        )
        assert row.sent == sum(
            transfer[3]
            for transfer in transfers
            if transfer[:2] == (row.model, row.datacenter)
        )
        assert row.to_order == max(row.needed - row.in_stock, 0) - row.received
