"""Rebalance spares from datacenters with a surplus to those with a shortfall before ordering new stock."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterlake.modeling.spares import INVENTORY_KEY, plan_spares, aggregate_inventory
from platterlake.sources import storage


def plan_transfers(
    raw: DataFrame, stock: DataFrame, start: date, end: date, service_level: float
) -> DataFrame:
    """Return the spares plan for a period with the quantities ``received``, ``sent`` and left ``to_order``.

    There is one row per non-null datacenter and model with drives in service or spares in stock. Spares of a model
    that a datacenter does not run are all surplus. ``suppliers`` lists the source datacenters sorted by name, and
    ``quantities`` holds the corresponding number of spares from each.
    """
    plan = (
        plan_spares(raw, stock, start, end, service_level)
        .drop("to_order")
        .dropna(subset=INVENTORY_KEY)
    )
    plan = storage.materialize(plan)
    unused_stock = (
        aggregate_inventory(stock)
        .where(F.col("in_stock") > 0)
        .dropna(subset=INVENTORY_KEY)
        .join(plan, INVENTORY_KEY, "left_anti")
    )
    inventory = storage.materialize(
        plan.unionByName(unused_stock, allowMissingColumns=True).fillna(0)
    )

    transfers = storage.materialize(shipments(inventory))
    inbound = transfers.groupBy(F.col("receiver").alias("datacenter"), "model").agg(
        F.sort_array(F.collect_list(F.struct("supplier", "quantity"))).alias(
            "receipts"
        ),
        F.sum("quantity").alias("received"),
    )
    outbound = transfers.groupBy(F.col("supplier").alias("datacenter"), "model").agg(
        F.sum("quantity").alias("sent")
    )
    return (
        inventory.join(inbound, INVENTORY_KEY, "left")
        .join(outbound, INVENTORY_KEY, "left")
        .fillna(0)
        .select(
            *inventory.columns,
            F.coalesce("receipts.supplier", F.array()).alias("suppliers"),
            F.coalesce("receipts.quantity", F.array()).alias("quantities"),
            "received",
            "sent",
            (
                F.greatest(F.col("needed") - F.col("in_stock"), F.lit(0))
                - F.col("received")
            ).alias("to_order"),
        )
    )


def shipments(inventory: DataFrame) -> DataFrame:
    """Match surpluses to shortfalls, returning ``model``, ``supplier``, ``receiver`` and ``quantity``.

    ``inventory`` has ``in_stock`` and ``needed`` per datacenter and model. For each model, running totals turn the
    surpluses and the shortfalls, largest first, into two series of intervals. Each overlap between them is a shipment.
    This moves as many spares as possible in fewer shipments than there are datacenters, and avoids a cross join.
    If supply is insufficient, the largest shortfalls are filled first.
    """
    balance = F.col("in_stock") - F.col("needed")
    imbalances = inventory.where(balance != 0).select(
        *INVENTORY_KEY, (balance > 0).alias("supplies"), F.abs(balance).alias("spares")
    )
    cumulative_window = Window.partitionBy("model", "supplies").orderBy(
        F.desc("spares"), "datacenter"
    )
    intervals = imbalances.withColumn("end", F.sum("spares").over(cumulative_window))

    # Forward-fill the supplier and receiver in descending order of interval end to assign both to each segment.
    descending_window = Window.partitionBy("model").orderBy(F.desc("end"), "supplies")
    supplier, receiver = (
        F.last(
            F.when(F.col("supplies") == is_supplier, F.col("datacenter")),
            ignorenulls=True,
        ).over(descending_window)
        for is_supplier in (True, False)
    )
    quantity = F.col("end") - F.lead("end", default=0).over(descending_window)
    segments = intervals.select(
        "model",
        supplier.alias("supplier"),
        receiver.alias("receiver"),
        quantity.alias("quantity"),
    )
    return segments.dropna().where(F.col("quantity") > 0)
