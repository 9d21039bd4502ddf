"""Spare drive inventory planning per datacenter and model."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platterlake.modeling.outlook import fit_hazard_forecast
from platterlake.operators.reports import SERIAL, get_valid_reports

MAX_LEAD_DAYS = 365
DEFAULT_LEAD_DAYS = 30

INVENTORY_KEY = ["datacenter", "model"]


def plan_spares(
    raw: DataFrame, stock: DataFrame, start: date, end: date, service_level: float
) -> DataFrame:
    """Compute the spares ``needed`` and ``to_order`` per datacenter and model with active drives the day before ``start``.

    ``forecast`` is the expected number of failures in the period, based only on earlier rows. Failures during the
    lead time are modeled as Poisson at that rate, and ``needed`` covers them with probability ``service_level``.
    Each drive is assigned to its last reported datacenter. Lots with a null quantity count as empty, and the longest
    valid lead time among a model's lots is used. Lots with a null datacenter or model are ignored.
    """
    if not 0 < service_level < 1:
        raise ValueError("The service level must lie between 0 and 1")
    as_of = start - timedelta(days=1)
    period_days = (end - start).days + 1
    hazard_forecast = fit_hazard_forecast(raw, as_of=as_of)
    reports = get_valid_reports(
        raw.where(F.col("date") <= as_of.isoformat()).dropna(subset="datacenter")
    )
    latest_datacenter = F.min(F.struct(-F.unix_date("day"), "datacenter"))["datacenter"]
    drive_locations = reports.groupBy(SERIAL).agg(latest_datacenter.alias("datacenter"))
    demand = (
        hazard_forecast.drives.join(drive_locations, SERIAL, "left")
        .groupBy(*INVENTORY_KEY)
        .agg(
            F.count("*").alias("drives"),
            F.sum(hazard_forecast.failure_chance(period_days, retiring=True)).alias(
                "forecast"
            ),
        )
    )
    plan = demand.join(aggregate_inventory(stock), INVENTORY_KEY, "left").fillna(
        {"in_stock": 0, "lead_days": DEFAULT_LEAD_DAYS}
    )
    plan = plan.withColumn(
        "needed",
        poisson_quantile(
            F.col("forecast") * F.col("lead_days") / period_days, service_level
        ),
    )
    to_order = F.greatest(F.col("needed") - F.col("in_stock"), F.lit(0))
    return plan.select(
        *INVENTORY_KEY,
        "drives",
        "in_stock",
        "lead_days",
        "forecast",
        "needed",
        to_order.alias("to_order")
    )


def aggregate_inventory(stock: DataFrame) -> DataFrame:
    """Aggregate stock lots into ``in_stock`` and ``lead_days`` per datacenter and model."""
    max_valid_lead_days = F.max(
        F.when(F.col("lead_days").between(1, MAX_LEAD_DAYS), F.col("lead_days"))
    )
    return stock.groupBy(*INVENTORY_KEY).agg(
        F.sum(F.greatest("quantity", F.lit(0))).alias("in_stock"),
        F.coalesce(max_valid_lead_days, F.lit(DEFAULT_LEAD_DAYS)).alias("lead_days"),
    )


def poisson_quantile(mean: Column, probability: float) -> Column:
    """Return the smallest count at which the CDF of a Poisson distribution with this mean reaches ``probability``."""
    # Counts further than this from the mean have negligible probability at double precision.
    half_width = 12 * F.sqrt(mean) + 40
    lower_bound = F.greatest(F.floor(mean - half_width), F.lit(0))

    def add_term(acc: Column, count: Column) -> Column:
        mass = acc["chance"] * mean / count
        num_below = acc["short"] + (acc["total"] < acc["wanted"]).cast("bigint")
        return (
            acc.withField("chance", mass)
            .withField("total", acc["total"] + mass)
            .withField("short", num_below)
        )

    def accumulate_pmf(threshold: Column) -> Column:
        """Sum the PMF, scaled to 1 at the lower bound, into ``total``. ``short`` counts partial sums below ``threshold``."""
        initial = {
            "chance": F.lit(1.0),
            "total": F.lit(1.0),
            "short": F.lit(0).cast("bigint"),
            "wanted": threshold,
        }
        counts = F.sequence(lower_bound + 1, F.ceil(mean + half_width))
        return F.aggregate(
            counts,
            F.struct(*(value.alias(name) for name, value in initial.items())),
            add_term,
        )

    return (
        lower_bound
        + accumulate_pmf(probability * accumulate_pmf(F.lit(0.0))["total"])["short"]
    )
