"""Windows and gap filling for tables that have one row per day or month.

The size of such a table is bounded by its date range, regardless of the number of input reports, so these are
the only windows in the package that may be unpartitioned.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platterlake.functions.periods import months_apart


def day_window(
    start_offset: int, end_offset: int, within: Sequence[str] = ()
) -> WindowSpec:
    """Return a range window from ``start_offset`` to ``end_offset`` calendar days relative to the current ``day``."""
    return (
        Window.partitionBy(*within)
        .orderBy(F.unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def fill_calendar(
    counts: DataFrame,
    unit: Literal["day", "month"],
    within: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing day or month after the first row of each series.

    ``counts`` has a date column named after ``unit``, the ``within`` partition columns, and otherwise only counts.
    Each series ends at its last row, or at the period ``until`` if given.
    """
    diff_periods, add_periods = (
        (F.datediff, F.date_add) if unit == "day" else (months_apart, F.add_months)
    )
    next_period = F.lead(unit).over(Window.partitionBy(*within).orderBy(unit))
    gap_size = F.coalesce(
        diff_periods(next_period, unit) - 1,
        F.lit(0) if until is None else diff_periods(until, unit),
    )
    count_columns = [name for name in counts.columns if name not in (unit, *within)]
    expanded = counts.withColumn("missing_after", gap_size)
    expanded = expanded.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "missing_after"))
    )
    return expanded.select(
        *within,
        add_periods(unit, "step").alias(unit),
        *(
            F.when(F.col("step") == 0, F.col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
    )
