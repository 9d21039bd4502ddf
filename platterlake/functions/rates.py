"""Failure rates and their confidence intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platterlake.functions.columns import ColumnOrName, column

# Converts failures per drive-day to percent per drive-year.
AFR_SCALE_FACTOR = 36500.0
Z_95 = 1.96


def annualized_failure_rate(
    failures: ColumnOrName = "failures", drive_days: ColumnOrName = "days_observed"
) -> Column:
    """Return failures per 100 drive-years, or null if there are no drive-days."""
    return F.try_divide(AFR_SCALE_FACTOR * column(failures), column(drive_days))


def wilson_bounds(
    successes: ColumnOrName, trials: ColumnOrName, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds of ``successes / trials``, without continuity correction."""
    k = column(successes).cast("double")
    n = column(trials).cast("double")
    center = k + z * z / 2
    margin = z * F.sqrt(k * (n - k) / n + z * z / 4)
    lower = F.when(k == 0, 0.0).otherwise((center - margin) / (n + z * z))
    return lower, (center + margin) / (n + z * z)
