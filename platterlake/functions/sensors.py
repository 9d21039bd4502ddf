"""Constants and column helpers for the S.M.A.R.T. attributes used in the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platterlake.functions.columns import ColumnOrName, column

# Counters that stay at zero on a healthy drive.
ERROR_COUNTERS = (
    "smart_5_raw",
    "smart_187_raw",
    "smart_188_raw",
    "smart_197_raw",
    "smart_198_raw",
)
# Sector error counters. Excludes smart_188_raw, which packs several timeout counts into one value.
SECTOR_COUNTERS = ("smart_5_raw", "smart_187_raw", "smart_197_raw", "smart_198_raw")
# Power-on hours, power cycles and blocks written: running totals that should never decrease.
CUMULATIVE_COUNTERS = ("smart_9_raw", "smart_12_raw", "smart_241_raw")
HOURS_PER_YEAR = 8760
# An error counter is trending up if it increased within this many days, including the current day.
TREND_WINDOW_DAYS = 7
# Temperatures outside this range, such as 0 and 255, are sensor errors.
VALID_CELSIUS_RANGE = (1, 99)


def celsius() -> Column:
    """Return the drive temperature in Celsius, or null if it is outside the valid range."""
    return F.when(
        F.col("smart_194_raw").between(*VALID_CELSIUS_RANGE), F.col("smart_194_raw")
    )


def count_or_zero(value: ColumnOrName) -> Column:
    """Cast a counter to double, replacing null and negative values with 0."""
    return F.greatest(column(value).cast("double"), F.lit(0.0))


def log_count(value: ColumnOrName) -> Column:
    """Return ``ln(1 + count)``, so that an increase from 0 to 9 errors has the same weight as one from 9 to 99."""
    return F.log1p(count_or_zero(value))
