"""Calendar period helpers and day-of-month bitmasks.

In a day mask, bit 0 represents day 1 of the month and bit 30 represents day 31. Masks are merged
with ``bit_or``, which is idempotent, so distinct days can be counted with a plain hash aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platterlake.functions.columns import ColumnOrName, column


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def months_apart(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def validate_quarters(quarters: Sequence[int]) -> None:
    """Raise ``ValueError`` for a quarter outside 1-4, which would otherwise silently match no rows."""
    if not set(quarters) <= {1, 2, 3, 4}:
        raise ValueError(f"Quarters run from 1 to 4, got {list(quarters)}")


def enclosing_periods(day: ColumnOrName) -> Column:
    """Return an array of ``(level, period)`` structs for the date's month, quarter, year and the all-time total.

    Periods are formatted as ``2019-03``, ``2019-Q1``, ``2019`` and ``all``. A null date yields only the total.
    """
    date_str = column(day).cast("string")
    year = F.substring(date_str, 1, 4)
    labels = {
        "month": F.substring(date_str, 1, 7),
        "quarter": F.concat(year, F.lit("-Q"), F.quarter(day).cast("string")),
        "year": year,
        "total": F.lit("all"),
    }
    periods = [
        F.struct(F.lit(level).alias("level"), label.alias("period"))
        for level, label in labels.items()
    ]
    return F.filter(F.array(*periods), lambda entry: entry["period"].isNotNull())


def day_bit(day: ColumnOrName) -> Column:
    """Return a day mask with only this day's bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day) - 1)


def days_before(mask: ColumnOrName, day: ColumnOrName) -> Column:
    """Keep only the bits before ``day``, which must be in the mask's month."""
    return column(mask).bitwiseAND(day_bit(day) - 1)


def mask_from_day(mask: ColumnOrName, day: ColumnOrName) -> Column:
    """Keep only the bits on or after ``day``, which must be in the mask's month."""
    return column(mask).bitwiseAND(-day_bit(day))


def first_day_in_mask(month: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the earliest date set in a month's mask, or null if the mask is empty."""
    bits = column(mask)
    return F.when(bits != 0, F.date_add(month, F.bit_count(bits.bitwiseAND(-bits) - 1)))


def last_day_in_mask(month: ColumnOrName, mask: ColumnOrName) -> Column:
    """Return the latest date set in a month's mask, or null if the mask is empty."""
    return F.when(column(mask) != 0, F.date_add(month, F.length(F.bin(mask)) - 1))
