"""Helpers for column references, SQL quoting, null handling and aggregation."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote and escape a name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote and escape a string as an SQL literal, for statements that do not support parameters."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def isin_null_safe(value: ColumnOrName, values: Collection) -> Column:
    """Like ``isin``, but a null matches None in ``values``."""
    in_values = column(value).isin([item for item in values if item is not None])
    return in_values | column(value).isNull() if None in values else in_values


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(column(value) > 0, column(value))


def non_negative_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is non-negative, otherwise null."""
    return F.when(column(value) >= 0, column(value))


def most_frequent(value: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Aggregate function: return the non-null value with the highest frequency, breaking ties by smallest value.

    Expects one row per value. Unlike ``mode``, it buffers one candidate per group rather than every value.
    """
    candidate = F.struct(
        (-column(frequency)).alias("order"), column(value).alias("value")
    )
    return F.min(F.when(column(value).isNotNull(), candidate))["value"]


def latest_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Aggregate function: return the latest non-null value by ``order_by``, breaking ties by largest value."""
    candidate = F.struct(column(order_by).alias("moment"), column(value).alias("value"))
    return F.max(F.when(column(value).isNotNull(), candidate))["value"]
