"""Strict parsing and validation of raw report strings.

Spark's casts are lenient: they accept ``2019`` or ``2019-1-1 x`` as a date and ``1d`` as a number. The
parsers here validate the format first, return null or false for malformed input, and never raise.
They also accept columns that are already typed.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from platterlake.functions.columns import ColumnOrName, column

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_PADDED_INTEGER_PATTERN = r"\A *([+-]?[0-9]+)(?:\.0+)? *\z"
_PADDED_ONE_PATTERN = r"\A *\+?0*1(?:\.0+)? *\z"


def _as_string(value: ColumnOrName) -> Column:
    return column(value).cast("string")


def is_non_empty(value: ColumnOrName) -> Column:
    """Check that the value is neither null nor empty. A whitespace-only string counts as non-empty."""
    return column(value).isNotNull() & (_as_string(value) != "")


def empty_to_null(value: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.when(_as_string(value) != "", column(value))


def normalize_serial(value: ColumnOrName = "serial_number") -> Column:
    """Trim a serial number and uppercase its ASCII letters, to match the form printed on the drive."""
    return F.translate(
        F.trim(_as_string(value)), string.ascii_lowercase, string.ascii_uppercase
    )


def matches_date_format(value: ColumnOrName) -> Column:
    """Check that the value matches ``yyyy-MM-dd``. It may still be an invalid date, such as ``2019-02-30``."""
    return _as_string(value).rlike(_DATE_PATTERN)


def parse_date(value: ColumnOrName) -> Column:
    """Parse a date in exactly the format ``yyyy-MM-dd``, returning null for anything else."""
    return F.when(matches_date_format(value), _as_string(value).try_cast("date"))


def is_integer(value: ColumnOrName) -> Column:
    """Check that the value is an optionally signed string of digits that fits in 64 bits."""
    return (
        _as_string(value).rlike(_INTEGER_PATTERN)
        & _as_string(value).try_cast("bigint").isNotNull()
    )


def parse_integer(value: ColumnOrName, data_type: DataType) -> Column:
    """Parse an exact integer such as ``7``, `` 7`` or ``7.0``. Return null if malformed or out of the type's range."""
    return F.regexp_extract(_as_string(value), _PADDED_INTEGER_PATTERN, 1).try_cast(
        data_type
    )


def is_number(value: ColumnOrName) -> Column:
    """Check that the value is an optionally signed string of digits with an optional fractional part."""
    return _as_string(value).rlike(_NUMBER_PATTERN)


def parse_number(value: ColumnOrName) -> Column:
    """Trim the value and parse it as a double, returning null if it is malformed."""
    trimmed = F.trim(_as_string(value))
    return F.when(is_number(trimmed), trimmed.try_cast("double"))


def is_failure(value: ColumnOrName = "failure") -> Column:
    """Check whether the value parses as the number 1, such as ``1`` or ``1.0``. Never returns null."""
    # Nearly every row is 0, so the cheap substring check short-circuits the regex for most rows.
    return F.coalesce(
        _as_string(value).contains("1") & _as_string(value).rlike(_PADDED_ONE_PATTERN),
        F.lit(False),
    )
