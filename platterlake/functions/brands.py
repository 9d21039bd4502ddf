"""Derive a drive's brand from its model name prefix."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from platterlake.functions.columns import ColumnOrName, column

BrandRules = Sequence[tuple[str, str]]

# (model prefix, brand) pairs.
BRAND_RULES: BrandRules = (
    ("CT", "Crucial"),
    ("DELLBOSS", "Dell BOSS"),
    ("HGST", "HGST"),
    ("Seagate", "Seagate"),
    ("ST", "Seagate"),
    ("TOSHIBA", "Toshiba"),
    ("WDC", "Western Digital"),
)
OTHER_BRAND = "Others"
BRANDS = (*dict.fromkeys(name for _, name in BRAND_RULES), OTHER_BRAND)


def _first_match(text: Column, rules: BrandRules, default: str | None) -> Column:
    matches = [F.when(text.startswith(prefix), name) for prefix, name in rules]
    return F.coalesce(*matches, F.lit(default).cast("string"))


def brand(model: ColumnOrName = "model", rules: BrandRules = BRAND_RULES) -> Column:
    """Return the brand of the first rule whose prefix matches the model, or ``Others``. Never null.

    Matching is case- and whitespace-sensitive, so ``st4000`` and `` ST4000`` both map to ``Others``.
    """
    return _first_match(column(model), rules, OTHER_BRAND)


def likely_brand(
    model: ColumnOrName = "model", rules: BrandRules = BRAND_RULES
) -> Column:
    """Return the matching brand, ignoring spaces and ASCII case, or null if no rule matches."""
    normalized_model = F.translate(
        column(model), string.ascii_lowercase + " ", string.ascii_uppercase
    )
    translation_table = str.maketrans(
        string.ascii_lowercase, string.ascii_uppercase, " "
    )
    return _first_match(
        normalized_model,
        [(prefix.translate(translation_table), name) for prefix, name in rules],
        None,
    )
