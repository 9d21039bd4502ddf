"""Tests for strict string parsing, brand rules and day bitmasks."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platterlake.functions import periods, text
from platterlake.functions.brands import brand, likely_brand
from tests import brute_force


def evaluate(spark, values, *expressions, kind="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"number int, value {kind}"
    ).orderBy("number")
    results = [tuple(row) for row in df.select(*expressions).collect()]
    return [row[0] for row in results] if len(expressions) == 1 else results


@pytest.mark.parametrize(
    ("expected", "models"),
    {
        "Crucial": ["CT250", "CT"],
        "Dell BOSS": ["DELLBOSS VD"],
        "HGST": ["HGST H40"],
        "Seagate": ["ST4000", "Seagate SSD", "STEC Z1"],
        "Toshiba": ["TOSHIBA M7"],
        "Western Digital": ["WDC W60"],
        "Others": [
            "Hitachi H5",
            "WD Blue",
            "DELL BOSS",
            "Toshiba M7",
            "SEAGATE X",
            "st4000",
            " ST4000",
            "",
            None,
        ],
    }.items(),
)
def test_brand_matches_exact_prefix(spark, expected, models):
    assert set(evaluate(spark, models, brand("value"))) == {expected}


def test_brand_uses_first_matching_custom_rule(spark):
    rules = [("S", "short"), ("ST", "long"), ("it's 100%\\", "literal")]
    assert evaluate(spark, ["ST4", "it's 100%\\!", "X"], brand("value", rules)) == [
        "short",
        "literal",
        "Others",
    ]


def test_likely_brand_ignores_spaces_and_ascii_case_only(spark):
    models = ["dell boss", " s t4", "ſt4", "\tST4", None]
    assert evaluate(spark, models, likely_brand("value")) == [
        "Dell BOSS",
        "Seagate",
        None,
        None,
        None,
    ]


# Much longer lists exceed Hypothesis's per-example data limit, which makes it abort the test.
@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.text("0123456789-+. \n١eT", max_size=11)
        | st.from_regex(r"\d{4}-[01]\d-[0-3]\d"),
        min_size=200,
        max_size=200,
    )
)
def test_parsers_match_python_reference(spark, values):
    values += [
        None,
        "1",
        " 1 ",
        "+01.00",
        "1.",
        "1d",
        "-1",
        "0000-01-01",
        "2020-02-29",
        "2019-02-29",
        "2019-01-01\n",
    ]
    actual = evaluate(
        spark,
        values,
        text.parse_date("value"),
        text.is_failure("value"),
        text.parse_number("value"),
    )
    numbers = [
        float(value) if brute_force.is_number((value or "").strip(" ")) else None
        for value in values
    ]
    assert actual == list(
        zip(
            map(brute_force.real_date, values),
            map(brute_force.is_failure, values),
            numbers,
        )
    )


@pytest.mark.parametrize(
    ("kind", "values"), [("int", [1, 2, None]), ("double", [1.0, 1.5, None])]
)
def test_is_failure_supports_numeric_columns(spark, kind, values):
    assert evaluate(spark, values, text.is_failure("value"), kind=kind) == [
        True,
        False,
        False,
    ]


def test_integers_must_fit_64_bits(spark):
    values = ["+007", "-9223372036854775808", "9223372036854775808", " 1", "1.0"]
    assert evaluate(spark, values, text.is_integer("value")) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_extracts_first_and_last_day_from_bitmask(spark):
    month = F.lit(date(2019, 1, 1))
    bounds = evaluate(
        spark,
        [0, 1, 0b10110, 1 << 30],
        periods.first_day_in_mask(month, "value"),
        periods.last_day_in_mask(month, "value"),
        kind="bigint",
    )
    assert [[day and day.day for day in pair] for pair in bounds] == [
        [None, None],
        [1, 1],
        [2, 5],
        [31, 31],
    ]
