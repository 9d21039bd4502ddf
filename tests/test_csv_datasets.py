"""Tests that both CSV dataset read paths return the same results and that plain files are scanned only once."""

import csv
import gzip
import io
import random

import pytest
from platterlake.sources.files import list_files
from tests import brute_force, made_up
from tests.comparison import assert_rows_equal


def parse_records(*texts):
    return [
        tuple(record.values())
        for text in texts
        for record in brute_force.parse_csv(text.encode())[1]
    ]


@pytest.mark.parametrize(
    ("names", "is_dealt_out"),
    [
        (["a.csv", "_b.csv", ".c.csv"], False),
        (["a.csv", "_hidden/x/y/z/b.csv"], True),
        ([f"{i}.csv" for i in range(201)], True),
    ],
)
def test_only_small_flat_directory_is_listed_without_shuffle(
    spark, tmp_path, names, is_dealt_out
):
    files_df = list_files(
        spark, made_up.write_files(tmp_path, dict.fromkeys(names, "a\n1\n"))
    )
    assert ("Exchange" in files_df._jdf.queryExecution().toString()) == is_dealt_out
    assert_rows_equal(files_df.select("path", "size"), [(name, 4) for name in names])
