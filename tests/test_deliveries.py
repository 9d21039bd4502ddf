"""Tests that compare the delivered-file audits with pure Python reference implementations."""

import io
import re
import zipfile
from collections import defaultdict
from datetime import date

from platterlake.quality import deliveries, queries
from platterlake.sources.files import list_files
from tests import brute_force, made_up
from tests.comparison import assert_rows_equal


def test_archive_manifest(spark, data_dir):
    expected = []
    for row in brute_force.table(data_dir, "quarter_archives"):
        match = re.fullmatch(
            r"data_Q([1-4])_(\d{4})\.zip", row["archive_path"].split("/")[-1]
        )
        archive_fields = (
            row["archive_path"],
            *((int(match[2]), int(match[1])) if match else (None, None)),
        )
        if not zipfile.is_zipfile(io.BytesIO(row["zip_bytes"])):
            expected.append((*archive_fields, None, None, "unreadable"))
            continue
        for entry in zipfile.ZipFile(io.BytesIO(row["zip_bytes"])).infolist():
            skip_reason = "mac_folder" if entry.filename.endswith(".csv") else "not_csv"
            status = "read" if brute_force.is_data_file(entry.filename) else skip_reason
            expected += (
                []
                if entry.is_dir()
                else [(*archive_fields, entry.filename, entry.file_size, status)]
            )
    assert_rows_equal(queries.archive_manifest(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    files = [
        file for file in brute_force.read_extracted_files(data_dir) if file["header"]
    ]
    expected = []
    for name in {name for file in files for name in file["header"]}:
        files_with_column = [file for file in files if name in file["header"]]
        positions = [file["header"].index(name) + 1 for file in files_with_column]
        landing_times = [file["landed_at"] for file in files_with_column]
        layout_count = len({tuple(file["header"]) for file in files_with_column})
        counts = (
            len(files_with_column),
            len(files) - len(files_with_column),
            layout_count,
        )
        expected.append(
            (
                name,
                *counts,
                min(positions),
                max(positions),
                min(landing_times),
                max(landing_times),
            )
        )
    assert_rows_equal(queries.header_drift_report(spark, data_dir), expected)


def test_type_inference(spark, data_dir):
    values_by_column = defaultdict(list)
    for file in brute_force.read_extracted_files(data_dir):
        for name in set(file["header"] or []):
            values_by_column[name] += [
                record[name] for record in file["records"] if record[name] is not None
            ]
    expected = []
    for name, values in values_by_column.items():
        numeric_values = [value for value in values if brute_force.is_number(value)]
        castable_counts = {
            "bigint": sum(
                "." not in value and -(2**63) <= int(value) < 2**63
                for value in numeric_values
            ),
            "double": len(numeric_values),
            "date": sum(brute_force.real_date(value) is not None for value in values),
        }
        inferred_type = next(
            (
                dtype
                for dtype, count in castable_counts.items()
                if count == len(values) > 0
            ),
            "string",
        )
        expected.append((name, len(values), *castable_counts.values(), inferred_type))
    assert_rows_equal(queries.csv_type_inference(spark, data_dir), expected)


def test_records_are_written_with_inferred_types(spark, tmp_path):
    files = {
        "a.csv": "day,count,share,note\n2019-01-01,+007,1,1\n",
        "b.csv": "note,share,unused\nx,0.5,\n",
    }
    files_df = list_files(spark, made_up.write_files(tmp_path / "in", files))
    deliveries.write_typed_records(files_df, str(tmp_path / "out"))
    typed_df = spark.read.parquet(str(tmp_path / "out"))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "date",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_rows_equal(
        typed_df,
        [
            ("a.csv", date(2019, 1, 1), 7, 1.0, "1", None),
            ("b.csv", None, None, 0.5, "x", None),
        ],
    )
