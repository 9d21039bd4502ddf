"""Tests for merging folders and archives, and for incremental archive loading."""

import io
import os
import random
import zipfile
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from platterlake.errors import InputError, MissingInputError, UnreadableArchiveError
from platterlake.plans import queries
from platterlake.plans.drive_days import load_drive_days
from platterlake.plans.incremental_load import ArchiveLake
from platterlake.plans.merge import merge_archives, merge_folder
from platterlake.sources import archives, storage, zip_members
from platterlake.sources.datasets import SCHEMAS, read_reports
from platterlake.sources.files import list_files, get_archive_file_set
from platterlake.sources.tables import to_struct_type
from tests import brute_force, made_up, sessions
from tests.comparison import assert_rows_equal

FIRST_QUARTER_ZIP = made_up.make_zip(
    {
        "q1/2019-03-31.csv": made_up.MARCH_CSV,
        "__MACOSX/q1/._2019-03-31.csv": b"\x00\x05\x16\x07",
        "q1/notes.txt": b"any text",
        "q1/COPY.CSV": made_up.MARCH_CSV,
    }
)
SECOND_QUARTER_ZIP = made_up.make_zip({"2019-04-01.csv": made_up.APRIL_CSV})
CORRUPT_BZIP2_ZIP = made_up.make_zip(
    {"a.csv": made_up.MARCH_CSV}, zipfile.ZIP_BZIP2
).replace(b"BZh", b"xxx")
MERGED_ROWS = [
    ("2019-03-31", "S1", "ST4000", "0", "100", None),
    ("2019-03-31", "H1", "HGST H40", "1", "200", None),
    ("2019-04-01", "S1", "ST4000", "0", None, "1"),
]
FIELDS = ["date", "serial_number", "model", "failure", "sensor_a", "sensor_b"]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (made_up.ERROR_PAGE, UnreadableArchiveError),
        (FIRST_QUARTER_ZIP[:-30], UnreadableArchiveError),
        (made_up.make_corrupted_zip(), UnreadableArchiveError),
        (made_up.make_zip({"notes.txt": b"no data"}), MissingInputError),
        (CORRUPT_BZIP2_ZIP, UnreadableArchiveError),
    ],
    ids=["error page", "cut short", "bad checksum", "no csv", "bad bzip2"],
)
def test_invalid_archive_fails_merge_without_modifying_output(
    spark, tmp_path, content, error
):
    source = made_up.write_files(tmp_path / "in", {"site/data_Q1_2019.zip": content})
    target = made_up.write_files(tmp_path / "out", {"earlier.csv": "kept"})
    with pytest.raises(
        error,
        match="site/data_Q1_2019.zip" if error is UnreadableArchiveError else "No CSV",
    ):
        merge_archives(spark, source, target)
    assert (tmp_path / "out" / "earlier.csv").read_text() == "kept"


def test_folder_without_csv_files_fails_merge_without_modifying_output(spark, tmp_path):
    target = made_up.write_files(tmp_path / "out", {"earlier.csv": "kept"})
    with pytest.raises(MissingInputError):
        merge_folder(
            spark,
            made_up.write_files(tmp_path / "in", {"__MACOSX/a.csv": "x", "a.CSV": "x"}),
            target,
        )
    assert (tmp_path / "out" / "earlier.csv").read_text() == "kept"


@pytest.mark.parametrize("target", ["in", "in/out", "."])
def test_merge_rejects_overlapping_input_and_output_paths(spark, tmp_path, target):
    source = made_up.write_files(tmp_path / "in", {"a.csv": made_up.MARCH_CSV})
    with pytest.raises(InputError, match="overlaps"):
        merge_folder(spark, source, str(tmp_path / target))


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    members = {f"{i}.csv": f"serial_number\nS{i}\n".encode() for i in range(25)}
    files = list_files(
        spark,
        made_up.write_files(tmp_path / "in", {"big.zip": made_up.make_zip(members)}),
    )
    scan_result = archives.survey(files, str(tmp_path / "scratch"), share_bytes=400)
    assert (
        len(scan_result.delivery.members.inputFiles()) > 1
        and scan_result.delivery.records().rdd.getNumPartitions() > 1
    )
    expected = [("big.zip", f"{i}.csv", f"S{i}") for i in range(25)]
    assert_rows_equal(scan_result.delivery.records(["serial_number"]), expected)


def test_large_members_get_one_partition_each_without_materializing_content(
    spark, tmp_path
):
    rng = random.Random(0)
    members = {
        f"{i}.csv": b"model\n" + rng.randbytes(360_000).hex("\n", 40).encode()
        for i in range(4)
    }
    files = list_files(
        spark,
        made_up.write_files(tmp_path / "in", {"big.zip": made_up.make_zip(members)}),
    )
    with sessions.bytes_moved(spark) as io_metrics:
        records_df = archives.survey(
            files, str(tmp_path / "scratch")
        ).delivery.records()
        assert records_df.count() == 36_000 and records_df.rdd.getNumPartitions() == 4
    assert io_metrics["written"] < sum(map(len, members.values())) / 100


@pytest.mark.parametrize("is_stored", [False, True])
def test_oversized_member_is_parsed_across_partitions(spark, tmp_path, is_stored):
    huge_zip = made_up.make_zip(
        {
            "huge.csv": b"model\n" + b"the same line\n" * 400_000,
            "small.csv": b"model\nST1\n",
        }
    )
    files = list_files(
        spark,
        made_up.write_files(
            tmp_path / "in", {"huge.zip": huge_zip, "q2.zip": SECOND_QUARTER_ZIP}
        ),
    )
    if is_stored:
        rows = [
            {"archive_path": path.name, "zip_bytes": path.read_bytes()}
            for path in (tmp_path / "in").iterdir()
        ]
        files = get_archive_file_set(
            spark.createDataFrame(made_up.make_arrow_table("quarter_archives", rows))
        )
    delivery = replace(
        archives.survey(files, str(tmp_path / "scratch")).delivery, huge_bytes=1 << 20
    )
    counts_df = (
        delivery.records(["model"]).groupBy("model", F.spark_partition_id()).count()
    )
    assert_rows_equal(
        counts_df.groupBy("model").sum("count"),
        [("the same line", 400_000), ("ST1", 1), ("ST4000", 1)],
    )
    assert counts_df.agg(F.max("count")).first()[0] < 200_000


def test_member_filter_prunes_archives_without_affecting_other_queries(spark, tmp_path):
    source = made_up.write_files(
        tmp_path / "in", {"q1.zip": FIRST_QUARTER_ZIP, "q2.zip": SECOND_QUARTER_ZIP}
    )
    delivery = archives.survey(
        list_files(spark, source), str(tmp_path / "scratch")
    ).delivery
    records_df = delivery.records(FIELDS)
    assert [
        records_df.where("archive_path = 'q2.zip'").count(),
        records_df.count(),
    ] == [1, 3]

    made_up.write_files(
        tmp_path / "in",
        {"q1.zip": made_up.make_zip({"q1/2019-03-31.csv": made_up.APRIL_CSV})},
    )
    assert_rows_equal(
        delivery.where("member LIKE '2019-04-%'").records(FIELDS).select(FIELDS),
        MERGED_ROWS[2:],
    )
    with pytest.raises(Exception, match="q1.zip has changed since it was verified"):
        records_df.collect()


def test_random_archive_corruption_never_fails_job_or_leaks_records(spark, tmp_path):
    rng, corrupted_zips = random.Random(3), {}
    for i in range(400):
        content = bytearray(FIRST_QUARTER_ZIP)
        content[rng.randrange(len(content))] = rng.randrange(256)
        corrupted_zips[f"{i}.zip"] = bytes(
            content[: rng.choice([None, None, None, rng.randrange(len(content))])]
        )
    files = list_files(spark, made_up.write_files(tmp_path / "in", corrupted_zips))
    scan_result = archives.survey(files, str(tmp_path / "scratch"))
    unreadable_paths = {row.archive_path for row in scan_result.unreadable.collect()}
    records = scan_result.delivery.records(FIELDS).collect()
    assert 100 < len(unreadable_paths) < len(corrupted_zips)
    assert not unreadable_paths & {row.archive_path for row in records}
    assert {tuple(row[2:]) for row in records} == set(MERGED_ROWS[:2])


def test_incremental_load_matches_python_reference(spark, data_dir):
    loaded_paths = {
        row["archive_path"]
        for row in brute_force.table(data_dir, "load_log")
        if row["load_status"] == "loaded"
    }
    expected = []
    for row in brute_force.table(data_dir, "quarter_archives"):
        if row["archive_path"] not in loaded_paths:
            records = brute_force.read_archive_records(row["zip_bytes"])
            status = "unreadable" if records is None else "loaded"
            expected.append(
                (row["archive_path"], status, *brute_force.counts(records or []))
            )
    assert_rows_equal(queries.archive_incremental_load(spark, data_dir), expected)


def test_archives_load_once_and_unreadable_archives_stay_pending(spark, tmp_path):
    lake = ArchiveLake(spark, str(tmp_path / "lake"))
    download_dir = tmp_path / "in"

    def load(files):
        return lake.load(list_files(spark, made_up.write_files(download_dir, files)))

    first_load_df = load(
        {"q1.zip": FIRST_QUARTER_ZIP, "q2.zip": SECOND_QUARTER_ZIP[:40]}
    )
    assert_rows_equal(
        first_load_df,
        [("q1.zip", "loaded", 2, 2, 1), ("q2.zip", "unreadable", 0, 0, 0)],
    )
    assert_rows_equal(
        load({"q2.zip": SECOND_QUARTER_ZIP}), [("q2.zip", "loaded", 1, 1, 0)]
    )
    paths_before = sorted((tmp_path / "lake").rglob("*"))
    noop_load_df = load({})
    assert_rows_equal(noop_load_df, [])
    assert (
        noop_load_df.dtypes == first_load_df.dtypes
        and sorted((tmp_path / "lake").rglob("*")) == paths_before
    )
    assert_rows_equal(lake.records().select(FIELDS), MERGED_ROWS)


def test_rerun_after_failure_before_commit_marker_writes_no_duplicates(
    spark, tmp_path, monkeypatch
):
    lake = ArchiveLake(spark, str(tmp_path / "lake"))
    source = made_up.write_files(
        tmp_path / "in", {"q1.zip": FIRST_QUARTER_ZIP, "q2.zip": SECOND_QUARTER_ZIP}
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "write_marker", lambda *_: 1 / 0)
        lake.load(list_files(spark, source))
    assert lake.records().isEmpty() and lake.log().isEmpty()

    lake.load(list_files(spark, source))
    assert_rows_equal(lake.records().select(FIELDS), MERGED_ROWS)
    assert spark.read.parquet(str(tmp_path / "lake" / "records")).count() == len(
        MERGED_ROWS
    )


def test_storage_error_is_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            raise OSError("connection reset")

    with pytest.raises(zip_members.StorageError):
        zip_members.open_zip(FailingStream(FIRST_QUARTER_ZIP), len(FIRST_QUARTER_ZIP))


def test_load_drive_days_casts_types_and_recovers_across_runs(
    spark, tmp_path, monkeypatch
):
    raw_values = [
        "7",
        " 7",
        "+7.00",
        "7.5",
        "1e3",
        "",
        "2147483648",
        "9223372036854775808",
        "-0",
    ]
    lines = "".join(
        f"junk, s{i},{value},{value}\n" for i, value in enumerate(raw_values)
    )
    numeric_zip = made_up.make_zip(
        {"a.csv": f"date,serial_number,pod_id,pod_slot_num\n{lines}".encode()}
    )
    source = tmp_path / "in"
    data_dir = str(tmp_path / "data")
    received_at = datetime(2019, 4, 2, 3, 4, 5, 678901)

    def load(files):
        made_up.write_files(source, files)
        for name in files:
            os.utime(
                source / name,
                ns=(round(received_at.replace(tzinfo=UTC).timestamp() * 1e6) * 1000,)
                * 2,
            )
        return [
            row.archive_path
            for row in load_drive_days(spark, str(source), data_dir).collect()
        ]

    assert (
        load({"data_Q1_2019 (1).zip": FIRST_QUARTER_ZIP}) == []
        and read_reports(spark, data_dir).isEmpty()
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *_: 1 / 0)
        load({"a/data_Q1_2019.zip": numeric_zip})
    assert load({"b/data_Q2_2019.zip": SECOND_QUARTER_ZIP[:40]}) == [
        "b/data_Q2_2019.zip"
    ]
    assert load({"b/data_Q2_2019.zip": SECOND_QUARTER_ZIP}) == load({}) == []

    assert spark.read.parquet(
        f"{data_dir}/drive_days.parquet"
    ).schema == to_struct_type(SCHEMAS["drive_days"])
    expected_pods = (
        [(7, 7)] * 3 + [(None, None)] * 3 + [(2**31, None), (None, None), (0, 0)]
    )
    expected = [
        ("junk", f" s{i}", *pod, "data_Q1_2019.zip", received_at)
        for i, pod in enumerate(expected_pods)
    ]
    columns = [
        "date",
        "serial_number",
        "pod_id",
        "pod_slot_num",
        "source_archive",
        "received_at",
    ]
    april_row = ("2019-04-01", "S1", None, None, "data_Q2_2019.zip", received_at)
    assert_rows_equal(
        read_reports(spark, data_dir).select(columns), [*expected, april_row]
    )
