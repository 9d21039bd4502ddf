"""Tests that streaming jobs produce the same tables when each micro-batch fails once and is replayed."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from platterlake.sources.datasets import stream_table
from platterlake.sources.landing import LandingCsvStreamReader
from platterlake.sources.layouts import DAILY_SUMMARY
from platterlake.streaming.alerts import ErrorAlerts, VaultAlerts
from platterlake.streaming.drives import DriveStatus, SilentDrives
from platterlake.streaming.ingest import FileIngest, FolderIngest, ReportDedupe
from platterlake.streaming.job import StreamJob
from platterlake.streaming.summaries import CorrectedDailySummary, LiveDailySummary
from platterlake.streaming.tickets import FailureSwaps
from tests import brute_force, made_up
from tests.comparison import assert_rows_equal


def day(number: int) -> date:
    """Return the date `number` days after a base date near month end, so lookups cross month boundaries."""
    return date(2019, 1, 28) + timedelta(number)


def moment(number: int, hour: int = 3) -> datetime:
    return datetime.combine(day(number), datetime.min.time()) + timedelta(hours=hour)


def report(serial, number, failure="0", **values):
    return made_up.report(serial, day(number), failure, **values)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes input rows, fails the job between its batch write and commit, then restarts it."""
    original_start, deliveries = StreamJob._start, []

    def start_with_failure(job, stream_df, write_batch, mode="append"):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("lost before the commit")

        return original_start(job, stream_df, write_then_fail, mode)

    def write_and_run(start_query, **tables):
        deliveries.append(tables)
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                made_up.make_arrow_table(name, rows),
                tmp_path / name / f"{len(deliveries)}.parquet",
            )
        streams = [stream_table(spark, str(tmp_path / name), name) for name in tables]
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before the commit"
        ):
            patch.setattr(StreamJob, "_start", start_with_failure)
            start_query(*streams).awaitTermination()
        start_query(*streams).awaitTermination()

    return write_and_run


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


def test_file_ingest_is_exactly_once_and_supports_schema_evolution(
    spark, home, deliver
):
    job = FileIngest(spark, home)
    march_files = {"a/_march.csv": made_up.MARCH_CSV, "a/notes.txt": b"x"}
    april_files = {"b/april.csv": made_up.APRIL_CSV, "b/no.csv": b""}
    for files in (march_files, april_files):
        rows = [
            {"file_path": path, "landed_at": moment(0), "file_bytes": content}
            for path, content in files.items()
        ]
        deliver(job.start, extracted_files=rows)
    assert_rows_equal(
        job.file_counts(), [("a/_march.csv", 2, 2, 1), ("b/april.csv", 1, 1, 0)]
    )
    assert_rows_equal(
        job.read().select("sensor_a", "sensor_b"),
        [("100", None), ("200", None), (None, "1")],
    )


def test_late_rows_update_summary_for_their_event_date(spark, home, deliver, warehouse):
    def start_query(raw_df):
        return LiveDailySummary(spark, home).start(raw_df, warehouse)

    deliver(
        start_query,
        drive_days=[report("a", 0), report("a", 900), made_up.report("a", "junk")],
    )
    deliver(
        start_query,
        drive_days=[
            report(None, 0, "1"),
            report("b", 0),
            made_up.report("a", None, "1.0"),
        ],
    )
    assert_rows_equal(
        warehouse.read(DAILY_SUMMARY),
        [("", 2, 1), (str(day(0)), 2, 1), (str(day(900)), 1, 0)],
    )


def test_reports_are_deduplicated_and_future_dates_do_not_make_others_late(
    spark, home, deliver
):
    job = ReportDedupe(spark, home)
    future_report = report("typo", 9000, received_at=moment(1))
    duplicate_report = report("a", 0, "1", received_at=moment(2))
    deliver(
        job.start,
        drive_days=[
            duplicate_report,
            report("a", 0, "1.0"),
            future_report,
            report("", 0),
        ],
    )
    late_reports = [
        report(serial, 0, "1", received_at=moment(delay))
        for serial, delay in [("a", 30), ("b", 30), ("c", 31)]
    ]
    deliver(
        job.start,
        drive_days=[
            *late_reports,
            report("a", 0, received_at=moment(9)),
            future_report | {"received_at": moment(99)},
        ],
    )
    assert_rows_equal(
        job.read(),
        [
            ("a", day(0), None, True, moment(1)),
            ("a", day(0), None, False, moment(9)),
            ("b", day(0), None, True, moment(30)),
            ("typo", day(9000), None, False, moment(1)),
        ],
    )
    assert_rows_equal(
        job.diverted().select("serial_number", "reason"),
        [("", "unusable"), ("c", "too_late")],
    )


def test_vault_windows_count_distinct_drives_across_batches(spark, home, deliver):
    job = VaultAlerts(spark, home)
    deliver(
        job.start,
        drive_days=[
            report("a", 0, "1", vault_id=1, pod_id=5),
            report("x", 0, "1", vault_id=2),
        ],
    )
    second_batch = [
        report("a", 1, "1", vault_id=1),
        report("b", 6, "1", vault_id=1),
        report("x", 1, "1", vault_id=2),
    ]
    deliver(
        job.start,
        drive_days=[
            *second_batch,
            report("late", 0, "1", vault_id=2, received_at=moment(31)),
        ],
    )
    assert_rows_equal(
        job.read(), [(1, day(0), day(6), 2, 1), (1, day(1), day(7), 2, 0)]
    )


def test_error_alerts_track_max_reading_per_drive(spark, home, deliver):
    def make_readings(serial, *pairs):
        return [
            report(serial, 0, smart_5_raw=value, received_at=moment(0, hour))
            for hour, value in pairs
        ]

    job = ErrorAlerts(spark, home)
    rising_readings = make_readings("a", (1, 50), (2, 54), (3, 0), (30, 59), (30, 70))
    deliver(job.start, drive_days=rising_readings + make_readings("b", (1, None)))
    deliver(
        job.start,
        drive_days=make_readings("a", (99, 70), (100, 74), (101, 79))
        + make_readings("b", (99, 500)),
    )
    assert_rows_equal(
        job.read(), [("a", moment(0, 30), 70, 54), ("a", moment(0, 101), 79, 74)]
    )


def test_reporting_gaps_are_opened_closed_and_retracted(spark, home, deliver):
    job = SilentDrives(spark, home)
    first_batch = [report("back", 0), report("bridged", 0), report("failed", 0, "1")]
    first_batch += [report("weekly", 0), report("weekly", 7)]
    deliver(job.start, drive_days=first_batch)
    assert_rows_equal(job.read(), [("back", day(0), None), ("bridged", day(0), None)])

    late_reports = [
        report("bridged", 6, received_at=moment(9)),
        report("back", 5, received_at=moment(9)),
    ]
    deliver(
        job.start, drive_days=[report("back", 8), *late_reports, report("weekly", 13)]
    )
    assert_rows_equal(job.read(), [("back", day(0), day(8)), ("bridged", day(6), None)])


def test_late_report_does_not_overwrite_latest_drive_status(spark, home, deliver):
    job = DriveStatus(spark, home)
    deliver(
        job.start,
        drive_days=[
            report("a", 5, model="new", pod_id=2),
            report("b", 1, smart_5_raw=3),
        ],
    )
    deliver(
        job.start,
        drive_days=[
            report("a", 1, "1", model="old", smart_5_raw=9, received_at=moment(50))
        ],
    )
    assert_rows_equal(
        job.read(),
        [
            ("a", day(1), day(5), day(1), "new", 2, None),
            ("b", day(1), day(1), None, None, None, 3),
        ],
    )


def test_failure_swap_join_matches_tickets_regardless_of_arrival_order(
    spark, home, deliver
):
    def make_ticket(number, serial, swapped_at):
        return {
            "swap_id": number,
            "old_serial": serial,
            "swapped_at": swapped_at,
            "logged_at": moment(0),
        }

    job = FailureSwaps(spark, home)
    deliver(
        job.start,
        drive_days=[report("a", 0, "1"), report("c", 0, "1")],
        drive_swaps=[make_ticket(1, "b", moment(7))],
    )
    assert_rows_equal(
        job.read(), [("a", day(0), None, None), ("c", day(0), None, None)]
    )

    tickets = [make_ticket(2, "a", moment(7, 23)), make_ticket(3, "a", moment(0, 0))]
    tickets += [make_ticket(4, "c", moment(8, 0)), make_ticket(5, "c", None)]
    deliver(
        job.start,
        drive_days=[report("b", 2, "1"), report("a", 0, "1.0")],
        drive_swaps=tickets,
    )
    assert_rows_equal(
        job.read(),
        [
            ("a", day(0), 2, 7),
            ("a", day(0), 3, 0),
            ("b", day(2), 1, 5),
            ("c", day(0), None, None),
        ],
    )


def test_corrections_retract_superseded_rows(spark, home, deliver):
    def make_correction(number, change_kind, serial, day_offset, failure=None):
        return report(
            serial,
            day_offset,
            failure,
            correction_id=number,
            issued_at=moment(number),
            change_kind=change_kind,
        )

    job = CorrectedDailySummary(spark, home)
    reports = [report("a", 0, "1"), report("a", 9), report("b", 9)]
    raw_df = spark.createDataFrame(made_up.make_arrow_table("drive_days", reports))

    def start_query(corrections_df):
        return job.start(raw_df, corrections_df)

    deliver(
        start_query,
        drive_corrections=[
            make_correction(5, "delete", "a", 0),
            make_correction(1, "upsert", "new", 9, "1"),
        ],
    )
    assert_rows_equal(job.read(), [(day(9), 3, 1)])
    second_batch = [
        make_correction(2, "upsert", "a", 0),
        make_correction(6, "upsert", "new", 9),
        make_correction(7, "upsert", "b", 20, "1"),
    ]
    deliver(
        start_query,
        drive_corrections=[*second_batch, make_correction(8, "DELETE", "a", 9)],
    )
    assert_rows_equal(job.read(), [(day(9), 3, 0), (day(20), 1, 1)])


def test_folder_ingest_loads_each_file_once_regardless_of_headers(spark, tmp_path):
    job = FolderIngest(spark, str(tmp_path / "job"), batch_bytes=1)
    landing_dir = tmp_path / "in box"
    march_files = {
        "a (1)/march.csv": made_up.MARCH_CSV,
        "a (1)/notes.txt": b"x",
        "old__MACOSX/y.csv": made_up.MARCH_CSV,
    }
    for files in (march_files, {"april.csv": made_up.APRIL_CSV, "empty.csv": b""}, {}):
        job.follow(made_up.write_files(landing_dir, files)).awaitTermination()
    assert_rows_equal(
        job.read().select("file_path", "failure", "sensor_a", "sensor_b"),
        [
            ("a (1)/march.csv", "0", "100", None),
            ("a (1)/march.csv", "1", "200", None),
            ("april.csv", "0", None, "1"),
        ],
    )


def test_folder_ingest_includes_files_spark_treats_as_hidden(
    spark, tmp_path, sample_dir, monkeypatch
):
    content_by_path = {
        row["file_path"]: row["file_bytes"]
        for row in brute_force.table(sample_dir, "extracted_files")
    }
    landing_dir = made_up.write_files(
        tmp_path / "in", content_by_path | {".hidden/_resent.csv": made_up.MARCH_CSV}
    )
    job = FolderIngest(spark, str(tmp_path / "job"), batch_bytes=200_000)
    original_store = FolderIngest._store

    def store_then_fail(self, files, number):
        original_store(self, files, number)
        if number:
            raise OSError("lost before the commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the commit"
    ):
        patch.setattr(FolderIngest, "_store", store_then_fail)
        job.follow(landing_dir).awaitTermination()
    job.follow(landing_dir).awaitTermination()
    files = [
        file for file in brute_force.read_extracted_files(sample_dir) if file["records"]
    ]
    expected = [
        (file["file_path"], *brute_force.counts(file["records"])) for file in files
    ]
    assert_rows_equal(job.file_counts(), [*expected, (".hidden/_resent.csv", 2, 2, 1)])


def test_landing_reader_emits_files_once_regardless_of_mtime_and_skips_earlier_loads(
    tmp_path, monkeypatch
):
    def make_reader():
        return LandingCsvStreamReader(
            f"file:{tmp_path}/in",
            f"file:{tmp_path}/log",
            load_bytes=0,
            cores=1,
            schema=None,
        )

    for number in range(5):
        made_up.write_files(
            tmp_path / "in", {f"{number}.csv": "a\n", f"{number}.csv.part": "a"}
        )
        os.utime(tmp_path / "in" / f"{number}.csv", (1e9 - number,) * 2)
        assert (
            make_reader().latestOffset()
            == make_reader().latestOffset()
            == {"loads": number + 1}
        )

    opened_files = []
    original_load = LandingCsvStreamReader._load
    monkeypatch.setattr(
        LandingCsvStreamReader,
        "_load",
        lambda *args: opened_files.append(args[-1]) or original_load(*args),
    )
    [replayed_partition] = make_reader().partitions({"loads": 3}, {"loads": 4})
    assert make_reader().latestOffset() == {"loads": 5} and [
        file["path"] for file in replayed_partition.value
    ] == ["3.csv"]
    assert [name for name in opened_files if name.startswith("load")] == [
        "load-3.parquet"
    ]


def test_running_folder_ingest_picks_up_new_files_and_cleans_up_temp_files(
    spark, tmp_path
):
    job = FolderIngest(spark, str(tmp_path / "job"), every="1 second")
    landing_dir = tmp_path / "in"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*-*"))
    query = job.follow(made_up.write_files(landing_dir, {}))
    try:
        for number in (1, 2):
            made_up.write_files(landing_dir, {"upload": made_up.MARCH_CSV})
            (landing_dir / "upload").rename(landing_dir / f"{number}.csv")
            # Call twice: the first call may return based on a file listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.read().count() == 2 * number
    finally:
        query.stop()
    assert set(checkpoint_dir.glob("*-*")) == paths_before


def write_landing_files(data_dir, batches):
    """Write one Parquet file per list of reports, with increasing mtimes so they are processed in order."""
    (data_dir / "drive_days.parquet").mkdir(parents=True, exist_ok=True)
    for rows in batches:
        number = len(list((data_dir / "drive_days.parquet").iterdir()))
        path = data_dir / "drive_days.parquet" / f"{number}.parquet"
        pq.write_table(made_up.make_arrow_table("drive_days", rows), path)
        os.utime(path, (1e9 + number,) * 2)
    return str(data_dir)


def test_error_alerts_are_independent_of_batch_boundaries(spark, tmp_path):
    readings = [(2, 10), (1, 0), (2, 20), (4, 30), (3, 28)]
    batches = [
        [report("a", 0, smart_5_raw=value, received_at=moment(day_offset))]
        for day_offset, value in readings
    ]
    job = ErrorAlerts(spark, str(tmp_path / "job"), batch_bytes=1)
    job.follow(write_landing_files(tmp_path / "data", batches)).awaitTermination()
    assert_rows_equal(job.read(), [("a", moment(2), 20, 0), ("a", moment(3), 28, 20)])


@pytest.mark.parametrize("kind", [ErrorAlerts, DriveStatus, SilentDrives, ReportDedupe])
def test_results_are_independent_of_batch_count_and_writes_are_incremental(
    spark, tmp_path, kind
):
    rows = sorted(
        made_up.make_edge_case_fleet()["drive_days"], key=lambda row: row["received_at"]
    )
    results = []
    for num_batches in (1, 2, 10):
        batch_size = -(-len(rows) // num_batches)
        data_dir = write_landing_files(
            tmp_path / f"data {num_batches}",
            [rows[i : i + batch_size] for i in range(0, len(rows), batch_size)],
        )
        job = kind(spark, str(tmp_path / f"job {num_batches}"), batch_bytes=1)
        job.follow(data_dir).awaitTermination()
        results.append(job.read().collect())
        assert_rows_equal(results[-1], results[0])
    assert results[0]

    def list_part_files():
        return set((tmp_path / "job 10").rglob("part-*.parquet"))

    files_before = list_part_files()
    job.follow(
        write_landing_files(
            tmp_path / "data 10", [[report("D01", 410, smart_5_raw=9999)]]
        )
    ).awaitTermination()
    assert (
        files_before <= list_part_files()
        and sum(
            pq.read_metadata(file).num_rows for file in list_part_files() - files_before
        )
        == 1
    )
