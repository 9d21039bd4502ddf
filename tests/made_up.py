"""Test data builders. All data is synthetic, including the corrupted files and malformed text."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platterlake.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Covers a year boundary, a missing day, a duplicate row, a null in each column, and the failure values 1.0 and 2.
SUMMARY_CSV = """date,serial_number,model,failure
2018-12-31,S1,ST4000,0
2018-12-31,H1,HGST H40,1
2019-01-01,S1,ST4000,0
2019-01-01,T1,TOSHIBA M7,0
2019-01-01,W1,WDC W60,1.0
2019-01-01,,ST8000,1
2019-01-02,S1,ST4000,1
2019-01-02,S1,ST4000,1
2019-01-02,T1,TOSHIBA M7,
2019-01-02,X1,,2
2019-01-04,,Hitachi H5,1
,C1,CT250,0
"""
PUBLISHED_DAILY = [
    ("", 1, 0),
    ("2018-12-31", 2, 1),
    ("2019-01-01", 3, 2),
    ("2019-01-02", 4, 2),
    ("2019-01-04", 0, 1),
]
PUBLISHED_YEARLY = [(None, 1, 0), (2018, 2, 1), (2019, 7, 5)]
PUBLISHED_YEARLY_BRAND = [
    (None, "Crucial", 1, 0),
    (2018, "HGST", 1, 1),
    (2018, "Seagate", 1, 0),
    (2019, "Others", 1, 1),
    (2019, "Seagate", 3, 3),
    (2019, "Toshiba", 2, 0),
    (2019, "Western Digital", 1, 1),
]

MARCH_CSV = b"date,serial_number,model,failure,sensor_a\n2019-03-31,S1,ST4000,0,100\n2019-03-31,H1,HGST H40,1,200\n"
APRIL_CSV = b"date,model,serial_number,sensor_b,failure\n2019-04-01,ST4000,S1,1,0\n"
EDGE_CASE_CSV = (
    "﻿\r\nserial_number,date,operator_note,serial_number,Model,a.b`c,,model,failure\r\n"
    '007,2019-01-05,"two\r\nlines, ""quoted""",ignored,x,1,u, NA ,1.0\r\n\r\n'
    "short,2019-02-30\r\n"
    ",,,,,,,,\r\n"
    'long,2019-01-06,3.5" bay,,,9223372036854775808,,磐岚,0,surplus,more'
).encode()
ERROR_PAGE = b"<html><body>503 Service Unavailable</body></html>"
_EDGE_CASE_LOTS = [
    ("north", "ST4000", 1, 365),
    ("north", "ST4000", -1, 999),
    ("north", "ST4000", 2, 10),
    ("south", "ST4000", None, 0),
    ("south", "CT250", 2**31 - 1, None),
    ("south", "CT250", 2**31 - 1, 1),
    ("north", None, 5, 5),
    (None, "HGST H40", 5, 5),
    ("north", "never runs", 5, 5),
]


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_corrupted_zip() -> bytes:
    """Build a ZIP archive with a valid directory and first member, and a second member that fails its CRC check."""
    valid_zip = make_zip(
        {"good.csv": MARCH_CSV, "notes.txt": b"checksummed text"}, zipfile.ZIP_STORED
    )
    return valid_zip.replace(b"checksummed", b"CHECKSUMMED")


def write_files(directory: Path, files: dict[str, bytes | str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named table. Columns missing from a row are null."""
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    )


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table as Parquet and return the data directory. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def report(
    serial: str | None, day: date | str | None, failure: str | None = "0", **overrides
) -> dict:
    """Build a raw report row. If ``day`` is a date, ``received_at`` defaults to 03:00 on the following day."""
    received_at = (
        datetime.combine(day, datetime.min.time()) + timedelta(hours=27)
        if isinstance(day, date)
        else None
    )
    row = {
        "date": day.isoformat() if isinstance(day, date) else day,
        "serial_number": serial,
        "failure": failure,
    }
    return {
        **row,
        "source_archive": "a.zip",
        "received_at": received_at or datetime(2019, 12, 1),
        **overrides,
    }


def make_edge_case_fleet(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small fleet with many ties, nulls, duplicates and bad strings; one drive has a third of the rows."""
    rng = random.Random(seed)
    serials = [f"D{i:02}" for i in range(60)] + [
        "d01",
        " D01",
        "007",
        "\U0001f4be",
        "￮",
    ]
    days = [
        date(2019, 9, 20) + timedelta(n)
        for n in range(170)
        if not 41 <= n <= 73 and n not in (100, 101)
    ]
    reports = _make_edge_case_reports(rng, serials, days)
    return {
        "drive_days": reports,
        "drive_corrections": _make_edge_case_corrections(rng, reports),
        "drive_swaps": _make_edge_case_swaps(rng, serials, reports),
        "drive_models": [
            {
                "model": "ST4000",
                "media": "hdd",
                "rated_gb": 4000,
                "warranty_months": 60,
                "price_cents": 9900,
            },
            {
                "model": "HGST H40",
                "media": "hdd",
                "rated_gb": 4000,
                "warranty_months": 24,
            },
            {"model": "CT250", "warranty_months": 2**31 - 1, "price_cents": 100},
            {"model": "TOSHIBA M7", "media": "ssd", "rated_gb": 250},
            {"model": "never reports", "media": "ssd", "rated_gb": 1},
        ],
        "brand_rules": [
            {"rule_id": rule_id, "model_prefix": prefix, "label": f"label {rule_id}"}
            for rule_id, prefix in {
                9: "ST",
                3: "ST4",
                4: "ST4",
                99: "",
                5: "S_",
                6: "%",
                7: " ",
                8: "磐",
            }.items()
        ],
        **_make_edge_case_deliveries(),
        "slot_reports": [
            {
                name: row.get(name)
                for name in (
                    "date",
                    "serial_number",
                    "pod_id",
                    "pod_slot_num",
                    "received_at",
                )
            }
            for row in reports[::4]
        ],
        "spare_stock": [
            {
                "lot_id": lot_id,
                "datacenter": datacenter,
                "model": model,
                "quantity": quantity,
                "lead_days": lead_days,
            }
            for lot_id, (datacenter, model, quantity, lead_days) in enumerate(
                _EDGE_CASE_LOTS
            )
        ],
    }


def _make_edge_case_reports(
    rng: random.Random, serials: list[str], days: list[date]
) -> list[dict]:
    models = [
        "ST4000",
        "ST4000",
        "HGST H40",
        "CT250",
        "TOSHIBA M7",
        "WDC W60",
        "DELLBOSS V",
        "Seagate X",
        None,
    ]
    dirty_models = [
        None,
        "",
        " ST4000",
        "st4000",
        "dell boss",
        'a,"b"\nc',
        "磐岚",
        "NA",
        "ſt1",
        "\U0001f4be",
        "￮",
    ]
    dirty_dates = [
        None,
        "",
        "2019-02-30",
        "2019-1-1",
        "2019",
        " 2019-12-01",
        "2019-12-01\n",
        "0000-01-01",
        "3/7/19",
    ]
    non_failures = ["0"] * 40 + [
        "0.0",
        "-0",
        None,
        "",
        "2",
        "-1",
        "10",
        "1.",
        "1e0",
        "1d",
        "true",
        "0.5",
        "1\t",
    ]
    rows = []
    for serial in serials:
        model = rng.choice(models)
        hours = rng.randrange(0, 30_000)
        errors = 0
        start = rng.choice([0, 0, rng.randrange(len(days))])
        pod, gap_days = rng.randrange(6), 0
        for day in days[start : start + rng.choice([1, 20, 200, 200, 200])]:
            gap_days = (
                rng.choice([0] * 25 + [1, 6, 7, 8]) if gap_days == 0 else gap_days - 1
            )
            hours = rng.choice([hours + 24] * 30 + [0])
            errors += (
                rng.choice([0] * 25 + [1, 4, 5, 30]) if serial[-1] in "1357" else 0
            )
            pod = rng.choice([pod] * 20 + [rng.randrange(6)])
            for _ in range(0 if gap_days else rng.choice([1, 1, 1, 2, 3])):
                failure = rng.choice(
                    ["1", "1.0", " 1 ", "+01.00"]
                    if rng.random() < 0.006
                    else non_failures
                )
                row = report(
                    serial,
                    day,
                    failure,
                    **_make_edge_case_readings(rng, hours, errors, pod),
                )
                row["model"] = rng.choice(dirty_models) if rng.random() < 0.1 else model
                row["received_at"] += timedelta(
                    days=rng.choice([0] * 12 + [-3, 1, 2, 3, 29, 30, 31])
                )
                if rng.random() < 0.03:
                    row["date"] = rng.choice(dirty_dates)
                if rng.random() < 0.02:
                    row["serial_number"] = rng.choice([None, ""])
                rows += [row] * rng.choice([1] * 9 + [2])
    rows += [
        {**rng.choice(rows), "serial_number": "flood"} for _ in range(len(rows) // 2)
    ]
    rows += [
        report(None, "2020-06-30", "1"),
        report("", "2017-01-31", "1"),
        report("only junk", "unknown"),
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_readings(
    rng: random.Random, hours: int, errors: int, pod: int
) -> dict:
    readings = {
        "capacity_bytes": rng.choice([4 * 10**12] * 9 + [-1, 0, 8 * 10**12, 2**63 - 1]),
        "datacenter": rng.choice(["north", "south"][pod % 2 :] * 4 + ["Zulu", ""]),
        "vault_id": rng.choice([pod // 2] * 9 + [9]),
        "pod_id": pod,
        "pod_slot_num": rng.choice([pod % 2] * 19 + [5]),
        "smart_1_raw": rng.randrange(10**9),
        "smart_5_raw": rng.choice([errors] * 19 + [-1]),
        "smart_9_raw": rng.choice([hours] * 19 + [-5]),
        "smart_12_raw": hours // 1000,
        "smart_187_raw": errors // 7,
        "smart_188_raw": rng.choice([0] * 60 + [2**33 + errors]),
        "smart_194_raw": rng.choice(
            [rng.randrange(20, 45)] * 9 + [0, 255, 99, 100, -1]
        ),
        "smart_197_raw": rng.randrange(errors + 1),
        "smart_198_raw": errors // 3 if pod else None,
        "smart_241_raw": rng.choice([hours * 10**6] * 19 + [-1, 2**62]),
    }
    archive = rng.choice(["data_Q4_2019.zip", "007", "a/b=c %20.zip"])
    with_nulls = {
        name: None if rng.random() < 0.08 else value for name, value in readings.items()
    }
    return with_nulls | {"source_archive": archive}


def _make_edge_case_corrections(rng: random.Random, reports: list[dict]) -> list[dict]:
    targets = [
        *rng.sample(reports, 60),
        report("new", "2019-11-15"),
        report("new", "2021-01-01"),
    ]
    rows = []
    for correction_id in rng.sample(range(1000), 240):
        target = rng.choice(targets)
        row = {
            "correction_id": correction_id,
            "issued_at": datetime(2020, 4, rng.randrange(1, 4)),
            "change_kind": rng.choice(
                ["upsert", "upsert", "delete", "delete", "UPSERT", "hold", None]
            ),
            "date": target["date"],
            "serial_number": target["serial_number"],
            "model": rng.choice(["ST8000", None]),
            "capacity_bytes": rng.choice([1, None]),
            "failure": rng.choice(["0", "1", "1.0", None]),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _make_edge_case_swaps(
    rng: random.Random, serials: list[str], reports: list[dict]
) -> list[dict]:
    failures = [row for row in reports if row["failure"] in ("1", "1.0", " 1 ")]
    pairs = [
        (row["serial_number"], rng.choice(serials + [None, ""]), row["received_at"])
        for row in failures * 2
    ]
    pairs += [(f"line {n}", f"line {n + 1}", datetime(2019, 1, 1)) for n in range(37)]
    pairs += [
        (f"loop {n}", f"loop {(n + 1) % 5}", datetime(2019, 1, 1)) for n in range(5)
    ]
    pairs += [
        ("loop 0", "spur", datetime(2019, 1, 1)),
        ("same", "same", datetime(2019, 1, 1)),
    ]
    rows = []
    for swap_id, (old, new, base_time) in zip(
        rng.sample(range(10_000), len(pairs)), pairs
    ):
        swapped_at = rng.choice(
            [base_time + timedelta(hours=rng.choice([-28, -27, 0, 0, 164, 165, 400]))]
            * 9
            + [None]
        )
        logged_at = base_time + timedelta(days=rng.randrange(-20, 20))
        swap = {
            "swap_id": swap_id,
            "swapped_at": swapped_at,
            "logged_at": logged_at,
            "old_serial": old,
            "new_serial": new,
        }
        rows.append(swap | {"pod_id": swap_id % 7 or None, "pod_slot_num": swap_id % 2})
    rows.append({**rows[0], "swap_id": 10_000})
    return rows


def _make_edge_case_deliveries() -> dict[str, list[dict]]:
    files = {
        "site/2019-03-31.csv": MARCH_CSV,
        "site/_resent.csv": MARCH_CSV,
        "site/.hidden/crlf.csv": MARCH_CSV.replace(b"\n", b"\r\n"),
        "site/a/b/c (daily) 100%/2019-04-01.csv": APRIL_CSV,
        "site/resent/2019__MACOSX.csv": APRIL_CSV,
        "site/odd.csv": EDGE_CASE_CSV,
        "site/empty.csv": b"",
        "site/blank.csv": b"\n\r\n",
        "site/header.csv": b"date,only_in_a_header\r\n\r\n",
        "site/header again.csv": b"date,only_in_a_header\r\n\r\n",
        "site/COPY.CSV": MARCH_CSV,
        "site/x.csv.bak": MARCH_CSV,
        "site/old__MACOSX/y.csv": MARCH_CSV,
        "site/__MACOSX/._y.csv": b"\x00\x05\x16\x07\xff",
    }
    archives = {
        "one/data_Q1_2019.zip": make_zip({"site/": b"", **files}),
        "two/deep/data_Q1_2019.zip": make_zip(
            {"2019-03-31.csv": MARCH_CSV}, zipfile.ZIP_STORED
        ),
        "two/data_Q1_2019 (1).zip": make_zip({"2019-03-31.csv": MARCH_CSV}),
        "two/data_Q2_2019.zip": make_zip({"2019-04-01.csv": APRIL_CSV}),
        "two/data_Q3_2019.zip": make_zip({"2019-04-01.csv": APRIL_CSV})[:-10],
        "two/data_Q4_2019.zip": ERROR_PAGE,
        "two/data_Q1_2020.zip": make_corrupted_zip(),
        "two/data_Q2_2020.zip": make_zip({}),
        "two/data_Q3_2020.zip": b"",
        "two/data_Q5_2020.zip": make_zip({"2019-04-01.csv": APRIL_CSV}),
    }
    log = [
        ("two/data_Q2_2019.zip", "failed"),
        ("two/data_Q2_2019.zip", "loaded"),
        ("one/data_Q1_2019.zip", "started"),
    ]
    timestamps = [datetime(2019, 5, 1 + i // 2) for i in range(len(files))]
    return {
        "extracted_files": [
            {"file_path": path, "landed_at": landed_at, "file_bytes": content}
            for (path, content), landed_at in zip(files.items(), timestamps)
        ],
        "quarter_archives": [
            {"archive_path": path, "fetched_at": timestamps[0], "zip_bytes": content}
            for path, content in archives.items()
        ],
        "load_log": [
            {
                "entry_id": entry_id,
                "archive_path": path,
                "load_status": status,
                "logged_at": timestamps[0],
            }
            for entry_id, (path, status) in enumerate([*log, ("gone.zip", "loaded")])
        ],
    }
