"""In-memory Python reference implementations for logic that SQL cannot express."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def real_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def is_number(text: str | None) -> bool:
    return bool(re.fullmatch(r"[+-]?\d+(\.\d+)?", text or "", re.ASCII))


def is_failure(text: str | None) -> bool:
    return is_number((text or "").strip(" ")) and float(text) == 1


def is_data_file(path: str) -> bool:
    return path.endswith(".csv") and not any(
        "__MACOSX" in folder for folder in path.split("/")[:-1]
    )


def parse_csv(content: bytes) -> tuple[list[str] | None, list[dict]]:
    """Return a CSV file's header and its records as dicts keyed by column name."""
    rows = [
        row
        for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if row
    ]
    if not rows:
        return None, []
    column_indexes = {name: rows[0].index(name) for name in rows[0]}
    records = [
        {
            name: (row[i : i + 1] or [""])[0] or None
            for name, i in column_indexes.items()
        }
        for row in rows[1:]
    ]
    return rows[0], records


def read_extracted_files(data_dir: str) -> list[dict]:
    """Return the data files in the ``extracted_files`` table, each with its parsed ``header`` and ``records``."""
    files = [
        row
        for row in table(data_dir, "extracted_files")
        if is_data_file(row["file_path"])
    ]
    return [
        row | dict(zip(("header", "records"), parse_csv(row["file_bytes"])))
        for row in files
    ]


def read_archive_records(content: bytes) -> list[dict] | None:
    """Return the records of a ZIP archive, each with its ``member`` name, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            (entry.filename, archive.read(entry)) for entry in archive.infolist()
        ]
    except zipfile.BadZipFile:
        return None
    return [
        r | {"member": name}
        for name, data in members
        if is_data_file(name)
        for r in parse_csv(data)[1]
    ]


def counts(records: list[dict]) -> tuple[int, int, int]:
    """Count all rows, rows with a serial number, and failed rows."""
    drive_count = sum(bool(record.get("serial_number")) for record in records)
    return (
        len(records),
        drive_count,
        sum(is_failure(record.get("failure")) for record in records),
    )


@cache
def reports_by_drive(data_dir: str) -> dict[str, list[dict]]:
    """Group valid reports by serial number, adding a parsed ``day`` and a ``failed`` flag to each."""
    reports_by_serial = defaultdict(list)
    for row in table(data_dir, "drive_days"):
        if row["serial_number"] and (day := real_date(row["date"])):
            reports_by_serial[row["serial_number"]].append(
                row | {"day": day, "failed": is_failure(row["failure"])}
            )
    return reports_by_serial


def usual_model(reports: list[dict]) -> str | None:
    model_counts = Counter(row["model"] for row in reports if row["model"] is not None)
    return min(
        model_counts, key=lambda model: (-model_counts[model], model), default=None
    )


def failed_day(reports: list[dict]) -> date | None:
    return min((row["day"] for row in reports if row["failed"]), default=None)


def area_under_roc(labels, scores):
    negatives = np.sort(np.array(scores)[np.array(labels) == 0])
    positives = np.array(scores)[np.array(labels) == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)
