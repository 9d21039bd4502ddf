"""Executor-side readers for ZIP archive members, and a data source that reads them without extracting to disk."""

import json
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platterlake.sources import csv_blocks
from platterlake.sources.files import (
    FileSystemClient,
    to_record_batches,
    assign_files_to_tasks,
)

ORIGIN_COLUMNS = ("archive_path", "member")
# Columns that locate an indexed member within its archive.
MEMBER_LOCATOR_COLUMNS = ("entry", "member", "checksum")
BLOCK_SCHEMA = "archive_path string, member string, block bigint, header array<string>, text string"
# Exceptions raised for corrupt, encrypted or non-ZIP files. The bzip2 decoder raises a plain OSError.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_MIN_ZIP_BYTES = 22
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        **dict.fromkeys(ORIGIN_COLUMNS, pa.string()),
        "block": pa.int64(),
        "header": pa.list_(pa.string()),
        "text": pa.string(),
    }
)


class StorageError(Exception):
    """An archive could not be fetched from storage. This does not imply corruption, so the task fails and is retried."""


class _StorageStream:
    """A stream wrapper that raises read failures as ``StorageError`` to distinguish them from decoder errors."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._stream.read(size)
        except OSError as error:
            raise StorageError(error) from error

    def __getattr__(self, name: str):
        return getattr(self._stream, name)


def open_zip(stream: BinaryIO, size: int) -> zipfile.ZipFile:
    if size < _MIN_ZIP_BYTES:
        raise zipfile.BadZipFile("File is too short")
    archive = zipfile.ZipFile(_StorageStream(stream))
    if any(not 0 <= entry.header_offset < size for entry in archive.infolist()):
        raise zipfile.BadZipFile("A member lies outside the file")
    return archive


def member_blocks(access: FileSystemClient, file: dict) -> Iterator[tuple]:
    """Decompress the ``members`` of one archive into blocks of complete records, as ``BLOCK_SCHEMA`` rows.

    Each member is identified by its ``MEMBER_LOCATOR_COLUMNS``.
    """
    with access.open(file) as stream:
        archive = open_zip(stream, file["archive_size"])
        for member in file["members"]:
            entries = archive.infolist()[member["entry"] : member["entry"] + 1]
            if [(entry.filename, entry.CRC) for entry in entries] != [
                (member["member"], member["checksum"])
            ]:
                raise StorageError(
                    f"{file['archive_path']} has changed since it was verified"
                )
            with archive.open(*entries) as member_stream:
                for block_index, (header, text) in enumerate(
                    csv_blocks.read_blocks(member_stream)
                ):
                    if text:
                        yield file["archive_path"], member[
                            "member"
                        ], block_index, header, text


def parse(
    files: Iterable[dict], names: Sequence[str], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Parse the ``members`` of each archive into record batches, buffering only a few megabytes of text at a time."""
    fs_client = FileSystemClient()
    blocks = to_record_batches(
        (block for file in files for block in member_blocks(fs_client, file)),
        _BLOCK_ARROW_SCHEMA,
    )
    return csv_blocks.bind_by_name(
        blocks, ORIGIN_COLUMNS, names, to_arrow_schema(schema)
    )


class ZippedCsvDataSource(DataSource):
    """A data source that reads indexed CSV members directly from their archives. ``archives.survey`` supplies the options.

    ``members`` lists the Parquet files of the member index, ``names`` lists the fields to read, and ``task_bytes`` sets
    the amount of text per task. The schema is ``ORIGIN_COLUMNS`` followed by one string column per name.

    Members are filtered in the index rather than with ``pushFilters``: Spark 4.1 retains the filters that one query
    pushes down to a Python data source and silently applies them to later queries on the same DataFrame.
    """

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: StructType) -> DataSourceReader:
        members, names, task_bytes = (
            json.loads(self.options[name])
            for name in ("members", "names", "task_bytes")
        )
        return _ZipMemberReader(members, names, task_bytes, schema)


@dataclass
class _ZipMemberReader(DataSourceReader):
    members: list[str]
    names: list[str]
    task_bytes: int
    schema: StructType

    def partitions(self) -> list[InputPartition]:
        """Plan one partition per large member or group of consecutive small ones, each referencing its index rows."""
        fs_client, partitions = FileSystemClient(), []
        for location in self.members:
            sizes = _read_member_index(fs_client, location, ["size"])["size"].to_numpy()
            partitions += [
                InputPartition((location, row_range))
                for row_range in assign_files_to_tasks(sizes, self.task_bytes)
            ]
        return partitions

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        # If there are no partitions, Spark still runs one task and passes it None.
        if partition is not None:
            location, row_range = partition.value
            members = _read_member_index(
                FileSystemClient(),
                location,
                ["location", "archive_path", "archive_size", *MEMBER_LOCATOR_COLUMNS],
            )
            archive_groups = (
                list(group)
                for _, group in groupby(
                    members[row_range].to_pylist(),
                    key=lambda member: member["location"],
                )
            )
            yield from parse(
                (group[0] | {"members": group} for group in archive_groups),
                self.names,
                self.schema,
            )


def _read_member_index(
    access: FileSystemClient, location: str, columns: list[str]
) -> pa.Table:
    with access.open({"location": location}) as stream:
        return pq.ParquetFile(stream).read(columns, use_threads=False)
