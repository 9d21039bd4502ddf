"""File sets: DataFrames with one row per delivered file.

A file set has the columns ``path`` (relative, ``/``-separated), ``size`` and ``landed_at``. A directory
listing adds ``location``, the file's qualified path; a table of stored files adds ``content``, its bytes. The
CSV and archive readers accept either form.
"""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platterlake.errors import MissingInputError
from platterlake.functions.columns import ColumnOrName, column
from platterlake.sources import storage

BYTES_PER_TASK = 128 << 20
# The value Spark uses in the directory name of a null partition.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Number of directory levels shuffled across tasks. Below this depth, each task lists its own subtree.
_SHUFFLED_LEVELS = 2
# Maximum number of entries checked up front, so that a small flat directory can skip the shuffle stages.
_MAX_PEEK_ENTRIES = 200
_LISTING_SCHEMA = "path string, size bigint, modified_micros bigint, is_folder boolean"
_BATCH_ROWS = 10_000
_BATCH_CHARACTERS = 8 << 20
# Approximate memory cost, in characters, of a short string in a list, such as a column name in a header.
_CHARACTERS_PER_LISTING_ENTRY = 80
# Number of file set rows converted to Python objects at a time, since rows may include file content.
_FILES_PER_BATCH = 256
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 16 << 10

_registered_sources: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


class FileSystemClient:
    """Provides file access from inside a task, caching one connection per storage system."""

    def __init__(self) -> None:
        self._connections: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}

    def open(self, file: dict) -> BinaryIO:
        """Open a seekable stream for one row of a file set."""
        if "content" in file:
            return io.BytesIO(file["content"])
        filesystem, path = self.resolve(file["location"])
        return filesystem.open_input_file(path)

    def stream(self, file: dict) -> BinaryIO:
        """Open a sequential stream. A file in storage with an extension such as ``.gz`` is decompressed on read."""
        if "content" in file:
            return self.open(file)
        filesystem, path = self.resolve(file["location"])
        return filesystem.open_input_stream(path)

    def info(self, location: str) -> pyarrow.fs.FileInfo:
        filesystem, path = self.resolve(location)
        return filesystem.get_file_info(path)

    def entries(
        self, location: str, recursive: bool
    ) -> Iterator[tuple[str, pyarrow.fs.FileInfo]]:
        """Yield the relative path and file info of each entry in a directory."""
        filesystem, path = self.resolve(location)
        path = path.rstrip("/")
        for info in filesystem.get_file_info(
            pyarrow.fs.FileSelector(path, recursive=recursive)
        ):
            yield info.path[len(path) :].lstrip("/"), info

    def resolve(self, location: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Resolve a qualified Hadoop path to a PyArrow file system and a path within it."""
        scheme, _, remainder = location.partition(":")
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), "/" + remainder.lstrip("/")
        authority, _, path = remainder.removeprefix("//").partition("/")
        base_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if base_uri not in self._connections:
            self._connections[base_uri] = pyarrow.fs.FileSystem.from_uri(base_uri)
        filesystem, base_path = self._connections[base_uri]
        return filesystem, f"{base_path.rstrip('/')}/{path}"


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches of bounded size."""
    buffer, char_count = [], 0
    for row in rows:
        buffer.append(row)
        char_count += sum(len(value) for value in row if isinstance(value, str))
        char_count += _CHARACTERS_PER_LISTING_ENTRY * sum(
            len(value) for value in row if isinstance(value, list)
        )
        if len(buffer) >= _BATCH_ROWS or char_count >= _BATCH_CHARACTERS:
            yield pa.record_batch(
                [list(values) for values in zip(*buffer)], schema=schema
            )
            buffer, char_count = [], 0
    if buffer:
        yield pa.record_batch([list(values) for values in zip(*buffer)], schema=schema)


def flat_map_files(
    files_df: DataFrame,
    func: Callable[[FileSystemClient, dict], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each file and return all the rows it yields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _FILES_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _FILES_PER_BATCH)
        )
        client = FileSystemClient()
        files = (file for chunk in chunks for file in chunk.to_pylist())
        return to_record_batches(
            (row for file in files for row in func(client, file)), arrow_schema
        )

    return files_df.mapInArrow(process_batches, spark_schema)


def split_by_size(sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive files totaling at most ``max_bytes``. A larger file gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_bytes,
                    "right",
                )
            ),
            start + 1,
        )
        yield slice(start, end)
        start = end


def compute_bytes_per_task(file_count: int, total_bytes: int, cores: int) -> int:
    """Return the target bytes per task that keeps all cores busy, capped at ``BYTES_PER_TASK``."""
    return min(
        math.ceil(1.05 * (total_bytes + file_count * _FILE_OPEN_COST_BYTES) / cores),
        BYTES_PER_TASK,
    )


def assign_files_to_tasks(sizes: np.ndarray, bytes_per_task: int) -> Iterator[slice]:
    """Return one slice of files per task, accounting for the cost of opening each file."""
    return split_by_size(sizes + _FILE_OPEN_COST_BYTES, bytes_per_task)


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a data source once per session and return its format name."""
    if source.name() not in (
        registered_names := _registered_sources.setdefault(spark, set())
    ):
        spark.dataSource.register(source)
        registered_names.add(source.name())
    return source.name()


def get_access_column(files_df: DataFrame) -> str:
    """Return the name of the column used to open the files in a file set."""
    return "content" if "content" in files_df.columns else "location"


def _to_file_set(
    df: DataFrame, path: str, landed_at_col: str, content_col: str
) -> DataFrame:
    return df.select(
        F.col(path).alias("path"),
        F.length(content_col).cast("bigint").alias("size"),
        F.col(landed_at_col).alias("landed_at"),
        F.col(content_col).alias("content"),
    )


def get_archive_file_set(quarter_archives_df: DataFrame) -> DataFrame:
    """Convert the table of downloaded archives to a file set."""
    return _to_file_set(quarter_archives_df, "archive_path", "fetched_at", "zip_bytes")


def get_extracted_file_set(extracted_files_df: DataFrame) -> DataFrame:
    """Convert the table of extracted files to a file set."""
    return _to_file_set(extracted_files_df, "file_path", "landed_at", "file_bytes")


def list_files(
    spark: SparkSession, folder: str, *, recursive: bool = True
) -> DataFrame:
    """Return the file set for a directory or a single file. The listing runs on the executors.

    Spark's built-in listing is not used because it skips names that start with ``_`` or ``.``, and sites do
    deliver data under such names.
    """
    if not storage.exists(spark, folder):
        raise MissingInputError(f"There is no folder {folder}")
    root = storage.qualify_path(spark, folder).rstrip("/")
    seed_df = spark.range(1, numPartitions=1)
    if storage.is_file(spark, root):
        root, _, name = root.rpartition("/")
        entries_df = flat_map_files(
            seed_df,
            lambda client, _: [_make_file_entry(name, client.info(f"{root}/{name}"))],
            _LISTING_SCHEMA,
        )
    else:
        entries_df = seed_df.select(
            F.lit("").alias("path"), F.lit(True).alias("is_folder")
        )
        levels = (
            _SHUFFLED_LEVELS
            if recursive
            and not storage.is_small_flat_folder(spark, root, _MAX_PEEK_ENTRIES)
            else 0
        )
        entries_df = _expand_folders(
            entries_df, root, to_the_bottom=recursive and not levels
        )
        for level in range(1, levels + 1):
            entries_df = entries_df.repartition(
                spark.sparkContext.defaultParallelism, "path"
            )
            entries_df = _expand_folders(
                entries_df, root, to_the_bottom=level == levels
            )
    return entries_df.where(~F.col("is_folder")).select(
        "path",
        "size",
        F.timestamp_micros("modified_micros").cast("timestamp_ntz").alias("landed_at"),
        F.concat(F.lit(f"{root}/"), "path").alias("location"),
    )


def _make_file_entry(path: str, info: pyarrow.fs.FileInfo) -> tuple:
    return path, info.size, (info.mtime_ns or 0) // 1000, False


def _expand_folders(entries_df: DataFrame, root: str, to_the_bottom: bool) -> DataFrame:
    """Replace each directory entry with its contents, recursively if ``to_the_bottom``. Files pass through."""

    def expand_entry(client: FileSystemClient, entry: dict) -> Iterator[tuple]:
        if not entry["is_folder"]:
            yield entry["path"], entry["size"], entry["modified_micros"], False
            return
        for name, info in client.entries(f"{root}/{entry['path']}", to_the_bottom):
            path = f"{entry['path']}/{name}".lstrip("/")
            if info.is_file:
                yield _make_file_entry(path, info)
            elif info.type == pyarrow.fs.FileType.Directory and not to_the_bottom:
                yield path, None, None, True

    return flat_map_files(entries_df, expand_entry, _LISTING_SCHEMA)


def spread(files_df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Repartition a listing according to its total file size. A file set with ``content`` is returned unchanged.

    The listing is materialized in ``scratch_dir`` if given, and otherwise kept until the application ends.
    """
    if get_access_column(files_df) == "content":
        return files_df
    files_df = storage.materialize(files_df, scratch_dir and f"{scratch_dir}/listing")
    file_count, total_bytes = files_df.agg(F.count("*"), F.sum("size")).first()
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        file_count, max(cores, math.ceil((total_bytes or 0) / BYTES_PER_TASK))
    )
    return files_df.repartition(max(num_partitions, 1))


def file_name(path: ColumnOrName = "path") -> Column:
    """Return the part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def extract_partition_value(path: ColumnOrName, key: str) -> Column:
    """Return the decoded value of the first ``key=value`` directory in a path, or null if there is none."""
    raw_value = F.regexp_extract(path, f"(?:^|/){re.escape(key)}=([^/]*)/", 1)
    decoded_value = F.coalesce(
        F.try_url_decode(F.replace(raw_value, F.lit("+"), F.lit("%2B"))), raw_value
    )
    return F.when(~raw_value.isin("", NULL_PARTITION_VALUE), decoded_value)


def classify_path(path: ColumnOrName = "path") -> Column:
    """Classify a path as ``read`` for a data file, or ``not_csv`` or ``mac_folder`` for a file to skip.

    Data files end in lowercase ``.csv``. Archives created on macOS duplicate every file name inside a
    ``__MACOSX`` directory, with metadata in place of the content.
    """
    return (
        F.when(~column(path).endswith(".csv"), "not_csv")
        .when(column(path).rlike("__MACOSX[^/]*/"), "mac_folder")
        .otherwise("read")
    )


def is_data_path(path: str) -> bool:
    """Plain Python equivalent of ``classify_path(path) == "read"``, for use inside a task."""
    return path.endswith(".csv") and "__MACOSX" not in path.rpartition("/")[0]


def filter_data_files(files_df: DataFrame) -> DataFrame:
    """Filter a file set to the data files that should be loaded."""
    return files_df.where(classify_path() == "read")
