"""Read CSV files with differing headers and merge them by column name.

Fields are read as strings and are null when empty or missing. Byte-order marks, blank lines and extra fields
are ignored. If a header has duplicate names, the first occurrence is used.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from platterlake.errors import InputError, MissingInputError
from platterlake.sources import csv_blocks, storage
from platterlake.sources.files import (
    FileSystemClient,
    filter_data_files,
    flat_map_files,
    get_access_column,
    list_files,
    spread,
)

# Columns required by every summary. Merged records always include them, filled with nulls if missing.
REPORT_COLUMNS = ("date", "serial_number", "model", "failure")
# Matches the column limit of Spark's CSV source.
MAX_COLUMNS = 20_480
BLOCK_SCHEMA = "file_path string, header array<string>, text string"

# Small row groups let the blocks of one large file be scanned in parallel.
_BLOCK_FILE_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 16,
}


class Delivery(ABC):
    """A set of input CSV files, each identified by its ``origin`` columns."""

    origin: tuple[str, ...]

    @property
    @abstractmethod
    def headers(self) -> DataFrame:
        """The origin columns and ``header`` of every file. A file may appear more than once."""

    @abstractmethod
    def _parse(self, names: Sequence[str], schema: StructType) -> DataFrame:
        """Parse each record into its origin columns and the requested fields, matching ``schema``."""

    def names(self) -> list[str]:
        """Return the distinct header names in order of first appearance, with files sorted by origin."""
        distinct_headers = self.headers.groupBy("header").agg(
            F.min(F.struct(*self.origin)).alias("origin")
        )
        first_seen = (
            distinct_headers.select(
                "origin", F.posexplode("header").alias("position", "name")
            )
            .groupBy("name")
            .agg(F.min(F.struct("origin", "position")).alias("first_seen"))
        )
        names = [
            row.name
            for row in first_seen.orderBy("first_seen")
            .select("name")
            .take(MAX_COLUMNS + 1)
        ]
        validate_column_names(names)
        return names

    def require_files(self, source: str) -> None:
        """Raise ``MissingInputError`` if there are no CSV files. Empty files count as present."""
        if self.headers.select(*self.origin).isEmpty():
            raise MissingInputError(f"No CSV files found in {source}")

    def records(
        self, names: Sequence[str] | None = None, reserved: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per record: the origin columns, then the fields in ``names`` (default: all) as strings.

        Spark cannot push column pruning into the parser, so pass ``names`` when only a few fields are needed.
        ``reserved`` lists columns that the caller will add; see ``column_names`` for how collisions are resolved.
        """
        if names is None:
            names = list(dict.fromkeys([*self.names(), *REPORT_COLUMNS]))
        columns = [*self.origin, *column_names(names, [*self.origin, *reserved])]
        return self._parse(
            names, StructType([StructField(name, StringType()) for name in columns])
        )


@dataclass(frozen=True)
class CsvDelivery(Delivery):
    """Standalone CSV files, represented as text blocks with ``BLOCK_SCHEMA``."""

    blocks: DataFrame
    origin = ("file_path",)

    @property
    def headers(self) -> DataFrame:
        return self.blocks

    def stored_in(self, scratch_dir: str) -> "CsvDelivery":
        """Materialize the blocks in ``scratch_dir``, so sources are read once and later steps see the same snapshot."""
        path = f"{scratch_dir}/blocks"
        self.blocks.write.mode("overwrite").options(**_BLOCK_FILE_OPTIONS).parquet(path)
        return CsvDelivery(
            self.blocks.sparkSession.read.schema(self.blocks.schema).parquet(path)
        )

    def _parse(self, names: Sequence[str], schema: StructType) -> DataFrame:
        parse = partial(
            csv_blocks.bind_by_name,
            origin=self.origin,
            names=names,
            schema=to_arrow_schema(schema),
        )
        return self.blocks.where(F.col("text") != "").mapInArrow(parse, schema)

    def value_counts(self) -> DataFrame:
        """Return ``column_name``, ``value`` and ``occurrences``, aggregated within each batch but not across batches.

        Every header name gets at least one row, with a null value if the column has no data.
        """
        blocks = self.blocks.where(F.col("header").isNotNull()).select("header", "text")
        return blocks.mapInArrow(
            csv_blocks.count_values,
            "column_name string, value string, occurrences bigint",
        )


def validate_column_names(names: Sequence[str]) -> None:
    if len(names) > MAX_COLUMNS:
        raise InputError(
            f"The headers hold over {MAX_COLUMNS} names; some file probably has no header"
        )


def column_names(names: Sequence[str], reserved: Sequence[str] = ()) -> list[str]:
    """Map each header name to a unique, non-empty column name.

    Header names are case-sensitive but Spark's are not, so a name that collides with a reserved name or another
    header name gets a numeric suffix. Lowercase names take priority, so ``Model`` is renamed rather than ``model``.
    """
    used = {name.lower() for name in reserved}
    resolved = {}
    for name in sorted(names, key=lambda name: (name != name.lower(), not name, name)):
        candidate, suffix = name or "unnamed", 1
        while candidate.lower() in used:
            suffix += 1
            candidate = f"{name or 'unnamed'}_{suffix}"
        used.add(candidate.lower())
        resolved[name] = candidate
    return [resolved[name] for name in names]


def blocks_of(access: FileSystemClient, file: dict) -> Iterator[tuple]:
    with access.stream(file) as stream:
        for header, text in csv_blocks.read_blocks(stream):
            yield file["path"], header, text


def deliver(files: DataFrame) -> CsvDelivery:
    """Read every file in a file set as CSV, without filtering by file name."""
    return CsvDelivery(
        flat_map_files(
            files.select("path", get_access_column(files)), blocks_of, BLOCK_SCHEMA
        )
    )


def read_files(files: DataFrame) -> CsvDelivery:
    """Read only the data files in a file set as CSV."""
    return deliver(spread(filter_data_files(files)))


def read_headers(files: DataFrame) -> DataFrame:
    """Return ``file_path``, ``landed_at`` and ``header`` for each data file with a header, reading only its start."""

    def extract_header(access: FileSystemClient, file: dict) -> Iterator[tuple]:
        with access.open(file) as stream:
            header = csv_blocks.read_header(stream)
        if header is not None:
            yield file["path"], file["landed_at"], header

    data_files = spread(filter_data_files(files)).select(
        "path", "landed_at", get_access_column(files)
    )
    return flat_map_files(
        data_files,
        extract_header,
        "file_path string, landed_at timestamp_ntz, header array<string>",
    )


def read_summary_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.csv`` files directly inside a summary folder, raising ``MissingInputError`` if there are none."""
    delivery = deliver(filter_data_files(list_files(spark, folder, recursive=False)))
    names = delivery.names()
    if not names:
        raise MissingInputError(
            f"No CSV files found in {storage.qualify_path(spark, folder)}"
        )
    return delivery.records(names).drop("file_path")
