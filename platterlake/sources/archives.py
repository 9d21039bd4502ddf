"""Read ZIP archives of daily CSV files on the executors.

A corrupt archive must not contribute any records, and the schema must be known before parsing starts. Archives are
therefore read in two passes. The first decompresses every member to verify its checksum and collect its header. The
second reads the records directly from the archives. Decompressing twice is cheaper than storing the uncompressed text.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platterlake.errors import UnreadableArchiveError
from platterlake.functions.periods import validate_quarters
from platterlake.sources import csv_blocks, storage, zip_members
from platterlake.sources.csv_files import Delivery
from platterlake.sources.files import (
    FileSystemClient,
    compute_bytes_per_task,
    file_name,
    flat_map_files,
    get_access_column,
    is_data_path,
    register_source,
    spread,
)
from platterlake.sources.zip_members import (
    CORRUPT_ARCHIVE_ERRORS,
    ZippedCsvDataSource,
    open_zip,
)

log = logging.getLogger(__name__)

# Archive bytes per verification task, for archives on shared storage.
SPLIT_BYTES = 32 << 20
# Above this uncompressed size, text that a single task must decompress is repartitioned for parallel parsing.
HUGE_THRESHOLD_BYTES = 512 << 20

_QUARTER_NAME_PATTERN = r"\Adata_Q([1-4])_([0-9]{4})\.zip\z"
_MAX_PATHS_IN_MESSAGE = 100
_SCAN_SCHEMA = """
    archive_path string, location string, archive_size bigint,
    member string, entry int, checksum bigint, size bigint, header array<string>, problem string"""


def parse_archive_period() -> tuple[Column, Column]:
    """Extract the year and quarter from the file name; both are null unless it is ``data_Q<quarter>_<year>.zip``."""
    quarter, year = (
        F.regexp_extract(file_name(), _QUARTER_NAME_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return year, quarter


def filter_by_quarters(
    archives: DataFrame, years: Sequence[int], quarters: Sequence[int]
) -> DataFrame:
    """Keep archives whose file name matches any combination of the given years and quarters, regardless of folder."""
    validate_quarters(quarters)
    year, quarter = parse_archive_period()
    return archives.where(year.isin(list(years)) & quarter.isin(list(quarters)))


def list_members(archives: DataFrame) -> DataFrame:
    """List ``path``, ``member`` and ``size_bytes`` from each archive's central directory, without decompressing.

    Directory entries are skipped. An archive with an unreadable central directory yields one row with a null member.
    """

    def list_entries(access: FileSystemClient, file: dict) -> list[tuple]:
        with access.open(file) as stream:
            try:
                entries = open_zip(stream, file["size"]).infolist()
            except CORRUPT_ARCHIVE_ERRORS:
                return [(file["path"], None, None)]
        return [
            (file["path"], e.filename, e.file_size)
            for e in entries
            if not e.filename.endswith("/")
        ]

    archive_files = spread(archives).select("path", "size", get_access_column(archives))
    return flat_map_files(
        archive_files, list_entries, "path string, member string, size_bytes bigint"
    )


@dataclass(frozen=True)
class ArchiveDelivery(Delivery):
    """The data files inside ``archives``, indexed by the materialized ``members`` table."""

    members: DataFrame
    archives: DataFrame
    huge_bytes: int = HUGE_THRESHOLD_BYTES
    origin = zip_members.ORIGIN_COLUMNS

    @property
    def headers(self) -> DataFrame:
        return self.members

    def where(self, condition: Column | str) -> "ArchiveDelivery":
        """Filter the members by a condition on ``archive_path``, ``member``, ``size`` or ``header``.

        Excluded members are not decompressed again, and an archive file with no matching members is not opened.
        """
        return replace(self, members=storage.materialize(self.members.where(condition)))

    def _parse(self, names: Sequence[str], schema: StructType) -> DataFrame:
        aggregates = (
            F.count("*"),
            F.coalesce(F.sum("size"), F.lit(0)),
            F.count_if(F.col("size") > self.huge_bytes),
        )
        count, size, huge_count = self._units().agg(*aggregates).first()
        task_bytes = compute_bytes_per_task(
            count, size, self.members.sparkSession.sparkContext.defaultParallelism
        )
        if not huge_count:
            return self._parse_in_place(names, schema, task_bytes)

        huge_units = self._units().where(F.col("size") > self.huge_bytes)
        blocks = flat_map_files(
            self._opened(huge_units, huge_count),
            zip_members.member_blocks,
            zip_members.BLOCK_SCHEMA,
        )
        parse = partial(
            csv_blocks.bind_by_name,
            origin=self.origin,
            names=names,
            schema=to_arrow_schema(schema),
        )
        huge_records = blocks.repartition(
            size // task_bytes + 1, *self.origin, "block"
        ).mapInArrow(parse, schema)
        other_members = storage.materialize(
            self.members.join(huge_units, self._unit_key, "left_anti")
        )
        return huge_records.union(
            replace(self, members=other_members)._parse_in_place(
                names, schema, task_bytes
            )
        )

    def _parse_in_place(
        self, names: Sequence[str], schema: StructType, task_bytes: int
    ) -> DataFrame:
        def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return zip_members.parse(
                (file for batch in batches for file in batch.to_pylist()), names, schema
            )

        if self._is_stored:
            return self._opened(self._units()).mapInArrow(parse, schema)
        spark = self.members.sparkSession
        index_paths = [unquote(file) for file in self.members.inputFiles()]
        reader = spark.read.format(register_source(spark, ZippedCsvDataSource)).schema(
            schema
        )
        return reader.load(
            members=json.dumps(index_paths),
            names=json.dumps(list(names)),
            task_bytes=task_bytes,
        )

    @property
    def _is_stored(self) -> bool:
        return get_access_column(self.archives) == "content"

    @property
    def _unit_key(self) -> list[str]:
        """Key of an unsplittable work unit: one member, or a whole archive if it is stored in a binary column."""
        return ["archive_path"] if self._is_stored else ["archive_path", "entry"]

    def _units(self) -> DataFrame:
        members = F.sort_array(
            F.collect_set(F.struct(*zip_members.MEMBER_LOCATOR_COLUMNS))
        ).alias("members")
        grouped = self.members.groupBy(*self._unit_key, "location", "archive_size")
        return grouped.agg(members, F.sum("size").alias("size"))

    def _opened(self, units: DataFrame, num_partitions: int = 1) -> DataFrame:
        """Prepare work units for reading. Archives stored in a binary column stay in the tasks that scan them."""
        if self._is_stored:
            return self.archives.select(
                F.col("path").alias("archive_path"), "content"
            ).join(units, "archive_path")
        return units.repartition(num_partitions)


@dataclass(frozen=True)
class ArchiveScan:
    """The CSV files of the valid archives, plus the ``archive_path`` and ``problem`` of each unreadable archive."""

    delivery: ArchiveDelivery
    unreadable: DataFrame
    unreadable_count: int

    def require_intact(self) -> None:
        """Raise ``UnreadableArchiveError`` with the affected paths if any archive is unreadable."""
        if self.unreadable_count:
            raise UnreadableArchiveError(
                [row.archive_path for row in self._first()], self.unreadable_count
            )

    def log_unreadable(self) -> None:
        """Log a warning listing the first unreadable archives. See ``unreadable`` for the full list."""
        if self.unreadable_count:
            details = "; ".join(
                f"{row.archive_path} ({row.problem})" for row in self._first()
            )
            log.warning(
                "Skipped %d unreadable archives: %s", self.unreadable_count, details
            )

    def _first(self) -> list:
        return self.unreadable.orderBy("archive_path").take(_MAX_PATHS_IN_MESSAGE)


def survey(
    archives: DataFrame, scratch_dir: str, share_bytes: int = SPLIT_BYTES
) -> ArchiveScan:
    """Verify every archive member and materialize one row per data file in ``scratch_dir``.

    A corrupt archive is excluded entirely, including any members read before the error.
    """
    scanned = flat_map_files(
        spread(_plan_splits(archives, share_bytes), scratch_dir),
        _scan_split,
        _SCAN_SCHEMA,
    )
    members = storage.materialize(scanned, f"{scratch_dir}/surveyed")
    errors = (
        members.dropna(subset="problem")
        .groupBy("archive_path")
        .agg(F.min("problem").alias("problem"))
    )
    unreadable = storage.materialize(errors, f"{scratch_dir}/unreadable")
    if count := unreadable.count():
        members = storage.materialize(
            members.join(unreadable, "archive_path", "left_anti"),
            f"{scratch_dir}/intact",
        )
    return ArchiveScan(ArchiveDelivery(members, archives), unreadable, count)


def _plan_splits(archives: DataFrame, share_bytes: int) -> DataFrame:
    """Divide large archives into round-robin splits: split k of n reads every n-th member, starting at index k."""
    # Splitting a binary column would copy its content to every task. A value is at most 2 GB, so it is not split.
    num_splits = (
        F.lit(1)
        if get_access_column(archives) == "content"
        else F.greatest(F.ceil(F.col("size") / share_bytes), F.lit(1))
    )
    return archives.select(
        "path",
        get_access_column(archives),
        F.col("size").alias("archive_size"),
        (F.col("size") / num_splits).alias("size"),
        num_splits.alias("shares"),
        F.explode(F.sequence(F.lit(0), num_splits - 1)).alias("share"),
    )


def _scan_split(access: FileSystemClient, file: dict) -> Iterator[tuple]:
    archive_info = file["path"], file.get("location"), file["archive_size"]
    with access.open(file) as stream:
        try:
            archive = open_zip(stream, file["archive_size"])
            for index, entry in list(enumerate(archive.infolist()))[
                file["share"] :: file["shares"]
            ]:
                with archive.open(entry) as content:
                    if is_data_path(entry.filename):
                        header = csv_blocks.read_header(content)
                        yield *archive_info, entry.filename, index, entry.CRC, entry.file_size, header, None
                    while content.read(csv_blocks.BLOCK_BYTES):
                        pass
        except CORRUPT_ARCHIVE_ERRORS as error:
            yield *archive_info, None, None, None, None, None, str(error) or type(
                error
            ).__name__
