"""Store web pages as WARC archives, with a two-level index that locates any capture in a few range reads.

The index has one line per capture, starting with its URL key. The key reverses the host so that a domain's pages
sort together. Sorted lines are compressed in blocks, and a sparse directory stores the first key of each block.
A lookup searches the directory, reads and searches only the candidate blocks, then reads only the matching records.

Tasks write uniquely named files, which become visible only once a committed table references them. A task that
fails and is retried therefore leaves at most an orphan file.
"""

import gzip
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platterlake.errors import InputError, MissingInputError
from platterlake.functions.columns import ColumnOrName, column
from platterlake.llm import warc_records
from platterlake.llm.frames import get_shuffle_partitions
from platterlake.sources import storage
from platterlake.sources.files import FileSystemClient

# A record's location. A revisit also stores the location of the response that holds its payload.
_LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_CAPTURE_SCHEMA = f"url string, record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_URL_PATTERN = (
    r"\A(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?"
    r"([^/?#]*?)(?::80|:443|(:[0-9]+))?(?:/|(?=[?#])|\z)([^#]*)"
)
_SHARD_SCHEMA = "first_line string, file string"
_PAGE_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_PREFIX_END_SENTINEL = b"\xff"
_READ_LOCALITY_BYTES_LOG2 = 20
_SLICE_ROWS = 256
_BATCH_ROWS = 4096
_BATCH_BYTES = 4 << 20


def url_key(url: ColumnOrName = "url") -> Column:
    """Return the index key of a URL: ``https://www.Example.org/a?b#c`` becomes ``org,example)/a?b``.

    Case, scheme, user info, default ports, a leading ``www`` and the fragment are ignored. Null is treated as empty.
    """
    normalized = F.regexp_replace(
        F.lower(F.coalesce(column(url), F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")/"), path
    )


def base32_sha1(payload: ColumnOrName) -> Column:
    """Return the SHA-1 digest of a payload in upper-case base 32, as used by WARC."""
    hex_chunks = (F.substring(F.sha1(payload), 5 * i + 1, 5) for i in range(8))
    digits = F.concat(*(F.lpad(F.conv(chunk, 16, 32), 4, "0") for chunk in hex_chunks))
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


@dataclass(frozen=True)
class WebArchive:
    """WARC files and their index under ``folder``, which must be accessible to every executor through pyarrow."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        *,
        revisit_min_bytes: int = 0,
        block_lines: int = 1024,
        date: datetime | None = None,
    ) -> None:
        """Archive and index every ``page_id``, ``url``, ``html`` row, with ``date`` (default: now) as the capture time.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least ``revisit_min_bytes``
        are deduplicated: the page with the lowest id is written as a response and the others as revisits of it. Rows
        that repeat that id or have a null id are also written as responses. Other columns are ignored.
        A completed archive cannot be overwritten. If a write is interrupted, run it again.
        """
        if storage.exists(self.spark, f"{self.folder}/shards/_SUCCESS"):
            raise InputError(f"{self.folder} already holds an archive")
        root = storage.qualify_path(self.spark, self.folder)
        timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%FT%TZ}"
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
        pages = pages.select(
            F.col("page_id").cast("bigint").alias("page_id"), "url", payload
        )
        pages = pages.withColumn("sha1", F.unhex(F.sha1("payload")))
        with storage.scratch_folder(self.spark, "warc") as scratch:
            annotated = pages.join(
                _find_revisits(pages, revisit_min_bytes, scratch),
                ["page_id", "sha1"],
                "left",
            )
            schema = f"page_id bigint, sha1 binary, refers_to bigint, url string, record {_LOCATION_TYPE}"
            captures = _map_partitions(
                annotated, lambda rows: _write_records(rows, root, timestamp), schema
            )
            lines = _build_index_lines(
                storage.materialize(captures, f"{scratch}/captures"), scratch
            )
            sorted_lines = lines.repartitionByRange("line").sortWithinPartitions("line")
            shards = _map_partitions(
                sorted_lines,
                lambda rows: _write_shard(rows, root, block_lines),
                _SHARD_SCHEMA,
            )
            shards.write.mode("append").parquet(f"{self.folder}/shards")

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return each capture whose key matches that of any ``url`` exactly once. See ``scan`` for the columns."""
        return self.scan(urls.select(F.concat(url_key(), F.lit(" ")).alias("prefix")))

    def scan(self, prefixes: DataFrame) -> DataFrame:
        """Return captures whose key starts with a ``prefix``, such as ``org,example`` for a domain or ``''`` for all.

        The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id) and
        ``payload``, which for a revisit is read from the original response. A capture is returned once per distinct
        matching prefix.
        """
        if not storage.exists(self.spark, f"{self.folder}/shards/_SUCCESS"):
            raise MissingInputError(f"There is no archive in {self.folder}")
        root = storage.qualify_path(self.spark, self.folder)
        num_partitions = get_shuffle_partitions(self.spark)
        # Safe to collect: there is one row per task that wrote the index.
        shards = sorted(
            map(
                tuple,
                self.spark.read.schema(_SHARD_SCHEMA)
                .parquet(f"{self.folder}/shards")
                .collect(),
            )
        )

        sorted_prefixes = (
            prefixes.select("prefix").dropna().distinct().orderBy("prefix")
        )
        blocks = _map_partitions(
            sorted_prefixes,
            lambda rows: _find_blocks(rows, root, shards),
            f"block {_LOCATION_TYPE}, prefix string",
        )
        blocks = blocks.repartition(num_partitions, "block").sortWithinPartitions(
            "block"
        )
        lines = _map_partitions(
            blocks, lambda rows: _search_blocks(rows, root), "capture string"
        )
        captures = lines.select(
            F.inline(F.array(F.from_json("capture", _CAPTURE_SCHEMA)))
        )
        offset_bucket = F.shiftright("record.offset", _READ_LOCALITY_BYTES_LOG2)
        captures = captures.repartition(
            num_partitions, "record.file", offset_bucket
        ).sortWithinPartitions("record")
        return _map_partitions(
            captures, lambda rows: _read_records(rows, root), _PAGE_SCHEMA
        )


def _find_revisits(pages: DataFrame, min_bytes: int, scratch: str) -> DataFrame:
    """Return ``page_id``, ``sha1`` and ``refers_to`` for pages with a duplicate payload, without shuffling the HTML."""
    digests = (
        pages.where(F.length("payload") >= min_bytes).select("page_id", "sha1").dropna()
    )
    digests = storage.materialize(digests, f"{scratch}/digests")
    originals = digests.groupBy("sha1").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    originals = originals.where(F.col("refers_to") < F.col("last")).drop("last")
    originals = storage.materialize(originals, f"{scratch}/originals")
    revisits = digests.join(originals, "sha1").where(
        F.col("page_id") > F.col("refers_to")
    )
    return storage.materialize(revisits.distinct(), f"{scratch}/revisits")


def _build_index_lines(captures: DataFrame, scratch: str) -> DataFrame:
    is_revisit = F.col("refers_to").isNotNull()
    original_keys = (
        captures.where(is_revisit)
        .select(F.col("refers_to").alias("page_id"), "sha1")
        .distinct()
    )
    originals = captures.join(original_keys, ["page_id", "sha1"]).groupBy(
        F.col("page_id").alias("refers_to"), "sha1"
    )
    originals = storage.materialize(
        originals.agg(F.min("record").alias("original")), f"{scratch}/responses"
    )
    entries = captures.where(is_revisit).join(originals, ["refers_to", "sha1"])
    entries = entries.unionByName(captures.where(~is_revisit), allowMissingColumns=True)
    # Keys contain no spaces or control characters, so lines sort by key first.
    return entries.select(
        F.concat_ws(
            " ", url_key(), F.to_json(F.struct("url", "record", "original"))
        ).alias("line")
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, passing its input and output in small Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, size = [], 0
        slices = (
            batch[i : i + _SLICE_ROWS]
            for batch in batches
            for i in range(0, len(batch), _SLICE_ROWS)
        )
        for result in func(
            row for batch_slice in slices for row in batch_slice.to_pylist()
        ):
            results.append(result)
            size += sum(
                len(value) for value in result if isinstance(value, bytes | str)
            )
            if len(results) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                yield pa.record_batch([*map(list, zip(*results))], schema=arrow_schema)
                results, size = [], 0
        if results:
            yield pa.record_batch([*map(list, zip(*results))], schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


@contextmanager
def _open_atomic_output(root: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a temporary file that is renamed to ``name`` once the write completes."""
    filesystem, path = FileSystemClient().resolve(f"{root}/{name}")
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(
        f"{path}.open", compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(f"{path}.open", path)


def _append_member(
    stream: pa.NativeFile, name: str, member: bytes
) -> tuple[str, int, int]:
    offset = stream.tell()
    stream.write(member)
    return name, offset, len(member)


class _RangeReader:
    """Reads byte ranges from files under a root folder, keeping the most recently used file open."""

    def __init__(self, root: str):
        self._root = root
        self._access = FileSystemClient()
        self._name = None
        self._stream = None

    def open(self, name: str) -> pa.NativeFile:
        if name != self._name:
            self._name, self._stream = name, self._access.open(
                {"location": f"{self._root}/{name}"}
            )
        return self._stream

    def read(self, location: dict) -> bytes:
        return self.open(location["file"]).read_at(
            location["length"], location["offset"]
        )


def _write_records(pages: Iterator[dict], root: str, date: str) -> Iterator[tuple]:
    if (first := next(pages, None)) is None:
        return
    name = f"records/{uuid.uuid4().hex}.warc.gz"
    with _open_atomic_output(root, name) as stream:
        stream.write(warc_records.build_warcinfo_record(name.rpartition("/")[2], date))
        for page in chain([first], pages):
            location = _append_member(
                stream, name, warc_records.build_page_record(**page, date=date)
            )
            yield page["page_id"], page["sha1"], page["refers_to"], page[
                "url"
            ], location


def _write_shard(rows: Iterator[dict], root: str, block_lines: int) -> Iterator[tuple]:
    """Write sorted lines as compressed blocks, plus a sidecar directory of block keys, offsets and lengths."""
    if (first := next(rows, None)) is None:
        return
    name = f"index/{uuid.uuid4().hex}.cdxj.gz"
    directory = []
    with _open_atomic_output(root, name) as stream:
        for lines in batched(
            (row["line"] for row in chain([first], rows)), block_lines
        ):
            _, offset, length = _append_member(
                stream, name, warc_records.compress("\n".join([*lines, ""]).encode())
            )
            directory.append((lines[0].partition(" ")[0] + " ", offset, length))
    with _open_atomic_output(root, f"{name}.directory") as stream:
        stream.write(json.dumps(directory).encode())
    yield first["line"], name


def _find_prefix_range(lower_bounds: list[bytes], prefix: bytes) -> range:
    """Return the indices of the shards or blocks that may contain ``prefix``, given their sorted lower bounds."""
    return range(
        max(bisect_left(lower_bounds, prefix) - 1, 0),
        bisect_left(lower_bounds, prefix + _PREFIX_END_SENTINEL),
    )


def _find_blocks(
    rows: Iterable[dict], root: str, shards: list[tuple[str, str]]
) -> Iterator[tuple]:
    # A small cache is enough: prefixes are sorted, so a directory is rarely reused after the next one is loaded.
    @lru_cache(maxsize=4)
    def load_directory(name: str) -> tuple[list[bytes], list[tuple]]:
        entries = json.loads(_RangeReader(root).open(f"{name}.directory").read())
        return [key.encode() for key, _, _ in entries], [
            (name, offset, length) for _, offset, length in entries
        ]

    first_lines = [line.encode() for line, _ in shards]
    for row in rows:
        prefix = row["prefix"].encode()
        for shard_index in _find_prefix_range(first_lines, prefix):
            first_keys, locations = load_directory(shards[shard_index][1])
            for block_index in _find_prefix_range(first_keys, prefix):
                yield locations[block_index], row["prefix"]


def _search_blocks(rows: Iterable[dict], root: str) -> Iterator[tuple]:
    reader = _RangeReader(root)
    for block, block_rows in groupby(rows, itemgetter("block")):
        lines = gzip.decompress(reader.read(block)).split(b"\n")[:-1]
        for prefix in (row["prefix"].encode() for row in block_rows):
            for line in lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _PREFIX_END_SENTINEL
                )
            ]:
                yield (line.partition(b" ")[2].decode(),)


def _read_records(captures: Iterable[dict], root: str) -> Iterator[tuple]:
    record_reader = _RangeReader(root)
    original_reader = _RangeReader(root)
    for capture in captures:
        headers, payload = warc_records.parse(record_reader.read(capture["record"]))
        if capture["original"]:
            payload = warc_records.parse(
                original_reader.read(capture["original"])
            ).payload
        page_id, refers_to = (
            value and int(value)
            for value in map(headers.get, ("Page-ID", "Refers-To-Page-ID"))
        )
        yield page_id, capture["url"], headers["WARC-Type"], refers_to, payload
