"""Streaming source for CSV files that arrive anywhere under a landing directory.

Spark's built-in file source skips names that start with ``_`` or ``.``, which sites do use for data, and maps fields
by position. This source emits each new data file once, as blocks of complete records with the file's header.

Files are tracked by path rather than modification time, because extracted and renamed files arrive with old timestamps.
The new files from each listing are saved as a numbered *load* and the offset is the load count, so a replayed batch reads
the same files. A state file next to the loads holds a digest of every path seen, so earlier loads are never reread.
As with Spark's source, a single process lists the directory, so archive loaded files if there are millions of them.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platterlake.errors import MissingInputError
from platterlake.sources import csv_files, storage
from platterlake.sources.files import (
    FileSystemClient,
    to_record_batches,
    compute_bytes_per_task,
    assign_files_to_tasks,
    is_data_path,
    register_source,
    split_by_size,
)

_DIGEST_DTYPE = np.dtype("S16")
_SEEN_STATE_FILES = ("seen-even.parquet", "seen-odd.parquet")


def stream_csv_files(
    spark: SparkSession, folder: str, log_dir: str, load_bytes: int | None = None
) -> DataFrame:
    """Return a stream of ``file_path``, ``header`` and ``text``. Keep ``log_dir`` with the query's checkpoint.

    If ``load_bytes`` is set, a backlog is processed in micro-batches of about that size, oldest files first.
    """
    if not storage.exists(spark, folder):
        raise MissingInputError(f"There is no folder {folder}")
    options = {
        "folder": storage.qualify_path(spark, folder).rstrip("/"),
        "log": storage.qualify_path(spark, log_dir),
        "load_bytes": load_bytes or 0,
        "cores": spark.sparkContext.defaultParallelism,
    }
    return (
        spark.readStream.format(register_source(spark, LandingCsvDataSource))
        .options(**options)
        .load()
    )


class LandingCsvDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "landed_csv"

    def schema(self) -> str:
        return csv_files.BLOCK_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        folder, log_dir, load_bytes, cores = (
            self.options[name] for name in ("folder", "log", "load_bytes", "cores")
        )
        return LandingCsvStreamReader(
            folder, log_dir, int(load_bytes), int(cores), to_arrow_schema(schema)
        )


@dataclass
class LandingCsvStreamReader(DataSourceStreamReader):
    folder: str
    log: str
    load_bytes: int
    cores: int
    schema: pa.Schema

    def initialOffset(self) -> dict:
        return {"loads": 0}

    def latestOffset(self) -> dict:
        """List the directory, save the oldest new files as the next load, and return the latest offset."""
        client = FileSystemClient()
        load_count, seen_digests = self._seen(client)
        entries = (
            entry
            for entry in client.entries(self.folder, recursive=True)
            if is_data_path(entry[0])
        )
        files = sorted(
            (info.mtime_ns or 0, path, info.size)
            for path, info in entries
            if info.is_file
        )
        digests = np.array(
            [
                hashlib.blake2b(path.encode(), digest_size=16).digest()
                for _, path, _ in files
            ],
            _DIGEST_DTYPE,
        )
        if not len(new_indices := np.flatnonzero(~np.isin(digests, seen_digests))):
            return {"loads": load_count}
        if self.load_bytes:
            new_indices = new_indices[
                next(
                    split_by_size(
                        np.array([files[i][2] for i in new_indices]), self.load_bytes
                    )
                )
            ]
        _, paths, sizes = zip(*(files[i] for i in new_indices))
        # A load is committed once its digests are saved. After a failure before that, the next listing reuses its number.
        self._save(
            client,
            f"load-{load_count}.parquet",
            pa.table({"path": paths, "size": sizes}),
        )
        seen_table = pa.table(
            {
                "digest": pa.array(
                    np.concatenate([seen_digests, digests[new_indices]]),
                    pa.binary(_DIGEST_DTYPE.itemsize),
                )
            }
        )
        self._save(
            client,
            _SEEN_STATE_FILES[load_count % 2],
            seen_table.replace_schema_metadata({"loads": str(load_count + 1)}),
        )
        return {"loads": load_count + 1}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        client = FileSystemClient()
        load_ids = range(start["loads"], end["loads"])
        files = [
            file
            for load_id in load_ids
            for file in self._load(client, f"load-{load_id}.parquet").to_pylist()
        ]
        sizes = np.array([file["size"] for file in files], np.int64)
        task_slices = assign_files_to_tasks(
            sizes, compute_bytes_per_task(len(sizes), sizes.sum(), self.cores)
        )
        return [InputPartition(files[task_slice]) for task_slice in task_slices] or [
            InputPartition([])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        client = FileSystemClient()
        files = (
            file | {"location": f"{self.folder}/{file['path']}"}
            for file in partition.value
        )
        return to_record_batches(
            (block for file in files for block in csv_files.blocks_of(client, file)),
            self.schema,
        )

    def _seen(self, client: FileSystemClient) -> tuple[int, np.ndarray]:
        """Return the load count and all seen path digests. Two state files alternate, so one is always complete."""
        states = [
            table
            for name in _SEEN_STATE_FILES
            if (table := self._load(client, name)) is not None
        ]
        if not states:
            return 0, np.zeros(0, _DIGEST_DTYPE)
        latest_state = max(states, key=len)
        return int(latest_state.schema.metadata[b"loads"]), latest_state[
            "digest"
        ].to_numpy().astype(_DIGEST_DTYPE)

    def _load(self, client: FileSystemClient, name: str) -> pa.Table | None:
        filesystem, path = client.resolve(f"{self.log}/{name}")
        if filesystem.get_file_info(path).type == pyarrow.fs.FileType.NotFound:
            return None
        with filesystem.open_input_file(path) as stream:
            return pq.ParquetFile(stream).read()

    def _save(self, client: FileSystemClient, name: str, table: pa.Table) -> None:
        filesystem, folder = client.resolve(self.log)
        filesystem.create_dir(folder)
        pq.write_table(
            table, temp_path := f"{folder}/.{uuid.uuid4().hex}", filesystem=filesystem
        )
        filesystem.move(temp_path, f"{folder}/{name}")
