"""Shared storage utilities: path lookups, marker files and scratch directories.

All operations use the Hadoop FileSystem API, so they work with any location that Spark can write to.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from platterlake.errors import InputError

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def is_small_flat_folder(spark: SparkSession, folder: str, most: int) -> bool:
    """Return whether a directory has no subdirectories and no more than ``most`` files. Stops listing early if not."""
    filesystem, hadoop_path = _resolve(spark, folder)
    entries = filesystem.listStatusIterator(hadoop_path)
    for _ in range(most + 1):
        if not entries.hasNext():
            return True
        if entries.next().isDirectory():
            break
    return False


def get_file_count_and_size(spark: SparkSession, folder: str) -> list[int]:
    """Return the number of files under a directory and their total size in bytes."""
    filesystem, hadoop_path = _resolve(spark, folder)
    summary = filesystem.getContentSummary(hadoop_path)
    return [summary.getFileCount(), summary.getLength()]


def without_patterns(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def list_numeric_suffixes(
    spark: SparkSession, pattern: str, separator: str = "-"
) -> list[int]:
    """Return the sorted numeric suffixes of the names that match a glob pattern."""
    return sorted(
        int(name.rpartition(separator)[2])
        for name in list_matching_names(spark, pattern)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so readers can never see a partial write."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def commit_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if another writer has already created it."""
    filesystem, hadoop_path = _resolve(spark, path)
    write_text(
        spark,
        temp_path := f"{hadoop_path.getParent().toString()}/.unfinished-{uuid.uuid4().hex}",
        text,
    )
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise OSError(f"Could not create {path}; is another job writing there?")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into a directory, keeping its name."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(_resolve(spark, folder)[1])
    if not filesystem.rename(
        hadoop_path, _resolve(spark, f"{folder}/{hadoop_path.getName()}")[1]
    ):
        raise OSError(f"Could not move {path} to {folder}")


class ManagedFolder:
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._filesystem, self._location = _resolve(
            spark, f"{parent}/{label}-{uuid.uuid4().hex}"
        )
        self._filesystem.mkdirs(self._location)
        self.name, self.path = (
            self._location.getName(),
            self._filesystem.makeQualified(self._location).toString(),
        )

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def validate_no_path_overlap(spark: SparkSession, source: str, *targets: str) -> None:
    """Raise ``InputError`` if a target would overwrite ``source`` or be read as part of it by the next run."""
    source_prefix = qualify_path(spark, source).rstrip("/") + "/"
    for target in targets:
        target_prefix = qualify_path(spark, target).rstrip("/") + "/"
        if source_prefix.startswith(target_prefix) or target_prefix.startswith(
            source_prefix
        ):
            raise InputError(f"The output {target} overlaps {source}")


def get_source_folder(rows: DataFrame) -> str | None:
    """Return the table root that a DataFrame scans, above any partition directories, or None if it reads no files."""
    # Keep the full file list in the JVM, which already holds it, rather than copying it to Python.
    files = rows._jdf.inputFiles()
    return (
        re.sub(r"(/[^/]*=[^/]*)*/[^/]*\Z", "", unquote(files[0]))
        if len(files)
        else None
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    root = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    folder = (
        ManagedFolder(spark, root, label)
        if root
        else ManagedFolder(spark, tempfile.gettempdir(), f"platterlake-{label}")
    )
    folder.remove_at_exit()
    return folder


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create a directory in the cluster's shared scratch space that is deleted when the application ends."""
    return _create_scratch_folder(spark, label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a directory in the shared scratch space and delete it when the context exits."""
    folder = _create_scratch_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and return a scan of the files.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so the broadcast threshold decides whether a later join broadcasts the data. If it does not,
    Spark can split that join's skewed keys, which it cannot do against an aggregate in the same plan.
    Without a ``path``, the files are kept until the application ends.
    """
    spark = rows.sparkSession
    path = path or f"{create_session_folder(spark, 'rows')}/data"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
