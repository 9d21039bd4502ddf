"""Context managers that override configuration and collect I/O metrics on the shared test SparkSession."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def bytes_moved(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dict that is populated on exit with the file bytes ``read`` and ``written`` by the JVM in the block."""

    def get_io_totals() -> dict[str, int]:
        counters = list(spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())
        return {
            "read": sum(c.getBytesRead() for c in counters),
            "written": sum(c.getBytesWritten() for c in counters),
        }

    baseline, io_bytes = get_io_totals(), {}
    yield io_bytes
    io_bytes.update(
        {name: total - baseline[name] for name, total in get_io_totals().items()}
    )


@contextmanager
def bytes_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the size in bytes of each shuffle file written in the block."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), []
    yield sizes
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            sizes.append(file.stat().st_size)
