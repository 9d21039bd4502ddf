"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.sources.datasets import table_path

# Maximum number of document keys to broadcast. This keeps the broadcast under 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, so other input columns cannot collide with those an operator adds."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def text_key() -> Column:
    """Return a hash of the text, which distinguishes rows with the same ``doc_id`` but different text."""
    return F.xxhash64(text_or_empty())


def anti_join_docs(
    docs: DataFrame, keys: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the documents with no match in ``keys`` on ``doc_id`` and ``text_key``, keeping all columns.

    If ``keys`` has at most ``max_broadcast_keys`` rows, it is broadcast to avoid shuffling the text. It is counted
    first, so it should be materialized.
    """
    return _join_on_doc_keys(docs, keys, "left_anti", max_broadcast_keys)


def semi_join_docs(
    docs: DataFrame, keys: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the documents with a match in ``keys``. This is the complement of ``anti_join_docs``."""
    return _join_on_doc_keys(docs, keys, "left_semi", max_broadcast_keys)


def _join_on_doc_keys(
    docs: DataFrame, keys: DataFrame, how: str, max_broadcast_keys: int
) -> DataFrame:
    join_keys = (
        keys.select("doc_id", "text_key")
        .toDF("listed_id", "listed_key")
        .alias("listed")
    )
    text_hash = F.xxhash64(F.coalesce(F.col("kept.text"), F.lit("")))
    condition = F.col("kept.doc_id").eqNullSafe(F.col("listed.listed_id")) & (
        text_hash == F.col("listed.listed_key")
    )
    if join_keys.count() <= max_broadcast_keys:
        join_keys = F.broadcast(join_keys)
    return docs.alias("kept").join(join_keys, condition, how)


def prefilter_docs(
    docs: DataFrame, keys: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop most non-matching documents before a shuffle, if ``keys`` is small enough to broadcast its id hashes.

    This is only an optimization: the caller must still do the exact join. ``keys`` is counted, so it should be
    materialized.
    """
    if keys.count() > max_broadcast_keys:
        return docs
    id_hashes = F.broadcast(keys.select(F.xxhash64("doc_id").alias("wanted_hash")))
    return docs.join(
        id_hashes, F.xxhash64("doc_id") == F.col("wanted_hash"), "left_semi"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Repartitioning with an explicit count stops AQE from coalescing partitions that are small but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
