"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All stages but the last preserve the input columns. Empty input produces empty output at every stage,
and no stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.llm import decontamination, packing, pii, quality, queries
from platterlake.llm.encoders import resolve_vocabulary_path
from platterlake.llm.frames import read_corpus
from platterlake.llm.jaccard_join import ChosenPathJoin
from platterlake.sources import storage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts. Does not deduplicate.

    The threshold is inclusive. Long texts are scored on all of their passages.
    """
    return quality.filter_by_quality(
        docs, queries.quality_model(spark, docs, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group of exact and near duplicates.

    Texts without words are kept. Identical rows collapse to one, while distinct texts that tie for the lowest id are
    all kept. Long texts are compared on all of their shingles.
    """
    return ChosenPathJoin().keep_one(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an n-gram from any benchmark item. Null and empty texts never match.

    Duplicate rows are kept or dropped together. One match anywhere in a text drops it, regardless of its length.
    """
    return decontamination.remove_documents(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped; null texts stay null.

    Long texts are scanned in full, and long secrets are redacted in full.
    """
    redacted_df = pii.redact(docs, pii.fit_pii(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 2,048-token sequence.

    A null or empty text yields only the end-of-document token, and duplicate rows are packed separately. Long texts
    are split into as many chunks as needed.
    """
    sequences_df = packing.pack_sequences(
        docs, resolve_vocabulary_path(queries.TOKENIZER), end_id=queries.END_OF_DOCUMENT
    )
    return packing.pieces(sequences_df)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    output_dir = storage.create_session_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
