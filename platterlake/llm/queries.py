"""Queries that run each operator over a full table in a data directory, using production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.llm import (
    decontamination,
    language_id,
    language_model,
    packing,
    pii,
    quality,
    token_counts,
    warc,
)
from platterlake.llm.clustering import OrchardKMeans
from platterlake.llm.encoders import resolve_vocabulary_path
from platterlake.llm.frames import in_fold, read_corpus
from platterlake.llm.jaccard_join import ChosenPathJoin
from platterlake.llm.nearest import PrefixForestSearch
from platterlake.llm.pii_labelers import BASE_KINDS
from platterlake.llm.resampling import ImportanceResampler
from platterlake.llm.secret_samples import build_labelled_samples
from platterlake.llm.secrets import BASE_KINDS as SECRET_FORMATS
from platterlake.llm.secrets import fit_scanner
from platterlake.sources.storage import create_session_folder

TOKENIZER = "byte_bpe_50k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024
QUALITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 20


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    sequences = packing.pack_sequences(
        read_corpus(spark, data_dir),
        resolve_vocabulary_path(TOKENIZER),
        end_id=END_OF_DOCUMENT,
    )
    return packing.pieces(sequences).drop("ids")


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a subword language model trained on six of seven folds."""
    docs = read_corpus(spark, data_dir)
    vocabulary_path = resolve_vocabulary_path(SUBWORD_VOCABULARY)
    scored_df = language_model.score_documents(
        docs, vocabulary_path, is_training=~in_fold(7, 2)
    )
    held_out = (~F.col("is_training")).alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 1,024 tokens."""
    counts_df = token_counts.count_tokens(
        read_corpus(spark, data_dir), resolve_vocabulary_path(TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard threshold 0.8, five-word shingles)."""
    return ChosenPathJoin().classes(read_corpus(spark, data_dir)).drop("text_key")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination_df = decontamination.find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the quality classifier on the labels from four of five folds."""
    return quality.fit_quality(
        docs, read_corpus(spark, data_dir, "labels").where(~in_fold(5, 0))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, predicting 1 for scores of at least 0.3."""
    docs = read_corpus(spark, data_dir)
    score = quality_model(spark, docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", in_fold(5, 0).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those in the four strict formats."""
    docs = read_corpus(spark, data_dir)
    spans_df = docs.select("doc_id", pii.fit_pii(docs).spans().alias("spans"))
    return _span_report(
        spans_df, F.filter("spans", lambda span: span["is_base"]), BASE_KINDS
    )


def _span_report(
    spans_df: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return each document's ``base_spans`` counts by kind, their digest, and all its ``spans`` as a string."""

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        serialize_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then look up each URL in the index and read its records back."""
    pages_df = read_corpus(spark, data_dir, "pages")
    archive = warc.WebArchive(spark, create_session_folder(spark, "archive"))
    archive.write(pages_df)
    return archive.fetch(pages_df).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        warc.base32_sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for every 20th vector ID."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return PrefixForestSearch().search(
        embeddings_df, embeddings_df.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, using filters trained on three of four folds."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    prediction = language_id.fit_language_filters(docs.where(~held_out)).predict()
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all 64-dimensional embeddings to 40 clusters, reporting inertia and a centroid digest for each."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    kmeans = OrchardKMeans(clusters=40, dimensions=64, seed=2)
    codebook = kmeans.fit(embeddings_df)
    digests = F.lit(codebook.digests()).cast("array<string>")
    return kmeans.assign(embeddings_df, codebook).withColumn(
        "centroid_sha256", digests[F.col("cluster")]
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight all documents by similarity to the benchmark, and sample 5% of those with at least 20 words."""
    docs = read_corpus(spark, data_dir)
    target_df = read_corpus(spark, data_dir, "benchmark")
    return (
        ImportanceResampler(seed=42)
        .draw(docs, target_df)
        .select("doc_id", "n_features", "weight", "score", "rank")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those in the three fixed formats."""
    docs = read_corpus(spark, data_dir)
    spans_df = docs.select(
        "doc_id", fit_scanner(build_labelled_samples(docs)).spans().alias("spans")
    )
    return _span_report(
        spans_df,
        F.filter("spans", lambda span: span["kind"].isin(*SECRET_FORMATS)),
        SECRET_FORMATS,
    )
