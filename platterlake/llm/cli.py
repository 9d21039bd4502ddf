"""Command-line interface that runs the corpus operators as Parquet-to-Parquet jobs.

A command's positional parameters become CLI arguments, and its keyword-only parameters become options. Commands that
return a DataFrame write it to an additional ``output`` argument, a path that must not already exist.
"""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.errors import InputError, MissingInputError
from platterlake.llm import (
    decontamination,
    language_id,
    language_model,
    packing,
    pii,
    quality,
    secrets,
    token_counts,
)
from platterlake.llm.clustering import OrchardKMeans
from platterlake.llm.jaccard_join import ChosenPathJoin
from platterlake.llm.nearest import PrefixForestSearch
from platterlake.llm.pii_labelers import COMMON_NAMES
from platterlake.llm.resampling import ImportanceResampler
from platterlake.llm.secret_samples import build_labelled_samples
from platterlake.llm.warc import WebArchive
from platterlake.session import build_session
from platterlake.sources import storage


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if not storage.list_matching_names(spark, path):
        raise MissingInputError(f"There is no table at {path}")
    return spark.read.parquet(path)


def _read_lines(spark: SparkSession, path: str) -> list[str]:
    if path and not storage.exists(spark, path):
        raise MissingInputError(f"There is no file at {path}")
    return storage.read_text(spark, path).splitlines() if path else []


def filter_quality(
    spark: SparkSession, documents: str, labels: str, *, threshold: float = 0.3
) -> DataFrame:
    """Train a quality model on the labelled documents and keep all documents scoring at or above the threshold."""
    docs = _read_parquet(spark, documents)
    return quality.filter_by_quality(
        docs, quality.fit_quality(docs, _read_parquet(spark, labels)), threshold
    )


def deduplicate(
    spark: SparkSession,
    documents: str,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return ChosenPathJoin(similarity, shingle_words).keep_one(
        _read_parquet(spark, documents)
    )


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    *,
    window_words: int = decontamination.WINDOW_WORDS,
    spans_only: bool = False,
) -> DataFrame:
    """Drop documents that overlap with a benchmark, or remove only the overlapping spans."""
    remove_fn = (
        decontamination.remove_spans if spans_only else decontamination.remove_documents
    )
    return remove_fn(
        _read_parquet(spark, documents),
        _read_parquet(spark, benchmark),
        window_words=window_words,
    )


def redact(
    spark: SparkSession, documents: str, *, given_names: str = "", surnames: str = ""
) -> DataFrame:
    """Replace PII in all documents with placeholders. Each option is a text file of additional names to detect."""
    docs = _read_parquet(spark, documents)
    gazetteer = COMMON_NAMES.extended(
        _read_lines(spark, given_names), _read_lines(spark, surnames)
    )
    return pii.redact(docs, pii.fit_pii(docs, gazetteer=gazetteer))


def identify_languages(spark: SparkSession, documents: str, examples: str) -> DataFrame:
    """Detect the language of each document, training on example texts with a lang column."""
    prediction = language_id.fit_language_filters(
        _read_parquet(spark, examples)
    ).predict()
    return (
        _read_parquet(spark, documents)
        .select("doc_id", prediction.alias("guess"))
        .select("doc_id", "guess.*")
    )


def score(
    spark: SparkSession, documents: str, vocabulary: str, *, train_where: str = "true"
) -> DataFrame:
    """Compute each document's log10 probability under a subword model trained on rows matching a SQL predicate."""
    return language_model.score_documents(
        _read_parquet(spark, documents), vocabulary, F.expr(train_where)
    )


def count_tokens(spark: SparkSession, documents: str, vocabulary: str) -> DataFrame:
    """Count the bytes and tokens of each document."""
    return token_counts.count_tokens(_read_parquet(spark, documents), vocabulary)


def pack(
    spark: SparkSession,
    documents: str,
    vocabulary: str,
    *,
    end_id: int,
    pad_id: int = 0,
    length: int = 2048,
) -> DataFrame:
    """Tokenize the documents and pack them into fixed-length training sequences."""
    docs = _read_parquet(spark, documents)
    return packing.pack_sequences(
        docs, vocabulary, end_id=end_id, pad_id=pad_id, sequence_length=length
    )


def archive(spark: SparkSession, pages: str, folder: str) -> None:
    """Write web pages as WARC archives with an index."""
    WebArchive(spark, folder).write(_read_parquet(spark, pages))


def fetch(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Read the archived pages whose key starts with a prefix, such as org,example for a domain."""
    return WebArchive(spark, folder).scan(
        spark.range(1).select(F.lit(prefix).alias("prefix"))
    )


def search(
    spark: SparkSession, embeddings: str, queries: str, *, neighbours: int = 20
) -> DataFrame:
    """Find the embeddings with the largest inner product for each query."""
    return PrefixForestSearch(neighbours).search(
        _read_parquet(spark, embeddings), _read_parquet(spark, queries)
    )


def cluster(
    spark: SparkSession,
    embeddings: str,
    *,
    clusters: int,
    dimensions: int,
    rounds: int = 5,
) -> DataFrame:
    """Cluster embeddings with k-means and return each one's cluster and squared distance to the centroid."""
    embeddings_df = _read_parquet(spark, embeddings)
    kmeans = OrchardKMeans(clusters, dimensions, rounds)
    return kmeans.assign(embeddings_df, kmeans.fit(embeddings_df))


def resample(
    spark: SparkSession,
    documents: str,
    target: str,
    *,
    share: float = 0.05,
    least_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample a fraction of the documents, weighted toward those whose n-grams resemble the target texts."""
    resampler = ImportanceResampler(share, least_words, seed=seed)
    return resampler.keep_drawn(
        _read_parquet(spark, documents), _read_parquet(spark, target)
    )


def remove_secrets(
    spark: SparkSession, documents: str, *, samples: str = ""
) -> DataFrame:
    """Redact passwords, keys and tokens. The option is a table of extra examples with columns value and is_secret."""
    docs = _read_parquet(spark, documents)
    examples = build_labelled_samples(docs)
    if samples:
        examples = examples.unionByName(
            _read_parquet(spark, samples).select(examples.columns)
        )
    return secrets.redact(docs, secrets.fit_scanner(examples))


_COMMANDS = (
    filter_quality,
    deduplicate,
    decontaminate,
    redact,
    identify_languages,
    score,
    count_tokens,
    pack,
    archive,
    fetch,
    search,
    cluster,
    resample,
    remove_secrets,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platterlake.llm", description="Spark jobs that prepare a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for func in _COMMANDS:
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        signature = inspect.signature(func)
        for name, parameter in list(signature.parameters.items())[1:]:
            option = f"--{name.replace('_', '-')}"
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(name)
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            elif parameter.default is parameter.empty:
                subparser.add_argument(option, type=parameter.annotation, required=True)
            else:
                subparser.add_argument(
                    option,
                    type=parameter.annotation,
                    default=parameter.default,
                    help="%(default)s",
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 if an input is missing or the output already exists."""
    args = vars(_build_parser().parse_args(argv))
    func = args.pop("run")
    output = args.pop("output", None)
    spark = build_session(f"platterlake {func.__name__}")
    try:
        if output and storage.exists(spark, output):
            raise InputError(f"{output} exists already")
        result_df = func(spark, **args)
    except InputError as error:
        print(f"platterlake: {error}", file=sys.stderr)
        return 1
    if output:
        result_df.write.parquet(output)
    return 0
