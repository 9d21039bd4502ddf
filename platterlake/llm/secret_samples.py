"""Generate synthetic training samples for the secret scanner when a corpus has no labels.

Positive samples are random strings. Negative samples are identifiers built from corpus words and common programming
terms, so the scanner learns what long words and names look like in the corpus's languages. Horizontal rules, table
borders and masked values do not resemble words either, so they are also included as negatives.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterlake.llm.frames import select_id_and_text
from platterlake.llm.secrets import ALPHABET

# Common words in variable names, file names and URLs.
_PROGRAMMING_WORDS = """
    abstract access account adapter add admin api application args array assets async attribute auth backup base bean
    binary block buffer build builder cache callback change check class client code column com command component config
    configuration connection container content context controller convert count create current data database debug
    default delete description dev directory docs document download element enabled encode engine entry environment
    error event exception export factory field file filter find format framework function get github global group
    handler header helper host html http id image import index init input instance interface internal item java
    javascript json key keyboard layout length lib library linux list listener load local lock logger main manager map
    max message method min model module name network new next node null number object offset on option org output
    package page parameter parse path policy pool position process project property provider proxy public python query
    queue read record reference release remove repository request resource response result retry row run schema search
    security server service session set settings size socket source sql src start state static status storage stream
    string style system table task template test text thread time timeout to type update url user utils validate value
    version view web widget width window with worker write xml""".split()
_WORDS_PER_NAME = 4
_NAMES_PER_FILLER = 50


def build_labelled_samples(
    docs: DataFrame,
    *,
    sample_documents: int = 2_000,
    num_synthetic: int = 30_000,
    seed: int = 0,
) -> DataFrame:
    """Build training samples with ``value`` and ``is_secret`` columns.

    Positives are ``num_synthetic`` random strings. Negatives are the same number of programming identifiers, plus
    filler strings and identifiers built from the distinct words in each of up to ``sample_documents`` randomly sampled
    documents.
    """
    words_df = _programming_words(docs.sparkSession, num_synthetic, seed).union(
        _corpus_words(docs, sample_documents, seed)
    )
    negatives_df = words_df.select(_format_identifier(F.col("words")).alias("value"))
    negatives_df = negatives_df.union(
        _filler_strings(docs.sparkSession, num_synthetic // _NAMES_PER_FILLER)
    ).withColumn("is_secret", F.lit(False))
    return negatives_df.union(
        _random_strings(docs.sparkSession, num_synthetic, seed).withColumn(
            "is_secret", F.lit(True)
        )
    )


def _random_strings(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate random strings of 16 to 40 characters in common key alphabets."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "id"), 512)
    base64 = F.base64(F.unhex(F.substring(digest, 1, 114)))
    alphanumeric_variants = (
        F.regexp_replace(base64, excluded_chars, "")
        for excluded_chars in ("[+/]", "[+/a-z]", "[+/A-Z]")
    )
    encodings = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        *alphanumeric_variants,
    ]
    value = F.array(*encodings)[F.col("id") % len(encodings)]
    return spark.range(count, numPartitions=1).select(
        F.left(value, 16 + F.col("id") % 25).alias("value")
    )


def _filler_strings(spark: SparkSession, count: int) -> DataFrame:
    """Generate ASCII table borders and repeated-character strings, as in horizontal rules and masked values."""
    index = (F.col("id") / 2).cast("int")
    repeated_char = F.repeat(
        F.substr(F.lit(ALPHABET), index % len(ALPHABET) + 1, F.lit(1)), 16 + index % 25
    )
    cell = F.concat(
        F.repeat(F.when(index % 4 > 0, "-").otherwise("="), 1 + index % 19), F.lit("+")
    )
    border = F.concat(F.lit("+"), F.repeat(cell, 1 + index % 3))
    return spark.range(count, numPartitions=1).select(
        F.when(F.col("id") % 2 > 0, repeated_char).otherwise(border).alias("value")
    )


def _programming_words(spark: SparkSession, count: int, seed: int) -> DataFrame:
    vocabulary = F.split(F.lit(" ".join(_PROGRAMMING_WORDS)), " ")
    hashes = (
        F.xxhash64(F.lit(seed), "id", F.lit(position))
        for position in range(_WORDS_PER_NAME)
    )
    words = F.array(
        *(
            vocabulary[F.pmod(hash_value, F.lit(len(_PROGRAMMING_WORDS)))]
            for hash_value in hashes
        )
    )
    return spark.range(count, numPartitions=1).select(words.alias("words"))


def _corpus_words(docs: DataFrame, max_documents: int, seed: int) -> DataFrame:
    texts_df = select_id_and_text(docs)
    sampled_ids_df = (
        texts_df.select("doc_id")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_documents)
    )
    # Match standalone words only. Letters inside a key or next to digits would contaminate the negative samples.
    key_char_class = f"[{re.escape(ALPHABET)}]"
    words = F.regexp_extract_all(
        "text", F.lit(f"(?<!{key_char_class})[A-Z]?[a-z]{{2,}}+(?!{key_char_class})"), 0
    )
    words_df = texts_df.join(F.broadcast(sampled_ids_df), "doc_id", "left_semi").select(
        F.array_distinct(words).alias("words")
    )
    group_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(_WORDS_PER_NAME)
    )
    word_groups = F.transform(
        group_starts, lambda start: F.slice("words", start, _WORDS_PER_NAME)
    )
    return words_df.select(F.explode(word_groups).alias("words")).where(
        F.size("words") > 0
    )


def _format_identifier(words: Column) -> Column:
    """Join the words into an identifier using a common naming style. Some styles append a number or a date."""
    hash_value = F.xxhash64(words)
    phrase = F.lower(F.array_join(words, " "))
    pascal = F.replace(F.initcap(phrase), F.lit(" "))
    number = F.abs(F.shiftright(hash_value, 8)).cast("string")
    snake, kebab, path = (
        F.replace(phrase, F.lit(" "), F.lit(separator)) for separator in "_-/"
    )
    date = F.date_from_unix_date(
        10_000 + F.pmod(F.shiftright(hash_value, 8), F.lit(12_000)).cast("int")
    ).cast("string")
    styles = [
        F.array_join(words, ""),
        pascal,
        F.concat(F.left(phrase, F.lit(1)), F.substr(pascal, F.lit(2))),
        F.concat(pascal, F.right(number, F.lit(2))),
        snake,
        F.upper(snake),
        F.concat(snake, F.lit("_v"), F.right(number, F.lit(1))),
        F.concat(snake, F.lit("="), number),
        kebab,
        F.concat(kebab, F.lit("-"), date),
        F.concat(F.lit("/"), path),
    ]
    return F.array(*styles)[F.pmod(hash_value, F.lit(len(styles)))]
