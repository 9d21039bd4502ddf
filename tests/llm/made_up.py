"""Small test corpora. All texts, addresses, numbers and keys in them are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "text_key",
    "words",
    "group",
    "row",
    "doc",
    "found",
    "set_id",
    "listed_id",
    "digest",
    "kept",
)
CONFLICTING_COLUMN_NAMES += ("rank", "weight", "cluster", "distance", "vector", "spans")

_SYLLABLES = "an be cor da el fi gu ha in jo ka lu mi no or pa qui re sa tu ul ve wo xi yo ze".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Ünïcödé ÀÉ straße İstanbul 東京は晴れ 😀😀 é   a  b  c　 d\u0085 e\x1c f\x00 g",
    "it's we'll I'M 'tis  two  spaces   \n\n  end ",
    "a<|endoftext|> b <|endoftext|><|endoftext|>|> <|endof",
    "12345 3.14 1,000,000 -- !!! ?!",
    "nospace" * 700,
    generate_text(1, 30_000),
]


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a duplicate text, a duplicate row, a duplicate id and a null id."""
    regular_rows = [
        (100, generate_text(2, 60)),
        (101, generate_text(2, 60)),
        (102, generate_text(3, 80)),
        (102, generate_text(3, 80)),
        (102, generate_text(4, 20)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *regular_rows, (None, generate_text(5, 40))]


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["other"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())
