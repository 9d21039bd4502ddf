"""Test queries that have a SQL equivalent against DuckDB on sample, edge-case and empty input."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platterlake.llm import queries
from platterlake.statements import load_statement, list_statement_names
from tests.comparison import assert_rows_equal
from tests.llm import made_up

SCHEMAS = {
    "documents": pa.schema([("doc_id", pa.int64()), ("text", pa.string())]),
    "benchmark": pa.schema([("item_id", pa.int64()), ("text", pa.string())]),
    "pages": pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    ),
    "embeddings": pa.schema(
        [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
    ),
}


def make_edge_case_tables() -> dict[str, list[tuple]]:
    docs = [
        *made_up.odd_rows(),
        (200, made_up.generate_text(2, 60).upper() + " more"),
        (201, "X"),
    ]
    vectors = [
        [(vec_id % 31 - dim % 7) / 300 for dim in range(64)] for vec_id in range(90)
    ]
    vectors += [
        None,
        [],
        [0.5] * 63,
        [None] + [0.5] * 63,
        [float("inf")] * 64,
        [0.0] * 64,
    ]
    return {
        "documents": docs,
        "benchmark": [
            (10, made_up.generate_text(2, 14)),
            (9, made_up.generate_text(2, 11)),
            (3, "x"),
            (4, None),
            (None, "two spaces"),
        ],
        "pages": [
            (doc_id, f"https://example.org/{doc_id}" if text else None, text)
            for doc_id, text in docs
        ],
        "embeddings": [*enumerate(vectors), (None, vectors[0]), (1, vectors[1])],
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus_dir(request, sample_dir, tmp_path) -> str:
    if request.param == "sample":
        return sample_dir
    tables = make_edge_case_tables() if request.param == "odd" else {}
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("name", list_statement_names("platterlake.llm"))
def test_query_matches_reference_sql(spark, corpus_dir, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.register(table, pq.read_table(Path(corpus_dir, f"{table}.parquet")))
    actual = getattr(queries, name)(spark, corpus_dir)
    expected = connection.sql(load_statement("platterlake.llm", name))
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())
