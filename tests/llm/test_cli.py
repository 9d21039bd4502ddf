"""Test that each CLI command reads and writes Parquet. All texts, addresses and pages here are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platterlake.llm.cli import main
from platterlake.llm.encoders import resolve_vocabulary_path
from tests.llm import made_up

PROSE = made_up.generate_text(1, 80)
JUNK = "BUY!! NOW!! " * 40
NOTE = "write to made.up@example.com"
TABLES = {
    "documents": {
        "doc_id": [1, 2, 3, 4],
        "text": [PROSE, PROSE, JUNK, NOTE],
        "lang": ["aa", "aa", "bb", "cc"],
    },
    "labels": {"doc_id": [1, 3, 4], "quality": [1, 0, 1]},
    "benchmark": {"item_id": [1], "text": ["buy now"]},
    "pages": {
        "page_id": [1, 2],
        "url": ["https://example.org/a", "https://example.com/"],
        "html": ["one", "two"],
    },
    "keys": {"doc_id": [1], "text": ["use q7Zx0Lk9Vw3Rj8Pb2Xm5Ty1N once"]},
    "samples": {"value": ["readOnlyReplica"], "is_secret": [False]},
    "embeddings": {
        "vec_id": [1, 2, 3],
        "embedding": [[1.0, 0.0], [2.0, 0.1], [-1.0, 1.0]],
    },
}


@pytest.fixture
def run(spark, tmp_path):
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    paths = {
        name: str(tmp_path / name) for name in (*TABLES, "missing", "crawl", "output")
    }
    paths |= {
        "bpe": resolve_vocabulary_path("byte_bpe_50k.json"),
        "pieces": resolve_vocabulary_path("piece_bpe_32k.model"),
    }
    return lambda line: main(
        [
            paths.get(arg, arg) if index else arg
            for index, arg in enumerate(line.split())
        ]
    )


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("filter-quality documents labels output", "doc_id", [1, 2, 4]),
        ("deduplicate documents output --similarity 0.9", "doc_id", [1, 3, 4]),
        ("decontaminate documents benchmark output", "doc_id", [1, 2, 4]),
        (
            "decontaminate documents benchmark output --spans-only",
            "text",
            [PROSE, PROSE, "", NOTE],
        ),
        ("redact documents output", "text", [PROSE, PROSE, JUNK, "write to [EMAIL]"]),
        (
            "identify-languages documents documents output",
            "lang",
            ["aa", "aa", "bb", "cc"],
        ),
        (
            "score documents pieces output --train-where doc_id=4",
            "train_tokens",
            [4] * 4,
        ),
        (
            "count-tokens documents bpe output",
            "n_bytes",
            [len(text) for text in TABLES["documents"]["text"]],
        ),
        ("pack documents bpe output --end-id 1", "sequence_id", [0]),
        ("search embeddings embeddings output --neighbours 1", "vec_id", [1, 1, 2]),
        ("cluster embeddings output --clusters 3 --dimensions 2", "cluster", [0, 1, 2]),
        ("resample documents benchmark output --share 0.34", "doc_id", [1]),
        ("remove-secrets keys output --samples samples", "text", ["use [SECRET] once"]),
    ],
)
def test_command_writes_expected_rows(run, tmp_path, line, column, expected):
    assert run(line) == 0
    assert sorted(pq.read_table(tmp_path / "output")[column].to_pylist()) == sorted(
        expected
    )


def test_fetches_archived_pages_by_domain(run, tmp_path):
    assert (
        run("archive pages crawl") == 0 and run("fetch crawl org,example output") == 0
    )
    assert pq.read_table(tmp_path / "output")["payload"].to_pylist() == [b"one"]


@pytest.mark.parametrize(
    "line",
    ["redact missing output", "fetch missing org output", "redact documents labels"],
)
def test_missing_input_or_existing_output_fails_without_writing(run, tmp_path, line):
    assert run(line) == 1
    assert (
        not (tmp_path / "output").exists()
        and pq.read_table(tmp_path / "labels").to_pydict() == TABLES["labels"]
    )
