"""Test benchmark n-gram matching against a brute-force search."""

import hashlib
import re

import pyarrow as pa
import pytest

from platterlake.llm import decontamination, queries
from platterlake.llm.frames import read_corpus
from tests.comparison import assert_rows_equal
from tests.llm import made_up

LONG_ITEM = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, LONG_ITEM.upper()),
    (9, "Über café"),
    (3, "solo"),
]
BENCHMARK_ITEMS += [(4, None), (5, "?!"), (None, "no id")]
CONTAMINATED_DOCS = [
    (200, f"Before: {LONG_ITEM.title()}! After."),
    (201, "one two three four five six seven eight nine, and no more"),
    (202, "solo SOLO_solo; über café Über café"),
    (202, "solo SOLO_solo; über café Über café"),
    (203, "x two-three.four five\nsix seven eight nine ten eleven no id"),
    (None, "solo"),
]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def benchmark(spark, items):
    return made_up.table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 500, 0])
@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_edge_case_rows_match_brute_force(spark, items, broadcast_bytes):
    rows = made_up.odd_rows() + CONTAMINATED_DOCS
    result = decontamination.find_contamination(
        made_up.documents(spark, rows),
        benchmark(spark, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(rows, items),
    )


def test_remove_documents_keeps_exactly_the_uncontaminated_rows(spark):
    rows = (
        made_up.odd_rows()
        + CONTAMINATED_DOCS
        + [(200, "the same id with a clean text")]
    )
    docs = made_up.documents(spark, rows)
    result = decontamination.remove_documents(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert result.columns == docs.columns
    clean_rows = [
        row
        for row, (_, _, n_hit, _) in zip(
            rows, brute_force_contamination(rows, BENCHMARK_ITEMS)
        )
        if not n_hit
    ]
    assert_rows_equal(result.select("doc_id", "text"), clean_rows)


def test_remove_spans_preserves_surrounding_text(spark):
    docs = made_up.documents(
        spark,
        [*CONTAMINATED_DOCS, (1, None), (2, ""), (3, "  clean. "), (4, "(solo) rest")],
    )
    cleaned = decontamination.remove_spans(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert cleaned.columns == docs.columns
    expected = [
        (200, "Before: After."),
        CONTAMINATED_DOCS[1],
        *[(202, "über café ")] * 2,
        (203, "x "),
        (None, ""),
    ]
    assert_rows_equal(
        cleaned.select("doc_id", "text"),
        [*expected, (1, None), (2, ""), (3, "  clean. "), (4, "(rest")],
    )


def test_remove_spans_handles_long_text_with_match_on_every_other_word(spark):
    docs = made_up.documents(spark, [(1, "solo kept " * 100_000)])
    items = benchmark(spark, [(3, "solo")])
    assert decontamination.remove_spans(docs, items).first().text == "kept " * 100_000


def test_short_items_are_probed_only_where_first_word_matches(spark, monkeypatch):
    probes = []
    original_with_lengths = decontamination._with_lengths
    monkeypatch.setattr(
        decontamination,
        "_with_lengths",
        lambda *args: probes.append(original_with_lengths(*args)) or probes[0],
    )
    items = [
        (length, " ".join([f"opens{length}", *["on"] * (length - 1)]))
        for length in range(1, 11)
    ]
    rows = [(1, f"{made_up.generate_text(1, 1000)} opens3 on on")]
    result = decontamination.find_contamination(
        made_up.documents(spark, rows), benchmark(spark, items)
    )
    assert_rows_equal(
        result.select("doc_id", "n_words", "n_hit", "item_ids"), [(1, 1003, 3, ["3"])]
    )
    assert probes[0].count() == 1003 + 1


def test_empty_input_returns_no_rows(spark):
    assert (
        decontamination.find_contamination(
            made_up.documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir):
    rows = read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_contamination(
            rows, read_corpus(spark, sample_dir, "benchmark").collect()
        )
    ]
    leaks = queries.benchmark_leaks(spark, sample_dir)
    assert_rows_equal(leaks, expected)
    assert any(row[-1] for row in expected)
    plan = leaks._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"BroadcastHashJoin \[probe#\w+\], \[hash#\w+\]", plan)
    assert not re.search("Python|Arrow|Pandas", plan)
