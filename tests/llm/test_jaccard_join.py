"""Test near-duplicate classes and link counts against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from platterlake.llm import jaccard_join, queries
from platterlake.llm.frames import read_corpus
from platterlake.llm.jaccard_join import ChosenPathJoin
from tests.comparison import assert_rows_equal
from tests.llm import made_up


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    }


def brute_force_jaccard_join(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    link_counts = Counter()
    components = [{i} for i in range(len(rows))]
    for (a, b), overlap in overlaps.items():
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    class_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    return [
        (doc_id, class_ids[i], link_counts[i]) for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_docs():
    """Build near-duplicates of one text, a chain with dissimilar ends, pairs at the threshold, and shared boilerplate."""
    rng = random.Random(0)
    words = made_up.generate_text(10, 150).split()
    boilerplate = made_up.generate_text(11, 60)
    near_duplicates = [
        " ".join(
            word if rng.random() > 0.012 else f"edit{rng.random()}" for word in words
        )
        for _ in range(70)
    ]
    chain_words = made_up.generate_text(12, 200).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    pair_words = made_up.generate_text(13, 30).split()
    at_threshold = [
        " ".join(pair_words[:14]),
        " ".join(pair_words[:12]),
        " ".join(pair_words[15:29]),
        " ".join(pair_words[15:26]),
    ]
    with_boilerplate = [
        f"{boilerplate} {made_up.generate_text(20 + i, 30)}" for i in range(30)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:5],
        *chain,
        *at_threshold,
        *with_boilerplate,
        "Two Words",
        "two  words",
        "",
        None,
    ]
    return list(enumerate(texts, start=1000))


@pytest.mark.parametrize(
    "join",
    [ChosenPathJoin(), ChosenPathJoin(recall=0.999999, bucket_size=4, block_size=16)],
)
def test_near_duplicates_and_edge_cases_match_brute_force(spark, join):
    rows = made_up.odd_rows() + make_near_duplicate_docs()
    result = join.classes(made_up.documents(spark, rows))
    assert_rows_equal(
        result.select("doc_id", "class_id", "n_links"), brute_force_jaccard_join(rows)
    )


def test_uses_minimum_runs_for_target_recall_at_threshold():
    join = ChosenPathJoin()
    assert (
        (1 - 0.8**join.depth) ** join.runs
        <= 1 - join.recall
        < (1 - 0.8**join.depth) ** (join.runs - 1)
    )
    assert ChosenPathJoin(threshold=1).runs == 1


@pytest.mark.parametrize(
    "join",
    [ChosenPathJoin(), ChosenPathJoin(recall=0.999999, bucket_size=4, block_size=4)],
)
def test_keeps_one_row_per_class(spark, join):
    rows = made_up.odd_rows() + make_near_duplicate_docs()
    docs = made_up.documents(spark, rows)
    deduplicated = join.keep_one(docs)
    assert deduplicated.columns == docs.columns
    expected = {
        row
        for row, (doc_id, class_id, _) in zip(rows, brute_force_jaccard_join(rows))
        if doc_id == class_id
    }
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_finds_sparse_links_in_skewed_bucket(spark):
    """All texts share most shingles, and therefore buckets. Apart from one dense group, only isolated pairs are linked."""
    boilerplate = made_up.generate_text(30, 100)
    dense_group = [
        f"{boilerplate} {made_up.generate_text(31, 20)} edit{i}" for i in range(40)
    ]
    pairs = [
        f"{boilerplate} {made_up.generate_text(40 + i // 2, 20)} edit{i}"
        for i in range(60)
    ]
    rows = list(enumerate(dense_group + pairs))
    deduplicated = ChosenPathJoin(recall=0.9, depth=1, block_size=4).keep_one(
        made_up.documents(spark, rows)
    )
    expected = {(class_id,) for _, class_id, _ in brute_force_jaccard_join(rows)}
    assert len(expected) == 31
    assert_rows_equal(deduplicated.select("doc_id"), expected)


def test_deduplicating_near_duplicate_group_scales_linearly(spark, monkeypatch):
    replication_factors = []
    original_meeting = jaccard_join._meeting

    def record_replication(*args):
        tiles = original_meeting(*args)
        replication_factors.append(
            tiles.count() / tiles.select("set_id", "bucket").distinct().count()
        )
        return tiles

    monkeypatch.setattr(jaccard_join, "_meeting", record_replication)
    docs = made_up.documents(
        spark, [(i, f"{made_up.generate_text(1, 100)} edit{i}") for i in range(600)]
    )
    assert [
        row.doc_id for row in ChosenPathJoin(block_size=20).keep_one(docs).collect()
    ] == [0]
    # An all-pairs comparison would replicate each set to 30 tiles per bucket.
    assert sum(replication_factors) < 5


def make_template_pages(count, unique_word_count, copied=50):
    """Build pages of 150 template words plus unique words. One page in every ``copied`` nearly duplicates the previous one."""
    template = made_up.generate_text(50, 150)
    pages = []
    for i in range(count):
        unique_text = " ".join(
            f"w{i}.{position}" for position in range(unique_word_count(i))
        )
        pages.append(
            f"{pages[-1]} more" if i % copied == 1 else f"{template} {unique_text}"
        )
    return list(enumerate(pages))


def test_template_pages_of_varying_length_match_brute_force(spark):
    rows = make_template_pages(140, lambda i: i * 7 % 60, copied=9)
    join = ChosenPathJoin(recall=0.999999, bucket_size=8, block_size=8)
    expected = brute_force_jaccard_join(rows)
    assert_rows_equal(
        join.classes(made_up.documents(spark, rows)).drop("text_key"), expected
    )
    assert_rows_equal(
        join.keep_one(made_up.documents(spark, rows)).select("doc_id"),
        {row[1:2] for row in expected},
    )


@pytest.mark.parametrize(
    ("method", "own_words", "share_kept"),
    [
        ("classes", lambda _: 50, 0.98),
        ("keep_one", lambda _: 50, 0.98),
        ("classes", lambda n: 30 * bool(n), 0),
    ],
    ids=["classes", "keep_one", "all linked to the bare template"],
)
def test_template_page_comparisons_scale_linearly(
    spark, monkeypatch, method, own_words, share_kept
):
    comparisons = Counter()
    original_meeting = jaccard_join._meeting

    def count_comparisons(*args):
        tiles = original_meeting(*args)
        low, high = (
            F.count_if(F.col("block") == F.col(side)) for side in ("low", "high")
        )
        comparisons[count] += sum(
            row[-1]
            for row in tiles.groupBy("bucket", "low", "high").agg(low * high).collect()
        )
        return tiles

    monkeypatch.setattr(jaccard_join, "_meeting", count_comparisons)
    for count in (1000, 4000):
        docs = made_up.documents(spark, make_template_pages(count, own_words))
        result = getattr(ChosenPathJoin(bucket_size=8, block_size=256), method)(docs)
        num_classes = (
            result.select("class_id" if method == "classes" else "doc_id")
            .distinct()
            .count()
        )
        # Up to one link in a thousand may be missed.
        assert (
            0
            <= num_classes - max(share_kept * count, 1)
            <= (1 - share_kept) * count / 1000
        )
    assert 0 < comparisons[4000] <= 6 * comparisons[1000]


def test_removes_duplicate_rows_unless_they_have_no_words(spark):
    docs = made_up.documents(spark, [(1, "a b"), (2, None), (3, " ")] * 2)
    assert_rows_equal(
        ChosenPathJoin().keep_one(docs).select("doc_id"), [(1,), (2,), (2,), (3,), (3,)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_empty_texts_produce_no_links(spark, rows):
    result = ChosenPathJoin().classes(made_up.documents(spark, rows))
    assert_rows_equal(
        result.drop("text_key"), [(doc_id, doc_id, 0) for doc_id, _ in rows]
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    assert_rows_equal(
        queries.similar_documents(spark, sample_dir), brute_force_jaccard_join(rows)
    )
