"""Test that operators return the same results when tasks fail midway and are retried."""

import pyarrow as pa

from platterlake.llm import packing, token_counts
from platterlake.llm.clustering import OrchardKMeans
from platterlake.llm.encoders import resolve_vocabulary_path
from platterlake.llm.jaccard_join import ChosenPathJoin
from platterlake.llm.resampling import ImportanceResampler
from platterlake.llm.warc import WebArchive
from tests.comparison import assert_rows_equal
from tests.llm import made_up
from tests.test_lost_tasks import fail_first_task_attempt

BYTE_BPE_PATH = resolve_vocabulary_path("byte_bpe_50k.json")
ROWS = [
    (doc_id, made_up.generate_text(doc_id % 20, 300) + " more" * (doc_id // 20))
    for doc_id in range(50)
]


def test_packing_token_counts_and_jaccard_join_tolerate_task_retries(spark):
    docs = made_up.documents(spark, ROWS)
    for operator in (
        lambda df: packing.pieces(
            packing.pack_sequences(df, BYTE_BPE_PATH, end_id=1, group_bytes=40_000)
        ),
        lambda df: token_counts.count_tokens(df, BYTE_BPE_PATH, chunk_chars=500),
        ChosenPathJoin().classes,
    ):
        assert_rows_equal(
            operator(fail_first_task_attempt(docs)), operator(docs).collect()
        )


def test_resampling_and_clustering_tolerate_task_retries(spark):
    docs = made_up.documents(spark, ROWS)
    kmeans = OrchardKMeans(clusters=3, dimensions=2, rounds=2)
    resampler = ImportanceResampler(share=0.3)
    target_df = made_up.documents(spark, ROWS[:2])
    assert_rows_equal(
        resampler.draw(
            fail_first_task_attempt(docs), fail_first_task_attempt(target_df)
        ),
        resampler.draw(docs, target_df).collect(),
    )
    vectors_df = spark.range(50).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id)) AS embedding"
    )
    expected = kmeans.assign(vectors_df, kmeans.fit(vectors_df)).collect()
    assert_rows_equal(
        kmeans.assign(
            fail_first_task_attempt(vectors_df),
            kmeans.fit(fail_first_task_attempt(vectors_df)),
        ),
        expected,
    )


def test_archive_ignores_files_from_failed_task_attempts(spark, tmp_path):
    rows = [(page_id, f"http://example.org/{page_id}", text) for page_id, text in ROWS]
    pages_df = made_up.table(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    archive = WebArchive(spark, str(tmp_path))
    archive.write(fail_first_task_attempt(pages_df))
    assert_rows_equal(
        archive.fetch(pages_df).select("page_id", "url", "payload"),
        [(*row[:2], row[2].encode()) for row in rows],
    )
