"""Test that each pipeline stage's output feeds the next and that clean documents are retained."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from platterlake.llm.encoders import resolve_vocabulary_path
from platterlake.llm.frames import read_corpus
from platterlake.sources import storage
from tests.llm import made_up


def test_drops_or_redacts_injected_bad_documents_and_keeps_clean_ones(
    spark, sample_dir, tmp_path
):
    docs = read_corpus(spark, sample_dir)
    high_quality_df = docs.join(
        read_corpus(spark, sample_dir, "labels").where("quality = 1"), "doc_id"
    ).where("n_chars > 3000")
    # Build high-quality texts with no near-duplicates: reverse a document's words and drop numbers and addresses.
    source_texts = [
        text
        for (text,) in high_quality_df.orderBy("doc_id")
        .select("text")
        .distinct()
        .take(4)
    ]
    clean_texts = [
        " ".join(word for word in text.split()[::-1] if word.strip(".,").isalpha())
        for text in source_texts
    ]
    benchmark_text = read_corpus(spark, sample_dir, "benchmark").first().text
    injected_texts = {
        5000: clean_texts[0],
        5001: clean_texts[0],
        5002: f"{clean_texts[0]} and more",
        5003: f"{clean_texts[1]} {benchmark_text}",
        5004: f"{clean_texts[2]} made.up@example.com",
        5005: "BUY!! NOW!! " * 200,
        5006: None,
    }
    injected_rows = [
        (doc_id, text, "en", "test", len(text or ""))
        for doc_id, text in injected_texts.items()
    ]
    docs.union(spark.createDataFrame(injected_rows, docs.schema)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        read_corpus(spark, sample_dir, name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, str(tmp_path))
        .where(F.col("doc_id") >= 5000)
        .orderBy("start")
        .collect()
    ):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == {5000: clean_texts[0], 5004: f"{clean_texts[2]} [EMAIL]"}


@pytest.mark.parametrize("rows", [made_up.odd_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_every_stage_handles_edge_case_and_empty_input(spark, sample_dir, name, rows):
    docs = made_up.documents(spark, rows).withColumn("n_chars", F.length("text"))
    result = storage.materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    )
    if name == "packing":
        assert result.where("start = 0").count() == len(rows)
        return
    assert result.dtypes == docs.dtypes and result.exceptAll(docs).isEmpty()
    if name == "quality":
        assert result.where("text is null or text = ''").isEmpty()
    else:
        assert result.count() == len(rows) - 2 * (
            name == "near_duplicates" and bool(rows)
        )
