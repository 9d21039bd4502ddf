"""Test language identification on held-out texts, including with saturated Bloom filters."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from platterlake.errors import InputError
from platterlake.llm import arrays, language_id, queries
from platterlake.llm.frames import in_fold, read_corpus
from platterlake.llm.language_id import fit_language_filters
from tests.comparison import assert_rows_equal
from tests.llm import made_up

# Eleven synthetic languages, so that a filter slot needs a second byte. Adjacent languages share half their letters.
LETTERS = "abcdefghijklmnopqrstuvwxyzäöüßéèñçαβγδεζηθκλμνξπρστυφχψω"
ALPHABETS = {f"l{i:02}": list(LETTERS[4 * i : 4 * i + 8]) for i in range(11)}


def make_labelled_df(spark, rows):
    return made_up.table(spark, rows, lang=pa.string(), text=pa.string())


def training(spark):
    rows = [
        (lang, made_up.generate_text(seed, 300, letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(3)
    ]
    mislabelled_rows = [("l00", made_up.generate_text(9, 20, ALPHABETS["l05"]))]
    return make_labelled_df(
        spark,
        [
            *rows,
            *rows[:1],
            *mislabelled_rows,
            (None, "no label"),
            ("l01", None),
            ("silent", "123"),
        ],
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 1 << 12])
def test_predicts_language_of_unseen_texts(spark, filter_bytes):
    filters = fit_language_filters(training(spark), filter_bytes=filter_bytes)
    assert filters.languages == list(ALPHABETS) and filters.nbytes <= filter_bytes
    texts = [made_up.generate_text(99, 200, letters) for letters in ALPHABETS.values()]
    unknown_text = made_up.generate_text(0, 3000, list("бгджзиклмнптфцчшщыэюя"))
    *known_predictions, unknown_prediction = filters.predict_texts(
        pa.array([*texts, unknown_text])
    ).to_pylist()
    assert [prediction["lang"] for prediction in known_predictions] == list(ALPHABETS)
    # Scores are corrected for the false positive rate, however saturated the filter is.
    assert (
        min(prediction["score"] for prediction in known_predictions) > 0.5
        and unknown_prediction["score"] < 0.1
    )


def test_edge_case_texts_are_undetermined_only_without_letters(spark):
    filters = fit_language_filters(training(spark))
    rows = made_up.odd_rows()
    predictions = (
        made_up.documents(spark, rows)
        .select("text", F.inline(F.array(filters.predict())))
        .collect()
    )
    assert len(predictions) == len(rows)
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in ALPHABETS and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_breaks_ties_alphabetically(spark):
    filters = fit_language_filters(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert filters.predict_texts(pa.array(["SAME"])).to_pylist() == [
        {"lang": "a", "score": pytest.approx(1)}
    ]


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_labelled_df(spark, [])
    prediction = fit_language_filters(empty_df).predict()
    assert empty_df.select(prediction).collect() == []
    assert_rows_equal(
        make_labelled_df(spark, [(None, "words")]).select(
            F.inline(F.array(prediction))
        ),
        [("und", 0.0)],
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    held_out = queries.document_languages(spark, sample_dir).where("held_out")
    predictions = held_out.join(read_corpus(spark, sample_dir), "doc_id")
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.97
    )


def reference_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        word[start : start + size]
        for word in padded_words
        for size in (2, 3, 4)
        for start in range(len(word) - size + 1)
    ]


def test_predictions_match_exact_ngram_sets(spark, sample_dir):
    docs = (
        read_corpus(spark, sample_dir).withColumn("held_out", in_fold(4, 2)).collect()
    )
    ngram_counts = defaultdict(Counter)
    for doc in docs:
        if not doc.held_out:
            ngram_counts[doc.lang].update(reference_ngrams(doc.text))
    totals = {lang: counts.total() for lang, counts in ngram_counts.items()}
    max_freq = {
        ngram: max(ngram_counts[lang][ngram] / totals[lang] for lang in ngram_counts)
        for counts in ngram_counts.values()
        for ngram in counts
    }
    profiles = {
        lang: {
            ngram
            for ngram, n in ngram_counts[lang].items()
            if n / totals[lang] >= max_freq[ngram] / 4
        }
        for lang in ngram_counts
    }

    predictions = {
        row.doc_id: row
        for row in queries.document_languages(spark, sample_dir).collect()
    }
    for doc in docs:
        if doc.held_out and (ngrams := reference_ngrams(doc.text)):
            hit_rates = {
                lang: sum(ngram in profile for ngram in ngrams) / len(ngrams)
                for lang, profile in profiles.items()
            }
            assert hit_rates[predictions[doc.doc_id].lang_pred] == max(
                hit_rates.values()
            )
            assert predictions[doc.doc_id].score == pytest.approx(
                max(hit_rates.values()), abs=0.02
            )


def test_held_out_labels_do_not_affect_predictions(spark, sample_dir, tmp_path):
    relabelled = F.when(in_fold(4, 2), "xx").otherwise(F.col("lang"))
    read_corpus(spark, sample_dir).withColumn("lang", relabelled).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = queries.document_languages(spark, sample_dir).collect()
    assert_rows_equal(queries.document_languages(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("texts", "options"), [(800, {}), (100, {"filter_bytes": 1 << 16})]
)
def test_large_script_language_causes_no_misclassification_even_with_saturated_filter(
    spark, texts, options
):
    # 68 synthetic languages with few n-grams, plus one whose random words add 3,000 new n-grams per text.
    rng = random.Random(0)
    cjk_chars = [chr(code) for code in range(0x4E00, 0x9FA5)]
    alphabets = {f"l{i:02}": rng.sample(LETTERS, 5) for i in range(68)}
    rows = [
        (lang, made_up.generate_text(0, 600, letters))
        for lang, letters in alphabets.items()
    ]
    rows += [
        ("zh", " ".join("".join(rng.choices(cjk_chars, k=20)) for _ in range(50)))
        for _ in range(texts)
    ]
    filters = fit_language_filters(make_labelled_df(spark, rows), **options)

    *other_fp_rates, cjk_fp_rate = filters.false_positive_rates
    assert cjk_fp_rate > 0.99 if options else max(*other_fp_rates, cjk_fp_rate) < 0.002
    predictions = filters.predict_texts(
        pa.array(
            [made_up.generate_text(1, 40, letters) for letters in alphabets.values()]
        )
    )
    assert predictions.field("lang").to_pylist() == list(alphabets)


def test_chunking_does_not_change_predictions(spark, monkeypatch):
    filters = fit_language_filters(training(spark))
    texts = pa.array(
        ["", made_up.generate_text(7, 900), "ab", made_up.generate_text(8, 700)]
    )
    expected = filters.predict_texts(texts)
    monkeypatch.setattr(arrays, "PORTION_BYTES", 100)
    assert filters.predict_texts(texts) == expected


def test_rejects_label_column_with_too_many_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 10)
    with pytest.raises(InputError, match="over 10 values"):
        fit_language_filters(training(spark))
