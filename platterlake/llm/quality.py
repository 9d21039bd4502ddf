"""A quality classifier that learns which passages matter from document-level labels.

Each passage is encoded from learned unigram and bigram embeddings, surface features and its out-of-vocabulary (OOV)
rate. Gated attention pools the passages of a document into a weighted mean, which is then scored (Ilse, Tomczak and
Welling, "Attention-based deep multiple instance learning", 2018). The text is the only input.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platterlake.llm import arrays, passages
from platterlake.llm.frames import text_or_empty, select_id_and_text
from platterlake.llm.passages import Bags

# Number of embedding hash buckets for unigrams. Bigrams get the same number again.
BUCKETS = 1 << 16
VOCABULARY_BITS = 24
# Pseudo-count of in-vocabulary words that smooths a passage's OOV rate, since a few OOV words are weak evidence.
BENEFIT_OF_DOUBT = 4

_BIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EMBEDDED, _HIDDEN, _ATTENTION = 4, 24, 12
_BAGS_PER_STEP, _DECOYS_PER_STEP = 56, 8
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 20.0
_WEIGHT_DECAY = 0.05
_SAMPLE_SCHEMA = "doc_id bigint, label double, traits array<float>, sizes array<int>, words array<int>"

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Learned weights, the mean and standard deviation of the passage features, and the training vocabulary bitmap."""

    weights: Weights
    mean: np.ndarray
    spread: np.ndarray
    vocabulary: np.ndarray

    def score(self) -> Column:
        """Return a column with the probability that ``text`` has label 1. Null text or text without words scores 0.

        Multi-megabyte texts are encoded in chunks, and attention is then applied across all their passages.
        """

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_texts(texts))

        # Mark as nondeterministic so Spark does not re-evaluate the UDF for every expression that uses the score.
        return quality.asNondeterministic()(text_or_empty())

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        weighted_sum, total_weight = np.zeros((2, len(texts)))
        for chunk_rows, chunks in arrays.chunk_texts(texts):
            bags = passages.extract_features(chunks)
            encoded = self.encode(bags)
            passage_rows = chunk_rows[arrays.parent_indices(bags.bounds)]
            np.add.at(weighted_sum, passage_rows, encoded.salience * encoded.verdict)
            np.add.at(total_weight, passage_rows, encoded.salience)
        has_words = total_weight > 0
        return np.where(
            has_words, _sigmoid(weighted_sum / np.where(has_words, total_weight, 1)), 0
        )

    def attention(self, text: str) -> np.ndarray:
        """Return the attention weight of each passage in ``text``, to help explain its score."""
        salience = self.encode(passages.extract_features(pa.array([text]))).salience
        return salience / salience.sum()

    def encode(self, bags: Bags) -> "Encoded":
        oov_counts = arrays.sums(
            ~_in_vocabulary(self.vocabulary, bags.words), bags.word_bounds
        )
        # Centre and scale the OOV rate to roughly match the standardised features.
        oov_feature = 8 * oov_counts / (bags.sizes + BENEFIT_OF_DOUBT) - 2
        return Encoded(
            self.weights,
            np.column_stack([(bags.traits - self.mean) / self.spread, oov_feature]),
            bags,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 8_000,
    sample_bytes: int = 32 << 20,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on ``docs`` joined by ``doc_id`` to ``labels``, whose ``quality`` is 0 or 1.

    Executors featurize a random sample of whole documents, capped at ``sample_documents`` and at ``sample_bytes`` of
    text, and the small network is trained on the driver. Labels rarely cover gibberish, so every step adds a few
    synthetic negatives: positive documents with their words replaced by random ones. Null labels and ids are dropped,
    and duplicate labels are averaged. If no labelled document has any words, every text with words scores 0.5.
    """
    texts = select_id_and_text(docs)
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sizes = texts.groupBy("doc_id").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    random_order = (F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    shuffled = (
        doc_labels.join(sizes, "doc_id")
        .where(F.col("bytes") <= sample_bytes)
        .orderBy(*random_order)
    )
    cumulative = shuffled.limit(sample_documents).withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(*random_order))
    )
    sampled_labels = F.broadcast(
        cumulative.where(F.col("bytes") <= sample_bytes).select("doc_id", "label")
    )
    sample = (
        texts.join(sampled_labels, "doc_id")
        .mapInArrow(_featurize_batches, _SAMPLE_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )

    (features, _), (lengths, offsets), (words, _) = (
        arrays.flatten_lists(sample[name]) for name in ("traits", "sizes", "words")
    )
    bags = Bags(
        features.reshape(-1, passages.NUM_FEATURES),
        words.view(np.uint32),
        arrays.lengths_to_offsets(lengths),
        offsets,
    )
    return _train(bags, sample["label"].to_numpy(), steps, np.random.default_rng(seed))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the documents that score at least ``threshold``, preserving all columns."""
    return docs.where(model.score() >= threshold)


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        bags = passages.extract_features(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "traits": arrays.to_list_array(
                bags.traits.ravel(), bags.bounds * passages.NUM_FEATURES
            ),
            "sizes": arrays.to_list_array(bags.sizes.astype(np.int32), bags.bounds),
            "words": arrays.to_list_array(bags.words.view(np.int32), bags.text_bounds),
        }
        yield pa.record_batch(columns).filter(np.diff(bags.bounds) > 0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _vocabulary_slots(words: np.ndarray) -> np.ndarray:
    return words >> 32 - VOCABULARY_BITS


def _in_vocabulary(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    slots = _vocabulary_slots(words)
    return vocabulary[slots >> 3] >> (slots & 7) & 1 > 0


def _build_vocabulary_bitmaps(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Return bitmaps of the words that occur in at least one text, and in at least two texts."""
    seen, seen_twice = np.zeros((2, 1 << VOCABULARY_BITS), bool)
    for slots in np.split(_vocabulary_slots(bags.words), bags.text_bounds[1:-1]):
        seen_twice[slots] = seen[slots]
        seen[slots] = True
    return np.packbits(seen, bitorder="little"), np.packbits(
        seen_twice, bitorder="little"
    )


class Encoded:
    """Forward pass over passages, giving each a logit (``verdict``) and an unnormalised attention weight (``salience``).

    A text's log-odds are the attention-weighted mean of its passage logits. The output layer is linear, so this is
    equivalent to scoring the weighted mean of the passage representations.
    """

    def __init__(self, weights: Weights, features: np.ndarray, bags: Bags):
        self._weights, self._bags = weights, bags
        prev_words = np.roll(bags.words, 1)
        prev_words[bags.word_bounds[:-1]] = 0
        bigrams = (
            BUCKETS
            + (prev_words * _BIGRAM_HASH_MULTIPLIER + bags.words >> 16) % BUCKETS
        )
        self._tokens = (
            np.column_stack([bags.words % BUCKETS, bigrams]).ravel().astype(np.intp)
        )
        embedded = [
            arrays.sums(row[self._tokens], 2 * bags.word_bounds) / bags.sizes
            for row in weights["embedding"]
        ]

        self._inputs = np.column_stack([features, *embedded])
        self._hidden = hidden = np.tanh(
            self._inputs @ weights["encode"] + weights["encode_bias"]
        )
        self._content = np.tanh(hidden @ weights["content"])
        self._gate = _sigmoid(hidden @ weights["gate"])
        self.salience = np.exp((self._content * self._gate) @ weights["attend"])
        self.verdict = hidden @ weights["decide"] + weights["decide_bias"]

    def log_odds(self) -> np.ndarray:
        """Return the log-odds of each text. All texts must be non-empty."""
        offsets = self._bags.bounds
        return arrays.sums(self.salience * self.verdict, offsets) / arrays.sums(
            self.salience, offsets
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self._weights
        hidden = self._hidden
        content = self._content
        gate = self._gate
        text_idx = arrays.parent_indices(self._bags.bounds)
        sizes = self._bags.sizes
        log_odds = self.log_odds()
        attention = (
            self.salience / arrays.sums(self.salience, self._bags.bounds)[text_idx]
        )
        d_logit = (_sigmoid(log_odds) - labels)[text_idx] / len(labels) * attention
        d_attn_score = d_logit * (self.verdict - log_odds[text_idx])
        d_gated = np.outer(d_attn_score, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden_attn = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_preactivation = (np.outer(d_logit, weights["decide"]) + d_hidden_attn) * (
            1 - hidden**2
        )
        d_token = (weights["encode"][-_EMBEDDED:] @ d_preactivation.T / sizes).repeat(
            2 * sizes, axis=1
        )
        return {
            "embedding": np.stack(
                [np.bincount(self._tokens, row, 2 * BUCKETS) for row in d_token]
            ),
            "encode": self._inputs.T @ d_preactivation,
            "encode_bias": d_preactivation.sum(axis=0),
            "content": hidden.T @ d_content,
            "gate": hidden.T @ d_gate,
            "attend": (content * gate).T @ d_attn_score,
            "decide": hidden.T @ d_logit,
            "decide_bias": d_logit.sum(keepdims=True),
        }


def _init_weights(rng: np.random.Generator) -> Weights:
    num_features = passages.NUM_FEATURES + 1
    stds = np.repeat(
        [0.3 / np.sqrt(num_features), 1 / np.sqrt(_EMBEDDED)], [num_features, _EMBEDDED]
    )
    return {
        "embedding": np.zeros((_EMBEDDED, 2 * BUCKETS)),
        "encode": rng.normal(0, stds[:, None], (len(stds), _HIDDEN)),
        "encode_bias": np.zeros(_HIDDEN),
        "content": rng.normal(0, 1 / np.sqrt(_HIDDEN), (_HIDDEN, _ATTENTION)),
        "gate": rng.normal(0, 1 / np.sqrt(_HIDDEN), (_HIDDEN, _ATTENTION)),
        "attend": rng.normal(0, 1 / np.sqrt(_ATTENTION), _ATTENTION),
        "decide": np.zeros(_HIDDEN),
        "decide_bias": np.zeros(1),
    }


def _sample_batches(
    bags: Bags, labels: np.ndarray, vocabulary: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[Bags, np.ndarray]]:
    """Yield random mini-batches indefinitely, each augmented with synthetic negatives.

    Only positive texts that are mostly in-vocabulary are corrupted, since others would not make informative negatives.
    """
    in_vocab_counts = arrays.sums(
        _in_vocabulary(vocabulary, bags.words), bags.text_bounds
    )
    eligible_idx = np.flatnonzero(
        (labels > 0.5)
        & (2 * in_vocab_counts > np.diff(bags.text_bounds) + 2 * BENEFIT_OF_DOUBT)
    )
    while True:
        real_idx = rng.integers(len(labels), size=_BAGS_PER_STEP)
        synthetic_idx = rng.choice(
            eligible_idx, _DECOYS_PER_STEP if len(eligible_idx) else 0
        )
        batch = bags.take(np.concatenate([real_idx, synthetic_idx]))
        synthetic_words = batch.words[batch.text_bounds[len(real_idx)] :]
        synthetic_words[:] = rng.integers(1 << 32, size=len(synthetic_words))
        yield batch, np.concatenate([labels[real_idx], np.zeros(len(synthetic_idx))])


def _train(
    bags: Bags, labels: np.ndarray, steps: int, rng: np.random.Generator
) -> QualityModel:
    """Train the network with AdamW. The embedding uses plain SGD, which keeps updates to rare words small."""
    weights, (seen, seen_twice) = _init_weights(rng), _build_vocabulary_bitmaps(bags)
    if not len(labels):
        return QualityModel(
            weights,
            np.zeros(passages.NUM_FEATURES),
            np.ones(passages.NUM_FEATURES),
            seen,
        )
    # Add a floor to the std so a feature that barely varies in the sample does not look extreme in other texts.
    mean = bags.traits.mean(axis=0, dtype=np.float64)
    std = bags.traits.std(axis=0, dtype=np.float64) + 0.1
    # In training, a word is in-vocabulary only if another text contains it, so the OOV rate matches that of unseen text.
    model = QualityModel(weights, mean, std, seen_twice)
    first_moment = dict.fromkeys(weights, 0.0)
    second_moment = dict.fromkeys(weights, 0.0)
    for step, (batch, targets) in zip(
        range(1, steps + 1), _sample_batches(bags, labels, seen_twice, rng)
    ):
        gradients = model.encode(batch).gradients(targets)
        lr_decay = 1 - (step - 1) / steps
        weights["embedding"] -= lr_decay * _EMBEDDING_RATE * gradients.pop("embedding")
        for name, gradient in gradients.items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            update = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6)
            )
            weights[name] -= (
                lr_decay * _LEARNING_RATE * (update + _WEIGHT_DECAY * weights[name])
            )
    return QualityModel(weights, mean, std, seen)
