"""A toxicity classifier: logistic regression trained with FTRL-proximal (McMahan et al., 2013).

Features are hashed unigrams, bigrams and skip-grams. Per-coordinate learning rates let the model
learn a rare insult from few examples while the weights of common words converge, and L1
regularization keeps nearly all weights at exactly zero. Learners train in parallel, one per
partition, and Spark averages their weights. The model is small enough to broadcast for scoring.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, xxhash64

from clubtally.llm.corpus import text_or_empty
from clubtally.llm.tasks import Columns, map_batches, map_texts, pieces
from clubtally.llm.words import TokenizedTexts, combine_hashes
from clubtally.sources.workspace import materialize_with_count

EDGE_PUNCTUATION = punctuation + "¡¿«»“”„‘’…–—"
# Distances between the words of a pair: 1 gives bigrams, and larger values give skip-grams.
PAIR_DISTANCES = (1, 2, 3)
# Down-weight word pairs, because they outnumber unigrams and most occur only once.
PAIR_FEATURE_VALUE = 0.3
TYPICAL_WORDS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Up to `max_labelled` labelled ids are sampled by hash and partitioned across learners, about
    `docs_per_learner` each. Unigrams and word pairs each have `2 ** hash_bits` weights, which
    bounds the model size. The per-coordinate learning rate is
    `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    max_labelled: int = 40_000
    docs_per_learner: int = 8_000
    epochs: int = 3
    hash_bits: int = 22
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 3.0
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the non-zero `weights` and their sorted indices in `features`."""

    hash_bits: int
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        has_weight = np.zeros(_n_features(self.hash_bits), bool)
        has_weight[self.features] = True
        text_indices, features, values = _feature_vectors(
            texts, self.hash_bits, has_weight
        )
        terms = values * self.weights[np.searchsorted(self.features, features)]
        return _sigmoid(np.bincount(text_indices, terms, len(texts)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on `docs` joined to `labels` on `doc_id`, with `toxic` (1 or 0) as the target.

    Labels with a null in either column are dropped, and an id with conflicting labels is treated
    as toxic. Rows with the same id are deduplicated, keeping the text that sorts first. With no
    training examples, the model has no weights and scores every text 0.5.
    """
    sampled_labels, n_labels = materialize_with_count(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(config.max_labelled)
    )
    n_learners = max(ceil(n_labels / config.docs_per_learner), 1)
    examples = (
        docs.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .repartitionById(n_learners, pmod(F.hash("doc_id"), n_learners))
        .withColumn("epoch", explode(lit(list(range(config.epochs)))))
        .sortWithinPartitions("epoch", xxhash64("doc_id", "epoch"))
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        learner = FtrlLearner(_n_features(config.hash_bits), config)
        for chunk in pieces(batches):
            text_indices, features, values = _feature_vectors(
                chunk["text"], config.hash_bits
            )
            bounds = pairwise(np.searchsorted(text_indices, np.arange(len(chunk) + 1)))
            for label, (start, end) in zip(chunk["toxic"].to_pylist(), bounds):
                learner.update(features[start:end], values[start:end], label)
        features = learner.active_features()
        yield {"feature": features, "weight": learner.weights(features) / n_learners}

    partial_weights = map_batches(
        examples.select("text", "toxic"),
        train_partition,
        "feature bigint, weight double",
    )
    avg_weights = (
        partial_weights.groupBy("feature").sum("weight").toArrow().sort_by("feature")
    )
    return ToxicityModel(
        config.hash_bits, *(column.to_numpy() for column in avg_weights.columns)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `carry` columns and a `score`, the probability that its text is toxic.

    The score depends only on the text, which is never truncated. Null and empty texts are scored
    on the intercept alone, and duplicate rows get the same score. A `score` column in `carry` is
    replaced, and an empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: {"score": broadcast_model.value.probabilities(texts)},
        "score double",
        carry,
    )


class FtrlLearner:
    """Online logistic regression. Weights are computed lazily from two accumulators per feature."""

    def __init__(self, n_features: int, config: TrainingConfig):
        self._training = config
        self._pull = np.zeros(n_features, np.float32)
        self._squared_gradients = np.zeros(n_features, np.float32)

    def weights(self, features: np.ndarray) -> np.ndarray:
        linear_term = self._pull[features]
        l1 = self._training.l1
        inverse_rates = self._inverse_rates(self._squared_gradients[features])
        return (np.clip(linear_term, -l1, l1) - linear_term) / (
            inverse_rates + self._training.l2
        )

    def update(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """Train on one example, given as distinct feature indices and their values."""
        weights = self.weights(features)
        gradients = (_sigmoid((weights * values).sum()) - label) * values
        old_sum_squares = self._squared_gradients[features]
        new_sum_squares = self._squared_gradients[features] = (
            old_sum_squares + gradients**2
        )
        sigma = self._inverse_rates(new_sum_squares) - self._inverse_rates(
            old_sum_squares
        )
        self._pull[features] += gradients - sigma * weights

    def active_features(self) -> np.ndarray:
        """Return the indices of the features with a non-zero weight."""
        return np.flatnonzero(np.abs(self._pull) > self._training.l1)

    def _inverse_rates(self, squared_gradients: np.ndarray) -> np.ndarray:
        return (self._training.beta + np.sqrt(squared_gradients)) / self._training.alpha


def _n_features(hash_bits: int) -> int:
    """Return the feature count: the unigram buckets, then the pair buckets, then the intercept."""
    return (2 << hash_bits) + 1


def _feature_vectors(
    texts: pa.Array, hash_bits: int, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sparse vectors as arrays of text indices, feature indices and values, sorted by text.

    Values increase with length-normalized term frequency and are capped at 1, so that long texts
    do not accumulate evidence from incidental words.
    """
    words = TokenizedTexts.of(texts)
    hashes = words.hashes(
        pc.utf8_lower(pc.utf8_trim(words.vocabulary, EDGE_PUNCTUATION))
    )
    n_features = _n_features(hash_bits)
    hash_mask = (1 << hash_bits) - 1

    def pack_keys(
        text_indices: np.ndarray, features: np.ndarray, is_valid: np.ndarray | bool
    ) -> np.ndarray:
        is_valid = is_valid & (
            np.ones(len(features), bool)
            if feature_mask is None
            else feature_mask[features]
        )
        return text_indices[is_valid] * n_features + features[is_valid]

    intercepts = np.full(len(texts), n_features - 1)
    keys = [
        pack_keys(np.arange(len(texts)), intercepts, True),
        pack_keys(words.owners, hashes.view(np.int64) & hash_mask, True),
    ]
    for distance in PAIR_DISTANCES:
        pair_hashes = combine_hashes(
            hashes[:-distance] + np.uint64(distance), hashes[distance:]
        )
        text_indices = words.owners[distance:]
        features = (pair_hashes.view(np.int64) & hash_mask) + (1 << hash_bits)
        keys.append(
            pack_keys(text_indices, features, words.owners[:-distance] == text_indices)
        )

    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices, features = np.divmod(unique_keys, n_features)
    term_frequency = np.minimum(
        counts * TYPICAL_WORDS / np.maximum(words.counts[text_indices], 1), 1
    )
    values = np.sqrt(term_frequency) * np.where(
        features > hash_mask, PAIR_FEATURE_VALUE, 1
    )
    return (
        text_indices,
        features,
        np.where(features == n_features - 1, 1, values).astype(np.float32),
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
