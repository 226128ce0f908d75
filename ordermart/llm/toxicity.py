"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Categories are predicted sequentially. Each has a linear model over the text's hashed words and
stems and the probabilities of the preceding categories. During training those probabilities are
out-of-fold predictions, so later models learn how reliable the earlier ones are on unseen text.

Features are term frequencies rather than binary indicators, so a long text is not flagged for the
few ambiguous words that any long text contains. Null and empty texts have no words and get the
chain's baseline score. Scores depend only on the text: duplicate rows get the same score and other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ordermart.llm.learning import (
    SparseMatrix,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from ordermart.llm.words import hash_words, apply_text_udf, split_words
from ordermart.workspace import scratch

_NUM_HASH_BUCKETS = 2**20
# A feature saturates at one occurrence per this many words. Also added to the word count to smooth
# short texts.
_RATE_WORDS = 100
# Prefix length used as the stem of a longer word, to generalize to forms not seen in training.
_STEM_BYTES = 5
# A word is selected if its association with the label exceeds this many standard deviations.
_MIN_EVIDENCE = 2.5
_FEATURES_TYPE = pa.struct(
    [("slots", pa.list_(pa.int32())), ("rates", pa.list_(pa.float32()))]
)


class CategoryModel(NamedTuple):
    """Logistic regression model for one category."""

    word_weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    def probability(
        self, word_margin: np.ndarray | float, previous_probs: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            word_margin + previous_probs @ self.earlier_weights + self.intercept
        )


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category models, in prediction order."""

    links: dict[str, CategoryModel]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct with the probability of each category for the full text."""

        def predict(content: bytes) -> tuple[float, ...]:
            indices, rates = _compute_word_rates(content)
            probs = np.zeros(len(self.links))
            for i, model in enumerate(self.links.values()):
                probs[i] = model.probability(
                    (model.word_weights[indices] * rates).sum(), probs[:i]
                )
            return tuple(probs)

        return apply_text_udf(
            text, predict, pa.struct([(name, pa.float64()) for name in self.links])
        )


def _compute_word_rates(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(text)
    hashes = hash_words(
        words + [word[:_STEM_BYTES] for word in words if len(word) > _STEM_BYTES]
    )
    indices, counts = np.unique(
        (hashes % _NUM_HASH_BUCKETS).astype(np.int32), return_counts=True
    )
    rates = np.minimum(1, counts * (_RATE_WORDS / (len(words) + _RATE_WORDS)))
    return indices, rates.astype(np.float32)


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 3,
    penalty: float = 0.2,
    max_rows: int = 10_000,
    max_bytes: int = 32 * 2**20,
) -> ClassifierChain:
    """Fit a classifier chain on ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Spark samples at most ``max_rows`` labelled documents and ``max_bytes`` of text and extracts
    features; the text itself is not collected. Identical texts share a fold. A null label excludes
    a row from that category's model, and a category with no labels predicts 0.5.
    """
    with scratch(docs.sparkSession):
        sample = (
            sample_labelled_docs(docs, labels, categories, max_rows, max_bytes)
            .withColumn("fold", pmod(xxhash64("text"), lit(num_folds)))
            .withColumn(
                "features", apply_text_udf("text", _compute_word_rates, _FEATURES_TYPE)
            )
            .select("draw", "fold", "labels", "features.*")
            .toArrow()
            .sort_by("draw")
        )
    num_rows = len(sample)
    fold_ids = sample["fold"].to_numpy()
    targets = (
        pc.list_flatten(sample["labels"]).to_numpy().reshape(num_rows, len(categories))
    )
    word_features = SparseMatrix(
        np.repeat(
            np.arange(num_rows, dtype=np.int32), pc.list_value_length(sample["slots"])
        ),
        pc.list_flatten(sample["slots"]).to_numpy(),
        pc.list_flatten(sample["rates"]).to_numpy(),
        num_rows,
        _NUM_HASH_BUCKETS,
    )

    models, oof_probs = {}, np.zeros(targets.shape)
    for i, category in enumerate(categories):
        previous_probs = oof_probs[:, :i]
        target = targets[:, i]
        models[category] = _fit_category_model(
            word_features, previous_probs, target, penalty
        )
        if i + 1 < len(categories):
            oof_probs[:, i] = _predict_out_of_fold(
                word_features, previous_probs, target, fold_ids, penalty
            )
    return ClassifierChain(models)


def _predict_out_of_fold(
    word_features: SparseMatrix,
    previous_probs: np.ndarray,
    target: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Predict each row's probability with a model trained without the labels of its fold."""
    probs = np.zeros(len(target))
    for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        model = _fit_category_model(
            word_features, previous_probs, np.where(held_out, np.nan, target), penalty
        )
        nonzero_indices = np.flatnonzero(model.word_weights)
        margins = word_features.only(nonzero_indices).times(
            model.word_weights[nonzero_indices]
        )
        probs[held_out] = model.probability(margins, previous_probs)[held_out]
    return probs


def _fit_category_model(
    word_features: SparseMatrix,
    previous_probs: np.ndarray,
    target: np.ndarray,
    penalty: float,
) -> CategoryModel:
    """Fit logistic regression on informative words scaled by log odds (Wang and Manning, 2012)."""
    selected_indices, log_odds = _select_informative_words(word_features, target)
    features = word_features.only(selected_indices)
    features = features._replace(values=features.values * log_odds[features.columns])
    weights, intercept = fit_logistic(features.beside(previous_probs), target, penalty)
    word_weights = np.zeros(_NUM_HASH_BUCKETS, np.float32)
    word_weights[selected_indices] = weights[: len(selected_indices)] * log_odds
    return CategoryModel(word_weights, weights[len(selected_indices) :], intercept)


def _select_informative_words(
    word_features: SparseMatrix, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and log odds ratios of features significantly associated with a label."""
    pos_counts, neg_counts = (
        np.bincount(
            word_features.columns[(target == label)[word_features.rows]],
            minlength=_NUM_HASH_BUCKETS,
        )
        for label in (1, 0)
    )
    pos_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    observed_indices = np.flatnonzero(pos_counts + neg_counts)
    pos_counts = pos_counts[observed_indices]
    neg_counts = neg_counts[observed_indices]
    # Additive smoothing prevents overconfidence in words that occur in very few texts.
    std_dev = np.sqrt((pos_counts + neg_counts + 5) * pos_rate * (1 - pos_rate))
    is_informative = (
        np.abs(pos_counts - pos_rate * (pos_counts + neg_counts))
        > _MIN_EVIDENCE * std_dev
    )
    log_odds = np.log((pos_counts / pos_rate + 2) / (neg_counts / (1 - pos_rate) + 2))
    return observed_indices[is_informative], log_odds[is_informative]


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str = "toxic",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, whose ``category`` probability is at most ``threshold``."""
    return docs.filter(chain.probabilities("text")[category] <= threshold)
