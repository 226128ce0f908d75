"""Compression-based text quality classification.

Zstandard dictionaries are trained separately on good and bad texts. A text compresses better with
the dictionaries of the class it resembles. The difference in compressed size, normalized by text
length, is converted to a probability by Platt scaling. The whole text is compressed in short
chunks, because back-references within a long input would mask the effect of the dictionary.

The sample is split into folds with one dictionary pair each. Averaging over the pairs reduces
variance, and every labelled text can be used for calibration with the pairs not trained on it.
Scores depend only on the text. Null and empty texts have a size difference of zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, pmod, xxhash64

from ordermart.llm.learning import SparseMatrix, fit_logistic, sample_labelled_docs
from ordermart.llm.words import apply_text_udf
from ordermart.workspace import scratch

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1024
# Zstandard frame overhead, written even for empty input.
_FRAME_BYTES = 9


@dataclass(frozen=True)
class DictionaryPair:
    """Two compression dictionaries, one trained on bad texts and one on good texts."""

    bad: bytes
    good: bytes

    def __getstate__(self) -> dict[str, bytes]:
        """Omit the cached compressors, which cannot be pickled. Each task creates its own."""
        return {"bad": self.bad, "good": self.good}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                level=_COMPRESSION_LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content),
                write_content_size=False,
                write_dict_id=False,
            )
            for content in (self.bad, self.good)
        ]

    def sizes(self, text: bytes) -> list[int]:
        """Return the compressed size of ``text`` with the bad and then the good dictionary."""
        chunks = [
            text[offset : offset + _CHUNK_BYTES]
            for offset in range(0, len(text), _CHUNK_BYTES)
        ]
        return [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in self._compressors
        ]


def compressed_size_difference(text: bytes, pairs: Sequence[DictionaryPair]) -> float:
    """Return the mean difference in compressed size (bad minus good) per byte of text."""
    bad_size, good_size = map(sum, zip(*(pair.sizes(text) for pair in pairs)))
    return (bad_size - good_size) / len(pairs) / (len(text) + _FRAME_BYTES)


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionary pairs and the linear model that maps their size difference to log odds."""

    pairs: tuple[DictionaryPair, ...]
    slope: float
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text as a whole is of good quality."""
        pairs = self.pairs
        difference = apply_text_udf(
            text,
            lambda content: compressed_size_difference(content, pairs),
            pa.float64(),
        )
        return 1 / (1 + exp(-self.slope * difference - self.intercept))


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-size:]


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    num_folds: int = 3,
    dictionary_bytes: int = 110 * 2**10,
    max_rows: int = 10_000,
    max_bytes: int = 32 * 2**20,
) -> CompressionClassifier:
    """Fit a classifier on ``labels``, which has ``doc_id`` and ``label_col`` (1 = good, 0 = bad).

    Collects a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.
    Null labels and ids are ignored, and identical texts share a fold. With no labels, every text
    scores 0.5; with only one class, scores are biased towards that class.
    """
    if num_folds < 2:
        raise ValueError("Calibration needs at least two folds")
    with scratch(docs.sparkSession):
        sample = (
            sample_labelled_docs(docs, labels, [label_col], max_rows, max_bytes)
            .select(
                "draw",
                col("text").cast("binary"),
                col("labels")[0].alias("good"),
                pmod(xxhash64("text"), lit(num_folds)).alias("fold"),
            )
            .toArrow()
            .sort_by("draw")
        )
    rows = list(zip(*(sample[name].to_pylist() for name in ("text", "good", "fold"))))

    def train_on_fold(target_label: int, target_fold: int) -> bytes:
        texts = [
            text
            for text, label, fold in rows
            if (label, fold) == (target_label, target_fold)
        ]
        return _train_dictionary(texts, dictionary_bytes)

    pairs = tuple(
        DictionaryPair(train_on_fold(0, fold), train_on_fold(1, fold))
        for fold in range(num_folds)
    )
    out_of_fold_diffs = [
        compressed_size_difference(text, pairs[:fold] + pairs[fold + 1 :])
        for text, _, fold in rows
    ]
    return CompressionClassifier(
        pairs,
        *_fit_platt_scaling(np.array(out_of_fold_diffs), sample["good"].to_numpy()),
    )


def _fit_platt_scaling(
    differences: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept, using Platt's smoothed targets to keep both finite."""
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = SparseMatrix.without_columns(len(labels)).beside(
        differences.reshape(-1, 1)
    )
    (slope,), intercept = fit_logistic(features, targets, penalty=1e-4)
    return float(slope), intercept
