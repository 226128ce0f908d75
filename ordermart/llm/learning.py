"""Shared classifier utilities: bounded sampling of labelled texts, and logistic regression."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    exists,
    isnotnull,
    octet_length,
    xxhash64,
)

from ordermart.llm.documents import null_to_empty
from ordermart.llm.sampling import bounded_sample
from ordermart.workspace import stage

# The intercept is fitted as a constant feature of this value, so it is almost unregularized.
_INTERCEPT_VALUE = 10.0
_NEWTON_STEPS = 50
_GRADIENT_STEPS = 30


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, with up to ``max_bytes`` of text in total.

    Returns ``draw`` (a hash for deterministic ordering), the untruncated ``text`` and ``labels``
    (an array of ``label_cols`` as 1.0, 0.0 or null). Rows with a null id or no labels are dropped.
    Conflicting labels resolve to the maximum, and documents are deduplicated.
    """
    label_array = array(
        *(
            (F.max(labels[name]).cast("double") > 0).cast("double")
            for name in label_cols
        )
    )
    doc_labels = stage(
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(label_array.alias("labels"))
        .filter(exists("labels", isnotnull))
    )
    sampled_labels = bounded_sample(doc_labels, xxhash64("doc_id"), max_rows)
    texts = stage(
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select(xxhash64("doc_id", "text").alias("draw"), "text", "labels")
        .distinct()
    )
    sizes = texts.select("draw", octet_length("text")).orderBy("draw").take(max_rows)
    selected_hashes, remaining_bytes = [], max_bytes
    for doc_hash, size in sizes:
        if size <= remaining_bytes:
            selected_hashes.append(doc_hash)
            remaining_bytes -= size
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    return texts.join(broadcast(selected_df), "draw", "left_semi")


class SparseMatrix(NamedTuple):
    """A ``height`` by ``width`` sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def without_columns(cls, height: int) -> SparseMatrix:
        return cls(np.zeros(0, int), np.zeros(0, int), np.zeros(0), height, 0)

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return a new matrix with the columns of ``dense`` appended."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.concatenate([self.rows, rows]),
            np.concatenate([self.columns, self.width + columns]),
            np.concatenate([self.values, dense.ravel()]),
            self.height,
            self.width + dense.shape[1],
        )

    def only(self, columns: np.ndarray) -> SparseMatrix:
        """Return a new matrix containing only ``columns``, in the given order."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        mask = (index_map >= 0)[self.columns]
        new_columns = index_map[self.columns[mask]]
        return SparseMatrix(
            self.rows[mask], new_columns, self.values[mask], self.height, len(columns)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.width)


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    """Convert log odds to a probability without overflow."""
    return 0.5 * (1 + np.tanh(logit / 2))


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression by truncated Newton; return weights and intercept.

    Rows with a NaN target are ignored. If no row has a target, the model always predicts 0.5.
    """
    matrix = features.beside(np.full((features.height, 1), _INTERCEPT_VALUE))
    has_target, targets = ~np.isnan(targets), np.nan_to_num(targets)

    def compute_loss(weights: np.ndarray) -> float:
        logits = matrix.times(weights)
        log_loss = np.logaddexp(0, logits) - targets * logits
        return log_loss[has_target].sum() + penalty * (weights @ weights) / 2

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(matrix.times(weights))
        curvature = has_target * probabilities * (1 - probabilities)
        return _solve_conjugate_gradient(
            lambda v: matrix.transposed_times(curvature * matrix.times(v))
            + penalty * v,
            matrix.transposed_times(has_target * (probabilities - targets))
            + penalty * weights,
        )

    weights = np.zeros(matrix.width)
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(weights)
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - new_loss <= 1e-6 * prev_loss:
            break
    return weights[:-1], float(weights[-1] * _INTERCEPT_VALUE)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) == rhs`` using the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
