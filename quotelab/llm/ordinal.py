"""Cumulative-link (proportional odds) regression on a bounded sample: P(grade > k) = sigmoid(x @ w - threshold[k])."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from quotelab.llm.arrays import sigmoid
from quotelab.llm.batches import sanitize_text

LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-6


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``label`` and full ``text``, selected by a hash of the id.

    Null labels and labels with no matching document are dropped. Duplicate labels count once, while conflicting labels
    are all kept. If an id has several texts, the lexicographically smallest is used.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min(sanitize_text()).alias("text"))


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @staticmethod
    def of(dense: np.ndarray) -> "SparseRows":
        """Convert a dense matrix to sparse format."""
        rows, columns = np.nonzero(dense)
        return SparseRows(rows, columns, dense[rows, columns], dense.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with one weight vector for all grades and ascending thresholds between the sorted ``grades``."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each row and each grade g."""
        exceedance_probs = sigmoid(
            features.times(self.weights)[:, None] - self.thresholds
        )
        return np.column_stack([np.ones(len(exceedance_probs)), exceedance_probs])


def fit_ordinal(
    features: SparseRows, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit by maximum likelihood with an L2 term of ``penalty / 2 * ||w||^2``. The grades are the distinct ratings."""
    grades, levels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    n_weights = features.shape[1]
    if len(grades) < 2:
        return OrdinalModel(np.zeros(n_weights), np.zeros(0), grades)

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        """Return the thresholds. Their gaps are parameterised in log space to keep them in ascending order."""
        return np.cumsum([params[n_weights], *np.exp(params[n_weights + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_weights]
        cutpoints = np.array([-np.inf, *unpack_thresholds(params), np.inf])
        scores = features.times(weights)
        upper = cutpoints[levels + 1] - scores
        lower = cutpoints[levels] - scores
        # sigmoid(u) - sigmoid(l) = sigmoid(u) sigmoid(-l) (1 - exp(l - u)), which avoids catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        gap_term = 1 / gap_factor - 1
        grad_upper = -sigmoid(-upper) - gap_term
        grad_lower = sigmoid(lower) + gap_term
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.array(
            [1, *np.exp(params[n_weights + 1 :])]
        )
        grad_weights = penalty * weights - features.transposed_times(
            grad_upper + grad_lower
        )
        return loss + penalty / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_gaps]
        )

    cumulative_counts = np.cumsum(counts)[:-1]
    logits = np.log(cumulative_counts / (len(ratings) - cumulative_counts))
    solution = _minimise_lbfgs(
        loss_and_gradient,
        np.concatenate([np.zeros(n_weights), logits[:1], np.log(np.diff(logits))]),
    )
    return OrdinalModel(
        solution[:n_weights].astype(np.float32), unpack_thresholds(solution), grades
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the relative decrease in loss is within ``TOLERANCE``."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(1.0, np.linalg.norm(gradient))
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if loss - trial[0] <= TOLERANCE * max(loss, 1.0):
            return params + direction
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
