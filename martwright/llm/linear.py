"""A sparse feature matrix and two solvers for fitting linear models on bounded samples."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import (
    run_start_mask,
    make_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_starts_and_lengths,
)
from martwright.llm.frames import Columns

FEATURES_SCHEMA = "features array<int>, strengths array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix: row ``r`` holds the next ``lengths[r]`` indices in ``features`` and values in ``strengths``."""

    lengths: np.ndarray
    features: np.ndarray
    strengths: np.ndarray

    @classmethod
    def counted(
        cls, row_indices: np.ndarray, features: np.ndarray, row_totals: np.ndarray
    ) -> "SparseRows":
        """Build a matrix from feature occurrences, with values ``sqrt(count / row total)``."""
        occurrences = np.sort(row_indices << 32 | features)
        starts, counts = run_starts_and_lengths(run_start_mask(occurrences))
        row_indices = occurrences[starts] >> 32
        values = np.sqrt(counts / row_totals[row_indices], dtype=np.float32)
        return cls(
            np.bincount(row_indices, minlength=len(row_totals)),
            occurrences[starts].astype(np.int32),
            values,
        )

    @classmethod
    def from_columns(cls, table: pa.Table) -> "SparseRows":
        flattened = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("features", "strengths")
        )
        return cls(pc.list_value_length(table["features"]).to_numpy(), *flattened)

    def columns(self) -> Columns:
        """Return the rows as columns matching ``FEATURES_SCHEMA``."""
        offsets = lengths_to_offsets(self.lengths)
        return {
            "features": make_list_array(self.features, offsets),
            "strengths": make_list_array(self.strengths, offsets),
        }

    def dot(self, weights: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.lengths))
        non_empty = np.flatnonzero(self.lengths)
        totals[non_empty] = np.add.reduceat(
            weights[self.features] * self.strengths,
            lengths_to_offsets(self.lengths)[non_empty],
        )
        return totals

    def transposed_dot(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.features,
            row_weights.repeat(self.lengths) * self.strengths,
            num_features,
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_svm(
    matrix: SparseRows,
    labels: np.ndarray,
    num_features: int,
    cost: float,
    epochs: int = 15,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return ``num_features`` weights followed by the bias.

    Labels are -1 or +1. Uses dual coordinate descent (Hsieh et al., "A dual coordinate descent method for
    large-scale linear SVM", 2008).
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = np.zeros(len(labels))
    regularization = 0.5 / cost
    row_ends = np.cumsum(matrix.lengths)
    rng = np.random.default_rng(0)
    features = np.split(matrix.features, row_ends)
    values = np.split(matrix.strengths, row_ends)
    hessian_diag = (
        np.bincount(
            lengths_to_parent_indices(matrix.lengths), matrix.strengths**2, len(labels)
        )
        + 1
        + regularization
    )
    for _ in range(epochs):
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * (weights[features[row]] @ values[row] + bias)
                - 1
                + regularization * duals[row]
            )
            if step := max(-duals[row], -gradient / hessian_diag[row]):
                duals[row] += step
                weights[features[row]] += step * labels[row] * values[row]
                bias += step * labels[row]
    return np.append(weights, bias)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_weights: int,
    num_iterations: int = 400,
) -> np.ndarray:
    """Return the weights that minimise a smooth convex loss; ``objective`` returns the loss and its gradient.

    Uses accelerated gradient descent with backtracking line search, resetting the momentum when it opposes the
    descent direction (O'Donoghue and Candès, "Adaptive restart for accelerated gradient schemes", 2015).
    """
    weights = lookahead = np.zeros(num_weights)
    step_size, momentum_steps = 1.0, 0
    for _ in range(num_iterations):
        loss, gradient = objective(lookahead)
        while (
            objective(candidate := lookahead - step_size * gradient)[0]
            > loss - step_size / 2 * gradient @ gradient + 1e-12
        ):
            step_size /= 2
        momentum_steps = (
            0 if gradient @ (candidate - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead, step_size = (
            candidate,
            candidate + momentum_steps / (momentum_steps + 3) * (candidate - weights),
            step_size * 1.1,
        )
    return weights
