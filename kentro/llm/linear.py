"""Feature hashing for text, and utilities for training and scoring linear models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.llm.batches import (
    to_list_array,
    lengths_to_bounds,
    apply_arrow_kernel,
    segment_sums,
)

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

_BLOCK_ROWS = 512


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``n`` has the ``values`` and ``columns`` in ``bounds[n]:bounds[n + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_hashes(
        cls, rows: np.ndarray, hashes: np.ndarray, totals: np.ndarray
    ) -> SparseRows:
        """Build a matrix from feature hashes, with values of sqrt(feature count / row total)."""
        columns = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        index_dtype = np.min_scalar_type(max(len(totals) * N_FEATURES - 1, 0))
        flat_indices = (rows << FEATURE_BITS | columns).astype(index_dtype)
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices.astype(np.int64), N_FEATURES)
        values = np.sqrt(counts / totals[rows], dtype=np.float32)
        return cls(
            columns.astype(np.int32),
            values,
            rows.searchsorted(np.arange(len(totals) + 1)),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.columns] * self.values, self.bounds)


@dataclass(frozen=True)
class DesignMatrix:
    """The feature matrix of a training sample, stored in row blocks with unused columns dropped."""

    blocks: list[SparseRows]
    used: np.ndarray

    @classmethod
    def collect(
        cls, sample: DataFrame, featurize: Callable[[pa.Array], SparseRows]
    ) -> tuple[DesignMatrix, pa.Table]:
        """Featurize a bounded sample on Spark, and collect the matrix and non-text columns."""

        def kernel(texts: pa.Array) -> dict:
            rows = featurize(texts)
            fields = {"columns": rows.columns, "values": rows.values}
            return {
                name: to_list_array(field, rows.bounds)
                for name, field in fields.items()
            }

        features = apply_arrow_kernel(
            kernel, "columns array<int>, values array<float>", F.col("text")
        )
        featurized = (
            sample.orderBy("draw").withColumn("features", features).drop("text")
        )
        table = featurized.select("*", "features.*").drop("features").toArrow()
        batches = table.to_batches(_BLOCK_ROWS)
        is_used = np.zeros(N_FEATURES, bool)
        for batch in batches:
            is_used[batch["columns"].flatten().to_numpy()] = True
        column_map = np.cumsum(is_used, dtype=np.int32) - 1
        blocks = [
            SparseRows(
                column_map[batch["columns"].flatten().to_numpy()],
                batch["values"].flatten().to_numpy(),
                batch["values"].offsets.to_numpy() - batch["values"].offsets[0].as_py(),
            )
            for batch in batches
        ]
        return cls(blocks, np.flatnonzero(is_used)), table.drop_columns(
            ["columns", "values"]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.zeros(0), *(block.dot(weights) for block in self.blocks)]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        sums, start = np.zeros(len(self.used)), 0
        for block in self.blocks:
            counts = np.diff(block.bounds)
            weights = np.repeat(row_weights[start : start + len(counts)], counts)
            np.add.at(sums, block.columns, weights * block.values)
            start += len(counts)
        return sums

    def only(self, column_mask: np.ndarray) -> DesignMatrix:
        """Return a matrix with only the columns selected by ``column_mask``."""
        column_map = np.cumsum(column_mask, dtype=np.int32) - 1
        blocks = []
        for block in self.blocks:
            mask = column_mask[block.columns]
            bounds = lengths_to_bounds(segment_sums(mask, block.bounds))
            blocks.append(
                SparseRows(column_map[block.columns[mask]], block.values[mask], bounds)
            )
        return DesignMatrix(blocks, self.used[column_mask])

    def for_all_features(self, weights: np.ndarray) -> np.ndarray:
        """Expand ``weights`` to the full feature space, with 0 for unused columns."""
        full_weights = np.zeros(N_FEATURES, np.float32)
        full_weights[self.used] = weights
        return full_weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS on an objective that returns its loss and gradient, until the loss converges."""
    loss, gradient = objective(x)
    history = deque(maxlen=6)
    for _ in range(max_iterations):
        direction = -_times_inverse_hessian(gradient, history)
        for step in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(x + step * direction)
            if new_loss <= loss + 1e-4 * step * (gradient @ direction):
                break
        else:
            break
        delta_x = step * direction
        delta_grad = new_gradient - gradient
        if delta_x @ delta_grad > 0:
            history.append((delta_x, delta_grad))
        x = x + delta_x
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return x


def _times_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ vector / (delta_x @ delta_grad))
        vector = vector - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    vector = vector * (delta_x @ delta_grad / (delta_grad @ delta_grad))
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - delta_grad @ vector / (delta_x @ delta_grad)) * delta_x
        )
    return vector
