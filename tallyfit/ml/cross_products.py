"""Cross-product (Gram) matrices, computed in a single pass to avoid a scan per gradient descent step.

With ``z = (1, x)``, the mean gradient of the squared error is ``mean(z zᵀ) w - mean(z y)``. Neither mean
depends on the weights ``w``, so descent on these sufficient statistics takes the same steps as on the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.ml.partial_sums import (
    filter_valid_batch_rows,
    sum_over_batches,
    value_positions,
)

# Maximum feature count that keeps the aggregation within Spark's 100-field limit for whole-stage codegen.
MAX_NATIVE_WIDTH = 11
# A squared error below this fraction of its terms' magnitude has lost too much precision to cancellation.
MIN_RELIABLE_SHARE = 1e-4


@dataclass(frozen=True)
class CrossProducts:
    """The Gram matrix of ``(1, x, y)``: all pairwise products, summed over rows. Additive over disjoint row sets."""

    matrix: np.ndarray

    def __add__(self, other: "CrossProducts") -> "CrossProducts":
        return CrossProducts(self.matrix + other.matrix)

    @property
    def n_rows(self) -> int:
        """The number of rows aggregated."""
        return int(self.matrix[0, 0])

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.matrix) - 2

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean of ``z (z·w - y)``."""
        return (self.matrix[:-1, :-1] @ weights - self.matrix[:-1, -1]) / self.n_rows

    def mean_squares(self) -> np.ndarray:
        """Return the element-wise mean of ``z²``."""
        return self.matrix.diagonal()[:-1] / self.n_rows

    def squared_errors(self, models: np.ndarray) -> np.ndarray | None:
        """Return the sum of ``(z·w - y)²`` per row ``w`` of ``models``, or None if any is numerically unreliable."""
        augmented = np.column_stack([models, -np.ones(len(models))])
        with np.errstate(over="ignore", invalid="ignore"):
            errors = ((augmented @ self.matrix) * augmented).sum(axis=1)
            magnitudes = ((abs(augmented) @ abs(self.matrix)) * abs(augmented)).sum(
                axis=1
            )
        is_reliable = np.isfinite(magnitudes) & (
            errors >= MIN_RELIABLE_SHARE * magnitudes
        )
        return errors if is_reliable.all() else None

    def least_squares(self) -> np.ndarray:
        """Return the least-squares weights that descent from zero converges to (minimum-norm if features are collinear)."""
        return np.linalg.lstsq(self.matrix[:-1, :-1], self.matrix[:-1, -1])[0]

    def top_eigenvalue(self) -> float:
        """Return the largest eigenvalue of ``mean(z zᵀ)``. Descent converges for rates below ``2 / eigenvalue``."""
        return float(np.linalg.eigvalsh(self.matrix[:-1, :-1] / self.n_rows)[-1])

    def means(self) -> np.ndarray:
        """Return the means of ``(x, y)``."""
        return self.matrix[0, 1:] / self.n_rows

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix of ``(x, y)``."""
        return self.matrix[1:, 1:] / self.n_rows - np.outer(self.means(), self.means())


def product_sums(values: Column, label: Column, width: int) -> Column:
    """Aggregate narrow dense rows into a ``CrossProducts`` matrix, represented as an array of row arrays."""
    terms = [F.lit(1.0), *(F.get(values, i) for i in range(width)), label]
    sums = {
        (i, j): F.sum(terms[i] * terms[j])
        for j in range(len(terms))
        for i in range(j + 1)
    }
    return F.array(
        *[
            F.array(*[sums[min(i, j), max(i, j)] for j in range(len(terms))])
            for i in range(len(terms))
        ]
    )


def cross_products(
    rows: DataFrame, width: int, n_groups: int = 1
) -> tuple[list[CrossProducts], int]:
    """Aggregate ``training_rows`` into cross products per zero-indexed group and count invalid rows, in one pass."""
    shape = (n_groups, width + 2, width + 2)
    if width <= MAX_NATIVE_WIDTH and "indices" not in rows.columns:
        matrices, n_invalid = _sum_natively(rows, shape)
    else:
        sums = sum_over_batches(
            rows, int(np.prod(shape)) + 1, partial(_add_products, shape)
        )
        matrices, n_invalid = sums[:-1].reshape(shape), int(sums[-1])
    return [CrossProducts(matrix) for matrix in matrices], n_invalid


def squared_errors(
    rows: DataFrame, groups: Sequence[CrossProducts], models: np.ndarray
) -> np.ndarray:
    """Return the squared error of every model on every group of ``training_rows``, indexed ``[group, model]``.

    Errors are derived from each group's cross products. If a near-perfect fit makes that numerically
    unreliable, an extra pass sums the squared residuals directly.
    """
    errors = [products.squared_errors(models) for products in groups]
    if all(group_errors is not None for group_errors in errors):
        return np.array(errors)
    sums = sum_over_batches(
        rows, len(groups) * len(models), partial(_add_squared_residuals, models)
    )
    return sums.reshape(len(groups), len(models))


def _sum_natively(
    rows: DataFrame, shape: tuple[int, int, int]
) -> tuple[np.ndarray, int]:
    group_if_valid = F.when(F.col("label").isNotNull(), F.col("group"))
    sums = rows.groupBy(group_if_valid).agg(
        product_sums(F.col("values"), F.col("label"), shape[1] - 2)
    )
    matrices, n_invalid = np.zeros(shape), 0
    for group, matrix in sums.collect():
        if group is None:
            n_invalid = int(matrix[0][0])
        else:
            matrices[group] = matrix
    return matrices, n_invalid


def _add_products(
    shape: tuple[int, int, int], sums: np.ndarray, batch: pa.RecordBatch
) -> None:
    matrices = sums[:-1].reshape(shape)
    sums[-1] += batch["label"].null_count
    for group, block in _dense_blocks(batch, shape[1] - 2).items():
        matrices[group] += block.T @ block


def _add_squared_residuals(
    models: np.ndarray, sums: np.ndarray, batch: pa.RecordBatch
) -> None:
    errors = sums.reshape(-1, len(models))
    for group, block in _dense_blocks(batch, models.shape[1] - 1).items():
        for i, weights in enumerate(models):
            residuals = block[:, :-1] @ weights - block[:, -1]
            errors[group, i] += residuals @ residuals


def _dense_blocks(batch: pa.RecordBatch, width: int) -> dict[int, np.ndarray]:
    """Convert the batch's valid rows to one dense ``(1, x, y)`` matrix per group."""
    batch = filter_valid_batch_rows(batch)
    values = batch["values"].flatten().to_numpy()
    block = np.zeros((batch.num_rows, width + 2))
    block[:, 0], block[:, -1] = 1.0, batch["label"].to_numpy()
    if "indices" in batch.schema.names:
        row_indices = pc.list_parent_indices(batch["values"]).to_numpy()
        block[row_indices, value_positions(batch) + 1] = values
    else:
        block[:, 1:-1] = values.reshape(batch.num_rows, width)
    groups = batch["group"].to_numpy()
    return {int(group): block[groups == group] for group in np.unique(groups)}
