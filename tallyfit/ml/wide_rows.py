"""Gradients for feature spaces too wide for a cross-product matrix, using one pass over sparse blocks per step."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.ml.partial_sums import (
    filter_valid_batch_rows,
    sum_over_batches,
    value_positions,
)

_BLOCK_ARRAYS = {
    "lengths": np.int32,
    "indices": np.int32,
    "values": np.float64,
    "labels": np.float64,
}
_BLOCK_SCHEMA = "group bigint, n_rows bigint, n_flawed bigint" + "".join(
    f", {name} binary" for name in _BLOCK_ARRAYS
)


def pack_sparse_blocks(train_df: DataFrame) -> DataFrame:
    """Pack the output of ``training_rows`` into compressed sparse blocks, each holding rows of a single group."""
    return train_df.mapInArrow(_serialize_blocks, _BLOCK_SCHEMA)


@dataclass(frozen=True)
class WideRows:
    """Packed training rows in groups of the given ``sizes``. Each pass is linear in the number of non-zero values."""

    blocks: DataFrame
    n_tasks: int
    width: int
    sizes: np.ndarray
    n_flawed: int

    @classmethod
    def of(cls, blocks: DataFrame, width: int, n_groups: int = 1) -> "WideRows":
        """Build an instance from ``pack_sparse_blocks`` output, counting its valid and invalid rows.

        ``blocks`` should be cached or checkpointed.
        """
        sizes, invalid_counts = np.zeros((2, n_groups), int)
        for group, n_rows, n_invalid in (
            blocks.groupBy("group").agg(F.sum("n_rows"), F.sum("n_flawed")).collect()
        ):
            sizes[group], invalid_counts[group] = n_rows, n_invalid
        return cls(
            blocks,
            blocks.rdd.getNumPartitions(),
            width,
            sizes,
            int(invalid_counts.sum()),
        )

    @property
    def n_rows(self) -> int:
        """The number of valid rows."""
        return int(self.sizes.sum())

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Compute the gradient as the mean of ``z * (z @ w - y)``, where ``z = (1, x)``."""
        return self.gradients(weights[None], np.ones((1, len(self.sizes)), bool))[0]

    def gradients(self, models: np.ndarray, trains_on: np.ndarray) -> np.ndarray:
        """Compute each model's gradient over the groups selected by its row of the ``trains_on`` mask, in one pass."""
        sums = sum_over_batches(
            self.blocks,
            models.size,
            partial(_accumulate_gradients, models, trains_on),
            self.n_tasks,
        )
        return sums.reshape(models.shape) / (trains_on @ self.sizes)[:, None]

    def mean_squares(self) -> np.ndarray:
        """Compute the element-wise mean of ``z**2``."""
        return (
            sum_over_batches(
                self.blocks, self.width + 1, _accumulate_squared_features, self.n_tasks
            )
            / self.n_rows
        )

    def squared_errors(self, models: np.ndarray) -> np.ndarray:
        """Compute the sum of squared errors of every model on every group, indexed by ``[group, model]``."""
        size = len(self.sizes) * len(models)
        return sum_over_batches(
            self.blocks, size, partial(_accumulate_squared_errors, models), self.n_tasks
        ).reshape(-1, len(models))


class _SparseBlock(NamedTuple):
    group: int
    row_of_value: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    labels: np.ndarray

    def residuals(self, weights: np.ndarray) -> np.ndarray:
        products = weights[1:][self.indices] * self.values
        return (
            weights[0]
            + np.bincount(self.row_of_value, products, len(self.labels))
            - self.labels
        )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in batch["group"].unique():
            group_rows = batch.filter(pc.equal(batch["group"], group))
            valid_rows = filter_valid_batch_rows(group_rows)
            arrays = {
                "lengths": valid_rows["values"].value_lengths(),
                "indices": value_positions(valid_rows),
                "values": valid_rows["values"].flatten(),
                "labels": valid_rows["label"],
            }
            counts = {
                "group": [group.as_py()],
                "n_rows": [len(valid_rows)],
                "n_flawed": [len(group_rows) - len(valid_rows)],
            }
            buffers = {
                name: [np.asarray(arrays[name], dtype).tobytes()]
                for name, dtype in _BLOCK_ARRAYS.items()
            }
            yield pa.record_batch(counts | buffers)


def _deserialize_blocks(blocks: pa.RecordBatch) -> Iterator[_SparseBlock]:
    for i, group in enumerate(blocks["group"].to_pylist()):
        lengths, *arrays = (
            np.frombuffer(blocks[name][i].as_py(), dtype)
            for name, dtype in _BLOCK_ARRAYS.items()
        )
        yield _SparseBlock(group, np.repeat(np.arange(len(lengths)), lengths), *arrays)


def _accumulate_gradients(
    models: np.ndarray, trains_on: np.ndarray, sums: np.ndarray, blocks: pa.RecordBatch
) -> None:
    gradients = sums.reshape(models.shape)
    for block in _deserialize_blocks(blocks):
        for model_idx in np.flatnonzero(trains_on[:, block.group]):
            residuals = block.residuals(models[model_idx])
            gradients[model_idx, 0] += residuals.sum()
            np.add.at(
                gradients[model_idx, 1:],
                block.indices,
                block.values * residuals[block.row_of_value],
            )


def _accumulate_squared_features(sums: np.ndarray, blocks: pa.RecordBatch) -> None:
    for block in _deserialize_blocks(blocks):
        sums[0] += len(block.labels)
        np.add.at(sums[1:], block.indices, block.values**2)


def _accumulate_squared_errors(
    models: np.ndarray, sums: np.ndarray, blocks: pa.RecordBatch
) -> None:
    for block in _deserialize_blocks(blocks):
        sums.reshape(-1, len(models))[block.group] += [
            np.square(block.residuals(weights)).sum() for weights in models
        ]
