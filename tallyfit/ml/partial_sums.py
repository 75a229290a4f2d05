"""Aggregation of training rows into a fixed-size array of sums, one Arrow batch at a time."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

AddBatch = Callable[[np.ndarray, pa.RecordBatch], None]

SLICE_LENGTH = 512
SLICE_SCHEMA = "start bigint, amounts binary"
# Maximum number of extra doubles (256 KB) sent to the driver when collecting per-task arrays instead of their sum.
# Training incurs this overhead on every step.
MAX_SURPLUS = 2**15


def sum_over_batches(
    df: DataFrame, size: int, add_batch: AddBatch, n_tasks: int | None = None
) -> np.ndarray:
    """Accumulate each partition's batches into an array of ``size`` doubles, and return the element-wise sum.

    The arrays are split into slices and reduced on the executors, so the driver collects only ``size`` values
    regardless of the task count. That shuffle is skipped if ``n_tasks`` is given and collecting the arrays
    directly transfers at most ``MAX_SURPLUS`` extra values.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        with np.errstate(over="ignore", invalid="ignore"):
            for batch in batches:
                add_batch(sums, batch)
        yield _slices_to_batch(
            {
                start: sums[start : start + SLICE_LENGTH]
                for start in range(0, size, SLICE_LENGTH)
            }
        )

    slices_df = df.mapInArrow(sum_partition, SLICE_SCHEMA)
    if n_tasks is None or (n_tasks - 1) * size > MAX_SURPLUS:
        slices_df = slices_df.repartition("start").mapInArrow(
            lambda batches: [_slices_to_batch(_sum_slices(batches))], SLICE_SCHEMA
        )
    total = np.zeros(size)
    for start, slice_sums in _sum_slices(slices_df.toArrow().to_batches()).items():
        total[start : start + SLICE_LENGTH] = slice_sums
    return total


def _slices_to_batch(slices: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    serialized_slices = pa.array(
        [slice_sums.tobytes() for slice_sums in slices.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(slices), pa.int64()), "amounts": serialized_slices}
    )


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = defaultdict(float)
    with np.errstate(over="ignore", invalid="ignore"):
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["start"]] += np.frombuffer(row["amounts"])
    return sums


def filter_valid_batch_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop invalid rows, marked by a null label, from a batch of ``training_rows`` output."""
    return (
        batch.filter(batch["label"].is_valid()) if batch["label"].null_count else batch
    )


def value_positions(batch: pa.RecordBatch) -> np.ndarray:
    """Return the feature index of each entry in the batch's flattened ``values`` column."""
    lengths = batch["values"].value_lengths().to_numpy()
    feature_indices = np.arange(lengths.sum()) - np.repeat(
        lengths.cumsum() - lengths, lengths
    )
    if "indices" in batch.schema.names:
        is_sparse = batch["indices"].is_valid().to_numpy(zero_copy_only=False)
        feature_indices[np.repeat(is_sparse, lengths)] = (
            batch["indices"].flatten().to_numpy()
        )
    return feature_indices
