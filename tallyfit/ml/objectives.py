"""Selection of the gradient computation strategy by feature count. Both strategies produce the same updates."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.ml.cross_products import CrossProducts, cross_products, squared_errors
from tallyfit.ml.descent import Objective, Schedule, run_descent_steps
from tallyfit.ml.wide_rows import WideRows, pack_sparse_blocks
from tallyfit.sources.scratch import checkpoint_dataframe

# Above this many features, the cross-product matrix costs more than scanning the data once per step.
MAX_NARROW_WIDTH = 1024


@contextmanager
def open_objective(rows: DataFrame, width: int) -> Iterator[tuple[Objective, int]]:
    """Yield the training objective and the invalid row count for the output of ``training_rows``.

    Narrow data is aggregated into cross products in one pass. Wide data stays cached until the context exits,
    and lost partitions are recomputed from lineage.
    """
    if width <= MAX_NARROW_WIDTH:
        (products,), n_invalid = cross_products(rows, width)
        yield products, n_invalid
        return
    blocks_df = pack_sparse_blocks(rows).persist()
    try:
        wide_rows = WideRows.of(blocks_df, width)
        yield wide_rows, wide_rows.n_flawed
    finally:
        blocks_df.unpersist()


class GroupedRows:
    """Trains and evaluates multiple models on ``training_rows`` output of any width, with zero-based group IDs.

    Narrow data is scanned once. Wide data is checkpointed, and all models share one scan per step.
    """

    def __init__(self, rows: DataFrame, width: int, n_groups: int = 1):
        self._rows = rows
        self._width = width
        self._wide = None
        if width <= MAX_NARROW_WIDTH:
            self._products, self.n_flawed = cross_products(rows, width, n_groups)
            self.sizes = [products.n_rows for products in self._products]
        else:
            self._wide = WideRows.of(
                checkpoint_dataframe(pack_sparse_blocks(rows)), width, n_groups
            )
            self.sizes, self.n_flawed = self._wide.sizes.tolist(), self._wide.n_flawed

    def fit(
        self, trains_on: np.ndarray, schedule: Schedule, start: np.ndarray | None = None
    ) -> np.ndarray:
        """Fit one weight vector per row of ``trains_on``, a ``[model, group]`` mask of the groups to train on."""
        start = np.zeros((len(trains_on), self._width + 1)) if start is None else start
        if self._wide:
            return run_descent_steps(
                partial(self._wide.gradients, trains_on=trains_on), schedule, start
            ).weights
        objectives = [
            CrossProducts(
                sum(self._products[group].matrix for group in np.flatnonzero(mask))
            )
            for mask in trains_on
        ]
        return np.array(
            [
                run_descent_steps(objective.gradient, schedule, initial_weights).weights
                for objective, initial_weights in zip(objectives, start)
            ]
        )

    def squared_errors(self, models: np.ndarray) -> np.ndarray:
        """Compute the sum of squared errors for each ``[group, model]`` pair in at most one pass."""
        if not len(models):
            return np.zeros((len(self.sizes), 0))
        return (
            self._wide.squared_errors(models)
            if self._wide
            else squared_errors(self._rows, self._products, models)
        )
