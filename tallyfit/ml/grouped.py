"""Parallel training of small models: one per group, or one per period over an expanding window."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.ml.cross_products import product_sums
from tallyfit.ml.descent import Schedule, run_vectorized_descent
from tallyfit.ml.features import filter_valid_rows


def group_products(
    df: DataFrame,
    group_cols: Sequence[str],
    features_col: str,
    label_col: str,
    width: int,
) -> DataFrame:
    """Aggregate each group's valid rows into a cross-product matrix, ``products``.

    Supports batch or streaming input with narrow feature arrays. This is a regular aggregation, so partial
    aggregation distributes skewed groups across tasks.
    """
    sums = product_sums(
        F.col(features_col).cast("array<double>"),
        F.col(label_col).cast("double"),
        width,
    )
    return (
        filter_valid_rows(df, features_col, width, label_col)
        .groupBy(*group_cols)
        .agg(sums.alias("products"))
    )


def cumulative_products(
    products_df: DataFrame, period_col: str, width: int
) -> DataFrame:
    """Replace ``products`` with its element-wise cumulative sum over calendar periods."""
    window = Window.orderBy(period_col)
    indices = range(width + 2)
    sums = [
        F.array(*[F.sum(F.col("products")[i][j]).over(window) for j in indices])
        for i in indices
    ]
    return products_df.withColumn("products", F.array(*sums))


def fit_per_group(products_df: DataFrame, width: int, schedule: Schedule) -> DataFrame:
    """Replace each row's ``products`` with ``n_rows`` and fitted ``weights``, which are null if training diverged."""

    @F.arrow_udf("array<double>")
    def fit_weights(products: pa.Array) -> pa.Array:
        matrices = (
            products.flatten().flatten().to_numpy().reshape(-1, width + 2, width + 2)
        )
        weights = run_vectorized_descent(matrices, schedule)
        offsets = np.arange(0, weights.size + 1, width + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, weights.ravel(), mask=pa.array(~np.isfinite(weights).all(axis=1))
        )

    n_rows = F.col("products")[0][0].cast("bigint")
    return products_df.withColumns(
        {"n_rows": n_rows, "weights": fit_weights("products")}
    ).drop("products")


def unpack_weights(models_df: DataFrame, width: int) -> DataFrame:
    """Expand the ``weights`` array into the columns ``intercept``, ``w1``, ``w2`` and so on."""
    names = ["intercept", *(f"w{i}" for i in range(1, width + 1))]
    return models_df.withColumns(
        {name: F.col("weights")[i] for i, name in enumerate(names)}
    ).drop("weights")
