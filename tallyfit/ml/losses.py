"""Regression losses and utilities for joining predictions to labels.

Two losses are reported: ``rmse`` and ``root_l2``, the square root of the L2 norm of the residuals.
The latter is the fourth root of the sum of squared errors and grows with the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numbers import is_finite
from tallyfit.operators.ranking import get_max_row


def loss_columns(squared_error: Column, n_rows: Column) -> list[Column]:
    """Build the ``root_l2`` and ``rmse`` columns from a sum of squared residuals and a row count."""
    return [
        F.sqrt(F.sqrt(squared_error)).alias("root_l2"),
        F.sqrt(squared_error / n_rows).alias("rmse"),
    ]


def compute_losses(squared_error: float, n_rows: int) -> tuple[float, float]:
    """Compute ``(root_l2, rmse)`` from a scalar sum of squared residuals and a row count."""
    return math.sqrt(math.sqrt(squared_error)), math.sqrt(squared_error / n_rows)


def regression_losses(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``root_l2`` and ``rmse`` per group, ignoring rows with a null ``pred`` or ``label``."""
    residual = F.col("pred") - F.col("label")
    n_rows = F.count(residual)
    return scored_df.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"), *loss_columns(F.sum(residual * residual), n_rows)
    )


def residual_summary(
    scored_df: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Compute the row count, mean residual (``pred - label``), RMSE and maximum absolute residual per group."""
    residual = F.col("pred") - F.col("label")
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.avg(residual).alias("mean_residual"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
        F.max(F.abs(residual)).alias("max_abs_residual"),
    )


def latest_scores_with_labels(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each scorer's latest finite ``pred`` per ``row_id``, with its ``label`` or null if unmatched.

    Scores are deduplicated before the join so that frequently scored rows do not cause skew.
    """
    finite_df = scores_df.filter(is_finite(F.col("pred"))).select(
        "scorer", "row_id", "scored_at", "score_id", "pred"
    )
    latest_df = get_max_row(
        finite_df, by=["scored_at", "score_id"], groups=["row_id", "scorer"]
    )
    return latest_df.join(labels_df, "row_id", "left").select(
        "scorer", "row_id", "label", "pred"
    )
