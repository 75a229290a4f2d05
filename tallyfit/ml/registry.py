"""Load, score and compare pretrained linear models from a ``(model_name, weights)`` registry table."""

from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.errors import ModelNotFoundError, NoTrainingRowsError, TallyfitError
from tallyfit.functions.numbers import numeric_array_literal, round_significant
from tallyfit.functions.vectors import (
    all_finite,
    dot,
    is_valid_vector,
    norm,
    scale,
    with_intercept,
)
from tallyfit.ml.estimator import DescentRegressionModel
from tallyfit.ml.features import Features, training_rows, filter_valid_rows
from tallyfit.ml.losses import loss_columns
from tallyfit.ml.objectives import GroupedRows
from tallyfit.operators.ranking import top_k
from tallyfit.operators.vector_stats import summarize_vectors
from tallyfit.sources.tables import create_local_dataframe

# Up to this many weights in total, prediction expressions are unrolled for Spark's code generation.
MAX_UNROLLED_WEIGHTS = 128
RANKING_DIGITS = 9


class ModelSet(NamedTuple):
    """Named models with one row of ``weights`` each, intercept first."""

    names: list[str]
    weights: np.ndarray

    @property
    def width(self) -> int:
        """The number of features."""
        return self.weights.shape[1] - 1


def load_valid_models(
    registry_df: DataFrame, width: int, max_weights: int = 2**22
) -> ModelSet:
    """Load the models that have an intercept and ``width`` coefficients, all finite.

    The models are sent to every task, so loading multiple models with more than ``max_weights`` weights
    in total (8 bytes each) raises an error.
    """
    max_models = max(max_weights // (width + 1), 1)
    valid_df = registry_df.filter(is_valid_vector(F.col("weights"), width + 1)).select(
        "model_name", "weights"
    )
    model_rows = sorted(valid_df.take(max_models + 1))
    if len(model_rows) > max_models:
        raise TallyfitError(
            f"the registry holds more than {max_models} models; select fewer or raise max_weights"
        )
    if not model_rows:
        raise ModelNotFoundError(f"no model has {width + 1} finite weights")
    return ModelSet(
        [row.model_name for row in model_rows],
        np.array([row.weights for row in model_rows]),
    )


def load_model_by_name(
    registry_df: DataFrame, name: str, width: int, **params: Any
) -> DescentRegressionModel:
    """Load the valid model called ``name`` with the given Spark ML parameters."""
    models = load_valid_models(registry_df.filter(F.col("model_name") == name), width)
    return DescentRegressionModel(models.weights[0], **params)


def score_with_ensemble(
    df: DataFrame, features_col: str, models: ModelSet
) -> DataFrame:
    """Score valid rows with all models, adding the mean ``pred``, ``min_pred``, ``max_pred`` and ``n_models``."""
    features = Features.of(df, features_col)
    ensemble_cols = {
        "pred": features.score((models.weights / len(models.names)).sum(axis=0)),
        "min_pred": F.array_min("_predictions"),
        "max_pred": F.array_max("_predictions"),
        "n_models": F.lit(len(models.names)).cast("bigint"),
    }
    scored_df = filter_valid_rows(df, features_col, models.width).withColumn(
        "_predictions", _predictions(features, models)
    )
    return scored_df.withColumns(ensemble_cols).drop("_predictions")


def _predictions(features: Features, models: ModelSet) -> Column:
    if models.weights.size <= MAX_UNROLLED_WEIGHTS or features.indices is not None:
        return F.array(*[features.score(weights) for weights in models.weights])
    length = models.width + 1
    flat_weights = numeric_array_literal(models.weights.ravel())
    starts = F.sequence(F.lit(1), F.lit(models.weights.size), F.lit(length))
    return F.transform(
        starts,
        lambda start: dot(
            with_intercept(features.values), F.slice(flat_weights, start, length)
        ),
    )


def mean_predictions(
    registry_df: DataFrame, points_df: DataFrame, features_col: str
) -> DataFrame:
    """Add each model's ``n_points`` and ``mean_pred`` over the finite feature arrays that match its width.

    ``mean_pred`` is null if none match. A linear model's mean prediction equals its prediction for the mean
    vector, so one pass that averages the vectors by length covers all models and avoids a cross join.
    """
    vectors = with_intercept(F.col(features_col).cast("array<double>"))
    valid_df = points_df.filter(all_finite(F.col(features_col))).select(
        vectors.alias("z"), F.size(vectors).alias("length")
    )
    weights_df = registry_df.select(
        "model_name", F.size("weights").alias("length"), F.posexplode("weights")
    )
    joined_df = weights_df.join(
        summarize_vectors(valid_df, "z", ["length"]), ["length", "pos"]
    )
    scores_df = joined_df.groupBy("model_name").agg(
        F.max("n_rows").alias("n_points"),
        F.sum(F.col("col") * F.col("mean_value")).alias("mean_pred"),
    )
    return registry_df.join(scores_df, "model_name", "left").fillna({"n_points": 0})


def rank_models(
    df: DataFrame, features_col: str, label_col: str, models: ModelSet
) -> DataFrame:
    """Evaluate all models in one pass and return ``(model_name, place, n_rows, root_l2, rmse)``, lowest RMSE first."""
    grouped_rows = GroupedRows(
        training_rows(df, features_col, label_col, models.width), models.width
    )
    if grouped_rows.sizes[0] == 0:
        raise NoTrainingRowsError("there is no usable row to compare the models on")
    errors = grouped_rows.squared_errors(models.weights)[0]
    errors_df = create_local_dataframe(
        df.sparkSession, zip(models.names, errors), "model_name string, error double"
    )
    n_rows = F.lit(grouped_rows.sizes[0]).cast("bigint")
    losses_df = errors_df.select(
        "model_name", n_rows.alias("n_rows"), *loss_columns(F.col("error"), n_rows)
    )
    ranked_df = top_k(
        losses_df,
        [round_significant(F.col("rmse"), RANKING_DIGITS), "model_name"],
        len(models.names),
    )
    return ranked_df.select("model_name", "place", "n_rows", "root_l2", "rmse")


def with_gradients(
    df: DataFrame, features_col: str, label_col: str, model: DescentRegressionModel
) -> DataFrame:
    """Return valid rows with ``residual``, ``gradient`` and ``grad_norm`` added. Features must be an array column."""
    features = Features.of(df, features_col)
    return (
        filter_valid_rows(df, features_col, len(model.coefficients), label_col)
        .withColumn("residual", features.score(model.weights) - F.col(label_col))
        .withColumn(
            "gradient", scale(with_intercept(features.values), F.col("residual"))
        )
        .withColumn("grad_norm", norm(F.col("gradient")))
    )
