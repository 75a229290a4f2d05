"""Single-model training and diagnostics for an all-numeric table with a key and the label in its last column.

Rows with missing values are dropped. Each function scans the table once, except that training on more than 1024
features takes one pass per step. Covariances and least squares need memory quadratic in the number of columns.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.errors import NoTrainingRowsError, InvalidRowsError
from tallyfit.functions.numbers import numeric_array_literal
from tallyfit.functions.vectors import subtract
from tallyfit.ml.cross_products import CrossProducts, cross_products, squared_errors
from tallyfit.ml.descent import Schedule, run_gradient_descent
from tallyfit.ml.estimator import DescentRegressionModel
from tallyfit.ml.features import design_matrix, feature_names, training_rows
from tallyfit.ml.objectives import MAX_NARROW_WIDTH, GroupedRows
from tallyfit.sources.tables import create_local_dataframe

COVARIANCE_SCHEMA = (
    "column_a string, column_b string, covariance double, correlation double"
)
GAP_SCHEMA = "epochs int, rmse double, optimum_rmse double, distance_to_optimum double"


class StandardizedFit(NamedTuple):
    """The weights for standardized features (intercept first) and the equivalent model on the original scale."""

    scaled_weights: np.ndarray
    model: DescentRegressionModel


def table_products(table: DataFrame, key: str) -> CrossProducts:
    """Compute the cross products of the table's features and label."""
    return _products(design_matrix(table, key), len(feature_names(table, key)))


def fit_table(
    table: DataFrame, key: str, epochs: int, lr: float
) -> DescentRegressionModel:
    """Fit a model on the unscaled features for a fixed number of epochs."""
    weights = _fit(
        design_matrix(table, key),
        len(feature_names(table, key)),
        Schedule.of_epochs(epochs, lr),
    )
    return DescentRegressionModel(weights, predictionCol="pred")


def optimum_gaps(
    table: DataFrame, key: str, epoch_counts: Sequence[int], lr: float
) -> DataFrame:
    """Compare gradient descent with the least-squares solution at each epoch count, by RMSE and weight distance."""
    width = len(feature_names(table, key))
    design_df = design_matrix(table, key)
    products = _products(design_df, width)
    optimum = products.least_squares()
    models = [
        run_gradient_descent(products, Schedule.of_epochs(epochs, lr)).weights
        for epochs in epoch_counts
    ]
    errors = squared_errors(
        training_rows(design_df, "features", "label", width),
        [products],
        np.array([*models, optimum]),
    )
    *losses, optimum_loss = np.sqrt(errors[0] / products.n_rows)
    rows = [
        (epochs, loss, optimum_loss, np.linalg.norm(weights - optimum))
        for epochs, loss, weights in zip(epoch_counts, losses, models, strict=True)
    ]
    return create_local_dataframe(table.sparkSession, rows, GAP_SCHEMA)


def fit_standardized(
    table: DataFrame, key: str, epochs: int, lr: float
) -> StandardizedFit:
    """Fit on features scaled to zero mean and unit variance. Constant features become 0 and get zero weight.

    Standardization is linear, so for narrow tables it is applied to the cross products instead of the rows.
    """
    fit_fn = (
        _fit_standardized_from_products
        if len(feature_names(table, key)) <= MAX_NARROW_WIDTH
        else _fit_standardized_from_rows
    )
    means, factors, scaled_weights = fit_fn(table, key, Schedule.of_epochs(epochs, lr))
    coefficients = scaled_weights[1:] * factors
    intercept = scaled_weights[0] - coefficients @ means
    model = DescentRegressionModel.from_coefficients(
        coefficients, intercept, predictionCol="pred"
    )
    return StandardizedFit(scaled_weights, model)


def _fit_standardized_from_products(
    table: DataFrame, key: str, schedule: Schedule
) -> tuple[np.ndarray, ...]:
    means, covariance = _means_and_covariance(table, key)
    factors = _scaling_factors(np.diag(covariance)[:-1])
    factors_with_label = np.append(factors, 1.0)
    scaled_means = np.concatenate([[1.0], np.zeros_like(factors), means[-1:]])
    mean_products = np.outer(scaled_means, scaled_means)
    mean_products[1:, 1:] += covariance * np.outer(
        factors_with_label, factors_with_label
    )
    return (
        means[:-1],
        factors,
        run_gradient_descent(CrossProducts(mean_products), schedule).weights,
    )


def _fit_standardized_from_rows(
    table: DataFrame, key: str, schedule: Schedule
) -> tuple[np.ndarray, ...]:
    design_df = design_matrix(table, key)
    stats = (
        design_df.select(F.posexplode("features"))
        .groupBy("pos")
        .agg(F.avg("col"), F.var_pop("col"))
        .collect()
    )
    _require_valid_rows(len(stats), n_flawed=0)
    _, means, variances = np.array(sorted(stats)).T
    factors = _scaling_factors(variances)
    scaled_features = F.zip_with(
        subtract(F.col("features"), numeric_array_literal(means)),
        numeric_array_literal(factors),
        lambda a, b: a * b,
    )
    return (
        means,
        factors,
        _fit(design_df.withColumn("features", scaled_features), len(means), schedule),
    )


def _scaling_factors(variances: np.ndarray) -> np.ndarray:
    return np.divide(
        1.0, np.sqrt(variances), out=np.zeros_like(variances), where=variances > 0
    )


def column_covariances(table: DataFrame, key: str) -> DataFrame:
    """Return ``(column_a, column_b, covariance, correlation)`` for every pair of non-key columns, in table order.

    Uses the population covariance. The correlation is null if either column is constant.
    """
    names = [name for name in table.columns if name != key]
    _, covariance = _means_and_covariance(table, key)
    scales = np.sqrt(np.outer(np.diag(covariance), np.diag(covariance)))
    rows = [
        (
            names[i],
            names[j],
            covariance[i, j],
            covariance[i, j] / scales[i, j] if scales[i, j] > 0 else None,
        )
        for i, j in combinations_with_replacement(range(len(names)), 2)
    ]
    return create_local_dataframe(table.sparkSession, rows, COVARIANCE_SCHEMA)


def _means_and_covariance(table: DataFrame, key: str) -> tuple[np.ndarray, np.ndarray]:
    origin, products = shifted_products(table, key)
    return origin + products.means(), products.covariance()


def shifted_products(table: DataFrame, key: str) -> tuple[np.ndarray, CrossProducts]:
    """Return a reference row and the cross products of the data after subtracting that row.

    The shift avoids precision loss from large offsets and makes constant columns exactly zero.
    """
    design_df = design_matrix(table, key)
    origin = design_df.first()
    if origin is None:
        raise NoTrainingRowsError("the table has no complete row")
    shifted_df = design_df.select(
        F.array(
            *[F.col("features")[i] - value for i, value in enumerate(origin.features)]
        ).alias("features"),
        (F.col("label") - origin.label).alias("label"),
    )
    return np.append(origin.features, origin.label), _products(
        shifted_df, len(origin.features)
    )


def _products(design_df: DataFrame, width: int) -> CrossProducts:
    (products,), n_invalid = cross_products(
        training_rows(design_df, "features", "label", width), width
    )
    _require_valid_rows(products.n_rows, n_invalid)
    return products


def _fit(design_df: DataFrame, width: int, schedule: Schedule) -> np.ndarray:
    grouped_rows = GroupedRows(
        training_rows(design_df, "features", "label", width), width
    )
    _require_valid_rows(grouped_rows.sizes[0], grouped_rows.n_flawed)
    return grouped_rows.fit(np.ones((1, 1), bool), schedule)[0]


def _require_valid_rows(n_rows: int, n_flawed: int) -> None:
    if n_flawed:
        raise InvalidRowsError(f"{n_flawed} rows hold values that are not finite")
    if n_rows == 0:
        raise NoTrainingRowsError("the table has no complete row")
