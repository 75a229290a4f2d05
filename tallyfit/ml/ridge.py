"""Ridge regression on sparse features, for when held-out accuracy is the goal.

The models minimise the sum of squared errors plus ``penalty`` times the sum of squared coefficients.
Gradient descent converges slowly when feature frequencies are highly skewed, so the conjugate gradient
method is used instead. The ``predict_`` functions take rows with a ``label`` and an ``is_train`` flag, fit
on the training rows only, and add ``pred`` to all rows. Given several penalties, they select one on a
validation split of the training rows.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.vectors import norm, scale, sparse_vector
from tallyfit.ml.cross_products import CrossProducts
from tallyfit.ml.descent import DescentResult, Objective
from tallyfit.ml.estimator import DescentRegressionModel
from tallyfit.ml.features import training_rows
from tallyfit.ml.objectives import GroupedRows, open_objective
from tallyfit.operators.tfidf import Vocabulary
from tallyfit.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

TOLERANCE = 1e-4
VALIDATE_ONE_IN = 5

Penalty = float | Sequence[float]


def solve_ridge(
    objective: Objective,
    penalty: float,
    tolerance: float = TOLERANCE,
    max_steps: int | None = None,
) -> DescentResult:
    """Run conjugate gradient until the relative gradient norm is within ``tolerance``, and report convergence.

    Each step evaluates one gradient and is preconditioned by the features' mean squares, which balances
    frequent and rare features. Exact arithmetic would need at most one step per weight, so ``max_steps``
    defaults to ten times the number of weights.
    """
    weights = np.zeros(objective.width + 1)
    if objective.n_rows == 0:
        return DescentResult(weights, 0, True)
    max_steps = 10 * len(weights) if max_steps is None else max_steps
    shrinkage = np.append(0.0, np.full(objective.width, penalty / objective.n_rows))
    hessian_diag = objective.mean_squares() + shrinkage
    preconditioner = np.divide(
        1.0, hessian_diag, out=np.zeros_like(hessian_diag), where=hessian_diag > 0
    )
    initial_gradient = objective.gradient(weights)
    gradient = initial_gradient
    direction = -preconditioner * initial_gradient
    n_steps = 0
    while not np.linalg.norm(gradient) <= tolerance * np.linalg.norm(initial_gradient):
        if n_steps == max_steps or not np.isfinite(gradient).all():
            return DescentResult(weights, n_steps, False)
        # The gradient is affine in the weights, so this difference gives the Hessian-vector product.
        hessian_product = (
            objective.gradient(direction) - initial_gradient + shrinkage * direction
        )
        scaled_norm_sq = gradient @ (preconditioner * gradient)
        step_size = scaled_norm_sq / (direction @ hessian_product)
        weights = weights + step_size * direction
        gradient = gradient + step_size * hessian_product
        direction = (
            gradient @ (preconditioner * gradient) / scaled_norm_sq * direction
            - preconditioner * gradient
        )
        n_steps += 1
    return DescentResult(weights, n_steps, True)


def choose_penalty(
    train_df: DataFrame,
    width: int,
    penalties: Sequence[float],
    max_steps: int | None = None,
) -> float:
    """Return the penalty with the lowest validation error on an 80/20 split of the ``training_rows`` output.

    Rows are split by content hash, so duplicates land in the same split. Ties go to the largest penalty.
    """
    penalties = sorted(penalties, reverse=True)
    is_validation = F.pmod(F.xxhash64(*train_df.columns), F.lit(VALIDATE_ONE_IN)) == 0
    models = _fit(train_df.filter(~is_validation), width, penalties, max_steps)
    (errors,) = GroupedRows(train_df.filter(is_validation), width).squared_errors(
        models
    )
    log.info(
        "squared validation errors by penalty: %s",
        dict(zip(penalties, errors.tolist())),
    )
    return penalties[np.argmin(errors)]


def _fit(
    train_df: DataFrame, width: int, penalties: Sequence[float], max_steps: int | None
) -> np.ndarray:
    with open_objective(train_df, width) as (objective, _):
        # Steps on precomputed cross products scan no data, so solving to near machine precision is cheap.
        tolerance = 1e-12 if isinstance(objective, CrossProducts) else TOLERANCE
        solutions = [
            solve_ridge(objective, penalty, tolerance, max_steps)
            for penalty in penalties
        ]
    for _, n_steps, converged in solutions:
        if converged:
            log.info("ridge regression converged in %d steps", n_steps)
        else:
            log.warning("ridge regression has not converged after %d steps", n_steps)
    return np.array([solution.weights for solution in solutions])


def predict_from_vectors(
    df: DataFrame,
    features_col: str,
    width: int,
    penalty: Penalty = 0.3,
    max_steps: int | None = None,
) -> DataFrame:
    """Fit a ridge model and replace a column of valid feature vectors with its predictions.

    Logs the number of steps taken, as a warning if the solver did not converge.
    """
    train_df = training_rows(df.filter("is_train"), features_col, "label", width)
    if isinstance(penalty, Sequence):
        penalty = choose_penalty(train_df, width, penalty, max_steps)
    (weights,) = _fit(train_df, width, [penalty], max_steps)
    return (
        DescentRegressionModel(weights, featuresCol=features_col, predictionCol="pred")
        .transform(df)
        .drop(features_col)
    )


def predict_from_terms(
    corpus_df: DataFrame,
    vocabulary_size: int | None = None,
    penalty: Penalty = 3.0,
    unit_length: bool = True,
) -> DataFrame:
    """Fit a ridge model on the training rows' term counts and replace the ``terms`` array with its predictions.

    ``vocabulary_size`` limits the vocabulary to the terms with the highest document frequency. ``unit_length``
    L2-normalises each row's counts so that long documents do not dominate. The other columns must uniquely
    identify a row. Without informative features, the prediction is the mean training label, or 0 if there is none.
    """
    vocabulary = Vocabulary.of(corpus_df.filter("is_train"), vocabulary_size)
    counts_df = vocabulary.count_vectors(corpus_df).withColumn(
        "_length", norm(F.col("counts"))
    )
    values = (
        scale(F.col("counts"), F.try_divide(F.lit(1.0), "_length"))
        if unit_length
        else F.col("counts")
    )
    features = sparse_vector(vocabulary.size, F.col("term_numbers"), values)
    features_df = (
        checkpoint_dataframe(counts_df)
        .withColumn("features", features)
        .drop("term_numbers", "counts", "_length")
    )
    return predict_from_vectors(features_df, "features", vocabulary.size, penalty)
