"""Ordinary least-squares weights and standard errors, computed in one pass over a numeric table.

For integer tables, cross products are exact and the system is solved with rational arithmetic, so rounding
errors cannot affect collinearity detection, perfect-fit detection or the sign of a weight. This is practical
for reports with dozens of features; use gradient descent for wider tables.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyfit.errors import NoTrainingRowsError, SingularFitError
from tallyfit.functions.vectors import quoted
from tallyfit.ml.features import feature_names
from tallyfit.ml.numeric_tables import shifted_products

# Split integers into digits of this many bits so that their products sum exactly in doubles over EXACT_ROWS rows.
DIGIT_BITS = 16
EXACT_ROWS = 2**20
N_POWERS = 2 * (64 // DIGIT_BITS) - 1
# Non-integer features are treated as collinear if their correlation matrix has an eigenvalue below this.
MIN_EIGENVALUE = 1e-12


class Estimate(NamedTuple):
    """A feature's weight and the variance of that estimate."""

    feature: str
    weight: Fraction
    variance: Fraction

    @property
    def std_error(self) -> float:
        """The standard error of the weight."""
        return math.sqrt(self.variance)

    @property
    def t_value(self) -> float | None:
        """The t-statistic of the weight, or None for a perfect fit."""
        return self.weight / self.std_error if self.variance else None


class LeastSquaresResult(NamedTuple):
    """The weight estimates (intercept last) and R-squared, which is None for a constant label."""

    estimates: list[Estimate]
    r_squared: float | None


def least_squares(table: DataFrame, key: str) -> LeastSquaresResult:
    """Regress the last column on all other columns except ``key``, ignoring rows with missing values.

    Requires more complete rows than weights, and no constant or collinear features.
    """
    names = ["intercept", *feature_names(table, key)]
    complete_df = table.dropna(subset=[quoted(name) for name in table.columns]).drop(
        key
    )
    is_integral = all(
        isinstance(field.dataType, IntegralType) for field in complete_df.schema
    )
    matrix = (
        _integer_products(complete_df)
        if is_integral
        else _fractional_products(table, key)
    )
    degrees_of_freedom = matrix[0, 0] - len(names)
    if degrees_of_freedom < 1:
        raise NoTrainingRowsError(
            f"{matrix[0, 0]} complete rows cannot give errors for {len(names)} weights"
        )

    matrix = _sweep(matrix, 0)
    ss_total = matrix[-1, -1]
    for i, name in enumerate(names[1:], 1):
        if matrix[i, i] <= 0:
            raise SingularFitError(
                f"feature {name!r} is constant or follows from the features before it"
            )
        matrix = _sweep(matrix, i)
    ss_residual = max(matrix[-1, -1], 0)
    intercept, *slopes = (
        Estimate(name, matrix[i, -1], -matrix[i, i] * ss_residual / degrees_of_freedom)
        for i, name in enumerate(names)
    )
    return LeastSquaresResult(
        [*slopes, intercept],
        float(1 - ss_residual / ss_total) if ss_total > 0 else None,
    )


def _sweep(matrix: np.ndarray, pivot: int) -> np.ndarray:
    """Apply the sweep operator to add column ``pivot`` to the regression.

    The swept block holds the negated inverse of its cross-product matrix. The label column holds the weights
    of the swept columns, and its last entry is the residual sum of squares.
    """
    slopes = matrix[pivot] / matrix[pivot, pivot]
    swept = matrix - np.outer(matrix[pivot], slopes)
    swept[pivot], swept[:, pivot], swept[pivot, pivot] = (
        slopes,
        slopes,
        -1 / matrix[pivot, pivot],
    )
    return swept


def _integer_products(df: DataFrame) -> np.ndarray:
    """Compute the exact cross-product matrix of ``(1, x, y)`` for integer columns."""
    size = len(df.columns) + 1
    partial_sums_df = df.mapInArrow(
        partial(_sum_digit_products, size), "cell bigint, amount decimal(38,0)"
    )
    matrix = np.full(size * size, Fraction(0))
    for flat_index, total in (
        partial_sums_df.groupBy("cell").agg(F.sum("amount")).collect()
    ):
        power, matrix_index = divmod(flat_index, size * size)
        matrix[matrix_index] += int(total) << DIGIT_BITS * power
    return matrix.reshape(size, size)


def _sum_digit_products(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((N_POWERS, size, size), object)
    for batch in batches:
        rows = np.column_stack([np.ones(len(batch), np.int64), *batch.columns])
        for start in range(0, len(rows), EXACT_ROWS):
            for (i, left), (j, right) in product(
                enumerate(_split_digits(rows[start : start + EXACT_ROWS])), repeat=2
            ):
                sums[i + j] += (left.T @ right).astype(np.int64).astype(object)
    indices = np.flatnonzero(sums)
    yield pa.record_batch(
        {
            "cell": indices,
            "amount": pa.array(sums.ravel()[indices].tolist(), pa.decimal128(38)),
        }
    )


def _split_digits(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield as many base ``2**DIGIT_BITS`` digits as needed, least significant first. Only the last is signed."""
    while values.min() < -(2**DIGIT_BITS) or values.max() > 2**DIGIT_BITS:
        yield (values % 2**DIGIT_BITS).astype(float)
        values = values >> DIGIT_BITS
    yield values.astype(float)


def _fractional_products(table: DataFrame, key: str) -> np.ndarray:
    """Compute cross products in double precision relative to a reference row, then undo the shift exactly."""
    origin, products = shifted_products(table, key)
    covariance = products.covariance()[:-1, :-1]
    stddevs = np.sqrt(np.diag(covariance))
    if (
        not stddevs.all()
        or (
            np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs)) < MIN_EIGENVALUE
        ).any()
    ):
        raise SingularFitError("a feature is constant or follows from the others")
    shift = np.eye(len(origin) + 1)
    shift[1:, 0] = origin
    shift, sums = (
        np.frompyfunc(Fraction, 1, 1)(matrix) for matrix in (shift, products.matrix)
    )
    return shift @ sums @ shift.T
