"""Arithmetic on vectors stored as arrays of doubles."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfit.functions.numbers import numeric_array_literal

# Dot products up to this width are unrolled so that they stay eligible for codegen.
MAX_UNROLLED_WIDTH = 32
# Larger literals would bloat the query plan, so the weights are shipped to tasks as a NumPy array instead.
MAX_LITERAL_WIDTH = 2**16


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it can be a keyword or contain dots."""
    return "`" + name.replace("`", "``") + "`"


def assemble(columns: Sequence[str]) -> Column:
    """Assemble numeric columns into one vector."""
    elements = ", ".join(f"double({quoted(name)})" for name in columns)
    return F.expr(f"array({elements})").cast("array<double>")


def with_intercept(vector: Column, first: bool = True) -> Column:
    """Prepend a constant intercept feature of 1, or append it if ``first`` is false."""
    return (
        F.concat(F.array(F.lit(1.0)), vector)
        if first
        else F.concat(vector, F.array(F.lit(1.0)))
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector as a plain struct, which estimators and models accept as a feature column."""
    return F.struct(
        F.lit(size).alias("size"), indices.alias("indices"), values.alias("values")
    )


def all_finite(vector: Column) -> Column:
    """Check whether the vector is non-null and has no null, NaN or infinite elements."""
    # When there is no match, array_contains returns null rather than false if the array is null or contains a null.
    has_no_nulls = F.array_contains(vector, math.inf).eqNullSafe(False)
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return has_no_nulls & ((F.size(vector) == 0) | is_bounded)


def is_valid_vector(vector: Column, width: int) -> Column:
    """Check whether the vector has exactly ``width`` elements, all finite."""
    return all_finite(vector) & (F.size(vector) == width)


def total(vector: Column) -> Column:
    """Return the sum of the elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def scale(vector: Column, factor: Column | float) -> Column:
    """Multiply every element by ``factor``."""
    return F.transform(vector, lambda x: x * factor)


def add(left: Column, right: Column) -> Column:
    """Return the element-wise sum."""
    return F.zip_with(left, right, lambda a, b: a + b)


def subtract(left: Column, right: Column) -> Column:
    """Return the element-wise difference."""
    return F.zip_with(left, right, lambda a, b: a - b)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two vectors, or null if their lengths differ."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def norm(vector: Column) -> Column:
    """Return the L2 norm, using ``hypot`` to avoid overflow from squaring large elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def weighted_sum(vector: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of a vector and a constant weight vector of the same length."""
    if len(weights) > MAX_LITERAL_WIDTH:
        indices = F.when(
            F.size(vector) == len(weights), F.sequence(F.lit(0), F.size(vector) - 1)
        )
        return sparse_weighted_sum(indices, vector, weights)
    if len(weights) > MAX_UNROLLED_WIDTH:
        return dot(vector, numeric_array_literal(weights))
    products = (F.get(vector, i) * float(weight) for i, weight in enumerate(weights))
    return reduce(operator.add, products, F.lit(0.0))


def sparse_weighted_sum(
    indices: Column, values: Column, weights: Sequence[float]
) -> Column:
    """Return the dot product of a sparse vector and constant weights, using only the stored entries.

    The result is null if the arrays differ in length or contain a null, or if an index is out of bounds.
    """
    if len(weights) > MAX_LITERAL_WIDTH:
        return _weighted_sum_in_arrow(
            F.arrays_zip(indices.alias("index"), values.alias("value")), weights
        )
    weight_array = numeric_array_literal(weights)
    return total(
        F.zip_with(
            indices, values, lambda index, value: F.get(weight_array, index) * value
        )
    )


def _weighted_sum_in_arrow(entries: Column, weights: Sequence[float]) -> Column:
    weight_array = np.array(weights, float)

    def compute_weighted_sums(vectors: pa.Array) -> pa.Array:
        indices, values = (
            field.to_numpy(zero_copy_only=False)
            for field in vectors.flatten().flatten()
        )
        row_ids = np.repeat(
            np.arange(len(vectors)), vectors.value_lengths().fill_null(0)
        )
        valid = (
            (indices >= 0)
            & (indices < len(weight_array))
            & np.array(vectors.flatten().field("value").is_valid())
        )
        sums = np.bincount(
            row_ids[valid],
            weight_array[indices[valid].astype(int)] * values[valid],
            len(vectors),
        )
        null_mask = np.array(vectors.is_null()) | (
            np.bincount(row_ids[~valid], minlength=len(vectors)) > 0
        )
        return pa.array(sums, pa.float64(), mask=null_mask)

    return F.arrow_udf(compute_weighted_sums, "double")(
        entries.cast("array<struct<index: int, value: double>>")
    )
