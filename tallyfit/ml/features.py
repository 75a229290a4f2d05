"""A common interface to the three feature column types, and row validation for training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from tallyfit.errors import SchemaError
from tallyfit.functions.numbers import is_finite
from tallyfit.functions.vectors import (
    all_finite,
    assemble,
    quoted,
    sparse_weighted_sum,
    weighted_sum,
)
from tallyfit.sources.schemas import (
    get_column_type,
    require_column_absent,
    require_numeric_columns,
)


@dataclass(frozen=True)
class Features:
    """Column expressions for the components of a numeric array, ML vector or ``sparse_vector`` struct.

    ``indices`` is None for arrays, and evaluates to null for dense rows of an ML vector column.
    """

    size: Column
    values: Column
    indices: Column | None = None
    has_bad_positions: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, features_col: str) -> "Features":
        """Unpack ``features_col``, raising ``SchemaError`` if its type is unsupported."""
        data_type = require_features(df.schema, features_col)
        column = F.col(features_col)
        if isinstance(data_type, ArrayType):
            return cls(F.array_size(column), column.cast("array<double>"))
        if isinstance(data_type, VectorUDT):
            struct = F.unwrap_udt(column)
            return cls(
                F.coalesce(struct["size"], F.array_size(struct["values"])),
                struct["values"],
                struct["indices"],
            )
        values = column["values"].cast("array<double>")
        indices = column["indices"].cast("array<int>")
        return cls(
            column["size"],
            values,
            indices,
            ~_are_valid_indices(indices, values, column["size"]),
        )

    def flaw(self, width: int | None) -> Column:
        """Return the first validation failure for a vector of expected length ``width``, or null if it is valid."""
        reason = (
            F.when(self.values.isNull(), "no_features")
            .when(~self.size.eqNullSafe(width), "wrong_length")
            .when(~all_finite(self.values), "bad_feature")
        )
        return (
            reason
            if self.has_bad_positions is None
            else reason.when(self.has_bad_positions, "bad_position")
        )

    def score(self, weights: Sequence[float]) -> Column:
        """Return the prediction of a linear model, where ``weights[0]`` is the intercept."""
        dot_product = weighted_sum(self.values, weights[1:])
        if self.indices is not None:
            sparse_dot_product = sparse_weighted_sum(
                self.indices, self.values, weights[1:]
            )
            dot_product = F.when(self.indices.isNull(), dot_product).otherwise(
                sparse_dot_product
            )
        return float(weights[0]) + dot_product


def _are_valid_indices(indices: Column, values: Column, size: Column) -> Column:
    """Check that there is one index per value and that the indices are strictly increasing and in bounds."""
    is_increasing = indices == F.array_distinct(F.sort_array(indices))
    in_range = (F.get(indices, 0) >= 0) & (F.array_max(indices) < size)
    lengths_match = F.array_size(indices) == F.array_size(values)
    return (
        lengths_match & ((F.size(indices) == 0) | (is_increasing & in_range))
    ).eqNullSafe(True)


def require_features(schema: StructType, features_col: str) -> DataType:
    """Validate that the column is an ML vector, numeric array or ``sparse_vector`` struct, and return its type."""
    data_type = get_column_type(schema, features_col)
    is_array = isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    )
    is_sparse = isinstance(data_type, StructType) and data_type.names == [
        "size",
        "indices",
        "values",
    ]
    if not (is_array or is_sparse or isinstance(data_type, VectorUDT)):
        raise SchemaError(
            f"column {features_col!r} must be a vector or a numeric array, not {data_type.simpleString()}"
        )
    return data_type


def most_common_width(df: DataFrame, features_col: str) -> int | None:
    """Return the most frequent vector length (the smallest on ties), or None if there are no vectors."""
    sizes_df = df.select(Features.of(df, features_col).size.alias("size")).dropna()
    most_common = (
        sizes_df.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    )
    return most_common["size"] if most_common else None


def invalid_row_reason(
    df: DataFrame, features_col: str, width: int | None, label_col: str | None = None
) -> Column:
    """Return the first validation failure in a row's features and optional label, or null if the row is valid."""
    reason = Features.of(df, features_col).flaw(width)
    if label_col is None:
        return reason
    require_numeric_columns(df.schema, [label_col])
    return reason.when(F.col(label_col).isNull(), "no_label").when(
        ~is_finite(F.col(label_col)), "bad_label"
    )


def flag_invalid_rows(
    df: DataFrame, features_col: str, width: int | None, label_col: str | None = None
) -> DataFrame:
    """Add a ``reason`` column with each row's first validation failure, or null for valid rows."""
    require_column_absent(df.schema, "reason")
    return df.withColumn(
        "reason", invalid_row_reason(df, features_col, width, label_col)
    )


def filter_valid_rows(
    df: DataFrame, features_col: str, width: int | None, label_col: str | None = None
) -> DataFrame:
    """Return the rows that pass validation."""
    return df.filter(invalid_row_reason(df, features_col, width, label_col).isNull())


def training_rows(
    df: DataFrame,
    features_col: str,
    label_col: str,
    width: int,
    group: Column | None = None,
) -> DataFrame:
    """Select ``group``, ``label``, ``values`` and, if present, ``indices``. Invalid rows get a null label."""
    features = Features.of(df, features_col)
    is_valid = invalid_row_reason(df, features_col, width, label_col).isNull()
    columns = [
        (F.lit(0) if group is None else group).alias("group"),
        F.when(is_valid, F.col(label_col).cast("double")).alias("label"),
        features.values.alias("values"),
    ]
    return df.select(
        columns
        if features.indices is None
        else [*columns, features.indices.alias("indices")]
    )


def feature_names(table: DataFrame, key: str) -> list[str]:
    """Return all column names except the key and the label, which is the last non-key column."""
    return [name for name in table.columns if name != key][:-1]


def design_matrix(table: DataFrame, key: str) -> DataFrame:
    """Drop rows with missing values from a numeric table and assemble ``(key, features, label)``."""
    require_numeric_columns(table.schema, table.columns)
    *feature_cols, label_col = [name for name in table.columns if name != key]
    complete_df = table.dropna(subset=[quoted(name) for name in table.columns])
    return complete_df.select(
        key, assemble(feature_cols), F.col(quoted(label_col)).cast("double")
    ).toDF(key, "features", "label")
