"""Schema validation checks that fail a job before it reads any data."""

from collections.abc import Iterable

from pyspark.sql.types import DataType, NumericType, StructType

from tallyfit.errors import SchemaError


def column_name(schema: StructType, name: str) -> str:
    """Return a required column's name as it appears in the schema, matching case-insensitively like Spark."""
    matches = [column for column in schema.names if column.lower() == name.lower()]
    if not matches:
        raise SchemaError(
            f"column {name!r} is missing; the input has {', '.join(schema.names)}"
        )
    return name if name in matches else matches[0]


def get_column_type(schema: StructType, name: str) -> DataType:
    """Return the data type of a required column."""
    return schema[column_name(schema, name)].dataType


def require_column_absent(schema: StructType, name: str) -> None:
    """Raise ``SchemaError`` if adding the column ``name`` would overwrite an existing column."""
    if name.lower() in map(str.lower, schema.names):
        raise SchemaError(f"column {name!r} exists already; rename it first")


def require_numeric_columns(schema: StructType, columns: Iterable[str]) -> None:
    """Raise ``SchemaError`` unless all the given columns exist and are numeric."""
    for name in columns:
        actual_type = get_column_type(schema, name)
        if not isinstance(actual_type, NumericType):
            raise SchemaError(
                f"column {name!r} must be numeric, not {actual_type.simpleString()}"
            )


def require_columns(schema: StructType, expected_ddl: str) -> None:
    """Raise ``SchemaError`` unless every column in ``expected_ddl`` exists with the expected type."""
    for field in StructType.fromDDL(expected_ddl):
        actual_type = get_column_type(schema, field.name).simpleString()
        expected_type = field.dataType.simpleString()
        if actual_type != expected_type:
            raise SchemaError(
                f"column {field.name!r} must be {expected_type}, not {actual_type}"
            )
