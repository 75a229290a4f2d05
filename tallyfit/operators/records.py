"""A strict reader for quoted, multiline CSV that parallelises within each file.

Whether a line starts inside a quoted field depends only on how many preceding lines in the file have an
odd number of quotes. That count is a running total, so no file has to be read sequentially by one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.csv_fields import (
    QUOTE,
    field_value,
    has_odd_quotes,
    parse_header,
    header_position,
    split_raw_fields,
)
from tallyfit.operators.file_lines import attach_header, get_file_headers
from tallyfit.operators.joins import join_skewed_lookup
from tallyfit.operators.ordering import add_preceding_aggregates
from tallyfit.sources.scratch import materialize_scratch_table

UNCLOSED_QUOTE = "unclosed_quote"
STRAY_QUOTE = "stray_quote"
WRONG_FIELD_COUNT = "wrong_field_count"

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
COLUMN_TYPES = ("int", "bigint", "double", "string")


def read_records(lines_df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Assemble the ``(file_id, line_id, line)`` rows after each file's header into CSV records.

    A valid record becomes one row with a null ``reason``, its ``text``, its raw ``fields``, and the unquoted
    ``columns`` in the ``values`` struct; ``record_id`` and ``line_id`` come from its first line. Malformed
    records are never assembled, because a stray quote can make one span most of a file. Each of their lines
    is returned as a separate row with the rejection ``reason``.
    """
    marked_df = materialize_scratch_table(
        _mark_record_boundaries(lines_df, columns), partition_by=["alone"]
    )
    passthrough_cols = [
        "file_id",
        "record_id",
        "repeats_header",
        "width",
        *_position_columns(columns),
    ]
    single_line_df = marked_df.filter("alone").select(
        *passthrough_cols, "line_id", "text"
    )

    validated_df = _validate_multiline_records(marked_df.filter(~F.col("alone")))
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "text")))["text"]
    multiline_df = (
        validated_df.filter(F.col("reason").isNull())
        .withColumn("repeats_header", F.lit(False))
        .groupBy(*passthrough_cols)
        .agg(
            F.min("line_id").alias("line_id"),
            F.array_join(sorted_lines, "\n").alias("text"),
        )
    )
    rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
        *single_line_df.columns, "reason"
    )

    fields = F.col("fields")
    values = [
        field_value(F.try_element_at(fields, position_col)).alias(name)
        for name, position_col in zip(columns, _position_columns(columns), strict=True)
    ]
    return (
        single_line_df.unionByName(multiline_df)
        .withColumn("fields", split_raw_fields(F.col("text")))
        .withColumns(
            {
                "reason": _rejection_reason(fields.isNotNull(), F.size(fields)),
                "values": F.struct(*values),
            }
        )
        .unionByName(rejected_df, allowMissingColumns=True)
        .drop("width", *_position_columns(columns))
    )


def _position_columns(columns: Sequence[str]) -> list[str]:
    return [f"position_{i}" for i in range(len(columns))]


def _mark_record_boundaries(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each line a ``record_id`` and flag whether it starts or ends inside a quoted field."""

    def parse_layout(header: Column) -> dict[str, Column]:
        positions = (header_position(header, name) for name in columns)
        return {
            "width": F.size(parse_header(header)),
            **dict(zip(_position_columns(columns), positions)),
        }

    body_df = (
        attach_header(lines_df, parse_layout)
        .filter(F.col("line_id") != F.col("header_id"))
        .withColumns(
            {
                "odd": has_odd_quotes(F.col("line")),
                "repeats_header": F.col("line") == F.col("header"),
            }
        )
        .withColumnRenamed("line", "text")
        .drop("header", "header_id")
    )
    is_odd = F.col("odd")
    quote_state_df = add_preceding_aggregates(
        body_df,
        "file_id",
        "line_id",
        {"odd_lines": is_odd.cast("bigint")},
        {"opener": F.when(is_odd, F.col("line_id"))},
    )
    starts_in_quotes = F.col("odd_lines").bitwiseAND(1) == 1
    boundary_cols = {
        "record_id": F.when(starts_in_quotes, F.col("opener")).otherwise(
            F.col("line_id")
        ),
        "starts_inside": starts_in_quotes,
        "ends_inside": starts_in_quotes != is_odd,
        "alone": ~starts_in_quotes & ~is_odd,
    }
    return quote_state_df.withColumns(boundary_cols).drop("odd", "odd_lines", "opener")


def _validate_multiline_records(marked_df: DataFrame) -> DataFrame:
    """Add each record's rejection ``reason`` to its lines. Balancing quotes lets each line be checked independently."""
    prefix, suffix = (
        F.when(F.col(flag), QUOTE).otherwise("")
        for flag in ("starts_inside", "ends_inside")
    )
    n_separators = F.array_size(split_raw_fields(F.concat(prefix, "text", suffix))) - 1
    record_stats_df = (
        marked_df.withColumn("separators", n_separators)
        .groupBy("file_id", "record_id", "width")
        .agg(
            F.bool_and("ends_inside").alias("unclosed"),
            F.bool_and(F.col("separators").isNotNull()).alias("well_quoted"),
            (F.sum("separators") + 1).alias("n_fields"),
            F.count("*").alias("n_lines"),
        )
    )
    reason = F.when(F.col("unclosed"), UNCLOSED_QUOTE).otherwise(
        _rejection_reason(F.col("well_quoted"), F.col("n_fields"))
    )
    reasons_df = record_stats_df.select(
        "file_id", "record_id", "n_lines", reason.alias("reason")
    )
    return join_skewed_lookup(
        marked_df, reasons_df, ["file_id", "record_id"], matches="n_lines"
    )


def _rejection_reason(has_valid_quotes: Column, n_fields: Column) -> Column:
    return F.when(~has_valid_quotes, STRAY_QUOTE).when(
        n_fields != F.col("width"), WRONG_FIELD_COUNT
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``n_values`` and ``inferred_type`` for each file and header position ``pos``.

    The inferred type is the narrowest that fits all non-empty values in valid records, or ``string`` if
    the column has no values. Repeated header rows are ignored.
    """
    is_data = F.col("reason").isNull() & ~F.col("repeats_header")
    fields_df = read_records(lines_df).select(
        "file_id", F.posexplode(F.when(is_data, F.col("fields")))
    )
    value = F.col("value")
    column_stats_df = (
        fields_df.withColumn("value", field_value(F.col("col")))
        .withColumn(
            "integer", F.when(value.rlike(r"\A[+-]?\d++\z"), value.try_cast("bigint"))
        )
        .groupBy("file_id", "pos")
        .agg(
            F.count("value").alias("n_values"),
            F.max(_infer_type_index(value, F.col("integer"))).alias("type_number"),
        )
    )
    header_columns_df = get_file_headers(lines_df).select(
        "file_id",
        F.posexplode(parse_header(F.col("header"))).alias("pos", "column_name"),
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(COLUMN_TYPES)), "type_number"), F.lit("string")
    )
    return header_columns_df.join(column_stats_df, ["file_id", "pos"], "left").select(
        "file_id",
        (F.col("pos") + 1).alias("pos"),
        "column_name",
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        inferred_type.alias("inferred_type"),
    )


def _infer_type_index(value: Column, int_value: Column) -> Column:
    """Return the ``COLUMN_TYPES`` index of the narrowest type that fits ``value``, or null for null input."""
    return (
        F.when(int_value.between(-(2**31), 2**31 - 1), COLUMN_TYPES.index("int"))
        .when(int_value.isNotNull(), COLUMN_TYPES.index("bigint"))
        .when(value.rlike(r"\A[+-]?\d++(?:\.\d++)?\z"), COLUMN_TYPES.index("double"))
        .when(value.isNotNull(), COLUMN_TYPES.index("string"))
    )
