"""Read a single integer column from ragged CSV without interpreting quotes.

The column is located by its offset from the end of the line. Commas and line breaks in earlier free-text
fields therefore do not affect it, and each line can be parsed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.csv_fields import parse_header, header_position
from tallyfit.functions.numbers import parse_integer
from tallyfit.sources.text_files import HeaderParser

HEADER = "header"
NO_COLUMN = "no_column"
SKIPPED = "skipped"
EMPTY = "empty"
REJECTED = "rejected"


def locate_column(column: str) -> HeaderParser:
    """Return a header parser for the column's 1-based offset ``from_right`` and whether it is first (``leads``)."""

    def parse_layout(header: Column) -> dict[str, Column]:
        position = header_position(header, column)
        return {
            "from_right": F.size(parse_header(header)) - position + 1,
            "leads": position == 1,
        }

    return parse_layout


def extract_integers(lines_df: DataFrame, column: str) -> DataFrame:
    """Add ``outcome`` and ``value`` to lines that have a ``header`` and the columns from ``locate_column``.

    The outcome is the column name if the line has a valid value. Otherwise it is ``header``, ``no_column``
    (missing from the file), ``skipped`` (wrong field count), ``empty`` or ``rejected`` (not a 64-bit integer).
    """
    is_header = F.col("line") == F.col("header")
    outcome = (
        F.when(is_header, HEADER)
        .when(F.col("from_right").isNull(), NO_COLUMN)
        .when(F.col("_field").isNull(), SKIPPED)
        .when(F.col("_field") == "", EMPTY)
        .when(F.col("value").isNull(), REJECTED)
        .otherwise(column)
    )
    return (
        _extract_field(lines_df)
        .withColumn("value", F.when(~is_header, parse_integer(F.col("_field"))))
        .withColumn("outcome", outcome)
        .drop("_field")
    )


def _extract_field(lines_df: DataFrame) -> DataFrame:
    """Extract the target ``_field`` without splitting the line, or null if the field count is wrong.

    At least one field must precede the target, which could otherwise be the tail of a truncated number. If
    the column is first in the header, the line must instead match the header's field count exactly.
    """
    # With a comma prepended, the suffix is shorter than a line with extra fields and longer than one with too few.
    suffix = F.call_function(
        "substring_index",
        F.concat(F.lit(","), "line"),
        F.lit(","),
        -F.col("from_right"),
    )
    prefix_bytes = F.octet_length("line") - F.octet_length("_field")
    has_valid_width = F.when(F.col("leads"), prefix_bytes == 0).otherwise(
        prefix_bytes > 0
    )
    target_field = F.substring_index("_field", ",", 1)
    return lines_df.withColumn("_field", suffix).withColumn(
        "_field", F.when(has_valid_width, target_field)
    )
