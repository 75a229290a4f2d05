"""Strict CSV parsing and formatting. A field either has no quotes or is fully quoted with inner quotes doubled."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, which means the line opens or closes a multiline field."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(QUOTE)))
    return quote_count.bitwiseAND(1) == 1


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~record.contains(QUOTE), F.split(record, ",")).when(
        is_well_formed, raw_fields
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field. Return null if the value is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit(QUOTE * 2), F.lit(QUOTE)
    )
    return (
        F.when(field.isin("", QUOTE * 2), None)
        .when(field.startswith(QUOTE), unquoted)
        .otherwise(field)
    )


def format_csv_record(values: Iterable[Column]) -> Column:
    """Format values as a CSV record, quoting only where needed. Nulls become empty fields."""
    return F.concat_ws(",", *[_quote_field(value.cast("string")) for value in values])


def _quote_field(text: Column) -> Column:
    quoted = F.concat(
        F.lit(QUOTE), F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE)
    )
    return (
        F.when(text.isNull(), "")
        .when(text.rlike(r'\A[^",\r\n]++\z'), text)
        .otherwise(quoted)
    )


def parse_header(header: Column) -> Column:
    """Split a header line on commas into column names."""
    return F.split(header, ",")


def header_position(header: Column, name: str) -> Column:
    """Return the 1-based position of the first column called ``name``, or null if there is none."""
    return F.nullif(F.array_position(parse_header(header), name), F.lit(0)).cast("int")
