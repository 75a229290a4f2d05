"""Column helpers that the corpus operators share."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.words import byte_slices

# Small enough that the arrays made from one batch stay in the processor's cache.
BATCH_BYTES = 2**19
WHITESPACE = r"\x20\x09-\x0D"


def sanitize_text(text: Column | str) -> Column:
    """The text as valid UTF-8, and empty instead of null."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_on_whitespace(text: Column | str) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{WHITESPACE}]+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it, even inside array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """A column that ``compute`` fills from Arrow arrays of whole texts, about ``batch_bytes`` at a time."""

    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[part]) for part in byte_slices(texts, batch_bytes)]
        )

    over_batch.__name__ = compute.__name__
    return F.arrow_udf(over_batch, result_type)(sanitize_text(text))


def struct_array(**fields) -> pa.StructArray:
    """An Arrow struct array with these columns."""
    return pa.record_batch(fields).to_struct_array()


def unique_column_name(frame: DataFrame, name: str) -> str:
    """A name for a working column that none of the frame's columns has."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as columns, in place of any columns with their names."""
    name = unique_column_name(frame, "fields")
    packed = frame.withColumn(name, struct)
    return packed.withColumns(
        {field: F.col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)
