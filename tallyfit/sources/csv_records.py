"""Split CSV files with multi-line quoted fields into records, using multiple tasks per file.

A line starts inside a quoted field if and only if the preceding lines contain an odd number of quotes.
The first pass computes the quote parity of each input split. The second uses it to determine each split's
initial quote state and join its lines locally. Only fragments of records that cross a split or Arrow batch
boundary are shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.functions.csv_fields import QUOTE, has_odd_quotes
from tallyfit.sources.scratch import materialize_scratch_table
from tallyfit.sources.text_files import read_lines_in_fixed_splits

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_FRAGMENT_SCHEMA = "file_number bigint, line_no bigint, text binary, starts_inside boolean, ends_inside boolean"


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return ``(line_no, value)``, the starting line number and text of each non-header record, unordered.

    Returns None if invalid quoting makes the record boundaries ambiguous.
    """
    lines_df = read_lines_in_fixed_splits(spark, path, line_end="\n").withColumn(
        "odd", has_odd_quotes(F.col("line"))
    )
    join_lines = partial(_join_lines, _compute_split_offsets(lines_df))
    fragments_df = lines_df.select(
        "serial", "odd", F.col("line").cast("binary")
    ).mapInArrow(join_lines, _FRAGMENT_SCHEMA)
    fragments_df = fragments_df.withColumn("text", F.col("text").cast("string"))
    fragments_df = fragments_df.withColumn(
        "cut", F.col("starts_inside") | F.col("ends_inside")
    )

    observation = Observation()
    fragments_df = materialize_scratch_table(
        fragments_df.observe(
            observation, F.count_if(_has_invalid_quoting()).alias("n_misquoted")
        ),
        partition_by=["cut"],
    )
    if observation.get["n_misquoted"]:
        return None

    file_window = Window.partitionBy("file_number").orderBy("line_no")
    record_start = F.max(F.when(~F.col("starts_inside"), F.col("line_no"))).over(
        file_window
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    by_record = (
        fragments_df.filter("cut")
        .withColumn("opener", record_start)
        .groupBy("file_number", "opener")
    )
    records_df = by_record.agg(F.array_join(sorted_texts, "\n").alias("text")).select(
        F.col("opener").alias("line_no"), "text"
    )
    records_df = (
        fragments_df.filter(~F.col("cut")).select("line_no", "text").union(records_df)
    )
    text = F.col("text").cast("binary")
    without_cr = F.when(
        F.col("text").endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)
    ).otherwise(text)
    return records_df.filter(F.col("line_no") > 0).select(
        "line_no", without_cr.cast("string").alias("value")
    )


def _compute_split_offsets(lines_df: DataFrame) -> np.ndarray:
    """Return one row of offsets per split, sorted by serial.

    Each row holds the split's first serial, its file number, the number of preceding lines in the file,
    and how many of those lines have an odd number of quotes.
    """
    split_stats_df = lines_df.groupBy("file", "split").agg(
        F.min("serial"), F.count("*"), F.count_if("odd")
    )
    offsets = []
    file_numbers = {}
    lines_before = Counter()
    odd_before = Counter()
    for file, _, first_serial, n_lines, n_odd in sorted(split_stats_df.collect()):
        offsets.append(
            (
                first_serial,
                file_numbers.setdefault(file, len(file_numbers)),
                lines_before[file],
                odd_before[file],
            )
        )
        lines_before[file] += n_lines
        odd_before[file] += n_odd
    return np.array(sorted(offsets), np.int64).reshape(-1, 4)


def _join_lines(
    splits: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_index, slices in groupby(
        _slice_batches_by_split(splits[:, 0], batches), key=lambda item: item[0]
    ):
        first_serial, file_number, lines_before, n_odd = splits[split_index]
        for _, lines in slices:
            in_quotes = np.cumsum(np.append(n_odd, lines["odd"])) % 2 == 1
            boundaries = np.concatenate(
                [[0], np.flatnonzero(~in_quotes[1:-1]) + 1, [len(lines)]]
            )
            n_odd = int(in_quotes[-1])
            yield pa.record_batch(
                {
                    "file_number": np.full(len(boundaries) - 1, file_number),
                    "line_no": lines["serial"].to_numpy()[boundaries[:-1]]
                    - first_serial
                    + lines_before,
                    "text": pc.binary_join(
                        pa.ListArray.from_arrays(boundaries, lines["line"]), b"\n"
                    ),
                    "starts_inside": in_quotes[boundaries[:-1]],
                    "ends_inside": in_quotes[boundaries[1:]],
                }
            )


def _slice_batches_by_split(
    first_serials: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        splits, starts = np.unique(
            np.searchsorted(first_serials, batch["serial"], side="right") - 1,
            return_index=True,
        )
        yield from zip(
            splits, (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
        )


def _has_invalid_quoting() -> Column:
    """Flag fragments of multi-line records that are not valid CSV rows even after balancing their quotes."""
    prefix, suffix = (
        F.when(F.col(flag), QUOTE).otherwise("")
        for flag in ("starts_inside", "ends_inside")
    )
    spans_lines = (
        F.col("cut") | F.col("text").contains("\n") | F.col("text").contains("\r")
    )
    return spans_lines & ~F.concat(prefix, "text", suffix).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
    )
