"""Transformations on raw files stored as ``(file_id, line_id, line)`` rows, ordered within a file by ``line_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.operators.joins import join_skewed_lookup
from tallyfit.operators.ranking import top_k_per_group
from tallyfit.sources.text_files import HeaderParser

SHORT_LINE_BYTES = 16


def attach_header(lines_df: DataFrame, parse_header: HeaderParser) -> DataFrame:
    """Add each file's first line as ``header``, its ``header_id``, and the columns ``parse_header`` derives from it."""
    headers_df = get_file_headers(lines_df).withColumns(
        dict(parse_header(F.col("header")))
    )
    return join_skewed_lookup(
        lines_df, headers_df, ["file_id"], matches="n_lines"
    ).drop("n_lines")


def get_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its first line as ``header``, that line's ``header_id``, and ``n_lines``."""
    return lines_df.groupBy("file_id").agg(
        F.min_by("line", "line_id").alias("header"),
        F.min("line_id").alias("header_id"),
        F.count("*").alias("n_lines"),
    )


def get_head_lines(lines_df: DataFrame, n_lines: int) -> DataFrame:
    """Return the first ``n_lines`` lines of each file."""
    return top_k_per_group(lines_df, ["file_id"], ["line_id"], n_lines).select(
        *lines_df.columns
    )


def get_tail_lines(lines_df: DataFrame, n_bytes: int) -> DataFrame:
    """Return as many trailing lines of each file as fit into ``n_bytes``, including newlines.

    At most ``n_bytes`` short lines or ``n_bytes // SHORT_LINE_BYTES`` long lines can fit. Prefiltering to that
    many of each, plus one to detect the cutoff, bounds the rows per file before the cumulative size is computed.
    """
    line_bytes = F.octet_length("line") + 1
    reverse_order = [F.desc("line_id")]
    is_short = line_bytes < SHORT_LINE_BYTES
    short_lines_df = top_k_per_group(
        lines_df.filter(is_short), ["file_id"], reverse_order, n_bytes + 1
    )
    long_lines_df = top_k_per_group(
        lines_df.filter(~is_short),
        ["file_id"],
        reverse_order,
        n_bytes // SHORT_LINE_BYTES + 1,
    )
    bytes_to_end = F.sum(line_bytes).over(
        Window.partitionBy("file_id").orderBy(*reverse_order)
    )
    candidates_df = long_lines_df.unionByName(short_lines_df).withColumn(
        "_bytes_to_end", bytes_to_end
    )
    return candidates_df.filter(F.col("_bytes_to_end") <= n_bytes).select(
        *lines_df.columns
    )
