"""Queries over ``listing_lines``: raw CSV exports of rental listings, one row per physical line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.numbers import parse_integer
from tallyfit.jobs.column_moments import column_moments
from tallyfit.jobs.listing_ingest import ListingIngest
from tallyfit.operators.file_lines import attach_header, get_head_lines, get_tail_lines
from tallyfit.operators.integer_sums import compute_integer_moments
from tallyfit.operators.moments import rename_moment_columns
from tallyfit.operators.ragged import locate_column, extract_integers
from tallyfit.operators.records import infer_column_types, read_records
from tallyfit.sources.file_copy import copy_files
from tallyfit.sources.scratch import new_scratch_path
from tallyfit.sources.state_files import MEAN_STATE
from tallyfit.sources.tables import read_table
from tallyfit.sources.text_files import (
    write_text_files,
    extract_file_id,
    read_lines,
    read_lines_with_header,
    read_numbered_lines,
)

HEAD_LINES = 2
TAIL_BYTES = 1024


def price_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of prices in the raw text files and write them as a single line."""
    landing_dir = _write_landing_files(spark, data_dir)
    output_path = new_scratch_path(spark, "price-mean")
    return rename_moment_columns(
        column_moments(spark, landing_dir, "price", output_path, MEAN_STATE), "price"
    )


def price_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, population variance and count of prices in the raw files and write a mergeable state line."""
    landing_dir = _write_landing_files(spark, data_dir)
    output_path = new_scratch_path(spark, "price-variance")
    return rename_moment_columns(
        column_moments(spark, landing_dir, "price", output_path), "price"
    )


def minimum_stay_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, population variance and count of ``minimum_nights`` in the raw text files."""
    landing_dir = _write_landing_files(spark, data_dir)
    output_path = new_scratch_path(spark, "stay-variance")
    return rename_moment_columns(
        column_moments(spark, landing_dir, "minimum_nights", output_path), "nights"
    )


def file_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``(file_id, price)`` from the raw text files with the permissive parser, which ignores CSV quoting."""
    lines = read_lines_with_header(
        spark, _write_landing_files(spark, data_dir), locate_column("price")
    )
    # Explode a zero- or one-element array to drop lines without a price. A filter would split every line again.
    price = F.explode(F.array_compact(F.array("value"))).alias("price")
    return extract_integers(lines, "price").select(
        extract_file_id(F.col("file")).alias("file_id"), price
    )


def file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and bytes in each landing file, to validate a delivery against its manifest."""
    lines = read_lines(spark, _write_landing_files(spark, data_dir, line_break=""))
    sizes = lines.groupBy("file").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
    )
    return sizes.select(
        extract_file_id(F.col("file")).alias("file_id"), "n_lines", "n_bytes"
    )


def text_files_land_and_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exports as text files, copy them to a second directory, and read the copy as numbered lines."""
    copy_dir = new_scratch_path(spark, "copy-files")
    copy_files(spark, _write_landing_files(spark, data_dir, line_break=""), copy_dir)
    lines = read_numbered_lines(spark, copy_dir)
    return lines.select(
        extract_file_id(F.col("file")).alias("file_id"), "line_no", "line"
    )


def _write_landing_files(
    spark: SparkSession, data_dir: str, line_break: str = " "
) -> str:
    """Write the exports to a landing directory and return its path.

    Embedded line breaks become spaces by default, so that adjacent numbers are not concatenated.
    """
    landing_dir = new_scratch_path(spark, "landing-files")
    write_text_files(
        read_table(spark, data_dir, "listing_lines"), landing_dir, line_break
    )
    return landing_dir


def file_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each file by returning its first two lines and the lines in its last kilobyte."""
    lines = read_table(spark, data_dir, "listing_lines").select(
        "line_id", "file_id", "line"
    )
    head = get_head_lines(lines, HEAD_LINES).select(F.lit("head").alias("side"), "*")
    return head.unionByName(
        get_tail_lines(lines, TAIL_BYTES).withColumn("side", F.lit("tail"))
    )


def ragged_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the permissive parser's result for each line: a price, or the reason none was extracted."""
    prices = _parse_prices_permissive(read_table(spark, data_dir, "listing_lines"))
    return prices.select("line_id", "file_id", "outcome", F.col("value").alias("price"))


def _parse_prices_permissive(lines: DataFrame) -> DataFrame:
    """Parse each line's price, ignoring CSV quoting, and add the ``outcome`` and ``value`` columns."""
    return extract_integers(attach_header(lines, locate_column("price")), "price")


def listing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid listing records into a typed table and quarantine the invalid ones."""
    return _run_listing_ingest(spark, data_dir).listings()


def listing_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined records by file and reason, including the first line ID for debugging."""
    quarantined = _run_listing_ingest(spark, data_dir).quarantined()
    return quarantined.groupBy("file_id", "reason").agg(
        F.count_if(F.col("line_id") == F.col("record_id")).alias("n_records"),
        F.sum(F.octet_length("text") + 1).alias("n_bytes"),
        F.min("line_id").alias("first_line_id"),
    )


def _run_listing_ingest(spark: SparkSession, data_dir: str) -> ListingIngest:
    ingest = ListingIngest(spark, new_scratch_path(spark, "listings"))
    ingest.load(read_table(spark, data_dir, "listing_lines"))
    return ingest


def listing_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift before loading."""
    return infer_column_types(read_table(spark, data_dir, "listing_lines"))


def price_reader_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price moments from the permissive and strict parsers for each file with a price column."""
    lines = read_table(spark, data_dir, "listing_lines")
    permissive = _parse_prices_permissive(lines).filter(F.col("from_right").isNotNull())
    strict_price = F.when(
        F.col("reason").isNull(), parse_integer(F.col("values.price"))
    )
    strict = read_records(lines, ["price"]).withColumn("value", strict_price)
    joined = _compute_file_moments(permissive, "loose").join(
        _compute_file_moments(strict, "strict"), "file_id", "left"
    )
    return joined.fillna(0, subset="strict_cnt")


def _compute_file_moments(prices: DataFrame, prefix: str) -> DataFrame:
    moments = compute_integer_moments(prices, ["file_id"], "value")
    return moments.select(
        "file_id",
        *[F.col(name).alias(f"{prefix}_{name}") for name in ("cnt", "mean", "var")],
    )
