"""Approximate aggregations using bounded-size sketches."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2**14 registers give distinct counts with a standard error below 1%; small counts are nearly exact.
DISTINCT_SKETCH_BITS = 14
# A quantile sketch of this size has a rank error of about 0.0007.
QUANTILE_SKETCH_SIZE = 4096


def build_distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    # Hash first because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def build_term_sketches(corpus_df: DataFrame, period_col: str) -> DataFrame:
    """Return the exact ``n_documents`` (including those with no terms) and a distinct-term ``sketch`` per period."""
    terms_df = corpus_df.select(
        period_col, F.posexplode_outer("terms").alias("pos", "term")
    )
    is_document_start = F.coalesce("pos", F.lit(0)) == 0
    return terms_df.groupBy(period_col).agg(
        F.count_if(is_document_start).alias("n_documents"),
        build_distinct_sketch(F.col("term")).alias("sketch"),
    )


def estimate_running_distinct(sketches_df: DataFrame, period_col: str) -> DataFrame:
    """Estimate per-period (``in_period``) and cumulative (``so_far``) distinct counts from each period's ``sketch``."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(period_col))
    estimates = {
        "in_period": F.hll_sketch_estimate("sketch"),
        "so_far": F.hll_sketch_estimate(cumulative_sketch),
    }
    return sketches_df.withColumns(estimates).drop("sketch")


def approx_percentiles(
    df: DataFrame, groups: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate an integer column's percentile ``value_at`` per group and ``pct``, with exact ``cnt`` and ``mean``.

    ``value_at`` is always a value present in the group. All of a group's percentiles come from the same
    KLL sketch, so they are non-decreasing in ``pct``.
    """
    stats_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*groups)
        .agg(
            F.count("*").alias("cnt"),
            F.avg(value_col).alias("mean"),
            F.kll_sketch_agg_bigint(value_col, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    percentile_cols = F.inline(F.arrays_zip(F.lit(list(percentiles)), quantiles)).alias(
        "pct", "value_at"
    )
    return stats_df.select(*groups, "cnt", "mean", percentile_cols).select(
        *groups, "pct", "cnt", "mean", "value_at"
    )


def find_frequent_terms(
    corpus_df: DataFrame, min_share: float, max_error: float
) -> DataFrame:
    """Return terms that occur in at least ``min_share`` of the documents as ``(term, doc_freq, n_documents)``.

    Each batch emits only the terms that occur in more than ``max_error`` of its documents, so rare terms
    are pruned early. Regardless of row order, this undercounts a term by at most ``max_error`` of all
    documents: every term that reaches ``min_share`` is returned, and no term below
    ``min_share - max_error`` is.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    n_documents = corpus_df.count()
    batch_counts_df = corpus_df.select(
        F.array_distinct("terms").alias("terms")
    ).mapInArrow(
        partial(_find_batch_frequent_terms, max_error), "term string, doc_freq bigint"
    )
    estimates_df = batch_counts_df.groupBy("term").agg(
        F.sum("doc_freq").alias("doc_freq")
    )
    frequent_terms_df = estimates_df.filter(
        F.col("doc_freq") >= (min_share - max_error) * n_documents
    )
    return frequent_terms_df.withColumn(
        "n_documents", F.lit(n_documents).cast("bigint")
    )


def _find_batch_frequent_terms(
    share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.record_batch(
            pc.value_counts(batch["terms"].flatten()).flatten(), ["term", "doc_freq"]
        )
        yield counts.filter(pc.greater(counts["doc_freq"], share * batch.num_rows))
