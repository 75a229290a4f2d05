"""Mean and population variance, computed from raw values or by merging partial aggregation states.

A state is a row with the columns ``mean``, ``var`` and ``cnt``. Merging produces another state and is
associative and commutative, so states can be merged in any order and grouping.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.functions.numbers import is_finite
from tallyfit.operators.integer_sums import (
    compute_integer_sums,
    compute_moments_from_sums,
)
from tallyfit.operators.joins import join_skewed_lookup
from tallyfit.sources.scratch import checkpoint_dataframe

STATE_COLUMNS = ("mean", "var", "cnt")


def build_moment_aggregates(value_col: Column | str) -> list[Column]:
    """Build the ``mean``, ``var`` and ``cnt`` aggregates over non-null values (null, null and 0 if there are none)."""
    return [
        F.avg(value_col).alias("mean"),
        F.var_pop(value_col).alias("var"),
        F.count(value_col).alias("cnt"),
    ]


def rename_moment_columns(
    states: DataFrame, measure: str, count: str = "cnt"
) -> DataFrame:
    """Rename the state columns after their measure, e.g. ``mean_price`` and ``var_price``."""
    return states.withColumnsRenamed(
        {"mean": f"mean_{measure}", "var": f"var_{measure}", "cnt": count}
    )


def rollup_moments(df: DataFrame, levels: Sequence[str], value_col: str) -> DataFrame:
    """Compute an integer column's moments and null counts for every prefix of ``levels``.

    ``depth`` is the prefix length. The rollup runs on exact sums pre-aggregated at the finest grain, not on
    the raw rows. Unlike SQL's rollup, the grand total row at depth 0 is present even for empty input.
    """
    flagged_df = df.select(
        *levels,
        F.isnull(value_col).alias("_missing"),
        F.coalesce(value_col, F.lit(0)).alias(value_col),
    )
    sums_df = compute_integer_sums(flagged_df, [*levels, "_missing"], value_col)
    n_missing = F.when(F.col("_missing"), F.col("cnt")).otherwise(0)
    count_cols = {"n_missing": n_missing, "cnt": F.col("cnt") - n_missing}
    sums_df = checkpoint_dataframe(sums_df.withColumns(count_cols).drop("_missing"))

    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in sums_df.columns
        if name not in levels
    ]
    grouping_sets = [list(levels[:length]) for length in range(1, len(levels) + 1)]
    depth = len(levels) - F.bit_count(F.grouping_id())
    rollup_df = sums_df.groupingSets(grouping_sets, *levels).agg(
        depth.alias("depth"), *totals
    )
    return compute_moments_from_sums(
        rollup_df.unionByName(
            sums_df.agg(F.lit(0).alias("depth"), *totals), allowMissingColumns=True
        )
    )


def merge_means(states: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge ``(mean, cnt)`` states per key, ignoring empty states and those without a finite mean."""
    valid_df = states.filter(_has_valid_mean())
    return valid_df.groupBy(*keys).agg(
        _weighted_mean(F.col("mean")).alias("mean"), _total_count()
    )


def merge_variances(states: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge ``(mean, var, cnt)`` states per key, ignoring empty, non-finite and negative-variance ones.

    The first pass computes each key's weighted mean and the second sums deviations from it. Summing raw
    squares instead would cause catastrophic cancellation when means are large.
    """
    valid_df = states.filter(
        _has_valid_mean() & is_finite(F.col("var")) & (F.col("var") >= 0)
    )
    centre = _weighted_mean(F.col("mean")).alias("_centre")
    if keys:
        centres_df = valid_df.groupBy(*keys).agg(centre, F.count("*").alias("_states"))
        return _merge_centred_states(
            join_skewed_lookup(valid_df, centres_df, keys, matches="_states"), keys
        )
    return _merge_centred_states(
        valid_df.withColumn("_centre", valid_df.agg(centre).scalar()), keys
    )


def merge_summaries(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge states in a single shuffle. Assumes valid states and only a few per key, such as one per batch."""
    key_window = Window.partitionBy(*keys)
    centre = F.sum(F.col("cnt") * F.col("mean")).over(key_window) / F.sum("cnt").over(
        key_window
    )
    return _merge_centred_states(states.withColumn("_centre", centre), keys)


def append_total_row(
    merged_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Append a grand total row that merges all other rows. It has null keys and is flagged by ``is_total``."""
    merged_df = checkpoint_dataframe(merged_df)
    total_df = merge_fn(merged_df).withColumn("is_total", F.lit(True))
    return merged_df.select(F.lit(False).alias("is_total"), "*").unionByName(
        total_df, allowMissingColumns=True
    )


def add_running_moments(
    states: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add ``running_mean``, ``running_var`` and ``running_cnt``, given one state per key and calendar period.

    Each period contributes its own squared deviations plus a correction for the shift in the mean. Both
    terms are non-negative, so the running sum avoids catastrophic cancellation.
    """
    period_window = Window.partitionBy(*keys).orderBy(period_col)
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count = F.col("cnt")
    running_count = F.col("running_cnt")

    first_mean = F.first("mean").over(running_window)
    means_df = states.withColumn("_origin", first_mean).withColumn(
        "_offset", F.col("mean") - F.col("_origin")
    )
    means_df = means_df.withColumns(
        {
            "running_cnt": F.sum(count).over(running_window),
            "running_mean": F.sum(count * F.col("mean")).over(running_window)
            / F.sum(count).over(running_window),
            "_running_offset": F.sum(count * F.col("_offset")).over(running_window)
            / F.sum(count).over(running_window),
        }
    )
    delta = F.col("_offset") - F.lag("_running_offset", default=0.0).over(period_window)
    squared_deviations = count * (
        F.col("var") + delta * delta * ((running_count - count) / running_count)
    )
    return (
        means_df.withColumn("_squares", squared_deviations)
        .withColumn(
            "running_var", F.sum("_squares").over(running_window) / running_count
        )
        .drop("_origin", "_offset", "_running_offset", "_squares")
    )


def _merge_centred_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    deviation = F.col("mean") - F.col("_centre")
    mean_offset = _weighted_mean(deviation)
    between_group_var = F.greatest(
        _weighted_mean(deviation * deviation) - mean_offset * mean_offset, F.lit(0.0)
    )
    return states.groupBy(*keys).agg(
        (F.max("_centre") + mean_offset).alias("mean"),
        (_weighted_mean(F.col("var")) + between_group_var).alias("var"),
        _total_count(),
    )


def _has_valid_mean() -> Column:
    return (F.col("cnt") > 0) & is_finite(F.col("mean"))


def _weighted_mean(value: Column) -> Column:
    return F.sum(F.col("cnt") * value) / F.sum("cnt")


def _total_count() -> Column:
    return F.coalesce(F.sum("cnt"), F.lit(0)).alias("cnt")
