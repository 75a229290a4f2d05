"""Exact sums of 64-bit integers and their squares.

Exact sums can be added and subtracted repeatedly without accumulating rounding error, and the variance
derived from them is shift-invariant. A square may need all 38 digits of a decimal, so each value is
split into high and low 32-bit halves, whose products are summed separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.operators.joins import join_skewed_lookup

WIDE_DECIMAL_TYPE = "decimal(38,0)"
SPLIT_BITS = 32
SPLIT_BASE = 2**SPLIT_BITS

_POWER_SUMS = ("sum_high", "sum_low", "sum_high_high", "sum_high_low", "sum_low_low")
SUMS_SCHEMA = ", ".join(
    ["cnt bigint", *(f"{name} {WIDE_DECIMAL_TYPE}" for name in _POWER_SUMS)]
)


def compute_integer_moments(
    df: DataFrame, keys: Sequence[str], value_col: str, *extremes: Column
) -> DataFrame:
    """Compute ``(keys, mean, var, cnt)`` and any ``extremes`` of an integer column, rounding only at the end."""
    moments_df = compute_moments_from_sums(
        compute_integer_sums(df, keys, value_col, extremes=extremes)
    )
    leading_cols = [*keys, "mean", "var", "cnt"]
    return moments_df.select(
        *leading_cols,
        *[name for name in moments_df.columns if name not in leading_cols],
    )


def compute_integer_sums(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    times: Column | None = None,
    extremes: Sequence[Column] = (),
) -> DataFrame:
    """Compute the exact sums of an integer column per key, ignoring nulls.

    Each row is weighted by ``times`` (1 by default); a negative weight retracts a value. Rows are
    pre-aggregated by value, so the slow decimal arithmetic runs once per distinct value. ``extremes``
    are additional aggregates over those distinct values, such as their maximum.
    """
    times = F.lit(1) if times is None else times
    value_counts_df = df.groupBy(*keys, value_col).agg(F.sum(times).alias("_times"))
    high, low = _split_high_low_bits(F.col(value_col).cast("bigint"))
    terms = zip(
        _POWER_SUMS, (high, low, high * high, high * low, low * low), strict=True
    )
    return value_counts_df.groupBy(*keys).agg(
        F.coalesce(
            F.sum(F.when(F.col(value_col).isNotNull(), F.col("_times"))), F.lit(0)
        ).alias("cnt"),
        *[F.sum(term * F.col("_times")).alias(name) for name, term in terms],
        *extremes,
    )


def add_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    return sums.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sums.columns if name not in keys]
    )


def compute_moments_from_sums(sums: DataFrame) -> DataFrame:
    """Replace the exact sums with ``mean`` and the population variance ``var``, both null where ``cnt`` is 0."""
    return (
        _compute_centred_moments(sums)
        .withColumn("mean", F.col("_centre") + F.col("_drift"))
        .drop("_centre", "_drift")
    )


def add_z_scores(
    df: DataFrame, sums: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``z_score``: how many standard deviations a row's value lies from the mean of its group.

    ``sums`` is the per-group output of ``compute_integer_sums``. Groups with zero variance are dropped.
    """
    moments_df = _compute_centred_moments(sums).filter(F.col("var") > 0)
    stats_df = moments_df.select(
        *keys,
        "_centre",
        "_drift",
        F.sqrt("var").alias("_sd"),
        F.col("cnt").alias("_cnt"),
    )
    centre = F.col("_centre")
    deviation = F.coalesce(
        F.try_subtract(value_col, centre).cast("double"),
        F.col(value_col).cast("double") - centre,
    )
    z_score = (deviation - F.col("_drift")) / F.col("_sd")
    return join_skewed_lookup(df, stats_df, keys, matches="_cnt").select(
        *df.columns, z_score.alias("z_score")
    )


def _split_high_low_bits(value: Column) -> tuple[Column, Column]:
    return F.shiftright(value, SPLIT_BITS).cast(WIDE_DECIMAL_TYPE), value.bitwiseAND(
        SPLIT_BASE - 1
    ).cast(WIDE_DECIMAL_TYPE)


def _compute_centred_moments(sums: DataFrame) -> DataFrame:
    """Replace the sums with ``var``, ``_centre`` (the mean rounded to an integer) and ``_drift`` (the remainder)."""
    count = F.nullif(F.col("cnt"), F.lit(0))
    high, low, high_high, high_low, low_low = map(F.col, _POWER_SUMS)
    total = high * SPLIT_BASE + low
    centre_high, centre_low = _split_high_low_bits(F.col("_centre"))

    # The squared deviations from the centre sum to (high_term * base + 2 * cross_term) * base + low_term.
    high_term = high_high - centre_high * (high * 2 - centre_high * count)
    cross_term = (
        high_low - centre_high * low - centre_low * (high - centre_high * count)
    )
    low_term = low_low - centre_low * (low * 2 - centre_low * count)
    base = F.lit(SPLIT_BASE)
    exact_sum = F.try_add(
        F.try_multiply(
            F.try_add(F.try_multiply(high_term, base), cross_term * 2), base
        ),
        low_term,
    )
    # Fall back to doubles beyond 38 digits, where the high-order term dominates and cancellation is not a risk.
    approx_sum = (
        high_term.cast("double") * SPLIT_BASE + cross_term.cast("double") * 2
    ) * SPLIT_BASE + low_term.cast("double")
    sum_of_squares = F.coalesce(exact_sum.cast("double"), approx_sum)

    return (
        sums.withColumn("_centre", F.round(total / count).cast("bigint"))
        .withColumn(
            "_drift",
            (total - F.col("_centre").cast(WIDE_DECIMAL_TYPE) * count).cast("double")
            / count,
        )
        .withColumn("var", sum_of_squares / count - F.col("_drift") * F.col("_drift"))
        .drop(*_POWER_SUMS)
    )
