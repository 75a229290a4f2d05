"""Test merged and running moments against exact rational results computed from the raw values."""

import math
from fractions import Fraction
from random import Random
from statistics import mean, pvariance

import pytest
from pyspark.sql import functions as F

from tallyfit.operators.integer_sums import (
    add_sums,
    compute_integer_sums,
    compute_moments_from_sums,
    add_z_scores,
)
from tallyfit.operators.moments import (
    merge_means,
    merge_summaries,
    merge_variances,
    add_running_moments,
)
from tests.support import assert_rows, table

STATE_SCHEMA = "part int, mean double, var double, cnt bigint"


def compute_exact_state(values):
    exact_values = [Fraction(value) for value in values]
    return float(mean(exact_values)), float(pvariance(exact_values)), len(values)


@pytest.fixture(scope="module")
def parts():
    """Return groups of prices near one billion, with power-of-two sizes so their states are exact as floats."""
    rng = Random(5)
    return [
        [10**9 + rng.randrange(200) for _ in range(2 ** rng.randrange(6))]
        for _ in range(12)
    ]


def test_merges_two_states(spark):
    states_df = table(spark, STATE_SCHEMA, (1, 150.0, 2500.0, 2), (2, 300.0, 0.0, 1))
    assert_rows(merge_variances(states_df), [compute_exact_state([100, 200, 300])])
    assert_rows(merge_means(states_df), [(200.0, 3)])


def test_invalid_states_are_ignored(spark):
    invalid_states = [
        (1.0, 1.0, 0),
        (1.0, 1.0, None),
        (math.nan, 1.0, 1),
        (1.0, -1.0, 1),
        (1.0, None, 1),
        (1.0, math.inf, 1),
    ]
    assert_rows(
        merge_variances(
            table(spark, STATE_SCHEMA, *[(1, *state) for state in invalid_states])
        ),
        [(None, None, 0)],
    )


@pytest.mark.parametrize("merge", [merge_variances, merge_summaries])
def test_merge_preserves_variance_precision_with_large_means(spark, parts, merge):
    states_df = table(
        spark, STATE_SCHEMA, *[(1, *compute_exact_state(part)) for part in parts]
    )
    assert_rows(merge(states_df, ["part"]), [(1, *compute_exact_state(sum(parts, [])))])


def test_running_moments_include_all_preceding_periods(spark, parts):
    states_df = table(
        spark,
        STATE_SCHEMA,
        *[(i, *compute_exact_state(part)) for i, part in enumerate(parts)]
    ).withColumn("key", F.lit(0))
    running_df = add_running_moments(states_df, ["key"], "part").select(
        "part", "running_mean", "running_var", "running_cnt"
    )
    assert_rows(
        running_df,
        [(i, *compute_exact_state(sum(parts[: i + 1], []))) for i in range(len(parts))],
    )


def test_integer_moments_are_exact_over_full_64_bit_range(spark):
    offsets = [0, -60, 2**32 - 60, 10**15, 2**63 - 200, -(2**63)]
    groups = [[offset + price for price in (0, 1, 50, 50, 199)] for offset in offsets]
    groups += [[2**63 - 1] * 3 + [-(2**63)] * 4, [2**63 - 1] * 2, [5] * 999 + [4]]
    df = table(
        spark,
        "part int, price bigint",
        *[(i, price) for i, group in enumerate(groups) for price in group]
    )
    moments_df = compute_moments_from_sums(
        compute_integer_sums(df, ["part"], "price")
    ).select("part", "mean", "var", "cnt")
    assert_rows(
        moments_df, [(i, *compute_exact_state(group)) for i, group in enumerate(groups)]
    )


def test_retracted_value_does_not_affect_moments(spark):
    added_df = compute_integer_sums(
        table(spark, "price bigint", (10,), (13,), (None,), (2**62,)), [], "price"
    )
    retracted_df = compute_integer_sums(
        table(spark, "price bigint", (2**62,)), [], "price", times=F.lit(-1)
    )
    moments_df = compute_moments_from_sums(add_sums(added_df.union(retracted_df), []))
    assert tuple(moments_df.select("mean", "var", "cnt").first()) == (11.5, 2.25, 2)


def test_z_scores_are_shift_invariant_and_skip_constant_groups(spark):
    rows = [
        (part, offset + price)
        for part, offset in [("low", 0), (None, 2**62)]
        for price in (1, 1, 1, 1, 6)
    ]
    df = table(spark, "part string, price bigint", ("flat", 3), ("flat", 3), *rows)
    scores_df = add_z_scores(
        df, compute_integer_sums(df, ["part"], "price"), ["part"], "price"
    )
    assert_rows(
        scores_df,
        [
            (*row, z_score)
            for row, z_score in zip(rows, [-0.5, -0.5, -0.5, -0.5, 2.0] * 2)
        ],
    )
