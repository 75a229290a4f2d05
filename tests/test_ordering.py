"""Test row numbering, running totals, top-k and skew joins against plain Python results."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyfit.operators.joins import broadcast_if_small, join_skewed_lookup
from tallyfit.operators.ordering import KeyIndex, number_rows, add_preceding_aggregates
from tallyfit.operators.ranking import (
    get_max_row,
    get_last_rows,
    top_k,
    top_k_per_group,
)
from tallyfit.plans.exploration import reviews_in_posting_order
from tallyfit.session import session_settings
from tests.support import assert_rows, physical_plan, collect_rows, run_sql, table

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1k"}


@pytest.fixture(scope="module")
def keys():
    """Return shuffled keys covering a dense range, sparse values and both 64-bit limits."""
    rng = Random(3)
    sparse_keys = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (17, 30, 45, 62)
        for _ in range(60)
    }
    return rng.sample(
        all_keys := sorted({*range(-20, 20), -(2**63), 2**63 - 1, *sparse_keys}),
        len(all_keys),
    )


def test_number_rows_preserves_sort_order_across_partitions(spark, keys):
    df = table(spark, "band int, key bigint", *[(key & 1, key) for key in keys])
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_rows(df, [F.desc("band"), "key"], "place")
    expected = sorted(keys, key=lambda key: (-(key & 1), key))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df.select("place", "key")) == list(
        enumerate(expected, 1)
    )


def test_preceding_aggregates_span_block_boundaries(spark, keys):
    rows = [(i % 3, key, i) for i, key in enumerate(keys)]
    df = table(spark, "part int, key bigint, amount bigint", *rows)
    totals_df = add_preceding_aggregates(
        df, "part", "key", {"total": F.col("amount")}, {"peak": F.col("amount")}
    )
    expected = []
    for part, key, amount in rows:
        preceding_amounts = [row[2] for row in rows if row[0] == part and row[1] < key]
        expected.append(
            (
                part,
                key,
                amount,
                sum(preceding_amounts),
                max(preceding_amounts, default=None),
            )
        )
    assert_rows(totals_df, expected)


@pytest.mark.parametrize("n_keys", [1, 2, 250])
def test_keys_at_ranks_are_exact(spark, keys, n_keys):
    df = table(spark, "key bigint", *[(key,) for key in keys[:n_keys]])
    ranks = [0, n_keys // 3, n_keys // 2, n_keys - 1]
    assert KeyIndex(df, "key").keys_at(ranks) == [
        sorted(keys[:n_keys])[i] for i in ranks
    ]


@pytest.mark.parametrize("k", [2, 1001])
def test_top_k_per_group_handles_skewed_groups(spark, k):
    df = spark.range(3000).select(F.when(F.col("id") == 7, "tiny").alias("part"), "id")
    top_ids = [value for value in range(2999, -1, -1) if value != 7][:k]
    expected = [
        ("tiny", 1, 7),
        *[(None, rank, value) for rank, value in enumerate(top_ids, 1)],
    ]
    assert_rows(top_k_per_group(df, ["part"], [F.desc("id")], k), expected)


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("part", F.col("id") > 50)
    assert "TakeOrderedAndProject" in physical_plan(top_k(df, [F.desc("id")], 3))
    assert "row_number(), 3, Partial" in physical_plan(
        top_k_per_group(df, ["part"], ["id"], 3)
    )


def test_get_max_row_ranks_nulls_lowest(spark):
    df = table(
        spark,
        "name string, plays int",
        ("Zed", None),
        (None, 5),
        ("Bay", 5),
        ("Ash", 5),
    )
    assert_rows(get_max_row(df, by=["plays", "name"]), [("Bay", 5)])
    assert_rows(
        get_max_row(df.filter("plays > 9"), by=["plays", "name"]), [(None, None)]
    )


def test_get_last_rows_sorts_by_key(spark):
    assert collect_rows(get_last_rows(spark.range(10), "id", 3)) == [(7,), (8,), (9,)]


@pytest.mark.parametrize(
    "frequent_key_bytes", [0, 300, 10**9], ids=["none", "hot", "all"]
)
def test_skew_join_matches_each_row_once_regardless_of_broadcast_keys(
    spark, frequent_key_bytes
):
    names = ["hot"] * 200 + [None] * 100 + [f"rare {i}" for i in range(300)]
    df = table(spark, "name string", ("unknown",), *[(name,) for name in names])
    lookup_df = df.filter(~F.col("name").eqNullSafe("unknown")).groupBy("name").count()
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        joined_df = join_skewed_lookup(
            df, lookup_df, ["name"], "count", frequent_key_bytes
        )
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert_rows(joined_df, [(name, names.count(name)) for name in names])


def test_broadcast_depends_on_measured_bytes_not_row_count(spark):
    def get_join_plan(text_length):
        lookup_df = (
            spark.range(1000)
            .groupBy(F.repeat(F.lit("x"), text_length).alias("text"))
            .agg(F.min("id").alias("id"))
        )
        return physical_plan(
            spark.range(10**6).hint("merge").join(broadcast_if_small(lookup_df), "id")
        )

    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "BroadcastHashJoin" not in get_join_plan(5000)


def test_reviews_are_sorted_by_posting_time_across_partitions(spark, odd_tables):
    _, expected = run_sql(
        "SELECT review_id, hotel_id, posted_at FROM reviews ORDER BY 3 NULLS LAST, 1",
        odd_tables,
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        assert collect_rows(reviews_in_posting_order(spark, odd_tables)) == expected
