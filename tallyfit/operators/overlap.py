"""Exact tag co-occurrence counts without exploding each tag list into all its pairs.

Tags that occur on exactly the same entities are equivalent. Only the first few by name can appear in any
top-k result, so the others are excluded from pair counting. The remaining tags are ranked by descending
frequency, and each pair is counted under its less frequent tag. Tags are hashed into buckets, with frequent
tags salted across several. Each list is replicated once to every bucket that holds one of its tags and is
aggregated there. Only pairs that are still top-k candidates for either tag are emitted as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.text import run_boundaries
from tallyfit.operators.joins import join_skewed_lookup
from tallyfit.operators.ordering import number_rows
from tallyfit.operators.ranking import top_k_per_group
from tallyfit.sources.scratch import checkpoint_dataframe

LISTS_PER_SLICE = 100_000
RANKS_PER_BUCKET = 2**23
PAIRS_AT_ONCE = 2**19

_PAIR_COUNT_KEYS = ["rank", "slice", "other_rank"]
_UNSPLIT_SLICE_ID = -1


def find_related_tags(
    entities_df: DataFrame,
    tags_col: str,
    k: int,
    min_overlap: int = 2,
    lists_per_slice: int = LISTS_PER_SLICE,
) -> DataFrame:
    """Return each tag's ``k`` most similar tags as ``(tag, place, other_tag, n_both, jaccard)``.

    ``entities_df`` has one row per entity, with its distinct tags in the array column ``tags_col``. Pairs
    that share fewer than ``min_overlap`` entities are excluded.
    """
    lists_df = entities_df.groupBy(F.sort_array(tags_col).alias("tags")).agg(
        F.count("*").alias("weight")
    )
    lists_df = checkpoint_dataframe(
        lists_df.withColumn("list_id", F.monotonically_increasing_id())
    )
    members_df = lists_df.select("list_id", "weight", F.explode("tags").alias("tag"))
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64("list_id", F.lit(seed))) for seed in (0, 1))
    ).alias("carriers")
    stats_df = members_df.groupBy("tag").agg(
        F.sum("weight").alias("size"), F.count("*").alias("n_lists"), fingerprint
    )
    stats_df = checkpoint_dataframe(stats_df.filter(F.col("size") >= min_overlap))
    candidates_df = top_k_per_group(stats_df, ["carriers"], ["tag"], k + 1)
    ranks_df = number_rows(
        candidates_df.select("tag", "size", "n_lists"),
        [F.desc("size"), F.desc("tag")],
        "rank",
    )

    ranked_members_df = join_skewed_lookup(
        members_df, ranks_df.drop("size"), ["tag"], matches="n_lists"
    )
    pairs_df = _count_overlaps(
        assign_lists_to_buckets(ranked_members_df, lists_per_slice), k, min_overlap
    )
    other_ranks_df = ranks_df.toDF(*[f"other_{name}" for name in ranks_df.columns])
    enriched_df = join_skewed_lookup(pairs_df, ranks_df, ["rank"], matches="n_lists")
    enriched_df = join_skewed_lookup(
        enriched_df, other_ranks_df, ["other_rank"], matches="other_n_lists"
    )

    jaccard = F.col("n_both") / (F.col("size") + F.col("other_size") - F.col("n_both"))
    reversed_pair = F.struct(
        F.col("other_tag").alias("tag"), F.col("tag").alias("other_tag")
    )
    symmetric_pairs = F.inline(F.array(F.struct("tag", "other_tag"), reversed_pair))
    scored_df = enriched_df.select(symmetric_pairs, "n_both", jaccard.alias("jaccard"))
    top_k_df = top_k_per_group(scored_df, ["tag"], [F.desc("jaccard"), "other_tag"], k)

    equivalents_df = candidates_df.filter(F.col("place") <= k).select(
        "carriers", "place", F.col("tag").alias("other_tag")
    )
    pruned_tag_matches_df = stats_df.join(ranks_df, "tag", "left_anti").join(
        equivalents_df, "carriers"
    )
    return top_k_df.union(
        pruned_tag_matches_df.select("tag", "place", "other_tag", "size", F.lit(1.0))
    )


def assign_lists_to_buckets(
    members_df: DataFrame, lists_per_slice: int = LISTS_PER_SLICE
) -> DataFrame:
    """Group ``(list_id, weight, rank, n_lists)`` into one row per list and ``bucket`` holding any of its tags.

    Each row has the list's ``weight`` and ascending ``ranks``, plus the ``positions`` and ``slices`` of the
    tags assigned to that bucket.
    """
    lists_df = members_df.groupBy("list_id", "weight").agg(
        F.sort_array(F.collect_list(F.struct("rank", "n_lists"))).alias("members")
    )
    lists_df = checkpoint_dataframe(lists_df.filter(F.size("members") > 1))
    n_buckets = _compute_bucket_count(lists_df)

    def assign_bucket(member: Column, position: Column) -> Column:
        n_slices = F.ceil(member["n_lists"] / lists_per_slice)
        slice_id = F.when(
            n_slices > 1, F.pmod(F.xxhash64("list_id"), n_slices)
        ).otherwise(_UNSPLIT_SLICE_ID)
        bucket = F.pmod(F.xxhash64(member["rank"], slice_id), F.lit(n_buckets))
        return F.struct(
            bucket.alias("bucket"),
            (position + 1).alias("position"),
            slice_id.alias("slice"),
        )

    n_runs = F.size("borders") - 1
    runs = F.arrays_zip(
        F.slice("borders", F.lit(1), n_runs), F.slice("borders", F.lit(2), n_runs)
    )
    bucket_tags = F.slice("placed", F.col("start") + 1, F.col("end") - F.col("start"))
    return (
        lists_df.withColumn(
            "placed",
            F.sort_array(
                F.transform(
                    F.slice("members", F.lit(2), F.size("members")), assign_bucket
                )
            ),
        )
        .withColumns(
            {
                "buckets": F.transform("placed", lambda tag: tag["bucket"]),
                "ranks": F.col("members.rank"),
            }
        )
        .withColumn("borders", run_boundaries(F.col("buckets")))
        .select("weight", "ranks", "placed", F.inline(runs).alias("start", "end"))
        .select(
            bucket_tags["bucket"][0].alias("bucket"),
            "weight",
            F.slice("ranks", F.lit(1), F.array_max(bucket_tags["position"]) + 1).alias(
                "ranks"
            ),
            bucket_tags["position"].alias("positions"),
            bucket_tags["slice"].alias("slices"),
        )
    )


def _compute_bucket_count(lists_df: DataFrame) -> int:
    """Return a bucket count large enough to use all cores and keep each bucket within ``RANKS_PER_BUCKET``."""
    length = F.size("members")
    length_stats = (
        lists_df.groupBy(F.floor(F.log2(length)))
        .agg(F.max(length), F.sum(length))
        .collect()
    )
    n_buckets = lists_df.sparkSession.sparkContext.defaultParallelism
    while (
        sum(
            n_ranks * min(1, max_length / n_buckets)
            for _, max_length, n_ranks in length_stats
        )
        > RANKS_PER_BUCKET
    ):
        n_buckets *= 2
    return n_buckets


def _count_overlaps(bucketed_df: DataFrame, k: int, min_overlap: int) -> DataFrame:
    """Return ``(rank, other_rank, n_both)`` for a superset of the top-k pairs, with the less frequent tag first."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aggregate_pair_weights(
            k, min_overlap, _iter_tag_pairs(pa.concat_batches(list(batches)))
        )

    counts_df = bucketed_df.groupBy("bucket").applyInArrow(
        count_pairs, "rank bigint, other_rank bigint, n_both bigint"
    )
    pairs_df = counts_df.groupBy("rank", "other_rank").agg(
        F.sum("n_both").alias("n_both")
    )
    return checkpoint_dataframe(pairs_df.filter(F.col("n_both") >= min_overlap))


def _iter_tag_pairs(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    """Pair each of the bucket's tags with the more frequent tags in its lists, in bounded chunks sorted by rank."""
    ranks = batch["ranks"].flatten().to_numpy()
    lengths = batch["ranks"].value_lengths().to_numpy()
    parent_idx = pc.list_parent_indices(batch["positions"]).to_numpy()
    n_preceding, slices = (
        batch[name].flatten().to_numpy() for name in ("positions", "slices")
    )
    offsets = (lengths.cumsum() - lengths)[parent_idx]
    weights = batch["weight"].to_numpy()[parent_idx]
    tag_ranks = ranks[offsets + n_preceding]
    order = np.argsort(tag_ranks, kind="stable")
    for chunk in np.split(
        order, np.flatnonzero(np.diff(n_preceding[order].cumsum() // PAIRS_AT_ONCE)) + 1
    ):
        counts = n_preceding[chunk]
        idx = np.repeat(chunk, counts)
        other_idx = (
            offsets[idx]
            + np.arange(len(idx))
            - np.repeat(counts.cumsum() - counts, counts)
        )
        yield pa.table(
            [tag_ranks[idx], slices[idx], ranks[other_idx], weights[idx]],
            [*_PAIR_COUNT_KEYS, "weight"],
        )


def _aggregate_pair_weights(
    k: int, min_overlap: int, chunks: Iterator[pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Sum weights per tag pair. Input is sorted by rank, so only the last tag's sums carry over between chunks."""
    pending = []
    for chunk in chunks:
        pair_counts = _sum_weights([*pending, chunk])
        is_pending = pc.equal(pair_counts["rank"], chunk["rank"][-1])
        pending = [pair_counts.filter(is_pending)]
        yield from _filter_candidate_pairs(
            pair_counts.filter(pc.invert(is_pending)), k, min_overlap
        )
    for pair_counts in pending:
        yield from _filter_candidate_pairs(pair_counts, k, min_overlap)


def _sum_weights(tables: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(tables, promote_options="default")
    sums = combined.group_by(_PAIR_COUNT_KEYS, use_threads=False).aggregate(
        [("weight", "sum")]
    )
    return sums.rename_columns({"weight_sum": "weight"})


def _filter_candidate_pairs(
    pair_counts: pa.Table, k: int, min_overlap: int
) -> list[pa.RecordBatch]:
    """Keep all partial sums of salted tags, plus the complete sums that are top-k candidates for either tag."""
    is_complete = pc.field("slice") == _UNSPLIT_SLICE_ID
    complete_counts = pair_counts.filter(
        is_complete & (pc.field("weight") >= min_overlap)
    )
    rank, other_rank, overlap = (
        complete_counts[name].to_numpy() for name in ("rank", "other_rank", "weight")
    )
    is_candidate = _is_top_k_candidate(
        rank, overlap, other_rank, k
    ) | _is_top_k_candidate(other_rank, overlap, rank, k)
    candidates = pa.concat_tables(
        [pair_counts.filter(~is_complete), complete_counts.filter(is_candidate)]
    )
    return (
        candidates.select(["rank", "other_rank", "weight"])
        .rename_columns({"weight": "n_both"})
        .to_batches()
    )


def _is_top_k_candidate(
    rank: np.ndarray, overlap: np.ndarray, other_rank: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask selecting the ``k`` largest ``other_rank`` values for each ``(rank, overlap)``.

    For equal overlap, the less frequent tag is more similar, and frequency ties are broken by ascending name.
    Descending rank encodes this order, so a pair with ``k`` others ahead of it cannot be in the tag's top-k.
    """
    order = np.lexsort((-other_rank, overlap, rank))
    current_idx = order[k:]
    lag_idx = order[: max(len(order) - k, 0)]
    mask = np.ones(len(order), dtype=bool)
    mask[current_idx] = (rank[current_idx] != rank[lag_idx]) | (
        overlap[current_idx] != overlap[lag_idx]
    )
    return mask
