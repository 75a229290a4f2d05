"""Test tag rankings on a hand-checked catalogue, and tag overlap against Python set operations."""

from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyfit.functions.numbers import parse_integer
from tallyfit.operators import overlap, tags
from tallyfit.operators.overlap import find_related_tags
from tests.support import assert_rows, table


@pytest.fixture
def catalogue(spark):
    return table(
        spark,
        "artist string, tags string, plays string",
        ("Ash", "Rock; pop", "1000"),
        ("Bay", "rock;pop;", "900"),
        ("Bay", "rock", "1000"),
        ("Cove", "jazz; ", "85"),
        ("Dune", None, ""),
    )


def test_whitespace_token_counts_as_empty_tag(catalogue):
    assert_rows(
        tags.top_tags(catalogue, "tags", 9),
        [(1, "rock", 3), (2, "pop", 2), (3, "", 1), (4, "jazz", 1)],
    )


def test_matches_raw_tags_and_compares_plays_as_strings_by_default(catalogue):
    filtered_df = tags.filter_by_top_tags(catalogue, "tags", 2)
    assert_rows(
        tags.top_entities(filtered_df, "artist", "plays", 10), [(1, "Bay", "900")]
    )


def test_ranks_with_normalised_tags_and_numeric_plays(catalogue):
    numeric_df = catalogue.withColumn("plays", parse_integer(F.col("plays")))
    filtered_df = tags.filter_by_top_tags(numeric_df, "tags", 2, normalize=True)
    assert_rows(
        tags.top_entities(filtered_df, "artist", "plays", 10),
        [(1, "Ash", 1000), (2, "Bay", 1000)],
    )


def test_tag_count_ranking_breaks_ties_by_plays_as_strings(catalogue):
    expected = [(1, "Bay", "900", 2), (2, "Cove", "85", 2), (3, "Ash", "1000", 2)]
    assert_rows(
        tags.top_entities_by_tag_count(catalogue, "artist", "plays", "tags", 3),
        expected,
    )


@pytest.mark.parametrize(
    ("lists_per_slice", "min_overlap"), [(5, 2), (5, 3), (10**6, 1)]
)
def test_overlap_is_exact_when_tags_are_split_across_tasks_and_batches(
    spark, monkeypatch, lists_per_slice, min_overlap
):
    rng = Random(2)
    tag_sets = [
        {f"t{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(9))}
        for _ in range(200)
    ]
    tag_sets += [{"t1", "twin"}] * 100 + [{f"t{i}" for i in range(300)}]
    tag_sets += [{f"t{i}", "t2", *(f"same{j}" for j in range(9))} for i in range(1, 5)]
    entity_ids_by_tag = {
        tag: {i for i, tag_set in enumerate(tag_sets) if tag in tag_set}
        for tag in set().union(*tag_sets)
    }

    candidates_by_tag = {tag: [] for tag in entity_ids_by_tag}
    for (tag, ids), (other_tag, other_ids) in permutations(
        entity_ids_by_tag.items(), 2
    ):
        if len(ids & other_ids) >= min_overlap:
            candidates_by_tag[tag].append(
                (
                    -len(ids & other_ids) / len(ids | other_ids),
                    other_tag,
                    len(ids & other_ids),
                )
            )
    expected = [
        (tag, rank, other_tag, overlap_count, -neg_jaccard)
        for tag, candidates in candidates_by_tag.items()
        for rank, (neg_jaccard, other_tag, overlap_count) in enumerate(
            sorted(candidates)[:3], 1
        )
    ]

    entities_df = table(
        spark,
        "tags array<string>",
        (None,),
        *[(list(tag_set),) for tag_set in tag_sets],
    )
    monkeypatch.setattr(overlap, "PAIRS_AT_ONCE", 7)
    assert_rows(
        find_related_tags(entities_df, "tags", 3, min_overlap, lists_per_slice),
        expected,
    )


def test_related_tags_break_ties_by_name_for_long_shared_list(spark):
    names = [f"t{i:04d}" for i in range(2000)]
    related_df = find_related_tags(
        table(spark, "tags array<string>", (names,), (names[::-1],)), "tags", 2
    )
    expected_tags = {
        tag: [other for other in names[:3] if other != tag][:2] for tag in names
    }
    assert_rows(
        related_df,
        [
            (tag, rank, other, 2, 1.0)
            for tag in names
            for rank, other in enumerate(expected_tags[tag], 1)
        ],
    )


def test_shuffle_size_scales_linearly_with_list_length(spark):
    def count_shuffled_values(list_length):
        members_df = spark.range(list_length).selectExpr(
            "0 list_id", "2 weight", "id rank", "1 n_lists"
        )
        return (
            overlap.assign_lists_to_buckets(members_df)
            .agg(F.sum(F.size("ranks") + 2 * F.size("positions")))
            .first()[0]
        )

    assert count_shuffled_values(8000) / count_shuffled_values(4000) == pytest.approx(
        2, rel=0.05
    )
