"""Test nearest neighbours against brute-force pairwise cosine similarity."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tallyfit.plans.artists import similar_artists
from tallyfit.plans.sql_parts import TAGS
from tests.support import collect_rows, run_sql, get_sample_data_dir, table

CORPUS_SCHEMA = "name string, terms array<string>"


def check_and_get_similarity_ratios(neighbours_df, occurrences, k):
    """Validate similarities, ranks and counts, and return each similarity divided by the optimum at its rank."""
    counts = Counter(occurrences)
    name_index, term_index = (
        {value: i for i, value in enumerate(set(column))} for column in zip(*counts)
    )
    profiles = np.zeros((len(name_index), len(term_index)))
    for (name, term), count in counts.items():
        profiles[name_index[name], term_index[term]] = count
    profiles /= (profiles > 0).sum(axis=0)
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = profiles @ profiles.T
    np.fill_diagonal(cosines, 0)

    neighbours = defaultdict(list)
    pair_similarities = {}
    ratios = []
    for name, rank, neighbour, similarity in sorted(collect_rows(neighbours_df)):
        assert similarity == pytest.approx(
            cosines[name_index[name], name_index[neighbour]], rel=1e-9, abs=0
        )
        assert (
            pair_similarities.setdefault(frozenset((name, neighbour)), similarity)
            == similarity
        )
        neighbours[name].append((neighbour, similarity))
        assert rank == len(neighbours[name])
    for name, row in name_index.items():
        exact_top_k = -np.sort(-cosines[row][cosines[row] > 0])[:k]
        similarities = list(dict(neighbours[name]).values())
        assert len(neighbours[name]) == len(similarities) == len(exact_top_k)
        assert similarities == sorted(similarities, reverse=True)
        ratios.extend(similarities / exact_top_k)
    return np.array(ratios)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_similar_artists_are_near_optimal_with_exact_cosine_similarity(
    spark, odd_tables, tables
):
    data_dir = odd_tables if tables == "odd" else get_sample_data_dir("sf0.01")
    _, occurrences = run_sql(
        f"WITH {TAGS} SELECT artist, tag FROM tagged WHERE artist IS NOT NULL", data_dir
    )
    assert (
        check_and_get_similarity_ratios(
            similar_artists(spark, data_dir), occurrences, 5
        )
        >= 0.9
    ).mean() >= 0.95


def generate_mixed_profiles(n_entities):
    """Generate synthetic profiles, each a random combination of a few frequent terms."""
    rng = Random(5)
    return [
        (f"e{i}", [f"t{term}" for term in rng.sample(range(24), 6)])
        for i in range(n_entities)
    ]


def test_similar_artists_returns_no_rows_for_empty_input(spark, empty_tables):
    neighbours_df = similar_artists(spark, empty_tables)
    assert neighbours_df.columns == ["artist", "place", "other_artist", "similarity"]
    assert neighbours_df.isEmpty()
