"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfit.llm import queries, queries_sql
from tallyfit.llm.cliques import are_near_centre
from tallyfit.llm.components import find_connected_components
from tallyfit.llm.minhash import Banding, Grams
from tallyfit.llm.similarity_join import JaccardJoin
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_text,
    words,
)
from tests.support import assert_matches_sql, assert_rows, get_sample_data_dir, table


def generate_numbered_words(start, n_words):
    return " ".join(f"w{i}" for i in range(start, start + n_words))


def make_near_duplicate(original_words, seed):
    rng = Random(seed)
    edited_words = list(original_words)
    for _ in range(rng.randrange(4)):
        edited_words[rng.randrange(len(edited_words))] = "other"
    return " ".join(edited_words)


def cluster_by_brute_force(texts):
    tokenized_texts = [tuple((text or "").lower().split()) for text in texts]
    ngram_sets = [
        set(zip(*(tokens[i:] for i in range(5)))) or {tokens}
        for tokens in tokenized_texts
    ]
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in ngram_sets] for a in ngram_sets]
    )
    cluster_ids = np.arange(len(texts))
    for _ in texts:
        cluster_ids = np.where(adjacency, cluster_ids, len(texts)).min(axis=1)
    return list(
        zip(
            range(len(texts)),
            cluster_ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
        )
    )


CLUSTER = [make_near_duplicate(words(100, "original"), seed) for seed in range(120)]
CHAIN = [generate_numbered_words(8 * step, 100) for step in range(40)]
SHORT_TEXTS = [
    None,
    "",
    " \n",
    "a b",
    "A  b",
    "a b c",
    "b a",
    "a b c d e",
    "a b c d e f",
]
TEXTS = Random(0).sample(
    [*CLUSTER, *CHAIN, *SHORT_TEXTS, *(generate_text(60, seed) for seed in range(31))],
    200,
)


@pytest.mark.parametrize("block_texts", [3, 512])
def test_clusters_and_edge_counts_match_brute_force_for_any_block_size(
    spark, block_texts
):
    join = JaccardJoin(block_texts=block_texts)
    expected = cluster_by_brute_force(TEXTS)
    with ThreadPoolExecutor() as pool:
        clusters, deduplicated = pool.map(
            lambda transform: transform(documents(spark, TEXTS)),
            [join.classes, join.drop_duplicates],
        )
    assert_rows(clusters, expected)
    assert collect_by_doc_id(deduplicated, "doc_id") == sorted(
        {row[1] for row in expected}
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_texts_near_any_centre_form_a_clique(threshold):
    shifted_texts = [
        generate_numbered_words(start, length)
        for start in range(9)
        for length in range(80, 125, 3)
    ]
    ngrams = Grams.of(pa.array([*TEXTS, *shifted_texts]).fill_null(""), 5)
    overlaps = ngrams.overlaps()
    similarities = overlaps / (
        overlaps.diagonal()[:, None] + overlaps.diagonal() - overlaps
    )
    centres = [
        Grams.of(pa.array(texts), 5).consensus()
        for texts in (CLUSTER, CLUSTER[:1], CHAIN[:1], CHAIN)
    ]
    cliques = [
        np.flatnonzero(are_near_centre(ngrams, centre, threshold)) for centre in centres
    ]
    assert all(
        (similarities[np.ix_(clique, clique)] >= threshold).all() for clique in cliques
    )
    assert len(cliques[0]) > 20 and len(cliques[2]) > 5 and len(cliques[3]) == 0


def test_verification_cost_is_linear_in_near_duplicate_group_size(spark, monkeypatch):
    partner_totals = []
    original_verify = JaccardJoin._verify

    def verify_spy(join, docs, members, n_partners):
        partner_totals.append(members.agg(F.sum(n_partners)).first()[0])
        return original_verify(join, docs, members, n_partners)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    near_duplicates = [
        f"{generate_numbered_words(0, 100)} visit{i % 290}" for i in range(300)
    ]
    texts = [
        *near_duplicates,
        generate_numbered_words(0, 120),
        generate_numbered_words(0, 140),
        *SHORT_TEXTS,
    ]
    assert_rows(
        JaccardJoin(block_texts=10).classes(documents(spark, texts)),
        cluster_by_brute_force(texts),
    )
    assert sum(partner_totals) < 2 * len(texts)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    at_threshold = generate_numbered_words(0, 84)
    below_threshold = generate_numbered_words(21, 83)
    prefix = generate_numbered_words(1000, 60_000)
    texts = [
        generate_numbered_words(0, 104),
        at_threshold,
        below_threshold,
        *(f"{prefix} {generate_text(20_000, seed)}" for seed in (1, 2)),
    ]
    assert collect_by_doc_id(
        JaccardJoin().classes(documents(spark, texts)), "class_id"
    ) == [0, 0, 2, 3, 4]


def test_handles_null_and_duplicate_keys(spark):
    near_duplicate = generate_numbered_words(1, 100)
    unrelated = generate_text(50, 1)
    rows = [
        (5, CHAIN[0]),
        (5, CHAIN[0]),
        (None, near_duplicate),
        (7, unrelated),
        (7, generate_text(50, 2)),
        (None, "x"),
        (None, "x"),
    ]
    docs = table(spark, DOCUMENT_SCHEMA, *[(*row, None, None) for row in rows])
    expected = [
        (5, 5, 2),
        (5, 5, 2),
        (None, 5, 2),
        (7, 7, 0),
        (7, 7, 0),
        (None, None, 1),
        (None, None, 1),
    ]
    assert_rows(JaccardJoin().classes(docs), expected)
    assert_rows(
        JaccardJoin().drop_duplicates(docs).select("doc_id", "text"),
        [rows[0], *rows[3:6]],
    )


def test_banding_reaches_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == (24, 5)
    banding = Banding.for_recall(0.8, 0.9, 64)
    pairs = pa.array(
        [
            generate_numbered_words(200 * pair, n_words)
            for pair in range(3000)
            for n_words in (54, 44)
        ]
    )
    bands = banding.band_hashes(Grams.of(pairs, 5), seed=0)
    assert (bands[::2] == bands[1::2]).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 4)


def test_connected_components_of_long_chains_in_random_order(spark):
    chains = np.random.default_rng(0).permutation(600).reshape(2, -1).tolist()
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows(
        find_connected_components(table(spark, "node bigint, root bigint", *edges)),
        expected,
    )


def test_sample_documents_match_sql(spark):
    clusters = queries.near_duplicate_classes(spark, get_sample_data_dir("sf0.01"))
    assert_matches_sql(
        clusters, queries_sql.NEAR_DUPLICATE_CLASSES, get_sample_data_dir("sf0.01")
    )
