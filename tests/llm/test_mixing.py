"""Test mixture budgets against hand-computed values, and document selection against a per-leaf sort."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tallyfit.llm import queries
from tallyfit.llm.mixing import MixtureLevel, Mixture
from tallyfit.llm.recipe import DOMAIN_WEIGHTS
from tests.support import assert_rows, collect_rows, get_sample_data_dir, table

SIZED_DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, domain string, lang string, source string, size int"
)
SOURCE_SIZES = {
    ("web", "en", "a"): 1000,
    ("web", "en", "b"): 10,
    ("web", "de", "c"): 1000,
    ("books", "en", "d"): 1000,
    ("books", "de", "e"): 20,
    ("spam", "en", "f"): 1000,
}
LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
]


def make_mixture(spark, rows, levels=LEVELS, **options):
    return Mixture(
        table(spark, SIZED_DOCUMENT_SCHEMA, *rows),
        levels,
        tokens=F.col("size"),
        **options
    )


@pytest.mark.parametrize(
    ("total_tokens", "max_epochs", "expected"),
    [
        (36, 1, [9, 9, 9, 6, 3, 0]),
        (1200, 1, [590, 10, 300, 280, 20, 0]),
        (1200, 2.5, [575, 25, 300, 250, 50, 0]),
        (2400, 1, [1000, 10, 790, 580, 20, 0]),
        (3000, 1, [1000, 10, 1000, 970, 20, 0]),
        (9000, 1, [1000, 10, 1000, 1000, 20, 0]),
    ],
    ids=[
        "no_shortage",
        "to_siblings",
        "more_epochs",
        "to_other_languages",
        "to_other_domains",
        "all_there_is",
    ],
)
def test_unused_budget_is_redistributed_to_siblings_before_ancestors(
    spark, total_tokens, max_epochs, expected
):
    rows = [(i, "", *path, size) for i, (path, size) in enumerate(SOURCE_SIZES.items())]
    budgets = make_mixture(
        spark, rows, total_tokens=total_tokens, max_epochs=max_epochs
    ).budgets()
    assert {tuple(row.path): row.budget for row in budgets.collect()} == dict(
        zip(SOURCE_SIZES, expected)
    )


def test_each_leaf_fills_its_budget_in_epoch_and_seeded_hash_order(spark):
    rng = Random(1)
    rows = [
        (
            i,
            "",
            None,
            None,
            rng.choice([*"aaaaaaab", None]),
            rng.choice([None, *range(20)]),
        )
        for i in range(9000)
    ]
    mixture = make_mixture(
        spark, rows, [MixtureLevel("source")], corpus_share=0.9, max_epochs=4, seed=3
    )

    sort_keys = [
        F.xxhash64(F.lit(3), F.lit(epoch), F.xxhash64("doc_id", "text"))
        for epoch in range(4)
    ]
    docs = (
        table(spark, SIZED_DOCUMENT_SCHEMA, *rows)
        .filter("size > 0")
        .withColumn("draws", F.array(*sort_keys))
        .collect()
    )
    expected = []
    for (source,), _, _, budget in mixture.budgets().collect():
        source_docs = [doc for doc in docs if doc.source == source]
        for epoch, _, doc in sorted(
            (epoch, doc.draws[epoch], doc) for doc in source_docs for epoch in range(4)
        ):
            if budget > 0:
                expected.append((doc.doc_id, epoch, doc.size))
                budget -= doc.size
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert_rows(mixture.select().select("doc_id", "epoch", "n_tokens"), expected)


def test_duplicate_rows_are_selected_together_and_zero_budget_selects_nothing(spark):
    rows = [(1, "", "web", "en", "a", 10)] * 3
    assert make_mixture(spark, rows, total_tokens=1).select().count() == 3
    assert make_mixture(spark, rows, total_tokens=0).select().count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("source", {"a": -1})


def test_sample_mixture_matches_domain_weights(spark):
    totals = dict(
        collect_rows(
            queries.source_mixture(spark, get_sample_data_dir("sf0.1"))
            .groupBy("domain")
            .sum("n_tokens")
        )
    )
    shares = {domain: total / sum(totals.values()) for domain, total in totals.items()}
    assert shares == pytest.approx(DOMAIN_WEIGHTS, rel=0.03)
