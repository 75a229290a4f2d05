"""Edge cases for all operators and stages: nulls, duplicates, large texts, column name conflicts and empty tables."""

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tallyfit.llm.decontamination import Benchmark
from tallyfit.llm.language_id import LanguageIdentifier
from tallyfit.llm.language_model import LanguageModel
from tallyfit.llm.licenses import scan_licenses
from tallyfit.llm.mixing import MixtureLevel, Mixture
from tallyfit.llm.quality import assess_quality
from tallyfit.llm.queries import TOKENIZER_FILE
from tallyfit.llm.similarity_join import JaccardJoin
from tallyfit.llm.token_counts import count_tokens
from tallyfit.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_extra_columns
from tests.support import assert_rows, collect_rows, table

EDGE_CASE_ROWS = [
    (None, None, None, None),
    (None, generate_text(60, 0), "en", None),
    (1, "", "en", "a"),
    (2, " \t\n", None, "a"),
    *[(3, generate_text(60, 1, "de"), "de", "b")] * 3,
    (3, "\x00😀 ", "", ""),
    (-(2**63), generate_text(40_000, 2), "en", "a"),
    (2**63 - 1, "x" * 2**20, "en", "a"),
]
# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMNS = """n_tokens N_BYTES n_words kept score matches matches_found class_id epoch licenses lang_pred fields
    toxicity threshold key digest node identity leaf _leaf _cut _epoch tokens language toxic row count a.b""".split()


def count(docs):
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def score(docs):
    return (
        LanguageModel.fit(docs, n_states=2, n_iterations=1)
        .score(docs)
        .withColumn("score", F.round("score", 1))
    )


def find_leaks(docs):
    return Benchmark(
        table(
            docs.sparkSession,
            "item_id string, text string",
            ("q", generate_text(20, 0)),
        )
    ).find_in(docs)


def link(docs):
    return JaccardJoin().classes(docs)


def mix(docs):
    return Mixture(docs, [MixtureLevel("lang"), MixtureLevel("source")]).select()


def identify(docs):
    return LanguageIdentifier.fit(docs).identify(docs)


def classify(docs):
    return ToxicityClassifier.fit(
        docs, docs.select("doc_id", F.expr("int(doc_id = 3) AS toxic"))
    ).classify(docs)


OPERATORS = [
    count,
    assess_quality,
    score,
    find_leaks,
    link,
    mix,
    scan_licenses,
    identify,
    classify,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, operator):
    docs = table(spark, DOCUMENT_SCHEMA, *EDGE_CASE_ROWS)
    with ThreadPoolExecutor() as pool:
        baseline_df, conflicting_df, empty_df = pool.map(
            operator,
            [
                docs,
                with_extra_columns(docs, CONFLICTING_COLUMNS),
                table(spark, DOCUMENT_SCHEMA),
            ],
        )

    expected = [
        row
        for row in EDGE_CASE_ROWS
        if operator is not mix or (row[1] or "").strip(" \t\n")
    ]
    assert Counter(
        doc_id for (doc_id,) in collect_rows(baseline_df.select("doc_id"))
    ) == Counter(row[0] for row in expected)
    results = baseline_df.drop("text", "lang", "source").collect()
    if operator not in (link, mix):
        assert next(row[1:] for row in results if row.doc_id == 1) in [
            row[1:] for row in results if row.doc_id is None
        ]

    assert_rows(conflicting_df.select(*baseline_df.columns), collect_rows(baseline_df))
    if "text" in baseline_df.columns:
        n_passthrough_columns = sum(
            name.lower() not in baseline_df.columns for name in CONFLICTING_COLUMNS
        )
        assert set(collect_rows(conflicting_df.drop(*baseline_df.columns))) == {
            ("extra",) * n_passthrough_columns
        }
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_invalid_utf8(spark, operator):
    docs = table(spark, DOCUMENT_SCHEMA, (1, None, "en", "a")).withColumn(
        "text", F.lit(b"caf\xe9 \xff").cast("string")
    )
    assert len(operator(docs).drop("text").collect()) == 1
