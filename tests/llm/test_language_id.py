"""Tests for language identification: codewords, decoding and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pytest

from tallyfit.errors import TallyfitError
from tallyfit.llm import queries
from tallyfit.llm.language_id import LanguageIdentifier, build_codewords
from tallyfit.llm.sampling import sample_per_label
from tallyfit.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows, get_sample_data_dir, table


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (None, generate_text(100, seed, lang), lang, None)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    return LanguageIdentifier.fit(
        table(
            spark,
            DOCUMENT_SCHEMA,
            *rows,
            (1, "unlabelled", None, None),
            (2, None, "en", None),
        )
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(
    n_languages,
):
    codewords = build_codewords(n_languages)
    assert (codewords @ codewords.T)[~np.eye(n_languages, dtype=bool)].max() <= 0
    assert (abs(codewords.sum(axis=0)) < n_languages).all()


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_model = LanguageIdentifier(
        list("abcd"), np.zeros(0), np.full(codewords.shape, 1 / 7)
    )
    for language_index, codeword in enumerate(codewords):
        assert (
            uniform_model.decode(codeword * (1 - 2 * np.eye(7)))[0] == language_index
        ).all()

    equidistant_bits = codewords[0].copy()
    flip_indices = np.flatnonzero(codewords[0] != codewords[1])[:2]
    equidistant_bits[flip_indices] *= -1
    assert uniform_model.decode(equidistant_bits[None])[2] == pytest.approx(0)
    reliability = uniform_model.reliability.copy()
    reliability[1] = (equidistant_bits == codewords[1]) / 5
    assert (
        replace(uniform_model, reliability=reliability).decode(equidistant_bits[None])[
            0
        ]
        == 1
    )


def test_identifies_unseen_texts_and_marks_texts_without_letters_undetermined(
    spark, identifier
):
    texts = [generate_text(8, "new", lang) for lang in SYLLABLES] + [
        generate_text(30, "new", "de").upper(),
        None,
        "",
        "12 €! 😀",
    ]
    predictions = identifier.identify(documents(spark, texts))
    assert collect_by_doc_id(predictions, "lang_pred") == [
        *SYLLABLES,
        "de",
        "und",
        "und",
        "und",
    ]
    assert collect_by_doc_id(predictions, "ambiguous") == [False] * 4 + [True] * 3
    assert collect_by_doc_id(predictions, "score") == pytest.approx(
        [1] * 4 + [0] * 3, abs=0.05
    )


def test_unknown_script_is_ambiguous_and_long_text_is_not_truncated(spark, identifier):
    predictions = identifier.identify(
        documents(spark, ["ж", "the " * 100_000 + generate_text(300, "end", "fr")])
    )
    assert collect_by_doc_id(predictions, "ambiguous") == [True, False]
    assert collect_by_doc_id(predictions, "lang_pred")[1] == "fr"


@pytest.mark.parametrize(("texts", "expected"), [([], "und"), (["only one"], "en")])
def test_fit_with_fewer_than_two_languages(spark, texts, expected):
    predictions = LanguageIdentifier.fit(documents(spark, texts)).identify(
        documents(spark, ["anything"])
    )
    assert collect_by_doc_id(predictions, "lang_pred") == [expected]


def test_sample_per_label_is_bounded_and_deterministic(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'common' END AS label"
    )
    sample = sample_per_label(df, "label", "id", max_rows=50, max_labels=2)
    assert_rows(sample.groupBy("label").count(), [("common", 50), ("rare", 3)])
    assert_rows(
        sample_per_label(df.repartition(7), "label", "id", 50, 2), collect_rows(sample)
    )
    with pytest.raises(TallyfitError, match="more than 1 distinct"):
        sample_per_label(df, "label", "id", 50, max_labels=1)


@pytest.mark.parametrize("max_rows", [50, 1000])
def test_duplicates_do_not_reduce_sample_size(spark, max_rows):
    df = spark.range(100_000).selectExpr(
        "'en' AS label", "concat('text ', least(id, 499)) AS text"
    )
    sample = collect_rows(sample_per_label(df, "label", "text", max_rows, max_labels=1))
    assert len(sample) == min(max_rows, 500)
    assert_rows(
        sample_per_label(df.distinct(), "label", "text", max_rows, max_labels=1), sample
    )


def test_held_out_accuracy(spark):
    docs = read_table(spark, get_sample_data_dir("sf0.01"), "documents")
    held_out = (
        queries.predicted_languages(spark, get_sample_data_dir("sf0.01"))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        np.mean(
            [
                lang_pred == lang
                for lang_pred, lang in collect_rows(
                    held_out.select("lang_pred", "lang")
                )
            ]
        )
        > 0.99
    )
