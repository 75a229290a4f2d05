"""Tests for the text CNN against reference calculations, and for toxicity on held-out texts with synthetic insults."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.llm import queries, text_cnn, toxicity
from tallyfit.llm.text_cnn import TextCnn, sigmoid
from tallyfit.llm.toxicity import ToxicityClassifier, find_best_threshold
from tallyfit.sources.tables import read_table
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    insert_toxic_words,
    generate_text,
)
from tests.support import physical_plan, collect_rows, get_sample_data_dir, table

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture
def network():
    normal = np.random.default_rng(0).normal
    embeddings = normal(size=(30, 4)) * (np.arange(30) > 0)[:, None]
    return TextCnn(
        embeddings, normal(size=(5, 3, 4)), normal(size=5), normal(size=6) / 20
    )


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        (
            insert_toxic_words(generate_text(60, seed), seed)
            if seed % 4 == 0
            else generate_text(60, seed)
        )
        for seed in range(400)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return ToxicityClassifier.fit(
        documents(spark, texts), table(spark, LABEL_SCHEMA, *labels)
    )


@pytest.fixture
def thresholds_of(spark, monkeypatch):
    """Return a function that fits thresholds on ``(language, toxic, logit, n_texts)`` groups with a word-count stub."""

    class WordCountStub:
        def logits(self, texts):
            return np.array([len(embedding_ids) - 6.0 for embedding_ids in texts])

    def fit_thresholds(groups, **options):
        examples = [example for *example, n_texts in groups for _ in range(n_texts)]
        rows = [
            (i, lang, toxic, f"w{i}" + " w" * (logit + 5))
            for i, (lang, toxic, logit) in enumerate(examples)
        ]
        docs = table(spark, "doc_id bigint, lang string, toxic int, text string", *rows)
        return ToxicityClassifier.fit(
            docs.drop("toxic"), docs.select("doc_id", "toxic"), **options
        ).thresholds

    monkeypatch.setattr(TextCnn, "fit", lambda *_, **__: WordCountStub())
    return fit_thresholds


def test_logits_max_pool_over_all_windows(network, monkeypatch):
    monkeypatch.setattr(text_cnn, "WINDOWS_AT_ONCE", 4)
    texts = [
        np.random.default_rng(n_words).integers(1, 30, (n_words, 3))
        for n_words in (0, 1, 3, 4, 5, 50)
    ]
    expected = []
    for ids in texts:
        vectors = np.vstack([network.embeddings[ids].sum(axis=1), np.zeros((3, 4))])
        responses = [
            (vectors[start : start + 3] * network.filters).sum(axis=(1, 2))
            for start in range(len(ids) + 1)
        ]
        expected.append(
            np.append(np.maximum(np.max(responses, axis=0) + network.biases, 0), 1)
            @ network.output
        )
    assert network.logits(texts) == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    texts = list(np.random.default_rng(1).integers(1, 30, (4, 9, 3)))
    labels = np.array([0, 1, 1, 0])

    def compute_loss():
        return np.logaddexp(0, network.logits(texts) * (1 - 2 * labels)).sum()

    windows = np.stack(
        [network._strongest_windows(embedding_ids) for embedding_ids in texts]
    )
    word_grads, *dense_grads = network._gradients(windows, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, windows, word_grads[:, :, :, None])
    for weights, gradient in zip(
        vars(network).values(), [embedding_grads, *dense_grads], strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )
            weights[index] -= 1e-7


def test_classifies_unseen_texts_regardless_of_insult_position(spark, classifier):
    clean = [
        *(generate_text(200, f"new {seed}") for seed in range(20)),
        None,
        "",
        generate_text(60_000, "long"),
    ]
    toxic = [
        *(insert_toxic_words(text, 0) for text in clean[:20]),
        "BLORP!",
        clean[-1] + " snarkfiend",
    ]
    docs = documents(spark, clean + toxic)
    assert collect_by_doc_id(classifier.classify(docs), "flagged") == [False] * len(
        clean
    ) + [True] * len(toxic)
    assert collect_by_doc_id(classifier.remove_toxic(docs), "text") == clean
    assert physical_plan(classifier.classify(docs)).count("ArrowEvalPython") == 1


def test_language_affects_threshold_but_not_score(spark, classifier):
    strict_classifier = ToxicityClassifier(classifier.network, {"de": 1e-9})
    docs = table(
        spark, "doc_id int, lang string", (0, "de"), (1, "xx"), (2, None)
    ).withColumn("text", F.lit("the"))
    assert len(set(collect_by_doc_id(strict_classifier.classify(docs), "score"))) == 1
    assert collect_by_doc_id(strict_classifier.classify(docs), "flagged") == [
        True,
        False,
        False,
    ]


def test_threshold_changes_from_default_only_with_enough_errors():
    logits = np.array([-5.0] * 20 + [-2.0] * 10)
    is_toxic = np.arange(30) >= 20
    assert sigmoid(-5) < find_best_threshold(logits, is_toxic) <= sigmoid(-2)
    assert find_best_threshold(-logits, ~is_toxic) > sigmoid(2)
    assert find_best_threshold(logits[:21], is_toxic[:21]) == 0.5


def test_rare_language_is_calibrated_on_out_of_sample_labels(
    thresholds_of, monkeypatch
):
    groups = [
        ("en", 0, -4, 1000),
        ("en", 1, 4, 1000),
        ("xx", 0, -4, 20),
        ("xx", 1, -2, 20),
        ("xx", None, -1, 99),
    ]
    thresholds = thresholds_of(groups, max_texts_per_label=30)
    assert sigmoid(-4) < thresholds.get("xx", 0.5) <= sigmoid(-2)
    assert thresholds["en"] == 0.5
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_KEYS", 0)
    assert thresholds_of(groups, max_texts_per_label=30) == thresholds


@pytest.mark.parametrize("max_texts", [60, 600, 6000])
def test_thresholds_are_independent_of_sample_size(thresholds_of, max_texts):
    groups = [("en", 0, -4, 2500), ("en", 0, -1, 100), ("en", 1, -1, 300)]
    groups += [("de", 0, -4, 2000), ("de", 0, 1, 600), ("de", 1, 1, 300)]
    expected = {"en": sigmoid(-1), "de": sigmoid(1.05)}
    assert thresholds_of(groups, max_texts_per_label=max_texts) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("labels", "options"),
    [([], {}), ([(0, 0)], {}), ([(0, 1)], {"max_sample_bytes": 3})],
)
def test_flags_nothing_when_sample_has_no_toxic_examples(spark, labels, options):
    docs = documents(spark, ["blorp", "the"])
    assert (
        ToxicityClassifier.fit(docs, table(spark, LABEL_SCHEMA, *labels), **options)
        .remove_toxic(docs)
        .count()
        == 2
    )


def test_held_out_accuracy(spark):
    held_out_df = queries.toxicity_scores(spark, get_sample_data_dir("sf0.1")).filter(
        "held_out"
    )
    labelled_df = held_out_df.join(
        read_table(spark, get_sample_data_dir("sf0.1"), "labels"), "doc_id"
    )
    predicted, labels = np.array(
        collect_rows(labelled_df.select("predicted", "toxic"))
    ).T
    assert predicted[labels == 1].mean() > 0.8
    assert predicted[labels == 0].mean() < 0.01
