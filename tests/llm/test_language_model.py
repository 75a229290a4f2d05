"""Test HMM recursions against brute-force path enumeration, and corpus scores against a Python reference."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyfit.llm import queries
from tallyfit.llm.hmm import HiddenMarkovModel
from tallyfit.llm.language_model import N_CLASSES, LanguageModel
from tallyfit.llm.words import counts_to_offsets, split_words
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import assert_rows, collect_rows, get_sample_data_dir

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 0, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = counts_to_offsets([len(sequence) for sequence in SEQUENCES])
TRAINING_TEXTS = [
    generate_text(300, seed, lang) for seed in range(8) for lang in ("en", "de")
] + [None, "The\tÉ " + "x" * 99]


@pytest.fixture
def hmm():
    dirichlet = np.random.default_rng(1).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3)
    )


def compute_path_probabilities(hmm, sequence):
    return {
        path: hmm.start[path[0]]
        * hmm.transition[path[:-1], path[1:]].prod()
        * hmm.emission[path, sequence].prod()
        for path in product(range(3), repeat=len(sequence))
    }


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def test_likelihoods_match_sum_over_all_paths(hmm):
    expected = [
        math.log10(sum(compute_path_probabilities(hmm, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(expected)


def test_expected_counts_match_posterior_weighted_path_counts(hmm):
    start_counts, transition_counts, emission_counts = map(np.zeros_like, hmm)
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(hmm, sequence)
        for path, probability in path_probabilities.items():
            posterior = probability / sum(path_probabilities.values())
            start_counts[path[0]] += posterior
            np.add.at(transition_counts, (path[:-1], path[1:]), posterior)
            np.add.at(emission_counts, (path, sequence), posterior)
    assert hmm.expected_counts(SYMBOLS, OFFSETS) == pytest.approx(
        np.concatenate([start_counts, *transition_counts, *emission_counts])
    )


def test_long_sequence_does_not_underflow(hmm):
    uniform_hmm = hmm._replace(emission=np.full((3, 4), 0.25))
    assert uniform_hmm.log10_likelihoods(
        np.zeros(9000, int), np.array([0, 9000])
    ) == pytest.approx(9000 * math.log10(0.25))


def test_chunking_long_sequences_preserves_likelihoods(hmm, monkeypatch):
    offsets = counts_to_offsets([3, 2000, 40, 256, 1024, 11, 255])
    symbols = np.random.default_rng(2).integers(4, size=offsets[-1])
    expected = hmm.log10_likelihoods(symbols, offsets)
    monkeypatch.setattr("tallyfit.llm.hmm.MAX_STEPS", 20)
    monkeypatch.setattr("tallyfit.llm.hmm.STRETCHES_AT_ONCE", 2)
    assert hmm.log10_likelihoods(symbols, offsets) == pytest.approx(expected, rel=1e-12)


def test_scores_use_counts_of_tokens_missing_from_lookup(spark):
    model = LanguageModel.fit(
        documents(spark, TRAINING_TEXTS), n_states=3, n_iterations=2, lookup_tokens=40
    )
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    assert dict(collect_rows(model.vocabulary)) == counts and len(
        model.lookup.counts
    ) <= 40 < len(counts)

    def encode_token(token):
        return model.lookup.encode(split_words(pa.array([token])).padded(1))[1][0]

    symbol_totals = Counter(range(N_CLASSES))
    for token, count in counts.items():
        symbol_totals[encode_token(token)] += count + 1

    def compute_reference_scores(tokens):
        log_forward = np.log(model.hmm.start)
        for token in tokens:
            emission_probs = (
                model.hmm.emission[:, encode_token(token)]
                * (counts[token] + 1)
                / symbol_totals[encode_token(token)]
            )
            log_forward = np.logaddexp.reduce(
                (log_forward + np.log(emission_probs))[:, None]
                + np.log(model.hmm.transition)
            )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            unigram_score,
            np.logaddexp.reduce(log_forward) / np.log(10),
        )

    texts = [
        *TRAINING_TEXTS[-3:],
        "",
        "unseen unseen THE é",
        generate_text(200, "new", "fr"),
    ]
    expected = [
        (i, *compute_reference_scores(reference_tokenize(text)))
        for i, text in enumerate(texts)
    ]
    assert_rows(model.score(documents(spark, texts)), expected)


def test_model_penalizes_language_switching_regardless_of_partitioning(spark):
    english = generate_text(100, "a").split()
    german = generate_text(100, "b", "de").split()
    eval_docs = documents(
        spark,
        [" ".join(english + german), " ".join(map(" ".join, zip(english, german)))],
    )
    single_partition_scores, multi_partition_scores = (
        collect_by_doc_id(
            LanguageModel.fit(
                documents(spark, TRAINING_TEXTS).repartition(n), n_states=4
            ).score(eval_docs),
            "score",
        )
        for n in (1, 5)
    )
    assert single_partition_scores == pytest.approx(multi_partition_scores, rel=1e-5)
    assert single_partition_scores[0] > single_partition_scores[1] + 20


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = queries.language_model_scores(
        spark, get_sample_data_dir("sf0.01")
    ).filter("held_out")
    n_docs, n_better = held_out.agg(
        F.count("*"), F.count_if(F.col("score").between(F.col("base_score"), 0))
    ).first()
    assert n_better > 0.95 * n_docs > 100
