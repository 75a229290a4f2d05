"""Test TF-IDF scores and the document-term matrix on synthetic, hand-checked texts."""

import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyfit.errors import SchemaError
from tallyfit.functions.text import ascii_terms
from tallyfit.jobs.term_matrix import term_matrix, write_term_matrix
from tallyfit.operators import tfidf
from tallyfit.session import session_settings
from tallyfit.sources.csv_files import read_csv_as_text
from tallyfit.sources.tables import read_table
from tests.support import (
    assert_rows,
    physical_plan,
    read_rows_in_file_order,
    collect_rows,
    get_sample_data_dir,
    stages_run,
    table,
)

TEXTS = [
    "Good hotel, good food!",
    "good  ROOM",
    "hotel\nroom café good",
    "!!!",
    "id hotel",
    None,
]


def make_corpus(spark, texts):
    documents_df = table(spark, "id bigint, text string", *enumerate(texts, 1))
    return documents_df.select("id", ascii_terms(F.col("text")).alias("terms"))


def write_reviews(path, rows):
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def test_matrix_keeps_top_two_terms_by_document_frequency(spark):
    matrix_df = term_matrix(make_corpus(spark, TEXTS), "id", 2)
    assert matrix_df.columns == ["id", "good", "hotel"]
    assert collect_rows(matrix_df) == [
        (1, 0.6666667, 0.5),
        (2, 0.3333333, 0.0),
        (3, 0.3333333, 0.0),
        (5, 0.0, 0.5),
    ]


def test_key_column_is_renamed_on_collision_with_term(spark):
    columns = term_matrix(make_corpus(spark, TEXTS), "id", 100).columns
    assert columns == [
        "doc_id",
        "good",
        "hotel",
        "caf",
        "food",
        "hotelroom",
        "id",
        "room",
    ]


def test_joined_vocabulary_matches_local_vocabulary(spark):
    corpus_df = make_corpus(spark, TEXTS)
    ranked_terms_df = tfidf.build_vocabulary(corpus_df, tfidf.MAX_LOCAL_TERMS + 1)
    local_vocab = tfidf.Vocabulary.of(corpus_df, 100)
    joined_vocab = tfidf.Vocabulary(ranked_terms_df, max_local_terms=2)
    assert_rows(
        joined_vocab.score_terms(corpus_df),
        collect_rows(local_vocab.score_terms(corpus_df)),
    )
    assert_rows(
        joined_vocab.score_vectors(corpus_df),
        collect_rows(local_vocab.score_vectors(corpus_df)),
    )
    assert_rows(
        joined_vocab.count_vectors(corpus_df),
        collect_rows(local_vocab.count_vectors(corpus_df)),
    )
    assert (joined_vocab.terms, joined_vocab.size) == (
        local_vocab.terms,
        local_vocab.size,
    )


def test_filtering_vocabulary_preserves_term_indices(spark):
    corpus_df = make_corpus(spark, TEXTS)
    vocabulary = tfidf.Vocabulary(
        tfidf.build_vocabulary(corpus_df, 2).filter("term != 'good'")
    )
    assert_rows(vocabulary.score_vectors(corpus_df), [(1, [1], [0.5]), (5, [1], [0.5])])


def test_term_frequencies_do_not_truncate_long_documents(spark):
    words = [f"w{i * i % 90_001}" for i in range(300_000)] + ["last"]
    term_freqs_df = tfidf.compute_term_frequencies(
        make_corpus(spark, [" ".join(words)])
    )
    assert dict(collect_rows(term_freqs_df.select("term", "term_freq"))) == Counter(
        words
    )


def test_scoring_prunes_columns_and_avoids_shuffle(spark):
    reviews_df = read_table(spark, get_sample_data_dir("sf0.001"), "reviews")
    corpus_df = reviews_df.select(
        "review_id", ascii_terms(F.col("review")).alias("terms")
    )
    vocabulary = tfidf.Vocabulary.of(corpus_df, 100)
    for scores_df in (
        tfidf.compute_term_frequencies(corpus_df),
        vocabulary.score_terms(corpus_df),
        vocabulary.score_vectors(corpus_df),
    ):
        plan = physical_plan(scores_df)
        assert "Exchange hashpartitioning" not in plan
        assert "ReadSchema: struct<review_id:bigint,review:string>" in plan
        assert plan.count("regexp_replace") == 1


def test_matrix_job_handles_csv_special_characters_and_writes_in_key_order(
    spark, tmp_path
):
    rows = [
        ("number", "Review"),
        (30, 'select "2", id\r\nid 2'),
        (4, "back\\"),
        (100, "2"),
        (7, ""),
    ]
    input_path = write_reviews(tmp_path / "in.csv", rows)
    output_path = tmp_path / "matrix"
    matrix_df = write_term_matrix(
        spark, input_path, 10, str(output_path), text_column="Review", key="number"
    )
    assert matrix_df.dtypes == [
        ("number", "int"),
        *[(term, "double") for term in ("2", "back", "idid", "select")],
    ]
    assert read_rows_in_file_order(output_path) == [
        (4, 0, 1, 0, 0),
        (30, 1, 0, 1, 1),
        (100, 0.5, 0, 0, 0),
    ]


def test_matrix_job_assigns_document_ids_and_preserves_numeric_strings(spark, tmp_path):
    input_path = write_reviews(tmp_path / "in.csv", [("review",), ("007",), ("7",)])
    matrix_df = write_term_matrix(spark, input_path, 10, str(tmp_path / "matrix"))
    assert matrix_df.columns == ["doc_id", "007", "7"]
    assert_rows(matrix_df, [(0, 1.0, 0.0), (1, 0.0, 1.0)])
    assert read_rows_in_file_order(tmp_path / "matrix_documents") == [
        (0, "007"),
        (1, "7"),
    ]


def test_matrix_job_resolves_columns_case_insensitively_and_preserves_ids(
    spark, tmp_path
):
    input_path = write_reviews(
        tmp_path / "in.csv", [("doc_id", "Review"), (1, "aa"), (0, "bb")]
    )
    write_term_matrix(spark, input_path, 10, str(tmp_path / "keyed"))
    assert write_term_matrix(
        spark, input_path, 10, str(tmp_path / "bare"), keep_id=False
    ).columns == ["aa", "bb"]
    assert read_rows_in_file_order(tmp_path / "keyed") == [(0, 0.0, 1.0), (1, 1.0, 0.0)]
    assert read_rows_in_file_order(tmp_path / "bare") == [(0.0, 1.0), (1.0, 0.0)]


def test_matrix_is_unchanged_when_input_is_split_across_tasks(spark, tmp_path):
    reviews = collect_rows(
        read_table(spark, get_sample_data_dir("sf0.001"), "reviews").select(
            "review_id", "review"
        )
    )
    input_path = write_reviews(tmp_path / "in.csv", [("doc_id", "review"), *reviews])
    unsplit_df = write_term_matrix(spark, input_path, 20, str(tmp_path / "whole"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert read_csv_as_text(spark, input_path).rdd.getNumPartitions() > 4
        split_df = write_term_matrix(spark, input_path, 20, str(tmp_path / "split"))
    assert split_df.dtypes == unsplit_df.dtypes
    assert read_rows_in_file_order(tmp_path / "split") == read_rows_in_file_order(
        tmp_path / "whole"
    )


def test_distinctive_terms_are_counted_and_ranked_with_bounded_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(tfidf, "TOKENS_PER_TASK", 2000)
    groups = [None, *range(1, 60), *[0] * 30]
    rows = [
        (groups[i % 90], [f"t{(i * i + 7 * j) % 9001}" for j in range(20)])
        for i in range(1800)
    ]
    corpus_df = table(
        spark, "hotel int, terms array<string>", *rows, (98, None), (99, [])
    )
    with stages_run(spark) as stages:
        actual = collect_rows(tfidf.rank_distinctive_terms(corpus_df, "hotel", 3))

    term_freqs = Counter((hotel, term) for hotel, terms in rows for term in terms)
    doc_freqs = Counter(term for _, term in term_freqs)
    expected = []
    for hotel in set(groups):
        term_scores = [
            (term, n, doc_freqs[term], n / doc_freqs[term])
            for (group, term), n in term_freqs.items()
            if group == hotel
        ]
        term_scores.sort(key=lambda row: (-row[-1], row[0]))
        expected += [(hotel, rank, *row) for rank, row in enumerate(term_scores[:3], 1)]
    assert Counter(actual) == Counter(expected)
    # Term frequencies are written once and scanned twice: streamed into the vocabulary, then sorted for ranking.
    write_stage, _, rank_stage = sorted(
        (stage.stageId(), stage.numTasks())
        for stage in stages
        if len(term_freqs) in (stage.inputRecords(), stage.outputRecords())
    )
    assert min(write_stage[1], rank_stage[1]) >= len(term_freqs) / 4000


def test_matrix_handles_long_token_and_large_vocabulary_limit(spark):
    long_token = "z" * 9 * 2**20
    matrix_df = term_matrix(
        make_corpus(spark, ["a b", f"a {long_token}", "a"]), "id", 60_000
    )
    assert matrix_df.columns == ["id", "a", "b", long_token]
    assert matrix_df.collect() == [
        (1, 0.3333333, 1.0, 0.0),
        (2, 0.3333333, 0.0, 1.0),
        (3, 0.3333333, 0.0, 0.0),
    ]


def test_matrix_job_rejects_missing_text_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="'review' is missing"):
        write_term_matrix(
            spark,
            write_reviews(tmp_path / "in.csv", [("a",), (1,)]),
            10,
            str(tmp_path / "matrix"),
        )
