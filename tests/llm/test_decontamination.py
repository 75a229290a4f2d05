"""Test benchmark matching against a dynamic programming edit distance reference, using synthetic items."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm import decontamination, queries
from tallyfit.llm.decontamination import Benchmark, closest_end
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, words
from tests.support import (
    assert_rows,
    physical_plan,
    run_sql,
    get_sample_data_dir,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_substring_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    candidates = [(len(pattern), 0)]
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_word != word),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


def apply_random_edits(item, n_edits, rng):
    item = list(item)
    for _ in range(n_edits):
        position = rng.randrange(len(item) + 1)
        item[position : position + rng.randrange(2)] = rng.choice([[], ["zz"]])
    return item


def find_item_matches(texts, items, error_rate=0.2):
    index = decontamination._PieceIndex(
        pa.table({"item_id": range(len(items)), "text": items}), error_rate, 1
    )
    return [
        {match["item_id"]: match["distance"] for match in matches}
        for matches in index.find_items(texts).to_pylist()
    ]


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abcd", max_size=150))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert closest_end(pattern, text) == reference_substring_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [400, 2**20])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    rng = Random(5)
    items = [
        rng.choices("abcdef", k=length) for length in (5, 6, 9, 10, 14, 15, 31, 70, 140)
    ]
    texts = [
        [
            *rng.choices("abcdef", k=rng.randrange(9)),
            *apply_random_edits(item, n_edits, rng),
            *rng.choices("abc", k=n_edits),
        ]
        for item in items
        for n_edits in range(0, len(item) // 2, len(item) // 20 + 1)
    ]
    expected = [
        sorted(
            (distance, item_id, end)
            for item_id, item in enumerate(items)
            for distance, end in [reference_substring_distance(item, text)]
            if distance <= len(item) // 5
        )
        for text in texts
    ]
    benchmark = Benchmark(
        table(spark, ITEM_SCHEMA, *enumerate(map(" ".join, items))),
        block_bytes=block_bytes,
    )
    actual = collect_by_doc_id(
        benchmark.find_in(documents(spark, map(" ".join, texts))), "matches"
    )
    assert [
        [(match.distance, match.item_id, match.end_word) for match in matches]
        for matches in actual
    ] == expected
    assert [] in expected and max(matches[0][0] for matches in expected if matches) > 10


@pytest.mark.parametrize("error_rate", [0, 0.125, 0.25, 0.5, 0.875])
def test_finds_all_matches_when_items_share_text(error_rate):
    rng, prompt = Random(3), words(14, "prompt")
    items = [
        [
            *prompt[: rng.randrange(15)],
            *words(rng.randrange(1, 9), i),
            *prompt[i % 20 :],
        ]
        for i in range(30)
    ]
    texts = [
        apply_random_edits(item, rng.randrange(int(len(item) * error_rate) + 3), rng)
        for item in items * 2
    ]
    distances = [
        [reference_substring_distance(item, text)[0] for item in items]
        for text in texts
    ]
    expected = [
        {i: dist for i, dist in enumerate(row) if dist <= len(items[i]) * error_rate}
        for row in distances
    ]
    assert (
        find_item_matches(
            pa.array(map(" ".join, texts)), list(map(" ".join, items)), error_rate
        )
        == expected
    )


def test_shared_prompt_does_not_trigger_comparison_with_every_item(monkeypatch):
    prompt = generate_text(12, "prompt")
    comparisons = []
    items = [f"{prompt} {generate_text(30, seed)}" for seed in range(1000)]
    monkeypatch.setattr(
        decontamination,
        "closest_end",
        lambda *args: comparisons.append(args) or closest_end(*args),
    )
    assert find_item_matches(
        pa.array([f"{prompt} {generate_text(30, 'other')}", items[7]]), items
    ) == [{}, {7: 0}]
    assert len(comparisons) < 50


def test_matching_ignores_formatting_and_respects_document_boundaries(spark):
    item = words(20, "item")
    items = table(
        spark,
        ITEM_SCHEMA,
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, None),
        (9, ""),
        (None, "of the"),
    )
    quoted = ",\n".join(item).upper()
    texts = [
        f"{generate_text(50_000, 0)} “{quoted}”!",
        " ".join(item[:10]),
        " ".join(item[10:]),
        "of the",
        None,
    ]
    docs = documents(spark, texts).coalesce(1)
    assert collect_by_doc_id(Benchmark(items).find_in(docs), "matches") == [
        [(0, 7, 50_000, 50_020)],
        [],
        [],
        [],
        [],
    ]
    clean_df = Benchmark(items).remove_from(docs)
    assert collect_by_doc_id(clean_df, "doc_id") == [1, 2, 3, 4]
    assert (
        "Exchange" not in physical_plan(clean_df)
        and physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_benchmark_removes_no_documents(spark):
    assert (
        Benchmark(table(spark, ITEM_SCHEMA))
        .remove_from(documents(spark, ["a", None]))
        .count()
        == 2
    )


def test_benchmark_leaks_matches_reference_sql_on_sample_data(spark):
    sql = "SELECT doc_id, bool_or(contains(documents.text, benchmark.text)) FROM documents, benchmark GROUP BY doc_id"
    leaks = queries.benchmark_leaks(spark, get_sample_data_dir("sf0.01"))
    assert_rows(
        leaks.select("doc_id", "contaminated"),
        run_sql(sql, get_sample_data_dir("sf0.01"))[1],
    )
