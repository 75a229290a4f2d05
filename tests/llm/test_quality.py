"""Test quality metrics against Python and SQL references, and each rule on a synthetic text that violates it."""

import re
from collections import Counter
from random import Random

import pytest

from tallyfit.llm import queries, queries_sql
from tallyfit.llm.quality import QualityRule, assess_quality, filter_by_quality
from tests.llm.corpus import collect_by_doc_id, documents, generate_text, words
from tests.support import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    get_sample_data_dir,
)

RULE_VIOLATIONS = {
    "too_short": generate_text(49, 0),
    "repetitive": " ".join([generate_text(30, 1)] * 2),
    "odd_word_length": " ".join(
        word if len(word) < 4 else word * 3 for word in words(80, 2)
    ),
    "many_symbols": " | ".join(words(80, 3)),
    "few_letters": " ".join(f"{word}{i:05d}" for i, word in enumerate(words(80, 4))),
    "shouting": generate_text(80, 5).upper(),
    "few_stop_words": " ".join(word for word in words(90, 6) if len(word) > 3),
    "repeated_lines": generate_text(80, 7) + "\nagain" * 5,
    "bullet_list": "\n".join(f" - {generate_text(10, i)}" for i in range(8)),
    "teasers": "\n".join(f"{generate_text(10, i)}…" for i in range(8)),
}


def reference_quality_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_random_texts(spark):
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "A ",
        "a1 ",
        "1 ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "😀# ",
        "\x01",
        " ",
    ]
    texts = [
        "".join(Random(seed).choices(fragments, k=seed // 3)) for seed in range(300)
    ] + ["a a a", "a a a a", None]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (i, *reference_quality_counts(text or "")) for i, text in enumerate(texts)
    ]
    assert_rows(assess_quality(documents(spark, texts)).select(*columns), expected)


def test_each_rule_flags_its_violation_and_clean_text_passes(spark):
    docs = documents(
        spark,
        [
            *RULE_VIOLATIONS.values(),
            generate_text(50, 0),
            generate_text(300, 1, "de"),
            generate_text(300, 2, "fr"),
        ],
    )
    assert collect_by_doc_id(assess_quality(docs), "failed_rules") == [
        *([name] for name in RULE_VIOLATIONS),
        [],
        [],
        [],
    ]
    assert collect_by_doc_id(filter_by_quality(docs), "doc_id") == [10, 11, 12]


def test_threshold_is_inclusive_and_empty_rule_list_keeps_all_rows(spark):
    docs = documents(spark, ["a #", "a ##", None])
    rules = [QualityRule("symbols", "symbol_ratio", highest=0.5)]
    assert collect_by_doc_id(assess_quality(docs, rules=rules), "kept") == [
        True,
        False,
        True,
    ]
    assert filter_by_quality(docs, rules=[]).count() == 3
    with pytest.raises(ValueError, match="unknown measures"):
        assess_quality(docs, rules=[QualityRule("typo", "n_wrods", lowest=1)])


def test_rules_are_evaluated_once_without_python_udfs_or_shuffle(spark):
    docs = spark.read.parquet(f"{get_sample_data_dir('sf0.001')}/documents.parquet")
    for plan in map(physical_plan, (assess_quality(docs), filter_by_quality(docs))):
        assert not re.search("Python|Arrow|Exchange", plan)
        assert plan.partition("FileScan")[0].count(r"\p{Lu}") == 1


def test_sample_documents_match_sql(spark):
    quality_df = queries.quality_verdicts(spark, get_sample_data_dir("sf0.01"))
    assert_matches_sql(
        quality_df.drop("kept", "failed_rules"),
        queries_sql.QUALITY_COUNTS,
        get_sample_data_dir("sf0.01"),
    )
    labels_df = spark.read.parquet(f"{get_sample_data_dir('sf0.01')}/labels.parquet")
    assert (
        quality_df.join(labels_df, "doc_id")
        .filter("kept != (quality = 1 AND NOT base_failed)")
        .count()
        == 0
    )
