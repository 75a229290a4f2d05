"""Tests for license detection on synthetic documents."""

from random import Random

import pytest

from tallyfit.llm import queries, queries_sql
from tallyfit.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tallyfit.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_doc_id, documents, generate_text
from tests.support import assert_matches_sql, get_sample_data_dir

BSD = next(template.text for template in STANDARD_TEMPLATES if template.label == "bsd")


def detect_license_labels(spark, texts):
    matches_per_doc = collect_by_doc_id(
        scan_licenses(documents(spark, texts).coalesce(1)), "licenses"
    )
    return [sorted({match.label for match in matches}) for matches in matches_per_doc]


def test_detects_every_template_at_correct_position(spark):
    texts = [
        f"{generate_text(9, 0)}\n# {template.text.upper()} #"
        for template in STANDARD_TEMPLATES
    ]
    scanned = scan_licenses(documents(spark, texts))
    for template, row in zip(
        STANDARD_TEMPLATES, sorted(scanned.collect()), strict=True
    ):
        assert (
            9,
            row.n_words,
            template.name,
            template.label,
            template.relevance,
        ) in row.licenses


def test_tolerates_small_edits_but_requires_key_phrases(spark):
    reworded = BSD.replace("in source", "of Widget in source").replace(
        "provided", "given"
    )
    negated = BSD.replace("are permitted", "are not permitted")
    reordered = "redistribution and use are permitted " + " ".join(
        reversed(BSD.split())
    )
    gpl_v2_notice = "Licensed under the GNU General Public License, version 2."
    assert detect_license_labels(
        spark, [reworded, negated, reordered, gpl_v2_notice]
    ) == [["bsd"], [], [], ["gpl", "gpl-2.0"]]


def test_phrase_matching_respects_word_and_document_boundaries(spark):
    texts = [
        "under the MIT",
        "License",
        "submit license",
        "MIT licenses",
        "mité license",
        "MIT_\nLICENSE",
        None,
        "",
    ]
    assert detect_license_labels(
        spark, [*texts, generate_text(100_000, 0) + " apache-license"]
    ) == [*[[]] * 5, ["mit"], [], [], ["apache"]]


def test_rare_word_candidate_search_matches_brute_force(spark):
    template = LicenseTemplate(
        "letters", "letters", "a b c d e f g", ("c d",), min_coverage=0.7
    )
    rng = Random(0)
    word_lists = [
        [rng.choice("ax" + word * 4) for word in "gabcdefga"] for _ in range(300)
    ]
    expected = [
        words[3:5] == ["c", "d"]
        and sum(a == b for a, b in zip(words[1:], "abcdefg")) >= 5
        for words in word_lists
    ]
    matches_per_doc = collect_by_doc_id(
        scan_licenses(
            documents(spark, map(" ".join, word_lists)), templates=[template]
        ),
        "licenses",
    )
    assert [bool(matches) for matches in matches_per_doc] == expected and 30 < sum(
        expected
    ) < 270


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs words"):
        scan_licenses(
            documents(spark, []),
            templates=[LicenseTemplate("blank", "none", "...", ())],
        )


def test_license_family_positions_match_sql(spark, tmp_path):
    fragments = ["MIT", "apache", "general", "public", "license", "License,", "é", "-"]
    texts = [" ".join(Random(seed).choices(fragments, k=seed)) for seed in range(200)]
    documents(spark, [*texts, None]).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (str(tmp_path), get_sample_data_dir("sf0.01")):
        positions = queries.license_labels(spark, data_dir).drop("labels", "score")
        assert_matches_sql(positions, queries_sql.LICENSE_FAMILY_POSITIONS, data_dir)
