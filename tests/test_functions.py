"""Test column expressions against manually verified values. The malformed strings are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tallyfit.functions import vectors
from tallyfit.functions.csv_fields import field_value, split_raw_fields
from tallyfit.functions.numbers import (
    is_finite,
    numeric_array_literal,
    parse_integer,
    rounded_ratio,
    round_significant,
)
from tallyfit.functions.tags import tag_list
from tallyfit.functions.text import ascii_terms, unicode_terms
from tests.support import physical_plan, collect_rows, table


def evaluate(spark, column_fn, data_type, values):
    df = table(spark, f"value {data_type}", *[(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))]


def test_parse_integer_accepts_only_sign_ascii_digits_and_ascii_whitespace(spark):
    valid = {" 7 ": 7, "\t-8\r\n": -8, "+007": 7, "-9223372036854775808": -(2**63)}
    invalid = [
        None,
        "",
        "-",
        "1.0",
        "1e3",
        "1 2",
        "1,234",
        "٣",
        "\xa07",
        "\x017",
        "9223372036854775808",
    ]
    assert evaluate(spark, parse_integer, "string", valid) == list(valid.values())
    assert evaluate(spark, parse_integer, "string", invalid) == [None] * len(invalid)


def test_null_nan_and_infinities_are_not_finite(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, is_finite, "double", values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_ratio_rounds_half_up(spark):
    ratios = evaluate(
        spark,
        lambda denominator: rounded_ratio(F.lit(41), denominator, 7),
        "bigint",
        [6400, 3, 10**12],
    )
    assert ratios == [0.0064063, 13.6666667, 0.0]


def test_round_significant_removes_floating_point_noise(spark):
    noisy, exact, *rest = evaluate(
        spark,
        lambda x: round_significant(x, 9),
        "double",
        [0.1 + 0.2, 0.3, 0.0, math.inf],
    )
    assert noisy == exact
    assert rest == [0.0, math.inf]


def test_array_literals_preserve_precision(spark):
    numbers = [0.1 + 0.2, -1e-300, 5e300]
    assert evaluate(spark, lambda _: numeric_array_literal(numbers), "int", [0]) == [
        numbers
    ]
    assert evaluate(spark, lambda _: numeric_array_literal([]), "int", [0]) == [[]]


def test_tag_list_drops_empty_tokens_before_trimming(spark):
    assert evaluate(
        spark, tag_list, "string", ["Rock; pop;;rock", "jazz; ;\tsoul", "", None]
    ) == [
        ["rock", "pop", "rock"],
        ["jazz", "", "\tsoul"],
        [],
        None,
    ]


def test_tag_separator_is_treated_as_literal(spark):
    assert evaluate(spark, lambda tags: tag_list(tags, "|"), "string", ["a|B"]) == [
        ["a", "b"]
    ]


def test_ascii_terms_merges_tokens_around_removed_characters(spark):
    texts = ["hotel\nroom  Café check-in", "!!!"]
    assert evaluate(spark, ascii_terms, "string", texts) == [
        ["hotelroom", "caf", "checkin"],
        [],
    ]
    assert evaluate(
        spark, lambda text: ascii_terms(text, replacement=" "), "string", ["check-in"]
    ) == [["check", "in"]]


def test_unicode_terms_keep_letters_marks_and_numbers(spark):
    text = "Café-ΟΔΟΣ\ne\u0301 ٣😀x"
    assert evaluate(spark, unicode_terms, "string", [text]) == [
        ["café", "οδος", "e\u0301", "٣", "x"]
    ]


def test_fields_are_unquoted_but_not_trimmed(spark):
    records = ['1,"a, ""b""\nc", d ,,""', 'a"b,c', '"a" ,b', '"open']
    values = evaluate(
        spark,
        lambda record: F.transform(split_raw_fields(record), field_value),
        "string",
        records,
    )
    assert values == [["1", 'a, "b"\nc', " d ", None, None], None, None, None]


def test_large_records_do_not_cause_stack_overflow(spark):
    records = ['"' + 'ab""' * 100_000 + '",1', '"a",' * 100_000]
    assert evaluate(
        spark, lambda record: F.size(split_raw_fields(record)), "string", records
    ) == [2, 100_001]


def test_valid_vectors_require_expected_width_and_finite_elements(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    actual = evaluate(
        spark,
        lambda vector: vectors.is_valid_vector(vector, 2),
        "array<double>",
        [[1.0, 2.0], *invalid],
    )
    assert actual == [True] + [False] * len(invalid)


@pytest.mark.parametrize("width", [0, 3, vectors.MAX_UNROLLED_WIDTH + 1])
def test_weighted_sum_supports_any_width(spark, width):
    weights = [float(i) for i in range(width)]
    actual = evaluate(
        spark,
        lambda vector: vectors.weighted_sum(vector, weights),
        "array<double>",
        [weights],
    )
    assert actual == [sum(weight**2 for weight in weights)]


def test_norm_does_not_overflow(spark):
    assert evaluate(spark, vectors.norm, "array<double>", [[3e200, -4e200]]) == [
        pytest.approx(5e200)
    ]


@pytest.mark.parametrize("max_literal_width", [2, 3])
def test_sparse_weighted_sum_is_consistent_across_literal_width_threshold(
    spark, monkeypatch, max_literal_width
):
    monkeypatch.setattr(vectors, "MAX_LITERAL_WIDTH", max_literal_width)
    valid = [([0, 2], [1.0, 0.5], 6.0), ([], [], 0.0), ([1], [math.inf], math.inf)]
    invalid = [
        ([3], [1.0]),
        ([-1], [1.0]),
        ([None], [1.0]),
        ([0], [None]),
        ([0, 1], [1.0]),
        (None, [1.0]),
        ([0], None),
    ]
    rows = [*valid, *((*vector, None) for vector in invalid)]
    points = table(spark, "idx array<int>, vals array<double>, wanted double", *rows)
    sum_expr = vectors.sparse_weighted_sum(F.col("idx"), F.col("vals"), [2.0, 4.0, 8.0])
    assert [value for (value,) in points.select(sum_expr).collect()] == [
        expected for *_, expected in rows
    ]


def test_large_weight_vectors_are_not_inlined_in_query_plan(spark):
    width = 2**18
    points = spark.range(width - 1, width + 1).select(
        F.array_repeat(F.lit(0.5), F.col("id").cast("int")).alias("x")
    )
    sums = points.select(vectors.weighted_sum(F.col("x"), [2.0] * width).alias("total"))
    assert [row.total for row in sums.collect()] == [None, width]
    assert len(physical_plan(sums)) < 10_000
