"""Threshold-based text quality rules, compiled into a single expression of built-in Spark functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.columns import (
    WHITESPACE,
    bind,
    split_on_whitespace,
    sanitize_text,
    with_struct_fields,
)


class QualityRule(NamedTuple):
    """A rule that a text fails if its ``measure`` is below ``lowest`` or above ``highest``."""

    name: str
    measure: str
    lowest: float = float("-inf")
    highest: float = float("inf")


# Maps each ratio to its (numerator, denominator) counts. A ratio is 0 if its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
MEASURES = {*RATIOS, *(count for pair in RATIOS.values() for count in pair)}

BASE_RULES = (
    QualityRule("too_short", "n_words", lowest=50),
    QualityRule("repetitive", "repeat_word_ratio", highest=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", lowest=3, highest=12),
    QualityRule("many_symbols", "symbol_ratio", highest=0.1),
    QualityRule("few_letters", "letter_ratio", lowest=0.6),
    QualityRule("shouting", "capital_ratio", highest=0.5),
    QualityRule("few_stop_words", "stop_word_ratio", lowest=0.02),
    QualityRule("repeated_lines", "dup_line_ratio", highest=0.5),
    QualityRule("bullet_list", "bullet_line_ratio", highest=0.9),
    QualityRule("teasers", "ellipsis_line_ratio", highest=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())
REPEAT_WINDOW = 3


def assess_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add all ``MEASURES``, the failed rule names as ``failed_rules``, and ``kept``, which is true if none failed.

    Words are split on ASCII whitespace. Lines are split on line feeds, ignoring blank lines.
    ``n_symbols`` counts ``#*$%&|<>``, ``n_dup_lines`` counts lines that duplicate an earlier one, and
    ``n_repeat_words`` counts words covered by any repeated word trigram. A value equal to
    a threshold passes. Pass custom ``stop_words`` for languages other than the four built in.

    This is a projection with no Python UDFs or shuffle, and takes O(n log n) for a text of n words. All
    metrics are 0 for null or empty text. Rows are evaluated independently, so duplicates are preserved and
    empty input produces no rows. Input columns with the same names as the added ones are overwritten.
    """
    return with_struct_fields(docs, quality_report(text, rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with the schema unchanged."""
    return docs.filter(quality_report(text, rules, stop_words)["kept"])


def quality_report(
    text: Column | str, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """Compile the rules into a struct of quality metrics and the pass/fail result."""
    if unknown := {rule.measure for rule in rules} - MEASURES:
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {sorted(MEASURES)}"
        )

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in sorted(MEASURES - RATIOS.keys())}
        for name, (numerator, denominator) in RATIOS.items():
            metrics[name] = counts[numerator] / F.greatest(
                counts[denominator], F.lit(1)
            )
        violations = [
            F.when(~metrics[rule.measure].between(rule.lowest, rule.highest), rule.name)
            for rule in rules
        ]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return _struct(**metrics, failed_rules=failed, kept=F.size(failed) == 0)

    return bind(
        bind(
            sanitize_text(text), lambda sanitized: _text_counts(sanitized, stop_words)
        ),
        evaluate_rules,
    )


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        letter_runs = parts["letter_runs"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_repeat_words": _repeated_words(words),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_letters": F.length(F.concat_ws("", letter_runs)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": _count_where(
                letter_runs, lambda token: token.isin(sorted(stop_words))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_where(
                lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦")
            ),
            "n_ellipsis_lines": _count_where(
                lines, lambda line: F.right(line, F.lit(8)).rlike(r"(\.{3}|…)\s*$")
            ),
        }
        return _struct(**{name: count.cast("bigint") for name, count in counts.items()})

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    letter_runs = F.split(F.lower(text), r"[^\p{L}\p{M}]+")
    return bind(
        _struct(words=split_on_whitespace(text), lines=lines, letter_runs=letter_runs),
        compute_counts,
    )


def _repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorted hashes rule out most n-grams; the rest are compared as text."""

    def get_ngram(start: Column) -> list[Column]:
        return [
            F.get(words, start),
            *(F.get(words, start + i) for i in range(1, REPEAT_WINDOW)),
        ]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(
            start.cast("bigint")
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return _struct(text=F.concat_ws(" ", *get_ngram(start)), start=start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = _zip_with_next(
            starts,
            lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    candidates = _find_duplicates(
        F.transform(words, pack_hash_and_start),
        lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0,
    )
    repeated = _find_duplicates(
        F.transform(F.array_distinct(candidates), unpack_ngram),
        lambda a, b: a["text"] == b["text"],
    )
    return bind(F.sort_array(repeated["start"]), count_covered_words)


def _find_duplicates(
    values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the values that match a neighbour in sorted order under ``is_equal``. Some may be returned twice."""

    def match_adjacent(sorted_values: Column) -> Column:
        return _zip_with_next(
            sorted_values, lambda a, b: F.when(is_equal(a, b), F.array(a, b))
        )

    return F.flatten(F.array_compact(bind(F.sort_array(values), match_adjacent)))


def _zip_with_next(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine`` to each element and its successor, pairing the last element with null."""
    return F.zip_with(values, F.slice(values, F.lit(2), F.size(values)), combine)


def _count_where(values: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, condition))


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
