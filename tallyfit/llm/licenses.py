"""Detect license notices using a positional index of their rarest words.

Candidates are generated by prefix filtering: if a match can omit at most k of a template's words, it must
contain at least one of any k + 1. The index stores the positions of each template's k + 1 words with the
highest corpus IDF as anchors. Every occurrence of an anchor gives a candidate start position. Candidates are
then checked against the posting lists of all template words, and the key phrases are verified. IDF only affects
the number of candidates, never the final matches.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallyfit.llm.columns import (
    BATCH_BYTES,
    map_text_batches,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from tallyfit.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tallyfit.llm.words import ALPHANUMERIC, Words, byte_slices, split_words
from tallyfit.ml.partial_sums import sum_over_batches

# Allow one position of slop for every WORDS_PER_SHIFT words in the template.
WORDS_PER_SHIFT = 8
SCAN_BATCH_BYTES = 2**22
# Positions are encoded as batch row index * _TEXT_STRIDE + word offset, so a match cannot span two texts.
_TEXT_STRIDE = 2**32
_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "template": pa.string(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match has
    ``first_word`` and ``end_word`` (zero-based, end exclusive), ``template``, ``label``, and a ``score`` equal
    to the fraction of template words matched times the template's relevance.

    One pass computes document frequencies for the template words and a second finds matches; texts are not
    shuffled. Null and empty texts have no words or matches. Overlapping matches of a template are deduplicated
    by highest coverage, then earliest position. Rows are scanned independently, so duplicate rows are preserved
    and empty input gives empty output. Existing columns with these two names are overwritten.
    """
    phrases = [
        phrase
        for template in templates
        for phrase in (template.text, *template.key_phrases)
    ]
    vocabulary = (
        split_words(pa.array(phrases, pa.string()), ALPHANUMERIC).strings().unique()
    )
    idf = _inverse_document_frequencies(docs.select(sanitize_text(text)), vocabulary)
    indexed_templates = [
        _IndexedTemplate(template, vocabulary, idf) for template in templates
    ]

    def find_licenses(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        postings = _build_postings(words, vocabulary)
        matches = [[] for _ in range(len(texts))]
        for template, indexed_template in zip(templates, indexed_templates):
            for start, end, coverage in indexed_template.matches(postings):
                row, position = divmod(start, _TEXT_STRIDE)
                score = coverage * template.relevance
                matches[row].append(
                    (
                        position,
                        position + end - start,
                        template.name,
                        template.label,
                        score,
                    )
                )
        return struct_array(
            n_words=words.counts,
            licenses=pa.array(map(sorted, matches), pa.list_(_MATCH_TYPE)),
        )

    schema = f"struct<n_words: bigint, licenses: array<{from_arrow_type(_MATCH_TYPE).simpleString()}>>"
    return with_struct_fields(
        docs, map_text_batches(find_licenses, schema, text, SCAN_BATCH_BYTES)
    )


def _build_postings(words: Words, vocabulary: pa.Array) -> list[np.ndarray]:
    """Build a sorted posting list of encoded positions for each vocabulary word."""
    word_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy()
    indices = np.flatnonzero(word_ids >= 0)
    rows = words.text_of(indices)
    word_ids = word_ids[indices].astype(np.min_scalar_type(len(vocabulary)))
    positions = rows * _TEXT_STRIDE + indices - words.offsets[rows]
    return np.split(
        positions[np.argsort(word_ids, kind="stable")],
        np.bincount(word_ids, minlength=len(vocabulary)).cumsum(),
    )[:-1]


def _inverse_document_frequencies(
    texts_df: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    def add_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        counts[-1] += len(batch)
        for chunk in byte_slices(batch[0], BATCH_BYTES):
            words = split_words(batch[0][chunk], ALPHANUMERIC)
            word_ids = pc.index_in(words.strings(), vocabulary)
            doc_word_pairs = (
                pc.add(
                    word_ids,
                    np.repeat(np.arange(len(words.counts)) * len(counts), words.counts),
                )
                .drop_null()
                .unique()
            )
            counts += np.bincount(
                doc_word_pairs.to_numpy() % len(counts), minlength=len(counts)
            )

    counts = sum_over_batches(texts_df, len(vocabulary) + 1, add_batch)
    return np.log((counts[-1] + 1) / (counts[:-1] + 1))


class _IndexedTemplate:
    def __init__(
        self, template: LicenseTemplate, vocabulary: pa.Array, idf: np.ndarray
    ):
        words = split_words(
            pa.array([template.text, *template.key_phrases]), ALPHANUMERIC
        )
        if not (words.counts.all() and 0 < template.min_coverage <= 1):
            raise ValueError(
                f"template {template.name!r} needs words in all its phrases and a coverage up to 1"
            )
        word_ids = pc.index_in(words.strings(), vocabulary).to_numpy()
        self._words, *self._key_phrases = np.split(word_ids, words.offsets[1:-1])
        self._n_needed = math.ceil(template.min_coverage * len(self._words) - 1e-9)
        self._slack = len(self._words) // WORDS_PER_SHIFT
        self._anchors = np.argsort(-idf[self._words], kind="stable")[
            : len(self._words) - self._n_needed + 1
        ]

    def matches(self, postings: list[np.ndarray]) -> list[tuple[int, int, float]]:
        """Return the start position, exclusive end position and coverage of each match."""
        length, slop = len(self._words), self._slack
        candidates = np.concatenate(
            [postings[self._words[anchor]] - anchor for anchor in self._anchors]
        )
        starts = np.unique(candidates[:, None] + np.arange(-slop, slop + 1))
        for phrase in self._key_phrases:
            positions = _find_phrase_positions(postings, phrase)
            starts = starts[
                _find_first_in_ranges(
                    positions, starts - slop, starts + length - len(phrase) + slop
                )
                >= 0
            ]
        if not len(starts):
            return []

        n_matched, n_exact, first, last = np.zeros((4, len(starts)), np.int64)
        for offset, word_id in enumerate(self._words):
            expected = starts + offset
            is_exact = _find_first_in_ranges(postings[word_id], expected, expected) >= 0
            position = np.where(
                is_exact,
                expected,
                _find_first_in_ranges(
                    postings[word_id], expected - slop, expected + slop
                ),
            )
            first = np.where(n_matched == 0, position, first)
            last = np.maximum(last, position)
            n_matched += position >= 0
            n_exact += is_exact

        matches, suppressed_starts = [], set()
        for idx in np.lexsort([-n_exact, -n_matched])[
            : (n_matched >= self._n_needed).sum()
        ]:
            if starts[idx] not in suppressed_starts:
                suppressed_starts.update(
                    range(
                        starts[idx] - self._n_needed + 1, starts[idx] + self._n_needed
                    )
                )
                matches.append(
                    (int(first[idx]), int(last[idx]) + 1, n_matched[idx] / length)
                )
        return matches


def _find_phrase_positions(
    postings: list[np.ndarray], phrase: np.ndarray
) -> np.ndarray:
    """Return the start positions of all exact matches of the phrase."""
    rarest_offset = min(
        range(len(phrase)), key=lambda offset: len(postings[phrase[offset]])
    )
    starts = postings[phrase[rarest_offset]] - rarest_offset
    for offset, word_id in enumerate(phrase):
        starts = starts[
            _find_first_in_ranges(postings[word_id], starts + offset, starts + offset)
            >= 0
        ]
    return starts


def _find_first_in_ranges(
    positions: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """Return the first of the sorted ``positions`` in each inclusive range, or -1 if there is none."""
    if not len(positions):
        return np.full(len(lower_bounds), -1)
    candidates = positions.take(np.searchsorted(positions, lower_bounds), mode="clip")
    return np.where(
        (lower_bounds <= candidates) & (candidates <= upper_bounds), candidates, -1
    )
