"""Tests for tokenization into flat word arrays, using regular expressions as the reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyfit.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    HashIndex,
    byte_slices,
    split_normalized_words,
    split_words,
)

PATTERNS = {
    NON_SPACE: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
COLLIDING_HASHES = st.lists(
    st.sampled_from(
        [high << 61 | low for high in range(8) for low in (0, 1, 2**20 - 1)]
    )
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaaaaAb1É\x00_ \n\x0b\xa0😀"), max_size=6),
    st.sampled_from(list(PATTERNS)),
)
def test_words_match_regex_and_map_one_to_one_to_hashes(texts, word_bytes):
    expected = [
        [*re.findall(PATTERNS[word_bytes], text.encode().lower()), b""]
        for text in texts
    ]
    actual = split_words(pa.array(texts, pa.string()), word_bytes).padded(1)
    strings = actual.strings().to_pylist()
    hashes = actual.hashes().tolist()
    assert strings == [word for text_words in expected for word in text_words]
    assert actual.counts.tolist() == [len(text_words) for text_words in expected]
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a",
        "a\x00",
        "a\x00\x00",
    ]
    assert len(set(split_words(pa.array(variants)).hashes())) == len(variants)


@settings(deadline=None, database=None)
@given(COLLIDING_HASHES, COLLIDING_HASHES)
def test_hash_index_finds_first_position_despite_slot_collisions(
    indexed_hashes, lookup_hashes
):
    actual = HashIndex(np.array(indexed_hashes, np.uint64)).find(
        np.array(lookup_hashes, np.uint64)
    )
    assert actual.tolist() == [
        indexed_hashes.index(key) if key in indexed_hashes else -1
        for key in lookup_hashes
    ]


def test_normalized_words_ignore_case_and_punctuation_in_any_script():
    actual = (
        split_normalized_words(pa.array(["“ÉTÉ”—don’t\xa0Мир, 中文ok"]))
        .strings()
        .cast(pa.string())
    )
    assert actual.to_pylist() == ["été", "don", "t", "мир", "中", "文", "ok"]


def test_byte_slices_are_balanced_and_cover_all_texts():
    texts = pa.array(["ab", "", "éé", "x" * 50, "c", "d"])
    assert [texts[batch].to_pylist() for batch in byte_slices(texts, 9)] == [
        ["ab", "", "éé"],
        ["x" * 50],
        ["c", "d"],
    ]
