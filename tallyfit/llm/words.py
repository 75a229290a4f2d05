"""Vectorised word splitting of Arrow text batches into flat arrays, avoiding per-word Python overhead."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _byte_class(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables marking which bytes of lower-cased UTF-8 belong to a word.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9a-z\x80-\xFF]")

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_LOW_BYTES = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        sums = splitmix64(
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        block_idx = concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        extra_blocks = (
            uint64_view[self.starts[word_idx] + 8 * block_idx]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - 8 * block_idx, 8)]
        )
        np.add.at(
            sums,
            word_idx,
            splitmix64(extra_blocks + block_idx.astype(np.uint64) * _GOLDEN_RATIO),
        )
        return splitmix64(sums)

    def stems(self, n_bytes: int) -> "Words":
        """Truncate each word to its first ``n_bytes`` bytes."""
        return self._replace(ends=np.minimum(self.ends, self.starts + n_bytes))

    def padded(self, n_padding: np.ndarray | int) -> "Words":
        """Pad each text with ``n_padding`` trailing empty words. Real words are never empty."""
        insert_indices = np.repeat(self.offsets[1:], n_padding)
        byte_offsets = np.append(0, self.ends)[insert_indices]
        starts = np.insert(self.starts, insert_indices, byte_offsets)
        ends = np.insert(self.ends, insert_indices, byte_offsets)
        return Words(
            self.data, starts, ends, counts_to_offsets(self.counts + n_padding)
        )


class HashIndex:
    """A static linear-probing hash table that maps 64-bit hashes to their positions, with bulk lookups."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.append(hashes, np.uint64(0))
        self._slots = np.full(4 << len(hashes).bit_length(), -1, np.int32)
        pending, probe = np.arange(len(hashes)), 0
        while len(pending):
            slots, first_idx = np.unique(
                self._slot_of(hashes[pending], probe), return_index=True
            )
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[first_idx[is_free]]
            pending = np.delete(pending, first_idx[is_free])
            probe = probe + 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the first position of each hash, or -1 if it is not found."""
        positions = self._slots.take(self._slot_of(hashes, 0))
        pending = np.flatnonzero(self._hashes.take(positions) != hashes)
        probe = 1
        while len(pending := pending[positions[pending] >= 0]):
            positions[pending] = self._slots[self._slot_of(hashes[pending], probe)]
            pending = pending[self._hashes[positions[pending]] != hashes[pending]]
            probe = probe + 1
        return positions

    def _slot_of(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        return (hashes.view(np.int64) + probe) & (len(self._slots) - 1)


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Lower-case A-Z and split the texts into runs of ``word_bytes``. The texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).lower()
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in encoded])),
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split Unicode texts into lower-case words without punctuation. In unspaced scripts, each character is a word."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return split_words(
        pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPTS, r" \0 "), ALPHANUMERIC
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _GOLDEN_RATIO
        combined += hashes[shift : shift + n_windows]
    return combined


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes every input bit across the output."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def byte_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string array into consecutive slices of at most ``max_bytes``. An oversized value gets its own slice."""
    offsets = counts_to_offsets(pc.binary_length(values).to_numpy() + 1)
    start = 0
    while start < len(values):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
