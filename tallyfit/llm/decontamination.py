"""Detect benchmark items in documents using word-level approximate matching.

An item that allows k edits is split into k + 1 pieces. Any passage within k edits contains at least one piece
unchanged, so filtering on exact piece hits has no false negatives. The words around each hit are then compared
with the whole item using Myers' bit-parallel edit distance.

This holds for any choice of split points. They are chosen so that text shared by many items, such as a prompt,
does not form a piece by itself, since each of its occurrences would be compared with all those items.
"""

from collections.abc import Iterator, Sequence
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.columns import (
    map_text_batches,
    struct_array,
    unique_column_name,
    sanitize_text,
)
from tallyfit.llm.words import (
    Words,
    counts_to_offsets,
    split_normalized_words,
    concat_ranges,
    window_hashes,
)
from tallyfit.sources.scratch import materialize_scratch_table

# Longer pieces are indexed by their rarest span of this many words.
MAX_PIECE_WORDS = 5


class Benchmark:
    """Test items that training documents must not contain.

    Texts are compared word by word, ignoring case, punctuation and whitespace. An item of n words matches
    a passage within ``floor(error_rate * n)`` word insertions, deletions or substitutions. Null items never
    match, nor do items shorter than ``min_words`` words, which could appear in any text by chance.

    Documents are never shuffled. Items are sent to tasks in blocks whose measured size is at most
    ``block_bytes`` plus one item. Each block requires one pass over the documents.
    """

    def __init__(
        self,
        items_df: DataFrame,
        key: str = "item_id",
        text: str = "text",
        error_rate: float = 0.2,
        min_words: int = 5,
        block_bytes: int = 2**24,
    ):
        if not 0 <= error_rate < 1 or min_words < 1:
            raise ValueError(
                "error_rate must be from 0 to below 1, and min_words at least 1"
            )
        self._items = items_df.select(
            F.col(key).alias("item_id"), sanitize_text(text).alias("text")
        ).distinct()
        self._error_rate = error_rate
        self._min_words = min_words
        self._block_bytes = block_bytes

    def find_in(
        self, docs_df: DataFrame, text: str = "text", output: str = "matches"
    ) -> DataFrame:
        """Add an array column with one entry per item found in the text, sorted by ascending edit distance.

        Each entry has ``distance``, ``item_id`` and the passage's 0-based range ``[first_word, end_word)``.
        Ties between passages go to the one that ends first. Null and empty texts have no matches. Rows are
        searched independently, so duplicate rows are preserved and empty input gives empty output. Benchmark
        items are deduplicated. An existing column named ``output`` is overwritten.
        """
        id_type = self._items.schema["item_id"].dataType.simpleString()
        match_type = f"array<struct<distance: bigint, item_id: {id_type}, first_word: bigint, end_word: bigint>>"
        matches_col = unique_column_name(docs_df, f"{output}_found".lower())
        docs_df = docs_df.withColumn(matches_col, F.array().cast(match_type))
        for block_idx, block in enumerate(self._blocks()):
            index = _PieceIndex(block, self._error_rate, self._min_words)
            docs_df = materialize_scratch_table(docs_df) if block_idx else docs_df
            docs_df = docs_df.withColumn(
                matches_col,
                F.concat(
                    matches_col, map_text_batches(index.find_items, match_type, text)
                ),
            )
        return docs_df.withColumn(output, F.sort_array(matches_col)).drop(matches_col)

    def remove_from(self, docs_df: DataFrame, text: str = "text") -> DataFrame:
        """Drop rows that contain a benchmark item, leaving the columns unchanged."""
        matches_col = unique_column_name(docs_df, "matches")
        return (
            self.find_in(docs_df, text, matches_col)
            .filter(F.size(matches_col) == 0)
            .drop(matches_col)
        )

    def _blocks(self) -> Iterator[pa.Table]:
        item_bytes = F.octet_length("text") + 16
        total_bytes, max_item_bytes = self._items.agg(
            F.sum(item_bytes), F.max(item_bytes)
        ).first()
        for n_blocks in count((total_bytes or 0) // self._block_bytes + 1):
            block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
            block_sizes_df = self._items.groupBy(block_id).agg(
                F.sum(item_bytes).alias("size")
            )
            if (
                n_blocks == 1
                or block_sizes_df.filter(
                    F.col("size") > self._block_bytes + max_item_bytes
                ).isEmpty()
            ):
                return (
                    self._items.filter(block_id == i).toArrow() for i in range(n_blocks)
                )


class _PieceIndex:
    """Search index for a block of items, storing their word hashes and sorted piece hashes."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words = split_normalized_words(items["text"].combine_chunks())
        self._ids = items["item_id"].combine_chunks()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._budgets = (words.counts * error_rate + 1e-9).astype(np.int64)
        self._reach = words.counts + self._budgets

        n_pieces = np.where(words.counts >= min_words, self._budgets + 1, 0)
        cum_rarity = _cumulative_rarity(self._words)
        item_idx, starts, ends = _split_into_pieces(cum_rarity, words.offsets, n_pieces)
        starts, ends = _find_rarest_spans(cum_rarity, starts, ends)
        self._widths = np.unique(ends - starts).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for width in self._widths:
            hashes[ends - starts == width] = window_hashes(self._words, width)[
                starts[ends - starts == width]
            ]
        self._pieces, piece_item_idx = np.unique(
            np.stack([hashes, item_idx.astype(np.uint64)]), axis=1
        ).copy()
        self._owners = piece_item_idx.astype(np.int64)

        # Prefilter on the leading hash bits so that almost all windows skip the binary search.
        n_bits = len(hashes).bit_length() + 5
        self._shift = np.uint64(64 - n_bits)
        self._sieve = np.zeros(2**n_bits, bool)
        self._sieve[self._pieces >> self._shift] = True

    def find_items(self, texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes, matches = words.hashes(), []
        for (text_idx, item_idx), hits in groupby(
            self._hits(words, hashes), key=lambda hit: hit[:2]
        ):
            text_hashes = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            ranges = _merge_search_ranges(
                [position for _, _, position in hits], int(self._reach[item_idx])
            )
            distance, end = min(
                closest_end(pattern, text_hashes[low:high].tolist(), low)
                for low, high in ranges
            )
            if distance <= self._budgets[item_idx]:
                _, length = closest_end(
                    pattern[::-1],
                    text_hashes[:end][::-1][: self._reach[item_idx]].tolist(),
                )
                matches.append((text_idx, distance, item_idx, end - length, end))
        text_idx, distance, item_idx, start, end = (
            np.array(matches, np.int64).reshape(-1, 5).T
        )
        entries = struct_array(
            distance=distance,
            item_id=self._ids.take(item_idx),
            first_word=start,
            end_word=end,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), entries
        )

    def _hits(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return sorted ``(text index, item index, position in text)`` tuples for all exact piece hits."""
        hits = [np.zeros((2, 0), np.int64)]
        for width in self._widths:
            windows = window_hashes(hashes, width)
            positions = np.flatnonzero(self._sieve[windows >> self._shift])
            start, end = (
                np.searchsorted(self._pieces, windows[positions], side)
                for side in ("left", "right")
            )
            hits.append(
                np.stack(
                    [
                        np.repeat(positions, end - start),
                        self._owners[concat_ranges(start, end - start)],
                    ]
                )
            )
        position, item_idx = np.concatenate(hits, axis=1)
        text_idx = words.text_of(position)
        order = np.lexsort([position, item_idx, text_idx])
        return zip(
            text_idx[order],
            item_idx[order],
            (position - words.offsets[text_idx])[order],
        )


def _cumulative_rarity(words: np.ndarray) -> np.ndarray:
    """Return prefix sums of word weights. A word has weight 1 / n if its most frequent window occurs n times."""
    _, window_idx, counts = np.unique(
        window_hashes(words, MAX_PIECE_WORDS), return_inverse=True, return_counts=True
    )
    max_counts = np.ones(len(words))
    for shift in range(MAX_PIECE_WORDS):
        shifted_view = max_counts[shift : shift + len(window_idx)]
        np.maximum(shifted_view, counts[window_idx], out=shifted_view)
    return np.append(0, np.cumsum(1 / max_counts))


def _split_into_pieces(
    cum_rarity: np.ndarray, offsets: np.ndarray, n_pieces: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into disjoint, non-empty pieces of similar rarity and return their item indices, starts and ends."""
    item_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
    piece_idx = concat_ranges(0 * n_pieces, n_pieces)
    item_start = offsets[item_idx]
    item_end = offsets[item_idx + 1]
    global_idx = np.arange(len(item_idx))
    target_rarity = (
        cum_rarity[item_start]
        + (cum_rarity[item_end] - cum_rarity[item_start])
        * piece_idx
        / n_pieces[item_idx]
    )
    max_start = item_end - n_pieces[item_idx] + piece_idx
    starts = (
        np.maximum.accumulate(
            np.minimum(np.searchsorted(cum_rarity, target_rarity), max_start)
            - global_idx
        )
        + global_idx
    )
    return item_idx, starts, np.minimum(np.append(starts, offsets[-1])[1:], item_end)


def _find_rarest_spans(
    cum_rarity: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    widths = np.minimum(ends - starts, MAX_PIECE_WORDS)
    n_candidates = ends - starts - widths + 1
    piece_idx = np.repeat(np.arange(len(starts)), n_candidates)
    span_starts = concat_ranges(starts, n_candidates)
    rarest_first = np.lexsort(
        [
            cum_rarity[span_starts] - cum_rarity[span_starts + widths[piece_idx]],
            piece_idx,
        ]
    )
    best_starts = span_starts[rarest_first[counts_to_offsets(n_candidates)[:-1]]]
    return best_starts, best_starts + widths


def _merge_search_ranges(positions: Sequence[int], radius: int) -> list[list[int]]:
    """Return the ranges within ``radius`` of the sorted positions, merging overlaps so no word is compared twice."""
    ranges = []
    for position in positions:
        if ranges and position - radius <= ranges[-1][1]:
            ranges[-1][1] = position + radius
        else:
            ranges.append([max(position - radius, 0), position + radius])
    return ranges


def closest_end(pattern: Sequence, text: Sequence, offset: int = 0) -> tuple[int, int]:
    """Return the minimum edit distance from a non-empty pattern to any passage, and the earliest end that achieves it.

    Implements Myers' algorithm (J. ACM 46(3), 1999). Each column of the distance matrix is stored as two bit
    vectors marking its positive and negative deltas. Python's arbitrary-precision integers allow any pattern length.
    """
    match_masks = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, offset
    for end, word in enumerate(text, offset + 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best
