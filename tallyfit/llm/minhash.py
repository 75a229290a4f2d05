"""Word n-gram shingling, MinHash LSH banding, and exact pairwise intersection sizes of n-gram sets."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyfit.llm.words import (
    counts_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
    window_hashes,
)

COLUMN_BATCH_SIZE = 4096


class Grams(NamedTuple):
    """Hashed n-grams. Text ``i`` maps to ``hashes[offsets[i]:offsets[i + 1]]`` (non-empty, duplicates included)."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "Grams":
        """Hash each text's word n-grams. Texts under ``n`` words are padded with empty words to form one n-gram."""
        words = split_words(texts)
        words = words.padded(np.maximum(n - words.counts, 0))
        counts = words.counts - n + 1
        return cls(
            window_hashes(words.hashes(), n)[concat_ranges(words.offsets[:-1], counts)],
            counts_to_offsets(counts),
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unique hashes and the sorted, distinct (hash index, text index) pairs as two arrays."""
        n_texts = len(self.offsets) - 1
        unique_hashes, ngram_ids = np.unique(self.hashes, return_inverse=True)
        pairs = np.sort(
            ngram_ids * n_texts + np.repeat(np.arange(n_texts), np.diff(self.offsets))
        )
        return unique_hashes, *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n_texts)

    def consensus(self) -> np.ndarray:
        """Return the hashes of the n-grams that occur in more than half of the texts."""
        unique_hashes, ngram_ids, _ = self.entries()
        return unique_hashes[2 * np.bincount(ngram_ids) > len(self.offsets) - 1]

    def overlaps(self) -> np.ndarray:
        """Return the pairwise intersection sizes of the texts' n-gram sets. The diagonal holds the set sizes."""
        n_texts = len(self.offsets) - 1
        unique_hashes, ngram_ids, text_ids = self.entries()
        set_sizes = np.bincount(text_ids)
        is_shared = np.bincount(ngram_ids, minlength=len(unique_hashes)) > 1
        columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
        text_ids = text_ids[is_shared[ngram_ids]]

        overlaps = np.zeros((n_texts, n_texts), np.int64)
        for start in range(0, is_shared.sum(), COLUMN_BATCH_SIZE):
            chunk = slice(*np.searchsorted(columns, [start, start + COLUMN_BATCH_SIZE]))
            incidence_matrix = np.zeros((n_texts, COLUMN_BATCH_SIZE), np.float32)
            incidence_matrix[text_ids[chunk], columns[chunk] - start] = 1
            overlaps += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
        np.fill_diagonal(overlaps, set_sizes)
        return overlaps


class Banding(NamedTuple):
    """LSH banding parameters. Two texts are a candidate pair if all ``n_rows`` MinHash values match in any band."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and recall between 0 and 1"
            )
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if cls(n_bands, n_rows).recall(threshold) >= recall:
                    return cls(n_bands, n_rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become a candidate pair."""
        return 1 - math.pow(1 - similarity**self.n_rows, self.n_bands)

    def band_hashes(self, ngrams: Grams, seed: int) -> np.ndarray:
        """Hash each band's index and MinHash values, returning one row per text and one column per band."""
        base_hashes = (splitmix64(ngrams.hashes) >> np.uint64(32)).astype(np.uint32)
        multipliers = (
            np.random.default_rng(seed).integers(2**32, size=self, dtype=np.uint32) | 1
        )
        band_digests = []
        for band_idx, band_multipliers in enumerate(multipliers):
            digest = np.full(len(ngrams.offsets) - 1, band_idx << 32, np.uint64)
            for multiplier in band_multipliers:
                digest = splitmix64(
                    digest
                    + np.minimum.reduceat(base_hashes * multiplier, ngrams.offsets[:-1])
                )
            band_digests.append(digest)
        return np.column_stack(band_digests).view(np.int64)
