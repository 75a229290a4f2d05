"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary classifier over hashed byte n-grams separates the
languages with that bit set from the rest. Loss-weighted decoding picks the language whose codeword has the lowest
loss against the predicted bits, weighting each bit by its reliability for that language (Escalera et al., TPAMI 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.columns import (
    map_text_batches,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from tallyfit.llm.sampling import sample_per_label
from tallyfit.llm.words import byte_slices
from tallyfit.ml.partial_sums import sum_over_batches
from tallyfit.sources.scratch import checkpoint_dataframe

UNDETERMINED = "und"
NGRAM_LENGTHS = (2, 4)
FEATURE_BITS = 16
NGRAM_BATCH_BYTES = 2**15
MAX_EXHAUSTIVE_LANGUAGES = 5
SMOOTHING = 0.01
# Summed log ratios are normalized by the spread of a random sum with PRIOR_NGRAMS additional terms, so a single
# noisy n-gram cannot dominate the prediction for a short text.
LOG_RATIO_SPREAD = 4
PRIOR_NGRAMS = 256
# Translation table that maps non-letter ASCII characters to spaces.
_LETTERS_ONLY = bytes(
    value if value >= 128 or chr(value).isalpha() else 32 for value in range(256)
)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language. Any two rows differ in at least half of their bits.

    Uses an exhaustive code (one bit per binary split) for small language sets, and Hadamard matrix rows otherwise.
    """
    language_ids = np.arange(n_languages)
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        masks = 2**language_ids
        columns = np.arange(1, 2 ** max(n_languages - 1, 0))
    else:
        masks = language_ids
        columns = np.arange(1, 2 ** (n_languages - 1).bit_length())
    return 1.0 - 2.0 * (np.bitwise_count(masks[:, None] & columns) % 2)


@dataclass(frozen=True)
class LanguageIdentifier:
    """ECOC model with classifier coefficients ``weights[feature, bit]`` and loss weights ``reliability[language, bit]``."""

    languages: list[str]
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        language: str = "lang",
        max_texts_per_language: int = 5000,
        max_languages: int = 256,
    ) -> "LanguageIdentifier":
        """Train on up to ``max_texts_per_language`` distinct, untruncated texts per non-null language.

        The sample is never collected to the driver. One pass aggregates n-gram counts for the naive Bayes
        classifiers, and a second counts each classifier's correct predictions per language.
        """
        labelled_df = docs.select(
            F.col(language).cast("string").alias("language"),
            sanitize_text(text).alias("text"),
        )
        sample_df = sample_per_label(
            labelled_df, "language", "text", max_texts_per_language, max_languages
        )
        sample_df = checkpoint_dataframe(
            sample_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
        languages = sorted(
            name for (name,) in sample_df.select("language").distinct().collect()
        )
        codewords = build_codewords(len(languages))
        if not codewords.size:
            return cls(languages, np.zeros((2**FEATURE_BITS, 0), np.float32), codewords)

        counts = _count_ngrams(sample_df, languages)
        probs = (
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
            + SMOOTHING / 2**FEATURE_BITS
        )
        log_ratios = [
            np.log(probs[bit > 0].max(axis=0) / probs[bit < 0].max(axis=0))
            for bit in codewords.T
        ]
        unweighted_model = cls(
            languages,
            np.column_stack(log_ratios).astype(np.float32),
            np.ones_like(codewords),
        )
        n_correct = unweighted_model._count_right_bits(sample_df) + 1
        return replace(
            unweighted_model,
            reliability=n_correct / n_correct.sum(axis=1, keepdims=True),
        )

    def identify(
        self, docs: DataFrame, text: str = "text", min_margin: float = 0.1
    ) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, its ``margin`` over the runner-up, and ``ambiguous``.

        Predictions use the full text and no other column, and require no shuffle. Texts with no letters,
        including null and empty texts, are labelled ``und`` with score 0 and flagged as ambiguous, as are all
        texts if the model has no languages. Ties are broken by language sort order. Duplicate rows are
        preserved, empty input gives empty output, and existing columns with these four names are overwritten.
        """

        def identify_languages(texts: pa.Array) -> pa.Array:
            best_idx, score, margin = self.decode(self.bits(texts))
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            labels = pa.array([*self.languages, UNDETERMINED]).take(
                np.where(has_letter, best_idx, len(self.languages))
            )
            score = score * has_letter
            margin = margin * has_letter
            return struct_array(
                lang_pred=labels,
                score=score,
                margin=margin,
                ambiguous=margin < min_margin,
            )

        schema = "struct<lang_pred: string, score: double, margin: double, ambiguous: boolean>"
        return with_struct_fields(
            docs, map_text_batches(identify_languages, schema, text)
        )

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of classifier outputs per text, bounded to [-1, 1] so one wrong bit cannot dominate."""
        raw_scores = []
        for chunk in byte_slices(texts, NGRAM_BATCH_BYTES):
            rows, features = _distinct_ngrams(texts[chunk])
            counts = np.bincount(rows)
            sums = np.add.reduceat(
                self.weights.take(features, axis=0),
                counts.cumsum() - counts,
                dtype=np.float64,
            )
            raw_scores.append(sums / np.sqrt(counts + PRIOR_NGRAMS)[:, None])
        return np.tanh(np.concatenate(raw_scores) / LOG_RATIO_SPREAD)

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest language's index, score (1 - weighted loss) and margin for each row of bits."""
        scores = np.clip(
            (1 + bits @ (build_codewords(len(self.languages)) * self.reliability).T)
            / 2,
            0,
            1,
        )
        scores = np.pad(scores, [(0, 0), (0, 2)])
        second_score, best_score = np.sort(scores)[:, -2:].T
        return scores.argmax(axis=1), best_score, best_score - second_score

    def _count_right_bits(self, sample_df: DataFrame) -> np.ndarray:
        codewords = build_codewords(len(self.languages))

        def add_batch(n_correct: np.ndarray, batch: pa.RecordBatch) -> None:
            for labels, texts in _iter_labelled_chunks(batch, self.languages):
                np.add.at(
                    n_correct.reshape(codewords.shape),
                    labels,
                    self.bits(texts) * codewords[labels] > 0,
                )

        return sum_over_batches(
            sample_df, codewords.size, add_batch, sample_df.rdd.getNumPartitions()
        ).reshape(codewords.shape)


def _count_ngrams(sample_df: DataFrame, languages: list[str]) -> np.ndarray:
    """Return the document frequency of each n-gram feature per language."""

    def add_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for labels, texts in _iter_labelled_chunks(batch, languages):
            rows, features = _distinct_ngrams(texts)
            np.add.at(counts, labels[rows] << FEATURE_BITS | features, 1.0)

    counts = sum_over_batches(
        sample_df,
        len(languages) << FEATURE_BITS,
        add_batch,
        sample_df.rdd.getNumPartitions(),
    )
    return counts.reshape(len(languages), -1)


def _iter_labelled_chunks(
    batch: pa.RecordBatch, languages: list[str]
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    labels = pc.index_in(batch["language"], pa.array(languages)).to_numpy()
    return (
        (labels[chunk], batch["text"][chunk])
        for chunk in byte_slices(batch["text"], NGRAM_BATCH_BYTES)
    )


def _distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, n-gram hash) pairs, at least one per text. Repeated words count once."""
    max_n = max(NGRAM_LENGTHS)
    padded = [
        b" " + text + b" " * (max_n - 1)
        for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ]
    data = b"".join(padded).translate(_LETTERS_ONLY)
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    lengths = np.array([len(text) for text in padded])
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths - 3
    )
    windows = np.delete(windows, (lengths.cumsum()[:-1, None] - [3, 2, 1]).ravel())
    # Apply Fibonacci hashing to the first n bytes of each window.
    features = [
        (windows << 32 - 8 * n) * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
        for n in NGRAM_LENGTHS
    ]
    pairs = np.sort(np.concatenate([rows | hashes for hashes in features]))
    return np.divmod(
        pairs[np.append(True, pairs[1:] != pairs[:-1])], np.uint32(2**FEATURE_BITS)
    )
