"""Score texts with a hidden Markov language model trained on the full corpus.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token appended. The most
frequent tokens get dedicated symbols. Any other token is hashed by suffix into a class, emitted as that class's
symbol, and given a probability within the class from its add-one smoothed corpus count. Each class reserves one
extra count for out-of-vocabulary tokens. This keeps the HMM at a fixed size, while the token count table grows
with the corpus, stays distributed, and is never pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.columns import BATCH_BYTES, map_text_batches, sanitize_text
from tallyfit.llm.hmm import HiddenMarkovModel
from tallyfit.llm.words import (
    HashIndex,
    Words,
    byte_slices,
    counts_to_offsets,
    concat_ranges,
    split_words,
)
from tallyfit.ml.partial_sums import sum_over_batches
from tallyfit.sources.scratch import materialize_scratch_table

N_CLASSES = 1024
CLASS_SUFFIX_BYTES = 3
MIN_SYMBOL_COUNT = 8
MAX_LOOKUP_TOKEN_BYTES = 48
# Training restarts the state chain every SEGMENT_TOKENS tokens to bound memory use in the backward pass.
SEGMENT_TOKENS = 256
SYMBOL_BATCH_BYTES = 2**19
# Bytes of text over which a Python worker pre-aggregates token counts before emitting them.
COUNT_BATCH_BYTES = 2**25
# The forward algorithm takes one step per token of the longest text in a batch, so large batches amortize the cost.
FORWARD_BATCH_BYTES = 2**25
_TEXT_SUMS_SCHEMA = "struct<n_tokens: bigint, log_counts: double, log_masses: double, rare: array<binary>, log_paths: double>"


class _TokenLookup(NamedTuple):
    """64-bit hashes of frequent tokens, sorted by descending count. The first ``n_own`` have dedicated symbols."""

    hashes: HashIndex
    counts: np.ndarray
    n_own: int

    def encode(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank in the lookup (-1 if missing) and its symbol."""
        ranks = self.hashes.find(tokens.hashes())
        fallback_idx = np.flatnonzero((ranks < 0) | (ranks >= self.n_own))
        ends = tokens.ends[fallback_idx]
        suffixes = tokens._replace(
            starts=np.maximum(tokens.starts[fallback_idx], ends - CLASS_SUFFIX_BYTES),
            ends=ends,
        )
        symbols = (ranks + N_CLASSES).astype(np.uint16)
        symbols[fallback_idx] = suffixes.hashes() % N_CLASSES
        return ranks, symbols


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM language model. ``vocabulary`` is the table of all training tokens (``token``, ``count``)."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    lookup: _TokenLookup
    symbol_masses: np.ndarray
    hmm: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        n_states: int = 12,
        n_iterations: int = 5,
        n_symbols: int = 2**14,
        lookup_tokens: int = 2**18,
        seed: int = 0,
    ) -> "LanguageModel":
        """Count all tokens, then train with Baum-Welch. Each iteration is a full pass over the corpus.

        The texts are scanned twice and materialized at two bytes per token. In each iteration, tasks compute
        partial sums of the expected counts, which are then aggregated on the cluster. The lookup sent to tasks
        holds at most ``lookup_tokens`` short tokens. A null or empty text becomes a single EOS token, rows are
        not deduplicated, and empty input gives an empty vocabulary.
        """
        if not N_CLASSES <= n_symbols <= 2**16:
            raise ValueError(f"n_symbols must be between {N_CLASSES} and {2**16}")
        partial_counts_df = docs.select(sanitize_text(text)).mapInArrow(
            _count_tokens, "token binary, count bigint"
        )
        vocab_df = materialize_scratch_table(
            partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = vocab_df.agg(F.sum("count"), F.count("*")).first()
        lookup = _build_token_lookup(vocab_df, lookup_tokens, n_symbols - N_CLASSES)
        masses = _symbol_masses(vocab_df, lookup)

        def encode_texts(texts: pa.Array) -> pa.Array:
            tokens = _tokens(texts)
            sequences = np.split(lookup.encode(tokens)[1], tokens.offsets[1:-1])
            return pa.array([sequence.tobytes() for sequence in sequences], pa.binary())

        encoded_df = materialize_scratch_table(
            docs.select(map_text_batches(encode_texts, "binary", text).alias("symbols"))
        )
        symbol_probs = masses / masses.sum()
        hmm = HiddenMarkovModel.initial(n_states, symbol_probs, seed)
        for _ in range(n_iterations):
            hmm = hmm.reestimated(
                _expected_counts(encoded_df, hmm),
                emission_prior=symbol_probs * len(symbol_probs) / n_states,
            )
        return cls(vocab_df, n_tokens or 0, n_distinct, lookup, masses, hmm)

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the exact log10 probability of the full text under the model. ``base_score`` is the same
        under an add-one smoothed unigram baseline, and ``n_known`` counts the in-vocabulary tokens.

        Texts are not shuffled. Tokens missing from the lookup only need their counts for both scores, so only
        those tokens are joined to the vocabulary. A null or empty text becomes a single EOS token. Keys may be
        null or duplicated, other columns are ignored, and empty input gives empty output.
        """
        lookup = self.lookup
        hmm = self.hmm
        log_masses = np.log10(self.symbol_masses)
        log_counts_by_rank = np.log10(np.append(lookup.counts, 0) + 1)

        def encode_and_aggregate(texts: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
            tokens = _tokens(texts)
            ranks, symbols = lookup.encode(tokens)
            rare_idx = np.flatnonzero(ranks < 0)
            starts = tokens.offsets[:-1]
            rare_tokens = tokens._replace(
                starts=tokens.starts[rare_idx], ends=tokens.ends[rare_idx]
            ).strings()
            sums = {
                "n_tokens": tokens.counts,
                "log_counts": np.add.reduceat(log_counts_by_rank[ranks], starts),
                "log_masses": np.add.reduceat(log_masses[symbols], starts),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_idx, tokens.offsets),
                    rare_tokens.cast(pa.binary()),
                ),
            }
            return symbols, pa.record_batch(sums)

        def score_texts(texts: pa.Array) -> pa.Array:
            symbols, sums = zip(
                *(
                    encode_and_aggregate(texts[chunk])
                    for chunk in byte_slices(texts, BATCH_BYTES)
                )
            )
            sums = pa.concat_batches(sums)
            log_likelihoods = hmm.log10_likelihoods(
                np.concatenate(symbols), counts_to_offsets(sums["n_tokens"])
            )
            return sums.append_column(
                "log_paths", pa.array(log_likelihoods)
            ).to_struct_array()

        sums = map_text_batches(
            score_texts, _TEXT_SUMS_SCHEMA, text, FORWARD_BATCH_BYTES
        )
        scored_df = docs.select(F.col(key).alias("key"), sums.alias("sums"))
        doc_sums_df = materialize_scratch_table(
            scored_df.select(
                "key", "sums.*", F.monotonically_increasing_id().alias("row")
            )
        )
        rare_sums_df = (
            doc_sums_df.select("row", F.explode("rare").alias("token"))
            .join(self.vocabulary.hint("merge"), "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
        log_total = F.log10(F.lit(self.n_tokens + self.n_distinct + 1))
        return (
            doc_sums_df.withColumn("n_frequent", F.col("n_tokens") - F.size("rare"))
            .drop("rare")
            .join(rare_sums_df, "row", "left")
            .select(
                F.col("key").alias(key),
                "n_tokens",
                (F.col("n_frequent") + F.coalesce("n_rare_known", F.lit(0))).alias(
                    "n_known"
                ),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (log_counts + F.col("log_paths") - F.col("log_masses")).alias("score"),
            )
        )


def _tokens(texts: pa.Array) -> Words:
    """Tokenize each text and append an empty string as the EOS token."""
    return split_words(texts).padded(1)


def _vocabulary_tokens(vocabulary: pa.Array) -> Words:
    words = split_words(vocabulary)
    return words.padded(1 - words.counts)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[0][rows]
        for batch in batches
        for rows in byte_slices(batch[0], COUNT_BATCH_BYTES)
    ):
        token_chunks = [
            _tokens(texts[chunk]).strings().cast(pa.binary())
            for chunk in byte_slices(texts, BATCH_BYTES)
        ]
        yield pa.record_batch(
            pa.chunked_array(token_chunks).value_counts().flatten(),
            names=["token", "count"],
        )


def _build_token_lookup(
    vocab_df: DataFrame, max_tokens: int, max_dedicated: int
) -> _TokenLookup:
    """Build the frequent-token lookup, taking the count cutoff from a histogram to avoid a global sort."""
    short_tokens_df = vocab_df.filter(F.length("token") <= MAX_LOOKUP_TOKEN_BYTES)
    histogram = (
        short_tokens_df.groupBy(F.floor(F.log2("count") * 16))
        .agg(F.max("count"), F.count("*"))
        .collect()
    )
    count_cutoff, remaining_capacity = 0, max_tokens
    for _, max_count, n_tokens in sorted(histogram, reverse=True):
        remaining_capacity -= n_tokens
        if remaining_capacity < 0:
            count_cutoff = max_count
            break
    top_tokens = short_tokens_df.filter(F.col("count") > count_cutoff).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    counts = top_tokens["count"].to_numpy()
    n_dedicated = min(max_dedicated, int((counts >= MIN_SYMBOL_COUNT).sum()))
    return _TokenLookup(
        HashIndex(_vocabulary_tokens(top_tokens["token"].combine_chunks()).hashes()),
        counts,
        n_dedicated,
    )


def _symbol_masses(vocab_df: DataFrame, lookup: _TokenLookup) -> np.ndarray:
    """Sum the add-one smoothed token counts per symbol, including one out-of-vocabulary count per class."""

    def add_batch(masses: np.ndarray, batch: pa.RecordBatch) -> None:
        _, symbols = lookup.encode(_vocabulary_tokens(batch["token"]))
        masses += np.bincount(symbols, batch["count"].to_numpy() + 1, len(masses))

    masses = sum_over_batches(
        vocab_df, N_CLASSES + lookup.n_own, add_batch, vocab_df.rdd.getNumPartitions()
    )
    masses[:N_CLASSES] += 1
    return masses


def _expected_counts(encoded_df: DataFrame, hmm: HiddenMarkovModel) -> np.ndarray:
    hmm_float32 = HiddenMarkovModel(*(param.astype(np.float32) for param in hmm))
    segments_per_batch = SYMBOL_BATCH_BYTES // SEGMENT_TOKENS

    def add_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in byte_slices(batch[0], SYMBOL_BATCH_BYTES):
            sequences = [
                np.frombuffer(sequence, np.uint16)
                for sequence in batch[0][chunk].to_pylist()
            ]
            symbols = np.concatenate(sequences)
            offsets = counts_to_offsets([len(sequence) for sequence in sequences])
            n_segments = -(-np.diff(offsets) // SEGMENT_TOKENS)
            starts = np.repeat(
                offsets[:-1], n_segments
            ) + SEGMENT_TOKENS * concat_ranges(0 * n_segments, n_segments)
            segment_offsets = np.append(starts, len(symbols))
            for first in range(0, len(starts), segments_per_batch):
                counts += hmm_float32.expected_counts(
                    symbols, segment_offsets[first : first + segments_per_batch + 1]
                )

    return sum_over_batches(encoded_df, hmm.size, add_batch)
