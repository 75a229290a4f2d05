"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyfit.llm.columns import (
    map_text_batches,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from tallyfit.llm.sampling import sample_per_label
from tallyfit.llm.text_cnn import N_HASHES, TextCnn, embedding_rows, sigmoid
from tallyfit.sources.scratch import checkpoint_dataframe
from tallyfit.sources.tables import create_local_dataframe

# Hold out every Nth sampled text from training, so even a small corpus has data for threshold calibration.
CALIBRATION_EVERY = 6
# Moving a threshold by one unit of log odds must eliminate more than this many errors.
THRESHOLD_REGULARIZATION = 1.5
# Candidate thresholds, in log odds.
LOGIT_CUTOFFS = np.linspace(-6, 6, 241)
# Maximum number of labelled keys to broadcast. Filtering on them avoids scoring unlabelled texts.
MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained network with per-language toxicity thresholds. Uncalibrated languages default to 0.5."""

    network: TextCnn
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        language: str = "lang",
        label: str = "toxic",
        max_texts_per_label: int = 6000,
        max_sample_bytes: int = 2**25,
        seed: int = 0,
    ) -> "ToxicityClassifier":
        """Train on up to ``max_texts_per_label`` full texts per label, capped at ``max_sample_bytes`` in total.

        Thresholds are calibrated on all labelled texts not used for training. Sampling is done on the keys,
        so the texts are scanned twice and not shuffled. Null labels and keys are ignored, any nonzero label
        means toxic, and a text with conflicting labels counts once, as toxic. If there are no toxic examples,
        every text scores low.
        """
        key_labels = labels.select(
            F.col(key).alias("key"), F.col(label).cast("boolean").alias("toxic")
        )
        corpus = docs.select(
            F.col(key).alias("key"),
            sanitize_text(text).alias("text"),
            _language_as_string(language).alias("language"),
        )
        matched_labels = checkpoint_dataframe(
            key_labels.join(corpus.select("key"), "key", "semi")
        )
        sampled_labels = sample_per_label(
            matched_labels, "toxic", "key", max_texts_per_label, max_labels=2
        )
        any_toxic = F.max("toxic").alias("toxic")
        sample = _collect_sample(
            corpus.join(F.broadcast(sampled_labels), "key")
            .groupBy("text")
            .agg(any_toxic),
            max_sample_bytes,
        )

        train_set = [
            example for i, example in enumerate(sample, 1) if i % CALIBRATION_EVERY
        ]
        texts = [
            np.frombuffer(example.rows, np.uint32).reshape(-1, N_HASHES)
            for example in train_set
        ]
        network = TextCnn.fit(
            texts, np.array([example.toxic for example in train_set], bool), seed=seed
        )
        counts = _logit_counts(
            network, corpus, matched_labels, [example.draw for example in train_set]
        )
        return cls(network, _calibrate_thresholds(counts))

    def classify(
        self, docs: DataFrame, text: str = "text", language: str = "lang"
    ) -> DataFrame:
        """Add ``score`` (0 to 1), the language's ``threshold``, and ``flagged`` (``score >= threshold``).

        The score depends only on the full text, and no shuffle is needed. Null and empty texts get the same
        score, and a null language uses a threshold of 0.5. Duplicate rows are preserved, empty input returns
        no rows, and existing columns with these three names are overwritten.
        """
        score_col = unique_column_name(docs, "toxicity")
        score = F.col(score_col)
        threshold = self._threshold(language)
        fields = F.struct(
            score.alias("score"),
            threshold.alias("threshold"),
            (score >= threshold).alias("flagged"),
        )
        return with_struct_fields(
            docs.withColumn(score_col, self._score(text)), fields
        ).drop(score_col)

    def remove_toxic(
        self, docs: DataFrame, text: str = "text", language: str = "lang"
    ) -> DataFrame:
        """Filter out the rows that ``classify`` would flag, leaving the columns unchanged."""
        return docs.filter(self._score(text) < self._threshold(language))

    def _score(self, text: str) -> Column:
        network = self.network

        def toxicity_scores(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(network.logits(embedding_rows(texts))))

        return map_text_batches(toxicity_scores, "double", text)

    def _threshold(self, language: str) -> Column:
        calibrated = [
            F.when(_language_as_string(language) == lang, threshold)
            for lang, threshold in self.thresholds.items()
        ]
        return F.coalesce(*calibrated, F.lit(0.5))


def find_best_threshold(
    logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray | float = 1.0
) -> float:
    """Return the score threshold that minimises weighted classification errors, regularised towards 0.5."""
    n_errors = (((logits >= LOGIT_CUTOFFS[:, None]) != toxic) * weights).sum(axis=1)
    return float(
        sigmoid(
            LOGIT_CUTOFFS[
                np.argmin(n_errors + THRESHOLD_REGULARIZATION * np.abs(LOGIT_CUTOFFS))
            ]
        )
    )


def _logit_counts(
    network: TextCnn, corpus: DataFrame, key_labels: DataFrame, train_hashes: list[int]
) -> DataFrame:
    """Count distinct labelled texts as ``n`` by ``language``, ``toxic`` and ``logit`` (null for training texts).

    Logits are rounded down to a cutoff, which preserves how they compare with every candidate threshold.
    """

    def rounded_logits(texts: pa.Array) -> pa.Array:
        bin_indices = np.searchsorted(
            LOGIT_CUTOFFS, network.logits(embedding_rows(texts)), side="right"
        )
        return pa.array(np.append(-np.inf, LOGIT_CUTOFFS)[bin_indices])

    any_toxic = F.max("toxic").alias("toxic")
    key_labels = key_labels.dropna()
    if key_labels.count() <= MAX_BROADCAST_KEYS:
        corpus = corpus.join(F.broadcast(key_labels.select("key")), "key", "semi")
    logit = map_text_batches(rounded_logits, "double", "text").alias("logit")
    train_lookup = create_local_dataframe(
        corpus.sparkSession,
        [(text_hash, True) for text_hash in train_hashes],
        "draw bigint, trained boolean",
    )
    holdout_logit = F.when(F.col("trained").isNull(), F.col("logit")).alias("logit")
    return (
        corpus.select("key", "language", F.xxhash64("text").alias("draw"), logit)
        .join(key_labels.groupBy("key").agg(any_toxic), "key")
        .groupBy("draw")
        .agg(
            any_toxic,
            F.max("logit").alias("logit"),
            F.collect_set("language").alias("languages"),
        )
        .join(F.broadcast(train_lookup), "draw", "left")
        .select(F.explode("languages").alias("language"), "toxic", holdout_logit)
        .groupBy("language", "toxic", "logit")
        .agg(F.count("*").alias("n"))
    )


def _calibrate_thresholds(counts: DataFrame) -> dict[str, float]:
    """Find the best threshold for each language on its held-out texts.

    Training consumes a larger share of the minority class, so texts are reweighted to the language's original toxic rate.
    """
    n_holdout = F.sum(F.when(F.col("logit").isNotNull(), F.col("n")))
    class_window = Window.partitionBy("language", "toxic")
    class_weight = F.try_divide(
        F.sum("n").over(class_window), n_holdout.over(class_window)
    )
    bins = counts.withColumn("weight", F.col("n") * class_weight).filter(
        F.col("logit").isNotNull()
    )
    histograms = bins.groupBy("language").agg(
        F.collect_list(F.struct("logit", "toxic", "n", "weight"))
    )
    thresholds = {}
    for language, histogram in sorted(histograms.collect()):
        logits, toxic, n, weights = map(np.array, zip(*sorted(histogram)))
        thresholds[language] = find_best_threshold(
            logits, toxic, weights * n.sum() / weights.sum()
        )
    return thresholds


def _language_as_string(language: str) -> Column:
    return F.col(language).cast("string")


def _collect_sample(sample: DataFrame, max_bytes: int) -> list[Row]:
    """Collect embedding rows for as many texts as fit in ``max_bytes``, in ascending order of text hash (``draw``)."""
    candidates = sample.withColumns(
        {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    candidates = checkpoint_dataframe(candidates.filter(F.col("size") <= max_bytes))
    sizes = candidates.select("draw", "size").toArrow().sort_by("draw")
    n_within_limit = np.searchsorted(
        sizes["size"].to_numpy().cumsum(), max_bytes, side="right"
    )
    if n_within_limit < len(sizes):
        candidates = candidates.filter(
            F.col("draw") < sizes["draw"][n_within_limit].as_py()
        )

    def hash_words(texts: pa.Array) -> pa.Array:
        return pa.array([rows.tobytes() for rows in embedding_rows(texts)], pa.binary())

    hashed = candidates.select(
        "draw", "toxic", map_text_batches(hash_words, "binary", "text").alias("rows")
    )
    return sorted(
        hashed.toLocalIterator(prefetchPartitions=True),
        key=lambda example: example.draw,
    )
