"""Term frequency, document frequency and TF-IDF scoring.

A corpus is a DataFrame with one row per document and its terms in the array column ``terms``. Its other
columns, such as the document key, are passed through. Terms are counted within each row, so only
per-term totals are shuffled, never the corpus.

The default score is ``tf / df``: a term's count in the document divided by the number of documents that
contain it, without log scaling or length normalisation.
"""

from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numbers import (
    numeric_array_literal,
    rounded_ratio,
    round_significant,
)
from tallyfit.functions.text import run_boundaries
from tallyfit.operators.joins import (
    broadcast_if_small,
    join_skewed_lookup,
    join_null_safe,
)
from tallyfit.operators.ordering import number_rows
from tallyfit.operators.ranking import top_k, top_k_per_group
from tallyfit.session import session_settings
from tallyfit.sources.scratch import materialize_scratch_table
from tallyfit.sources.tables import create_local_dataframe

SCORE_DECIMALS = 7
RANKING_DIGITS = 9
# Maximum number of terms to rank in a single task or hold in memory on every executor.
MAX_LOCAL_TERMS = 50_000
MAX_LOCAL_BYTES = 8 * 1024**2
TOKENS_PER_TASK = 2**20
SLICES_PER_TASK = 4


def tokens(corpus: DataFrame) -> DataFrame:
    """Explode the corpus into one row per ``term`` occurrence, with its 1-based ``pos`` in the document."""
    exploded = corpus.select(
        "*", F.posexplode(_terms_or_empty()).alias("pos", "term")
    ).drop("terms")
    return exploded.withColumn("pos", F.col("pos") + 1)


def explode_distinct_terms(corpus: DataFrame) -> DataFrame:
    """Explode the corpus into one row per document and distinct ``term``."""
    return corpus.withColumn("term", F.explode(F.array_distinct("terms"))).drop("terms")


def compute_term_frequencies(corpus: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term``, with its count in ``term_freq``.

    Each document's terms are sorted and run-length encoded. This works within the row, whereas grouping
    by document and term would shuffle the whole corpus.
    """
    n_runs = F.greatest(F.array_size("_borders") - 1, F.lit(0))
    runs = F.arrays_zip(
        F.slice("_borders", F.lit(1), n_runs), F.slice("_borders", F.lit(2), n_runs)
    )
    term = F.col("_ordered")[F.col("_start")]
    run_length = F.col("_end") - F.col("_start")
    return (
        corpus.withColumn("_ordered", F.sort_array("terms"))
        .withColumn("_borders", run_boundaries(F.col("_ordered")))
        .select("*", F.inline(runs).alias("_start", "_end"))
        .select(
            *_non_term_columns(corpus),
            term.alias("term"),
            run_length.cast("bigint").alias("term_freq"),
        )
    )


def compute_group_term_frequencies(corpus: DataFrame, group: str) -> DataFrame:
    """Return a materialised ``(group, term, term_freq)`` table, treating each group as one document.

    Each task counts about ``TOKENS_PER_TASK`` tokens and writes one file, regardless of corpus or input split
    size. A group stays in one partition unless it is large, in which case it is salted by term hash.
    """
    documents = corpus.select(group, _terms_or_empty().alias("terms"))
    group_sizes = materialize_scratch_table(
        documents.groupBy(group).agg(F.sum(F.size("terms")).alias("_n_tokens"))
    )
    n_tokens = group_sizes.agg(F.sum("_n_tokens")).first()[0] or 0
    n_partitions = max(
        corpus.sparkSession.sparkContext.defaultParallelism,
        n_tokens // TOKENS_PER_TASK + 1,
    )

    n_slices = F.ceil(F.col("_n_tokens") * SLICES_PER_TASK / TOKENS_PER_TASK)
    term_chunks = F.when(
        n_slices > 1, F.transform("terms", lambda term: F.array(term))
    ).otherwise(F.array("terms"))
    repartitioned = (
        join_null_safe(
            documents, F.broadcast(group_sizes.filter(n_slices > 1)), [group], "left"
        )
        .select(group, "_n_tokens", F.explode(term_chunks).alias("terms"))
        .select(
            group,
            F.pmod(F.xxhash64(F.get("terms", 0)), n_slices).alias("_slice"),
            "terms",
        )
        .repartition(n_partitions, group, "_slice")
    )
    return materialize_scratch_table(
        tokens(repartitioned)
        .groupBy(group, "_slice", "term")
        .agg(F.count("*").alias("term_freq"))
        .drop("_slice")
    )


def compute_document_frequencies(corpus: DataFrame) -> DataFrame:
    """Return one row per ``term``, with the number of documents that contain it in ``doc_freq``."""
    return (
        explode_distinct_terms(corpus)
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"))
    )


def rank_terms(corpus: DataFrame) -> DataFrame:
    """Return ``(term, place, doc_freq, occurrences)`` for all terms, ranked from 1 by descending ``doc_freq``."""
    # Each term is emitted once per document and once more per occurrence, so one aggregation yields both counts.
    term_arrays = F.posexplode(F.array(F.array_distinct("terms"), "terms")).alias(
        "is_occurrence", "terms"
    )
    occurrences = F.sum("is_occurrence")
    totals = (
        tokens(corpus.select(term_arrays))
        .groupBy("term")
        .agg(
            (F.count("*") - occurrences).alias("doc_freq"),
            occurrences.alias("occurrences"),
        )
    )
    return number_rows(totals, _doc_freq_order(), "place").select(
        "term", "place", "doc_freq", "occurrences"
    )


def build_vocabulary(corpus: DataFrame, size: int | None) -> DataFrame:
    """Return the top ``size`` terms by document frequency, or all terms if ``size`` is None.

    The output columns are ``(term_number, term, doc_freq)``, where ``term_number`` is a 0-based index.
    """
    doc_freqs = compute_document_frequencies(corpus)
    if size is None:
        ranked = number_rows(doc_freqs, _doc_freq_order(), "place")
    elif size <= MAX_LOCAL_TERMS:
        ranked = top_k(doc_freqs, _doc_freq_order(), size)
    else:
        ranked = number_rows(doc_freqs, _doc_freq_order(), "place").filter(
            F.col("place") <= size
        )
    return ranked.select(
        (F.col("place") - 1).cast("int").alias("term_number"), "term", "doc_freq"
    )


class Vocabulary:
    """Scores documents against the output of ``build_vocabulary``, freshly computed or previously saved.

    A vocabulary of up to ``max_local_terms`` terms and 8 MB is broadcast, and terms are counted without a
    shuffle. A larger one, or one with gaps in its term indices, stays distributed and is joined.
    """

    def __init__(
        self, vocabulary_df: DataFrame, max_local_terms: int = MAX_LOCAL_TERMS
    ):
        self._table = vocabulary_df.select("term_number", "term", "doc_freq")
        self._entries = sorted(self._table.take(max_local_terms + 1))
        n_bytes = sum(len(entry.term.encode()) for entry in self._entries)
        has_gaps = any(
            entry.term_number != index for index, entry in enumerate(self._entries)
        )
        self._is_local = (
            len(self._entries) <= max_local_terms
            and n_bytes <= MAX_LOCAL_BYTES
            and not has_gaps
        )
        if self._is_local:
            self._table = create_local_dataframe(
                vocabulary_df.sparkSession, self._entries, self._table.schema
            )

    @classmethod
    def of(cls, corpus: DataFrame, size: int | None = None) -> "Vocabulary":
        """Build a vocabulary from the top ``size`` terms by document frequency, or from all terms by default."""
        return cls(build_vocabulary(corpus, size))

    @property
    def terms(self) -> list[str]:
        """The terms in index order. Collects a distributed vocabulary to the driver."""
        return [
            entry.term
            for entry in (
                self._entries if self._is_local else sorted(self._table.collect())
            )
        ]

    @cached_property
    def size(self) -> int:
        """The maximum term index plus one."""
        return (
            len(self._entries)
            if self._is_local
            else self._table.agg(F.max("term_number")).first()[0] + 1
        )

    def count_vectors(self, corpus: DataFrame) -> DataFrame:
        """Replace each document's ``terms`` with ascending ``term_numbers`` and their ``counts``, which may be empty.

        The other corpus columns must uniquely identify the document.
        """
        keys = _non_term_columns(corpus)
        if self._counts_in_place():
            vector = F.unwrap_udt("counts")
            vector_cols = vector["indices"].alias("term_numbers"), vector[
                "values"
            ].alias("counts")
            return self._count_in_place(corpus).select(*keys, *vector_cols)
        vectors = self._gathered(corpus, F.col("term_freq").cast("double"), "counts")
        coalesced_cols = {
            name: F.coalesce(name, F.array()) for name in ("term_numbers", "counts")
        }
        return join_null_safe(corpus.select(*keys), vectors, keys, "left").withColumns(
            coalesced_cols
        )

    def score_terms(self, corpus: DataFrame) -> DataFrame:
        """Return ``term_freq``, ``doc_freq`` and ``tf_idf`` for each document and vocabulary ``term`` it contains."""
        return self._scored(corpus).select(
            *_non_term_columns(corpus), "term", "term_freq", "doc_freq", "tf_idf"
        )

    def score_vectors(self, corpus: DataFrame) -> DataFrame:
        """Return a sparse vector per document, as ascending ``term_numbers`` and their ``scores``.

        Documents with no vocabulary terms are dropped. The other corpus columns must uniquely identify the document.
        """
        keys = _non_term_columns(corpus)
        if not self._counts_in_place():
            return self._gathered(corpus, F.col("tf_idf"), "scores")

        # Drop empty documents by exploding an array of zero or one vectors. A row filter would repeat tokenisation.
        non_empty = F.filter(
            F.array(F.unwrap_udt("counts")),
            lambda counts: F.size(counts["indices"]) > 0,
        )
        doc_freqs = numeric_array_literal(
            [entry.doc_freq for entry in self._entries], "bigint"
        )
        scores = F.zip_with(
            "indices", "values", lambda index, count: _score(count, doc_freqs[index])
        )
        vectors = self._count_in_place(corpus).select(*keys, F.inline(non_empty))
        return vectors.select(
            *keys, F.col("indices").alias("term_numbers"), scores.alias("scores")
        )

    def _counts_in_place(self) -> bool:
        return self._is_local and bool(self._entries)

    def _count_in_place(self, corpus: DataFrame) -> DataFrame:
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.terms, inputCol="terms", outputCol="counts"
        )
        return vectorizer.transform(corpus.withColumn("terms", _terms_or_empty())).drop(
            "terms"
        )

    def _gathered(self, corpus: DataFrame, value: Column, name: str) -> DataFrame:
        entries = F.sort_array(
            F.collect_list(F.struct("term_number", value.alias("value")))
        )
        vector_cols = entries["term_number"].alias("term_numbers"), entries[
            "value"
        ].alias(name)
        return (
            self._scored(corpus).groupBy(*_non_term_columns(corpus)).agg(*vector_cols)
        )

    def _scored(self, corpus: DataFrame) -> DataFrame:
        if self._counts_in_place():
            counts = F.unwrap_udt("counts")
            entries = F.inline(
                F.arrays_zip(counts["indices"], counts["values"].cast("array<bigint>"))
            )
            term_freqs = self._count_in_place(corpus).select(
                "*", entries.alias("term_number", "term_freq")
            )
            joined = term_freqs.join(F.broadcast(self._table), "term_number")
        else:
            joined = join_skewed_lookup(
                compute_term_frequencies(corpus),
                self._table,
                ["term"],
                matches="doc_freq",
            )
        return joined.withColumn(
            "tf_idf", _score(F.col("term_freq"), F.col("doc_freq"))
        )


def compute_log_tfidf(corpus: DataFrame) -> DataFrame:
    """Compute standard TF-IDF for all terms: ``term_freq / document length * ln(documents / doc_freq)``."""
    n_documents = corpus.count()
    term_freqs = compute_term_frequencies(corpus.withColumn("_length", F.size("terms")))
    joined = join_skewed_lookup(
        term_freqs, compute_document_frequencies(corpus), ["term"], matches="doc_freq"
    )
    score = (
        F.col("term_freq") / F.col("_length") * F.ln(n_documents / F.col("doc_freq"))
    )
    return joined.withColumn("tf_idf", score).drop("_length")


def rank_distinctive_terms(
    corpus: DataFrame, group: str, k: int, vocabulary_size: int | None = None
) -> DataFrame:
    """Treat all rows of a group as one document and rank its terms by the unrounded ``tf / df``.

    Returns ``(group, place, term, term_freq, doc_freq, score)`` for the top ``k`` terms per group. If set,
    ``vocabulary_size`` limits the candidates to that many top terms by document frequency. Skewed groups
    are handled by partitioning their counts by term.
    """
    term_freqs = compute_group_term_frequencies(corpus, group)
    vocabulary = term_freqs.groupBy("term").agg(F.count("*").alias("doc_freq"))
    if vocabulary_size is not None:
        vocabulary = vocabulary.orderBy(*_doc_freq_order()).limit(vocabulary_size)
    joined = join_skewed_lookup(term_freqs, vocabulary, ["term"], matches="doc_freq")
    scored = joined.withColumn("score", F.col("term_freq") / F.col("doc_freq"))
    # Each task sorts its whole input, and the counts compress so well that Spark would pack many files per partition.
    n_files = max(len(term_freqs.inputFiles()), 1)
    with session_settings(
        corpus.sparkSession, {"spark.sql.files.minPartitionNum": str(n_files)}
    ):
        return materialize_scratch_table(
            top_k_per_group(scored, [group], [F.desc("score"), "term"], k)
        )


def search(corpus: DataFrame, key: str, phrases: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` documents for each ``(phrase, terms)`` row, as ``(phrase, place, key, score)``.

    The score sums the unrounded ``tf / df`` over the phrase's distinct terms. The corpus is scanned once for
    the whole batch of phrases and filtered to the query terms during the scan.
    """
    query_terms = broadcast_if_small(explode_distinct_terms(phrases).distinct())
    matched_tokens = tokens(corpus).join(query_terms, "term", "left_semi")
    term_freqs = materialize_scratch_table(
        matched_tokens.groupBy(key, "term").agg(F.count("*").alias("term_freq"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("doc_freq"))
    scores = (
        join_skewed_lookup(term_freqs, doc_freqs, ["term"], matches="doc_freq")
        .join(query_terms, "term")
        .groupBy("phrase", key)
        .agg(F.sum(F.col("term_freq") / F.col("doc_freq")).alias("score"))
    )
    return top_k_per_group(
        scores,
        ["phrase"],
        [round_significant(F.col("score"), RANKING_DIGITS).desc(), key],
        k,
    )


def _non_term_columns(corpus: DataFrame) -> list[str]:
    return [name for name in corpus.columns if name != "terms"]


def _terms_or_empty() -> Column:
    """Coalesce ``terms`` to an empty array. Exploding the bare column would make Spark tokenise again in a filter."""
    return F.coalesce("terms", F.array().cast("array<string>"))


def _doc_freq_order() -> list[Column]:
    return [F.desc("doc_freq"), F.asc("term")]


def _score(term_freq: Column, doc_freq: Column) -> Column:
    return rounded_ratio(term_freq, doc_freq, SCORE_DECIMALS)
