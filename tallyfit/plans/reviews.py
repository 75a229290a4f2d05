"""Term statistics over the hotel ``reviews`` and the multilingual ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.dates import month_start
from tallyfit.functions.text import ascii_terms, unicode_terms
from tallyfit.functions.vectors import assemble
from tallyfit.jobs.incremental import TermTable
from tallyfit.jobs.term_matrix import write_term_matrix, write_term_vectors
from tallyfit.jobs.training_csv import read_training_csv, write_training_csv
from tallyfit.operators import tfidf
from tallyfit.operators.moments import build_moment_aggregates, rename_moment_columns
from tallyfit.operators.sketches import (
    estimate_running_distinct,
    build_term_sketches,
    find_frequent_terms,
)
from tallyfit.plans.inputs import VOCABULARY_SIZE, read_review_corpus, valid_rating
from tallyfit.sources.csv_files import write_csv, write_single_csv
from tallyfit.sources.scratch import new_scratch_path
from tallyfit.sources.tables import (
    create_local_dataframe,
    read_table,
    ensure_min_parallelism,
    write_table,
)
from tallyfit.streaming.replay import apply_in_batches

SPARSE_VOCABULARY_SIZE = 10_000
SEARCH_PHRASES = ("Clean, quiet room", "rude staff", "pool VIEW pool")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into terms and their positions."""
    return tfidf.tokens(read_review_corpus(spark, data_dir, "review_id"))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each review."""
    return tfidf.compute_term_frequencies(
        read_review_corpus(spark, data_dir, "review_id")
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by document frequency, so that a vocabulary of any size can be selected."""
    return tfidf.rank_terms(read_review_corpus(spark, data_dir))


def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms by document frequency."""
    return tfidf.build_vocabulary(read_review_corpus(spark, data_dir), VOCABULARY_SIZE)


def tfidf_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``tf / df`` scores for the top 100 terms by document frequency, one row per review and term."""
    corpus = read_review_corpus(spark, data_dir, "review_id")
    return tfidf.Vocabulary.of(corpus, VOCABULARY_SIZE).score_terms(corpus)


def tfidf_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews as CSV, write their document-term matrix for 100 terms, and return its rows as arrays."""
    scratch_dir = new_scratch_path(spark, "term-matrix")
    write_csv(
        ensure_min_parallelism(
            read_table(spark, data_dir, "reviews").select("review_id", "review")
        ),
        f"{scratch_dir}/reviews",
    )
    matrix = write_term_matrix(
        spark,
        f"{scratch_dir}/reviews",
        VOCABULARY_SIZE,
        f"{scratch_dir}/matrix",
        key="review_id",
    )
    return matrix.select(
        F.col("review_id").cast("bigint"), assemble(matrix.columns[1:]).alias("scores")
    )


def review_training_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a ``Review,Rating`` CSV to a 100-term training CSV and return its rows with source record numbers."""
    scratch_dir = new_scratch_path(spark, "training-csv")
    reviews = read_table(spark, data_dir, "reviews").select(
        "review_id", "review", "rating"
    )
    source_path = write_single_csv(
        reviews.toDF("review_id", "Review", "Rating"),
        "review_id",
        f"{scratch_dir}/source",
    )
    write_training_csv(spark, source_path, VOCABULARY_SIZE, f"{scratch_dir}/output")
    return read_training_csv(spark, f"{scratch_dir}/output")


def tfidf_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sparse ``tf / df`` vectors and their 10,000-term vocabulary, and return the stored vectors."""
    corpus = read_review_corpus(spark, data_dir, "review_id")
    return write_term_vectors(
        corpus, SPARSE_VOCABULARY_SIZE, new_scratch_path(spark, "term-vectors")
    )


def tfidf_log_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard TF-IDF (length-normalised TF, logarithmic IDF) for all Unicode terms in the documents."""
    documents = ensure_min_parallelism(read_table(spark, data_dir, "documents"))
    return tfidf.compute_log_tfidf(
        documents.select("doc_id", unicode_terms(F.col("text")).alias("terms"))
    )


def hotel_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's ten most distinctive terms, treating all its reviews as one document."""
    corpus = read_review_corpus(spark, data_dir, "hotel_id").dropna(subset="hotel_id")
    return tfidf.rank_distinctive_terms(corpus, "hotel_id", 10).withColumnRenamed(
        "doc_freq", "hotel_freq"
    )


def review_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most relevant reviews for each search phrase."""
    phrases = create_local_dataframe(
        spark, [(phrase,) for phrase in SEARCH_PHRASES], "phrase string"
    )
    phrases = phrases.withColumn("terms", ascii_terms(F.col("phrase")))
    return tfidf.search(
        read_review_corpus(spark, data_dir, "review_id"), "review_id", phrases, 20
    )


def term_rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating mean and variance over the reviews that contain each term."""
    rated_reviews = read_review_corpus(
        spark, data_dir, valid_rating().alias("rating")
    ).dropna(subset="rating")
    moments = (
        tfidf.explode_distinct_terms(rated_reviews)
        .groupBy("term")
        .agg(*build_moment_aggregates("rating"))
    )
    return rename_moment_columns(
        moments.select("term", "cnt", "mean", "var"), "rating", count="n_reviews"
    )


def vocabulary_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the reviews in batches and return the stored document frequencies of all terms."""
    term_table = TermTable(spark, new_scratch_path(spark, "terms"))
    apply_in_batches(
        term_table.apply,
        ensure_min_parallelism(read_table(spark, data_dir, "reviews")),
        "review_id",
    )
    return term_table.read()


def top_vocabulary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that occur in at least 2% of reviews, without maintaining a count for every term."""
    frequent_terms = find_frequent_terms(
        read_review_corpus(spark, data_dir), min_share=0.02, max_error=0.004
    )
    return frequent_terms.withColumnRenamed("n_documents", "n_reviews")


def vocabulary_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct term counts from one stored, mergeable sketch per month."""
    corpus = read_review_corpus(
        spark, data_dir, month_start(F.col("posted_at")).alias("month_start")
    )
    monthly_sketches = build_term_sketches(
        corpus.dropna(subset="month_start"), "month_start"
    )
    stored_sketches = write_table(
        monthly_sketches, new_scratch_path(spark, "monthly-sketches")
    )
    column_renames = {
        "n_documents": "n_reviews",
        "in_period": "month_terms",
        "so_far": "terms_so_far",
    }
    return estimate_running_distinct(stored_sketches, "month_start").withColumnsRenamed(
        column_renames
    )
