"""Input readers and column expressions shared by multiple queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.numbers import parse_integer
from tallyfit.functions.text import ascii_terms
from tallyfit.functions.vectors import sparse_vector
from tallyfit.ml.estimator import DescentRegressionModel
from tallyfit.ml.registry import load_model_by_name
from tallyfit.sources.tables import read_table, ensure_min_parallelism

TAGS_COLUMN = "tags_lastfm"
POINT_COLUMNS = {"featuresCol": "x", "labelCol": "y", "predictionCol": "pred"}
POINT_DIM = 3
EMBEDDING_DIM = 64
SPARSE_DIM = 65_536
VOCABULARY_SIZE = 100


def plays() -> Column:
    """Parse an artist's play count, returning null if it is not a valid integer."""
    return parse_integer(F.col("scrobbles_lastfm"))


def read_artists_with_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the artists, renaming ``artist_lastfm`` to ``artist`` and adding a numeric ``plays`` column."""
    artists = read_table(spark, data_dir, "artists")
    return artists.withColumnRenamed("artist_lastfm", "artist").withColumn(
        "plays", plays()
    )


def read_distinct_updates(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``update_id`` and the given columns from the listing updates, dropping duplicate rows."""
    return (
        read_table(spark, data_dir, "listing_updates")
        .select("update_id", *columns)
        .distinct()
    )


def read_market_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collectors' price summaries as aggregation states with columns ``mean``, ``var`` and ``cnt``."""
    return read_table(spark, data_dir, "price_states").withColumnsRenamed(
        {"mean_price": "mean", "var_price": "var"}
    )


def read_review_corpus(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Read the given review columns and add the tokenized review text as ``terms``."""
    reviews = ensure_min_parallelism(read_table(spark, data_dir, "reviews"))
    return reviews.select(*columns, ascii_terms(F.col("review")).alias("terms"))


def valid_rating() -> Column:
    """Return the review's rating if it is between 1 and 5, otherwise null."""
    return F.when(F.col("rating").between(1, 5), F.col("rating"))


def sparse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sparse points as ``(point_id, x, y)``."""
    vector = sparse_vector(SPARSE_DIM, F.col("idx"), F.col("vals"))
    return read_table(spark, data_dir, "sparse_points").select(
        "point_id", vector.alias("x"), "y"
    )


def load_saved_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> DescentRegressionModel:
    """Load the named model for the dense points from the ``saved_models`` table."""
    registry = read_table(spark, data_dir, "saved_models")
    return load_model_by_name(registry, model_name, POINT_DIM, **POINT_COLUMNS)


def read_student_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(row_id, label)`` for the student test set scored by external systems."""
    return read_table(spark, data_dir, "students_test").select(
        "row_id", F.col("dalc").cast("double").alias("label")
    )
