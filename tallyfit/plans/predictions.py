"""Linear models evaluated on a holdout set. Each query returns ``(key, is_train, label, pred)`` for all rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.dates import is_before
from tallyfit.functions.numbers import clip, is_finite
from tallyfit.functions.tags import parse_tags
from tallyfit.ml.features import filter_valid_rows
from tallyfit.ml.folds import is_training_row
from tallyfit.ml.ridge import predict_from_terms, predict_from_vectors
from tallyfit.plans.inputs import (
    SPARSE_DIM,
    TAGS_COLUMN,
    read_artists_with_plays,
    read_distinct_updates,
    read_review_corpus,
    sparse_points,
    valid_rating,
)
from tallyfit.sources.scratch import materialize_scratch_table

TRAINING_CUTOFF_DATE = "2024-10-01"
HOLDOUT_MODULUS = 4
# Cap the otherwise unbounded vocabulary so the model can be fitted in a single pass over the reviews.
RATING_VOCABULARY_SIZE = 1000
# Ridge penalties selected by ``choose_penalty`` from 0.1, 0.3, 1, 3, 10 and 30 on the sample tables' training rows.
RATING_PENALTY = 10.0
PRICE_PENALTY = 3.0
PLAYS_PENALTY = 1.0
SPARSE_PENALTY = 0.1


def rating_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from the top 1,000 terms by document frequency, training on reviews before the cutoff date."""
    is_train = valid_rating().isNotNull() & is_before(
        F.col("posted_at"), TRAINING_CUTOFF_DATE
    )
    corpus = read_review_corpus(
        spark,
        data_dir,
        "review_id",
        is_train.alias("is_train"),
        valid_rating().alias("label"),
    )
    predictions = predict_from_terms(corpus, RATING_VOCABULARY_SIZE, RATING_PENALTY)
    return predictions.withColumn("pred", clip(F.col("pred"), 1.0, 5.0))


def price_from_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log price from location, room type and minimum stay for every update, including those with no price."""
    feature_columns = ["district", "neighbourhood", "room_type", "minimum_nights"]
    updates = read_distinct_updates(
        spark, data_dir, *feature_columns, "price", "scraped_at"
    )
    label = F.when(F.col("price") > 0, F.ln("price"))
    is_train = label.isNotNull() & is_before(F.col("scraped_at"), TRAINING_CUTOFF_DATE)
    stay_bucket = F.floor(F.log2("minimum_nights")).alias("stay")
    terms = F.array(
        *[
            _categorical_term(column)
            for column in ("district", "neighbourhood", "room_type", stay_bucket)
        ]
    )
    dataset = updates.select(
        "update_id",
        is_train.alias("is_train"),
        label.alias("label"),
        terms.alias("terms"),
    )
    return predict_from_terms(
        materialize_scratch_table(dataset), penalty=PRICE_PENALTY, unit_length=False
    )


def _categorical_term(column: str | Column) -> Column:
    """Encode a column's name and value as a single term, treating null as its own category."""
    return F.to_json(F.struct(column), {"ignoreNullFields": "false"})


def plays_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``ln(1 + plays)`` from an artist's tags, holding out the newest 25% of the artists."""
    artists = (
        read_artists_with_plays(spark, data_dir)
        .select("artist_id", "plays", TAGS_COLUMN)
        .distinct()
    )
    label = F.when(F.col("plays") >= 0, F.log1p("plays"))
    dataset = materialize_scratch_table(
        artists.select(
            "artist_id",
            label.alias("label"),
            parse_tags(F.col(TAGS_COLUMN)).alias("terms"),
        )
    )
    is_train = is_training_row(dataset, "artist_id", "label", HOLDOUT_MODULUS)
    corpus = dataset.select("artist_id", is_train.alias("is_train"), "label", "terms")
    return predict_from_terms(corpus, penalty=PLAYS_PENALTY)


def sparse_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the label of every valid sparse point, holding out the newest 25% of the points."""
    valid_points = filter_valid_rows(sparse_points(spark, data_dir), "x", SPARSE_DIM)
    points = valid_points.withColumn("label", F.when(is_finite(F.col("y")), F.col("y")))
    is_train = is_training_row(points, "point_id", "label", HOLDOUT_MODULUS)
    dataset = points.select("point_id", is_train.alias("is_train"), "label", "x")
    return predict_from_vectors(dataset, "x", SPARSE_DIM, SPARSE_PENALTY)
