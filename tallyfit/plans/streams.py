"""Queries that replay a full table through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.dates import is_before
from tallyfit.ml.descent import Schedule
from tallyfit.ml.estimator import DEFAULT_ITERS, DEFAULT_LEARNING_RATE
from tallyfit.operators.tfidf import build_vocabulary
from tallyfit.plans.inputs import (
    POINT_DIM,
    VOCABULARY_SIZE,
    read_review_corpus,
    load_saved_model,
    read_student_labels,
)
from tallyfit.plans.outcomes import return_empty_if_no_model
from tallyfit.sources.scratch import new_scratch_path
from tallyfit.sources.tables import read_table
from tallyfit.streaming.leaders import MonthlyVocabulary, TopTags
from tallyfit.streaming.models import LossMonitor, MonthlyRefit
from tallyfit.streaming.prices import (
    CurrentPriceMoments,
    DailyPriceWindows,
    HostPriceMoments,
)
from tallyfit.streaming.replay import replay
from tallyfit.streaming.scoring import FrozenVocabularyScores, ModelScoring

VOCABULARY_CUTOFF_DATE = "2024-07-01"


def stream_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running price mean and variance per host, deduplicating redelivered updates."""
    job = HostPriceMoments(spark, new_scratch_path(spark, "host-prices"))
    return replay(job, read_table(spark, data_dir, "listing_updates"), "update_id")


def stream_daily_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price moments per district by event time, counting updates over 48 hours late separately."""
    job = DailyPriceWindows(spark, new_scratch_path(spark, "daily-prices"))
    return replay(job, read_table(spark, data_dir, "listing_updates"), "update_id")


def stream_current_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the price mean and variance of active listings as they are repriced, relocated or removed."""
    job = CurrentPriceMoments(spark, new_scratch_path(spark, "current-prices"))
    return replay(job, read_table(spark, data_dir, "listing_updates"), "update_id")


def stream_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten tags and the most played artist for each."""
    job = TopTags(spark, new_scratch_path(spark, "top-tags"))
    return replay(job, read_table(spark, data_dir, "artists"), "artist_id")


def stream_monthly_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each month's top 100 terms by document frequency."""
    job = MonthlyVocabulary(
        spark, new_scratch_path(spark, "monthly-terms"), VOCABULARY_SIZE
    )
    return replay(job, read_table(spark, data_dir, "reviews"), "review_id")


def stream_tfidf_frozen_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a vocabulary from reviews posted before July 2024 and use it to score later and undated reviews."""
    scratch_dir = new_scratch_path(spark, "frozen-vocabulary")
    historical_corpus = read_review_corpus(spark, data_dir, "posted_at").filter(
        is_before(F.col("posted_at"), VOCABULARY_CUTOFF_DATE)
    )
    build_vocabulary(historical_corpus, VOCABULARY_SIZE).write.parquet(
        f"{scratch_dir}/vocabulary"
    )
    job = FrozenVocabularyScores(
        spark, f"{scratch_dir}/job", f"{scratch_dir}/vocabulary", VOCABULARY_CUTOFF_DATE
    )
    return replay(job, read_table(spark, data_dir, "reviews"), "review_id")


@return_empty_if_no_model("point_id bigint, site_id bigint, pred double")
def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid point exactly once with the saved model ``current``."""
    job = ModelScoring(
        spark,
        new_scratch_path(spark, "point-scores"),
        load_saved_model(spark, data_dir, "current"),
    )
    return replay(job, read_table(spark, data_dir, "dense_points"), "point_id")


def stream_loss_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly regression losses for each external scorer."""
    job = LossMonitor(
        spark, new_scratch_path(spark, "losses"), read_student_labels(spark, data_dir)
    )
    return replay(job, read_table(spark, data_dir, "outside_scores"), "score_id")


def stream_regression_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per month on all points observed up to the end of that month."""
    schedule = Schedule.of_iters(DEFAULT_ITERS, DEFAULT_LEARNING_RATE)
    job = MonthlyRefit(
        spark, new_scratch_path(spark, "monthly-models"), POINT_DIM, schedule
    )
    return replay(job, read_table(spark, data_dir, "dense_points"), "point_id")
