"""Incremental and streaming jobs give one-pass results for any batches, order, repeats and stops."""

from datetime import datetime
from functools import partial
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyfit.errors import DivergedError
from tallyfit.jobs.incremental import CurrentListings, RunningMarketMoments, TermTable
from tallyfit.ml import DescentRegressionModel
from tallyfit.ml.descent import Schedule
from tallyfit.operators.moments import rename_moment_columns
from tallyfit.operators.tfidf import build_vocabulary
from tallyfit.plans import prices_sql, reviews_sql, streams_sql
from tallyfit.plans.inputs import (
    read_review_corpus,
    load_saved_model,
    read_student_labels,
)
from tallyfit.sources.folders import Folder
from tallyfit.sources.tables import create_local_dataframe, read_table
from tallyfit.streaming.leaders import MonthlyVocabulary, TopTags
from tallyfit.streaming.models import LossMonitor, MonthlyRefit
from tallyfit.streaming.prices import (
    CurrentPriceMoments,
    DailyPriceWindows,
    HostPriceMoments,
)
from tallyfit.streaming.scoring import FrozenVocabularyScores, ModelScoring
from tests.support import assert_matches_sql, assert_rows, collect_rows, table


def make_shuffled_batches(frame, n_batches):
    """Batches in no order, so that rows come late and copies of a row land in different batches."""
    rows = collect_rows(frame)
    Random(4).shuffle(rows)
    return [
        create_local_dataframe(frame.sparkSession, rows[i::n_batches], frame.schema)
        for i in range(n_batches)
    ]


def ingest_rows(job, rows):
    inbox = f"{job.folder}/inbox"
    rows.write.parquet(inbox, mode="append")
    job.catch_up(inbox)


@pytest.mark.parametrize(
    ("kind", "source", "sql"),
    [
        (CurrentListings, "listing_updates", prices_sql.ACTIVE_LISTINGS),
        (TermTable, "reviews", reviews_sql.TERM_HISTORY),
        (RunningMarketMoments, "price_states", prices_sql.RUNNING_MARKET_MOMENTS),
    ],
    ids=["listings", "terms", "markets"],
)
def test_stored_tables_ignore_batch_order_repeats_and_restarts(
    spark, odd_tables, tmp_path, kind, source, sql
):
    rows = read_table(spark, odd_tables, source).withColumnsRenamed(
        {"mean_price": "mean", "var_price": "var"}
    )
    batches = make_shuffled_batches(rows, 4)
    for number in (2, 0, 2, 3, 1, 0):
        kind(spark, str(tmp_path)).apply(batches[number], f"part-{number}")
    assert_matches_sql(
        rename_moment_columns(kind(spark, str(tmp_path)).read(), "price"),
        sql,
        odd_tables,
    )


STREAMS = [
    (HostPriceMoments, "listing_updates", streams_sql.HOST_PRICE_MOMENTS),
    (DailyPriceWindows, "listing_updates", streams_sql.DAILY_PRICE_WINDOWS),
    (CurrentPriceMoments, "listing_updates", streams_sql.CURRENT_PRICE_MOMENTS),
    (TopTags, "artists", streams_sql.TOP_TAGS_WITH_ARTIST),
    (MonthlyVocabulary, "reviews", streams_sql.MONTHLY_VOCABULARY),
    (FrozenVocabularyScores, "reviews", streams_sql.FROZEN_VOCABULARY_SCORES),
    (ModelScoring, "dense_points", streams_sql.SCORED_POINTS),
    (LossMonitor, "outside_scores", streams_sql.WEEKLY_LOSSES),
    (MonthlyRefit, "dense_points", streams_sql.MONTHLY_MODELS),
]


@pytest.mark.parametrize(
    ("kind", "source", "sql"), STREAMS, ids=[kind.__name__ for kind, *_ in STREAMS]
)
def test_streams_resume_after_a_stop_in_the_middle_of_a_batch(
    spark, odd_tables, tmp_path, monkeypatch, kind, source, sql
):
    if kind is FrozenVocabularyScores:
        history = read_review_corpus(spark, odd_tables, "posted_at").filter(
            F.col("posted_at") < "2024-07-01"
        )
        build_vocabulary(history, 100).write.parquet(f"{tmp_path}/vocabulary")
    arguments = {
        FrozenVocabularyScores: [f"{tmp_path}/vocabulary", "2024-07-01"],
        ModelScoring: [load_saved_model(spark, odd_tables, "current")],
        LossMonitor: [read_student_labels(spark, odd_tables)],
        MonthlyRefit: [3, Schedule.of_iters(100, 0.1)],
    }
    new_job = partial(kind, spark, str(tmp_path), *arguments.get(kind, []))
    first, second, third = make_shuffled_batches(
        read_table(spark, odd_tables, source), 3
    )
    mark = Folder.mark

    def stop_after_one_table(folder, name):
        mark(folder, name)
        raise OSError("stopped on purpose")

    ingest_rows(new_job(), first)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Folder, "mark", stop_after_one_table)
        ingest_rows(new_job(), second)
    ingest_rows(new_job(), third)
    assert_matches_sql(new_job().result(), sql, odd_tables)


def test_copies_are_recognised_across_the_batches_of_one_run(spark, tmp_path):
    job = HostPriceMoments(spark, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")
    for update_id in (2, 3, 4):
        delivery = table(spark, job.INPUT_SCHEMA, (1, 7, 10), (update_id, 7, 30))
        delivery.coalesce(1).write.parquet(inbox, mode="append")
    job.catch_up(inbox, max_files_per_batch=1)
    assert len(list((tmp_path / "job" / "hosts" / "commits").glob("0*"))) == 3
    assert_rows(job.result(), [(7, 4, 25.0, 75.0)])


def test_late_updates_reach_the_side_output_once(spark, tmp_path):
    job = DailyPriceWindows(spark, str(tmp_path))
    scraped = datetime(2024, 5, 1)
    on_time = (1, "Port", 80, scraped, datetime(2024, 5, 3))
    late = (2, "Port", 500, scraped, datetime(2024, 5, 3, microsecond=1))
    for _ in range(2):
        ingest_rows(job, table(spark, job.INPUT_SCHEMA, on_time, late, late))
    assert_rows(job.late_updates(), [late])
    assert_rows(job.result(), [(scraped.date(), "Port", 1, 1, 80.0, 0.0)])


def test_current_prices_follow_moves_and_removals_after_every_batch(spark, tmp_path):
    job = CurrentPriceMoments(spark, str(tmp_path))

    def update(day, district, price, removed=False):
        image = (1, day, None, district, "flat", price, removed, datetime(2024, 5, day))
        ingest_rows(job, table(spark, job.INPUT_SCHEMA, image))

    update(1, "Port", 2**62)
    update(3, "Hill", 70)
    assert_rows(job.result(), [("Hill", "flat", 1, 70.0, 0.0)])
    update(5, "Hill", 70, removed=True)
    update(4, "Port", 90)
    assert_rows(job.result(), [])


def test_unusable_points_are_quarantined_without_stopping_the_stream(spark, tmp_path):
    job = ModelScoring(spark, str(tmp_path), DescentRegressionModel([1.0, 2.0]))
    ingest_rows(
        job,
        table(spark, job.INPUT_SCHEMA, (1, 5, [3.0]), (2, 5, None), (3, 5, [1.0, 1.0])),
    )
    assert_rows(job.result(), [(1, 5, 7.0)])
    assert_rows(
        job.quarantined().select("point_id", "reason"),
        [(2, "no_features"), (3, "wrong_length")],
    )


def test_a_diverging_refit_stops_the_stream_and_publishes_nothing(spark, tmp_path):
    job = MonthlyRefit(spark, str(tmp_path), 1, Schedule.of_iters(100, 0.1))
    with pytest.raises(DivergedError, match="2024-05-01"):
        ingest_rows(
            job, table(spark, job.INPUT_SCHEMA, (datetime(2024, 5, 9), [1e6], 1.0))
        )
    assert_rows(job.result(), [])


def test_scores_without_any_label_are_still_remembered(spark, odd_tables, tmp_path):
    job = LossMonitor(
        spark,
        str(tmp_path),
        read_student_labels(spark, odd_tables).filter(F.lit(False)),
    )
    for batch in make_shuffled_batches(
        read_table(spark, odd_tables, "outside_scores"), 2
    ):
        ingest_rows(job, batch)
    assert_rows(job.result(), [])
