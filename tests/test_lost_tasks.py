"""Test that results are correct when every task fails once after emitting rows and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyfit.jobs.incremental import TermTable
from tallyfit.jobs.listing_ingest import ListingIngest
from tallyfit.plans import listing_files_sql, reviews_sql
from tallyfit.plans.inputs import SPARSE_DIM, sparse_points
from tallyfit.plans.points import build_point_estimator
from tallyfit.sources.tables import read_table
from tallyfit.sources.text_files import (
    write_text_files,
    extract_file_id,
    read_numbered_lines,
)
from tests.support import assert_matches_sql


def fail_first_task_attempts(df):
    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def lines(spark, odd_tables):
    return fail_first_task_attempts(read_table(spark, odd_tables, "listing_lines"))


def test_text_file_write_tolerates_task_retries(spark, odd_tables, lines, tmp_path):
    write_text_files(lines, str(tmp_path / "files"))
    numbered_df = read_numbered_lines(spark, str(tmp_path / "files"))
    actual_df = numbered_df.select(
        extract_file_id(F.col("file")).alias("file_id"), "line_no", "line"
    )
    assert_matches_sql(actual_df, listing_files_sql.NUMBERED_LINES, odd_tables)


def test_ingest_tolerates_task_retries(spark, odd_tables, lines, tmp_path):
    ingest = ListingIngest(spark, str(tmp_path))
    ingest.load(lines)
    assert_matches_sql(ingest.listings(), listing_files_sql.TYPED_LISTINGS, odd_tables)


def test_upsert_tolerates_task_retries(spark, odd_tables, tmp_path):
    term_table = TermTable(spark, str(tmp_path))
    term_table.apply(
        fail_first_task_attempts(read_table(spark, odd_tables, "reviews")), "all"
    )
    assert_matches_sql(term_table.read(), reviews_sql.TERM_HISTORY, odd_tables)


def test_high_dimensional_training_tolerates_task_retries(spark, odd_tables):
    points = sparse_points(spark, odd_tables)
    estimator = build_point_estimator(SPARSE_DIM).setIters(1)
    assert estimator.fit(fail_first_task_attempts(points)).weights == pytest.approx(
        estimator.fit(points).weights
    )
