"""Test approximate and non-deterministic queries against exact counts, error bounds or holdout data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.plans import (
    artists,
    artists_sql,
    points,
    predictions,
    prices,
    reviews,
    reviews_sql,
    students,
)
from tallyfit.plans.sql_parts import TAGS
from tallyfit.plans.students_sql import DESIGN_MATRIX
from tallyfit.session import session_settings
from tallyfit.sources import synthetic
from tallyfit.sources.tables import read_table
from tests.support import (
    assert_rows,
    reference_gradient_descent,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)

LATEST_QUARTER_HOLDOUT_SQL = """
    SELECT id, label IS NOT NULL AND count(label) OVER (ORDER BY id DESC) > count(label) OVER () // 4, label
    FROM ({})"""
SPLITS = {
    predictions.rating_from_reviews: """
        SELECT review_id, (rating BETWEEN 1 AND 5 AND posted_at < '2024-10-01') IS TRUE,
               if(rating BETWEEN 1 AND 5, rating, NULL)
        FROM reviews""",
    predictions.price_from_listing: """
        SELECT DISTINCT update_id, (price > 0 AND scraped_at < '2024-10-01') IS TRUE, ln(if(price > 0, price, NULL))
        FROM listing_updates""",
    predictions.plays_from_tags: LATEST_QUARTER_HOLDOUT_SQL.format(
        f"""
        WITH {TAGS} SELECT DISTINCT artist_id AS id, ln(if(plays >= 0, 1e0 + plays, NULL)) AS label FROM played"""
    ),
    predictions.sparse_regression_holdout: LATEST_QUARTER_HOLDOUT_SQL.format(
        """
        SELECT point_id AS id, if(isfinite(y), y, NULL) AS label FROM sparse_points
        WHERE len(idx) = len(vals) AND len([v FOR v IN vals IF isfinite(v)]) = len(vals)
          AND idx = list_sort(list_distinct([p FOR p IN idx IF p BETWEEN 0 AND 65535]))"""
    ),
}


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, odd_tables, empty_tables):
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "odd": odd_tables,
        "empty": empty_tables,
    }[request.param]


def fetch_sql_rows(sql, data_dir):
    return run_sql(sql, data_dir)[1]


def test_row_ids_are_unique_and_stable_across_reads(spark, data_dir):
    numbered_df = artists.artist_row_ids(spark, data_dir)
    rows = collect_rows(numbered_df)
    assert len({row[0] for row in rows if row[0] >= 0}) == len(rows)
    assert Counter(row[1:] for row in rows) == Counter(
        fetch_sql_rows("SELECT artist_id, artist_mb FROM artists", data_dir)
    )
    assert_rows(numbered_df.repartition(3), rows)


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_by_district = defaultdict(list)
    sql = "SELECT DISTINCT update_id, district, price FROM listing_updates WHERE price IS NOT NULL"
    for _, district, price in fetch_sql_rows(sql, data_dir):
        prices_by_district[district].append(price)

    actual = {
        (row.district, row.pct): row
        for row in prices.price_quantiles_approx(spark, data_dir).collect()
    }
    assert len(actual) == len(prices_by_district) * len(prices.PERCENTILES)
    for district, values in prices_by_district.items():
        rows = [actual[district, percentile] for percentile in prices.PERCENTILES]
        assert [row.price_at for row in rows] == sorted(row.price_at for row in rows)
        for row in rows:
            assert (row.cnt, row.mean_price) == (
                len(values),
                pytest.approx(np.mean(values)),
            )
            assert row.price_at in values
            assert np.mean(np.less(values, row.price_at)) <= row.pct / 100 + 0.005
            assert np.mean(np.less_equal(values, row.price_at)) >= row.pct / 100 - 0.005


def test_tag_reach_is_close_to_exact_count(spark, data_dir):
    exact = {
        tag: counts
        for tag, *counts in fetch_sql_rows(artists_sql.EXACT_TAG_REACH, data_dir)
    }
    actual = collect_rows(artists.tag_reach_approx(spark, data_dir))
    assert len(actual) == len(exact)
    for tag, occurrences, estimate in actual:
        assert 1 <= estimate <= occurrences == exact[tag][0]
        assert estimate == pytest.approx(exact[tag][1], rel=0.05, abs=2)


@pytest.mark.parametrize("rows_per_batch", ["300", "10000"])
def test_frequent_term_estimates_are_within_error_bounds(
    spark, data_dir, rows_per_batch
):
    exact = {
        term: doc_freq
        for term, _, doc_freq, _ in fetch_sql_rows(
            reviews_sql.DOCUMENT_FREQUENCIES, data_dir
        )
    }
    n_reviews = read_table(spark, data_dir, "reviews").count()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        actual = collect_rows(reviews.top_vocabulary_approx(spark, data_dir))
    assert {
        term for term, doc_freq in exact.items() if doc_freq >= 0.02 * n_reviews
    } <= {row[0] for row in actual}
    for term, estimate, total in actual:
        assert total == n_reviews
        assert exact[term] >= 0.015 * n_reviews
        assert abs(estimate - exact[term]) <= 0.005 * n_reviews


def test_vocabulary_growth_is_close_to_exact_counts(spark, data_dir):
    exact = sorted(fetch_sql_rows(reviews_sql.EXACT_VOCABULARY_GROWTH, data_dir))
    actual = sorted(collect_rows(reviews.vocabulary_growth_approx(spark, data_dir)))
    for approx_row, exact_row in zip(actual, exact, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_stable_learning_rate_is_derived_from_largest_singular_value(spark, data_dir):
    z = np.array([row[3] for row in fetch_sql_rows(DESIGN_MATRIX, data_dir)])
    max_eigenvalues = [np.linalg.norm(z, 2) ** 2 / len(z)] if len(z) else []
    assert_rows(
        students.stable_learning_rate(spark, data_dir),
        [(len(z), eig, 1 / eig, 2 / eig) for eig in max_eigenvalues],
    )


def test_optimum_gap_compares_gradient_descent_with_least_squares(spark, data_dir):
    design_rows = fetch_sql_rows(DESIGN_MATRIX, data_dir)
    expected = []
    if design_rows:
        z = np.array([row[2] for row in design_rows])
        y = np.array([row[4] for row in design_rows])
        optimum = np.linalg.lstsq(z, y)[0]
        for epochs in (10, 100, 1000, 10_000):
            weights = reference_gradient_descent(z[:, 1:], y, epochs, rate=0.0002)
            losses = [
                np.sqrt(np.mean((z @ model - y) ** 2)) for model in (weights, optimum)
            ]
            expected.append((epochs, *losses, np.linalg.norm(weights - optimum)))
    assert_rows(students.descent_optimum_gap(spark, data_dir), expected)


def test_generated_features_are_uniform_independent_and_deterministic(
    spark, monkeypatch
):
    data_dir = get_sample_data_dir("sf0.01")
    rows = np.array(collect_rows(points.generate_linear_data(spark, data_dir)))
    n_rows = read_table(spark, data_dir, "dense_points").count()
    x = rows[:, 1:4]
    assert rows[:, 0].tolist() == list(range(n_rows))
    assert 0 <= x.min() and x.max() < 1
    assert rows[:, 4] == pytest.approx(x @ [1.5, 0.3, -0.7], abs=1e-12)
    assert x.mean(axis=0) == pytest.approx(0.5, abs=2 / math.sqrt(n_rows))
    assert x.var(axis=0) == pytest.approx(1 / 12, abs=0.5 / math.sqrt(n_rows))
    assert np.corrcoef(x.T) == pytest.approx(np.eye(3), abs=6 / math.sqrt(n_rows))

    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 100)
    assert np.array_equal(
        collect_rows(points.generate_linear_data(spark, data_dir)), rows
    )


@pytest.mark.parametrize("query", SPLITS)
def test_every_row_has_expected_label_split_and_finite_prediction(
    spark, data_dir, query
):
    predictions_df = query(spark, data_dir)
    assert_rows(predictions_df.drop("pred"), fetch_sql_rows(SPLITS[query], data_dir))
    assert all(
        math.isfinite(pred) for (pred,) in collect_rows(predictions_df.select("pred"))
    )


@pytest.mark.parametrize(
    ("query", "scale", "most"),
    [
        (predictions.rating_from_reviews, "sf0.01", 0.8),
        (predictions.price_from_listing, "sf0.01", 0.75),
        (predictions.plays_from_tags, "sf0.01", 0.85),
        (predictions.sparse_regression_holdout, "sf0.01", 0.95),
        (predictions.sparse_regression_holdout, "sf0.1", 0.8),
    ],
)
def test_models_beat_training_mean_baseline_on_holdout(spark, query, scale, most):
    pdf = query(spark, get_sample_data_dir(scale)).dropna().toArrow().to_pandas()
    holdout = pdf[~pdf.is_train]
    training_mean = pdf[pdf.is_train].label.mean()
    assert np.linalg.norm(holdout.pred - holdout.label) <= most * np.linalg.norm(
        training_mean - holdout.label
    )


@pytest.mark.parametrize(
    ("query", "source", "changes"),
    [
        (
            predictions.rating_from_reviews,
            "reviews",
            {"rating": "6 - rating", "review": "'unheard words'"},
        ),
        (
            predictions.price_from_listing,
            "listing_updates",
            {"price": "sign(price)", "district": "'Elsewhere'"},
        ),
        (
            predictions.plays_from_tags,
            "artists",
            {
                "scrobbles_lastfm": "translate(scrobbles_lastfm, '23', '32')",
                "tags_lastfm": "'unheard'",
            },
        ),
        (
            predictions.sparse_regression_holdout,
            "sparse_points",
            {"y": "-y", "vals": "reverse(vals)"},
        ),
    ],
    ids=["reviews", "listings", "artists", "points"],
)
def test_holdout_rows_do_not_leak_into_training(
    spark, tmp_path, query, source, changes
):
    source_df = read_table(spark, get_sample_data_dir("sf0.001"), source)
    baseline_df = query(spark, get_sample_data_dir("sf0.001"))
    perturbed_columns = {
        name: F.when(F.col("is_train"), F.col(name)).otherwise(
            F.expr(expr).cast(source_df.schema[name].dataType)
        )
        for name, expr in changes.items()
    }
    split_df = source_df.join(baseline_df.drop("label", "pred"), baseline_df.columns[0])
    split_df.withColumns(perturbed_columns).drop("is_train").write.parquet(
        f"{tmp_path}/{source}.parquet"
    )
    before, after = (
        sorted(collect_rows(df.where("is_train")))
        for df in (baseline_df, query(spark, str(tmp_path)))
    )
    assert 0 < len(before) < baseline_df.count()
    assert np.array(after, float) == pytest.approx(np.array(before, float), abs=1e-6)
