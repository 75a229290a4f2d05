"""Test the ridge solver against the closed-form solution, plus configurable model size limits."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.errors import SchemaError, TallyfitError
from tallyfit.functions.vectors import sparse_vector
from tallyfit.ml import DescentRegression
from tallyfit.ml.cross_products import CrossProducts
from tallyfit.ml.features import training_rows
from tallyfit.ml.objectives import open_objective
from tallyfit.ml.registry import rank_models, load_valid_models
from tallyfit.ml.ridge import (
    choose_penalty,
    predict_from_terms,
    predict_from_vectors,
    solve_ridge,
)
from tests.support import assert_rows, collect_rows, stages_run, table


def test_solver_reaches_tolerance_or_reports_non_convergence():
    rng = np.random.default_rng(0)
    z = np.column_stack([np.ones(300), rng.normal(size=(300, 80)).cumsum(axis=1)])
    y = z @ rng.normal(size=81)
    cross_products = CrossProducts(np.column_stack([z, y]).T @ np.column_stack([z, y]))

    solution = solve_ridge(cross_products, penalty=0.5, tolerance=1e-10)
    assert solution.converged and solution.n_steps > 20
    assert solution.weights == pytest.approx(
        np.linalg.solve(z.T @ z + np.diag([0] + [0.5] * 80), z.T @ y), abs=1e-5
    )
    assert solve_ridge(cross_products, penalty=0.5, max_steps=3)[1:] == (3, False)


def test_logs_warning_when_solver_does_not_converge(spark, caplog):
    rows = [(True, float(i * i), [float(i), float(i % 3)]) for i in range(9)]
    points_df = table(spark, "is_train boolean, label double, x array<double>", *rows)
    with caplog.at_level(logging.WARNING, "tallyfit"):
        predict_from_vectors(points_df, "x", 2, max_steps=1)
    assert caplog.messages == ["ridge regression has not converged after 1 steps"]


def test_penalty_selection_uses_only_training_rows(spark):
    rng = np.random.default_rng(1)
    penalties = (1e-6, 1e4)
    x = rng.normal(size=(100, 40))
    true_labels = x.sum(axis=1)
    noise = rng.normal(size=100)

    def make_points(labels):
        rows = zip([True] * 70 + [False] * 30, labels.tolist(), x.tolist())
        return table(spark, "is_train boolean, label double, x array<double>", *rows)

    noisy_df = training_rows(make_points(noise), "x", "label", 40)
    assert (
        choose_penalty(noisy_df, 40, penalties)
        == choose_penalty(noisy_df.limit(0), 40, penalties)
        == 1e4
    )
    predictions_df = predict_from_vectors(
        make_points(np.append(true_labels[:70], noise[70:])), "x", 40, penalties
    )
    assert np.ravel(collect_rows(predictions_df.select("pred"))) == pytest.approx(
        true_labels, abs=1e-3
    )


def test_fits_rare_categories_of_high_cardinality_feature(spark):
    rows = [(i, True, float(i % 7), [f"place{i}"]) for i in range(1500)]
    corpus_df = table(
        spark, "id int, is_train boolean, label double, terms array<string>", *rows
    )
    assert (
        predict_from_terms(corpus_df, penalty=0.001)
        .filter("abs(pred - label) < 0.05")
        .count()
        == 1500
    )


def test_high_dimensional_step_collects_one_gradient_regardless_of_task_count(spark):
    n_features = 40_000
    x = sparse_vector(n_features, F.array("id"), F.array(F.lit(1.0)))
    points_df = spark.range(n_features, numPartitions=12).select(
        x.alias("x"), F.col("id").alias("y")
    )
    with open_objective(training_rows(points_df, "x", "y", n_features), n_features) as (
        objective,
        _,
    ), stages_run(spark) as stages:
        gradient = objective.gradient(np.zeros(n_features + 1))
    assert gradient == pytest.approx(
        -np.append((n_features - 1) / 2, np.arange(n_features) / n_features)
    )
    assert 0 < sum(stage.resultSize() for stage in stages) < 2 * gradient.nbytes


def test_max_features_is_configurable(spark):
    points_df = table(
        spark, "features array<double>, label double", ([1.0, 2.0, 3.0], 1.0)
    )
    with pytest.raises(SchemaError, match="raise maxFeatures"):
        DescentRegression(maxFeatures=2).fit(points_df)
    assert len(DescentRegression(maxFeatures=3).fit(points_df).coefficients) == 3


def test_ranks_high_dimensional_models_within_max_weights(spark):
    registry_df = table(
        spark,
        "model_name string, weights array<double>",
        ("ones", [1.0] * 1101),
        ("zeros", [0.0] * 1101),
    )
    with pytest.raises(TallyfitError, match="raise max_weights"):
        load_valid_models(registry_df, 1100, max_weights=2201)
    points_df = table(spark, "x array<double>, y double", ([1.0] * 1100, 1097.0))
    ranked_df = rank_models(
        points_df, "x", "y", load_valid_models(registry_df, 1100, max_weights=2202)
    )
    assert_rows(
        ranked_df.select("model_name", "place", "rmse"),
        [("ones", 1, 4.0), ("zeros", 2, 1097.0)],
    )
