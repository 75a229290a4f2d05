"""Test the estimator and its model against a NumPy reference implementation of gradient descent."""

import json
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from tallyfit.errors import (
    DivergedError,
    NoTrainingRowsError,
    SchemaError,
    InvalidRowsError,
)
from tallyfit.functions.vectors import assemble
from tallyfit.jobs import modelling
from tallyfit.ml import DescentRegression, DescentRegressionModel, grouped, registry
from tallyfit.ml.acceptance import weight_recovery_report
from tallyfit.ml.descent import Schedule
from tallyfit.ml.resumable import ResumableTraining
from tallyfit.ml.stages import fit_on_columns
from tallyfit.plans.points import estimator_fit_job
from tallyfit.sources.synthetic import linear_data
from tests.support import (
    assert_rows,
    reference_gradient_descent,
    read_rows_in_file_order,
    table,
)

POINT_SCHEMA = "features array<double>, label double"
LINEAR_POINTS = [([1.0], 3.0), ([2.0], 5.0), ([3.0], 7.0)]
INVALID_POINTS = [
    ([1.0, 1.0], 1.0),
    (None, 1.0),
    ([math.inf], 1.0),
    ([1.0], None),
    ([1.0], math.nan),
]


def as_arrays(spark, x, y):
    return table(spark, POINT_SCHEMA, *zip(x, y))


def as_ml_vectors(spark, x, y):
    sparse = [
        Vectors.sparse(len(row), np.flatnonzero(row), row[row != 0]) for row in x[::2]
    ]
    vectors = [*sparse, *map(Vectors.dense, x[1::2])]
    return spark.createDataFrame(
        zip(vectors, [*y[::2].tolist(), *y[1::2].tolist()]), ["features", "label"]
    )


def as_sparse_structs(spark, x, y):
    vectors = [(len(row), np.flatnonzero(row).tolist(), row[row != 0]) for row in x]
    schema = "features struct<size: int, indices: array<int>, values: array<double>>, label double"
    return table(spark, schema, *zip(vectors, y))


def test_zero_iters_runs_one_step(spark):
    model = DescentRegression(iters=0).fit(table(spark, POINT_SCHEMA, *LINEAR_POINTS))
    assert model.weights == pytest.approx([0.5, 17 / 15])


def test_recovers_known_coefficients_from_synthetic_data(spark):
    points = linear_data(spark, 100_000).withColumn("x", assemble(["x1", "x2", "x3"]))
    estimator = (
        DescentRegression()
        .setFeaturesCol("x")
        .setLabelCol("y")
        .setIters(300)
        .setLearningRate(1.0)
    )
    expected = [0.0, 1.5, 0.3, -0.7]
    assert_rows(
        weight_recovery_report(points, estimator, expected),
        [(i, w, w, True) for i, w in enumerate(expected)],
    )


@pytest.mark.parametrize("form", [as_arrays, as_ml_vectors, as_sparse_structs])
@pytest.mark.parametrize("width", [3, 40, 1100], ids=["narrow", "medium", "wide"])
def test_fit_matches_reference_for_all_vector_formats_and_widths(spark, form, width):
    rng = np.random.default_rng(1)
    x = rng.random((30, width)) * (rng.random((30, width)) < 0.3) / math.sqrt(width)
    y = np.arange(30.0)
    points = form(spark, x, y).coalesce(2)

    model = DescentRegression(iters=3, lr=0.5).fit(points)
    expected = reference_gradient_descent(x, y, n_steps=4, rate=0.5)
    assert model.weights == pytest.approx(expected)
    assert_rows(
        model.transform(points).drop("features"),
        zip(y.tolist(), (expected[0] + x @ expected[1:]).tolist()),
    )


def test_invalid_rows_raise_unless_skipped(spark):
    points = table(spark, POINT_SCHEMA, *INVALID_POINTS, *LINEAR_POINTS)
    with pytest.raises(InvalidRowsError):
        DescentRegression().fit(points)
    model = DescentRegression(handleInvalid="skip").fit(points)
    assert (model.summary.n_rows, model.summary.n_skipped) == (
        len(LINEAR_POINTS),
        len(INVALID_POINTS),
    )
    assert model.weights == pytest.approx(
        DescentRegression().fit(table(spark, POINT_SCHEMA, *LINEAR_POINTS)).weights
    )


@pytest.mark.parametrize(
    "schema",
    [
        "features array<string>, label double",
        "features double, label double",
        "features array<int>, label string",
        "features array<int>",
        "features array<int>, label int, prediction double",
    ],
)
def test_fit_rejects_invalid_schema(spark, schema):
    with pytest.raises(SchemaError):
        DescentRegression().fit(table(spark, schema))


def test_fit_raises_on_empty_input_divergence_or_invalid_learning_rate(spark):
    with pytest.raises(NoTrainingRowsError):
        DescentRegression().fit(table(spark, POINT_SCHEMA))
    with pytest.raises(DivergedError, match="lower the learning rate"):
        DescentRegression(iters=1000, lr=10.0).fit(
            table(spark, POINT_SCHEMA, *LINEAR_POINTS)
        )
    with pytest.raises(ValueError, match="positive learning rate"):
        DescentRegression(lr=0.0).fit(table(spark, POINT_SCHEMA, *LINEAR_POINTS))


def test_model_from_coefficients_never_pads_or_truncates_features(spark):
    model = DescentRegressionModel.from_coefficients([0.5, -0.1, 0.2]).setPredictionCol(
        "guess"
    )
    points = table(
        spark,
        "id int, features array<int>",
        (1, [1, 2, 3]),
        (2, [1, 2]),
        (3, [1, 2, 3, 4]),
    )
    assert model.predict(Vectors.dense(1, 2, 3)) == pytest.approx(0.9)
    with pytest.raises(PySparkException, match="wrong_length"):
        model.transform(points).collect()
    assert_rows(model.setHandleInvalid("skip").transform(points), [(1, [1, 2, 3], 0.9)])
    assert_rows(
        model.setHandleInvalid("keep").transform(points).drop("features"),
        [(1, 0.9), (2, None), (3, None)],
    )


def test_model_save_and_load_preserves_weights_params_and_uid(spark, tmp_path):
    model = DescentRegression(iters=7, lr=0.05, predictionCol="guess").fit(
        table(spark, POINT_SCHEMA, *LINEAR_POINTS)
    )
    model.save(str(tmp_path / "model"))
    loaded = DescentRegressionModel.load(str(tmp_path / "model"))
    assert read_rows_in_file_order(tmp_path / "model" / "vectors") == [
        (model.weights.tolist(),)
    ]
    assert loaded.weights.tolist() == model.weights.tolist()
    assert (loaded.uid, loaded.getIters(), loaded.getLearningRate()) == (
        model.uid,
        7,
        0.05,
    )
    assert loaded.getPredictionCol() == "guess"


def test_loads_model_saved_by_jvm_job(spark, tmp_path):
    params = {
        "paramMap": {"featuresCol": "x", "iters": 300},
        "defaultParamMap": {"lr": 0.1},
    }
    metadata = {
        "class": "org.example.LinearModel",
        "sparkVersion": "3.0.1",
        "uid": "model_1",
        **params,
    }
    table(spark, "value string", (json.dumps(metadata),)).write.text(
        str(tmp_path / "metadata")
    )
    spark.createDataFrame([(Vectors.dense(1, 2),)]).write.parquet(
        str(tmp_path / "vectors")
    )
    model = DescentRegressionModel.load(str(tmp_path))
    assert (
        model.uid,
        model.getIters(),
        model.getFeaturesCol(),
        model.predict([3.0]),
    ) == ("model_1", 300, "x", 7.0)


def test_copy_overrides_params_without_mutating_original(spark, tmp_path):
    DescentRegression(iters=300, lr=1.0, featuresCol="x").save(
        str(tmp_path / "estimator")
    )
    loaded = DescentRegression.load(str(tmp_path / "estimator"))
    copy = loaded.copy({loaded.iters: 0})
    assert (copy.getIters(), copy.getLearningRate(), copy.getFeaturesCol()) == (
        0,
        1.0,
        "x",
    )
    assert loaded.getIters() == 300


def test_estimator_works_with_spark_ml_tuning(spark):
    points = linear_data(spark, 200).select(
        assemble(["x1", "x2", "x3"]).alias("features"), F.col("y").alias("label")
    )
    estimator = DescentRegression()
    grid = ParamGridBuilder().addGrid(estimator.iters, [1, 500]).build()
    search = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        seed=1,
    )
    assert search.fit(points).bestModel.getIters() == 500


def test_each_model_registers_its_own_sql_function(spark):
    first, second = (
        DescentRegressionModel([bias, -2e-30, 3.0]).register_scorer(spark)
        for bias in (1.0, -1.0)
    )
    calls = f"{first}(array(0D, 2D)), {second}(array(0D, 2D)), {first}(array(1D)), {first}(array(1D, NULL))"
    assert tuple(spark.sql(f"SELECT {calls}").first()) == (7.0, 5.0, None, None)


def test_pipeline_rejects_invalid_columns_before_reading_data(spark):
    unreadable_df = spark.range(1).select(
        F.raise_error(F.lit("read")).cast("int").alias("a"), F.lit("x").alias("b")
    )
    for feature_cols, label_col in [(["a", "b"], "a"), (["a"], "b"), (["c"], "a")]:
        with pytest.raises(SchemaError):
            fit_on_columns(
                unreadable_df, feature_cols, DescentRegression(labelCol=label_col)
            )


def test_training_and_scoring_jobs_quarantine_invalid_rows(spark, tmp_path):
    points = table(spark, POINT_SCHEMA, *INVALID_POINTS, *LINEAR_POINTS)
    model = modelling.train(points, DescentRegression(), str(tmp_path / "training"))
    scored_df = modelling.score(points, model, str(tmp_path / "scoring"))
    feature_errors = {"wrong_length", "no_features", "bad_feature"}
    assert {
        row[-1] for row in read_rows_in_file_order(tmp_path / "training")
    } == feature_errors | {"no_label", "bad_label"}
    assert {
        row[-1] for row in read_rows_in_file_order(tmp_path / "scoring")
    } == feature_errors
    assert (model.summary.n_rows, scored_df.count(), scored_df.columns) == (
        3,
        5,
        ["features", "label", "prediction"],
    )


def test_validation_picks_smaller_width_on_frequency_tie(spark, tmp_path):
    points = table(
        spark, f"id int, {POINT_SCHEMA}", (1, [1.0, 2.0], 1.0), (2, [1.0], 1.0)
    )
    report = modelling.validate_training_table(
        points, "id", "features", "label", str(tmp_path / "rows")
    )
    assert_rows(report, [("wrong_length", 1, 1, 1), ("ok", 1, 2, 1)])
    assert read_rows_in_file_order(tmp_path / "rows" / "status=kept") == [
        (2, [1.0], 1.0, None)
    ]


def test_training_resumes_from_last_complete_checkpoint(spark, tmp_path):
    points = table(spark, POINT_SCHEMA, *LINEAR_POINTS)
    initial_model = DescentRegressionModel([0.0, 0.0])
    ResumableTraining(spark, str(tmp_path), lr=0.1, save_every=4).run(
        points, initial_model, until_step=6
    )
    (tmp_path / "data" / "0000000002-changes-unfinished-step-8").mkdir()

    resumed = ResumableTraining(spark, str(tmp_path), lr=0.1, save_every=4)
    model = resumed.run(points, DescentRegressionModel([99.0, 99.0]), until_step=12)
    assert model.weights == pytest.approx(
        DescentRegression(iters=11).fit(points).weights
    )
    assert_rows(resumed.saves().select("n_steps"), [(4,), (6,), (8,), (12,)])
    assert initial_model.weights.tolist() == [0.0, 0.0]


def test_diverging_group_does_not_affect_other_groups(spark):
    points = table(
        spark,
        f"site int, {POINT_SCHEMA}",
        (1, [1e9], 1.0),
        *[(None, *row) for row in LINEAR_POINTS],
    )
    site_stats = grouped.group_products(points, ["site"], "features", "label", 1)
    expected = (
        DescentRegression()
        .fit(table(spark, POINT_SCHEMA, *LINEAR_POINTS))
        .weights.tolist()
    )
    assert_rows(
        grouped.fit_per_group(site_stats, 1, Schedule.of_iters(100, 0.1)),
        [(1, 1, None), (None, 3, expected)],
    )


def test_scores_and_ranks_many_models_with_zero_loss_for_perfect_fit(spark):
    models = registry.ModelSet(
        [f"m{i:03d}" for i in range(201)],
        np.array([[1.0 + i, 2.0] for i in range(201)]),
    )
    points = table(spark, POINT_SCHEMA, *LINEAR_POINTS)
    ensemble_df = registry.score_with_ensemble(points, "features", models).drop(
        "features"
    )
    assert_rows(
        ensemble_df,
        [(label, label + 100, label, label + 200, 201) for _, label in LINEAR_POINTS],
    )
    ranked_df = registry.rank_models(points, "features", "label", models)
    assert_rows(
        ranked_df,
        [
            (name, i + 1, 3, (3 * i * i) ** 0.25, float(i))
            for i, name in enumerate(models.names)
        ],
    )


@pytest.mark.parametrize("width", [0, 2])
def test_fit_job_picks_smaller_width_on_frequency_tie(spark, tmp_path, width):
    rows = [([i / 4] * length, float(i)) for i in range(4) for length in (width, 3)]
    table(spark, "x array<double>, y double", *rows).write.parquet(
        f"{tmp_path}/dense_points.parquet"
    )
    weights = reference_gradient_descent(
        np.array([x for x, _ in rows[::2]]), np.arange(4.0), 101, 0.1
    )
    assert_rows(
        estimator_fit_job(spark, str(tmp_path)),
        [(pos, weight, 4) for pos, weight in enumerate(weights)],
    )
