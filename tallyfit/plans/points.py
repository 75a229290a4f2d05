"""Training and scoring on feature vectors: ``dense_points``, ``sparse_points`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.numbers import numeric_array_literal
from tallyfit.jobs import modelling
from tallyfit.jobs.model_exchange import import_models, publish_models
from tallyfit.ml import DescentRegression, DescentRegressionModel, grouped, registry
from tallyfit.ml.descent import Schedule
from tallyfit.ml.estimator import DEFAULT_ITERS, DEFAULT_LEARNING_RATE
from tallyfit.ml.features import filter_valid_rows
from tallyfit.ml.resumable import ResumableTraining
from tallyfit.operators.vector_stats import summarize_vectors
from tallyfit.plans.inputs import (
    EMBEDDING_DIM,
    POINT_COLUMNS,
    POINT_DIM,
    SPARSE_DIM,
    load_saved_model,
    sparse_points,
)
from tallyfit.plans.outcomes import return_empty_if_no_model
from tallyfit.sources.scratch import new_scratch_path
from tallyfit.sources.synthetic import linear_data
from tallyfit.sources.tables import create_local_dataframe, read_table

FIXED_COEFFICIENTS = (0.5, -0.1, 0.2)

WEIGHTS_SCHEMA = "pos int, weight double, n_rows bigint"
CONFIG_WEIGHTS_SCHEMA = "setup string, pos int, iters int, lr double, weight double"
CONVERGENCE_SCHEMA = "pos int, weight double, n_steps int, converged boolean"


def build_point_estimator(num_features: int = POINT_DIM) -> DescentRegression:
    """Build an estimator with default hyperparameters for features ``x`` and label ``y`` that skips invalid rows."""
    return DescentRegression(
        **POINT_COLUMNS, numFeatures=num_features, handleInvalid="skip"
    )


def _build_weights_df(spark: SparkSession, model: DescentRegressionModel) -> DataFrame:
    """Return a fitted model's weights as ``(pos, weight, n_rows)``, with the intercept at position 0."""
    rows = [
        (pos, weight, model.summary.n_rows) for pos, weight in enumerate(model.weights)
    ]
    return create_local_dataframe(spark, rows, WEIGHTS_SCHEMA)


def validate_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the points into training and quarantine tables, and count rows by validation status."""
    points = read_table(spark, data_dir, "dense_points")
    return modelling.validate_training_table(
        points, "point_id", "x", "y", new_scratch_path(spark, "points-rows")
    )


def generate_linear_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible synthetic data for testing estimators, with as many rows as ``dense_points``."""
    return linear_data(spark, read_table(spark, data_dir, "dense_points").count())


def vector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum, mean and Euclidean norm of the valid embeddings for each label."""
    embeddings = filter_valid_rows(
        read_table(spark, data_dir, "embeddings"), "embedding", EMBEDDING_DIM
    )
    return summarize_vectors(embeddings, "embedding", ["label"])


@return_empty_if_no_model(WEIGHTS_SCHEMA)
def estimator_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with default parameters on vectors of the most common dimension and return the weights."""
    points = read_table(spark, data_dir, "dense_points")
    estimator = DescentRegression(**POINT_COLUMNS)
    quarantine_path = new_scratch_path(spark, "fit-quarantine")
    return _build_weights_df(spark, modelling.train(points, estimator, quarantine_path))


@return_empty_if_no_model("point_id bigint, pred double")
def model_save_load_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a model, then score the points with the reloaded model."""
    scratch_dir = new_scratch_path(spark, "model")
    points = read_table(spark, data_dir, "dense_points")
    build_point_estimator().setIters(300).setLearningRate(1.0).fit(points).save(
        f"{scratch_dir}/model"
    )
    loaded_model = DescentRegressionModel.load(f"{scratch_dir}/model")
    return modelling.score(points, loaded_model, f"{scratch_dir}/quarantine").select(
        "point_id", "pred"
    )


def model_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved models as JVM-readable directories, reimport them, and compute each one's mean prediction."""
    export_dir = new_scratch_path(spark, "published-models")
    publish_models(read_table(spark, data_dir, "saved_models"), export_dir)
    return registry.mean_predictions(
        import_models(spark, export_dir),
        read_table(spark, data_dir, "dense_points"),
        "x",
    )


def model_transform_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the points using a model with fixed coefficients and no intercept."""
    model = DescentRegressionModel.from_coefficients(
        FIXED_COEFFICIENTS, **POINT_COLUMNS
    )
    quarantine_path = new_scratch_path(spark, "scoring-quarantine")
    return modelling.score(
        read_table(spark, data_dir, "dense_points"), model, quarantine_path
    ).select("point_id", "pred")


@return_empty_if_no_model(CONFIG_WEIGHTS_SCHEMA)
def estimator_params_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a default estimator, a saved and reloaded one, and a copy of the latter with ``iters`` overridden."""
    path = new_scratch_path(spark, "estimator")
    build_point_estimator().setIters(300).setLearningRate(1.0).save(path)
    reloaded = DescentRegression.load(path)
    estimators = {
        "default": build_point_estimator(),
        "reloaded": reloaded,
        "copied": reloaded.copy({reloaded.iters: 0}),
    }

    points = read_table(spark, data_dir, "dense_points")
    models = {
        config_name: estimator.fit(points)
        for config_name, estimator in estimators.items()
    }
    rows = [
        (config_name, pos, model.getIters(), model.getLearningRate(), weight)
        for config_name, model in models.items()
        for pos, weight in enumerate(model.weights)
    ]
    return create_local_dataframe(spark, rows, CONFIG_WEIGHTS_SCHEMA)


@return_empty_if_no_model(CONVERGENCE_SCHEMA)
def fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent until no weight changes by more than 1e-8, up to 10,000 steps, and report the step count."""
    estimator = build_point_estimator().setParams(iters=9_999, lr=0.5, tol=1e-8)
    model = estimator.fit(read_table(spark, data_dir, "dense_points"))
    status = model.summary.n_steps, model.summary.converged
    return create_local_dataframe(
        spark,
        [(*entry, *status) for entry in enumerate(model.weights)],
        CONVERGENCE_SCHEMA,
    )


@return_empty_if_no_model("n_steps int, pos int, weight double")
def fit_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the ``previous`` model, train for 100 steps across two runs, and return every checkpoint."""
    checkpoint_dir = new_scratch_path(spark, "training")
    points = read_table(spark, data_dir, "dense_points")
    initial_model = load_saved_model(spark, data_dir, "previous")
    for until_step in (50, 100):
        training = ResumableTraining(spark, checkpoint_dir, lr=0.1, save_every=25)
        training.run(points, initial_model, until_step)
    return training.saves().select(
        "n_steps", F.posexplode("weights").alias("pos", "weight")
    )


def fit_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate model on each site's points. Weights are null where training diverged."""
    site_products = grouped.group_products(
        read_table(spark, data_dir, "dense_points"), ["site_id"], "x", "y", POINT_DIM
    )
    models = grouped.fit_per_group(
        site_products,
        POINT_DIM,
        Schedule.of_iters(DEFAULT_ITERS, DEFAULT_LEARNING_RATE),
    )
    return grouped.unpack_weights(models, POINT_DIM)


@return_empty_if_no_model(WEIGHTS_SCHEMA)
def fit_dense_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the 64-dimensional single-precision embeddings and return its weights."""
    estimator = (
        build_point_estimator(EMBEDDING_DIM)
        .setFeaturesCol("embedding")
        .setLabelCol("label")
    )
    return _build_weights_df(
        spark, estimator.fit(read_table(spark, data_dir, "embeddings"))
    )


@return_empty_if_no_model(WEIGHTS_SCHEMA)
def fit_sparse_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted weight of each feature index present in the sparse training rows, with the intercept at -1."""
    points = sparse_points(spark, data_dir)
    model = (
        build_point_estimator(SPARSE_DIM).setIters(20).setLearningRate(0.5).fit(points)
    )
    positions = F.explode(F.concat(F.array(F.lit(-1)), "x.indices")).alias("pos")
    feature_counts = (
        filter_valid_rows(points, "x", SPARSE_DIM, "y")
        .select(positions)
        .groupBy("pos")
        .count()
    )
    weight = numeric_array_literal(model.weights)[F.col("pos") + 1]
    return feature_counts.select(
        "pos", weight.alias("weight"), F.col("count").alias("n_rows")
    )


@return_empty_if_no_model(
    "point_id bigint, residual double, g0 double, g1 double, g2 double, g3 double, grad_norm double"
)
def row_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's residual and gradient under the ``current`` model, to identify influential points."""
    points = read_table(spark, data_dir, "dense_points")
    gradients = registry.with_gradients(
        points, "x", "y", load_saved_model(spark, data_dir, "current")
    )
    gradient_columns = [
        F.col("gradient")[i].alias(f"g{i}") for i in range(POINT_DIM + 1)
    ]
    return gradients.select("point_id", "residual", *gradient_columns, "grad_norm")


@return_empty_if_no_model("pos int, n_rows bigint, mean_value double")
def mean_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gradient under the ``current`` model. It is zero at convergence."""
    points = read_table(spark, data_dir, "dense_points")
    gradients = registry.with_gradients(
        points, "x", "y", load_saved_model(spark, data_dir, "current")
    )
    return summarize_vectors(gradients, "gradient").select(
        "pos", "n_rows", "mean_value"
    )


@return_empty_if_no_model("point_id bigint, site_id bigint, pred double")
def current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every point with the ``current`` model. Invalid feature vectors get a null prediction."""
    model = load_saved_model(spark, data_dir, "current").setHandleInvalid("keep")
    return model.transform(read_table(spark, data_dir, "dense_points")).select(
        "point_id", "site_id", "pred"
    )


@return_empty_if_no_model(
    "site_id bigint, n_rows bigint, n_scored bigint, mean_pred double, max_pred double"
)
def sql_registered_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``current`` model as a SQL function and summarize its predictions per site in SQL."""
    scorer = load_saved_model(spark, data_dir, "current").register_scorer(spark)
    return spark.sql(
        f"""
        SELECT site_id, count(*) AS n_rows, count(pred) AS n_scored,
               avg(pred) AS mean_pred, max(pred) AS max_pred
        FROM (SELECT site_id, {scorer}(x) AS pred FROM {{points}})
        GROUP BY site_id
        """,
        points=read_table(spark, data_dir, "dense_points"),
    )


@return_empty_if_no_model(
    "point_id bigint, pred double, min_pred double, max_pred double, n_models bigint"
)
def saved_models_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's mean, minimum and maximum prediction across all valid saved models."""
    models = registry.load_valid_models(
        read_table(spark, data_dir, "saved_models"), POINT_DIM
    )
    points = read_table(spark, data_dir, "dense_points").select("point_id", "x")
    return registry.score_with_ensemble(points, "x", models).drop("x")


@return_empty_if_no_model(
    "model_name string, place int, n_rows bigint, root_l2 double, rmse double"
)
def saved_models_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all valid saved models by their loss on the labelled points."""
    models = registry.load_valid_models(
        read_table(spark, data_dir, "saved_models"), POINT_DIM
    )
    return registry.rank_models(
        read_table(spark, data_dir, "dense_points"), "x", "y", models
    )
