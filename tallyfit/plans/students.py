"""Regression on ``students_train`` and ``students_test``: 17 unscaled survey features and the label ``dalc``."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.vectors import with_intercept
from tallyfit.jobs.cv_regression import cross_validate_and_predict
from tallyfit.jobs.regression_report import REPORT_SCHEMA, write_regression_report
from tallyfit.jobs.score_export import export_scores
from tallyfit.ml import CrossValidation, DescentRegression, folds, numeric_tables
from tallyfit.ml.features import design_matrix, feature_names
from tallyfit.ml.losses import (
    latest_scores_with_labels,
    regression_losses,
    residual_summary,
)
from tallyfit.ml.stages import fit_on_columns
from tallyfit.ml.validation import GRID_SCHEMA, LEARNING_CURVE_SCHEMA
from tallyfit.plans.inputs import read_student_labels
from tallyfit.plans.outcomes import return_empty_if_no_model
from tallyfit.sources.csv_files import read_predictions, write_csv, write_predictions
from tallyfit.sources.scratch import new_scratch_path
from tallyfit.sources.tables import create_local_dataframe, read_table

KEY = "row_id"
N_FOLDS = 3
EPOCHS = 100
# The features are unscaled, so gradient descent is only stable with a small learning rate.
LEARNING_RATE = 0.0001
GRID_LEARNING_RATES = (0.0001, 0.0005, 0.002, 0.01)
GRID_EPOCHS = (10, 100, 1000)

FOLD_ROWS_SCHEMA = "row_id bigint, features array<double>, label double, fold int"
WEIGHTS_SCHEMA = "pos int, feature string, weight double"
SCALED_WEIGHTS_SCHEMA = "feature string, scaled_weight double, weight double"
LEARNING_RATE_BOUNDS_SCHEMA = (
    "n_rows bigint, top_eigenvalue double, max_lr_doubled double, max_lr_plain double"
)


def assemble_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble complete rows into labelled feature vectors, with intercept-first and intercept-last variants."""
    features = F.col("features")
    return design_matrix(read_table(spark, data_dir, "students_train"), KEY).select(
        KEY,
        features,
        with_intercept(features, first=True).alias("intercept_first"),
        with_intercept(features, first=False).alias("intercept_last"),
        "label",
    )


@return_empty_if_no_model(numeric_tables.COVARIANCE_SCHEMA)
def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation of the features and label, to assess scaling and collinearity."""
    return numeric_tables.column_covariances(
        read_table(spark, data_dir, "students_train"), KEY
    )


@return_empty_if_no_model(LEARNING_RATE_BOUNDS_SCHEMA)
def stable_learning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the learning rates above which gradient descent diverges, with and without the doubled gradient."""
    cross_products = numeric_tables.table_products(
        read_table(spark, data_dir, "students_train"), KEY
    )
    max_eigenvalue = cross_products.top_eigenvalue()
    return create_local_dataframe(
        spark,
        [
            (
                cross_products.n_rows,
                max_eigenvalue,
                1 / max_eigenvalue,
                2 / max_eigenvalue,
            )
        ],
        LEARNING_RATE_BOUNDS_SCHEMA,
    )


@return_empty_if_no_model(WEIGHTS_SCHEMA)
def fit_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the full training set for 100 epochs and return the weights, with the intercept last."""
    students = read_table(spark, data_dir, "students_train")
    model = numeric_tables.fit_table(students, KEY, EPOCHS, LEARNING_RATE)
    named_weights = [
        *zip(feature_names(students, KEY), model.coefficients),
        ("intercept", model.intercept),
    ]
    return create_local_dataframe(
        spark,
        [(pos, *entry) for pos, entry in enumerate(named_weights)],
        WEIGHTS_SCHEMA,
    )


@return_empty_if_no_model(numeric_tables.GAP_SCHEMA)
def descent_optimum_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the optimality gap between gradient descent and the least-squares fit, from 10 to 10,000 epochs."""
    students = read_table(spark, data_dir, "students_train")
    return numeric_tables.optimum_gaps(
        students, KEY, (10, 100, 1000, 10_000), LEARNING_RATE
    )


@return_empty_if_no_model(REPORT_SCHEMA)
def regression_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature significance (least-squares weights, standard errors and t-values) and write it as text."""
    students = read_table(spark, data_dir, "students_train")
    return write_regression_report(
        students, KEY, new_scratch_path(spark, "regression-report")
    )


@return_empty_if_no_model(SCALED_WEIGHTS_SCHEMA)
def fit_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on standardised features and return the weights in both scaled and original units."""
    students = read_table(spark, data_dir, "students_train")
    fit = numeric_tables.fit_standardized(students, KEY, epochs=300, lr=0.05)
    names = ["intercept", *feature_names(students, KEY)]
    return create_local_dataframe(
        spark, zip(names, fit.scaled_weights, fit.model.weights), SCALED_WEIGHTS_SCHEMA
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the complete rows and assign them to three contiguous folds of equal size."""
    complete_rows = read_table(spark, data_dir, "students_train").dropna()
    return folds.assign_positions_and_folds(complete_rows.select(KEY), KEY, N_FOLDS)


@return_empty_if_no_model("held_out int, row_id bigint, set_name string, label double")
def export_fold_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each fold's training and validation sets to separate directories and return the exported rows."""
    rows_with_folds = folds.cut_folds(
        read_table(spark, data_dir, "students_train").dropna(), KEY, N_FOLDS
    )
    exported_rows = folds.write_fold_sets(
        rows_with_folds, N_FOLDS, new_scratch_path(spark, "folds-sets")
    )
    return exported_rows.select(
        "held_out", KEY, "set_name", F.col("dalc").cast("double").alias("label")
    )


@return_empty_if_no_model(FOLD_ROWS_SCHEMA)
def first_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split for the first fold."""
    return folds.get_training_split(
        _read_students_with_folds(spark, data_dir), held_out=0
    )


@return_empty_if_no_model(FOLD_ROWS_SCHEMA)
def first_validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation split for the first fold."""
    return folds.get_validation_split(
        _read_students_with_folds(spark, data_dir), held_out=0
    )


def _read_students_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return folds.cut_folds(
        design_matrix(read_table(spark, data_dir, "students_train"), KEY), KEY, N_FOLDS
    )


@return_empty_if_no_model(
    "fold int, n_train bigint, n_valid bigint, root_l2 double, rmse double"
)
def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation loss on its held-out fold."""
    return _build_cross_validation(spark, data_dir).validation_losses(
        EPOCHS, LEARNING_RATE
    )


@return_empty_if_no_model("fold int, epoch int, root_l2 double, rmse double")
def cv_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss of each fold's model at every tenth epoch."""
    return _build_cross_validation(spark, data_dir).loss_history(EPOCHS, LEARNING_RATE)


@return_empty_if_no_model(
    "dalc int, n_rows bigint, mean_residual double, rmse double, max_abs_residual double"
)
def cv_out_of_fold_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the residuals of out-of-fold predictions by label value."""
    predictions = _build_cross_validation(spark, data_dir).out_of_fold(
        EPOCHS, LEARNING_RATE
    )
    return residual_summary(predictions, [F.col("label").cast("int").alias("dalc")])


@return_empty_if_no_model(GRID_SCHEMA)
def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated loss for 12 combinations of learning rate and epoch count, and flag the best."""
    return _build_cross_validation(spark, data_dir).grid_search(
        GRID_LEARNING_RATES, GRID_EPOCHS
    )


@return_empty_if_no_model(LEARNING_CURVE_SCHEMA)
def cv_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a learning curve by training on one to nine of ten folds and validating on the last."""
    cv = CrossValidation(read_table(spark, data_dir, "students_train"), KEY, n_folds=10)
    return cv.learning_curve(EPOCHS, LEARNING_RATE)


def _build_cross_validation(spark: SparkSession, data_dir: str) -> CrossValidation:
    return CrossValidation(read_table(spark, data_dir, "students_train"), KEY, N_FOLDS)


@return_empty_if_no_model("label double, pred double")
def single_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model on the full training set, write its test predictions as CSV, and read them back."""
    model = numeric_tables.fit_table(
        read_table(spark, data_dir, "students_train"), KEY, EPOCHS, LEARNING_RATE
    )
    output_dir = new_scratch_path(spark, "predictions-csv")
    write_predictions(
        model.transform(
            design_matrix(read_table(spark, data_dir, "students_test"), KEY)
        ),
        output_dir,
    )
    return read_predictions(spark, output_dir)


@return_empty_if_no_model("row_id bigint, label double, pred double")
def ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the three fold models' predictions for each complete test row, reading directly from the tables."""
    ensemble = _build_cross_validation(spark, data_dir).ensemble(EPOCHS, LEARNING_RATE)
    return ensemble.transform(
        design_matrix(read_table(spark, data_dir, "students_test"), KEY)
    ).drop("features")


@return_empty_if_no_model("row_id bigint, label double, pred double")
def cv_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both tables as CSV, cross-validate, and write the fold ensemble's test predictions."""
    scratch_dir = new_scratch_path(spark, "cv-regression")
    train_path = f"{scratch_dir}/train_csv"
    test_path = f"{scratch_dir}/test_csv"
    write_csv(read_table(spark, data_dir, "students_train"), train_path)
    write_csv(read_table(spark, data_dir, "students_test"), test_path)
    return cross_validate_and_predict(
        spark,
        train_path,
        test_path,
        N_FOLDS,
        EPOCHS,
        LEARNING_RATE,
        f"{scratch_dir}/output",
    )


@return_empty_if_no_model("row_id bigint, pred double")
def staged_model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a feature assembly and regression pipeline, save and reload it, and score the unlabelled test set."""
    students = read_table(spark, data_dir, "students_train")
    estimator = DescentRegression(
        labelCol="dalc", predictionCol="pred", iters=300, lr=0.002
    )
    model_path = new_scratch_path(spark, "staged-model")
    fit_on_columns(students.dropna(), feature_names(students, KEY), estimator).save(
        model_path
    )
    unlabelled = read_table(spark, data_dir, "students_test").drop("dalc")
    return PipelineModel.load(model_path).transform(unlabelled).select(KEY, "pred")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each external scorer's latest prediction per student to the true label, and export the result as CSV."""
    scores = read_table(spark, data_dir, "outside_scores")
    return export_scores(
        scores,
        read_student_labels(spark, data_dir),
        new_scratch_path(spark, "scores-csv"),
    ).aligned


def scorer_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression losses for each external scorer's latest predictions."""
    labelled_scores = latest_scores_with_labels(
        read_table(spark, data_dir, "outside_scores"),
        read_student_labels(spark, data_dir),
    )
    return regression_losses(labelled_scores.dropna(subset="label"), ["scorer"])
