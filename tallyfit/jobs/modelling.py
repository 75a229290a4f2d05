"""Validate, train on and score tables of feature vectors, quarantining invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.ml.estimator import DescentRegression, DescentRegressionModel
from tallyfit.ml.features import most_common_width, flag_invalid_rows, filter_valid_rows
from tallyfit.sources.quarantine import write_with_quarantine
from tallyfit.sources.schemas import require_numeric_columns


def validate_training_table(
    df: DataFrame, key: str, features_col: str, label_col: str, output_folder: str
) -> DataFrame:
    """Split rows into training and quarantine tables under ``output_folder`` and return a validation report.

    The expected feature count is the most common vector length. The report has one row per verdict:
    ``(verdict, n_rows, first_<key>, n_features)``.
    """
    require_numeric_columns(df.schema, [label_col])
    n_features = most_common_width(df, features_col)
    written_df = write_with_quarantine(
        flag_invalid_rows(df, features_col, n_features, label_col), output_folder
    )
    return written_df.groupBy(F.coalesce("reason", F.lit("ok")).alias("verdict")).agg(
        F.count("*").alias("n_rows"),
        F.min(key).alias(f"first_{key}"),
        F.lit(n_features).cast("int").alias("n_features"),
    )


def train(
    df: DataFrame, estimator: DescentRegression, quarantine_folder: str
) -> DescentRegressionModel:
    """Fit on the valid rows. The expected vector length is the most common one, or the smallest on a tie."""
    estimator.transformSchema(df.schema)
    features_col = estimator.getFeaturesCol()
    label_col = estimator.getLabelCol()
    n_features = most_common_width(df, features_col)
    return estimator.fit(
        _quarantine_invalid_rows(
            df, features_col, n_features, label_col, quarantine_folder
        )
    )


def score(
    df: DataFrame, model: DescentRegressionModel, quarantine_folder: str
) -> DataFrame:
    """Add a prediction to each row whose feature vector is valid for the model, preserving all input columns."""
    n_features = len(model.coefficients)
    return model.transform(
        _quarantine_invalid_rows(
            df, model.getFeaturesCol(), n_features, None, quarantine_folder
        )
    )


def _quarantine_invalid_rows(
    df: DataFrame,
    features_col: str,
    n_features: int | None,
    label_col: str | None,
    folder: str,
) -> DataFrame:
    """Write the invalid rows with their ``reason`` to ``folder`` and return the valid rows."""
    flag_invalid_rows(df, features_col, n_features, label_col).filter(
        F.col("reason").isNotNull()
    ).write.parquet(folder)
    return filter_valid_rows(df, features_col, n_features, label_col)
