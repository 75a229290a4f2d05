"""Cross-validate a regression model on a numeric training CSV and score a test CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.errors import SchemaError
from tallyfit.functions.vectors import all_finite, assemble
from tallyfit.ml.features import design_matrix
from tallyfit.ml.validation import CrossValidation
from tallyfit.sources import quarantine
from tallyfit.sources.csv_files import (
    UNPARSED_COLUMN,
    read_numeric_csv,
    write_predictions,
)
from tallyfit.sources.folders import Folder

log = logging.getLogger(__name__)


def cross_validate_and_predict(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    n_folds: int,
    epochs: int,
    lr: float,
    output_folder: str,
    key: str = "row_id",
) -> DataFrame:
    """Train one model per fold, log the losses, and score the test set with the averaged ensemble.

    Both inputs are all-numeric CSV with a header and the label in the last column. Rows are ordered by ``key``,
    or by file order if that column is absent. Parsed rows are written to ``<output_folder>/train`` and ``.../test``,
    with incomplete rows quarantined. Predictions are written to ``.../predictions`` as ``true,pred`` CSV in row order.
    Returns ``(key, label, pred)``.
    """
    Folder(spark, output_folder).require_empty()
    train_df, test_df = (
        read_numeric_csv(spark, path, key) for path in (train_path, test_path)
    )
    if train_df.columns != test_df.columns:
        raise SchemaError(f"{train_path} and {test_path} have different columns")
    train_df = _load_complete_rows(train_df, f"{output_folder}/train")
    test_df = _load_complete_rows(test_df, f"{output_folder}/test")

    cv = CrossValidation(train_df, key, n_folds)
    for losses in cv.training_report(epochs, lr):
        log.info("fold %d, epoch %d: training root_l2=%.2f rmse=%.4f", *losses)
    for losses in cv.validation_report(epochs, lr):
        log.info("fold %d: validation root_l2=%.2f rmse=%.4f", *losses)

    predictions_df = (
        cv.ensemble(epochs, lr)
        .transform(design_matrix(test_df, key))
        .select(key, "label", "pred")
    )
    write_predictions(predictions_df, f"{output_folder}/predictions", key)
    return predictions_df


def _load_complete_rows(df: DataFrame, folder: str) -> DataFrame:
    """Parse the CSV once into Parquet, so later scans benefit from pruning, and return the valid rows."""
    df = df.withColumnsRenamed(
        {name: f"{name}_value" for name in ("reason", quarantine.STATUS)}
    )
    values = assemble([name for name in df.columns if name != UNPARSED_COLUMN])
    reason = F.when(F.col(UNPARSED_COLUMN).isNotNull(), "malformed_line").when(
        ~all_finite(values), "missing_value"
    )
    return quarantine.kept(
        quarantine.write_with_quarantine(df.withColumn("reason", reason), folder)
    ).drop(UNPARSED_COLUMN)
