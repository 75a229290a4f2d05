"""Contiguous k-fold and train/holdout splits of an ordered table.

Rows are ordered by a unique integer key. With n rows and k folds, each fold has ``n div k`` consecutive
rows and the last ``n mod k`` rows are not assigned to a fold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.errors import NoTrainingRowsError
from tallyfit.operators.ordering import KeyIndex, number_rows
from tallyfit.sources.tables import write_table


def assign_positions_and_folds(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Add a zero-based row number ``pos`` and a ``fold`` column, which is null for remainder rows."""
    _validate_n_folds(n_folds)
    numbered_df = number_rows(df, [key], "pos", start=0)
    fold_size = numbered_df.count() // n_folds
    fold = F.call_function("div", F.col("pos"), F.lit(max(fold_size, 1))).cast("int")
    return numbered_df.withColumn(
        "fold", F.when(F.col("pos") < fold_size * n_folds, fold)
    )


def cut_folds(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Add a zero-based ``fold`` column and drop the remainder rows.

    Only the last key of each fold is looked up. Rows are assigned by comparison with those boundaries, so
    they are never sorted or shuffled. A duplicate key that would make the fold sizes unequal raises an error.
    """
    _validate_n_folds(n_folds)
    index = KeyIndex(df, key)
    fold_size = index.n_rows // n_folds
    if fold_size == 0:
        raise NoTrainingRowsError(f"{index.n_rows} rows cannot fill {n_folds} folds")
    *boundaries, last_key = index.borders_after(
        [fold_size * (fold + 1) - 1 for fold in range(n_folds)]
    )
    fold = sum(
        ((F.col(key) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return df.filter(F.col(key) <= last_key).withColumn("fold", fold)


def get_training_split(folds_df: DataFrame, held_out: int) -> DataFrame:
    """Return the rows of every fold except the held-out fold."""
    return folds_df.filter(F.col("fold") != held_out)


def get_validation_split(folds_df: DataFrame, held_out: int) -> DataFrame:
    """Return the rows of the held-out fold."""
    return folds_df.filter(F.col("fold") == held_out)


def write_fold_sets(folds_df: DataFrame, n_folds: int, path: str) -> DataFrame:
    """Write the ``held_out=<k>/set_name=<train|validation>`` partitions in one pass and read them back."""
    splits_df = (
        folds_df.withColumn(
            "held_out", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))
        )
        .withColumn(
            "set_name",
            F.when(F.col("fold") == F.col("held_out"), "validation").otherwise("train"),
        )
        .drop("fold")
    )
    return write_table(splits_df, path, partition_by=["held_out", "set_name"])


def is_training_row(
    df: DataFrame, key: str, label_col: str, holdout_divisor: int
) -> Column:
    """Return a predicate matching the n labelled rows, except the ``n div holdout_divisor`` with the largest keys."""
    is_labelled = F.col(label_col).isNotNull()
    index = KeyIndex(df.filter(is_labelled), key)
    if index.n_rows < holdout_divisor:
        return is_labelled
    (first_holdout_key,) = index.keys_at(
        [index.n_rows - index.n_rows // holdout_divisor]
    )
    return is_labelled & (F.col(key) < first_holdout_key)


def _validate_n_folds(n_folds: int) -> None:
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
