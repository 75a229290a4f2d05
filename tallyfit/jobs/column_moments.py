"""Compute the mean and variance of an integer column from a folder of possibly malformed CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.operators.integer_sums import (
    compute_integer_sums,
    compute_moments_from_sums,
)
from tallyfit.operators.ragged import (
    NO_COLUMN,
    REJECTED,
    locate_column,
    extract_integers,
)
from tallyfit.sources.folders import Folder
from tallyfit.sources.scratch import checkpoint_dataframe
from tallyfit.sources.state_files import VARIANCE_STATE, read_states, write_states
from tallyfit.sources.text_files import read_lines_with_header


def column_moments(
    spark: SparkSession,
    input_folder: str,
    column: str,
    output_folder: str,
    state_columns: Sequence[str] = VARIANCE_STATE,
) -> DataFrame:
    """Compute the moments of ``column``, resolved from each file's header, and return the written state.

    Writes one text line to ``<output_folder>/result``: ``mean variance count``, or ``mean count`` with
    ``MEAN_STATE``. It can be merged with the results of other runs. Lines with a non-integer value, and the
    header of each file that lacks the column, are written to ``<output_folder>/quarantine`` as
    ``(file, line, reason, copies)``. The input is parsed once for both outputs.
    """
    Folder(spark, output_folder).require_empty()
    lines = extract_integers(
        read_lines_with_header(spark, input_folder, locate_column(column)), column
    )
    lacks_column = (F.col("line") == F.col("header")) & F.col("from_right").isNull()
    lines = lines.withColumn(
        "reason",
        F.when(lacks_column, NO_COLUMN).when(F.col("outcome") == REJECTED, REJECTED),
    )
    error_cols = [
        F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
        for name in ("file", "line")
    ]
    counts_df = checkpoint_dataframe(
        lines.groupBy("value", *error_cols, "reason").agg(F.count("*").alias("copies"))
    )

    counts_df.filter(F.col("reason").isNotNull()).drop("value").write.parquet(
        f"{output_folder}/quarantine"
    )
    moments_df = compute_moments_from_sums(
        compute_integer_sums(counts_df, [], "value", times=F.col("copies"))
    )
    write_states(moments_df, f"{output_folder}/result", state_columns)
    return read_states(spark, f"{output_folder}/result", state_columns)
