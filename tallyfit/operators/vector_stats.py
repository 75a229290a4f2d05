"""Element-wise aggregates of a vector column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_vectors(
    df: DataFrame, vector_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``sum_value``, ``mean_value`` and ``norm_value`` per group and 0-based ``pos``.

    Elements are cast to double first. They are aggregated map-side as they are exploded, so each task
    shuffles one row per group and position.
    """
    elements = df.select(
        *group_cols,
        F.posexplode(F.col(vector_col).cast("array<double>")).alias("pos", "value")
    )
    value = F.col("value")
    return elements.groupBy(*group_cols, "pos").agg(
        F.count("*").alias("n_rows"),
        F.sum(value).alias("sum_value"),
        (F.sum(value) / F.count("*")).alias("mean_value"),
        F.sqrt(F.sum(value * value)).alias("norm_value"),
    )
