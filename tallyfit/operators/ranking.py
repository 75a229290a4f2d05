"""Top-k and arg-max operators that prune rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.session import session_settings
from tallyfit.sources.scratch import checkpoint_dataframe

Order = Sequence[Column | str]

WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows in a total order, with the 1-based rank ``place`` as the first column.

    Each task keeps only its local top ``k``, and the window runs over just the final ``k`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in a total order, with the 1-based rank ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups are safe. This only
    applies up to a configured threshold, so for a larger ``k`` the result is materialised with the
    threshold temporarily raised.
    """
    other_cols = [name for name in df.columns if name not in groups]
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    top_k_df = (
        df.withColumn("place", row_number)
        .filter(F.col("place") <= k)
        .select(*groups, "place", *other_cols)
    )
    if k <= int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        return top_k_df
    with session_settings(df.sparkSession, {WINDOW_GROUP_LIMIT_CONF: str(k)}):
        return checkpoint_dataframe(top_k_df)


def get_max_row(
    df: DataFrame, by: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the largest ``by`` values in each group, with nulls sorting lowest.

    Ties are broken by the largest values in the remaining columns. Without groups, the result is exactly
    one row, which is all null for empty input.
    """
    other_cols = [name for name in df.columns if name not in (*groups, *by)]
    max_rows_df = df.groupBy(*groups).agg(
        F.max(F.struct(*by, *other_cols)).alias("_winner")
    )
    return max_rows_df.select(*groups, "_winner.*").select(*df.columns)


def get_first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest keys, in ascending key order."""
    return df.orderBy(key).limit(n)


def get_last_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the largest keys, in ascending key order."""
    return df.orderBy(F.desc(key)).limit(n).orderBy(key)
