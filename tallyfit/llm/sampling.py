"""Bounded, deterministic stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.errors import TallyfitError


def sample_per_label(
    df: DataFrame, label_col: str, value_col: str, max_rows: int, max_labels: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct ``value_col`` values per non-null label, taking the smallest hashes.

    Returns only those two columns. Distinct hashes are counted per label first, so the scan keeps about twice
    the requested number of values regardless of duplicates, and no task sorts more than that. Raises
    ``TallyfitError`` if there are more than ``max_labels`` labels, which bounds the sample size.
    """
    labelled = df.filter(F.col(label_col).isNotNull()).select(label_col, value_col)
    value_hash = F.xxhash64(value_col)
    rates_df = labelled.groupBy(label_col).agg(
        F.lit(2.0 * max_rows) / F.count_distinct(value_hash)
    )
    rates = rates_df.limit(max_labels + 1).collect()
    if len(rates) > max_labels:
        raise TallyfitError(
            f"column {label_col!r} has more than {max_labels} distinct labels"
        )
    normalized_hash = value_hash / 2.0**64 + 0.5
    sampling_rate = F.coalesce(
        *(F.when(F.col(label_col) == F.lit(label), rate) for label, rate in rates),
        F.lit(None),
    )
    return (
        labelled.filter(normalized_hash <= sampling_rate)
        .distinct()
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy(label_col).orderBy(normalized_hash)),
        )
        .filter(F.col("_rank") <= max_rows)
        .drop("_rank")
    )
