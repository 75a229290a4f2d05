"""Generate deterministic synthetic datasets of any size for testing trainers on a cluster."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.vectors import assemble, weighted_sum

# Linear coefficients used to generate the label. The intercept is zero.
DEFAULT_COEFFICIENTS = (1.5, 0.3, -0.7)
DEFAULT_SEED = 9
ROWS_PER_TASK = 4_000_000


def linear_data(
    spark: SparkSession,
    n_rows: int,
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate ``row_id, x1, x2, ..., y`` rows with features uniform on [0, 1) and a noise-free linear label.

    The features use the seeds ``seed``, ``seed + 1`` and so on. Each value is a hash of its seed and
    row ID, so unlike ``rand`` it does not depend on the cluster size.
    """
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)
    )
    feature_exprs = {
        f"x{i + 1}": F.shiftrightunsigned(F.xxhash64("row_id", F.lit(seed + i)), 11)
        / float(2**53)
        for i in range(len(coefficients))
    }
    features_df = (
        spark.range(0, n_rows, numPartitions=n_partitions)
        .toDF("row_id")
        .withColumns(feature_exprs)
    )
    return features_df.withColumn(
        "y", weighted_sum(assemble(list(feature_exprs)), coefficients)
    )
