"""Backfill incremental and streaming jobs from a table of historical data.

The table is split into batches of similar size by a non-null key that increases with arrival order. Every row
belongs to exactly one batch, and each batch's key range filter is pushed down to its scan.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfit.session import session_settings
from tallyfit.streaming.job import StreamJob

BOUNDARY_PERCENTILE_ACCURACY = 100
ROWS_PER_STATE_PARTITION = 1_000_000


def apply_in_batches(
    apply_batch: Callable[[DataFrame, str], None],
    df: DataFrame,
    key: str,
    n_batches: int = 3,
) -> None:
    """Backfill a new incremental table by calling ``apply_batch`` with each batch and its name, in key order."""
    batches, _ = _split_into_batches(df, key, n_batches)
    with session_settings(df.sparkSession, _get_scan_conf(df, n_batches)):
        for batch_id, batch_df in enumerate(batches):
            apply_batch(batch_df, f"backfill-{batch_id}")


def replay(job: StreamJob, df: DataFrame, key: str, n_batches: int = 2) -> DataFrame:
    """Replay ``df`` through a new job as batches of Parquet files, and return the job's final result.

    The stream stops after each batch and resumes from its checkpoint for the next. The state store uses one
    partition per core, or more for large inputs.
    """
    batches, n_rows = _split_into_batches(df, key, n_batches)
    parallelism = job.spark.sparkContext.defaultParallelism
    settings = {
        **_get_scan_conf(df, n_batches),
        "spark.sql.shuffle.partitions": str(
            max(parallelism, n_rows // ROWS_PER_STATE_PARTITION)
        ),
    }
    input_dir = f"{job.folder}/inbox"
    columns = [
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(job.INPUT_SCHEMA)
    ]
    rows_per_file = n_rows // (n_batches * parallelism) + 1
    with session_settings(job.spark, settings):
        for batch_df in batches:
            batch_df.select(*columns).write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(input_dir, mode="append")
            job.catch_up(input_dir)
    return job.result()


def _split_into_batches(
    df: DataFrame, key: str, n_batches: int
) -> tuple[list[DataFrame], int]:
    """Split ``df`` at approximate quantiles of ``key``, and return the batches and the total row count."""
    fractions = [(i + 1) / n_batches for i in range(n_batches)]
    quantiles, n_rows = df.agg(
        F.percentile_approx(key, fractions, BOUNDARY_PERCENTILE_ACCURACY), F.count("*")
    ).first()
    boundaries = [None, *(quantiles or [0] * n_batches)[:-1], None]
    return [
        _filter_key_range(df, key, lower, upper)
        for lower, upper in pairwise(boundaries)
    ], n_rows


def _filter_key_range(
    df: DataFrame, key: str, lower_bound: int | None, upper_bound: int | None
) -> DataFrame:
    df = df if lower_bound is None else df.filter(F.col(key) > lower_bound)
    return df if upper_bound is None else df.filter(F.col(key) <= upper_bound)


def _get_scan_conf(df: DataFrame, n_batches: int) -> dict[str, str]:
    """Return scan settings with enough splits to use every core, since each batch covers only a fraction of them."""
    n_splits = df.sparkSession.sparkContext.defaultParallelism * n_batches
    return {"spark.sql.files.minPartitionNum": str(n_splits)}
