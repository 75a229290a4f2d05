"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyfit.errors import TallyfitError
from tallyfit.sources.folders import Folder
from tallyfit.sources.tables import write_table


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise TallyfitError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage. Its contents are deleted when the application exits."""
    return f"{Folder(spark, get_shared_folder(spark)).new_temporary_child('tallyfit').path}/{name}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_scratch_table(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back. Unlike a checkpoint, the scan supports pruning."""
    return write_table(
        df, new_scratch_path(df.sparkSession, "table"), partition_by, compression="zstd"
    )
