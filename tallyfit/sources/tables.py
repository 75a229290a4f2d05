"""Access Parquet tables by path or catalog name, and create small DataFrames from local data."""

import hashlib
import json
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.sources.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and return a DataFrame backed by the written files."""
    df.write.partitionBy(*partition_by).parquet(output_dir, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def get_catalog_table_name(name: str, data_dir: str) -> str:
    """Append a hash of ``data_dir`` to the table name to avoid collisions across directories."""
    return f"{name}_{hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]}"


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register Parquet data as the external catalog table ``name`` and return it. No files are moved or deleted.

    For partitioned data, partition metadata is synced, since the catalog does not discover partitions on
    its own. The table location is altered only if it differs from ``path``.
    """
    sql_args = {"name": name, "path": Folder(spark, path).uri}
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    else:
        spark.sql(
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) USING parquet LOCATION :path",
            sql_args,
        )
    metadata = json.loads(
        spark.sql("DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", sql_args).collect()[0][
            0
        ]
    )
    if sql_args["path"] not in (metadata["location"], unquote(metadata["location"])):
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", sql_args)
    if metadata.get("partition_columns"):
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_args)
    return spark.table(name)


def read_catalog_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in ``data_dir`` through the catalog, registering it so it can also be queried with SQL."""
    return register_table(
        spark, get_catalog_table_name(name, data_dir), f"{data_dir}/{name}.parquet"
    )


def convert_table(
    spark: SparkSession, source: str, target: str, from_format: str, to_format: str
) -> None:
    """Copy the rows at ``source`` to the new directory ``target``, in the same or another file format."""
    spark.read.format(from_format).load(source).write.format(to_format).save(target)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
