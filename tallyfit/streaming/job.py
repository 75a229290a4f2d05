"""Shared base for streaming jobs: an input schema, checkpointing and idempotent table writes."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfit.errors import TallyfitError
from tallyfit.session import session_settings
from tallyfit.sources.batch_table import BatchTable, CombineFn
from tallyfit.sources.scratch import checkpoint_dataframe

# Late rows are never dropped, so state grows with key cardinality. RocksDB keeps it on disk instead of the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query with its checkpoint and result tables under one folder.

    On restart, Spark replays the uncommitted batch with its original id, and each table skips batch ids that it
    has already committed. A job restarted on the same folder therefore has exactly-once semantics.
    """

    INPUT_SCHEMA: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[BatchTable] = []
        self._refusal: TallyfitError | None = None

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return stream

    @abstractmethod
    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch of the transformed stream to the result tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the job on any stream that matches ``INPUT_SCHEMA``, such as one parsed from a message queue."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._publish_once)
        )
        defaults = {
            name: value
            for name, value in STATE_STORE_CONF.items()
            if self.spark.conf.get(name, None) is None
        }
        with session_settings(self.spark, defaults):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str, max_files_per_batch: int = 10_000) -> None:
        """Process the Parquet files added to ``input_dir`` since the last run, then stop."""
        reader = self.spark.readStream.schema(self.INPUT_SCHEMA).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        query = self.start(reader.parquet(input_dir), availableNow=True)
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if self._refusal is not None:
                raise self._refusal from exc
            raise
        finally:
            query.stop()

    def _table(
        self, name: str, schema: str, combine: CombineFn | None = None
    ) -> BatchTable:
        return self._tracked(
            BatchTable(self.spark, f"{self.folder}/{name}", schema, combine)
        )

    def _tracked(self, table: BatchTable) -> BatchTable:
        self._tables.append(table)
        return table

    def _publish_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        self._refusal = None
        if any(table.has(batch_name) for table in self._tables):
            # Tables skip a replayed batch, but it must still be materialized for Spark to commit its state.
            batch_df = checkpoint_dataframe(batch_df)
        try:
            self.publish(batch_df, batch_name)
        except TallyfitError as exc:
            self._refusal = exc
            raise


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, however late its duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation combines them
    before the shuffle. A row is new if and only if its earliest and latest batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    flagged_df = grouped.agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")
