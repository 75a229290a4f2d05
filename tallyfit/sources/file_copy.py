"""Distributed byte-for-byte copy of a directory tree."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.errors import OutputExistsError
from tallyfit.sources.folders import Folder
from tallyfit.sources.scratch import checkpoint_dataframe
from tallyfit.sources.tables import create_local_dataframe
from tallyfit.sources.task_files import (
    CHUNK_BYTES,
    TaskFolder,
    run_as_tasks,
    write_range,
)

SUCCESS_MARKER = "_SUCCESS"
BYTES_PER_TASK = 256 * 1024**2
RANGE_BYTES = 32 * 1024**2
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
OPEN_COST_BYTES = 1024**2


def copy_files(
    spark: SparkSession, source: str, target: str, range_bytes: int = RANGE_BYTES
) -> int:
    """Recursively copy ``source`` to ``target``, including hidden and empty files, and return the number copied.

    Both directories are listed on the executors and the listings are joined. Files present in both are
    compared byte for byte in parallel ranges, and any mismatch aborts the job before copying starts. New
    files become visible only when complete, so the copy can resume after a task failure or interruption.
    ``_SUCCESS`` is written last.

    Files larger than ``range_bytes`` are copied with one task per byte range if the target file system supports
    concatenation or writing at an offset. Otherwise, each file is copied by a single task.
    """
    source_folder = Folder(spark, source)
    target_folder = Folder(spark, target)
    reader = TaskFolder.of(source_folder)
    target_folder.create()
    writer = TaskFolder.of(target_folder)

    files_df = _list_files(source_folder, reader)
    if target_folder.names():
        existing_df = _list_files(target_folder, writer).toDF("path", "arrived_size")
        joined_df = checkpoint_dataframe(files_df.join(existing_df, "path", "left"))
        _require_identical_files(
            joined_df.filter(F.col("arrived_size").isNotNull()), reader, writer
        )
        files_df = joined_df.filter(F.col("arrived_size").isNull())
    missing_df = checkpoint_dataframe(files_df.filter(F.col("path") != SUCCESS_MARKER))
    n_files, n_tasks = _count_files_and_tasks(missing_df)
    if target_folder.can_concatenate() or writer.can_write_ranges():
        is_large = F.col("size") > range_bytes
        _copy_large_files(missing_df.filter(is_large), reader, writer, range_bytes)
        missing_df = missing_df.filter(~is_large)
        _, n_tasks = _count_files_and_tasks(missing_df)
    copied_df = missing_df.repartition(n_tasks).mapInArrow(
        partial(_copy_files, reader, writer), missing_df.schema
    )
    copied_df.write.format("noop").mode("append").save()

    if not (target_folder / SUCCESS_MARKER).exists():
        writer.write(
            SUCCESS_MARKER,
            (
                [reader.open(SUCCESS_MARKER)]
                if (source_folder / SUCCESS_MARKER).exists()
                else []
            ),
        )
    return n_files


def _list_files(folder: Folder, task_folder: TaskFolder) -> DataFrame:
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_iter = (
            file
            for batch in batches
            for name in batch["name"].to_pylist()
            for file in task_folder.walk(name)
        )
        while files := list(islice(file_iter, 10_000)):
            yield pa.record_batch(list(zip(*files)), names=["path", "size"])

    entries_df = create_local_dataframe(
        folder.spark, [(name,) for name in folder.names()], "name string"
    )
    return entries_df.mapInArrow(walk, "path string, size bigint")


def _count_files_and_tasks(files_df: DataFrame) -> tuple[int, int]:
    """Return the file count and the number of tasks to distribute the files across."""
    n_files, cost_bytes = files_df.agg(
        F.count("*"), F.sum(F.col("size") + OPEN_COST_BYTES)
    ).first()
    return n_files, max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        (cost_bytes or 0) // BYTES_PER_TASK,
    )


def _require_identical_files(
    files_df: DataFrame, source: TaskFolder, target: TaskFolder
) -> None:
    def chunk_differs(path: str, size: int, arrived_size: int, start: int) -> bool:
        if size != arrived_size:
            return True
        with source.open(path) as source_file, target.open(path) as target_file:
            return source_file.read_at(CHUNK_BYTES, start) != target_file.read_at(
                CHUNK_BYTES, start
            )

    def find_mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter([chunk_differs(**chunk) for chunk in batch.to_pylist()])
            for batch in batches
        )

    chunks_df = files_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), "size", F.lit(CHUNK_BYTES)))
    )
    (path,) = (
        chunks_df.repartition(_count_files_and_tasks(files_df)[1])
        .mapInArrow(find_mismatches, chunks_df.schema)
        .agg(F.min("path"))
        .first()
    )
    if path is not None:
        raise OutputExistsError(
            f"{target.root}/{path} exists and differs from {source.root}/{path}"
        )


def _copy_large_files(
    files_df: DataFrame, source: TaskFolder, target: TaskFolder, range_bytes: int
) -> None:
    """Copy files by byte range, in groups of one file per core to limit the work lost on interruption."""
    spark = files_df.sparkSession
    target_folder = Folder(spark, f"{target.store}{target.root}")
    pending_files = files_df.select("path", "size").coalesce(1).toLocalIterator()
    while sizes := dict(islice(pending_files, spark.sparkContext.defaultParallelism)):
        if target_folder.can_concatenate():
            _copy_as_parts(sizes, source, target_folder, range_bytes)
        else:
            _copy_in_place(spark, sizes, source, target, range_bytes)


def _copy_in_place(
    spark: SparkSession,
    sizes: dict[str, int],
    source: TaskFolder,
    target: TaskFolder,
    range_bytes: int,
) -> None:
    def copy_range(path: str, start: int, length: int) -> None:
        with source.open(path) as source_file:
            write_range(
                temp_files[path], start, length, [source_file.get_stream(start, length)]
            )

    with target.drafts(sizes) as temp_files:
        _for_each_range(spark, sizes, range_bytes, copy_range)


def _copy_as_parts(
    sizes: dict[str, int], source: TaskFolder, target_folder: Folder, range_bytes: int
) -> None:
    def copy_range(path: str, start: int, length: int) -> None:
        with source.open(path) as source_file:
            part_writer.write(
                f"{staged_names[path]}-{start}/part",
                [source_file.get_stream(start, length)],
            )

    staged_names = {path: str(i) for i, path in enumerate(sizes)}
    with target_folder.staging_sibling() as staging:
        part_writer = TaskFolder.of(staging)
        _for_each_range(target_folder.spark, sizes, range_bytes, copy_range)
        for path, name in staged_names.items():
            staging.concatenate_staged(
                [f"{name}-{start}" for start in range(0, sizes[path], range_bytes)],
                name,
            )
            staging.release_staged(name, target_folder / path)


def _for_each_range(
    spark: SparkSession,
    sizes: dict[str, int],
    range_bytes: int,
    action: Callable[[str, int, int], None],
) -> None:
    offsets = [
        (path, start)
        for path, size in sizes.items()
        for start in range(0, size, range_bytes)
    ]
    ranges = [
        (task, path, start, min(range_bytes, sizes[path] - start))
        for task, (path, start) in enumerate(offsets)
    ]
    run_as_tasks(
        create_local_dataframe(
            spark, ranges, "task int, path string, start bigint, length bigint"
        ),
        len(ranges),
        action,
    )


def _copy_files(
    source: TaskFolder, target: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            target.write(path, [source.open(path)])
        yield batch
