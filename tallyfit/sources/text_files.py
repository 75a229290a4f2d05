"""Write raw text files to storage and read their lines in order.

Each output file is the only part file in the partition directory ``file_id=<id>``. The readers also accept any
other folder of text files, compressed or not. They share one scan implementation, which treats LF, CRLF and CR
as line terminators, strips a leading byte order mark (BOM), and preserves all other bytes, even invalid UTF-8.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.operators.joins import broadcast_if_small, join_skewed_lookup
from tallyfit.operators.ordering import (
    BLOCK_BITS,
    number_rows,
    add_preceding_aggregates,
)
from tallyfit.session import session_settings
from tallyfit.sources.folders import Folder
from tallyfit.sources.scratch import checkpoint_dataframe
from tallyfit.sources.tables import create_local_dataframe
from tallyfit.sources.task_files import TaskFolder, run_as_tasks, write_range

log = logging.getLogger(__name__)

HeaderParser = Callable[[Column], Mapping[str, Column]]

SEGMENT_BYTES = 32 * 1024**2
SEGMENT_SEPARATOR = ".segment-"
MERGED_PART_NAME = "part-00000.txt"
BYTE_ORDER_MARK = "\ufeff"


def write_text_files(
    lines: DataFrame,
    folder: str,
    line_break: str | None = "",
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write ``(file_id, line_id, line)`` rows as one text file per ``file_id``, in ``line_id`` order.

    An embedded CR or LF is replaced by ``line_break``, unless that is None. Files larger than ``segment_bytes``
    are sorted and written as segments in parallel, then concatenated. The folder is published only when complete
    and is never overwritten, so rerunning an interrupted write leaves no partial or duplicate files.
    """
    sanitized_line = F.col("line")
    if line_break is not None:
        for character in "\r\n":
            sanitized_line = F.replace(
                sanitized_line, F.lit(character), F.lit(line_break)
            )
    lines = lines.select("file_id", "line_id", sanitized_line.alias("line"))
    if not Folder(lines.sparkSession, folder).publish(
        partial(_write_files, lines, segment_bytes)
    ):
        log.warning("%s has been landed before and is left as it is", folder)


def _write_files(lines: DataFrame, segment_bytes: int, staging: str) -> None:
    segmented_df = _split_large_files(lines, segment_bytes)
    # Readers strip a leading BOM, so prepend an extra one if the content itself starts with that character.
    file_id = F.col("file_id").cast("string")
    is_first_segment = ~file_id.contains(SEGMENT_SEPARATOR) | file_id.endswith(
        f"{SEGMENT_SEPARATOR}0"
    )
    is_first_line = is_first_segment & (
        F.row_number().over(Window.partitionBy("file_id").orderBy("line_id")) == 1
    )
    bom_prefix = F.when(
        is_first_line & F.col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    (
        (lines if segmented_df is None else segmented_df)
        .withColumn("line", F.concat(bom_prefix, "line"))
        .sortWithinPartitions("file_id", "line_id")
        .select("file_id", "line")
        .write.partitionBy("file_id")
        .option("maxRecordsPerFile", 0)
        .text(staging, lineSep="\n")
    )
    if segmented_df is not None:
        _merge_segments(Folder(lines.sparkSession, staging))


def _split_large_files(lines: DataFrame, segment_bytes: int) -> DataFrame | None:
    """Append a segment number to ``file_id`` for files over ``segment_bytes``. Return None if there are none.

    Segment boundaries align with blocks of line ids, so the cumulative sum only has to run over block sizes.
    """
    lines_with_block = lines.withColumn("block", F.shiftright("line_id", BLOCK_BITS))
    observation = Observation()
    blocks = lines_with_block.groupBy("file_id", "block").agg(
        F.sum(F.octet_length("line") + 1).alias("size")
    )
    blocks = checkpoint_dataframe(
        blocks.observe(observation, F.sum("size").alias("total"))
    )
    large_files = (
        blocks.groupBy("file_id")
        .agg(F.sum("size").alias("total"))
        .filter(F.col("total") > segment_bytes)
    )
    if (observation.get["total"] or 0) <= segment_bytes or large_files.isEmpty():
        return None

    offsets = add_preceding_aggregates(
        blocks.join(large_files, "file_id"),
        "file_id",
        "block",
        {"offset": F.col("size")},
    )
    segment_name = F.concat_ws(
        SEGMENT_SEPARATOR, "file_id", F.floor(F.col("offset") / segment_bytes)
    )
    segments = broadcast_if_small(
        offsets.select("file_id", "block", segment_name.alias("segment"))
    )
    joined = lines_with_block.join(segments, ["file_id", "block"], "left")
    return joined.withColumn(
        "file_id", F.coalesce("segment", F.col("file_id").cast("string"))
    ).select(*lines.columns)


def _merge_segments(staging: Folder) -> None:
    """Merge each file's segments by native concat, falling back to a task per segment, then to a single task."""
    segments_by_file = defaultdict(list)
    for name in sorted(staging.names(), key=len):
        if SEGMENT_SEPARATOR in name:
            segments_by_file[name.partition(SEGMENT_SEPARATOR)[0]].append(name)

    task_folder = TaskFolder.of(staging)
    if staging.can_concatenate():
        for file, segments in segments_by_file.items():
            staging.concatenate_staged(segments, f"{file}/{MERGED_PART_NAME}")
    elif task_folder.can_write_ranges():
        _write_as_ranges(staging.spark, task_folder, segments_by_file)
    else:
        files = create_local_dataframe(
            staging.spark,
            segments_by_file.items(),
            "file string, segments array<string>",
        )
        merged = files.repartition(len(segments_by_file)).mapInArrow(
            partial(_concatenate_segments, task_folder), files.schema
        )
        merged.write.format("noop").mode("append").save()
    for segments in segments_by_file.values():
        staging.discard_staged(segments)


def _write_as_ranges(
    spark: SparkSession, staging: TaskFolder, segments_by_file: Mapping[str, list[str]]
) -> None:
    def write_segment(draft: str, start: int, length: int, part: str) -> None:
        write_range(draft, start, length, [staging.open(part)])

    with staging.drafts(
        f"{file}/{MERGED_PART_NAME}" for file in segments_by_file
    ) as temp_paths:
        ranges = []
        for temp_path, segments in zip(
            temp_paths.values(), segments_by_file.values(), strict=True
        ):
            start = 0
            for part, length in (
                entry for segment in segments for entry in staging.walk(segment)
            ):
                ranges.append((len(ranges), temp_path, start, length, part))
                start += length
        ranges_df = create_local_dataframe(
            spark,
            ranges,
            "task int, draft string, start bigint, length bigint, part string",
        )
        run_as_tasks(ranges_df, len(ranges), write_segment)


def _concatenate_segments(
    staging: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            parts = (
                staging.open(path)
                for segment in row["segments"]
                for path, _ in staging.walk(segment)
            )
            staging.write(f"{row['file']}/{MERGED_PART_NAME}", parts)
        yield batch


def extract_file_id(file_path: Column) -> Column:
    """Extract the ``file_id`` partition value from a file path."""
    return F.substring_index(F.substring_index(file_path, "file_id=", -1), "/", 1).cast(
        "bigint"
    )


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read all lines under ``folder`` as ``(file, split, serial, line)``.

    ``split`` is the byte offset of the line's input split, and ``serial`` increases by one per line within
    a split. If ``line_end`` is set, it is the only line terminator.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        raw_df = spark.read.text(folder, lineSep=line_end, recursiveFileLookup=True)
    return raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def read_lines_in_fixed_splits(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read lines like ``read_lines``, keeping ``split`` and ``serial`` deterministic across evaluations.

    Input splits depend on the configuration of the session that created the scan and on the current core count,
    so the files are read in an isolated copy of the session with both pinned.
    """
    isolated_session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for name, value in settings.items():
        if name.startswith("spark.sql.files.") or not name.startswith("spark."):
            isolated_session.conf.set(name, value)
    lines = read_lines(isolated_session, folder, line_end)
    # Union with an empty DataFrame to bind the result to the caller's session.
    return create_local_dataframe(spark, [], lines.schema).union(lines)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder`` as ``(file, line_no, line)``, numbered from 1 within each file.

    A first pass counts the lines per split, and line numbers are offset by the counts of the preceding splits.
    The lines themselves are never sorted or materialized.
    """
    lines = read_lines_in_fixed_splits(spark, folder)
    splits = lines.groupBy("file", "split").agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    line_offset = F.sum("n").over(Window.partitionBy("file").orderBy("split")) - F.col(
        "n"
    )
    joined = join_skewed_lookup(
        lines, splits.withColumn("before", line_offset), ["file", "split"], matches="n"
    )
    return joined.select(
        "file",
        (F.col("before") + F.col("serial") - F.col("first") + 1).alias("line_no"),
        "line",
    )


def read_numbered_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table's part files as ``(row_no, line)``, skipping headers and numbering from 1 in file name order.

    As in ``read_numbered_lines``, only the per-split line counts are sorted.
    """
    lines = read_lines_in_fixed_splits(spark, folder)
    n_headers = (F.col("split") == 0).cast("int")
    aggregates = (F.count("*") - n_headers).alias("n"), (
        F.min("serial") + n_headers
    ).alias("first")
    splits = number_rows(
        lines.groupBy("file", "split").agg(*aggregates), ["file", "split"], "place"
    )
    splits = add_preceding_aggregates(
        splits.withColumn("table", F.lit(0)), "table", "place", {"before": F.col("n")}
    )
    rows = join_skewed_lookup(lines, splits, ["file", "split"], matches="n").filter(
        F.col("serial") >= F.col("first")
    )
    return rows.select(
        (F.col("before") + F.col("serial") - F.col("first") + 1).alias("row_no"), "line"
    )


def read_lines_with_header(
    spark: SparkSession, folder: str, parse_header: HeaderParser
) -> DataFrame:
    """Read all lines under ``folder`` as ``(file, header, ..., line)``, where ``header`` is the file's first line.

    ``parse_header`` derives additional columns from the header, once per file rather than once per line.
    """
    lines = read_lines(spark, folder)
    header_cols = dict(parse_header(F.col("header")))
    first_line = F.min_by("line", F.when(F.col("split") == 0, F.col("serial")))
    headers = (
        lines.groupBy("file")
        .agg(F.count("*").alias("n"), first_line.alias("header"))
        .withColumns(header_cols)
    )
    joined = join_skewed_lookup(
        lines.select("file", "line"), headers, ["file"], matches="n"
    )
    return joined.select("file", "header", *header_cols, "line")
