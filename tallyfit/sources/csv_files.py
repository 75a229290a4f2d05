"""Read and write CSV files with headers: free text with schema inference, numeric tables, and predictions."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallyfit.errors import SchemaError, TallyfitError
from tallyfit.functions.csv_fields import format_csv_record, has_odd_quotes
from tallyfit.functions.vectors import quoted
from tallyfit.operators.ordering import number_rows
from tallyfit.sources.csv_records import split_records
from tallyfit.sources.schemas import require_column_absent
from tallyfit.sources.tables import create_local_dataframe
from tallyfit.sources.text_files import write_text_files, read_lines

log = logging.getLogger(__name__)

# Embedded quotes are doubled rather than backslash-escaped, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The header of a predictions file: the label, then the prediction.
PREDICTION_HEADER = ("true", "pred")
UNPARSED_COLUMN = "_unparsed"
POSITION_COLUMN = "_position"


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV files with a header so that string values round-trip through ``read_csv``."""
    df.write.options(**CSV_OPTIONS).csv(output_dir)


def write_single_csv(df: DataFrame, order_by: str, output_dir: str) -> str:
    """Write a single CSV file sorted by ``order_by`` and return its directory.

    ``order_by`` must be a unique integer column and is excluded from the output. As with any output of
    ``write_text_files``, a large file is sorted and written in parallel segments.
    """
    columns = [name for name in df.columns if name != order_by]
    header = format_csv_record(map(F.lit, columns))
    record = format_csv_record(F.col(quoted(name)) for name in columns)
    (min_key,) = df.agg(F.min(order_by)).first()
    if min_key is None:
        lines_df = df.sparkSession.range(1).select("id", header)
    else:
        lines_df = df.select(
            order_by,
            F.concat_ws("\n", F.when(F.col(order_by) == min_key, header), record),
        )
    write_text_files(
        lines_df.toDF("line_id", "line").withColumn("file_id", F.lit(0)),
        output_dir,
        line_break=None,
    )
    return f"{output_dir}/file_id=0"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    text_columns: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header. If no schema is given, infer it with an extra pass over all the data.

    ``text_columns`` remain strings even if all their values look numeric. Large files are read in parallel,
    so row order is not guaranteed. ``multi_line=False`` skips the scan for multi-line records.
    """
    parse = _build_parser(spark, path, multi_line)
    if schema is None:
        text_names = {name.lower() for name in text_columns}
        inferred = parse(spark.read.option("inferSchema", True)).schema
        schema = StructType(
            [
                StructField(f.name, StringType()) if f.name.lower() in text_names else f
                for f in inferred
            ]
        )
    return parse(spark.read.schema(schema))


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV like ``read_csv``, but keep all columns as strings and skip schema inference."""
    return _build_parser(spark, path, multi_line=True)(spark.read)


def read_csv_with_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file like ``read_csv_as_text``, prepending a BIGINT ``_position`` column.

    Positions increase monotonically in file order but are not necessarily consecutive.
    """
    n_files = len(spark.read.text(path).inputFiles())
    if n_files != 1:
        raise TallyfitError(
            f"records have an order only within a single file, but {path} holds {n_files}"
        )
    df = _build_parser(spark, path, multi_line=True, positions=True)(spark.read)
    return df.withColumn(POSITION_COLUMN, F.col(POSITION_COLUMN).cast("bigint"))


def _build_parser(
    spark: SparkSession, path: str, multi_line: bool, positions: bool = False
) -> Callable[[DataFrameReader], DataFrame]:
    """Return a function that parses the CSV at ``path`` with a given reader.

    Spark cannot split multi-line CSV files, so they are pre-split into records when that increases
    parallelism or preserves CRLF inside quoted fields.
    """

    def parse_files(reader: DataFrameReader) -> DataFrame:
        df = reader.options(**CSV_OPTIONS, multiLine=multi_line).csv(path)
        if not positions:
            return df
        require_column_absent(df.schema, POSITION_COLUMN)
        return df.select(F.monotonically_increasing_id().alias(POSITION_COLUMN), "*")

    lines_df, files_df = (
        spark.read.text(path, wholetext=wholetext) for wholetext in (False, True)
    )
    has_partition_columns = len(lines_df.columns) > 1
    if not multi_line or has_partition_columns:
        return parse_files
    if (
        lines_df.rdd.getNumPartitions() <= files_df.rdd.getNumPartitions()
        and not _may_have_quoted_crlf(spark, path)
    ):
        return parse_files
    records_df = split_records(spark, path)
    if records_df is None:
        log.warning(
            "%s has quotes inside unquoted fields, so each file is read by a single task",
            path,
        )
        return parse_files
    if positions:
        # Drop blank lines first, because the parser cannot detect them once a position is prepended.
        records_df = records_df.filter(F.col("value") != "").withColumn(
            "value", F.concat_ws(",", "line_no", "value")
        )
    # Use placeholder column names, because the parser drops every record that equals the header.
    rename_map = {uuid.uuid4().hex: name for name in parse_files(spark.read).columns}
    csv_df = create_local_dataframe(
        spark, [(",".join(rename_map),)], "value string"
    ).union(records_df.select("value"))
    java_dataset = getattr(csv_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return lambda reader: DataFrame(
        reader.options(**CSV_OPTIONS)._jreader.csv(java_dataset), spark
    ).withColumnsRenamed(rename_map)


def _may_have_quoted_crlf(spark: SparkSession, path: str) -> bool:
    """Return whether any CRLF file may have a multi-line field, whose CR would be lost by whole-file parsing."""
    line = F.col("line")
    is_crlf = F.min_by(
        line.endswith("\r"), F.when(F.col("split") == 0, F.col("serial"))
    )
    has_quoted_crlf = (is_crlf & F.bool_or(has_odd_quotes(line))).alias("at_risk")
    return (
        not read_lines(spark, path, line_end="\n")
        .groupBy("file")
        .agg(has_quoted_crlf)
        .filter("at_risk")
        .isEmpty()
    )


def read_numeric_csv(spark: SparkSession, path: str, key: str = "row_id") -> DataFrame:
    """Read all-numeric CSV as doubles, with a BIGINT ``key`` column first and ``_unparsed`` last.

    If the key column is missing, it is generated by numbering the rows in file order. ``_unparsed``
    holds the raw text of malformed records and is null for valid ones.
    """
    columns = spark.read.csv(path, header=True).columns
    if len([name for name in columns if name != key]) < 2:
        raise SchemaError(
            f"{path} needs at least one feature column and a label column"
        )
    fields = [
        StructField(name, LongType() if name == key else DoubleType())
        for name in columns
    ]
    schema = StructType([*fields, StructField(UNPARSED_COLUMN, StringType())])
    df = spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=UNPARSED_COLUMN,
    )
    if key not in columns:
        position = F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        df = number_rows(df.withColumn("_place", position), ["_place"], key, start=0)
    return df.to(
        StructType(
            [StructField(key, LongType()), *[f for f in schema if f.name != key]]
        )
    )


def write_predictions(
    predictions_df: DataFrame,
    output_dir: str,
    key: str = "row_id",
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``label`` and ``pred`` as ``true,pred`` CSV part files, sorted by key when read in file name order."""
    columns = [
        F.col(name).alias(alias)
        for name, alias in zip(("label", "pred"), PREDICTION_HEADER)
    ]
    sorted_df = predictions_df.orderBy(*partition_by, key).select(
        *partition_by, *columns
    )
    sorted_df.write.partitionBy(*partition_by).csv(output_dir, header=True)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``true,pred`` CSV as ``(label, pred)``."""
    schema = StructType([StructField(name, DoubleType()) for name in PREDICTION_HEADER])
    df = spark.read.csv(path, schema, header=True, enforceSchema=False, mode="FAILFAST")
    return df.withColumnRenamed(PREDICTION_HEADER[0], "label")
