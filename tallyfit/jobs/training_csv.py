"""Convert a CSV of rated texts to a numeric training CSV, tracking row lineage although neither has a key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.numbers import is_finite
from tallyfit.functions.text import ascii_terms
from tallyfit.functions.vectors import assemble, quoted
from tallyfit.jobs.term_matrix import expand_term_columns
from tallyfit.operators.ordering import add_preceding_aggregates
from tallyfit.operators.tfidf import Vocabulary
from tallyfit.sources.csv_files import (
    POSITION_COLUMN,
    read_csv_with_positions,
    write_csv,
)
from tallyfit.sources.folders import Folder
from tallyfit.sources.schemas import column_name, require_column_absent
from tallyfit.sources.scratch import checkpoint_dataframe, materialize_scratch_table
from tallyfit.sources.tables import ensure_min_parallelism, write_table
from tallyfit.sources.text_files import read_numbered_parts

# Terms never contain an underscore, so this name cannot collide with a term column.
LABEL_COLUMN = "target_label"
EXPORT_FOLDER = "training"
RECORDS_FOLDER = "records"


def write_training_csv(
    spark: SparkSession,
    csv_path: str,
    n_terms: int,
    output_folder: str,
    text_column: str = "review",
    label_column: str = "rating",
) -> DataFrame:
    """Export the ``tf / df`` scores and the label of each record that has a vocabulary term and a finite label.

    Column names are case-insensitive. The vocabulary is the top ``n_terms`` terms by document frequency across all
    records, including unlabelled ones. ``<output_folder>/training`` contains CSV part files, in source order when
    sorted by file name, with one column per term followed by ``target_label``. ``<output_folder>/records`` contains
    all source records as Parquet, prefixed with their source ``record_no`` and export ``row_no`` (null if not
    exported). Both are 1-based and exclude headers. Returns a DataFrame that reads those records.
    """
    if n_terms < 1:
        raise ValueError(f"a training table needs at least one term, not {n_terms}")
    Folder(spark, output_folder).require_empty()
    records_df = _parse_records(spark, csv_path, text_column, label_column)
    vocabulary = Vocabulary.of(records_df.select("terms"), n_terms)
    terms = vocabulary.terms
    is_labelled = is_finite(F.col("label"))

    # Sort while the rows are still sparse. The checkpoint keeps the sort's sampling pass from recomputing scores.
    vectors_df = checkpoint_dataframe(
        vocabulary.score_vectors(
            records_df.filter(is_labelled).select(POSITION_COLUMN, "label", "terms")
        )
    )
    export_df = expand_term_columns(
        vectors_df.orderBy(POSITION_COLUMN), len(terms), after=["label"]
    ).toDF(*terms, LABEL_COLUMN)
    write_csv(export_df, f"{output_folder}/{EXPORT_FOLDER}")

    has_term = F.arrays_overlap(
        "terms", F.split(F.lit(" ".join(terms)), " ")
    ).eqNullSafe(True)
    flagged_df = records_df.select(
        POSITION_COLUMN, "source", (is_labelled & has_term).alias("exported")
    )
    return write_table(
        _add_row_numbers(flagged_df), f"{output_folder}/{RECORDS_FOLDER}"
    )


def read_training_csv(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the export as ``(row_no, record_no, scores, label)``, matching rows to records by position in the part files."""
    export_path = f"{output_folder}/{EXPORT_FOLDER}"
    columns = spark.read.text(export_path).first()[0].split(",")
    schema = ", ".join(f"{quoted(name)} double" for name in columns)
    parsed_row = F.from_csv(
        "line", schema, {"mode": "FAILFAST", "maxColumns": str(len(columns) + 1)}
    )
    export_df = read_numbered_parts(spark, export_path).select(
        "row_no", F.inline(F.array(parsed_row))
    )
    export_df = export_df.select(
        "row_no",
        assemble(columns[:-1]).alias("scores"),
        F.col(LABEL_COLUMN).alias("label"),
    )
    lineage_df = spark.read.parquet(f"{output_folder}/{RECORDS_FOLDER}").select(
        "row_no", "record_no"
    )
    return lineage_df.join(export_df, "row_no")


def _parse_records(
    spark: SparkSession, csv_path: str, text_column: str, label_column: str
) -> DataFrame:
    """Parse and tokenise the file once. Later passes read only the columns that they need."""
    source_df = ensure_min_parallelism(read_csv_with_positions(spark, csv_path))
    source_schema = source_df.drop(POSITION_COLUMN).schema
    for name in ("record_no", "row_no"):
        require_column_absent(source_schema, name)
    text, label = (
        F.col(quoted(column_name(source_schema, name)))
        for name in (text_column, label_column)
    )
    columns = (
        F.struct(*map(quoted, source_schema.names)),
        label.try_cast("double"),
        ascii_terms(text),
    )
    return materialize_scratch_table(
        source_df.select(POSITION_COLUMN, *columns).toDF(
            POSITION_COLUMN, "source", "label", "terms"
        )
    )


def _add_row_numbers(flagged_df: DataFrame) -> DataFrame:
    counts = {"records_before": F.lit(1), "rows_before": F.col("exported").cast("int")}
    counted_df = add_preceding_aggregates(
        flagged_df.withColumn("file", F.lit(0)), "file", POSITION_COLUMN, counts
    )
    row_no = F.when(F.col("exported"), F.col("rows_before") + 1)
    return counted_df.select(
        (F.col("records_before") + 1).alias("record_no"),
        row_no.alias("row_no"),
        "source.*",
    )
