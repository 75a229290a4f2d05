"""Build and write a document-term matrix of ``tf / df`` scores in wide or sparse format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.text import ascii_terms
from tallyfit.functions.vectors import quoted
from tallyfit.operators.tfidf import Vocabulary, build_vocabulary
from tallyfit.sources.csv_files import read_csv_as_text
from tallyfit.sources.folders import Folder
from tallyfit.sources.schemas import column_name
from tallyfit.sources.scratch import checkpoint_dataframe
from tallyfit.sources.tables import write_table

# Terms never contain an underscore, so this name cannot collide with a term column.
FALLBACK_KEY = "doc_id"
# The key is cast to the first of these types that fits all its values.
KEY_TYPES = ("int", "bigint", "double", "string")


def term_matrix(
    corpus_df: DataFrame, key: str, n_terms: int, keep_id: bool = True
) -> DataFrame:
    """Return one row per document containing a vocabulary term, sorted by key, with one column per term.

    Columns are named after their terms, ordered by descending document frequency, and are 0 for absent terms.
    The key comes first, or is omitted if ``keep_id`` is false. If its name collides with a term, such as ``id``,
    it is renamed to ``doc_id``. Above a few thousand terms, ``write_term_vectors`` is much faster.
    """
    if n_terms < 1:
        raise ValueError(f"a matrix needs at least one term, not {n_terms}")
    vocabulary = Vocabulary.of(corpus_df, n_terms)
    terms = vocabulary.terms
    # Sort while the rows are still sparse. The checkpoint keeps the sort's sampling pass from recomputing scores.
    vectors_df = checkpoint_dataframe(
        vocabulary.score_vectors(
            corpus_df.select(F.col(quoted(key)).alias("key"), "terms")
        )
    )
    sorted_df = vectors_df.orderBy("key")
    if not keep_id:
        return expand_term_columns(sorted_df, len(terms)).toDF(*terms)
    return expand_term_columns(sorted_df, len(terms), before=["key"]).toDF(
        FALLBACK_KEY if key.lower() in terms else key, *terms
    )


def expand_term_columns(
    vectors_df: DataFrame,
    n_terms: int,
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> DataFrame:
    """Expand ``term_numbers`` and ``scores`` into one column per term, between the ``before`` and ``after`` columns."""
    dense_df = vectors_df.select(
        *before,
        *after,
        _to_dense(F.col("term_numbers"), F.col("scores")).alias("dense"),
    )
    return dense_df.selectExpr(
        *before,
        *[f"coalesce(get(dense, {index}), 0)" for index in range(n_terms)],
        *after,
    )


def _to_dense(term_indices: Column, scores: Column) -> Column:
    """Convert sparse scores to a zero-filled dense array that ends at the last term index present."""

    def pad_score(term_index: Column, i: Column) -> Column:
        gap = term_index - F.coalesce(F.get(term_indices, i - 1) + 1, F.lit(0))
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(scores[i]))

    return F.flatten(F.transform(term_indices, pad_score))


def write_term_matrix(
    spark: SparkSession,
    csv_path: str,
    n_terms: int,
    output_folder: str,
    text_column: str = "review",
    key: str | None = None,
    keep_id: bool = True,
) -> DataFrame:
    """Write the document-term matrix of a CSV's ``text_column`` as Parquet and return a DataFrame that reads it.

    Column names are case-insensitive. The CSV is parsed and tokenised once, in parallel even if it is a
    single file, and the key type is inferred in the same pass. ``key`` defaults to the ``doc_id`` column.
    If that column is missing, IDs are generated and the rows are written to ``<output_folder>_documents``,
    so that each matrix row can be traced to its source text.
    """
    output = Folder(spark, output_folder)
    output.require_empty()
    source_df = read_csv_as_text(spark, csv_path)
    text = F.col(quoted(column_name(source_df.schema, text_column)))
    if key is None and FALLBACK_KEY not in map(str.lower, source_df.columns):
        keyed_df = source_df.select(
            F.monotonically_increasing_id().alias(FALLBACK_KEY), "*"
        )
        source_df = write_table(keyed_df, f"{output.path}_documents")
    key = column_name(source_df.schema, key or FALLBACK_KEY)

    ids = F.col(quoted(key))
    observation = Observation()
    cast_failures = [
        (F.count(ids) - F.count(ids.try_cast(dtype))).alias(dtype)
        for dtype in KEY_TYPES
    ]
    corpus_df = checkpoint_dataframe(
        source_df.select(ids, ascii_terms(text).alias("terms")).observe(
            observation, *cast_failures
        )
    )
    if dict(source_df.dtypes)[key] == "string":
        corpus_df = corpus_df.withColumn(
            key,
            ids.cast(next(dtype for dtype in KEY_TYPES if not observation.get[dtype])),
        )
    return write_table(term_matrix(corpus_df, key, n_terms, keep_id), output_folder)


def write_term_vectors(
    corpus_df: DataFrame, n_terms: int, output_folder: str
) -> DataFrame:
    """Write the matrix in sparse format, for vocabularies too large for one column per term.

    Writes each term's index and document frequency to ``<output_folder>/vocabulary``, and each document's
    ``term_numbers`` and ``scores`` to ``<output_folder>/vectors``. Returns a DataFrame that reads the vectors.
    """
    vocabulary = Vocabulary(
        write_table(build_vocabulary(corpus_df, n_terms), f"{output_folder}/vocabulary")
    )
    return write_table(vocabulary.score_vectors(corpus_df), f"{output_folder}/vectors")
