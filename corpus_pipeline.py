"""Five-stage pipeline that builds a training mixture from raw documents using ``tallyfit.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All but the last stage only filter rows and preserve the input schema,
regardless of column names. Every stage processes the full text, accepts nulls in any column and returns an
empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.llm.decontamination import Benchmark
from tallyfit.llm.quality import filter_by_quality
from tallyfit.llm.recipe import training_mixture
from tallyfit.llm.similarity_join import JaccardJoin
from tallyfit.llm.toxicity import ToxicityClassifier
from tallyfit.sources.scratch import materialize_scratch_table
from tallyfit.sources.tables import read_table, ensure_min_parallelism


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows are treated alike."""
    return filter_by_quality(ensure_min_parallelism(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop any document that meets its language's threshold.

    Null texts are scored as empty, and duplicate rows are treated alike. Without toxic examples, nothing is dropped.
    """
    return ToxicityClassifier.fit(
        docs, read_table(spark, sf_dir, "labels")
    ).remove_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. All texts without words form one cluster."""
    return JaccardJoin().drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicate rows are treated alike."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_from(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the default mixture, adding or replacing ``epoch`` and ``n_tokens``.

    Texts without words are excluded, a null language or source is its own group, and duplicate rows are treated alike.
    """
    return training_mixture(docs).select()


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_scratch_table(stage(spark, docs, sf_dir))
    return docs
