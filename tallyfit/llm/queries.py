"""Predefined corpus queries over a directory's ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.llm.decontamination import Benchmark
from tallyfit.llm.language_id import LanguageIdentifier
from tallyfit.llm.language_model import LanguageModel
from tallyfit.llm.license_templates import FAMILY_NAME_TEMPLATES
from tallyfit.llm.licenses import scan_licenses
from tallyfit.llm.quality import BASE_RULES, assess_quality
from tallyfit.llm.recipe import source_to_domain, training_mixture
from tallyfit.llm.similarity_join import JaccardJoin
from tallyfit.llm.site_templates import extract_main_text
from tallyfit.llm.token_counts import count_tokens
from tallyfit.llm.toxicity import ToxicityClassifier
from tallyfit.sources.tables import read_table, ensure_min_parallelism

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context limit. Uses a tokenizer in $TOKENIZER_DIR."""
    counts = count_tokens(
        _documents(spark, data_dir),
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and the quality rules it fails."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return assess_quality(_documents(spark, data_dir)).select(
        "doc_id", *count_cols, base_failed, "kept", failed_rules
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and hidden Markov models trained on 6 of 7 folds."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(2, n_folds=7)
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count, closest item and its distance in words."""
    results = Benchmark(read_table(spark, data_dir, "benchmark")).find_in(
        _documents(spark, data_dir)
    )
    n_items = F.size("matches")
    closest = F.get("matches", 0)
    return results.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.cast("bigint").alias("n_items"),
        closest["item_id"].alias("closest_item"),
        closest["distance"].alias("distance"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and count the blocks that belong to its site's template."""
    texts = extract_main_text(
        ensure_min_parallelism(read_table(spark, data_dir, "pages"))
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matches (word 5-gram Jaccard >= 0.8)."""
    return JaccardJoin().classes(_documents(spark, data_dir))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch in the training mixture."""
    selected = training_mixture(_documents(spark, data_dir)).select()
    return selected.select(
        "doc_id",
        source_to_domain("source").alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of MIT, Apache or GPL mentions in each document, and the labels of all its notices."""
    family_matches = F.filter(
        "licenses",
        lambda match: match["template"].isin(
            [family.name for family in FAMILY_NAME_TEMPLATES]
        ),
    )
    return scan_licenses(_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches["first_word"]).alias("first_word"),
        F.array_max(family_matches["first_word"]).alias("last_word"),
        _join_distinct_labels(family_matches["label"]).alias("base_labels"),
        _join_distinct_labels(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using classifiers trained on 2 of 3 folds."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(1, n_folds=3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "margin",
        "ambiguous",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 4 of 5 label folds and compare each document's toxicity score to 0.5 and its language's threshold."""
    docs = _documents(spark, data_dir)
    held_out = _in_fold(0, n_folds=5)
    scored = ToxicityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).classify(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by CRC32 of the document ID, so any engine can reproduce it. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
