"""Counts and rankings over a delimited tag column.

The column name is a parameter, so these functions work on any table of tagged entities. Unless stated
otherwise, every occurrence is counted, including duplicate tags within a row and duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyfit.functions.numbers import parse_integer
from tallyfit.functions.tags import (
    SEPARATOR,
    normalize_tag,
    raw_pieces,
    split_raw_tags,
    tag_list,
    parse_tags,
)
from tallyfit.operators.joins import join_null_safe
from tallyfit.operators.ranking import top_k, top_k_per_group


def explode_tags(df: DataFrame, tags_col: str, separator: str = SEPARATOR) -> DataFrame:
    """Replace the delimited column with a normalised ``tag`` column, exploded to one row per occurrence."""
    exploded_df = df.withColumn(
        "_spelling", F.explode(split_raw_tags(F.col(tags_col), separator))
    ).drop(tags_col)
    return exploded_df.withColumn("tag", normalize_tag(F.col("_spelling"))).drop(
        "_spelling"
    )


def count_tags(
    df: DataFrame, tags_col: str, groups: Sequence[str] = (), separator: str = SEPARATOR
) -> DataFrame:
    """Count the occurrences of each tag as ``cnt``, optionally within ``groups``."""
    return (
        explode_tags(df, tags_col, separator)
        .groupBy(*groups, "tag")
        .agg(F.count("*").alias("cnt"))
    )


def top_tags(
    df: DataFrame, tags_col: str, k: int, separator: str = SEPARATOR
) -> DataFrame:
    """Return the ``k`` most frequent tags as ``(place, tag, cnt)``, breaking ties by ascending tag."""
    return top_k(
        count_tags(df, tags_col, separator=separator), [F.desc("cnt"), "tag"], k
    )


def top_tags_per_group(
    df: DataFrame, group_col: str, tags_col: str, k: int, separator: str = SEPARATOR
) -> DataFrame:
    """Return each group's ``k`` most frequent tags, with their fraction of its tag occurrences as ``tag_share``."""
    counts_df = count_tags(df, tags_col, [group_col], separator)
    totals_df = counts_df.groupBy(group_col).agg(F.sum("cnt").alias("_total"))
    top_tags_df = top_k_per_group(counts_df, [group_col], [F.desc("cnt"), "tag"], k)
    share = F.col("cnt") / F.col("_total")
    return (
        join_null_safe(top_tags_df, totals_df, [group_col])
        .withColumn("tag_share", share)
        .drop("_total")
    )


def compute_tag_frequencies(
    df: DataFrame, entity_id_col: str, tags_col: str, separator: str = SEPARATOR
) -> DataFrame:
    """Count each tag's occurrences (``cnt``), distinct entities (``n_entities``) and spellings (``n_spellings``).

    Rows with the same entity ID must be duplicates. Deduplicating first leaves one row per entity, so distinct
    entities can be counted from each row's distinct tags without shuffling every entity-tag pair.
    """
    entities_df = df.groupBy(entity_id_col, tags_col).agg(F.count("*").alias("copies"))
    raw_tags = F.transform(
        split_raw_tags(F.col(tags_col), separator),
        lambda tag: F.struct(tag.alias("text"), F.lit(True).alias("as_written")),
    )
    distinct_tags = F.transform(
        parse_tags(F.col(tags_col), separator),
        lambda tag: F.struct(tag.alias("text"), F.lit(False).alias("as_written")),
    )
    is_raw = F.col("as_written")
    return (
        entities_df.select("copies", F.inline(F.concat(raw_tags, distinct_tags)))
        .groupBy("text", "as_written")
        .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_entities"))
        .groupBy(
            F.when(is_raw, normalize_tag(F.col("text")))
            .otherwise(F.col("text"))
            .alias("tag")
        )
        .agg(
            F.sum(F.when(is_raw, F.col("n_rows"))).alias("cnt"),
            F.sum(F.when(~is_raw, F.col("n_entities"))).alias("n_entities"),
            F.count_if(is_raw).alias("n_spellings"),
        )
    )


def filter_by_top_tags(
    df: DataFrame,
    tags_col: str,
    n_tags: int,
    normalize: bool = False,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Return the rows that contain any of the ``n_tags`` most frequent tags.

    Top tags are always normalised. By default they are compared with each row's raw tags, so ``Rock`` and
    a whitespace-padded ``rock`` do not match; set ``normalize`` to normalise both sides. A scalar subquery
    sends the top tags to every task as one small array, so the filter needs no explode or shuffle.
    """
    top_tags_array = (
        top_tags(df, tags_col, n_tags, separator).agg(F.collect_list("tag")).scalar()
    )
    row_tags = (tag_list if normalize else raw_pieces)(F.col(tags_col), separator)
    return df.filter(F.arrays_overlap(row_tags, top_tags_array))


def top_entities(df: DataFrame, entity_col: str, measure_col: str, k: int) -> DataFrame:
    """Return the top ``k`` entities by measure as ``(place, <entity_col>, <measure_col>)``, nulls last.

    Each entity's maximum uses the measure column's own type, so strings compare lexicographically
    (``"900" > "1000"``). Entities are then ranked numerically by that maximum.
    """
    max_df = df.groupBy(entity_col).agg(F.max(measure_col).alias(measure_col))
    is_string = isinstance(df.schema[measure_col].dataType, StringType)
    numeric_measure = (
        parse_integer(F.col(measure_col)) if is_string else F.col(measure_col)
    )
    return top_k(
        max_df, [numeric_measure.desc_nulls_last(), F.asc_nulls_last(entity_col)], k
    )


def top_entities_per_tag(
    df: DataFrame,
    entity_col: str,
    measure_col: str,
    tags_col: str,
    k: int,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Return the top ``k`` entities per tag, ranked by their maximum measure over rows with that tag."""
    max_df = (
        explode_tags(df, tags_col, separator)
        .groupBy("tag", entity_col)
        .agg(F.max(measure_col).alias(measure_col))
    )
    return top_k_per_group(max_df, ["tag"], [F.desc(measure_col), entity_col], k)


def count_tags_per_key(
    df: DataFrame, keys: Sequence[str], tags_col: str, separator: str = SEPARATOR
) -> DataFrame:
    """Count tag occurrences per key as ``tag_cnt`` without exploding rows. Keys with no tags are omitted."""
    tag_count = F.sum(F.array_size(split_raw_tags(F.col(tags_col), separator))).alias(
        "tag_cnt"
    )
    return df.groupBy(*keys).agg(tag_count).filter(F.col("tag_cnt") > 0)


def top_entities_by_tag_count(
    df: DataFrame,
    entity_col: str,
    measure_col: str,
    tags_col: str,
    k: int,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Return the ``k`` entity-measure pairs with the most tag occurrences (``tag_cnt``)."""
    counts_df = count_tags_per_key(df, [entity_col, measure_col], tags_col, separator)
    return top_k(
        counts_df,
        [
            F.desc("tag_cnt"),
            F.desc_nulls_last(measure_col),
            F.asc_nulls_last(entity_col),
        ],
        k,
    )
