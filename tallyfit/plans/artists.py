"""Queries over ``artists``: a music catalogue with delimited tags and play counts stored as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.tags import tag_list, parse_tags
from tallyfit.jobs.artist_catalog import (
    load_artist_catalog,
    write_play_ranking,
    write_with_row_ids,
)
from tallyfit.operators import overlap, tags
from tallyfit.operators.integer_sums import compute_integer_moments
from tallyfit.operators.moments import rename_moment_columns
from tallyfit.operators.neighbours import nearest_neighbours
from tallyfit.operators.ranking import get_max_row
from tallyfit.operators.sketches import build_distinct_sketch
from tallyfit.operators.tfidf import rank_distinctive_terms
from tallyfit.plans.inputs import TAGS_COLUMN, read_artists_with_plays, plays
from tallyfit.sources.scratch import new_scratch_path
from tallyfit.sources.tables import (
    get_catalog_table_name,
    read_catalog_table,
    read_table,
)

N_TOP_TAGS = 10
N_TOP_ARTISTS = 10
TAG_VOCABULARY_SIZE = 1000


def most_played_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue entry with the most plays, breaking ties by name descending."""
    artists = read_catalog_table(spark, data_dir, "artists")
    artist_plays = artists.select(
        F.col("artist_mb").alias("artist"), plays().alias("scrobbles")
    )
    return get_max_row(artist_plays, by=["scrobbles", "artist"])


def most_frequent_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent normalised tag."""
    return tags.top_tags(
        read_catalog_table(spark, data_dir, "artists"), TAGS_COLUMN, 1
    ).drop("place")


def top_ten_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent normalised tags."""
    return tags.top_tags(
        read_catalog_table(spark, data_dir, "artists"), TAGS_COLUMN, N_TOP_TAGS
    )


def top_artists_by_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists with a raw tag that exactly matches a normalised top tag.

    Each artist's maximum play count is chosen by string comparison.
    """
    artists = read_catalog_table(spark, data_dir, "artists")
    renamed = artists.withColumnsRenamed(
        {"artist_lastfm": "artist", "scrobbles_lastfm": "scrobbles"}
    )
    return tags.top_entities(
        tags.filter_by_top_tags(renamed, TAGS_COLUMN, N_TOP_TAGS),
        "artist",
        "scrobbles",
        N_TOP_ARTISTS,
    )


def top_artists_by_normalized_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists with a top tag after normalisation, comparing plays numerically."""
    matching_artists = tags.filter_by_top_tags(
        read_artists_with_plays(spark, data_dir),
        TAGS_COLUMN,
        N_TOP_TAGS,
        normalize=True,
    )
    return tags.top_entities(matching_artists, "artist", "plays", N_TOP_ARTISTS)


def most_tagged_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three (artist name, play count) pairs with the most tag occurrences."""
    return tags.top_entities_by_tag_count(
        read_catalog_table(spark, data_dir, "artists"),
        "artist_lastfm",
        "scrobbles_lastfm",
        TAGS_COLUMN,
        3,
    )


def artist_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows into a typed catalog table and read it back."""
    raw_artists = read_table(spark, data_dir, "artists")
    return load_artist_catalog(
        raw_artists,
        get_catalog_table_name("artist_catalog", data_dir),
        new_scratch_path(spark, "artists"),
    )


def artist_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique ID to every row, including duplicates, and materialise so IDs are stable across reads."""
    artists = read_table(spark, data_dir, "artists").select("artist_id", "artist_mb")
    return write_with_row_ids(artists, new_scratch_path(spark, "numbered-artists"))


def artist_play_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artist names by their maximum play count and write the result as files sorted by rank."""
    return write_play_ranking(
        read_artists_with_plays(spark, data_dir), new_scratch_path(spark, "play-chart")
    )


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, distinct artists and distinct spellings per normalised tag."""
    frequencies = tags.compute_tag_frequencies(
        read_table(spark, data_dir, "artists"), "artist_id", TAGS_COLUMN
    )
    return frequencies.withColumnRenamed("n_entities", "n_artists")


def top_artists_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists per tag."""
    artists = read_artists_with_plays(spark, data_dir).dropna(
        subset=["artist", "plays"]
    )
    return tags.top_entities_per_tag(
        artists, "artist", "plays", TAGS_COLUMN, N_TOP_ARTISTS
    )


def top_tags_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent tags per country, with their share of that country's tag occurrences."""
    return tags.top_tags_per_group(
        read_table(spark, data_dir, "artists"), "country", TAGS_COLUMN, 5
    )


def tag_play_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, variance and maximum of play counts per tag, counting each artist once."""
    artists = (
        read_artists_with_plays(spark, data_dir)
        .select("artist_id", "plays", TAGS_COLUMN)
        .dropna()
        .distinct()
    )
    tag_plays = artists.select(
        "plays", F.explode(parse_tags(F.col(TAGS_COLUMN))).alias("tag")
    )
    moments = compute_integer_moments(
        tag_plays, ["tag"], "plays", F.max("plays").alias("max_plays")
    )
    return rename_moment_columns(
        moments.select("tag", "cnt", "mean", "var", "max_plays"),
        "plays",
        count="n_artists",
    )


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar tags for each tag, by Jaccard similarity of their artist sets."""
    artists = (
        read_table(spark, data_dir, "artists")
        .select("artist_id", TAGS_COLUMN)
        .dropna()
        .distinct()
    )
    return overlap.find_related_tags(
        artists.select(parse_tags(F.col(TAGS_COLUMN)).alias("tags")), "tags", 5
    )


def artist_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top three tags by ``tf / df``, among the top 1000 tags by document frequency."""
    artists = read_artists_with_plays(spark, data_dir).dropna(subset="artist")
    corpus = artists.select("artist", tag_list(F.col(TAGS_COLUMN)).alias("terms"))
    ranked = rank_distinctive_terms(corpus, "artist", 3, TAG_VOCABULARY_SIZE)
    return ranked.select("artist", "place", F.col("term").alias("tag"), "score")


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's five nearest neighbours by ``tf / df`` tag vector, with their cosine similarity."""
    corpus = read_artists_with_plays(spark, data_dir).select(
        "artist", tag_list(F.col(TAGS_COLUMN)).alias("terms")
    )
    return nearest_neighbours(corpus, "artist", 5)


def tag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact occurrence count and approximate distinct count of artist names per tag."""
    artists = read_table(spark, data_dir, "artists").dropna(subset="artist_lastfm")
    occurrences = F.count("*")
    approx_distinct = F.hll_sketch_estimate(
        build_distinct_sketch(F.col("artist_lastfm"))
    )
    by_tag = tags.explode_tags(artists, TAGS_COLUMN).groupBy("tag")
    return by_tag.agg(
        occurrences.alias("cnt"), F.least(approx_distinct, occurrences).alias("n_names")
    )
