"""Build tables from raw artist rows: a typed catalog, rows with stable ids, and a play count ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.functions.numbers import parse_integer
from tallyfit.functions.tags import parse_tags
from tallyfit.operators.ordering import number_rows
from tallyfit.sources.batch_table import BatchTable
from tallyfit.sources.schemas import require_columns
from tallyfit.sources.tables import register_table, write_table

RAW_SCHEMA = "artist_id bigint, artist_lastfm string, scrobbles_lastfm string, tags_lastfm string"
CATALOG_SCHEMA = "artist_id bigint, artist string, plays bigint, plays_state string, tag_list array<string>"


def parse_artists(raw_df: DataFrame) -> DataFrame:
    """Deduplicate artist rows and derive numeric ``plays``, its parse status and a normalised ``tag_list``."""
    require_columns(raw_df.schema, RAW_SCHEMA)
    scrobbles = F.col("scrobbles_lastfm")
    plays_state = (
        F.when(F.col("plays").isNotNull(), "ok")
        .when(scrobbles.isNull() | (scrobbles == ""), "missing")
        .otherwise("malformed")
    )
    tags = F.array_remove(parse_tags(F.coalesce("tags_lastfm", F.lit(""))), "")
    return (
        raw_df.select("artist_id", "artist_lastfm", "scrobbles_lastfm", "tags_lastfm")
        .distinct()
        .withColumn("plays", parse_integer(scrobbles))
        .select(
            "artist_id",
            F.nullif(F.col("artist_lastfm"), F.lit("")).alias("artist"),
            "plays",
            plays_state.alias("plays_state"),
            tags.alias("tag_list"),
        )
    )


def load_artist_catalog(raw_df: DataFrame, table_name: str, folder: str) -> DataFrame:
    """Write the parsed artists as a new version under ``folder``, register it as ``table_name`` and return the table.

    Readers of the table see the previous version until the new one is complete.
    """
    catalog_table = BatchTable(raw_df.sparkSession, folder, CATALOG_SCHEMA)
    catalog_table.replace(parse_artists(raw_df))
    (location,) = catalog_table.current_folders()
    return register_table(raw_df.sparkSession, table_name, location)


def write_with_row_ids(df: DataFrame, folder: str) -> DataFrame:
    """Assign a unique ``row_id`` to every row, including duplicates, then write the rows and read them back.

    The ids depend on the input partitioning, so they must be materialized to stay stable across reads.
    """
    return write_table(
        df.select(F.monotonically_increasing_id().alias("row_id"), "*"), folder
    )


def write_play_ranking(df: DataFrame, folder: str) -> DataFrame:
    """Rank the artist names in ``(artist_id, artist, plays)`` rows by their maximum play count.

    Writes ``(artist, place, plays, n_entries)``. Reading the part files in name order yields rows in rank order.
    """
    valid_df = df.filter(F.col("plays").isNotNull() & (F.col("artist") != ""))
    stats_df = valid_df.groupBy("artist").agg(
        F.max("plays").alias("plays"), F.count_distinct("artist_id").alias("n_entries")
    )
    ranked_df = number_rows(stats_df, [F.desc("plays"), "artist"], "place")
    return write_table(
        ranked_df.select("artist", "place", "plays", "n_entries"), folder
    )
