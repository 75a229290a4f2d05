"""Tables updated incrementally from batches, without reprocessing earlier input.

Batch ids are supplied by the caller, and batches may arrive in any order. Applying a batch is idempotent per id,
so an interrupted job can recover by opening the same folder and replaying all batches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.functions.dates import to_day
from tallyfit.functions.text import ascii_terms
from tallyfit.operators.joins import broadcast_if_small
from tallyfit.operators.moments import (
    STATE_COLUMNS,
    merge_summaries,
    merge_variances,
    add_running_moments,
)
from tallyfit.operators.ranking import get_max_row
from tallyfit.operators.tfidf import explode_distinct_terms
from tallyfit.sources.batch_table import BatchTable


class CurrentListings:
    """The latest state of every listing, built from a CDC feed with late and duplicate updates.

    Deletes are stored as tombstone rows so that an older, late-arriving update cannot restore a deleted
    listing.
    """

    SCHEMA = """
        listing_id bigint, update_id bigint, host_id bigint, district string, room_type string, price bigint,
        removed boolean, scraped_at timestamp_ntz
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark, folder, self.SCHEMA, combine=self.latest, ordered_by="listing_id"
        )

    def latest(self, updates: DataFrame) -> DataFrame:
        """Return the latest update per listing by ``scraped_at`` (nulls are oldest), breaking ties by ``update_id``."""
        projected_df = updates.select(*self.table.schema.names)
        return get_max_row(
            projected_df, by=["scraped_at", "update_id"], groups=["listing_id"]
        )

    @staticmethod
    def on_offer(listings: DataFrame) -> DataFrame:
        """Filter to active listings, treating a null ``removed`` flag as false."""
        return listings.filter(~F.col("removed").eqNullSafe(True))

    def apply(self, updates: DataFrame, batch_id: str) -> None:
        """Apply a batch of upserts and deletes."""
        self.table.merge(self.latest(updates), batch_id)

    def read(self) -> DataFrame:
        """Return the currently active listings."""
        return self.on_offer(self.table.read()).drop("removed", "scraped_at")


class TermTable:
    """Document frequency and first-seen and last-seen dates for each term."""

    SCHEMA = "term string, doc_freq bigint, first_day date, last_day date"

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(spark, folder, self.SCHEMA, combine=self._per_term)

    def apply(self, reviews: DataFrame, batch_id: str) -> None:
        """Aggregate a batch of reviews by term and merge the result into the table."""
        posted_date = to_day(F.col("posted_at"))
        corpus = reviews.select(
            ascii_terms(F.col("review")).alias("terms"),
            F.lit(1).alias("doc_freq"),
            posted_date.alias("first_day"),
            posted_date.alias("last_day"),
        )
        self.table.merge(self._per_term(explode_distinct_terms(corpus)), batch_id)

    def read(self) -> DataFrame:
        """Return one row per term."""
        return self.table.read()

    @staticmethod
    def _per_term(df: DataFrame) -> DataFrame:
        return df.groupBy("term").agg(
            F.sum("doc_freq").alias("doc_freq"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )


class RunningMarketMoments:
    """Daily and cumulative price moments for each market.

    Each batch rewrites a market's rows from the earliest affected date onwards, so late-arriving states
    update both their own date and all later dates.
    """

    KEYS = ("market", "through_day")
    SCHEMA = """
        market string, through_day date, mean double, var double, cnt bigint,
        running_mean double, running_var double, running_cnt bigint
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(spark, folder, self.SCHEMA, combine=self._newest)

    def apply(self, states: DataFrame, batch_id: str) -> None:
        """Merge a batch of ``(market, emitted_at, mean, var, cnt)`` states into the table."""
        if self.table.has(batch_id):
            return
        dated_df = states.withColumn("through_day", to_day(F.col("emitted_at"))).dropna(
            subset="through_day"
        )
        new_df = merge_variances(dated_df, self.KEYS).withColumn(
            "first_changed", F.col("through_day")
        )
        affected_markets = broadcast_if_small(dated_df.select("market").distinct())
        existing_df = self.table.read(keys=affected_markets).select(
            *self.KEYS, *STATE_COLUMNS
        )
        first_changed = F.min("first_changed").over(Window.partitionBy("market"))
        union_df = new_df.unionByName(existing_df, allowMissingColumns=True).withColumn(
            "first_changed", first_changed
        )
        running_df = add_running_moments(
            merge_summaries(union_df, [*self.KEYS, "first_changed"]),
            ["market"],
            "through_day",
        )
        self.table.merge(
            running_df.filter(F.col("through_day") >= F.col("first_changed")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the cumulative state ``(market, through_day, mean, var, cnt)`` for each day with data."""
        return self.table.read().select(
            *self.KEYS,
            *[F.col(f"running_{name}").alias(name) for name in STATE_COLUMNS],
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per market and day. Counts never decrease, so it has the highest running count."""
        return get_max_row(df, by=["running_cnt"], groups=self.KEYS)
