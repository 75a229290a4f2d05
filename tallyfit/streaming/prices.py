"""Price statistics over the listings change feed, which can contain late and duplicate records."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.dates import to_day
from tallyfit.jobs.incremental import CurrentListings
from tallyfit.operators.integer_sums import (
    SUMS_SCHEMA,
    add_sums,
    compute_integer_sums,
    compute_moments_from_sums,
)
from tallyfit.operators.joins import broadcast_if_small
from tallyfit.operators.moments import rename_moment_columns
from tallyfit.sources.scratch import checkpoint_dataframe
from tallyfit.streaming.job import StreamJob, deduplicate_stream


class HostPriceMoments(StreamJob):
    """Track the running count, mean and variance over each host's full price history."""

    INPUT_SCHEMA = "update_id bigint, host_id bigint, price bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hosts = self._table(
            "hosts",
            f"host_id bigint, {SUMS_SCHEMA}",
            partial(add_sums, keys=["host_id"]),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("update_id", "host_id", "price").dropna(subset="price")
        )

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        self._hosts.merge(
            compute_integer_sums(batch_df, ["host_id"], "price"), batch_name
        )

    def result(self) -> DataFrame:
        return rename_moment_columns(
            compute_moments_from_sums(self._hosts.read()).select(
                "host_id", "cnt", "mean", "var"
            ),
            "price",
        )


class DailyPriceWindows(StreamJob):
    """Track price moments per scrape day and district. Late updates are excluded, counted and stored separately.

    Lateness is determined from each update's ``scraped_at`` and ``received_at``. A watermark would make it
    depend on batch boundaries and arrival order.
    """

    INPUT_SCHEMA = """
        update_id bigint, district string, price bigint, scraped_at timestamp_ntz, received_at timestamp_ntz
    """
    KEYS = ("scrape_day", "district", "is_late")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, folder)
        self.allowed_delay = allowed_delay
        schema = f"scrape_day date, district string, is_late boolean, {SUMS_SCHEMA}"
        self._days = self._table("days", schema, partial(add_sums, keys=self.KEYS))
        self._late = self._table("late_updates", self.INPUT_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        updates = deduplicate_stream(
            stream.select(*self._late.schema.names).dropna(
                subset=["price", "scraped_at"]
            )
        )
        is_late = F.col("received_at") > F.col("scraped_at") + F.lit(self.allowed_delay)
        return updates.withColumns(
            {"scrape_day": to_day(F.col("scraped_at")), "is_late": is_late}
        )

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        updates = checkpoint_dataframe(batch_df)
        self._late.merge(updates.filter("is_late"), batch_name)
        self._days.merge(compute_integer_sums(updates, self.KEYS, "price"), batch_name)

    def result(self) -> DataFrame:
        is_late = F.col("is_late")
        return (
            compute_moments_from_sums(self._days.read())
            .groupBy("scrape_day", "district")
            .agg(
                F.sum(F.when(~is_late, F.col("cnt")).otherwise(0)).alias("cnt"),
                F.sum(F.when(is_late, F.col("cnt")).otherwise(0)).alias("n_late"),
                F.max(F.when(~is_late, F.col("mean"))).alias("mean_price"),
                F.max(F.when(~is_late, F.col("var"))).alias("var_price"),
            )
        )

    def late_updates(self) -> DataFrame:
        """Return the deduplicated late updates."""
        return self._late.read()


class CurrentPriceMoments(StreamJob):
    """Track the mean and variance of active listing prices per district and room type.

    When a listing changes, its old price is retracted from its previous group and its new price is added. The
    sums are exact, so no rounding error accumulates, and each batch upserts only the listings it contains.
    Listings are sorted by id, so a small batch also reads only the pages that contain those ids.
    """

    INPUT_SCHEMA = CurrentListings.SCHEMA
    KEYS = ("district", "room_type")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._groups = self._table(
            "groups", f"district string, room_type string, {SUMS_SCHEMA}", self._net
        )
        self._listings = CurrentListings(spark, f"{folder}/listings")
        self._tracked(self._listings.table)

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        listings = self._listings
        updates = broadcast_if_small(listings.latest(batch_df))
        before_df = checkpoint_dataframe(
            listings.table.read(keys=updates.select("listing_id"))
        )
        after_df = listings.latest(before_df.unionByName(updates))
        deltas = after_df.withColumn("sign", F.lit(1)).unionByName(
            before_df.withColumn("sign", F.lit(-1))
        )
        # Commit the aggregates first: their deltas are relative to the listings as they were before this batch.
        self._groups.merge(
            compute_integer_sums(
                listings.on_offer(deltas), self.KEYS, "price", F.col("sign")
            ),
            batch_name,
        )
        listings.table.merge(updates, batch_name)

    def result(self) -> DataFrame:
        moments_df = compute_moments_from_sums(self._groups.read()).select(
            *self.KEYS, "cnt", "mean", "var"
        )
        return rename_moment_columns(moments_df, "price", count="n_listings")

    def _net(self, sums: DataFrame) -> DataFrame:
        return add_sums(sums, self.KEYS).filter(F.col("cnt") > 0)
