"""Price statistics over the ``listing_updates`` change feed and the collectors' aggregates in ``price_states``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.dates import month_start
from tallyfit.jobs.incremental import CurrentListings, RunningMarketMoments
from tallyfit.operators.integer_sums import (
    compute_integer_moments,
    compute_integer_sums,
    add_z_scores,
)
from tallyfit.operators.moments import (
    merge_means,
    merge_variances,
    rename_moment_columns,
    rollup_moments,
    append_total_row,
)
from tallyfit.operators.sketches import approx_percentiles
from tallyfit.plans.inputs import read_distinct_updates, read_market_states
from tallyfit.sources.scratch import new_scratch_path
from tallyfit.sources.state_files import read_states, write_states
from tallyfit.sources.tables import read_table
from tallyfit.streaming.replay import apply_in_batches

OUTLIER_Z_THRESHOLD = 3
PERCENTILES = (25, 50, 75, 90, 99)


def feed_price_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of all prices in the change feed."""
    return feed_price_variance(spark, data_dir).drop("var_price")


def feed_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, population variance and count of all prices in the change feed."""
    return rename_moment_columns(
        compute_integer_moments(
            read_distinct_updates(spark, data_dir, "price"), [], "price"
        ),
        "price",
    )


def monthly_collector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' means and counts by the month they were emitted."""
    states = read_market_states(spark, data_dir).withColumn(
        "month_start", month_start(F.col("emitted_at"))
    )
    return rename_moment_columns(merge_means(states, ["month_start"]), "price")


def merge_state_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collectors' states in the file jobs' text format, then read and merge them into one state."""
    states_dir = new_scratch_path(spark, "states-lines")
    write_states(read_market_states(spark, data_dir), states_dir)
    return rename_moment_columns(
        merge_variances(read_states(spark, states_dir)), "price"
    )


def merge_mean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' means and counts per market and overall."""
    market_stats = merge_means(read_market_states(spark, data_dir), ["market"])
    return rename_moment_columns(append_total_row(market_stats, merge_means), "price")


def merge_variance_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' means, variances and counts per market and overall."""
    market_stats = merge_variances(read_market_states(spark, data_dir), ["market"])
    return rename_moment_columns(
        append_total_row(market_stats, merge_variances), "price"
    )


def price_states_running_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the states in batches and return the stored cumulative moments per market and day."""
    table = RunningMarketMoments(spark, new_scratch_path(spark, "market-moments"))
    apply_in_batches(table.apply, read_market_states(spark, data_dir), "state_id")
    return rename_moment_columns(table.read(), "price")


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed in batches and return the stored table of active listings."""
    listings = CurrentListings(spark, new_scratch_path(spark, "current-listings"))
    apply_in_batches(
        listings.apply, read_table(spark, data_dir, "listing_updates"), "update_id"
    )
    return listings.read()


def price_moments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up price moments and null price counts by neighbourhood, by district and overall."""
    rollup_cols = ["district", "neighbourhood"]
    rolled_up = rollup_moments(
        read_distinct_updates(spark, data_dir, *rollup_cols, "price"),
        rollup_cols,
        "price",
    )
    return rename_moment_columns(
        rolled_up.select("depth", *rollup_cols, "cnt", "n_missing", "mean", "var"),
        "price",
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates priced more than three standard deviations from the mean for their district and room type."""
    group_cols = ["district", "room_type"]
    sums = compute_integer_sums(
        read_distinct_updates(spark, data_dir, *group_cols, "price"),
        group_cols,
        "price",
    )
    scored = add_z_scores(
        read_table(spark, data_dir, "listing_updates"), sums, group_cols, "price"
    )
    # Round before comparing so floating-point error cannot push a z-score of exactly 3 over the threshold.
    outliers = scored.filter(F.rint(F.abs("z_score") * 1e6) > OUTLIER_Z_THRESHOLD * 1e6)
    return outliers.select("update_id", "listing_id", "price", "z_score").distinct()


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and tail percentiles per district, alongside the exact but outlier-sensitive mean."""
    updates = read_distinct_updates(spark, data_dir, "district", "price")
    percentiles = approx_percentiles(updates, ["district"], "price", PERCENTILES)
    return rename_moment_columns(percentiles, "price").withColumnRenamed(
        "value_at", "price_at"
    )
