"""Streaming top-k rankings of tags and terms.

The state store holds all counts and emits those updated by each batch. Counts never decrease, so the new top k
is a subset of the previous top k and the updated rows, and no batch has to rank the full state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.dates import month_start
from tallyfit.functions.numbers import parse_integer
from tallyfit.functions.text import ascii_terms
from tallyfit.operators.ranking import get_max_row, top_k, top_k_per_group
from tallyfit.operators.tags import explode_tags
from tallyfit.operators.tfidf import explode_distinct_terms
from tallyfit.streaming.job import StreamJob


class TopTags(StreamJob):
    """Track the most frequent tags and each tag's most played artist over a stream of catalogue rows."""

    INPUT_SCHEMA = "artist_mb string, tags_lastfm string, scrobbles_lastfm string"

    def __init__(self, spark: SparkSession, folder: str, n_tags: int = 10):
        super().__init__(spark, folder)
        self.n_tags = n_tags
        self._leaders = self._table(
            "leaders",
            "place int, tag string, cnt bigint, top_artist string, top_plays bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        plays = parse_integer(F.col("scrobbles_lastfm"))
        artists = stream.withColumn(
            "entry",
            F.struct(plays.alias("top_plays"), F.col("artist_mb").alias("top_artist")),
        )
        per_tag = explode_tags(artists, "tags_lastfm").groupBy("tag")
        return per_tag.agg(
            F.count("*").alias("cnt"), F.max("entry").alias("best")
        ).select("tag", "cnt", "best.*")

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        order = [F.desc("cnt"), "tag"]
        candidates = (
            self._leaders.read()
            .unionByName(top_k(batch_df, order, self.n_tags))
            .drop("place")
        )
        self._leaders.replace(
            top_k(
                get_max_row(candidates, by=["cnt"], groups=["tag"]), order, self.n_tags
            ),
            batch_name,
        )

    def result(self) -> DataFrame:
        return self._leaders.read()


class MonthlyVocabulary(StreamJob):
    """Track each month's top terms by document frequency. Late reviews update the month they were posted in."""

    INPUT_SCHEMA = "posted_at timestamp_ntz, review string"

    def __init__(self, spark: SparkSession, folder: str, n_terms: int = 100):
        super().__init__(spark, folder)
        self.n_terms = n_terms
        self._leaders = self._table(
            "leaders", "month_start date, place int, term string, doc_freq bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        corpus = stream.dropna(subset="posted_at").select(
            month_start(F.col("posted_at")).alias("month_start"),
            ascii_terms(F.col("review")).alias("terms"),
        )
        return (
            explode_distinct_terms(corpus)
            .groupBy("month_start", "term")
            .agg(F.count("*").alias("doc_freq"))
        )

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        candidates = self._leaders.read().unionByName(self._rank(batch_df))
        latest_counts = candidates.groupBy("month_start", "term").agg(
            F.max("doc_freq").alias("doc_freq")
        )
        self._leaders.replace(self._rank(latest_counts), batch_name)

    def result(self) -> DataFrame:
        return self._leaders.read()

    def _rank(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(
            counts, ["month_start"], [F.desc("doc_freq"), "term"], self.n_terms
        )
