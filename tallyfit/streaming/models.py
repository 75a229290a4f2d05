"""Monitor and retrain linear models from streams of predictions and labelled points."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.errors import DivergedError
from tallyfit.functions.dates import month_start, week_start
from tallyfit.functions.numbers import is_finite
from tallyfit.ml.descent import Schedule
from tallyfit.ml.grouped import (
    fit_per_group,
    group_products,
    cumulative_products,
    unpack_weights,
)
from tallyfit.ml.losses import loss_columns
from tallyfit.operators.integer_sums import add_sums
from tallyfit.operators.moments import build_moment_aggregates
from tallyfit.sources.scratch import checkpoint_dataframe
from tallyfit.streaming.job import StreamJob, deduplicate_stream


class LossMonitor(StreamJob):
    """Track weekly loss metrics per scorer against a ``(row_id, label)`` table to detect model drift."""

    INPUT_SCHEMA = "score_id bigint, scorer string, row_id bigint, pred double, scored_at timestamp_ntz"
    KEYS = ("scorer", "week_start")

    def __init__(self, spark: SparkSession, folder: str, labels: DataFrame):
        super().__init__(spark, folder)
        self._labels = labels.select("row_id", "label").dropna()
        schema = "scorer string, week_start date, n_scores bigint, squared_error double"
        self._weeks = self._table("weeks", schema, partial(add_sums, keys=self.KEYS))

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(is_finite(F.col("pred")) & F.col("row_id").isNotNull())
        week = week_start(F.col("scored_at")).alias("week_start")
        return deduplicate_stream(
            valid_df.select("score_id", "scorer", "row_id", "pred", week)
        )

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        # Pre-aggregate scores by row_id so that a hot key cannot skew the join with the labels.
        # The checkpoint forces Spark to evaluate the stateful batch even if the label table is empty.
        moments_df = checkpoint_dataframe(
            batch_df.groupBy(*self.KEYS, "row_id").agg(*build_moment_aggregates("pred"))
        )
        squared_error = F.col("cnt") * (
            F.col("var") + (F.col("mean") - F.col("label")) ** 2
        )
        per_week = moments_df.join(self._labels, "row_id").groupBy(*self.KEYS)
        self._weeks.merge(
            per_week.agg(
                F.sum("cnt").alias("n_scores"),
                F.sum(squared_error).alias("squared_error"),
            ),
            batch_name,
        )

    def result(self) -> DataFrame:
        losses = loss_columns(F.col("squared_error"), F.col("n_scores"))
        return self._weeks.read().select(*self.KEYS, "n_scores", *losses)


class MonthlyRefit(StreamJob):
    """Train one model per month on all points observed up to and including that month.

    The state is one Gram matrix per month. A late point updates its own month's matrix, and the models for
    that month and all later months are refitted from the matrices without rereading the training data.
    """

    INPUT_SCHEMA = "observed_at timestamp_ntz, x array<double>, y double"

    def __init__(
        self, spark: SparkSession, folder: str, width: int, schedule: Schedule
    ):
        super().__init__(spark, folder)
        self.width = width
        self.schedule = schedule
        self._months = self._table(
            "months", "month_start date, products array<array<double>>", self._newest
        )
        self._models = self._table(
            "models", "month_start date, n_rows bigint, weights array<double>"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        points = stream.dropna(subset="observed_at").withColumn(
            "month_start", month_start(F.col("observed_at"))
        )
        return group_products(points, ["month_start"], "x", "y", self.width)

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        self._months.merge(batch_df, batch_name)
        cumulative_df = cumulative_products(
            self._months.read(), "month_start", self.width
        )
        models = checkpoint_dataframe(
            fit_per_group(cumulative_df, self.width, self.schedule)
        )
        diverged = models.filter(F.col("weights").isNull()).first()
        if diverged:
            raise DivergedError(
                f"the weights for {diverged.month_start} are not finite; lower the learning rate"
            )
        self._models.replace(models, batch_name)

    def result(self) -> DataFrame:
        return unpack_weights(self._models.read(), self.width)

    @staticmethod
    def _newest(matrices: DataFrame) -> DataFrame:
        """Return the latest matrix per month, using the row count at ``[0][0]``, which never decreases."""
        return matrices.groupBy("month_start").agg(
            F.max_by("products", F.col("products")[0][0]).alias("products")
        )
