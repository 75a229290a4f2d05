"""Score streaming records with a saved vocabulary or a trained linear model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.dates import is_before
from tallyfit.functions.text import ascii_terms
from tallyfit.ml.estimator import DescentRegressionModel
from tallyfit.ml.features import flag_invalid_rows
from tallyfit.operators.tfidf import Vocabulary
from tallyfit.streaming.job import StreamJob


class FrozenVocabularyScores(StreamJob):
    """Compute ``tf / df`` scores for new reviews using a saved vocabulary, without updating it.

    Reviews posted before the ``frozen_on`` date belong to the vocabulary's training period and are not scored,
    regardless of when they arrive. Reviews with a null ``posted_at`` are treated as new.
    """

    INPUT_SCHEMA = "review_id bigint, posted_at timestamp_ntz, review string"

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary_path: str, frozen_on: str
    ):
        super().__init__(spark, folder)
        self._frozen_on = frozen_on
        self._vocabulary = Vocabulary(spark.read.parquet(vocabulary_path))
        self._scores = self._table(
            "scores", "review_id bigint, term string, tf_idf double"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_before(F.col("posted_at"), self._frozen_on))

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        corpus = batch_df.select(
            "review_id", ascii_terms(F.col("review")).alias("terms")
        )
        self._scores.merge(self._vocabulary.score_terms(corpus), batch_name)

    def result(self) -> DataFrame:
        return self._scores.read()


class ModelScoring(StreamJob):
    """Generate one prediction per incoming point. Points with invalid features go to a quarantine table."""

    INPUT_SCHEMA = "point_id bigint, site_id bigint, x array<double>"

    def __init__(self, spark: SparkSession, folder: str, model: DescentRegressionModel):
        super().__init__(spark, folder)
        self._model = model.copy().setParams(
            featuresCol="x", predictionCol="pred", handleInvalid="skip"
        )
        self._predictions = self._table(
            "predictions", "point_id bigint, site_id bigint, pred double"
        )
        self._quarantine = self._table(
            "quarantine", f"{self.INPUT_SCHEMA}, reason string"
        )

    def publish(self, batch_df: DataFrame, batch_name: str) -> None:
        flagged_df = flag_invalid_rows(batch_df, "x", len(self._model.coefficients))
        self._quarantine.merge(
            flagged_df.filter(F.col("reason").isNotNull()), batch_name
        )
        self._predictions.merge(self._model.transform(batch_df), batch_name)

    def result(self) -> DataFrame:
        return self._predictions.read()

    def quarantined(self) -> DataFrame:
        """Return the points that could not be scored, with the rejection reason."""
        return self._quarantine.read()
