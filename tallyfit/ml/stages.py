"""Feature assembly and the estimator chained into one model that scores raw columns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tallyfit.ml.estimator import DescentRegression
from tallyfit.sources.schemas import require_numeric_columns


def fit_on_columns(
    table: DataFrame, columns: Sequence[str], estimator: DescentRegression
) -> PipelineModel:
    """Fit a model that assembles ``columns`` into vectors and scores them, skipping rows that lack one.

    The whole chain is checked against the table's schema before any data is read.
    """
    assembler = VectorAssembler(
        inputCols=list(columns),
        outputCol=estimator.getFeaturesCol(),
        handleInvalid="skip",
    )
    require_numeric_columns(table.schema, columns)
    estimator.transformSchema(assembler.transform(table).schema)
    return Pipeline(stages=[assembler, estimator]).fit(table)
