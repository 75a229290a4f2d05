"""Gradient-descent linear regression as a Spark ML estimator and model."""

import re
from collections.abc import Sequence
from typing import Any, NamedTuple, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import Vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasHandleInvalid,
    HasLabelCol,
    HasPredictionCol,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyfit.errors import NoTrainingRowsError, SchemaError, InvalidRowsError
from tallyfit.ml.descent import Schedule, run_gradient_descent
from tallyfit.ml.features import (
    Features,
    most_common_width,
    require_features,
    training_rows,
)
from tallyfit.ml.objectives import open_objective
from tallyfit.sources.schemas import require_column_absent, require_numeric_columns
from tallyfit.sources.tables import create_local_dataframe

DEFAULT_ITERS = 100
DEFAULT_LEARNING_RATE = 0.1
# Subdirectory of a saved model that stores its weights as a single Parquet row.
WEIGHTS_FOLDER = "vectors"


class TrainingSummary(NamedTuple):
    """Row counts, step count and convergence status of a training run."""

    n_rows: int
    n_skipped: int
    n_steps: int
    converged: bool


class _DescentParams(
    HasFeaturesCol, HasLabelCol, HasPredictionCol, HasHandleInvalid, HasTol
):
    iters = Param(
        Params._dummy(),
        "iters",
        "last iteration; iters + 1 steps are taken",
        TypeConverters.toInt,
    )
    lr = Param(Params._dummy(), "lr", "learning rate", TypeConverters.toFloat)
    numFeatures = Param(
        Params._dummy(),
        "numFeatures",
        "vector length; found from the data if unset",
        TypeConverters.toInt,
    )
    maxFeatures = Param(
        Params._dummy(),
        "maxFeatures",
        "longest vector to train on; tasks need 16 bytes each",
        TypeConverters.toInt,
    )
    handleInvalid = Param(
        Params._dummy(),
        "handleInvalid",
        "for unusable rows: 'error', 'skip', or 'keep', which scores them as null and skips them in training",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            iters=DEFAULT_ITERS,
            lr=DEFAULT_LEARNING_RATE,
            maxFeatures=2**24,
            handleInvalid="error",
        )

    def getIters(self) -> int:
        """Return the zero-based index of the last iteration."""
        return self.getOrDefault(self.iters)

    def getLearningRate(self) -> float:
        """Return the learning rate."""
        return self.getOrDefault(self.lr)

    def getHandleInvalid(self) -> str:
        """Return the strategy for handling invalid rows."""
        strategy = self.getOrDefault(self.handleInvalid)
        if strategy not in ("error", "skip", "keep"):
            raise ValueError(
                f"handleInvalid must be 'error', 'skip' or 'keep', not {strategy!r}"
            )
        return strategy

    def setParams(self, **params: Any) -> Self:
        """Set any parameters by name."""
        return self._set(**params)

    def setFeaturesCol(self, value: str) -> Self:
        """Set the features column name."""
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str) -> Self:
        """Set the label column name."""
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str) -> Self:
        """Set the prediction column name."""
        return self._set(predictionCol=value)

    def setHandleInvalid(self, value: str) -> Self:
        """Set the strategy for handling invalid rows."""
        return self._set(handleInvalid=value)

    def transformSchema(self, schema: StructType) -> StructType:
        """Validate the input schema without reading data, and return the output schema."""
        require_features(schema, self.getFeaturesCol())
        require_column_absent(schema, self.getPredictionCol())
        return StructType([*schema, StructField(self.getPredictionCol(), DoubleType())])


class DescentRegression(
    Estimator, _DescentParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits ``intercept + dot(x, w)`` with ``iters + 1`` steps of full-batch gradient descent from zero weights.

    Features may be numeric arrays, ML vectors or ``sparse_vector`` structs. With up to 1024 features, training
    scans the data once regardless of the number of steps; wider data is cached and scanned once per step.
    Setting ``tol`` enables early stopping after the first step in which no weight changes by more than ``tol``.
    """

    def __init__(self, **params: Any):
        super().__init__()
        self._set(**params)

    def setIters(self, value: int) -> Self:
        """Set the zero-based index of the last iteration."""
        return self._set(iters=value)

    def setLearningRate(self, value: float) -> Self:
        """Set the learning rate."""
        return self._set(lr=value)

    def transformSchema(self, schema: StructType) -> StructType:
        """Validate the training schema without reading data, and return the output schema."""
        require_numeric_columns(schema, [self.getLabelCol()])
        return super().transformSchema(schema)

    def _fit(self, dataset: DataFrame) -> "DescentRegressionModel":
        self.transformSchema(dataset.schema)
        schedule = Schedule.of_iters(self.getIters(), self.getLearningRate())
        width = self._find_width(dataset)
        if width > self.getOrDefault(self.maxFeatures):
            raise SchemaError(
                f"the vectors have {width} features; raise maxFeatures if the executors can hold them"
            )
        training_df = training_rows(
            dataset, self.getFeaturesCol(), self.getLabelCol(), width
        )
        with open_objective(training_df, width) as (objective, n_invalid):
            if n_invalid and self.getHandleInvalid() == "error":
                raise InvalidRowsError(
                    f"{n_invalid} rows lack {width} finite features or a finite label; "
                    "set handleInvalid='skip' to train without them"
                )
            if objective.n_rows == 0:
                raise NoTrainingRowsError(
                    f"no row has {width} finite features and a finite label"
                )
            result = run_gradient_descent(
                objective,
                schedule,
                tolerance=self.getTol() if self.isSet(self.tol) else None,
            )
        model = self._copyValues(DescentRegressionModel(result.weights))
        model.summary = TrainingSummary(
            objective.n_rows, n_invalid, result.n_steps, result.converged
        )
        return model

    def _find_width(self, dataset: DataFrame) -> int:
        if self.isSet(self.numFeatures):
            return self.getOrDefault(self.numFeatures)
        if self.getHandleInvalid() == "error":
            # Any length mismatch raises an error anyway, so use the first vector and avoid a full scan.
            size = Features.of(dataset, self.getFeaturesCol()).size
            first_row = dataset.filter(size.isNotNull()).select(size).first()
            width = first_row[0] if first_row else None
        else:
            width = most_common_width(dataset, self.getFeaturesCol())
        if width is None:
            raise NoTrainingRowsError(
                f"column {self.getFeaturesCol()!r} holds no vectors"
            )
        return width


class DescentRegressionModel(Model, _DescentParams, MLReadable, MLWritable):
    """Appends the prediction ``intercept + dot(x, w)`` to batch or streaming data using built-in expressions.

    ``weights[0]`` is the intercept. ``summary`` is only set on a newly fitted model.
    """

    def __init__(self, weights: Sequence[float] | Vector = (0.0,), **params: Any):
        super().__init__()
        self.weights = _validate_weights(weights)
        self.summary: TrainingSummary | None = None
        self._set(**params)

    @classmethod
    def from_coefficients(
        cls, coefficients: Sequence[float], intercept: float = 0.0, **params: Any
    ) -> Self:
        """Create a model from per-feature coefficients and an intercept, which defaults to zero."""
        return cls([intercept, *coefficients], **params)

    @property
    def intercept(self) -> float:
        """The model intercept."""
        return float(self.weights[0])

    @property
    def coefficients(self) -> np.ndarray:
        """The per-feature weights, excluding the intercept."""
        return self.weights[1:]

    def with_weights(self, weights: Sequence[float]) -> "DescentRegressionModel":
        """Return a new model with the same parameters and the given weights."""
        return self._copyValues(DescentRegressionModel(weights))

    def predict(self, features: Sequence[float] | Vector) -> float:
        """Score a single vector without a Spark job."""
        return self.intercept + float(self.coefficients @ _as_array(features))

    def register_scorer(self, spark: SparkSession, name: str | None = None) -> str:
        """Register the model as a temporary SQL function on an array of doubles, and return its name.

        The function is written in SQL, so Spark inlines it. It returns null for an invalid vector.
        """
        name = name or f"{self.uid}_transform"
        if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a valid function name")
        width = len(self.coefficients)
        coefficients = ", ".join(
            f"{weight!r}D" for weight in self.coefficients.tolist()
        )
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(features ARRAY<DOUBLE>) RETURNS DOUBLE
            RETURN CASE WHEN size(features) = {width} AND forall(features, v -> abs(v) < double('inf'))
                THEN {self.intercept!r}D + aggregate(
                    zip_with(features, array({coefficients}), (v, w) -> v * w), 0D, (total, p) -> total + p)
            END
        """)
        return name

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the parameters as metadata and the weights as a single Parquet row."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that restores the weights, parameters and uid."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.transformSchema(dataset.schema)
        features = Features.of(dataset, self.getFeaturesCol())
        invalid_reason = features.flaw(len(self.coefficients))
        score = features.score(self.weights)
        if self.getHandleInvalid() == "skip":
            return dataset.filter(invalid_reason.isNull()).withColumn(
                self.getPredictionCol(), score
            )
        prediction = F.when(invalid_reason.isNull(), score)
        if self.getHandleInvalid() == "error":
            message = F.concat(
                F.lit(f"expected {len(self.coefficients)} finite features, found: "),
                invalid_reason,
            )
            prediction = prediction.otherwise(F.raise_error(message))
        return dataset.withColumn(self.getPredictionCol(), prediction)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that its presence indicates a complete save.
        weights_df = create_local_dataframe(
            self.sparkSession, [(self.instance.weights,)], "weights array<double>"
        )
        weights_df.write.parquet(f"{path}/{WEIGHTS_FOLDER}")
        super().saveImpl(path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> DescentRegressionModel:
        # Ignore the saved class name and weights column name so that models saved by JVM jobs also load.
        metadata = self.loadMetadata(path, self.sparkSession)
        model = self.cls(
            self.sparkSession.read.parquet(f"{path}/{WEIGHTS_FOLDER}").first()[0]
        )
        self.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model


def _as_array(vector: Sequence[float] | Vector) -> np.ndarray:
    return np.array(
        vector.toArray() if isinstance(vector, Vector) else vector, dtype=float
    )


def _validate_weights(weights: Sequence[float] | Vector) -> np.ndarray:
    array = _as_array(weights)
    if array.ndim != 1 or array.size == 0 or not np.isfinite(array).all():
        raise ValueError("weights must be finite numbers that begin with the intercept")
    array.flags.writeable = False
    return array
