"""Checkpointed training, so that an interrupted run loses only the steps since its last checkpoint."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.errors import NoTrainingRowsError
from tallyfit.ml.descent import Schedule, run_gradient_descent
from tallyfit.ml.estimator import DescentRegressionModel
from tallyfit.ml.features import training_rows
from tallyfit.ml.objectives import open_objective
from tallyfit.sources.batch_table import BatchTable
from tallyfit.sources.tables import create_local_dataframe


class ResumableTraining:
    """Continues training a model on new data and checkpoints the weights every ``save_every`` steps."""

    def __init__(
        self, spark: SparkSession, checkpoint_dir: str, lr: float, save_every: int
    ):
        self.spark = spark
        self.lr = lr
        self.save_every = save_every
        self._saves = BatchTable(
            spark, checkpoint_dir, "n_steps int, weights array<double>"
        )

    def saves(self) -> DataFrame:
        """Return the completed checkpoints as ``(n_steps, weights)``."""
        return self._saves.read()

    def run(
        self, df: DataFrame, initial_model: DescentRegressionModel, until_step: int
    ) -> DescentRegressionModel:
        """Train on the valid rows until the total step count across all runs reaches ``until_step``.

        Resumes from the latest completed checkpoint if there is one, otherwise starts from the weights of
        ``initial_model``, which is never modified.
        """
        checkpoint = self.saves().orderBy(F.desc("n_steps")).first()
        step, weights = (
            (checkpoint.n_steps, np.array(checkpoint.weights))
            if checkpoint
            else (0, initial_model.weights)
        )
        if step < until_step:
            width = len(weights) - 1
            train_df = training_rows(
                df, initial_model.getFeaturesCol(), initial_model.getLabelCol(), width
            )
            with open_objective(train_df, width) as (objective, _):
                if objective.n_rows == 0:
                    raise NoTrainingRowsError(
                        "there is no usable row to continue training on"
                    )
                while step < until_step:
                    n_steps = min(
                        self.save_every - step % self.save_every, until_step - step
                    )
                    weights = run_gradient_descent(
                        objective, Schedule(n_steps, self.lr), weights
                    ).weights
                    step += n_steps
                    self._saves.merge(
                        create_local_dataframe(
                            self.spark, [(step, weights)], self._saves.schema
                        ),
                        f"step-{step}",
                    )
        return initial_model.with_weights(weights)
