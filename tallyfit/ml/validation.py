"""K-fold cross-validation of gradient-descent models."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.errors import DivergedError, InvalidRowsError
from tallyfit.ml.descent import Schedule
from tallyfit.ml.estimator import DescentRegressionModel
from tallyfit.ml.features import Features, design_matrix, feature_names, training_rows
from tallyfit.ml.folds import cut_folds
from tallyfit.ml.losses import compute_losses
from tallyfit.ml.objectives import GroupedRows
from tallyfit.sources.tables import create_local_dataframe

# The training loss is reported after epochs 0, 10, 20 and so on.
REPORT_EVERY = 10
# Grid search treats a run as diverged if any final weight exceeds this magnitude.
MAX_VALID_WEIGHT = 1e6
GRID_SCHEMA = (
    "lr double, epochs int, diverged boolean, mean_rmse double, is_best boolean"
)
LEARNING_CURVE_SCHEMA = "n_train bigint, train_rmse double, valid_rmse double"


class CrossValidation:
    """Cross-validates a numeric table with one model per contiguous fold, each trained on the other folds.

    The table must have a unique integer ``key`` and the label in its last column; rows with nulls are
    dropped. For up to 1024 features, the constructor aggregates each fold's cross products in one pass, and
    all models, loss curves and searches reuse them. Wider tables need one pass per step, shared by all folds.
    """

    def __init__(self, df: DataFrame, key: str, n_folds: int):
        self.spark = df.sparkSession
        self.n_folds = n_folds
        self.folded = cut_folds(design_matrix(df, key), key, n_folds)
        width = len(feature_names(df, key))
        train_df = training_rows(
            self.folded, "features", "label", width, group=F.col("fold")
        )
        self._folds = GroupedRows(train_df, width, n_folds)
        if self._folds.n_flawed:
            raise InvalidRowsError(
                f"{self._folds.n_flawed} rows hold values that are not finite"
            )
        self.n_valid = self._folds.sizes[0]
        self.n_train = self.n_valid * (n_folds - 1)
        self._fitted: dict[tuple[int, float], np.ndarray] = {}

    def fit(self, epochs: int, lr: float) -> np.ndarray:
        """Fit all fold models and return one row of weights per fold, resuming from cached results if possible."""
        start_epoch = max(
            (
                n_epochs
                for n_epochs, rate in self._fitted
                if rate == lr and n_epochs <= epochs
            ),
            default=0,
        )
        train_mask = ~np.eye(self.n_folds, dtype=bool)
        schedule = Schedule.of_epochs(epochs - start_epoch, lr)
        self._fitted[epochs, lr] = self._folds.fit(
            train_mask, schedule, self._fitted.get((start_epoch, lr))
        )
        return self._fitted[epochs, lr].copy()

    def validation_losses(self, epochs: int, lr: float) -> DataFrame:
        """Return each model's loss on its held-out fold as ``(fold, n_train, n_valid, root_l2, rmse)``."""
        rows = [
            (fold, self.n_train, self.n_valid, *losses)
            for fold, *losses in self.validation_report(epochs, lr)
        ]
        return create_local_dataframe(
            self.spark,
            rows,
            "fold int, n_train bigint, n_valid bigint, root_l2 double, rmse double",
        )

    def validation_report(
        self, epochs: int, lr: float
    ) -> list[tuple[int, float, float]]:
        """Return the validation losses as ``(fold, root_l2, rmse)`` tuples."""
        errors = np.diag(self._folds.squared_errors(self.fit(epochs, lr)))
        return [
            (fold, *compute_losses(error, self.n_valid))
            for fold, error in enumerate(errors)
        ]

    def loss_history(
        self, epochs: int, lr: float, interval: int = REPORT_EVERY
    ) -> DataFrame:
        """Return the post-update training loss every ``interval`` epochs as ``(fold, epoch, root_l2, rmse)``."""
        rows = self.training_report(epochs, lr, interval)
        return create_local_dataframe(
            self.spark, rows, "fold int, epoch int, root_l2 double, rmse double"
        )

    def training_report(
        self, epochs: int, lr: float, interval: int = REPORT_EVERY
    ) -> list[tuple[int, int, float, float]]:
        """Return the rows of ``loss_history`` as tuples."""
        fold_epochs = [
            (fold, epoch)
            for epoch in range(0, epochs, interval)
            for fold in range(self.n_folds)
        ]
        models = [
            weights
            for epoch in range(0, epochs, interval)
            for weights in self.fit(epoch + 1, lr)
        ]
        errors = self._folds.squared_errors(np.array(models)).T
        return sorted(
            (
                fold,
                epoch,
                *compute_losses(np.delete(fold_errors, fold).sum(), self.n_train),
            )
            for (fold, epoch), fold_errors in zip(fold_epochs, errors)
        )

    def learning_curve(self, epochs: int, lr: float) -> DataFrame:
        """Return ``(n_train, train_rmse, valid_rmse)`` for models trained on the first fold, the first two, and so on.

        Every model is validated on the last fold, which shows whether more training data would help.
        """
        models = self._folds.fit(
            np.tri(self.n_folds, dtype=bool)[:-1], Schedule.of_epochs(epochs, lr)
        )
        mse = self._folds.squared_errors(models).T / self.n_valid
        rows = [
            (
                n_train_folds * self.n_valid,
                np.sqrt(fold_mse[:n_train_folds].mean()),
                np.sqrt(fold_mse[-1]),
            )
            for n_train_folds, fold_mse in enumerate(mse, 1)
        ]
        return create_local_dataframe(self.spark, rows, LEARNING_CURVE_SCHEMA)

    def out_of_fold(self, epochs: int, lr: float) -> DataFrame:
        """Return the rows of all folds with their out-of-fold predictions in ``pred``."""
        features = Features.of(self.folded, "features")
        predictions = [
            F.when(F.col("fold") == fold, features.score(weights))
            for fold, weights in enumerate(self.fit(epochs, lr))
        ]
        return self.folded.withColumn("pred", F.coalesce(*predictions))

    def ensemble(self, epochs: int, lr: float) -> DescentRegressionModel:
        """Return a model with the fold models' mean weights, which is equivalent to averaging their predictions."""
        return DescentRegressionModel(
            self.fit(epochs, lr).mean(axis=0), predictionCol="pred"
        )

    def grid_search(
        self, learning_rates: Sequence[float], epoch_counts: Sequence[int]
    ) -> DataFrame:
        """Return ``(lr, epochs, diverged, mean_rmse, is_best)`` for each hyperparameter combination.

        Ties are broken by fewer epochs, then by lower learning rate.
        """
        param_grid = [
            (epochs, lr) for lr, epochs in product(learning_rates, epoch_counts)
        ]
        valid_fits = {
            params: models
            for params in param_grid
            if (models := self._fit_if_sound(*params)) is not None
        }
        errors = self._folds.squared_errors(
            np.array([weights for models in valid_fits.values() for weights in models])
        )
        held_out_errors = errors.T.reshape(-1, self.n_folds, self.n_folds).diagonal(
            axis1=1, axis2=2
        )
        losses = dict.fromkeys(param_grid) | dict(
            zip(
                valid_fits,
                np.sqrt(held_out_errors / self.n_valid).mean(axis=1).tolist(),
            )
        )
        best = min(
            ((loss, *params) for params, loss in losses.items() if loss is not None),
            default=None,
        )
        rows = [
            (lr, epochs, loss is None, loss, (loss, epochs, lr) == best)
            for (epochs, lr), loss in losses.items()
        ]
        return create_local_dataframe(self.spark, rows, GRID_SCHEMA)

    def _fit_if_sound(self, epochs: int, lr: float) -> np.ndarray | None:
        try:
            models = self.fit(epochs, lr)
        except DivergedError:
            return None
        return models if np.abs(models).max() <= MAX_VALID_WEIGHT else None
