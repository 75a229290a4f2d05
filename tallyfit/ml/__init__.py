"""Linear regression by gradient descent: estimator, model, cross-validation and scoring."""

from tallyfit.ml.estimator import DescentRegression, DescentRegressionModel
from tallyfit.ml.validation import CrossValidation

__all__ = ["CrossValidation", "DescentRegression", "DescentRegressionModel"]
