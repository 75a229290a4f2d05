"""Exceptions raised when a job's input or configuration cannot produce a valid result."""


class TallyfitError(Exception):
    """Base class for all tallyfit exceptions."""


class SchemaError(TallyfitError):
    """A required column is missing or has an unsupported type."""


class OutputExistsError(TallyfitError):
    """The output folder already contains files. Jobs never overwrite existing output."""


class NoTrainingRowsError(TallyfitError):
    """There are too few usable rows to train a model."""


class InvalidRowsError(TallyfitError):
    """Training rows have missing values, non-finite values or the wrong dimensions."""


class ModelNotFoundError(TallyfitError):
    """The model registry has no valid model that matches the request."""


class DivergedError(TallyfitError):
    """Gradient descent diverged to non-finite weights."""


class SingularFitError(TallyfitError):
    """Features are constant or collinear, so the fit has no unique solution."""
