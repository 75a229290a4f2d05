"""Acceptance check that the estimator recovers known coefficients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.ml.estimator import DescentRegression
from tallyfit.sources.tables import create_local_dataframe


def weight_recovery_report(
    points: DataFrame,
    estimator: DescentRegression,
    expected: Sequence[float],
    decimals: int = 4,
) -> DataFrame:
    """Fit the estimator and compare its weights with ``expected``, intercept first.

    Returns ``(pos, weight, expected, recovered)``. Each weight is reported to ``decimals`` places and counts as
    recovered if its absolute error before rounding is at most ``10 ** -decimals``.
    """
    pairs = zip(estimator.fit(points).weights, expected, strict=True)
    rows = [(pos, *pair) for pos, pair in enumerate(pairs)]
    weights = create_local_dataframe(
        points.sparkSession, rows, "pos int, weight double, expected double"
    )
    recovered = F.abs(F.col("weight") - F.col("expected")) <= 10.0**-decimals
    return weights.select(
        "pos",
        F.round("weight", decimals).alias("weight"),
        "expected",
        recovered.alias("recovered"),
    )
