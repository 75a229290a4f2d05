"""Report feature significance (least-squares weights and t-values) as a table and as text."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tallyfit.ml.least_squares import Estimate, least_squares
from tallyfit.sources.folders import Folder
from tallyfit.sources.tables import create_local_dataframe

REPORT_SCHEMA = "pos int, feature string, weight double, std_error double, t_value double, r_squared double, report_line string"
DECIMALS = 2
MISSING = "n/a"


def write_regression_report(df: DataFrame, key: str, output_folder: str) -> DataFrame:
    """Fit with the last column as the label, write one line per weight in column order, and return all statistics."""
    Folder(df.sparkSession, output_folder).require_empty()
    fit = least_squares(df, key)
    rows = [
        (
            pos,
            est.feature,
            float(est.weight),
            est.std_error,
            est.t_value,
            fit.r_squared,
            report_line(est),
        )
        for pos, est in enumerate(fit.estimates)
    ]
    report_df = create_local_dataframe(df.sparkSession, rows, REPORT_SCHEMA)
    report_df.coalesce(1).sortWithinPartitions("pos").select("report_line").write.text(
        output_folder
    )
    return report_df


def report_line(estimate: Estimate) -> str:
    """Format an estimate as ``age: weight=0.10, t=3.25``, regardless of locale. Negative values keep their sign."""
    sign = "-" if estimate.weight < 0 else ""
    weight_squared = estimate.weight**2
    t_value = (
        sign + _format_sqrt(weight_squared / estimate.variance)
        if estimate.variance
        else MISSING
    )
    return (
        f"{estimate.feature}: weight={sign}{_format_sqrt(weight_squared)}, t={t_value}"
    )


def _format_sqrt(value: Fraction) -> str:
    """Format the square root of ``value``, rounding half up in integer arithmetic so that ties are exact."""
    half_units = math.isqrt(math.floor(value * (2 * 10**DECIMALS) ** 2))
    integer_part, fractional_part = divmod((half_units + 1) // 2, 10**DECIMALS)
    return f"{integer_part}.{fractional_part:0{DECIMALS}d}"
