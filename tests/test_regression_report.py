"""Test least-squares statistics against NumPy, plus edge cases that require exact arithmetic."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfit.cli import main
from tallyfit.errors import NoTrainingRowsError, SingularFitError
from tallyfit.jobs.regression_report import report_line, write_regression_report
from tallyfit.ml.least_squares import Estimate, least_squares
from tallyfit.plans.students import regression_report_job
from tallyfit.sources.tables import read_table
from tests.support import (
    assert_rows,
    read_lines_in_file_order,
    collect_rows,
    get_sample_data_dir,
    table,
)

INTEGER_SCHEMA = "id int, a bigint, b int, y bigint"
PAIRS = [(0, 1), (1, 5), (2, -3), (3, 4), (7, 7), (-9, 2)]


@pytest.mark.parametrize("kind", ["int", "double"])
def test_report_matches_numpy_least_squares(spark, tmp_path, kind):
    students_df = read_table(
        spark, get_sample_data_dir("sf0.01"), "students_train"
    ).withColumn("age", F.col("age").cast(kind))
    values = np.array(collect_rows(students_df.dropna().drop("row_id")), float)
    z = np.column_stack([values[:, :-1], np.ones(len(values))])
    y = values[:, -1]
    weights, (rss,), *_ = np.linalg.lstsq(z, y)
    std_errors = np.sqrt(np.diag(np.linalg.inv(z.T @ z)) * rss / (len(y) - 18))
    expected = [
        (
            pos,
            name,
            w,
            se,
            w / se,
            1 - rss / y.var() / len(y),
            f"{name}: weight={w:.2f}, t={w / se:.2f}",
        )
        for pos, (name, w, se) in enumerate(
            zip([*students_df.columns[1:-1], "intercept"], weights, std_errors)
        )
    ]
    assert_rows(
        write_regression_report(
            students_df.repartition(3), "row_id", str(tmp_path / "report")
        ),
        expected,
    )
    assert read_lines_in_file_order(tmp_path / "report") == [
        row[-1] for row in expected
    ]


def test_perfect_fit_on_large_integers_has_exact_weights_and_no_t_values(spark):
    rows = [(i, a - 2**62, b, 3 * a - 2 * b) for i, (a, b) in enumerate(PAIRS)]
    fit = least_squares(table(spark, INTEGER_SCHEMA, *rows, (9, 1, None, 1)), "id")
    assert [(estimate.weight, estimate.t_value) for estimate in fit.estimates] == [
        (3, None),
        (-2, None),
        (3 * 2**62, None),
    ]
    assert fit.r_squared == 1


def test_r_squared_is_undefined_for_constant_label(spark):
    fit = least_squares(
        table(spark, INTEGER_SCHEMA, *[(0, a, b, 4) for a, b in PAIRS]), "id"
    )
    assert ([estimate.weight for estimate in fit.estimates], fit.r_squared) == (
        [0, 0, 4],
        None,
    )


@pytest.mark.parametrize(
    ("schema", "factor"), [(INTEGER_SCHEMA, 3), ("id int, a double, b int, y int", 0.1)]
)
def test_rejects_collinear_features(spark, schema, factor):
    with pytest.raises(SingularFitError):
        least_squares(
            table(spark, schema, *[(0, factor * b + 1, b, y) for y, b in PAIRS]), "id"
        )


def test_fit_requires_more_rows_than_weights(spark):
    with pytest.raises(NoTrainingRowsError):
        least_squares(
            table(spark, INTEGER_SCHEMA, *[(0, a, b, a * b) for a, b in PAIRS[:3]]),
            "id",
        )


def test_report_is_empty_for_constant_feature_or_empty_table(
    spark, odd_tables, empty_tables
):
    assert regression_report_job(spark, odd_tables).isEmpty()
    assert regression_report_job(spark, empty_tables).isEmpty()


@pytest.mark.parametrize(
    ("weight", "variance", "line"),
    [
        ("0.125", "1", "weight=0.13, t=0.13"),
        ("-1.005", "9", "weight=-1.01, t=-0.34"),
        ("-0.001", "1", "weight=-0.00, t=-0.00"),
        ("0", "1", "weight=0.00, t=0.00"),
        ("1234567.994", "0", "weight=1234567.99, t=n/a"),
    ],
)
def test_report_line_rounds_half_away_from_zero_and_preserves_sign(
    weight, variance, line
):
    assert (
        report_line(Estimate("age", Fraction(weight), Fraction(variance)))
        == f"age: {line}"
    )


def test_cli_writes_report_lines(spark, tmp_path):
    table(
        spark, "id int, a int, y int", *[(b, a, 2 * a - 1) for a, b in PAIRS]
    ).write.parquet(f"{tmp_path}/table")
    main(
        ["regression-report", f"{tmp_path}/table", f"{tmp_path}/report", "--key", "id"]
    )
    assert read_lines_in_file_order(tmp_path / "report") == [
        "a: weight=2.00, t=n/a",
        "intercept: weight=-1.00, t=n/a",
    ]
