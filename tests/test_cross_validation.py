"""Tests for fold assignment, cross-validation and table diagnostics, using NumPy as the reference."""

import logging

import numpy as np
import pyarrow as pa
import pytest

from tallyfit.cli import main
from tallyfit.errors import NoTrainingRowsError, SchemaError, InvalidRowsError
from tallyfit.jobs.cv_regression import cross_validate_and_predict
from tallyfit.ml import CrossValidation, folds, numeric_tables
from tallyfit.ml.features import design_matrix
from tallyfit.plans import students
from tallyfit.session import session_settings
from tests.support import (
    assert_rows,
    reference_gradient_descent,
    read_lines_in_file_order,
    physical_plan,
    read_rows_in_file_order,
    get_sample_data_dir,
    table,
)

KEYS = [-(2**62), -7, 0, 1, 2, 70_000, 70_001, 2**40, 2**53 + 1, 2**53 + 2, 2**63 - 1]


@pytest.fixture
def samples():
    return np.random.default_rng(2).integers(0, 9, (14, 3)).astype(float)


def write_numbers(path, rows, extra_lines=()):
    path.write_text(
        "\n".join(
            [
                "status,size.cm,Reason",
                *extra_lines,
                *(",".join(map(str, row)) for row in rows),
            ]
        )
    )
    return str(path)


def test_assigns_equal_folds_and_leaves_remainder_unassigned(spark):
    df = table(spark, "id bigint", *[(key,) for key in reversed(KEYS)])
    expected = list(zip(KEYS, range(11), [0, 0, 0, 1, 1, 1, 2, 2, 2, None, None]))
    folds_df = folds.cut_folds(df, "id", 3)
    assert_rows(folds.assign_positions_and_folds(df, "id", 3), expected)
    assert_rows(folds_df, [(key, fold) for key, _, fold in expected[:9]])
    assert "Exchange" not in physical_plan(folds_df)


def test_cut_folds_requires_enough_rows_and_at_least_two_folds(spark):
    assert_rows(
        folds.assign_positions_and_folds(spark.range(2), "id", 3),
        [(0, 0, None), (1, 1, None)],
    )
    with pytest.raises(NoTrainingRowsError):
        folds.cut_folds(spark.range(2), "id", 3)
    with pytest.raises(ValueError, match="at least 2 folds"):
        folds.cut_folds(spark.range(2), "id", 1)


def test_rejects_duplicate_key_across_fold_boundary(spark):
    def create_df(*keys):
        return table(
            spark, "id int, x int, y int", *[(key, i, i) for i, key in enumerate(keys)]
        )

    with pytest.raises(InvalidRowsError, match="3 of them have the key 3"):
        CrossValidation(create_df(1, 2, 3, 3, 3, 6, 7, 8, 9), "id", 3)
    assert CrossValidation(create_df(1, 3, 3, 4, 5, 6, 7, 8, 9), "id", 3).n_train == 6


def test_wide_table_fit_matches_reference_gradient_descent(spark):
    data = np.random.default_rng(3).random((12, 1101))
    x, y = data[:, :-1], data[:, -1]
    wide_df = spark.createDataFrame(
        pa.table({"id": np.arange(12), **{f"c{i}": data[:, i] for i in range(1101)}})
    )

    validation_masks = np.arange(12) // 4 == np.arange(3)[:, None]
    models = [
        reference_gradient_descent(x[~mask], y[~mask], n_steps=3, rate=0.002)
        for mask in validation_masks
    ]
    errors = [
        np.square(model[0] + x[mask] @ model[1:] - y[mask]).sum()
        for model, mask in zip(models, validation_masks)
    ]
    cv = CrossValidation(wide_df, "id", 3)
    assert cv.fit(3, 0.001) == pytest.approx(np.array(models))
    expected_losses = [
        (fold, 8, 4, error**0.25, (error / 4) ** 0.5)
        for fold, error in enumerate(errors)
    ]
    assert_rows(cv.validation_losses(3, 0.001), expected_losses)

    scaled_weights = reference_gradient_descent(
        (x - x.mean(axis=0)) / x.std(axis=0), y, n_steps=2, rate=0.002
    )
    assert numeric_tables.fit_standardized(
        wide_df, "id", 2, 0.001
    ).scaled_weights == pytest.approx(scaled_weights)


def test_design_matrix_rejects_non_numeric_columns(spark):
    with pytest.raises(SchemaError, match="'name' must be numeric"):
        design_matrix(table(spark, "id bigint, name string, label int"), "id")


def test_epoch_update_uses_twice_the_mean_gradient(spark):
    linear_df = table(spark, "id int, x int, y int", (1, 1, 3), (2, 2, 5), (3, 3, 7))
    assert numeric_tables.fit_table(
        linear_df, "id", epochs=1, lr=0.1
    ).weights == pytest.approx([1.0, 34 / 15])


def test_perfect_fit_has_zero_validation_loss(spark):
    linear_df = table(
        spark,
        "id int, x double, y double",
        *[(i, i % 4 / 3, 1e3 + 7 * (i % 4 / 3)) for i in range(12)],
    )
    losses = (
        CrossValidation(linear_df, "id", 3)
        .validation_losses(epochs=5000, lr=0.3)
        .collect()
    )
    assert [row.rmse for row in losses] == pytest.approx([0, 0, 0], abs=1e-10)


def test_covariance_is_numerically_stable_with_large_offsets(spark):
    rows = [
        (i, 2_000_000_000 + a, 0.1, b)
        for i, (a, b) in enumerate([(0, 4), (1, 2), (2, 0)])
    ]
    actual_df = numeric_tables.column_covariances(
        table(spark, "id int, a int, flat double, b int", *rows), "id"
    )
    nonzero_rows = [
        ("a", "a", 2 / 3, 1.0),
        ("a", "b", -4 / 3, -1.0),
        ("b", "b", 8 / 3, 1.0),
    ]
    assert_rows(
        actual_df,
        [
            *nonzero_rows,
            ("a", "flat", 0.0, None),
            ("flat", "flat", 0.0, None),
            ("flat", "b", 0.0, None),
        ],
    )


def test_job_logs_losses_quarantines_invalid_rows_and_writes_predictions_in_file_order(
    spark, samples, tmp_path, caplog
):
    # The two extra lines are synthetic: one has a missing value and the other is malformed.
    train_path = write_numbers(
        tmp_path / "train.csv", samples, extra_lines=["1,,2", "1,two,3"]
    )
    test_path = write_numbers(tmp_path / "test.csv", samples[::-1])
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with caplog.at_level(logging.INFO, "tallyfit"), session_settings(
        spark, no_coalesce_conf
    ):
        cross_validate_and_predict(
            spark, train_path, test_path, 3, 21, 0.002, str(tmp_path / "out")
        )

    training_sets = [
        np.delete(samples[:12], range(4 * fold, 4 * fold + 4), axis=0)
        for fold in range(3)
    ]
    models = [
        reference_gradient_descent(rows[:, :2], rows[:, 2], n_steps=21, rate=0.004)
        for rows in training_sets
    ]
    expected = [
        (label, np.mean([model @ (1, a, b) for model in models]))
        for a, b, label in samples[::-1]
    ]
    lines = read_lines_in_file_order(tmp_path / "out" / "predictions")
    assert lines[0] == "true,pred"
    assert np.loadtxt(
        [line for line in lines if line != lines[0]], delimiter=","
    ) == pytest.approx(np.array(expected))

    reasons = [
        row[-1]
        for row in read_rows_in_file_order(
            tmp_path / "out" / "train" / "status=quarantined"
        )
    ]
    assert reasons == ["missing_value", "malformed_line"]
    log_prefixes = [message.partition(":")[0] for message in caplog.messages]
    epoch_prefixes = [
        f"fold {fold}, epoch {epoch}" for fold in range(3) for epoch in (0, 10, 20)
    ]
    assert log_prefixes == [*epoch_prefixes, "fold 0", "fold 1", "fold 2"]


def test_cv_regression_stays_within_spark_job_limit(spark):
    spark.sparkContext.setJobGroup("cv-regression", "counting jobs")
    students.cv_regression_job(spark, get_sample_data_dir("sf0.01")).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("cv-regression"))
        <= 18
    )


def test_cli_reports_divergence_and_writes_no_predictions(
    spark, samples, tmp_path, capsys
):
    path = write_numbers(tmp_path / "rows.csv", samples)
    with pytest.raises(SystemExit):
        main(
            [
                "cv-regression",
                path,
                path,
                str(tmp_path / "out"),
                "--epochs",
                "500",
                "--lr",
                "1",
            ]
        )
    assert "weights are not finite" in capsys.readouterr().err
    assert not (tmp_path / "out" / "predictions").exists()
