"""Test publishing and importing model directories in the format used by JVM jobs."""

import json
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import DenseVector, Vectors

from tallyfit.cli import main
from tallyfit.errors import OutputExistsError
from tallyfit.jobs.model_exchange import MODELS_SCHEMA, import_models, publish_models
from tallyfit.ml import DescentRegressionModel
from tallyfit.ml.registry import mean_predictions
from tests.support import assert_rows, table

NAMES = [
    "current",
    "Current",
    "",
    "..",
    "_hidden",
    "a/b=c%41+",
    "null",
    '"lr":"Infinity"\n',
    "😀" * 400,
]


def test_names_and_learning_rates_round_trip_and_invalid_models_are_reported(
    spark, tmp_path
):
    valid = [
        (name, 7, lr, [0.1, -1e-300])
        for name, lr in zip(NAMES, [math.nan, -math.inf, 1e-7] * 3)
    ]
    invalid = [
        ("empty", [], "no_weights"),
        ("holed", [1.0, None], "bad_weight"),
        (None, [1.0], "no_name"),
    ]
    invalid += [("twice", [1.0], "repeated_name")] * 2
    registry = table(
        spark,
        MODELS_SCHEMA,
        *valid,
        *[(name, 1, 1.0, weights) for name, weights, _ in invalid],
    )
    output_dir = str(tmp_path / "models")
    assert_rows(
        publish_models(registry, output_dir),
        [(name, reason) for name, _, reason in invalid],
    )
    assert len(list((tmp_path / "models").iterdir())) == len(NAMES) + 1
    assert_rows(import_models(spark, output_dir), valid)
    with pytest.raises(OutputExistsError):
        publish_models(registry, output_dir)


def test_published_model_is_readable_from_jvm_and_python(spark, tmp_path):
    publish_models(
        table(spark, MODELS_SCHEMA, ("m", None, 0.5, [1.0, 0.0])),
        f"{tmp_path}/out",
        "org.example.Model",
    )
    (model_dir,) = (tmp_path / "out").glob("model-m-*")
    reader = spark._jvm.org.apache.spark.ml.util.DefaultParamsReader
    metadata = reader.loadMetadata(
        str(model_dir), spark._jsparkSession, "org.example.Model"
    )
    assert metadata.params().values().mkString(", ") == "iters -> 100, lr -> 0.5"
    assert metadata.defaultParams().values().isEmpty()
    (row,) = spark.read.parquet(f"{model_dir}/vectors").collect()
    assert row.asDict() == {"_1": Vectors.dense(1, 0)} and isinstance(
        row[0], DenseVector
    )
    model = DescentRegressionModel.load(str(model_dir))
    assert (model.weights.tolist(), model.getLearningRate()) == ([1.0, 0.0], 0.5)


def test_imports_external_model_and_rejects_incomplete_directory(spark, tmp_path):
    metadata = json.dumps(
        {
            "uid": "m_1",
            "paramMap": {"featuresCol": "x", "lr": 1},
            "defaultParamMap": {"iters": 9},
        }
    )
    table(spark, "value string", (metadata,)).write.text(
        f"{tmp_path}/spring run+1/metadata"
    )
    spark.createDataFrame([(Vectors.sparse(3, {1: 2.0}),)]).write.parquet(
        f"{tmp_path}/spring run+1/vectors"
    )
    assert_rows(
        import_models(spark, str(tmp_path)), [("spring run+1", 9, 1.0, [0.0, 2.0, 0.0])]
    )
    table(spark, "value string", (metadata,)).write.text(f"{tmp_path}/half/metadata")
    with pytest.raises(
        PySparkException, match="lacks its metadata or its weights: half"
    ):
        import_models(spark, str(tmp_path)).collect()


def test_each_model_scores_only_points_with_matching_width(spark):
    models = [("flat", [5.0]), ("line", [1.0, 2.0]), ("plane", [1.0, 1.0, 1.0])]
    points = table(
        spark,
        "x array<double>",
        ([],),
        ([1.0],),
        ([1.0],),
        ([4.0],),
        ([math.nan],),
        (None,),
    )
    actual_df = mean_predictions(
        table(spark, "model_name string, weights array<double>", *models), points, "x"
    )
    assert_rows(
        actual_df.drop("weights"),
        [("flat", 1, 5.0), ("line", 3, 5.0), ("plane", 0, None)],
    )


def test_cli_publish_and_import_round_trip(spark, tmp_path):
    table(spark, MODELS_SCHEMA, ("m", None, None, [2.5])).write.parquet(
        f"{tmp_path}/table"
    )
    main(["publish-models", f"{tmp_path}/table", f"{tmp_path}/models"])
    main(["import-models", f"{tmp_path}/models", f"{tmp_path}/imported"])
    assert_rows(spark.read.parquet(f"{tmp_path}/imported"), [("m", 100, 0.1, [2.5])])
