"""Export and import linear models in a JVM-compatible format, with one folder per model.

Each folder stores the parameters as one line of Spark ML JSON under ``metadata/``, and the weights, intercept
first, as one Parquet row with the ML vector ``_1`` under ``vectors/``. Models are written and read in bulk, so
the number of Spark jobs does not grow with the model count and weights are never collected to the driver.
"""

import logging
from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfit.errors import OutputExistsError
from tallyfit.functions.vectors import all_finite
from tallyfit.ml.estimator import (
    DEFAULT_ITERS,
    DEFAULT_LEARNING_RATE,
    WEIGHTS_FOLDER,
    DescentRegressionModel,
)
from tallyfit.sources.folders import Folder
from tallyfit.sources.scratch import checkpoint_dataframe
from tallyfit.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

MODELS_SCHEMA = "model_name string, iters int, lr double, weights array<double>"
MODEL_CLASS = f"{DescentRegressionModel.__module__}.{DescentRegressionModel.__name__}"
METADATA_FOLDER = "metadata"
# The default column name for a Scala Dataset of Tuple1.
WEIGHTS_COLUMN = "_1"
STAGING_FOLDER = "_unpublished"
READABLE_NAME_LENGTH = 40

# Read the learning rate as a string because the JVM serializes non-finite values as "NaN", "Inf" and "-Inf".
_PARAMS_SCHEMA = "struct<iters: int, lr: string>"
_METADATA_SCHEMA = (
    f"modelName string, paramMap {_PARAMS_SCHEMA}, defaultParamMap {_PARAMS_SCHEMA}"
)


def publish_models(
    registry: DataFrame, folder: str, model_class: str = MODEL_CLASS
) -> DataFrame:
    """Write a subfolder for each ``(model_name, iters, lr, weights)`` row with non-empty, finite weights.

    Subfolder names combine the sanitised model name and its hash; the original name is stored in the metadata.
    Null parameters fall back to the estimator's defaults. Set ``model_class`` for readers that validate the class.
    The new ``folder`` becomes visible only once it is complete. Rejected rows are written to its ``_unpublished``
    subfolder as ``(model_name, reason)`` and returned.
    """
    metrics = Observation()
    screened = registry.select(
        "model_name", "iters", "lr", "weights", _rejection_reason().alias("reason")
    )
    screened = checkpoint_dataframe(
        screened.observe(metrics, F.count("reason").alias("n_refused"))
    )
    if not Folder(registry.sparkSession, folder).publish(
        partial(_write_folders, screened, model_class)
    ):
        raise OutputExistsError(f"{folder} exists; choose a new output folder")
    if metrics.get["n_refused"]:
        log.warning(
            "%d models were not published; see %s/%s",
            metrics.get["n_refused"],
            folder,
            STAGING_FOLDER,
        )
    return _get_rejected_models(screened)


def import_models(spark: SparkSession, folder: str) -> DataFrame:
    """Load each self-contained subfolder as a ``(model_name, iters, lr, weights)`` row, regardless of its writer.

    The model name defaults to the subfolder name. A subfolder with only metadata or only weights raises an
    error; entries with neither, and those whose names start with ``_`` or a dot, are skipped.
    """
    root = Folder(spark, folder)
    globs = {
        component: f"[^_.]*/{component}"
        for component in (METADATA_FOLDER, WEIGHTS_FOLDER)
    }
    if not any(map(root.has_match, globs.values())):
        return create_local_dataframe(spark, [], MODELS_SCHEMA)

    encoded_subfolder = F.element_at(F.split("_metadata.file_path", "/"), -3)
    subfolder = F.url_decode(
        F.replace(encoded_subfolder, F.lit("+"), F.lit("%2B"))
    ).alias("subfolder")
    metadata = spark.read.json(
        f"{root.path}/{globs[METADATA_FOLDER]}", _METADATA_SCHEMA, mode="FAILFAST"
    )
    vectors = spark.read.schema(StructType().add(WEIGHTS_COLUMN, VectorUDT()))
    vectors = vectors.parquet(f"{root.path}/{globs[WEIGHTS_FOLDER]}").select(
        subfolder, WEIGHTS_COLUMN
    )
    models = metadata.select(subfolder, "*", F.lit(True).alias("described")).join(
        vectors, "subfolder", "full"
    )

    is_complete = F.col("described") & F.col(WEIGHTS_COLUMN).isNotNull()
    incomplete_error = F.raise_error(
        F.concat(F.lit("this model lacks its metadata or its weights: "), "subfolder")
    )
    return models.filter(F.when(is_complete, True).otherwise(incomplete_error)).select(
        F.coalesce("modelName", "subfolder").alias("model_name"),
        _get_saved_param("iters", "int", DEFAULT_ITERS),
        _get_saved_param("lr", "double", DEFAULT_LEARNING_RATE),
        vector_to_array(F.col(WEIGHTS_COLUMN)).alias("weights"),
    )


def _get_saved_param(name: str, data_type: str, default: float) -> Column:
    saved_value = F.coalesce(f"paramMap.{name}", f"defaultParamMap.{name}").cast(
        data_type
    )
    return F.coalesce(saved_value, F.lit(default)).alias(name)


def _rejection_reason() -> Column:
    return (
        F.when(F.col("model_name").isNull(), "no_name")
        .when(F.count("*").over(Window.partitionBy("model_name")) > 1, "repeated_name")
        .when(F.coalesce(F.array_size("weights"), F.lit(0)) == 0, "no_weights")
        .when(~all_finite(F.col("weights")), "bad_weight")
    )


def _get_rejected_models(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("reason").isNotNull()).select("model_name", "reason")


def _write_folders(screened: DataFrame, model_class: str, path: str) -> None:
    """Write weights and metadata in bulk, partitioned by model, then move each partition into its model folder."""
    staging = Folder(screened.sparkSession, path)
    safe_name = F.regexp_replace(
        F.substring("model_name", 1, READABLE_NAME_LENGTH), r"\W", "_"
    )
    uid = F.concat_ws(
        "-", F.lit("model"), safe_name, F.substring(F.sha2("model_name", 256), 1, 32)
    )
    models = screened.filter(F.col("reason").isNull()).withColumn("uid", uid)
    vector = array_to_vector(F.col("weights").cast("array<double>")).alias(
        WEIGHTS_COLUMN
    )
    components = [
        (WEIGHTS_FOLDER, "parquet", vector),
        (METADATA_FOLDER, "text", _metadata_json(model_class)),
    ]
    for component, file_format, content in components:
        models.select("uid", content).write.partitionBy("uid").format(file_format).save(
            f"{path}/{component}"
        )
        partitions = [
            name for name in (staging / component).names() if name.startswith("uid=")
        ]
        staging.move_staged(
            {
                f"{component}/{name}": f"{name.removeprefix('uid=')}/{component}"
                for name in partitions
            }
        )
        staging.discard_staged([component])
    _get_rejected_models(screened).write.parquet(f"{path}/{STAGING_FOLDER}")


def _metadata_json(model_class: str) -> Column:
    """Build the metadata JSON. JVM readers reject unknown parameters, so only ``iters`` and ``lr`` are included."""
    params = F.struct(
        F.coalesce(F.col("iters").cast("int"), F.lit(DEFAULT_ITERS)).alias("iters"),
        F.coalesce(F.col("lr").cast("double"), F.lit(DEFAULT_LEARNING_RATE)).alias(
            "lr"
        ),
    )
    fields = {
        "class": F.lit(model_class),
        "timestamp": F.unix_millis(F.current_timestamp()),
        "sparkVersion": F.substring_index(F.version(), " ", 1),
        "uid": F.col("uid"),
        "paramMap": params,
        "defaultParamMap": F.create_map().cast("map<string, string>"),
        "modelName": F.col("model_name"),
    }
    json_line = F.to_json(
        F.struct(*[value.alias(name) for name, value in fields.items()])
    )
    return F.regexp_replace(json_line, '("lr":"-?Inf)inity"', '$1"')
