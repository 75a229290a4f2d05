"""Join predictions from external systems to their labels and export them partitioned by scorer."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyfit.ml.losses import latest_scores_with_labels
from tallyfit.sources.csv_files import write_predictions
from tallyfit.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

SAFE_NAME_PATTERN = r"\A\p{Alnum}[\w .-]{0,99}\z"


class ExportResult(NamedTuple):
    """The exported ``(scorer, row_id, label, pred)`` rows and the number of latest scores without a label."""

    aligned: DataFrame
    n_unlabelled: int


def export_scores(
    scores_df: DataFrame, labels_df: DataFrame, output_folder: str
) -> ExportResult:
    """Write each scorer's latest labelled scores to ``<output_folder>/scorer=<name>`` as ``true,pred`` CSV.

    Names that are not path-safe (empty, too long or containing special characters) are replaced in the path by their
    SHA-256 hash. The mapping from ``scorer`` to ``folder_name`` is then written to ``<output_folder>/_names`` as Parquet.
    """
    is_safe_name = F.col("scorer").rlike(SAFE_NAME_PATTERN)
    observation = Observation()
    metrics = F.count_if(F.col("label").isNull()), F.count_if(~is_safe_name)
    joined_df = checkpoint_dataframe(
        latest_scores_with_labels(scores_df, labels_df).observe(observation, *metrics)
    )
    n_unlabelled, n_renamed = observation.get.values()
    labelled_df = joined_df.filter(F.col("label").isNotNull())
    folder_name = F.when(is_safe_name, F.col("scorer")).otherwise(F.sha2("scorer", 256))
    write_predictions(
        labelled_df.withColumn("scorer", folder_name),
        output_folder,
        partition_by=["scorer"],
    )
    if n_renamed:
        name_mapping_df = (
            labelled_df.filter(~is_safe_name)
            .select("scorer", folder_name.alias("folder_name"))
            .distinct()
        )
        name_mapping_df.write.parquet(f"{output_folder}/_names")
    log.log(
        logging.WARNING if n_unlabelled else logging.INFO,
        "%d scores found no label",
        n_unlabelled,
    )
    return ExportResult(labelled_df, n_unlabelled)
