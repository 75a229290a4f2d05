"""Read and write moment states as space-delimited text lines: ``mean count`` or ``mean variance count``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEAN_STATE = ("mean", "cnt")
VARIANCE_STATE = ("mean", "var", "cnt")
NULL_MARKER = "null"


def format_state_line(columns: Sequence[str] = VARIANCE_STATE) -> Column:
    """Serialize a state to a single line, with enough precision for doubles to round-trip."""
    return F.concat_ws(
        " ",
        *[
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER))
            for name in columns
        ],
    )


def write_states(
    states_df: DataFrame, output_dir: str, columns: Sequence[str] = VARIANCE_STATE
) -> None:
    """Write one line per state."""
    states_df.select(format_state_line(columns)).write.text(output_dir)


def read_states(
    spark: SparkSession, path: str | list[str], columns: Sequence[str] = VARIANCE_STATE
) -> DataFrame:
    """Read the states from one or more runs for merging."""
    schema = ", ".join(
        f"{name} {'bigint' if name == 'cnt' else 'double'}" for name in columns
    )
    return spark.read.csv(path, schema, sep=" ", nullValue=NULL_MARKER, mode="FAILFAST")
