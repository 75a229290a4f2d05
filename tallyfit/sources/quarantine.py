"""Write valid and quarantined rows to separate partitions in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.sources.schemas import require_column_absent
from tallyfit.sources.tables import write_table

STATUS = "status"
KEPT = "kept"
QUARANTINED = "quarantined"


def add_status_column(validated_df: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``kept`` where ``reason`` is null, otherwise ``quarantined``."""
    require_column_absent(validated_df.schema, STATUS)
    return validated_df.withColumn(
        STATUS, F.when(F.col("reason").isNull(), KEPT).otherwise(QUARANTINED)
    )


def kept(df: DataFrame) -> DataFrame:
    """Return the valid rows of a DataFrame with a ``status`` column."""
    return df.filter(F.col(STATUS) == KEPT).drop(STATUS, "reason")


def quarantined(df: DataFrame) -> DataFrame:
    """Return the quarantined rows of a DataFrame with a ``status`` column, including the rejection reason."""
    return df.filter(F.col(STATUS) == QUARANTINED).drop(STATUS)


def write_with_quarantine(validated_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``<folder>/status=kept`` and ``<folder>/status=quarantined`` and return a scan of both."""
    return write_table(
        add_status_column(validated_df), output_dir, partition_by=[STATUS]
    )
