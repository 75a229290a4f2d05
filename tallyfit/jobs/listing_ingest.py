"""Ingest raw CSV exports of rental listings into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfit.functions.numbers import parse_integer
from tallyfit.operators.records import read_records
from tallyfit.sources import quarantine
from tallyfit.sources.batch_table import BatchTable

CSV_COLUMNS = ("id", "name", "district", "room_type", "price")
LISTING_COLUMNS = ("line_id", "listing_id", "title", "district", "room_type", "price")
SCHEMA = """
    file_id bigint, record_id bigint, line_id bigint, listing_id bigint, title string, district string,
    room_type string, price bigint, reason string, text string, status string
"""


class ListingIngest:
    """A typed listings table and its quarantined records. Each load replaces both atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(spark, folder, SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Load ``(file_id, line_id, line)`` rows. Columns are resolved by name, so layouts may differ by file.

        A record is valid if it is well-formed CSV with an integer id and a price that is an integer or absent.
        """
        values = F.col("values")
        parsed_df = read_records(lines, CSV_COLUMNS).withColumns(
            {
                "listing_id": parse_integer(values["id"]),
                "title": values["name"],
                "district": values["district"],
                "room_type": values["room_type"],
                "price": parse_integer(values["price"]),
            }
        )
        validation_error = (
            F.when(
                F.col("listing_id").isNull() & F.col("repeats_header"),
                "repeated_header",
            )
            .when(F.col("listing_id").isNull(), "bad_id")
            .when(F.col("price").isNull() & values["price"].isNotNull(), "bad_price")
        )
        validated_df = parsed_df.withColumn(
            "reason", F.coalesce("reason", validation_error)
        )
        validated_df = validated_df.withColumn(
            "text", F.when(F.col("reason").isNotNull(), F.col("text"))
        )
        self._table.replace(
            quarantine.add_status_column(validated_df), partition_by=[quarantine.STATUS]
        )

    def listings(self) -> DataFrame:
        """Return the valid records, each with the ``line_id`` of its first line."""
        return quarantine.kept(self._table.read()).select(*LISTING_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the rejected records with their file and reason. Malformed CSV records yield one row per line."""
        return quarantine.quarantined(self._table.read()).select(
            "file_id", "record_id", "line_id", "reason", "text"
        )
