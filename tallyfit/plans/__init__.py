"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can be
expressed in SQL, the matching ``*_sql`` module holds a DuckDB reference query that the tests compare against.
"""

TOPICS = (
    "listing_files",
    "prices",
    "artists",
    "reviews",
    "students",
    "points",
    "predictions",
    "streams",
    "exploration",
)
