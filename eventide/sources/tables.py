"""The input tables of a deployment, read from one folder of Parquet files.

``landed_lines`` is the landing zone as one row per line of each object,
``feed_events`` the polls of the hosting API not landed yet,
``loaded_files`` the loader's checkpoint and ``suppressed_users`` the
hand-kept suppression list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.session import prepare

LANDED_LINES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

FEED_EVENTS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("org", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LOADED_FILES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SUPPRESSED_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("reason", T.StringType()),
])

SCHEMAS = {
    "landed_lines": LANDED_LINES,
    "feed_events": FEED_EVENTS,
    "loaded_files": LOADED_FILES,
    "suppressed_users": SUPPRESSED_USERS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (never inferred)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The four input tables of one deployment."""

    spark: SparkSession
    landed_lines: DataFrame
    loaded_files: DataFrame
    feed_events: DataFrame
    suppressed_users: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        prepare(spark)
        return cls(
            spark=spark,
            landed_lines=read_table(spark, folder, "landed_lines"),
            loaded_files=read_table(spark, folder, "loaded_files"),
            feed_events=read_table(spark, folder, "feed_events"),
            suppressed_users=read_table(spark, folder, "suppressed_users"),
        )
