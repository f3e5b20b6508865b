"""The hand-kept suppression list (users kept out of marketing audiences)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.ids import strict_bigint

SEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def load_suppression_list(raw: DataFrame) -> DataFrame:
    """Type the list: ``user_id`` text becomes a bigint (surrounding spaces
    ignored, NULL kept, any other text fails the load); login and reason are
    copied unchanged. Every input row is kept, repeats included."""
    return raw.select(
        strict_bigint(F.col("user_id"), "suppression list user_id").alias("user_id"),
        F.col("user_login").cast("string"),
        F.col("reason").cast("string"),
    )


def read_suppression_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the list from a headed CSV file (``user_id,user_login,reason``)."""
    raw = spark.read.schema(SEED_SCHEMA).option("header", "true").csv(path)
    return load_suppression_list(raw)
