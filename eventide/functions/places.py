"""Numbering of whole tables without passing them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``df`` with the column ``name``: each row's place in the given order, from 1.

    Rows are dealt into ranges of the order. Each range is numbered on its own
    and starts after the rows of the ranges before it.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    starts = ranged.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(starts, "_range").withColumn(name, F.col("_start") + own).drop("_range", "_start")
