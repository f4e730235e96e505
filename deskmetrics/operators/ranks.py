"""Positions in a whole table's order without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, keys: Sequence[str], value: str, bucket_width: int, name: str = "rank") -> DataFrame:
    """Number the rows of each group of non-NULL ``keys`` from 1 by ``value``.

    ``value`` is a whole number; equal values are numbered in any order. Rows are
    sorted only within buckets of ``bucket_width`` values, after the number of rows
    in earlier buckets, one per group and bucket, has been added up.
    """
    keys = list(keys)
    rows = df.withColumn("_bucket", F.floor(F.col(value) / F.lit(bucket_width)))
    so_far = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy(*keys, "_bucket")
        .agg(F.count("*").alias("_n"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_n").over(so_far), F.lit(0)).alias("_earlier"))
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value)
    return (
        rows.join(earlier, [*keys, "_bucket"])
        .withColumn(name, F.col("_earlier") + F.row_number().over(inside))
        .drop("_bucket", "_earlier")
    )
