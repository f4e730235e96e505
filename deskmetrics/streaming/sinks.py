"""Idempotent micro-batch sinks for ``foreachBatch``.

Each micro-batch writes its output to ``<root>/batch_id=<n>`` with overwrite.
When a query restarts after a failure, Structured Streaming replays the batch
that was not committed with the same id, so the replay replaces its earlier,
partial attempt instead of adding to it: output is written exactly once
without any external transaction log.

Aggregations run in update mode: each batch writes the new totals of the keys
it changed. The current table is the latest row per key over all batches, so
a batch never rewrites keys it did not touch.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(os.path.join(root, f"{BATCH_COLUMN}={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches written under ``root`` (an empty table if none yet)."""
    with_batch = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    try:
        return spark.read.schema(with_batch).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_batch)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent value of every key in an update-mode changelog."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def run_available(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Process everything available now through ``on_batch`` and stop.

    Progress is kept in ``checkpoint``; a later call resumes after the last
    committed batch. For a continuously running job use the same pieces with
    a processing-time trigger.
    """
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query
