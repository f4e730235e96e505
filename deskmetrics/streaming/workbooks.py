"""Incremental ingest of workbooks as their cells land in a folder.

A workbook's cells may arrive in several files and at different times. Every
batch keeps the cells that landed and reads the workbooks they belong to again
from all their cells so far; those rows replace the workbook's earlier ones. A
cell that was seen before is skipped, so a workbook delivered twice never doubles
or changes its rows. When a batch is replayed after a failure it ignores its own
earlier attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from deskmetrics.sources.tables import SHEET_CELL_SCHEMA
from deskmetrics.sources.workbook import workbook_rows
from deskmetrics.streaming.sinks import read_batches, run_available, write_batch

INGESTED_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("row_num", IntegerType()),
        StructField("id_request", LongType()),
        StructField("moderator", LongType()),
        StructField("team", StringType()),
        StructField("request_time", TimestampNTZType()),
        StructField("start_time", TimestampNTZType()),
        StructField("finish_time", TimestampNTZType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [*INGESTED_SCHEMA.fields[:2], StructField("reason", StringType()), *INGESTED_SCHEMA.fields[2:]]
)
FILES_SCHEMA = StructType([StructField("file_name", StringType())])


# Folders that the stored cells of a batch are spread over.
NAME_BUCKETS = 64


def cell_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SHEET_CELL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def _latest_rows(spark: SparkSession, out_root: str, name: str, schema: StructType) -> DataFrame:
    """The rows under ``name`` of every workbook from the last batch that read it."""
    last = read_batches(spark, os.path.join(out_root, "files"), FILES_SCHEMA).groupBy(
        F.col("file_name").alias("source_file")
    ).agg(F.max("batch_id").alias("batch_id"))
    rows = read_batches(spark, os.path.join(out_root, name), schema)
    return rows.join(last, ["source_file", "batch_id"], "left_semi").drop("batch_id")


def ingested_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """All typed rows so far."""
    return _latest_rows(spark, out_root, "tickets", INGESTED_SCHEMA)


def quarantined_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """All rejected rows so far with their reasons. A row that was rejected only
    because a part of its workbook was still missing is no longer among them."""
    return _latest_rows(spark, out_root, "quarantine", QUARANTINE_SCHEMA)


def run_incremental_ingest(
    spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest newly landed workbooks. ``ingested_rows``, which is returned, and
    ``quarantined_rows`` read what was written.

    Cells are kept in ``<out>/cells`` by a bucket of their workbook's name, and a
    batch reads only the buckets of the workbooks that it brings.
    """
    address = ["file_name", "sheet_index", "row_num", "col_ref"]
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(NAME_BUCKETS)).cast("int")
    cells_dir = os.path.join(out_root, "cells")
    kept_schema = StructType([*SHEET_CELL_SCHEMA.fields, StructField("bucket", IntegerType())])

    def on_batch(cells: DataFrame, batch_id: int) -> None:
        cells = cells.withColumn("bucket", bucket)
        touched = [r["bucket"] for r in cells.select("bucket").distinct().collect()]
        kept = read_batches(spark, cells_dir, kept_schema).where(F.col("bucket").isin(touched))
        new = cells.dropDuplicates(address).join(kept.where(F.col("batch_id") < batch_id), address, "left_anti")
        write_batch(new.select(*kept_schema.names), cells_dir, batch_id, "bucket")
        kept = read_batches(spark, cells_dir, kept_schema).where(
            F.col("bucket").isin(touched) & (F.col("batch_id") <= batch_id)
        )
        names = kept.where(F.col("batch_id") == batch_id).select("file_name").distinct()
        good, bad = workbook_rows(kept.join(names, "file_name", "left_semi").select(*SHEET_CELL_SCHEMA.names))
        write_batch(good, os.path.join(out_root, "tickets"), batch_id)
        write_batch(bad, os.path.join(out_root, "quarantine"), batch_id)
        write_batch(names, os.path.join(out_root, "files"), batch_id)

    run_available(cell_stream(spark, source, max_files_per_trigger), on_batch, os.path.join(out_root, "_checkpoint"))
    return ingested_rows(spark, out_root)
