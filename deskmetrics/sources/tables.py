"""Readers for the desk's tables, with the expected types fixed at the boundary.

Tables are Parquet, one dataset per table, found as ``<tables_dir>/<name>.parquet``.
Selecting the columns with explicit casts keeps column pruning and predicate
pushdown intact (a cast to the stored type is removed by the optimizer) and
makes a mistyped export fail loudly at the first action.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The six columns every analysis reads.
TICKET_COLUMNS = ["id_request", "moderator", "team", "request_time", "start_time", "finish_time"]

TICKET_SCHEMA = StructType(
    [
        StructField("id_request", LongType()),
        StructField("moderator", LongType()),
        StructField("team", StringType()),
        StructField("request_time", TimestampNTZType()),
        StructField("start_time", TimestampNTZType()),
        StructField("finish_time", TimestampNTZType()),
        StructField("channel", StringType()),
        StructField("subject", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

EXCLUDED_SCHEMA = StructType(
    [
        StructField("moderator", LongType()),
        StructField("listed_on", DateType()),
        StructField("note", StringType()),
    ]
)

SHEET_CELL_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("sheet_name", StringType()),
        StructField("sheet_index", IntegerType()),
        StructField("row_num", IntegerType()),
        StructField("col_ref", StringType()),
        StructField("cell_type", StringType()),
        StructField("value", StringType()),
        StructField("date1904", BooleanType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All exported ticket records: the six ticket columns plus channel,
    subject and loaded_at. Columns missing from an export read as NULL."""
    return _typed(spark.read.parquet(table_path(tables_dir, "tickets")), TICKET_SCHEMA)


def read_excluded_moderators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(
        spark.read.parquet(table_path(tables_dir, "excluded_moderators")), EXCLUDED_SCHEMA
    )


def read_sheet_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _typed(spark.read.parquet(table_path(tables_dir, "sheet_cells")), SHEET_CELL_SCHEMA)


def ticket_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ticket records as a stream of Parquet files.

    ``path`` is either a folder that new files land in, or one Parquet file;
    a file stream needs a folder, so a single file is read through its folder
    with a name filter.
    """
    reader = spark.readStream.schema(TICKET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return _typed(reader.parquet(path), TICKET_SCHEMA)
