"""Reading document tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.session import fresh_dir
from deskmetrics.sources.tables import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` (NULL text read as empty), plus the named columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *more,
    )


_BYTES_PER_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession, size: int = 1 << 22) -> None:
    """Send rows to Python in batches of about ``size`` bytes at most from now on."""
    spark.conf.set(_BYTES_PER_BATCH, str(size))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python in batches of a few megabytes at most, for jobs run inside.

    Ten thousand rows, Spark's usual batch, are tens of megabytes of text; both
    sides hold such a batch more than once and keep much of that memory.
    """
    before = spark.conf.get(_BYTES_PER_BATCH)
    limit_batches(spark)
    try:
        yield
    finally:
        spark.conf.set(_BYTES_PER_BATCH, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks. Pages are closed by size from the first
    row on, since a row may hold megabytes.
    """
    path = fresh_dir(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SQL_TYPES = {pa.int64(): "long", pa.string(): "string", pa.bool_(): "boolean"}
_BATCH_ROWS = 10_000
_BATCH_CHARS = 1 << 22


def map_rows(df: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], **columns: pa.DataType) -> DataFrame:
    """The rows that ``step`` yields, given the rows of each partition in order.

    Rows pass through in batches, so that ``step`` may carry what it needs from
    row to row while a partition of any size takes bounded memory.
    """

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], names=list(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns]))
        held: list[tuple] = []
        size = 0
        for row in step(rows):
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, str))
            if len(held) == _BATCH_ROWS or size > _BATCH_CHARS:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return df.mapInArrow(run, ", ".join(f"{name} {_SQL_TYPES[kind]}" for name, kind in columns.items()))


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps whose results are large."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
