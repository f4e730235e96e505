from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from deskmetrics.llm.tables import stored


def test_texts_reach_python_a_few_megabytes_at_a_time(spark):
    docs = spark.range(0, 8000, 1, 1).select(F.repeat(F.lit("word "), 500).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")

    def sizes(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    found = stored(docs.mapInArrow(sizes, "rows long, size long"), "sizes").agg(F.sum("rows"), F.max("size")).first()
    assert found[0] == 8000
    assert found[1] < 6_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_pipeline_stages_also_limit_what_their_writer_sends(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs = spark.createDataFrame([(1, "a b c", "en")], "doc_id long, text string, lang string")
    before = spark.conf.get(name)
    stages = dict(corpus_pipeline.STAGES)
    try:
        for stage in ("quality rules", "secrets", "language mix", "packing"):
            spark.conf.set(name, "64m")
            stages[stage](spark, docs, "")
            assert int(spark.conf.get(name)) <= 1 << 22
    finally:
        spark.conf.set(name, before)
