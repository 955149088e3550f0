"""The corpus pipeline's stages on small tables."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline


def test_stages_hand_few_long_texts_at_once_to_python(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    docs = spark.range(0, 5000, 1, 1).selectExpr("id AS doc_id", "'some words' AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    try:
        corpus_pipeline.hide_personal_data(spark, docs, "")
        taken = [r["n"] for r in docs.mapInArrow(sizes, "n bigint").collect()]
        assert sum(taken) == 5000 and max(taken) <= corpus_pipeline.BATCH_ROWS
        spark.conf.set(key, 100)
        corpus_pipeline.hide_personal_data(spark, docs, "")
        assert spark.conf.get(key) == "100"  # a lower limit stays
    finally:
        spark.conf.set(key, before)
