"""The corpus pipeline: raw documents in, a clean and balanced training mixture out.

Each stage reads what the stage before it has written, so that a lost executor
or a stopped run never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skymart.llm.decontaminate import without_contaminated
from skymart.llm.mixture import mix_sources
from skymart.llm.pseudonyms import with_pseudonyms
from skymart.llm.similarity_join import one_of_each_group
from skymart.llm.stored import store
from skymart.llm.toxicity import without_toxic


# Rows that Spark hands to Python at once: whole texts are long, and each batch is held several times over.
BATCH_ROWS = 2000


def _limit_batches(spark: SparkSession) -> None:
    """Let the session hand at most ``BATCH_ROWS`` documents at once to Python; a lower limit stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    _limit_batches(spark)
    return without_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    _limit_batches(spark)
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark go."""
    return without_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Personal numbers, dates and addresses become pseudonyms; n_chars follows the text."""
    _limit_batches(spark)
    hidden = with_pseudonyms(docs, "corpus", "__replaced")
    return hidden.selectExpr(*["CAST(length(text) AS BIGINT) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents in the proportions that the model shall see, with the pass and position of each."""
    return mix_sources(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("hide_personal_data", hide_personal_data),
    ("mix_by_source", mix_by_source),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; every stage's result is stored."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, source_dir), name)
    return docs
