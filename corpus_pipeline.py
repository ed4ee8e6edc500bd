"""Turn raw documents into training data: five stages, each written as Parquet and read by the next.

1. quality    -- importance resampling towards documents labelled good; the rest go.
2. duplicates -- one row of each group of near duplicates stays, whatever their ids.
3. benchmarks -- documents that hold a benchmark question go.
4. mixing     -- sources are brought to their target weights; a document taken twice is there twice.
5. tokens     -- token files, listed with each document's place in them.

Every function takes the session, the documents that the stage before kept, and
the folder of the other tables.  All but the last return the columns of
``documents``.  An empty input passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.llm.benchmark_leaks import benchmark_leaks
from votetrail.llm.budget_thresholds import writer
from votetrail.llm.quality_resample import resample
from votetrail.llm.queries import table, tokenizer_json
from votetrail.llm.simhash_groups import near_duplicates
from votetrail.llm.source_mix import mixed_documents
from votetrail.llm.token_store import read_tokens, write_tokens
from votetrail.session import shared_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return resample(docs, table(spark, sf_dir, "labels")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Rows may share an id or have none, so each gets a number of its own, written down to keep it.
    rows = writer(spark, shared_dir(spark, "corpus-rows"))(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    copies = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).where("doc_id != component_id")
    return rows.join(copies.select(F.col("doc_id").alias("__row")), "__row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    leaks = benchmark_leaks(docs, table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = write_tokens(docs, shared_dir(spark, "corpus-tokens"), tokenizer_json())
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.lit(path).alias("path"))


STAGES = [
    ("quality", keep_quality),
    ("duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("tokens", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns what the last one lists."""
    folder = shared_dir(spark, "corpus-pipeline")
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
