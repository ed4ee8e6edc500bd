"""Jobs over the text tables: each reads whole tables from one folder and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.llm import (
    benchmark_leaks, domain_score, language_id, license_scan, line_runs, nearest_vectors, quality_resample, secret_scan,
    simhash_groups, source_mix, token_alignment, token_store)
from votetrail.session import shared_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The tokenizer's file as text, read once where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents into token files and list each document's place, length and checksum from them."""
    path = token_store.write_tokens(table(spark, root, "documents"), shared_dir(spark, "tokens"), tokenizer_json())
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """Mix the sources of all documents to their target weights."""
    return source_mix.mix_sources(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def quality_resample_keep(spark: SparkSession, root: str) -> DataFrame:
    """Documents that importance resampling towards the labelled good ones keeps."""
    kept = quality_resample.resample(table(spark, root, "documents"), table(spark, root, "labels"))
    return kept.select("doc_id", "sampling_key")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the secrets in every document."""
    found = secret_scan.scan(table(spark, root, "documents")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language from its text, learning from three quarters of the documents."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Find the licence phrases and notices in every document."""
    found = license_scan.scan(table(spark, root, "documents").select("doc_id", "text"))
    places = [F.col("places")[label] for label in license_scan.PHRASES]
    return found.select(
        "doc_id", "n_words", sum(F.coalesce(p["n"], F.lit(0)) for p in places).cast("long").alias("n_base"),
        F.least(*[p["first"] for p in places]).alias("first_word"), F.greatest(*[p["last"] for p in places]).alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", "noticed")), ",").alias("labels"), "score")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """List the documents that hold a benchmark item, with the item and how much of it."""
    return benchmark_leaks.benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by how much more typical it is of good texts than of all texts."""
    return domain_score.score_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def nearest_vectors_of_every_20th(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    return nearest_vectors.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and group those that are near duplicates of one another."""
    return simhash_groups.near_duplicates(table(spark, root, "documents"))


def file_batches(docs: DataFrame, batches: int = 4) -> Iterator[DataFrame]:
    """A table's files in ``batches`` groups, as if they had arrived one group after the other."""
    files = [unquote(path) for path in docs.inputFiles()]
    for k in range(min(batches, len(files))):
        yield docs.sparkSession.read.schema(docs.schema).parquet(*files[k::batches])


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop the lines that ten documents or more share from every document."""
    docs = table(spark, root, "documents")
    runs = line_runs.LineRuns(spark, shared_dir(spark, "line-runs"))
    for batch in file_batches(docs):
        runs.add(batch)
    return runs.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer over all documents and count their links."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    found = token_alignment.align_documents(table(spark, root, "documents"), tokenizer_json("byte_bpe_50k.json"), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return (token_alignment.score_links(found.withColumn("groups_sha256", digest).drop("groups"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
