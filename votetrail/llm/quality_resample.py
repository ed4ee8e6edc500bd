"""Keep the documents most like good ones, by importance resampling.

Two generative models of hashed byte n-grams are compared: one of texts labelled
good (the target), one of all texts (the raw pool).  A document's importance
weight is the ratio of its probabilities under both.  Adding Gumbel noise to the
logarithm of the weight and taking the top k draws k documents without
replacement, each in proportion to its weight.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.llm.budget_thresholds import PLACE_BITS, fill_budgets, writer
from votetrail.llm.text_blocks import ngram_buckets, row_sums, text_blocks
from votetrail.session import shared_dir

NGRAM = 5
BITS = 18


def good_examples(labels: DataFrame, most: int) -> tuple[DataFrame, float]:
    """Ids of at most ``most`` documents labelled good, and the share of good documents.

    The share is the upper end of its 95 % interval, so that a small sample of
    labels rejects too few documents rather than too many.
    """
    counts = labels.where(F.col("quality").isNotNull()).agg(F.count("*").alias("n"), F.sum((F.col("quality") == 1).cast("long")).alias("good")).first()
    n, good = counts.n, counts.good or 0
    share = min(1.0, good / n + 2 * math.sqrt(good * (n - good) / n ** 3 + 1 / n ** 2)) if n else 1.0
    rate = min(1.0, most / max(good, 1))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(rate * (1 << 40))
    ids = labels.where((F.col("quality") == 1) & chosen).select(F.col("doc_id").alias("good_id")).distinct()
    return ids.limit(2 * most), share


def log_ratios(docs: DataFrame, labels: DataFrame, most: int = 50_000, prior: float = 1.0) -> tuple[np.ndarray, float]:
    """Log ratio of target to raw probability of every n-gram bucket, and the share of good documents.

    The raw model counts all documents.  The target model counts those labelled
    good, ``most`` at most (their ids are broadcast).
    """
    good, share = good_examples(labels, most)
    buckets = 1 << BITS

    def count(batches):
        raw, target = np.zeros(buckets + 1, np.int64), np.zeros(buckets + 1, np.int64)
        for batch in batches:
            flags = batch.column("good").to_numpy(zero_copy_only=False).astype(bool)
            for row, offsets, data in text_blocks(batch.column("text")):
                grams = ngram_buckets(data, offsets, NGRAM, BITS)
                raw += np.bincount(grams, minlength=buckets + 1)
                inside = np.repeat(flags[row:row + len(offsets) - 1], np.diff(offsets))
                target += np.bincount(grams[inside], minlength=buckets + 1)
        used = np.flatnonzero(raw[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                         names=["bucket", "raw", "target"])

    marked = (docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
              .join(F.broadcast(good), F.col("doc_id") == F.col("good_id"), "left")
              .select("text", F.col("good_id").isNotNull().alias("good")))
    sums = (marked.mapInArrow(count, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow())
    raw, target = np.zeros(buckets + 1), np.zeros(buckets + 1)
    at = sums["bucket"].to_numpy()
    raw[at], target[at] = sums["raw"].to_numpy(), sums["target"].to_numpy()
    if not target.sum():
        return np.zeros(buckets + 1, np.float32), share
    ratios = np.log((target + prior) / (raw * target.sum() / raw.sum() + prior))
    ratios[-1] = 0
    return ratios.astype(np.float32), share


def sampling_key(ratios: np.ndarray, text: Column, doc_id: Column) -> Column:
    """Log importance weight plus Gumbel noise; the noise depends on the id alone, so reruns agree.

    A text without n-grams can't be weighed and has no key.
    """
    shared = ratios.tobytes()

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        table = np.frombuffer(shared, np.float32)
        return pa.array(np.concatenate([np.zeros(0)] + [
            row_sums(table[ngram_buckets(data, offsets, NGRAM, BITS)], offsets) for _, offsets, data in text_blocks(texts)]))

    uniform = (F.pmod(F.xxhash64(doc_id, F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    judged = F.octet_length(text.cast("string")) >= NGRAM
    return F.when(judged, log_weight(text.cast("string")) - F.log(-F.log(uniform)))


def sampling_place(key: Column) -> Column:
    """Places that fall as keys rise, over the whole range of doubles that occur."""
    size = F.asinh(F.abs(key))  # of a large negative number itself it would lose all digits
    return ((F.lit(64.0) - F.when(key < 0, -size).otherwise(size)) * float(1 << (PLACE_BITS - 7))).cast("long")


def resample(docs: DataFrame, labels: DataFrame, keep_share: float | None = None, **options) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws, with ``sampling_key`` added.

    ``labels`` (``doc_id``, ``quality`` 1 or 0) says which documents are good.
    ``keep_share`` of the rows with n-grams are drawn, by default the share of good
    documents among the labelled.  A null text or one shorter than an n-gram has a
    null key and stays only where the share is 1, so that nothing is rejected.
    Rows with the same id and text are drawn together.  Without good labels all
    weights are equal, and an empty table gives no rows.  Other columns pass
    through, but a column ``sampling_key`` is replaced.
    """
    ratios, share = log_ratios(docs, labels, **options)
    share = share if keep_share is None else keep_share
    keyed = docs.withColumn("sampling_key", sampling_key(ratios, F.col("text"), F.col("doc_id")))
    if share >= 1:
        return keyed
    written = writer(docs.sparkSession, shared_dir(docs.sparkSession, "resample"))
    places = written(keyed.select(F.lit(0).alias("part"), F.lit(1).cast("long").alias("size"),
                                  sampling_place(F.col("sampling_key")).alias("place"))
                     .where("place IS NOT NULL"), "places")
    budget = places.groupBy("part").agg((F.count("*") * share).alias("rest"))
    cut = fill_budgets(places, budget, written).first()
    return keyed.where(sampling_place(F.col("sampling_key")) < (cut.threshold if cut else 0))
