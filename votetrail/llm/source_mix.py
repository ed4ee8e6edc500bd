"""Mix sources to target weights by nested hash thresholds.

Every document has a fixed 60-bit hash.  A source whose target is a share of its
own size takes the documents whose hash lies below a threshold.  The threshold
comes from histograms: sizes are summed by source and hash bucket, the bucket in
which the budget runs out is found, and only that bucket is cut finer.  No
document is sorted, and a rerun makes the same choice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votetrail.llm.budget_thresholds import PLACE_BITS, fill_budgets, joined, writer
from votetrail.session import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts 0."""
    spaced = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")
    breaks = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))
    edges = F.startswith(spaced, F.lit(" ")).cast("int") + F.endswith(spaced, F.lit(" ")).cast("int")
    return F.when(text.isNull() | spaced.isin("", " "), 0).otherwise(breaks + 1 - edges).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total_share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Target size of each source, from rows (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn.  Together
    they get ``total_share`` of all sizes, by weight, but none more than
    ``most_repeats`` times its size; what that cuts off goes to the others by
    weight, until none is above.  That is one level L with target =
    min(cap, L * weight): sources fill up in the order of cap / weight, so
    running sums in that order give L.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = reduce(lambda rest, i: F.when(turn == i, F.lit(weights[i])).otherwise(rest), range(len(weights)), F.lit(None))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    levels = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.lit(most_repeats) * F.col("source_size"))
              .withColumn("filled", F.sum("cap").over(filling) - F.col("cap"))
              .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(filling) + F.col("weight"))
              .withColumn("budget", F.lit(total_share) * F.sum("source_size").over(everything))
              .withColumn("level", (F.col("budget") - F.col("filled")) / F.col("open_weight"))
              .withColumn("below_cap", F.col("level") * F.col("weight") < F.col("cap"))
              .withColumn("level", F.min(F.when(F.col("below_cap"), F.struct("filled", "level"))).over(everything)["level"]))
    target = F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("level") * F.col("weight")))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def place(key: str) -> Column:
    """The fixed place of a document among all others."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - PLACE_BITS)


def plan_mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
             **targets) -> tuple[DataFrame, DataFrame]:
    """Size and place of each document, and what the mix takes of each source.

    The second frame has ``source``, ``source_size``, ``target``, ``full`` (how
    often every document is taken) and ``threshold`` (places below it are taken
    once more).  ``targets`` are the options of ``source_targets``.
    """
    written = writer(docs.sparkSession, shared_dir(docs.sparkSession, "source-mix"))
    sizes = written(docs.select(F.col(key).alias("doc_id"), F.col(source).cast("string").alias("source"),
                                word_count(F.col(text)).alias("size"), place(key).alias("place")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = source_targets(totals, **targets).withColumn("full", full.cast("long"))
    plan = written(plan.withColumn("rest", F.col("target") - F.col("full") * F.col("source_size")), "targets")
    found = fill_budgets(sizes.withColumnRenamed("source", "part"),
                         plan.select(F.col("source").alias("part"), "rest"), written).withColumnRenamed("part", "at")
    return sizes, written(plan.join(found, F.col("source").eqNullSafe(F.col("at"))).drop("rest", "at"), "plan")


def times_taken(at: Column) -> Column:
    return F.col("full") + (at < F.col("threshold")).cast("long")


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How much of each document the mix takes: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    ``taken`` is a whole multiple of ``size``: a target of 1.3 times its source
    takes every document once and, by hash, documents with 30 % of the words once
    more.  Null sources form one source; documents without words take 0; rows
    that repeat a key are taken or left together.  An empty table gives no rows.
    ``options`` are those of ``plan_mix``.
    """
    sizes, plan = plan_mix(docs, **options)
    return joined(sizes, plan, "source").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * times_taken(F.col("place"))).alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them, with the same columns."""
    plan = plan_mix(docs, key=key, source=source, **options)[1].select(
        F.col("source").alias("mix_source"), "full", "threshold")
    kept = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    rows = docs.select(kept, F.col(source).cast("string").alias("mix_source"), place(key).alias("place"))
    times = times_taken(F.col("place")).cast("int")
    return (joined(rows, plan, "mix_source").select("row", times.alias("times")).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))
