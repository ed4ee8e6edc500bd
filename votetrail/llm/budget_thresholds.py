"""Thresholds that meet a budget exactly, found from nested histograms instead of a sort.

Every item has a ``place`` below 2**60 and a ``size``.  Sizes are summed by part
and bucket of places, the bucket in which a part's budget runs out is found, and
only that bucket is cut finer, 4,096 ways each time, until it holds one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACE_BITS = 60
STEP_BITS = 12


def writer(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a frame below a shared folder and reads it back, which cuts its lineage."""
    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")
    return written


def joined(rows: DataFrame, plan: DataFrame, part: str = "part", broadcast_parts: int = 100_000) -> DataFrame:
    """``rows`` with their part's line of ``plan``, which is broadcast only if it is known to be short."""
    plan = plan.withColumnRenamed(part, "of")
    if plan.limit(broadcast_parts + 1).count() <= broadcast_parts:
        plan = F.broadcast(plan)
    return rows.join(plan, F.col(part).eqNullSafe(F.col("of"))).drop("of")


def refine(items: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Cut each open part's boundary bucket into ``2**STEP_BITS`` and move its threshold to the new boundary."""
    width = 1 << shift
    inside = joined(items, plan.where("open").select("part", "threshold", "rest")) \
        .where((F.col("place") >= F.col("threshold")) & (F.col("place") - F.col("threshold") < width << STEP_BITS))
    bucket = F.shiftright(F.col("place") - F.col("threshold"), shift)
    sums = (inside.groupBy("part", "threshold", "rest", bucket.alias("bucket"))
            .agg(F.sum("size").alias("inside"), (F.min("place") == F.max("place")).alias("single")))
    upto = F.sum("inside").over(Window.partitionBy("part").orderBy("bucket"))
    left = F.col("rest") - F.col("upto") + F.col("inside")
    # A bucket of one place can't be cut: it is taken if that comes nearer to the target.
    taken = F.col("single") & (F.col("inside") - left < left)
    found = (sums.withColumn("upto", upto).where((F.col("upto") > F.col("rest")) & (left >= 0))
             .select(F.col("part").alias("at"), left.alias("new_rest"), (~F.col("single")).alias("new_open"),
                     (F.col("threshold") + (F.col("bucket") + taken.cast("long")) * width).alias("new_threshold")))
    ended = F.col("new_threshold").isNull()  # the budget covers all that was left
    moved = F.when(ended, F.col("threshold") + (width << STEP_BITS)).otherwise(F.col("new_threshold"))
    return (plan.join(found, F.col("open") & F.col("part").eqNullSafe(F.col("at")), "left")
            .select("part",
                    F.when(F.col("open"), moved).otherwise(F.col("threshold")).alias("threshold"),
                    F.coalesce("new_rest", "rest").alias("rest"),
                    (F.col("open") & F.coalesce("new_open", F.lit(False))).alias("open")))


def fill_budgets(items: DataFrame, budgets: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The ``threshold`` of each ``part`` below which its items' sizes add up to about ``rest``.

    ``items`` has ``part``, ``place`` and ``size``, ``budgets`` one row for each
    part, null included.  A part's total differs from its budget by half of one
    item's size (or of the items that share one place) at most, if it has that much.
    """
    plan = written(budgets.select("part", F.col("rest").cast("double").alias("rest"), F.lit(0).cast("long").alias("threshold"),
                                  (F.col("rest") > 0).alias("open")), "plan")
    for shift in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        plan = written(refine(items, plan, shift), f"plan-{shift}")
        if plan.where("open").isEmpty():
            break
    return plan.select("part", "threshold")
