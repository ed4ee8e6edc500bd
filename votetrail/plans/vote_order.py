"""The votes of the log table stored in machine and time order, with an index of the machines.

Putting votes in order is the costly part of every gap and burst report.  Here it
is done once: each vote is stored with its place within its region and round, and
later reports read the places instead of sorting again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.constants import DEFAULT_BURST_MIN_RUN, DEFAULT_BURST_SECONDS, validate_positive_int, validate_region, validate_round
from votetrail.functions.timecols import seconds_between
from votetrail.operators import bursts as B
from votetrail.operators import gaps as G
from votetrail.operators.sequence import SEGMENT, split_ordered, with_previous, with_row_numbers
from votetrail.plans.line_reports import stage
from votetrail.session import shared_dir
from votetrail.sources import sinks
from votetrail.sources.tables import machine_log

PLACE_GROUP = ("region", "round_no")


def store_in_order(votes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write votes with their ``pos`` to ``votes`` and one row per machine to ``index``, below ``out_dir``.

    Within a region and round, votes are ordered by source, time and id and
    numbered from 1.  Files are sorted by place, so a range of places touches few.
    """
    spark, order = votes.sparkSession, ("source", *G.ORDER)
    placed = with_row_numbers(split_ordered(votes, PLACE_GROUP, order), PLACE_GROUP, order, "pos")
    sinks.write_partitioned(placed, f"{out_dir}/votes", sort_cols=("pos",))
    stored = spark.read.schema(placed.schema).parquet(f"{out_dir}/votes")
    index = stored.groupBy(*G.MACHINE).agg(
        F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return stored, stage(spark, index, f"{out_dir}/index")


def gaps_in_order(stored: DataFrame) -> DataFrame:
    """Each stored vote with its place and the seconds since its machine's previous vote, without another range split or copy."""
    before = with_previous(stored, PLACE_GROUP, ("pos",), ("source", "ts", "id"))
    same = F.col("prev_source") == F.col("source")
    return before.select(SEGMENT, "pos", *G.MACHINE, *G.ORDER, F.when(same, F.col("prev_ts")).alias("prev_ts"), F.when(same, F.col("prev_id")).alias("prev_id"),
                         F.when(same, seconds_between(F.col("prev_ts"), F.col("ts"))).alias("gap_s"))


def candidates_in_order(gaps: DataFrame, seconds: int) -> DataFrame:
    """Votes of :func:`gaps_in_order` within ``seconds`` of the one before, with the anchor of their run.

    A machine's first vote always breaks runs, so anchors carried along the
    places of a region and round never pass from one machine to the next.
    """
    return B.candidates_of_gaps(gaps, seconds, PLACE_GROUP, ("pos",))


def votes_of_machine(stored: DataFrame, index: DataFrame, region: str, round_no: int, source: str) -> DataFrame:
    """One machine's votes in order, found by the places that the index gives."""
    group = (F.col("region") == validate_region(region)) & (F.col("round_no") == validate_round(round_no))
    machine = index.where(group & (F.col("source") == source)).first()
    first, last = (machine["first_pos"], machine["last_pos"]) if machine else (1, 0)
    return stored.where(group & F.col("pos").between(first, last)).drop(SEGMENT).orderBy("pos")


def vote_order_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store all votes in order and return the index of their machines.

    The gap histogram made from the stored votes is written to ``gap_histogram``,
    and the votes of the machine with the most of them to ``busiest_machine``.
    """
    out_dir = out_dir or shared_dir(spark, "vote_order_index")
    stored, index = store_in_order(G.votes_only(machine_log(spark, root)), out_dir)
    G.gap_histogram(gaps_in_order(stored)).write.mode("overwrite").parquet(f"{out_dir}/gap_histogram")
    busiest = index.orderBy(F.desc(F.col("last_pos") - F.col("first_pos")), *G.MACHINE).first()
    if busiest:
        votes_of_machine(stored, index, *(busiest[c] for c in G.MACHINE)).write.mode("overwrite").parquet(f"{out_dir}/busiest_machine")
    return index


def machine_burst_profile(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS,
                          min_run: int = DEFAULT_BURST_MIN_RUN, out_dir: str | None = None) -> DataFrame:
    """Each machine's votes, fast votes, reported bursts, votes in them and longest run of fast votes.

    The votes are put in order once.  The rows of the burst report and the gap
    histogram come from the same stored order and are written to ``bursts`` and
    ``gap_histogram``.  A machine without fast votes has zeros.
    """
    validate_positive_int("S", seconds)
    validate_positive_int("Q", min_run)
    out_dir = out_dir or shared_dir(spark, "machine_burst_profile")
    stored, index = store_in_order(G.votes_only(machine_log(spark, root)), out_dir)
    gaps = gaps_in_order(stored)
    G.gap_histogram(gaps).write.mode("overwrite").parquet(f"{out_dir}/gap_histogram")
    fast = stage(spark, candidates_in_order(gaps, seconds), f"{out_dir}/fast_votes")
    B.burst_rows(fast, B.run_summary(fast, min_run)).write.mode("overwrite").parquet(f"{out_dir}/bursts")

    reported = F.col("n") >= min_run + 1
    runs = fast.groupBy(*G.MACHINE, "anchor_id").agg(F.count("*").alias("n"))
    profile = runs.groupBy(*G.MACHINE).agg(
        F.sum("n").alias("fast_votes"), F.count_if(reported).alias("bursts"), F.sum(F.when(reported, F.col("n"))).alias("burst_votes"),
        F.max("n").alias("longest_run"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fast_votes", "bursts", "burst_votes", "longest_run")]
    machines = index.select(*G.MACHINE, (F.col("last_pos") - F.col("first_pos") + 1).alias("votes"))
    same = [machines[c].eqNullSafe(profile[c]) for c in G.MACHINE]
    return machines.join(profile, same, "left").select(*[machines[c] for c in G.MACHINE], "votes", *counts)
