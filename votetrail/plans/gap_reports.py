"""Jobs over the log table: gaps between votes, histograms and bursts.

Every job takes a session and the folder holding the tables, reads
``machine_log`` with its fixed schema and returns a DataFrame.  Optional
``region`` and ``round_no`` arguments are validated and pushed to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votetrail.constants import (DEFAULT_BURST_MIN_RUN, DEFAULT_BURST_SECONDS, validate_positive_int)
from votetrail.operators import bursts as B
from votetrail.operators import gaps as G
from votetrail.sources import sinks
from votetrail.sources.tables import machine_log, restrict

GRID_SECONDS = (2, 5, 10, 20, 30, 60)
GRID_MIN_RUNS = (1, 2, 3, 5, 8)


def _votes(spark: SparkSession, root: str, region=None, round_no=None) -> DataFrame:
    return G.votes_only(restrict(machine_log(spark, root), region, round_no))


def _region_rounds(spark: SparkSession, root: str, region=None, round_no=None) -> DataFrame:
    """Region-rounds that have at least one log row (a tiny aggregate)."""
    return restrict(machine_log(spark, root), region, round_no).select("region", "round_no").distinct()


def prev_vote_gap(spark: SparkSession, root: str, region=None, round_no=None) -> DataFrame:
    """Every vote with its machine's previous vote and the seconds between them."""
    gaps = G.with_gaps(_votes(spark, root, region, round_no))
    return gaps.select("id", "region", "round_no", "source", "ts", "prev_id", "prev_ts",
                       F.col("gap_s").cast("long").alias("gap_s"))


def gap_histogram(spark: SparkSession, root: str, region=None, round_no=None) -> DataFrame:
    """Per region and round, how many votes came n seconds after the machine's previous vote."""
    return G.gap_histogram(G.with_gaps(_votes(spark, root, region, round_no)))


def write_gap_histogram_csv(hist: DataFrame, out_dir: str) -> None:
    """One report per region and round: ``uf;segundos_depois;frequencia``, ascending by gap."""
    sinks.write_csv_report(hist.withColumn("uf", F.col("region")), out_dir,
                           partition_cols=("region", "round_no"),
                           columns=("uf", "gap_s", "frequency"),
                           sort_cols=("gap_s",),
                           header_names=("uf", "segundos_depois", "frequencia"))


def gap_histogram_national(spark: SparkSession, root: str) -> DataFrame:
    """Gap histogram over all regions per round (machines never mix across regions)."""
    return G.gap_histogram(G.with_gaps(_votes(spark, root)), group=("round_no",))


def histogram_round_diff(spark: SparkSession, root: str) -> DataFrame:
    """Each region's histogram of round 1 against round 2, gap by gap."""
    return G.histogram_round_diff(gap_histogram(spark, root))


def zero_gap_votes(spark: SparkSession, root: str) -> DataFrame:
    """Votes in the same second as the machine's previous vote."""
    gaps = G.with_gaps(_votes(spark, root))
    return gaps.where(F.col("gap_s") == 0).select("id", "region", "round_no", "source", "ts", "prev_id")


def fast_vote_candidates(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS,
                         region=None, round_no=None) -> DataFrame:
    """Votes that followed the machine's previous vote within ``seconds`` (0 to S inclusive)."""
    validate_positive_int("S", seconds)
    gaps = G.with_gaps(_votes(spark, root, region, round_no))
    return (gaps.where(B.is_candidate(seconds))
            .select("id", "region", "round_no", "source", "ts", "prev_id",
                    F.col("gap_s").cast("long").alias("gap_s")))


def _runs(spark, root, seconds, min_run, region=None, round_no=None):
    validate_positive_int("S", seconds)
    validate_positive_int("Q", min_run)
    cands = B.candidate_runs(_votes(spark, root, region, round_no), seconds)
    return cands, B.run_summary(cands, min_run)


def vote_bursts(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS,
                min_run: int = DEFAULT_BURST_MIN_RUN, region=None, round_no=None) -> DataFrame:
    """Rows of reported runs of fast votes: the project's burst report."""
    cands, runs = _runs(spark, root, seconds, min_run, region, round_no)
    return B.burst_rows(cands, runs).select("region", "round_no", "id", "source", "ts", "gap_s", "run_no")


def write_bursts_csv(spark: SparkSession, root: str, bursts: DataFrame, out_dir: str,
                     seconds: int, min_run: int, region=None, round_no=None) -> None:
    """One report per region and round for this ``S``/``Q``, header even without runs.

    Columns ``uf;id;arquivo;data_hora;segundos_depois``; ``arquivo`` is the
    machine key; rows ordered by source, time and id.
    """
    expected = [{"region": r["region"], "round_no": r["round_no"]}
                for r in _region_rounds(spark, root, region, round_no).collect()]
    sinks.write_csv_report(bursts.withColumn("uf", F.col("region")),
                           f"{out_dir.rstrip('/')}/s={seconds}/q={min_run}",
                           partition_cols=("region", "round_no"),
                           columns=("uf", "id", "source", "ts", "gap_s"),
                           sort_cols=("source", "ts", "id"),
                           header_names=("uf", "id", "arquivo", "data_hora", "segundos_depois"),
                           expected_partitions=expected)


def burst_runs(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS,
               min_run: int = DEFAULT_BURST_MIN_RUN) -> DataFrame:
    """One row per reported burst: machine, anchor, first candidate, end, length, gap range."""
    _, runs = _runs(spark, root, seconds, min_run)
    return runs.select("region", "round_no", "source", "first_id", "anchor_id", "anchor_ts", "last_ts",
                       "candidates", "votes", "min_gap", "max_gap")


def burst_count(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS,
                min_run: int = DEFAULT_BURST_MIN_RUN, region=None, round_no=None) -> DataFrame:
    """Reported bursts and their candidate votes per region and round, zero where none."""
    _, runs = _runs(spark, root, seconds, min_run, region, round_no)
    counts = runs.groupBy("region", "round_no").agg(F.count(F.lit(1)).alias("bursts"),
                                                    F.sum("candidates").alias("burst_votes"))
    return (_region_rounds(spark, root, region, round_no)
            .join(counts, on=["region", "round_no"], how="left")
            .select("region", "round_no",
                    F.coalesce("bursts", F.lit(0)).cast("long").alias("bursts"),
                    F.coalesce("burst_votes", F.lit(0)).cast("long").alias("burst_votes")))


def burst_parameter_grid(spark: SparkSession, root: str, seconds: Sequence[int] = GRID_SECONDS,
                         min_runs: Sequence[int] = GRID_MIN_RUNS) -> DataFrame:
    """Bursts, burst votes and machines for every ``(S, Q)`` pair and region-round, zeros included."""
    for q in min_runs:
        validate_positive_int("Q", q)
    runs = B.parameter_grid_runs(_votes(spark, root), seconds)
    qs = F.explode(F.array(*[F.lit(q) for q in min_runs])).alias("q")
    per_q = (runs.select("*", qs).where(F.col("candidates") >= F.col("q") + 1)
             .groupBy("s", "q", "region", "round_no")
             .agg(F.count(F.lit(1)).alias("bursts"), F.sum("candidates").alias("burst_votes"),
                  F.countDistinct("source").alias("machines")))
    pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("s"), F.lit(q).alias("q"))
                                for s in seconds for q in min_runs])).alias("p")
    frame = (_region_rounds(spark, root).select("region", "round_no", pairs)
             .select(F.col("p.s").alias("s"), F.col("p.q").alias("q"), "region", "round_no"))
    return (frame.join(per_q, on=["s", "q", "region", "round_no"], how="left")
            .select(F.col("s").cast("int"), F.col("q").cast("int"), "region", "round_no",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bursts", "burst_votes", "machines")]))


def machines_most_bursts_top(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` machines with most bursts (S = 10, Q = 5), ranked."""
    _, runs = _runs(spark, root, DEFAULT_BURST_SECONDS, DEFAULT_BURST_MIN_RUN)
    per_machine = (runs.groupBy("region", "round_no", "source")
                   .agg(F.count(F.lit(1)).alias("bursts"), F.sum("candidates").alias("burst_votes")))
    order = [F.col("bursts").desc(), F.col("burst_votes").desc(), F.col("region").asc(),
             F.col("round_no").asc(), F.col("source").asc()]
    ranked = per_machine.orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "region", "round_no", "source",
                         F.col("bursts").cast("long").alias("bursts"),
                         F.col("burst_votes").cast("long").alias("burst_votes"))


def burst_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per region, round and hour: all votes, burst votes and their share (S = 10, Q = 5)."""
    votes = _votes(spark, root)
    cands, runs = _runs(spark, root, DEFAULT_BURST_SECONDS, DEFAULT_BURST_MIN_RUN)
    in_bursts = (B.burst_rows(cands, runs)
                 .groupBy("region", "round_no", F.hour("ts").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("burst_votes")))
    hourly = votes.groupBy("region", "round_no", F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("votes"))
    return (hourly.join(in_bursts, on=["region", "round_no", "hour"], how="left")
            .select("region", "round_no", F.col("hour").cast("int"),
                    F.col("votes").cast("long"),
                    F.coalesce("burst_votes", F.lit(0)).cast("long").alias("burst_votes"),
                    (F.coalesce("burst_votes", F.lit(0)) / F.col("votes")).cast("double").alias("share")))


def gap_cdf_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative distribution of gaps per region and round: share of gaps at or below each gap value.

    Built on the histogram, so the running window sees one row per distinct
    gap value of a region-round.
    """
    hist = gap_histogram(spark, root).where(F.col("gap_s") != G.NULL_GAP)
    upto = Window.partitionBy("region", "round_no").orderBy("gap_s").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("region", "round_no")
    return hist.select("region", "round_no", "gap_s", "frequency",
                       F.sum("frequency").over(upto).cast("long").alias("cumulative"),
                       (F.sum("frequency").over(upto) / F.sum("frequency").over(total)).cast("double").alias("share"))


def burst_rate_by_region(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS,
                         min_run: int = DEFAULT_BURST_MIN_RUN) -> DataFrame:
    """Reported bursts and burst votes per thousand votes, per region and round with votes."""
    counts = burst_count(spark, root, seconds, min_run)
    votes = _votes(spark, root).groupBy("region", "round_no").agg(F.count(F.lit(1)).alias("votes"))
    return (counts.join(votes, on=["region", "round_no"], how="inner")
            .select("region", "round_no", "votes", "bursts", "burst_votes",
                    (F.col("bursts") * 1000.0 / F.col("votes")).alias("bursts_per_1000"),
                    (F.col("burst_votes") * 1000.0 / F.col("votes")).alias("burst_votes_per_1000")))
