"""Jobs that help to judge reported bursts: voters' sessions, the log around a burst, and what chance would give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.constants import DEFAULT_BURST_MIN_RUN, DEFAULT_BURST_SECONDS, validate_positive_int
from votetrail.functions.timecols import epoch_seconds, seconds_between
from votetrail.operators import bursts as B
from votetrail.operators import gaps as G
from votetrail.operators.sequence import split_ordered, with_carried, with_running_sums
from votetrail.session import shuffle_parts
from votetrail.sources.tables import machine_log

MACHINE = list(G.MACHINE)
ENABLED, SUSPENDED, CONFIRMED = "HABILITA", "SUSPENDE", "CONFIRMA"


def voter_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each voter's time at the machine: when voting was enabled, how and when it ended, choices confirmed.

    Every row carries its session's opening row and a running count of
    confirmations forward, so a session is a plain group and no machine's log is
    gathered in one place.
    """
    log = machine_log(spark, root).select(*MACHINE, "ts", "id", "is_vote", "event")
    rows = split_ordered(log, MACHINE, G.ORDER, shuffle_parts(log.count()))
    rows = with_carried(rows, MACHINE, G.ORDER, {"opening": (F.col("event") == ENABLED, F.struct("id", "ts"))})
    rows = with_running_sums(rows, MACHINE, G.ORDER, {"confirmed": (F.col("event") == CONFIRMED).cast("int")})

    before = F.col("confirmed") - (F.col("event") == CONFIRMED).cast("int")
    ends = F.col("is_vote") | (F.col("event") == SUSPENDED)
    sessions = (rows.where(F.col("opening").isNotNull()).groupBy(*MACHINE, "opening").agg(
        F.min(F.when(ends, F.struct("ts", "id", "is_vote", before.alias("confirmed")))).alias("end"),
        F.min("confirmed").alias("first"), F.max("confirmed").alias("last")))
    outcome = F.when(F.col("end").isNull(), "open").when(F.col("end.is_vote"), "vote").otherwise("suspended")
    # An opening row is no confirmation, so the least count of a session is the count before it.
    return sessions.select(
        F.col("opening.id").alias("id"), *MACHINE, F.col("opening.ts").alias("start_ts"),
        F.col("end.id").alias("end_id"), F.col("end.ts").alias("end_ts"), outcome.alias("outcome"),
        seconds_between("opening.ts", "end.ts").alias("seconds"),
        (F.coalesce("end.confirmed", "last") - F.col("first")).alias("choices"))


def burst_log_context(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS,
                      min_run: int = DEFAULT_BURST_MIN_RUN, margin: int = 60) -> DataFrame:
    """All that a machine logged from ``margin`` seconds before each reported burst to as long after it.

    Bursts and log rows meet by machine and stretch of time, so a machine with
    many of both is not compared row by row.
    """
    validate_positive_int("margin", margin)
    width = 4 * margin
    stretch = lambda second: F.floor(second / width).cast("long")
    runs = B.run_summary(B.candidate_runs(G.votes_only(machine_log(spark, root)), seconds), min_run)
    margin_time = F.make_dt_interval(secs=F.lit(margin))
    spans = runs.select(*MACHINE, "first_id", "anchor_ts", (F.col("anchor_ts") - margin_time).alias("begin"),
                        (F.col("last_ts") + margin_time).alias("end"))
    spans = spans.withColumn("stretch", F.explode(F.sequence(stretch(epoch_seconds("begin")), stretch(epoch_seconds("end")))))
    log = machine_log(spark, root).select("id", *MACHINE, "ts", "level", "event", "message",
                                          stretch(epoch_seconds("ts")).alias("stretch"))
    return (log.join(spans, [*MACHINE, "stretch"]).where(F.col("ts").between(F.col("begin"), F.col("end")))
            .select("first_id", "id", *MACHINE, "ts", "level", "event", "message",
                    seconds_between("anchor_ts", "ts").alias("offset_s")))


def bursts_against_chance(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS,
                          min_run: int = DEFAULT_BURST_MIN_RUN) -> DataFrame:
    """Reported bursts of each region and round next to the number that independent gaps would give.

    If each gap is fast with probability p, a run of at least k fast gaps starts
    at a machine's first gap with probability p^k, and at each of the later
    m - k places with (1 - p) p^k.  Summed over machines this needs only how many
    have k gaps or more, and their places in total.
    """
    k = validate_positive_int("Q", min_run) + 1
    gaps = G.with_gaps(G.votes_only(machine_log(spark, root)), keep_segment=True)
    per_machine = gaps.where(F.col("gap_s").isNotNull()).groupBy(*MACHINE).agg(
        F.count("*").alias("gaps"), F.count_if(B.is_candidate(seconds)).alias("fast_gaps"))
    long_enough = F.col("gaps") >= k
    totals = per_machine.groupBy("region", "round_no").agg(
        F.sum("gaps").alias("gaps"), F.sum("fast_gaps").alias("fast_gaps"), F.count_if(long_enough).alias("machines"),
        F.sum(F.when(long_enough, F.col("gaps") - k).otherwise(0)).alias("places"))
    bursts = (B.run_summary(B.candidates_of_gaps(gaps, seconds), min_run)
              .groupBy("region", "round_no").agg(F.count("*").alias("bursts")))
    p = F.col("fast_gaps") / F.col("gaps")
    expected = F.pow(p, F.lit(k)) * (F.col("machines") + (1 - p) * F.col("places"))
    return (totals.join(bursts, ["region", "round_no"], "left")
            .withColumn("bursts", F.coalesce("bursts", F.lit(0)).cast("long")).withColumn("expected", expected)
            .select("region", "round_no", "gaps", "fast_gaps", "bursts", "expected",
                    F.when(F.col("expected") > 0, F.col("bursts") / F.col("expected")).alias("ratio")))
