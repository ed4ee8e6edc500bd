"""Per-machine and per-region profiles of the log table.

Machines are ``(region, round_no, source)`` unless a job says otherwise.
Aggregations are partial (map-side) first, and every window runs either on
pre-aggregated rows or on the skew-safe segments of
:mod:`votetrail.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from votetrail.constants import VOTE_EVENT, VOTE_MESSAGE, validate_region, validate_round
from votetrail.functions.timecols import epoch_seconds, seconds_between, truncate_to_minute
from votetrail.operators import gaps as G
from votetrail.operators import profiles as P
from votetrail.operators.sequence import SEGMENT, segment_part, split_ordered, with_previous, with_running_sums
from votetrail.plans.line_reports import stage
from votetrail.session import shared_dir, shuffle_parts
from votetrail.sources import sinks
from votetrail.sources.tables import calendar, machine_log, restrict, uf_codes

MACHINE = list(G.MACHINE)
REGION_ROUND = ["region", "round_no"]


def partition_scan(spark: SparkSession, root: str, region: str = "SP", round_no: int = 2) -> DataFrame:
    """All log rows of one region and round; the filters reach the Parquet scan."""
    validate_region(region)
    validate_round(round_no)
    return restrict(machine_log(spark, root), region, round_no).select(
        "id", "region", "round_no", "ts", "level", "contest", "event", "message", "hash", "is_vote", "source")


def votes_per_machine(spark: SparkSession, root: str) -> DataFrame:
    """Records, votes and first/last record and vote times per machine."""
    log = machine_log(spark, root)
    vote = F.col("is_vote")
    return log.groupBy(*MACHINE).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(vote).cast("long").alias("votes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(F.when(vote, F.struct("ts", "id"))).getField("id").alias("first_vote_id"),
        F.min(F.when(vote, F.col("ts"))).alias("first_vote_ts"),
        F.max(F.when(vote, F.col("ts"))).alias("last_vote_ts"))


def machines_one_round_only(spark: SparkSession, root: str) -> DataFrame:
    """Machines ``(region, source)`` with rows in exactly one of the two rounds."""
    log = machine_log(spark, root).where(F.col("round_no").isin(1, 2))
    per = log.groupBy("region", "source").agg(
        F.count_if(F.col("round_no") == 1).alias("r1"), F.count_if(F.col("round_no") == 2).alias("r2"),
        F.count_if((F.col("round_no") == 1) & F.col("is_vote")).alias("v1"),
        F.count_if((F.col("round_no") == 2) & F.col("is_vote")).alias("v2"))
    one = per.where((F.col("r1") == 0) != (F.col("r2") == 0))
    r1 = F.col("r1") > 0
    return one.select("region", "source", F.when(r1, 1).otherwise(2).cast("int").alias("round_no"),
                      F.when(r1, F.col("r1")).otherwise(F.col("r2")).cast("long").alias("records"),
                      F.when(r1, F.col("v1")).otherwise(F.col("v2")).cast("long").alias("votes"))


def _gaps(spark, root, keep_segment=False) -> DataFrame:
    return G.with_gaps(G.votes_only(machine_log(spark, root)), keep_segment=keep_segment)


def _machine_gap_stats(gaps: DataFrame) -> DataFrame:
    """Count, least, greatest, total and median gap per machine, all from one per-gap count table."""
    real = gaps.where(F.col("gap_s").isNotNull())
    extra = [F.min("gap_s").alias("min_gap"), F.max("gap_s").alias("max_gap"),
             F.sum(F.col("gap_s") * F.col("n")).alias("total_gap")]
    stats = P.exact_quantiles(P.value_counts(real, MACHINE, "gap_s"), MACHINE, "gap_s", "n",
                              {"median_gap": 50}, extra)
    return stats.withColumnRenamed("n", "gaps")


def gap_stats_by_machine(spark: SparkSession, root: str) -> DataFrame:
    """Number, least, greatest, total, mean and median gap of each machine with two or more votes."""
    s = _machine_gap_stats(_gaps(spark, root))
    return s.select(*MACHINE, F.col("gaps").cast("long"), F.col("min_gap").cast("long"),
                    F.col("max_gap").cast("long"), F.col("total_gap").cast("long"),
                    (F.col("total_gap") / F.col("gaps")).cast("double").alias("mean_gap"),
                    F.col("median_gap").cast("long"))


def round_comparison_by_machine(spark: SparkSession, root: str) -> DataFrame:
    """Votes and median gap of each machine ``(region, source)`` in round 1 against round 2."""
    log = machine_log(spark, root).where(F.col("round_no").isin(1, 2))
    both = (log.groupBy("region", "source")
            .agg(F.count_if(F.col("round_no") == 1).alias("r1"), F.count_if(F.col("round_no") == 2).alias("r2"),
                 F.count_if((F.col("round_no") == 1) & F.col("is_vote")).cast("long").alias("votes_r1"),
                 F.count_if((F.col("round_no") == 2) & F.col("is_vote")).cast("long").alias("votes_r2"))
            .where((F.col("r1") > 0) & (F.col("r2") > 0)).drop("r1", "r2"))
    med = _machine_gap_stats(_gaps(spark, root)).groupBy("region", "source").agg(
        F.max(F.when(F.col("round_no") == 1, F.col("median_gap"))).alias("median_gap_r1"),
        F.max(F.when(F.col("round_no") == 2, F.col("median_gap"))).alias("median_gap_r2"))
    return (both.join(med, on=["region", "source"], how="left")
            .select("region", "source", "votes_r1", "votes_r2",
                    F.col("median_gap_r1").cast("long"), F.col("median_gap_r2").cast("long"),
                    (F.col("votes_r2") - F.col("votes_r1")).cast("long").alias("vote_change")))


def lines_between_votes(spark: SparkSession, root: str) -> DataFrame:
    """For each vote after a machine's first: non-vote records since the previous vote, and enables among them.

    Running counts of non-vote records and enables are taken over all rows;
    the votes then carry the counts of the vote before them, so the
    difference counts what lay between.
    """
    log = machine_log(spark, root).select(*MACHINE, "ts", "id", "is_vote", "event")
    seg = split_ordered(log, MACHINE, ("ts", "id"), shuffle_parts(log.count()))
    nonvote = ~F.col("is_vote")
    summed = with_running_sums(seg, MACHINE, ("ts", "id"), {
        "cum_other": nonvote.cast("int"),
        "cum_enable": (nonvote & (F.col("event") == "HABILITA")).cast("int")})
    votes = summed.where(F.col("is_vote")).drop(SEGMENT)
    vseg = split_ordered(votes, MACHINE, ("ts", "id"))
    prev = with_previous(vseg, MACHINE, ("ts", "id"), ["ts", "cum_other", "cum_enable"])
    return (prev.where(F.col("prev_ts").isNotNull())
            .select("id", *MACHINE, "ts",
                    seconds_between(F.col("prev_ts"), F.col("ts")).alias("gap_s"),
                    (F.col("cum_other") - F.col("prev_cum_other")).cast("long").alias("between"),
                    (F.col("cum_enable") - F.col("prev_cum_enable")).cast("long").alias("enables")))


def out_of_order_records(spark: SparkSession, root: str) -> DataFrame:
    """Rows dated earlier than the machine's previous row in load (id) order."""
    log = machine_log(spark, root).select(*MACHINE, "id", "ts")
    seg = split_ordered(log, MACHINE, ("id",), shuffle_parts(log.count()))
    prev = with_previous(seg, MACHINE, ("id",), ["id", "ts"])
    return (prev.where(F.col("ts") < F.col("prev_ts"))
            .select("id", *MACHINE, "ts", "prev_id", "prev_ts",
                    seconds_between(F.col("ts"), F.col("prev_ts")).alias("back_s")))


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Groups of two or more rows identical in everything but id (null hashes agree).

    Copies are rare, so a count of short row hashes first finds the rows that can
    have any; only those are grouped by their whole text.
    """
    keys = ["region", "round_no", "ts", "level", "contest", "event", "message", "hash", "source"]
    log = machine_log(spark, root).withColumn("row_hash", F.xxhash64(*keys))
    repeated = stage(spark, log.groupBy("row_hash").count().where("count > 1").select("row_hash"),
                     shared_dir(spark, "duplicate_records"))
    return (log.join(repeated, "row_hash", "left_semi").groupBy(*keys)
            .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_id", "copies", "region", "round_no", "source", "ts", "event", "message"))


def peak_minute_per_machine(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's most votes within any 60-second span starting at a vote, and its earliest start.

    Votes are first counted per machine and second, so the sliding window
    runs over at most one row per second of the machine's day.
    """
    votes = G.votes_only(machine_log(spark, root), (*MACHINE, "ts"))
    per_sec = (votes.groupBy(*MACHINE, "ts").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("sec", epoch_seconds(F.col("ts"))))
    span = Window.partitionBy(*MACHINE).orderBy("sec").rangeBetween(0, 59)
    windowed = per_sec.withColumn("in_span", F.sum("n").over(span))
    best = F.max(F.struct(F.col("in_span").alias("c"), (-F.col("sec")).alias("neg"), F.col("ts").alias("ts")))
    return (windowed.groupBy(*MACHINE).agg(best.alias("b"), F.sum("n").alias("votes"))
            .select(*MACHINE, F.col("b.c").cast("long").alias("peak_votes"), F.col("b.ts").alias("peak_start"),
                    F.col("votes").cast("long")))


def longest_pauses_top(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` longest gaps per region and round, ties by time then id.

    Ranked in two levels: first within each part of the scan, then among the few
    survivors of each region-round, so no region is ranked in one task.
    """
    gaps = _gaps(spark, root, keep_segment=True).where(F.col("gap_s").isNotNull())
    order = [F.col("gap_s").desc(), F.col("ts").asc(), F.col("id").asc()]
    local = (gaps.withColumn("_r", F.row_number().over(Window.partitionBy(*REGION_ROUND, segment_part()).orderBy(*order)))
             .where(F.col("_r") <= top))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(*REGION_ROUND).orderBy(*order)))
    return (ranked.where(F.col("rank") <= top)
            .select("region", "round_no", F.col("rank").cast("int"), "source", "id", "prev_ts", "ts",
                    F.col("gap_s").cast("long")))


def region_vote_totals(spark: SparkSession, root: str) -> DataFrame:
    """Machines, voting machines, records, votes and vote share for every region code and both rounds.

    Rows are first counted per machine, so the distinct-machine counts are
    plain counts over that much smaller table.
    """
    per_machine = machine_log(spark, root).groupBy(*REGION_ROUND, "source").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_vote")).alias("votes"))
    per = per_machine.groupBy(*REGION_ROUND).agg(
        F.count(F.lit(1)).alias("machines"), F.count_if(F.col("votes") > 0).alias("voting_machines"),
        F.sum("records").alias("records"), F.sum("votes").alias("votes"))
    frame = uf_codes(spark, root).select(F.col("uf").alias("region"),
                                         F.explode(F.array(F.lit(1), F.lit(2))).alias("round_no"))
    full = frame.join(per, on=REGION_ROUND, how="left").select(
        "region", F.col("round_no").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("machines", "voting_machines", "records", "votes")])
    total = Window.partitionBy("round_no")
    round_votes = F.sum("votes").over(total)
    return full.withColumn("share", F.when(round_votes > 0, F.col("votes") / round_votes).otherwise(F.lit(0.0))
                           .cast("double"))


def hourly_votes_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Votes and voting machines per wall-clock hour, region and round."""
    votes = G.votes_only(machine_log(spark, root), (*MACHINE, "ts"))
    return (votes.groupBy(*REGION_ROUND, F.hour("ts").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("votes"), F.count_distinct("source").alias("machines")))


def minute_vote_series(spark: SparkSession, root: str) -> DataFrame:
    """Votes per minute with a running total through the day, per region and round."""
    votes = G.votes_only(machine_log(spark, root), (*MACHINE, "ts"))
    per_min = votes.groupBy(*REGION_ROUND, truncate_to_minute(F.col("ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("votes"))
    running = Window.partitionBy(*REGION_ROUND).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_min.withColumn("cumulative", F.sum("votes").over(running).cast("long"))


def gap_quantiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Exact 1st, 10th, 50th, 90th and 99th percentile gaps and the largest gap per region and round."""
    hist = G.gap_histogram(_gaps(spark, root)).where(F.col("gap_s") != G.NULL_GAP)
    q = P.exact_quantiles(hist, REGION_ROUND, "gap_s", "frequency",
                          {"p01": 1, "p10": 10, "p50": 50, "p90": 90, "p99": 99})
    mx = hist.groupBy(*REGION_ROUND).agg(F.max("gap_s").alias("max_gap"))
    return q.join(mx, on=REGION_ROUND).select(
        *REGION_ROUND, F.col("n").alias("gaps"),
        *[F.col(c).cast("long") for c in ("p01", "p10", "p50", "p90", "p99", "max_gap")])


def gap_mode_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Most common gap (smaller on ties), its frequency, and counts of fast and zero gaps."""
    hist = G.gap_histogram(_gaps(spark, root)).where(F.col("gap_s") != G.NULL_GAP)
    m = P.mode(hist, REGION_ROUND, "gap_s", "frequency")
    fast = hist.groupBy(*REGION_ROUND).agg(
        F.sum(F.when(F.col("gap_s").between(0, 10), F.col("frequency")).otherwise(0)).alias("fast_votes"),
        F.sum(F.when(F.col("gap_s") == 0, F.col("frequency")).otherwise(0)).alias("zero_votes"))
    return m.join(fast, on=REGION_ROUND).select(
        *REGION_ROUND, F.col("mode_value").cast("long").alias("mode_gap"),
        F.col("mode_count").cast("long").alias("mode_frequency"),
        F.col("fast_votes").cast("long"), F.col("zero_votes").cast("long"))


def event_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and machines per event and level, region and round."""
    return (machine_log(spark, root).groupBy(*REGION_ROUND, "event", "level")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("source").alias("machines")))


def contest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records and votes per contest code, region and round."""
    return (machine_log(spark, root).groupBy(*REGION_ROUND, "contest")
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("is_vote")).cast("long").alias("votes")))


def message_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (event, message) pairs with counts, regions and whether they are the vote marker."""
    return (machine_log(spark, root).groupBy("event", "message")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("region").alias("regions"))
            .withColumn("is_vote_marker",
                        F.coalesce((F.col("event") == VOTE_EVENT) & (F.col("message") == VOTE_MESSAGE),
                                   F.lit(False))))


def hash_format_check(spark: SparkSession, root: str) -> DataFrame:
    """Records whose hash is null, empty, malformed or well formed (16 upper-case hex digits)."""
    h = F.col("hash")
    good = h.rlike(r"\A[0-9A-F]{16}\z")
    return (machine_log(spark, root).groupBy(*REGION_ROUND).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(h.isNull()).cast("long").alias("null_hash"),
        F.count_if(h == "").cast("long").alias("empty_hash"),
        F.count_if((h != "") & ~good).cast("long").alias("bad_hash"),
        F.count_if(good).cast("long").alias("good_hash")))


def unknown_region_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose region is not a code, whose round is not in the calendar, or dated off its round's day."""
    cal = calendar(spark, root)
    codes = uf_codes(spark, root).select(F.col("uf").alias("_uf")).distinct()
    log = machine_log(spark, root).join(codes, F.col("region") == F.col("_uf"), "left")
    day_of_round = None
    for r, d in sorted(cal.items()):
        cond = F.col("round_no") == r
        day_of_round = F.when(cond, F.lit(d)) if day_of_round is None else day_of_round.when(cond, F.lit(d))
    if day_of_round is None:
        day_of_round = F.lit(None).cast("date")
    known_round = F.col("round_no").isin(*cal.keys()) if cal else F.lit(False)
    problem = (F.when(F.col("_uf").isNull(), F.lit("region"))
               .when(~F.coalesce(known_round, F.lit(False)), F.lit("round"))
               .when(~F.coalesce(F.to_date("ts") == day_of_round, F.lit(False)), F.lit("day")))
    return (log.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .groupBy(*REGION_ROUND, "problem").agg(F.count(F.lit(1)).alias("rows")))


def approx_gap_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile gap per region and round, rank error at most n / accuracy."""
    gaps = _gaps(spark, root).where(F.col("gap_s").isNotNull())
    q = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy)
    return (gaps.groupBy(*REGION_ROUND).agg(F.count(F.lit(1)).alias("gaps"), q.alias("q"))
            .select(*REGION_ROUND, "gaps", *[F.col("q")[i].cast("long").alias(n)
                                             for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_distinct_machines(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of voting machines per region and round, with the exact vote count."""
    votes = G.votes_only(machine_log(spark, root), (*MACHINE,))
    return votes.groupBy(*REGION_ROUND).agg(
        F.approx_count_distinct("source", rsd).cast("double").alias("machines_est"),
        F.count(F.lit(1)).alias("votes"))


def approx_frequent_gaps(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Gaps holding at least ``support`` of a round's gaps, with their frequencies.

    Counts come from one map-side-combined aggregation whose state is one
    counter per distinct gap value, so memory is bounded by the range of gaps,
    not by the number of votes; the counts are exact, well within the
    required error.
    """
    gaps = _gaps(spark, root).where(F.col("gap_s").isNotNull())
    hist = gaps.groupBy("round_no", "gap_s").agg(F.count(F.lit(1)).alias("freq_est"))
    n = F.sum("freq_est").over(Window.partitionBy("round_no"))
    return (hist.withColumn("_n", n).where(F.col("freq_est") >= F.lit(support) * F.col("_n"))
            .select("round_no", F.col("gap_s").cast("long"), F.col("freq_est").cast("long")))


def histogram_table_upsert(spark: SparkSession, root: str, table_dir: str | None = None,
                           morning_end: str = "12:00:00") -> DataFrame:
    """Store round 1 morning histograms, then replace (SP, 1) and all round 2 region-rounds with full ones.

    The stored table is partitioned by region and round; the update replaces
    each region-round it holds as a whole partition and keeps the others.
    """
    table_dir = table_dir or shared_dir(spark, "histogram_table_upsert")
    votes = G.votes_only(machine_log(spark, root))
    hour, minute, second = (int(x) for x in morning_end.split(":"))
    before_noon = (F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")) < (hour * 3600 + minute * 60 + second)
    morning = G.gap_histogram(G.with_gaps(votes.where((F.col("round_no") == 1) & before_noon)))
    sinks.write_partitioned(morning, table_dir)
    update = G.gap_histogram(G.with_gaps(
        votes.where(((F.col("region") == "SP") & (F.col("round_no") == 1)) | (F.col("round_no") == 2))))
    sinks.write_partitioned(update, table_dir)
    stored = spark.read.schema("gap_s bigint, frequency bigint, region string, round_no int").parquet(table_dir)
    return stored.select("region", "round_no", "gap_s", "frequency")

