"""Statistical models of voting pace: distribution fits, divergences, clusters and anomaly scores.

The data-heavy part of every model is a Spark aggregation down to one row per
machine or per region-round; the fitting steps then work on those small
summaries (a scalar equation per region-round, four centres for k-means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.functions.special import gamma_shape_series
from votetrail.functions.timecols import seconds_between
from votetrail.operators import gaps as G
from votetrail.operators import records as R
from votetrail.operators.sequence import SEGMENT, split_ordered, with_previous, with_row_numbers
from votetrail.session import ensure_checkpoint_dir
from votetrail.sources.tables import calendar, log_lines, machine_log

MACHINE = list(G.MACHINE)
REGION_ROUND = ["region", "round_no"]

# Gap bins in seconds (inclusive bounds; the last bin is open-ended).
GAP_BINS = ((0, 10), (11, 30), (31, 60), (61, 120), (121, 600), (601, None))
MIN_MACHINE_GAPS = 20
CLUSTERS = 4


def _gaps(spark: SparkSession, root: str) -> DataFrame:
    return G.with_gaps(G.votes_only(machine_log(spark, root))).where(F.col("gap_s").isNotNull())


# ---------------------------------------------------------------- gamma fit

def gap_distribution_fit(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood gamma fit of the positive gaps of each region and round."""
    positive = _gaps(spark, root).where(F.col("gap_s") >= 1)
    stats = (positive.groupBy(*REGION_ROUND)
             .agg(F.count(F.lit(1)).alias("n"), F.avg("gap_s").alias("mean"),
                  F.avg(F.log(F.col("gap_s").cast("double"))).alias("mean_log"),
                  F.min("gap_s").alias("lo"), F.max("gap_s").alias("hi"))
             .where(F.col("lo") < F.col("hi")))
    s = F.log(F.col("mean")) - F.col("mean_log")
    shape = F.pandas_udf(gamma_shape_series, "double")(s)
    return (stats.withColumn("shape", shape)
            .select(*REGION_ROUND, F.col("n").cast("long"), F.col("mean").cast("double"),
                    F.col("shape"), (F.col("mean") / F.col("shape")).alias("scale")))


# ---------------------------------------------------------------- binned profiles

def _bin_index(gap) -> F.Column:
    expr = None
    for i, (lo, hi) in enumerate(GAP_BINS):
        cond = gap >= lo if hi is None else gap.between(lo, hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def machine_bin_shares(gaps: DataFrame, min_gaps: int = MIN_MACHINE_GAPS) -> DataFrame:
    """Per machine with at least ``min_gaps`` gaps: ``gaps`` and the share of its gaps in each bin (``b0``..)."""
    counts = gaps.groupBy(*MACHINE).agg(
        F.count(F.lit(1)).alias("gaps"),
        *[F.count_if(_bin_index(F.col("gap_s")) == i).alias(f"c{i}") for i in range(len(GAP_BINS))])
    return counts.where(F.col("gaps") >= min_gaps).select(
        *MACHINE, "gaps", *[(F.col(f"c{i}") / F.col("gaps")).alias(f"b{i}") for i in range(len(GAP_BINS))])


def machine_gap_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Kullback-Leibler divergence of each machine's binned gaps from its region-round's, ranked."""
    gaps = _gaps(spark, root)
    region = gaps.groupBy(*REGION_ROUND).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_bin_index(F.col("gap_s")) == i).alias(f"q{i}") for i in range(len(GAP_BINS))])
    region = region.select(*REGION_ROUND, *[(F.col(f"q{i}") / F.col("_n")).alias(f"q{i}")
                                            for i in range(len(GAP_BINS))])
    shares = machine_bin_shares(gaps).join(region, on=REGION_ROUND)
    terms = [F.when(F.col(f"b{i}") > 0, F.col(f"b{i}") * F.log(F.col(f"b{i}") / F.col(f"q{i}"))).otherwise(0.0)
             for i in range(len(GAP_BINS))]
    scored = shares.withColumn("divergence", sum(terms[1:], terms[0]))
    ranked = _rank_desc(scored, "divergence")
    return ranked.select(*MACHINE, F.col("gaps").cast("long"), F.col("divergence").cast("double"),
                         F.col("rank").cast("int"))


def _rank_desc(df: DataFrame, score: str) -> DataFrame:
    """Add ``rank`` 1, 2, ... per region-round by ``score`` descending, then source.

    Ranking uses the range-split row numbering, so a region-round with very
    many machines is still ranked by many tasks.
    """
    keyed = df.withColumn("_neg", -F.col(score))
    seg = split_ordered(keyed, REGION_ROUND, ("_neg", "source"))
    return with_row_numbers(seg, REGION_ROUND, ("_neg", "source"), name="rank").drop(SEGMENT, "_neg")


def _nearest(features: list, centres: list) -> tuple[F.Column, F.Column]:
    """Index of the nearest centre (ties to the lower index) and the distance to it."""
    d2 = [sum(((f - float(c[j])) ** 2 for j, f in enumerate(features)), F.lit(0.0)) for c in centres]
    best_i, best_d = F.lit(0), d2[0]
    for i in range(1, len(centres)):
        closer = d2[i] < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d2[i]).otherwise(best_d)
    return best_i, F.sqrt(best_d)


def machine_gap_profile_clusters(spark: SparkSession, root: str, clusters: int = CLUSTERS) -> DataFrame:
    """Lloyd's k-means on the binned gap shares of machines, from deterministic starting centres.

    The machine features are checkpointed once (one row per machine); each
    iteration is one distributed pass that assigns machines and averages the
    centres, and only the few centres travel to the driver.
    """
    names = [f"b{i}" for i in range(len(GAP_BINS))]
    feats = machine_bin_shares(_gaps(spark, root)).select(*MACHINE, *names)
    feats = with_row_numbers(split_ordered(feats, (), MACHINE), (), MACHINE, name="pos").drop(SEGMENT)
    ensure_checkpoint_dir(spark)
    feats = feats.checkpoint()
    m = feats.count()
    schema = "region string, round_no int, source string, cluster int, distance double"
    if m < clusters:
        return spark.createDataFrame([], schema)
    starts = [i * m // clusters + 1 for i in range(clusters)]
    picked = {r["pos"]: [r[n] for n in names] for r in feats.where(F.col("pos").isin(*starts)).collect()}
    centres = [picked[p] for p in starts]
    cols = [F.col(n) for n in names]
    while True:
        idx, _ = _nearest(cols, centres)
        assigned = feats.withColumn("cluster", idx)
        means = {r["cluster"]: [r[n] for n in names]
                 for r in assigned.groupBy("cluster").agg(*[F.avg(n).alias(n) for n in names]).collect()}
        moved = [means.get(i, centres[i]) for i in range(clusters)]
        new_idx, _ = _nearest(cols, moved)
        changed = assigned.where(new_idx != F.col("cluster")).limit(1).count()
        centres = moved
        if changed == 0:
            break
    idx, dist = _nearest(cols, centres)
    return feats.select(*MACHINE, idx.cast("int").alias("cluster"), dist.cast("double").alias("distance"))


# ---------------------------------------------------------------- anomaly scores

ANOMALY_FEATURES = ("log_median_gap", "fast_share", "zero_share", "log_votes")


def machine_anomaly_scores(spark: SparkSession, root: str, min_gaps: int = 5) -> DataFrame:
    """Robust z-score model of machine pace per region and round, with a rank by anomaly.

    Features per machine: log of the median gap, share of gaps up to 10 s,
    share of zero gaps and log of the vote count.  The model is the median
    and the median absolute deviation of each feature over the machines of a
    region-round (approximate percentiles, one pass); a machine's score is the
    root mean square of its robust z-scores.
    """
    gaps = _gaps(spark, root)
    per = gaps.groupBy(*MACHINE).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap_s", 0.5, 10_000).alias("median_gap"),
        F.avg((F.col("gap_s") <= 10).cast("double")).alias("fast_share"),
        F.avg((F.col("gap_s") == 0).cast("double")).alias("zero_share"))
    feats = per.where(F.col("gaps") >= min_gaps).select(
        *MACHINE, "gaps", F.log1p(F.col("median_gap").cast("double")).alias("log_median_gap"),
        "fast_share", "zero_share", F.log1p(F.col("gaps").cast("double")).alias("log_votes"))
    centre = feats.groupBy(*REGION_ROUND).agg(
        *[F.percentile_approx(f, 0.5, 10_000).alias(f"med_{f}") for f in ANOMALY_FEATURES])
    dev = feats.join(centre, on=REGION_ROUND)
    spread = dev.groupBy(*REGION_ROUND).agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"med_{f}")), 0.5, 10_000).alias(f"mad_{f}")
          for f in ANOMALY_FEATURES])
    model = dev.join(spread, on=REGION_ROUND)
    z = [((F.col(f) - F.col(f"med_{f}")) / F.greatest(F.col(f"mad_{f}") * 1.4826, F.lit(1e-6)))
         for f in ANOMALY_FEATURES]
    score = F.sqrt(sum((c * c for c in z[1:]), z[0] * z[0]) / len(z))
    scored = model.withColumn("score", score).select(*MACHINE, F.col("gaps").cast("long"), *ANOMALY_FEATURES,
                                                     "score")
    return _rank_desc(scored, "score").withColumn("rank", F.col("rank").cast("int"))


# ---------------------------------------------------------------- merged keys

def merged_log_untangle(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of votes in merged machine keys, recomputed per original machine.

    Same-named inner archives give many machines one ``source``; the raw
    lines still carry the full archive chain (``member``), which tells the
    machines apart.  For every source with more than one member, accepted
    votes are re-keyed by member and their gaps recomputed, next to the gap
    the merged key would give.
    """
    lines = log_lines(spark, root)
    merged = (lines.groupBy("region", "source").agg(F.count_distinct("member").alias("members"))
              .where(F.col("members") > 1).select("region", "source"))
    judged = R.classify_lines(lines.join(merged, on=["region", "source"], how="left_semi"), calendar(spark, root))
    votes = (R.number_table_rows(R.accepted_rows(judged)).where(F.col("is_vote"))
             .select("region", "round_no", "source", "member", "log_file", "line_no", "ts", "id"))
    per_machine = G.with_gaps(votes, machine=("region", "round_no", "member"))
    untangled = per_machine.select(*[c for c in per_machine.columns if c not in ("prev_ts", "prev_id")])
    merged_seg = split_ordered(untangled, MACHINE, ("ts", "id"))
    both = with_previous(merged_seg, MACHINE, ("ts", "id"), ["ts"], prefix="merged_prev_").drop(SEGMENT)
    return both.select("region", "round_no", "source", "member", "log_file", "line_no", "id", "ts",
                       F.col("gap_s").cast("long").alias("gap_s"),
                       seconds_between(F.col("merged_prev_ts"), F.col("ts")).cast("long").alias("merged_gap_s"))

