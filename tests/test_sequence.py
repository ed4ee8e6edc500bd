"""Skew-safe ordered scans against plain Python, with sequences cut into many segments."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from votetrail.operators.sequence import (SEGMENT, split_ordered, with_carried, with_previous,
                                          with_row_numbers, with_running_sums)

# Keys: one hot machine holding most rows, a few small ones, and a null key.
keys = st.sampled_from(["hot", "hot", "hot", "hot", "a", "b", None])
rows = st.lists(st.tuples(keys, st.integers(0, 30), st.integers(-5, 5), st.booleans()), min_size=1, max_size=120)


def _frame(spark, data):
    # Unique ids make the order total; values and marks are arbitrary.
    recs = [(k, t, i, v, m) for i, (k, t, v, m) in enumerate(data)]
    return spark.createDataFrame(recs, "k string, t int, id long, v int, m boolean"), recs


def _reference(recs):
    groups = defaultdict(list)
    for r in recs:
        groups[r[0]].append(r)
    prev, carried, running, number = {}, {}, {}, {}
    for g in groups.values():
        g.sort(key=lambda r: (r[1], r[2]))
        last_mark, total = None, 0
        for pos, r in enumerate(g):
            prev[r[2]] = g[pos - 1][3] if pos else None
            if r[4]:
                last_mark = r[3]
            carried[r[2]] = last_mark
            total += r[3]
            running[r[2]] = total
            number[r[2]] = pos + 1
    return prev, carried, running, number


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_scans_match_python(spark, data):
    df, recs = _frame(spark, data)
    seg = split_ordered(df, ["k"], ["t", "id"], partitions=7)
    out = with_previous(seg, ["k"], ["t", "id"], ["v"])
    out = with_carried(out, ["k"], ["t", "id"], {"carried": (F.col("m"), F.col("v"))})
    out = with_running_sums(out, ["k"], ["t", "id"], {"running": F.col("v")})
    out = with_row_numbers(out, ["k"], ["t", "id"], name="n").drop(SEGMENT)
    prev, carried, running, number = _reference(recs)
    got = {r["id"]: (r["prev_v"], r["carried"], r["running"], r["n"]) for r in out.collect()}
    assert got == {i: (prev[i], carried[i], running[i], number[i]) for i in prev}


def test_no_python_in_gap_and_burst_plans(spark):
    import os

    from votetrail.plans import gap_reports

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for df in (gap_reports.gap_histogram(spark, root), gap_reports.vote_bursts(spark, root)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_results_ignore_input_order(spark):
    import os

    from votetrail.operators import gaps as G
    from votetrail.sources.tables import machine_log

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    log = machine_log(spark, root)
    shuffled = log.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3))
    a = G.gap_histogram(G.with_gaps(G.votes_only(log))).collect()
    b = G.gap_histogram(G.with_gaps(G.votes_only(shuffled))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_sized_conf():
    import os

    from votetrail.session import sized_conf, table_bytes

    small = sized_conf(table_bytes(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = sized_conf(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big["spark.sql.shuffle.partitions"]


def test_hot_key_is_split_evenly(spark):
    """A single machine key holding every row is spread over all segments, and gaps stay exact."""
    from votetrail.operators import gaps as G

    # One machine with 40,000 votes one second apart, made up for the test.
    n = 40_000
    votes = spark.range(n).select(
        F.lit("SP").alias("region"), F.lit(2).alias("round_no"), F.lit("hot").alias("source"),
        (F.lit("2022-10-30 08:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("ts"),
        F.col("id"))
    seg = split_ordered(votes, list(G.MACHINE), ["ts", "id"], partitions=8)
    sizes = [r["count"] for r in seg.groupBy(SEGMENT).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * n / 8
    gaps = G.with_gaps(votes)
    hist = {r["gap_s"]: r["frequency"] for r in G.gap_histogram(gaps).collect()}
    assert hist == {-1: 1, 1: n - 1}


def test_votes_are_shuffled_once(spark):
    """Without any broadcast, joining the segments' summaries moves no row of the data again."""
    from votetrail.operators import gaps as G
    from votetrail.sources.tables import machine_log

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        gaps = G.with_gaps(G.votes_only(machine_log(spark, data_dir("sf0.001"))))
        plan = gaps._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert "SortMergeJoin" in plan
    data_side = plan.split("SortMergeJoin")[1].split("FileScan")[0]
    assert data_side.count("Exchange") == 1
