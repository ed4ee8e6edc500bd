"""Per-machine and per-region jobs against reference SQL, and the sketches against exact values."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from votetrail.plans import machine_reports as M
from votetrail.plans.sql import load

JOBS = [
    "partition_scan", "votes_per_machine", "machines_one_round_only", "gap_stats_by_machine",
    "round_comparison_by_machine", "lines_between_votes", "out_of_order_records", "duplicate_records",
    "peak_minute_per_machine", "longest_pauses_top", "region_vote_totals", "hourly_votes_by_region",
    "minute_vote_series", "gap_quantiles_by_region", "gap_mode_by_region", "event_level_counts",
    "contest_counts", "message_vocabulary", "hash_format_check", "unknown_region_rows",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name, scale):
    df = getattr(M, name)(spark, data_dir(scale))
    actual = rows_of_spark(df)
    expected = rows_of_duck(duck(scale), load(name), df.columns)
    assert_same_rows(actual, expected, f"{name}@{scale}")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, scale):
    con = duck(scale)
    gaps_sql = load("prev_vote_gap")
    exact = {}
    for region, rnd, gaps in con.sql(
            f"SELECT region, round_no, list(gap_s ORDER BY gap_s) FROM ({gaps_sql}) WHERE gap_s IS NOT NULL GROUP BY ALL").fetchall():
        exact[(region, rnd)] = gaps
    rows = M.approx_gap_quantiles(spark, data_dir(scale)).collect()
    assert {(r["region"], r["round_no"]) for r in rows} == set(exact)
    for r in rows:
        g = exact[(r["region"], r["round_no"])]
        n = len(g)
        assert r["gaps"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(g) if v == r[col]]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1e-9
    distinct = dict(((a, b), (c, d)) for a, b, c, d in con.sql(
        "SELECT region, round_no, count(DISTINCT source), count(*) FROM machine_log WHERE is_vote GROUP BY ALL").fetchall())
    rows = M.approx_distinct_machines(spark, data_dir(scale)).collect()
    assert len(rows) == len(distinct)
    for r in rows:
        d, v = distinct[(r["region"], r["round_no"])]
        assert abs(r["machines_est"] - d) <= 0.05 * d and r["votes"] == v
    per_round = {}
    for rnd, gap, f in con.sql(
            f"SELECT round_no, gap_s, count(*) FROM ({gaps_sql}) WHERE gap_s IS NOT NULL GROUP BY ALL").fetchall():
        per_round.setdefault(rnd, {})[gap] = f
    got = {(r["round_no"], r["gap_s"]): r["freq_est"] for r in M.approx_frequent_gaps(spark, data_dir(scale)).collect()}
    for rnd, freqs in per_round.items():
        n = sum(freqs.values())
        for gap, f in freqs.items():
            if f >= 0.01 * n:
                assert abs(got[(rnd, gap)] - f) <= 0.001 * n
            if f < 0.009 * n:
                assert (rnd, gap) not in got


def test_histogram_upsert(spark, tmp_path):
    from votetrail.operators import gaps as G
    from votetrail.sources.tables import machine_log

    root = data_dir("sf0.01")
    out = M.histogram_table_upsert(spark, root, table_dir=str(tmp_path / "hist"))
    votes = G.votes_only(machine_log(spark, root))
    full = G.gap_histogram(G.with_gaps(votes))
    morning = G.gap_histogram(G.with_gaps(votes.where("round_no = 1 AND hour(ts) < 12")))
    update = full.where("(region = 'SP' AND round_no = 1) OR round_no = 2")
    expected = G.replace_groups(morning, update, ["region", "round_no"])
    assert_same_rows(rows_of_spark(out), rows_of_spark(expected, out.columns), "upsert")
    again = M.histogram_table_upsert(spark, root, table_dir=str(tmp_path / "hist"))
    assert_same_rows(rows_of_spark(again), rows_of_spark(expected, out.columns), "upsert rerun")


def test_histogram_upsert_matches_sql(spark, tmp_path):
    df = M.histogram_table_upsert(spark, data_dir("sf0.01"), table_dir=str(tmp_path / "h"))
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck("sf0.01"), load("histogram_table_upsert"), df.columns),
                     "upsert")


def test_only_rows_that_can_have_copies_are_grouped_by_text(spark, tmp_path):
    rows = [(i, "SP", 1, "i", "c", "e", text, hash_) for i, (text, hash_) in enumerate(
        [("a", None), ("a", ""), ("a", None), ("A", None), ("b", "x"), ("b", "x"), ("b", "x"), ("b ", "x")])]
    log = spark.createDataFrame(rows, "id long, region string, round_no int, level string, contest string, event string, message string, hash string")
    log.selectExpr("*", "timestamp_ntz'2022-10-02 08:00:00' AS ts", "false AS is_vote", "'m' AS source").write.parquet(f"{tmp_path}/machine_log.parquet")
    found = M.duplicate_records(spark, str(tmp_path))
    assert sorted(tuple(r) for r in found.select("first_id", "copies", "message").collect()) == [(0, 2, "a"), (4, 3, "b")]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
