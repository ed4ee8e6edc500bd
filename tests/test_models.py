"""Model jobs: gamma fit equation, divergence SQL, k-means against a numpy version, anomaly and untangling laws."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from votetrail.plans import models
from votetrail.plans.sql import load

GAPS_SQL = load("prev_vote_gap")


def _psi(k, h=1e-5):
    return (math.lgamma(k + h) - math.lgamma(k - h)) / (2 * h)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gamma_fit(spark, scale):
    con = duck(scale)
    exact = {(r, n): (c, m, ml) for r, n, c, m, ml in con.sql(
        f"SELECT region, round_no, count(*), avg(gap_s), avg(ln(gap_s)) FROM ({GAPS_SQL}) "
        "WHERE gap_s >= 1 GROUP BY ALL HAVING count(DISTINCT gap_s) >= 2").fetchall()}
    rows = models.gap_distribution_fit(spark, data_dir(scale)).collect()
    assert {(r["region"], r["round_no"]) for r in rows} == set(exact)
    for r in rows:
        c, m, ml = exact[(r["region"], r["round_no"])]
        assert r["n"] == c and math.isclose(r["mean"], m, rel_tol=1e-9)
        k = r["shape"]
        assert abs(math.log(k) - _psi(k) - (math.log(m) - ml)) < 1e-6
        assert math.isclose(r["scale"], m / k, rel_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_divergence(spark, scale):
    df = models.machine_gap_divergence(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(scale), load("machine_gap_divergence"), df.columns),
                     "divergence")


def _kmeans(points, k=4):
    m = len(points)
    centres = points[[i * m // k for i in range(k)]].copy()
    assign = None
    while True:
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for i in range(k):
            if (assign == i).any():
                centres[i] = points[assign == i].mean(axis=0)
    d = np.sqrt(((points - centres[assign]) ** 2).sum(axis=1))
    return assign, d


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters(spark, scale):
    con = duck(scale)
    feats = con.sql(f"""
        SELECT region, round_no, source, count(*) AS n,
               count(*) FILTER (WHERE gap_s <= 10) / count(*), count(*) FILTER (WHERE gap_s BETWEEN 11 AND 30) / count(*),
               count(*) FILTER (WHERE gap_s BETWEEN 31 AND 60) / count(*), count(*) FILTER (WHERE gap_s BETWEEN 61 AND 120) / count(*),
               count(*) FILTER (WHERE gap_s BETWEEN 121 AND 600) / count(*), count(*) FILTER (WHERE gap_s > 600) / count(*)
        FROM ({GAPS_SQL}) WHERE gap_s IS NOT NULL GROUP BY region, round_no, source HAVING count(*) >= 20
        ORDER BY region::BLOB, round_no, source::BLOB""").fetchall()
    got = {(r["region"], r["round_no"], r["source"]): (r["cluster"], r["distance"])
           for r in models.machine_gap_profile_clusters(spark, data_dir(scale)).collect()}
    if len(feats) < 4:
        assert got == {}
        return
    points = np.array([f[4:] for f in feats], dtype=float)
    assign, dist = _kmeans(points)
    for f, a, d in zip(feats, assign, dist):
        c, dd = got[(f[0], f[1], f[2])]
        assert c == a and math.isclose(dd, d, rel_tol=1e-6, abs_tol=1e-9)
    assert len(got) == len(feats)


def _middle(values):
    """The lower median: an element of the values."""
    return np.sort(values, axis=0)[(len(values) + 1) // 2 - 1]


def test_anomaly_scores(spark):
    """Scores equal the stated model computed with numpy; ranks follow them without gaps."""
    machines = {}
    for region, round_no, source, gap in duck("sf0.01").sql(
            f"SELECT region, round_no, source, gap_s FROM ({GAPS_SQL}) WHERE gap_s IS NOT NULL").fetchall():
        machines.setdefault((region, round_no), {}).setdefault(source, []).append(gap)
    expected = {}
    for key, sources in machines.items():
        gaps = {source: np.array(g) for source, g in sources.items() if len(g) >= 5}
        if gaps:
            x = np.array([[np.log1p(_middle(g)), (g <= 10).mean(), (g == 0).mean(), np.log1p(len(g))] for g in gaps.values()])
            apart = x - _middle(x)
            z = apart / np.maximum(_middle(np.abs(apart)) * 1.4826, 1e-6)
            expected |= {(*key, source): score for source, score in zip(gaps, np.sqrt((z ** 2).mean(axis=1)))}
    rows = models.machine_anomaly_scores(spark, data_dir("sf0.01")).collect()
    found = {(r["region"], r["round_no"], r["source"]): r["score"] for r in rows}
    assert found.keys() == expected.keys() and found
    assert all(math.isclose(found[k], expected[k], rel_tol=1e-6, abs_tol=1e-6) for k in found)
    ranked = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        ranked.setdefault((r["region"], r["round_no"]), []).append((r["rank"], -r["score"]))
    for pairs in ranked.values():
        assert [rank for rank, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [score for _, score in pairs] == sorted(score for _, score in pairs)


def test_untangle(spark):
    df = models.merged_log_untangle(spark, data_dir("sf0.1"))
    per_member = df.groupBy("region", "round_no", "member").agg({"gap_s": "count", "*": "count"}).collect()
    assert per_member
    for r in per_member:
        assert r["count(1)"] - r["count(gap_s)"] == 1
    assert df.where("gap_s < 0").count() == 0


def test_untangle_matches_sql(spark):
    df = models.merged_log_untangle(spark, data_dir("sf0.1"))
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck("sf0.1"), load("merged_log_untangle"), df.columns),
                     "untangle")
