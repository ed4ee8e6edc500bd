"""Raw-line jobs against a plain-Python statement of the rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_dir, rows_of_spark
from line_rules import judge
from votetrail.plans import line_reports as L

SCALES = ["sf0.01", "odd"]


def _lines(scale):
    t = pq.read_table(f"{data_dir(scale)}/log_lines.parquet").to_pylist()
    cal = {r["round_no"]: r["election_day"] for r in pq.read_table(f"{data_dir(scale)}/election_rounds.parquet").to_pylist()}
    return [dict(r, **{"_j": judge(r["line"], cal)}) for r in t]


@pytest.fixture(scope="module", params=SCALES)
def judged(request):
    return request.param, _lines(request.param)


def test_log_line_fields(spark, judged):
    scale, rows = judged
    df = L.log_line_fields(spark, data_dir(scale))
    exp = [(r["region"], r["member"], r["log_file"], r["line_no"], r["_j"]["n_fields"], r["_j"]["ts"],
            r["_j"]["status"], r["_j"]["round_no"]) for r in rows]
    assert_same_rows(rows_of_spark(df), exp, "log_line_fields")


def test_reject_records(spark, judged):
    scale, rows = judged
    df = L.reject_records(spark, data_dir(scale))
    exp = [(r["region"], r["source"], r["member"], r["log_file"], r["line_no"], r["_j"]["text"], r["_j"]["status"])
           for r in rows if r["_j"]["status"] in ("arity", "timestamp", "width")]
    assert_same_rows(rows_of_spark(df), exp, "reject_records")


def test_log_table_rows(spark, judged):
    scale, rows = judged
    df = L.log_table_from_lines(spark, data_dir(scale))
    cols = ["ts", "level", "contest", "event", "message", "hash", "is_vote", "source", "region", "round_no"]
    exp = [tuple(r["_j"][c] if c in r["_j"] else r[c] for c in cols) for r in rows if r["_j"]["status"] == "accepted"]
    assert_same_rows(rows_of_spark(df, cols), exp, "log table")
    ids = df.agg({"id": "max", "*": "count"}).collect()[0]
    assert ids["max(id)"] == ids["count(1)"] == df.select("id").distinct().count()


def test_record_ids(spark, judged):
    scale, rows = judged
    acc = [r for r in rows if r["_j"]["status"] == "accepted"]
    groups = defaultdict(list)
    for r in acc:
        groups[(r["region"], r["_j"]["round_no"])].append((r["member"].encode(), r["log_file"].encode(), r["line_no"], r))
    exp = []
    for (region, rnd), items in groups.items():
        items.sort(key=lambda t: t[:3])
        exp += [(region, rnd, i + 1, t[3]["member"], t[3]["log_file"], t[3]["line_no"]) for i, t in enumerate(items)]
    df = L.record_ids(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df), exp, "record_ids")


def test_line_accounting(spark, judged):
    scale, rows = judged
    agg = defaultdict(lambda: [0] * 7)
    for r in rows:
        j = r["_j"]
        a = agg[r["region"]]
        a[0] += 1
        if j["status"] == "accepted":
            a[j["round_no"]] += 1
            if j["is_vote"]:
                a[4 + j["round_no"]] += 1
        elif j["status"] == "other_day":
            a[4] += 1
        else:
            a[3] += 1
    exp = [(k, *v) for k, v in agg.items()]
    df = L.line_accounting(spark, data_dir(scale))
    cols = ["region", "lines", "accepted_r1", "accepted_r2", "rejected", "other_day", "votes_r1", "votes_r2"]
    assert_same_rows(rows_of_spark(df, cols), exp, "line_accounting")


def test_counts_per_log_and_summary(spark, judged):
    scale, rows = judged
    per_log = defaultdict(Counter)
    summary = defaultdict(lambda: [0, set(), set()])
    for r in rows:
        j = r["_j"]
        c = per_log[(r["region"], r["member"], r["log_file"], r["source"])]
        c["lines"] += 1
        c[f"accepted_r{j['round_no']}" if j["status"] == "accepted" else
          ("other_day" if j["status"] == "other_day" else f"rejected_{j['status']}")] += 1
        if j["status"] in ("arity", "timestamp", "width"):
            s = summary[(r["region"], j["status"])]
            s[0] += 1
            s[1].add((r["member"], r["log_file"]))
            s[2].add(r["source"])
    names = ["lines", "accepted_r1", "accepted_r2", "rejected_arity", "rejected_timestamp", "rejected_width", "other_day"]
    exp = [(*k, *[c[n] for n in names]) for k, c in per_log.items()]
    df = L.ingest_counts_per_log(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df, ["region", "member", "log_file", "source", *names]), exp, "per log")
    exp2 = [(k[0], k[1], v[0], len(v[1]), len(v[2])) for k, v in summary.items()]
    df2 = L.reject_summary(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df2, ["region", "reason", "rejects", "logs", "sources"]), exp2, "summary")


def test_off_day_days_and_near_miss(spark, judged):
    scale, rows = judged
    exp = [(r["region"], r["source"], r["member"], r["log_file"], r["line_no"], r["_j"]["ts"])
           for r in rows if r["_j"]["status"] == "other_day" and r["_j"]["is_vote"]]
    assert_same_rows(rows_of_spark(L.off_day_votes(spark, data_dir(scale))), exp, "off_day_votes")
    days = defaultdict(lambda: [0, 0, set()])
    for r in rows:
        j = r["_j"]
        if j["ts"] is not None:
            d = days[(r["region"], j["day"])]
            d[0] += 1
            d[1] += j["is_vote"]
            d[2].add(r["source"])
    exp = [(k[0], k[1], v[0], v[1], len(v[2])) for k, v in days.items()]
    df = L.record_days(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df, ["region", "day", "records", "votes", "sources"]), exp, "record_days")
    near = []
    marker = "O voto do eleitor foi computado"
    for r in rows:
        j = r["_j"]
        if j["status"] != "accepted" or j["is_vote"]:
            continue
        msg = j["message"].lower()
        while msg and (msg[-1] == "." or msg[-1] in " \t\n\x0b\f\r"):
            msg = msg[:-1]
        if j["event"].lower() == "vota" and msg == marker.lower():
            kind = "event" if j["message"] == marker else ("message" if j["event"] == "VOTA" else "both")
            near.append((r["region"], j["round_no"], r["source"], r["member"], r["log_file"], r["line_no"],
                         j["event"], j["message"], kind))
    assert_same_rows(rows_of_spark(L.near_miss_votes(spark, data_dir(scale))), near, "near_miss_votes")


def test_latin9_and_duplicates(spark, judged):
    scale, rows = judged
    exp = [(r["region"], r["member"], r["log_file"], r["line_no"], bytes(r["line"]).decode("iso8859_15")) for r in rows]
    assert_same_rows(rows_of_spark(L.latin9_text(spark, data_dir(scale))), exp, "latin9")
    groups = defaultdict(list)
    for r in rows:
        groups[(r["region"], r["member"], r["log_file"], r["line_no"])].append(bytes(r["line"]))
    exp = [(*k, len(v), len(set(v)) == 1) for k, v in groups.items() if len(v) > 1]
    assert_same_rows(rows_of_spark(L.duplicate_log_lines(spark, data_dir(scale))), exp, "duplicate_log_lines")
    per_source = defaultdict(lambda: [set(), set(), 0])
    for r in rows:
        p = per_source[(r["region"], r["source"])]
        p[0].add(r["member"])
        p[1].add((r["member"], r["log_file"]))
        p[2] += 1
    exp = [(*k, len(v[0]), len(v[1]), v[2]) for k, v in per_source.items() if len(v[0]) > 1]
    assert_same_rows(rows_of_spark(L.merged_sources(spark, data_dir(scale))), exp, "merged_sources")


def test_partition_replace(spark, tmp_path):
    """Only the chosen region-round changes; with no new rows it is left empty."""
    from votetrail.sources.tables import machine_log

    root = data_dir("sf0.01")
    cols = ["ts", "level", "contest", "event", "message", "hash", "is_vote", "source", "region", "round_no"]
    log = machine_log(spark, root)
    fresh = L.log_table_from_lines(spark, root)
    out = L.partition_replace(spark, root, "SP", 2, str(tmp_path / "t1"))
    kept = out.where("NOT (region = 'SP' AND round_no = 2)")
    assert_same_rows(rows_of_spark(kept, ["id", *cols]),
                     rows_of_spark(log.where("NOT (region = 'SP' AND round_no = 2)"), ["id", *cols]), "kept")
    new = out.where("region = 'SP' AND round_no = 2")
    assert_same_rows(rows_of_spark(new, cols), rows_of_spark(fresh.where("region = 'SP' AND round_no = 2"), cols),
                     "replaced")
    assert new.select("id").distinct().count() == new.count()
    # AL has rows in the stored table but no raw lines: its partition ends up empty.
    out = L.partition_replace(spark, root, "AL", 1, str(tmp_path / "t2"))
    assert out.where("region = 'AL' AND round_no = 1").count() == 0
    assert out.count() == log.where("NOT (region = 'AL' AND round_no = 1)").count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", [("duplicate_log_lines", L.duplicate_log_lines),
                                      ("merged_sources", L.merged_sources),
                                      ("latin9_decode", L.latin9_text)])
def test_raw_audits_match_sql(spark, scale, name, job):
    from conftest import duck, rows_of_duck
    from votetrail.plans.sql import load

    df = job(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(scale), load(name), df.columns), name)


SQL_JOBS = [("reject_records", L.reject_records), ("reject_summary", L.reject_summary),
            ("line_accounting", L.line_accounting), ("ingest_counts_per_log", L.ingest_counts_per_log),
            ("off_day_votes", L.off_day_votes), ("record_days", L.record_days),
            ("near_miss_votes", L.near_miss_votes), ("record_ids", L.record_ids),
            ("log_line_fields", L.log_line_fields)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", SQL_JOBS)
def test_line_jobs_match_sql(spark, scale, name, job):
    from conftest import duck, rows_of_duck
    from votetrail.plans.sql import load

    df = job(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(scale), load(name), df.columns), name)


def test_ingest_and_replace_match_sql(spark, tmp_path):
    from conftest import duck, rows_of_duck
    from votetrail.plans.sql import load

    root = data_dir("sf0.01")
    for name, df in (("ingest_log_lines", L.ingest_log_lines(spark, root, str(tmp_path / "t"), str(tmp_path / "r"))),
                     ("partition_replace", L.partition_replace(spark, root, "SP", 2, str(tmp_path / "p")))):
        assert_same_rows(rows_of_spark(df), rows_of_duck(duck("sf0.01"), load(name), df.columns), name)


def test_a_long_region_round_is_stored_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "shuffle_parts", lambda rows: 40)
    L.partition_replace(spark, data_dir("sf0.01"), "SP", 2, str(tmp_path))
    files = Counter(path.parent for path in tmp_path.glob("region=*/round_no=*/part-*.parquet"))
    assert max(files.values()) > 2
