"""Hand-derived cases for gaps, bursts and the raw-record rules, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from votetrail.operators import bursts as B
from votetrail.operators import gaps as G
from votetrail.operators import records as R

BASE = dt.datetime(2022, 10, 30, 8, 0, 0)

# Votes of three machines (a, b, c) of region AC, round 2; offsets in seconds after 08:00:00.
# Row 10 is not a vote, rows 9 and 11 share a second.  Made up for the test.
VOTES = [
    (1, "a", 0, True), (2, "a", 5, True), (3, "a", 10, True), (4, "a", 20, True), (5, "a", 31, True),
    (6, "a", 35, True), (7, "a", 39, True), (8, "a", 100, True),
    (9, "b", 0, True), (10, "b", 0, False), (11, "b", 0, True), (12, "b", 3, True), (13, "b", 6, True),
    (14, "c", 0, True),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(i, "AC", 2, BASE + dt.timedelta(seconds=o), v, s) for i, s, o, v in VOTES]
    return spark.createDataFrame(rows, "id long, region string, round_no int, ts timestamp_ntz, is_vote boolean, "
                                       "source string")


def test_histogram(log):
    hist = G.gap_histogram(G.with_gaps(G.votes_only(log)))
    got = {r["gap_s"]: r["frequency"] for r in hist.collect()}
    assert got == {-1: 3, 0: 1, 3: 2, 4: 2, 5: 2, 10: 1, 11: 1, 61: 1}


@pytest.mark.parametrize("seconds,min_run,expected", [
    (10, 2, [[(2, -1), (3, 5), (4, 10)], [(11, -1), (12, 3), (13, 3)]]),
    (10, 1, [[(2, -1), (3, 5), (4, 10)], [(6, -1), (7, 4)], [(11, -1), (12, 3), (13, 3)]]),
    (10, 3, []),
    (11, 5, [[(2, -1), (3, 5), (4, 10), (5, 11), (6, 4), (7, 4)]]),
])
def test_bursts(log, seconds, min_run, expected):
    cands = B.candidate_runs(G.votes_only(log), seconds)
    rows = B.burst_rows(cands, B.run_summary(cands, min_run)).collect()
    runs = {}
    for r in rows:
        runs.setdefault(r["run_no"], []).append((r["id"], r["gap_s"]))
    assert sorted(sorted(v) for v in runs.values()) == sorted(expected)


BASE_LINE = "30/10/2022 08:00:00\tINFO\t00000001\tVOTA\tO voto do eleitor foi computado\t0123456789ABCDEF"
CALENDAR = {1: dt.date(2022, 10, 2), 2: dt.date(2022, 10, 30)}


def _variant(text: str) -> bytes:
    return text.encode("iso8859_15")


# Each raw line (made up for the test) with its expected status, round, vote flag and, where it matters, message.
CASES = [
    (_variant(BASE_LINE), "accepted", 2, True, None),
    (_variant(BASE_LINE.replace("\tVOTA\t", "\t VOTA \t").replace("computado", "computado  ")) + b"\r",
     "accepted", 2, True, None),
    (_variant(BASE_LINE.replace("\tVOTA\t", "\tvota\t")), "accepted", 2, False, None),
    (_variant(BASE_LINE.replace("computado", "computado.")), "accepted", 2, False, None),
    (_variant(BASE_LINE).replace(b"O voto do eleitor foi computado", b"\xa4\xe7"), "accepted", 2, False, "€ç"),
    (_variant(BASE_LINE.replace("O voto do eleitor foi computado", '"x\ty"')), "accepted", 2, False, "x\ty"),
    (_variant(BASE_LINE.replace("O voto do eleitor foi computado", '"a ""b"" c"')), "accepted", 2, False, 'a "b" c'),
    (_variant(BASE_LINE.replace("0123456789ABCDEF", "")), "accepted", 2, True, None),
    (_variant(BASE_LINE.replace("30/10/2022", "02/10/2022")), "accepted", 1, True, None),
    (_variant(BASE_LINE.replace("30/10/2022", "29/10/2022")), "other_day", None, True, None),
    (_variant(BASE_LINE.rsplit("\t", 1)[0]), "arity", None, False, None),
    (_variant(BASE_LINE + "\textra"), "arity", None, False, None),
    (b"", "arity", None, False, None),
    (_variant(BASE_LINE.replace("30/10/2022", "29/10/2022").rsplit("\t", 1)[0]), "arity", None, False, None),
    (_variant(BASE_LINE.replace("30/10/2022 08:00:00", "junk")), "timestamp", None, False, None),
    (_variant(BASE_LINE.replace("30/10/2022", "32/09/2022")), "timestamp", None, False, None),
    (_variant(BASE_LINE.replace("30/10/2022 08:00:00", "30/10/2022 8:00:00")), "accepted", 2, True, None),
    (_variant(BASE_LINE.replace("\tINFO\t", "\tINFORMATIVO\t")), "width", None, True, None),
]


def test_raw_record_rules(spark):
    rows = [("AC", "m.logjez", "m.logjez", "logd.dat", i + 1, c[0]) for i, c in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "region string, member string, source string, log_file string, "
                                        "line_no long, line binary")
    judged = {r["line_no"]: r for r in R.classify_lines(lines, CALENDAR).collect()}
    for i, (_, status, round_no, vote, message) in enumerate(CASES):
        r = judged[i + 1]
        assert (r["status"], r["round_no"]) == (status, round_no), (i, r)
        if status in ("accepted", "other_day", "width"):
            assert r["is_vote"] == vote, (i, r)
        if message is not None:
            assert r["message"] == message, (i, r)
    table = R.log_table_rows(R.number_table_rows(R.accepted_rows(R.classify_lines(lines, CALENDAR))))
    assert table.where(F.col("hash") == "").count() == 1
    twice = lines.unionByName(lines.where("line_no = 1"))
    assert R.accepted_rows(R.classify_lines(twice, CALENDAR)).where("line_no = 1").count() == 2
