"""Generated raw lines judged by the Spark rules and by the plain-Python statement of them."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from line_rules import judge
from votetrail.operators import records as R

CALENDAR = {1: dt.date(2022, 10, 2), 2: dt.date(2022, 10, 30)}

# Every generated line is made up for the test.
# Text drawn from Latin-9: ASCII letters, spaces, tabs, a few accented and euro-range characters.
chars = st.sampled_from(list("abcXYZ 09.:/") + ["\t", "é", "ç", "€", "Š", "Ÿ", "\x00", "\x0b"])
plain = st.text(chars.filter(lambda c: c != "\t"), max_size=12)
quoted = st.text(st.sampled_from(list("ab \t.") + ['"']), max_size=10).map(
    lambda s: '"' + s.replace('"', '""') + '"')
field = st.one_of(plain, quoted, st.sampled_from(["VOTA", " VOTA ", "vota", "O voto do eleitor foi computado",
                                                  "O voto do eleitor foi computado.", "INFORMATIVO123"]))
times = st.one_of(
    st.sampled_from(["30/10/2022 08:00:00", "2/10/2022 7:05:09", "02/10/2022 23:59:59", "29/10/2022 08:00:00",
                     "31/09/2022 10:00:00", "30/10/2022 24:00:00", "30/10/2022 8:0:00", "junk", "",
                     " 30/10/2022 08:00:00"]),
    st.builds(lambda d, m, h, mi, s: f"{d}/{m}/2022 {h}:{mi:02d}:{s:02d}",
              st.integers(0, 32), st.integers(0, 13), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)))
lines = st.builds(lambda t, fs, cr: ("\t".join([t, *fs]) + ("\r" if cr else "")).encode("iso8859_15"),
                  times, st.lists(field, min_size=3, max_size=7), st.booleans())


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=1, max_size=60))
def test_generated_lines(spark, raw):
    rows = [("AC", "m.logjez", "m.logjez", "logd.dat", i + 1, b) for i, b in enumerate(raw)]
    df = spark.createDataFrame(rows, "region string, member string, source string, log_file string, "
                                     "line_no long, line binary")
    got = {r["line_no"]: r for r in R.classify_lines(df, CALENDAR).collect()}
    for i, b in enumerate(raw):
        j, r = judge(b, CALENDAR), got[i + 1]
        assert (r["n_fields"], r["status"], r["round_no"], r["ts"]) == (j["n_fields"], j["status"], j["round_no"],
                                                                         j["ts"]), (b, r)
        if j["status"] in ("accepted", "width", "other_day"):
            assert [r[c] for c in ("level", "contest", "event", "message", "hash", "is_vote")] == \
                [j[c] for c in ("level", "contest", "event", "message", "hash", "is_vote")], (b, r)
