"""A plain-Python statement of the raw-line rules, used to check the Spark jobs.

It decodes with Python's own ISO-8859-15 codec and splits with the ``csv``
module, so it shares no code or technique with the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import re

WIDTHS = {"level": 10, "contest": 8, "event": 15, "message": 255, "hash": 16}
TRIM = " \t\n\r\x00\x0b"
TIME = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})")


def split(text: str) -> list[str]:
    if text == "":
        return [""]
    rows = list(csv.reader([text], delimiter="\t", quotechar='"', doublequote=True, strict=False))
    return rows[0] if rows and rows[0] else [text]


def parse_time(s: str):
    m = TIME.fullmatch(s)
    if not m:
        return None
    d, mo, y, h, mi, se = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


def judge(line: bytes, calendar: dict):
    """Return a dict with text, n_fields, ts, status, round_no and trimmed fields."""
    text = bytes(line).decode("iso8859_15")
    fields = split(text)
    out = {"text": text, "n_fields": len(fields), "ts": None, "round_no": None, "day": None}
    if len(fields) != 6:
        out["status"] = "arity"
        return out
    ts = parse_time(fields[0])
    out["ts"] = ts
    if ts is None:
        out["status"] = "timestamp"
        return out
    names = ("level", "contest", "event", "message", "hash")
    vals = {n: f.strip(TRIM) for n, f in zip(names, fields[1:])}
    out.update(vals)
    out["day"] = ts.date()
    out["is_vote"] = vals["event"] == "VOTA" and vals["message"] == "O voto do eleitor foi computado"
    rounds = [r for r, d in calendar.items() if d == ts.date()]
    if not rounds:
        out["status"] = "other_day"
        return out
    if any(len(vals[n]) > WIDTHS[n] for n in names):
        out["status"] = "width"
        return out
    out["status"] = "accepted"
    out["round_no"] = rounds[0]
    return out
