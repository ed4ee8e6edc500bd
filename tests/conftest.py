"""Shared fixtures: one local Spark session, DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest

TABLES = ("machine_log", "log_lines", "bundle_members", "election_rounds", "uf_codes")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from votetrail.session import build_session

    scratch = tempfile.mkdtemp(prefix="votetrail-tests-")
    session = build_session("local[8]", "votetrail-tests", {
        "spark.sql.shuffle.partitions": "8",
        # A zone with daylight saving time shows that no result depends on the session zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(scale: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir(scale), f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(float(f"{v:.12g}"), 9)  # doubles differ in their last digits by the order of sums
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            pass
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, label=""):
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(f"{label}: {len(actual)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
