"""One odd line or damaged archive must not stop or bend an import.  All input here is made up for the tests."""

from __future__ import annotations

import io
import zipfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from votetrail.functions.text import parse_record_time, split_fields
from votetrail.operators.sequence import SEGMENT, split_ordered, with_row_numbers
from votetrail.plans import line_reports
from votetrail.sources import archives as A


def zipped(entries: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, content in entries.items():
            zf.writestr(name, content)
    return out.getvalue()


def test_time_with_line_terminator_is_no_time(spark):
    times = ["02/10/2022 08:00:01", "02/10/2022 08:00:01\r", "02/10/2022 08:00:01\x85", "2/10/2022 8:00:01\n", "x", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string")
    assert [r.i for r in rows.where(parse_record_time("t").isNotNull()).collect()] == [0]


@pytest.mark.parametrize("inside", ["a" * 20_000, '""' * 20_000])
def test_long_quoted_field(spark, inside):
    row = spark.createDataFrame([(f'x\t"{inside}"\ty',)], "line string").select(split_fields("line").alias("f")).first()
    assert row.f == ["x", inside.replace('""', '"'), "y"]


def test_archive_nested_deeper_than_the_python_stack(spark):
    data = zipped({"logd.dat": b"line\n"})
    for _ in range(40):
        data = zipped({"inner.jez": data})
    found = list(A.walk_archive(["top.logjez"], data))
    assert [(k, f, c, d) for k, _, f, c, d in found] == [(A.KIND_LOG, "logd.dat", b"line\n", 40)]


def test_any_damaged_byte_loses_at_most_its_own_log(spark):
    whole = zipped({"a.dat": bytes(range(256)) * 4, "b.dat": b"second\n" * 50})
    for at in range(30, 300, 7):
        damaged = bytearray(whole)
        damaged[at] ^= 0x55
        found = list(A.walk_archive(["m.logjez"], bytes(damaged)))
        assert len(found) in (1, 2)  # both logs, readable or recorded as unreadable, or one rejected archive
        assert all(k != A.KIND_LOG or c is not None for k, _, _, c, _ in found)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_ids_are_unique_over_many_segments(spark, coalesce):
    names = ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, (coalesce, "37")):
            spark.conf.set(name, value)
        table = line_reports.ingest_log_lines(spark, data_dir("sf0.01"))
        counts = table.agg(F.count("*").alias("n"), F.countDistinct("id").alias("ids"), F.max("id").alias("last")).first()
        assert counts.n == counts.ids == counts.last > 1000
        rows = spark.range(5000).select((F.col("id") % 3).alias("k"), F.hash("id").alias("v"), F.lit("x").alias("wide"))
        numbered = with_row_numbers(split_ordered(rows, ["k"], ["v"]), ["k"], ["v"]).drop(SEGMENT)
        for r in numbered.groupBy("k").agg(F.count("*").alias("n"), F.countDistinct("row_no").alias("d"), F.max("row_no").alias("m")).collect():
            assert r.n == r.d == r.m
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)


def test_integrity_check_names_the_damaged_entry(spark):
    inner = zipped({"logd.dat": b"nested\n" * 30})
    whole = zipped({"a.dat": b"first\n" * 50, "b.dat": b"second\n" * 50, "old.jez": inner, "x.pdf": b"left out"})
    damaged = bytearray(whole)
    damaged[whole.index(b"a.dat") + 7] ^= 0x55
    rows = [("AC", "m.logjez", bytes(damaged)), ("AC", "n.logjez", whole), ("AC", "none.logjez", b"no archive")]
    found = A.check_members(spark.createDataFrame(rows, "region string, member string, payload binary")).collect()
    entries = [("a.dat", 300), ("b.dat", 350), ("old.jez", len(inner))]
    expected = {(m, e, n, (m, e) != ("m.logjez", "a.dat")) for m in ("m.logjez", "n.logjez") for e, n in entries}
    expected |= {(f"{m}/old.jez", "logd.dat", 210, True) for m in ("m.logjez", "n.logjez")}
    assert {(r.member, r.entry, r.bytes, r.whole) for r in found} == expected and len(found) == 8
