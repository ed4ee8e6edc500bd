"""Bundle listing, archive expansion and the bundle import."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of_spark
from line_rules import judge
from votetrail.plans import bundle_jobs as BJ
from votetrail.sources import archives as A

SKIP = (".pdf", ".bu", ".busa", ".imgbu", ".imgbusa", ".rdv", ".vscmr", ".vscsa")


def _zip(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def _walk(chain, data, depth, out):
    try:
        z = zipfile.ZipFile(io.BytesIO(data))
        names = z.namelist()
    except Exception:
        out.append(("reject", "/".join(chain), None, None, depth))
        return
    for n in names:
        if n.endswith(SKIP):
            continue
        body = z.read(n)
        if n.endswith(".dat"):
            out.append(("log", "/".join(chain), n, body, depth))
        else:
            _walk(chain + [n], body, depth + 1, out)


def _expected(scale):
    rows = pq.read_table(f"{data_dir(scale)}/bundle_members.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        key = (r["region"], r["member"])
        if key in seen or r["member"].endswith(SKIP):
            continue
        seen.add(key)
        found = []
        _walk([r["member"]], r["payload"], 0, found)
        out += [(r["region"], *f) for f in found]
    return rows, out


def test_fixture_tree(spark):
    # Archive names and contents are made up for the test.
    line = b"30/10/2022 08:00:00\tINFO\t00000001\tVOTA\tO voto do eleitor foi computado\t0123456789ABCDEF\n"
    members = [
        ("AC", "m1.logjez", _zip([("logd.dat", line)])),
        ("AC", "m2.logjez", _zip([("a.dat", line), ("b.dat", line + line)])),
        ("AC", "m3.logjez", _zip([("logd.dat", line), ("old.jez", _zip([("logd.dat", line)]))])),
        ("AC", "m1.bu", b"\x00garbage"), ("AC", "m1.rdv", b"x"), ("AC", "notes.pdf", b"%PDF"),
        ("AC", "broken.logjez", b"PK\x03\x04 random bytes that end early"),
        ("AC", "loose.dat", line),
    ]
    df = spark.createDataFrame(
        [(r, m, dt.datetime(2022, 10, 31), len(p), p) for r, m, p in members],
        "region string, member string, received_at timestamp_ntz, size_bytes bigint, payload binary")
    listing = {r["member"]: r["action"] for r in BJ.member_listing(df).collect()}
    assert listing == {"m1.logjez": "archive", "m2.logjez": "archive", "m3.logjez": "archive", "m1.bu": "skip",
                       "m1.rdv": "skip", "notes.pdf": "skip", "broken.logjez": "reject", "loose.dat": "reject"}
    exp = A.expand_members(df)
    logs = sorted((r["member"], r["source"], r["log_file"]) for r in exp.where("kind = 'log'").collect())
    assert logs == [("m1.logjez", "m1.logjez", "logd.dat"), ("m2.logjez", "m2.logjez", "a.dat"),
                    ("m2.logjez", "m2.logjez", "b.dat"), ("m3.logjez", "m3.logjez", "logd.dat"),
                    ("m3.logjez/old.jez", "old.jez", "logd.dat")]
    rejects = sorted(r["member"] for r in exp.where("kind = 'reject'").collect())
    assert rejects == ["broken.logjez", "loose.dat"]
    table, rej, counts = BJ.bundle_outputs(exp, {2: dt.date(2022, 10, 30)})
    assert table.count() == 6 and table.where("is_vote").count() == 6
    assert sorted(r["id"] for r in table.collect()) == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_extract_rejects(spark, scale):
    rows, found = _expected(scale)
    listing = []
    for r in rows:
        if r["member"].endswith(SKIP):
            action = "skip"
        else:
            try:
                zipfile.ZipFile(io.BytesIO(r["payload"])).namelist()
                action = "archive"
            except Exception:
                action = "reject"
        listing.append((r["region"], r["member"], r["size_bytes"], action))
    assert_same_rows(rows_of_spark(BJ.bundle_member_listing(spark, data_dir(scale))), listing, "listing")
    logs = [(reg, m, m.split("/")[-1], f, len(b), b.count(b"\n") + (1 if b and not b.endswith(b"\n") else 0))
            for reg, k, m, f, b, d in found if k == "log"]
    assert_same_rows(rows_of_spark(BJ.archive_log_extract(spark, data_dir(scale))), logs, "extract")
    rej = [(reg, m, d, "archive") for reg, k, m, f, b, d in found if k == "reject"]
    assert_same_rows(rows_of_spark(BJ.archive_rejects(spark, data_dir(scale))), rej, "rejects")
    inv = BJ.bundle_inventory(spark, data_dir(scale)).collect()
    per_region = Counter(r["region"] for r in rows)
    assert {r["region"]: r["members"] for r in inv} == dict(per_region)
    for r in inv:
        assert r["members"] == r["skipped"] + r["archives"] + r["rejected"]
        assert r["logs"] == sum(1 for x in logs if x[0] == r["region"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_bundles(spark, scale, tmp_path):
    _, found = _expected(scale)
    cal = {r["round_no"]: r["election_day"]
           for r in pq.read_table(f"{data_dir(scale)}/election_rounds.parquet").to_pylist()}
    expected = []
    for reg, k, m, f, body, d in found:
        if k != "log":
            continue
        pieces = body.split(b"\n")
        if body.endswith(b"\n"):
            pieces = pieces[:-1]
        for piece in (pieces if body else []):
            j = judge(piece, cal)
            if j["status"] == "accepted":
                expected.append((j["ts"], j["level"], j["contest"], j["event"], j["message"], j["hash"],
                                 j["is_vote"], m.split("/")[-1], reg, j["round_no"]))
    table = BJ.ingest_bundles(spark, data_dir(scale), str(tmp_path / "out"))
    cols = ["ts", "level", "contest", "event", "message", "hash", "is_vote", "source", "region", "round_no"]
    assert_same_rows(rows_of_spark(table, cols), expected, "ingest_bundles")
    assert table.select("id").distinct().count() == table.count()
    one = BJ.ingest_region_round(spark, data_dir(scale), "SP", 2, str(tmp_path / "one"))
    exp_one = [e for e in expected if e[8] == "SP" and e[9] == 2]
    assert_same_rows(rows_of_spark(one, cols), exp_one, "ingest_region_round")


COLUMNS = ["ts", "level", "contest", "event", "message", "hash", "is_vote", "source", "region", "round_no"]
REJECTS = "region string, source string, member string, log_file string, line_no long, line string, reason string"


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """Rows and rejects of one uninterrupted import."""
    out = str(tmp_path_factory.mktemp("whole"))
    rows = rows_of_spark(BJ.ingest_bundles(spark, data_dir("sf0.01"), out), COLUMNS)
    return rows, rows_of_spark(spark.read.parquet(f"{out}/rejects"))


def assert_whole(spark, table, out, whole, label):
    assert_same_rows(rows_of_spark(table, COLUMNS), whole[0], label)
    assert_same_rows(rows_of_spark(BJ.committed_rows(spark, out, "rejects", REJECTS)), whole[1], f"{label} rejects")
    assert table.select("id").distinct().count() == table.count()


def test_incremental(spark, whole, tmp_path):
    out = str(tmp_path / "inc")
    assert_whole(spark, BJ.incremental_bundle_ingest(spark, data_dir("sf0.01"), out), out, whole, "incremental")


def test_files_that_show_up_late(spark, whole, tmp_path):
    """Some files become visible after newer ones were loaded, and one has no arrival time."""
    root, out, tables = data_dir("sf0.01"), str(tmp_path / "out"), [str(tmp_path / "early"), str(tmp_path / "late")]
    members = spark.read.parquet(f"{root}/bundle_members.parquet")
    name = members.where("member like '%.logjez'").agg({"member": "min"}).first()[0]
    members = members.withColumn("received_at", F.when(F.col("member") != name, F.col("received_at")))
    hidden = F.pmod(F.crc32(F.col("member").cast("binary")), F.lit(3)) == 0
    for table, rows in zip(tables, (members.where(~hidden), members)):
        rows.write.parquet(f"{table}/bundle_members.parquet")
        spark.read.parquet(f"{root}/election_rounds.parquet").write.parquet(f"{table}/election_rounds.parquet")
        loaded = BJ.incremental_bundle_ingest(spark, table, out)
    assert_whole(spark, loaded, out, whole, "late files")


def _7z(spark, entries):
    """A 7z archive, written by the codec that Spark ships with."""
    java = spark.sparkContext._jvm.org.apache.commons.compress
    channel = java.utils.SeekableInMemoryByteChannel()
    archive = java.archivers.sevenz.SevenZOutputFile(channel)
    for name, data in entries:
        entry = java.archivers.sevenz.SevenZArchiveEntry()
        entry.setName(name)
        archive.putArchiveEntry(entry)
        archive.write(data)
        archive.closeArchiveEntry()
    archive.close()
    return bytes(channel.array())[:channel.size()]


def test_7z_archives(spark, tmp_path):
    """7z in ZIP in 7z, companions, an archive of no logs and damaged ones.  All content is made up."""
    inner = _7z(spark, [("c.dat", b"ccc"), ("note.txt", b"no archive")])
    outer = _7z(spark, [("a.dat", b"aaa\n"), ("skip.bu", b"x"), ("deep.jez", _zip([("b.dat", b"b"), ("inner.jez", inner)])), ("e.dat", b"")])
    damaged = bytearray(_7z(spark, [("d.dat", bytes(range(256)) * 40)]))
    damaged[40] ^= 255  # in the packed data
    rows = [("SP", "a.logjez", outer), ("SP", "cut.logjez", outer[:-9]), ("SP", "d.logjez", bytes(damaged)), ("SP", "none.logjez", _7z(spark, []))]
    members = spark.createDataFrame([(*row, None) for row in rows], "region string, member string, payload binary, received_at timestamp_ntz")
    found = BJ.whole_expansion(A.expand_members(members), str(tmp_path / "x"))
    got = sorted((r.kind, r.member, r.source, r.log_file or "", r.depth, bytes(r.content or b"")) for r in found.collect())
    assert got == [
        ("log", "a.logjez", "a.logjez", "a.dat", 0, b"aaa\n"), ("log", "a.logjez", "a.logjez", "e.dat", 0, b""),
        ("log", "a.logjez/deep.jez", "deep.jez", "b.dat", 1, b"b"),
        ("log", "a.logjez/deep.jez/inner.jez", "inner.jez", "c.dat", 2, b"ccc"),
        ("reject", "a.logjez/deep.jez/inner.jez/note.txt", "note.txt", "", 3, b""),
        ("reject", "cut.logjez", "cut.logjez", "", 0, b""),
        ("unreadable log", "d.logjez", "d.logjez", "d.dat", 0, b"")]


@pytest.mark.parametrize("stop_before", ["log_table", "rejects", "ledger"])
def test_resume_after_a_stop_between_two_writes(spark, whole, tmp_path, monkeypatch, stop_before):
    """A batch is cut short before each of its writes; then a file arrives and the number of chunks changes."""
    from pyspark.sql.readwriter import DataFrameWriter

    out, early = str(tmp_path / "out"), str(tmp_path / "early")
    root = data_dir("sf0.01")
    members = spark.read.parquet(f"{root}/bundle_members.parquet")
    last = members.agg({"received_at": "max"}).first()[0]
    members.where(members.received_at < last).write.parquet(f"{early}/bundle_members.parquet")
    spark.read.parquet(f"{root}/election_rounds.parquet").write.parquet(f"{early}/election_rounds.parquet")
    BJ.ingest_resume(spark, early, out, chunks=3, stop_after=1)

    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if f"{out}/{stop_before}/" in path:
            raise KeyboardInterrupt
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(KeyboardInterrupt):
            BJ.ingest_resume(spark, early, out, chunks=3)
    assert BJ.committed_batches(spark, out) == [0]
    assert_whole(spark, BJ.ingest_resume(spark, root, out, chunks=2), out, whole, f"stopped before {stop_before}")


def test_region_round_rerun_empties_partition(spark, tmp_path):
    """A run on a region without bundle files leaves that region-round empty, even after earlier rows."""
    root = data_dir("sf0.01")
    out = str(tmp_path / "rr")
    first = BJ.ingest_region_round(spark, root, "SP", 1, out)
    assert first.where("region = 'SP' AND round_no = 1").count() > 0
    empty = BJ.ingest_region_round(spark, root, "AC", 1, out)
    assert empty.where("region = 'AC'").count() == 0
    assert empty.where("region = 'SP' AND round_no = 1").count() == first.count()
    with pytest.raises(ValueError):
        BJ.ingest_region_round(spark, root, "XX", 1, out)
    with pytest.raises(ValueError):
        BJ.ingest_region_round(spark, root, "SP", 3, out)


def bursts_of(votes, seconds=10, min_run=5):
    """Burst rows by walking each machine's votes in order."""
    machines, out = {}, []
    for v in sorted(votes, key=lambda v: (v["ts"], v["id"])):
        machines.setdefault((v["region"], v["round_no"], v["source"]), []).append(v)
    for (region, round_no, source), log in machines.items():
        run = []
        for before, vote in zip([None, *log], [*log, None]):
            gap = None if before is None or vote is None else int((vote["ts"] - before["ts"]).total_seconds())
            if gap is not None and gap <= seconds:
                run.append((region, round_no, vote["id"], source, vote["ts"], gap if run else -1))
                continue
            out += run if len(run) > min_run else []
            run = []
    return out


def test_ingest_then_analyse(spark, tmp_path):
    """Burst rows equal those found in plain Python in the imported table; reports exist per region-round."""
    import glob

    root = data_dir("sf0.01")
    out = str(tmp_path / "e2e")
    rows = BJ.ingest_then_analyse(spark, root, out)
    table = BJ.read_log_table(spark, f"{out}/log_table")
    expected = bursts_of(table.where("is_vote").select("region", "round_no", "id", "source", "ts").collect())
    assert_same_rows(rows_of_spark(rows, ["region", "round_no", "id", "source", "ts", "gap_s"]), expected, "e2e bursts")
    region_rounds = table.select("region", "round_no").distinct().count()
    assert len(glob.glob(f"{out}/histograms/region=*/round_no=*")) == region_rounds
    assert len(glob.glob(f"{out}/bursts/s=10/q=5/region=*/round_no=*")) == region_rounds


def test_bundle_files_round_trip(spark, tmp_path):
    """Members written into per-region ZIP bundles read back with the same bytes; companions are dropped."""
    rows = pq.read_table(f"{data_dir('sf0.01')}/bundle_members.parquet").to_pylist()
    by_region = {}
    for r in rows:
        by_region.setdefault(r["region"], {})[r["member"]] = r["payload"]
    for region, members in by_region.items():
        with zipfile.ZipFile(tmp_path / f"{region}.zip", "w") as z:
            for name, payload in members.items():
                z.writestr(name, payload)
    got = A.bundle_files(spark, str(tmp_path)).collect()
    expected = {(reg, m, bytes(p)) for reg, ms in by_region.items() for m, p in ms.items() if not m.endswith(SKIP)}
    assert {(r["region"], r["member"], bytes(r["payload"])) for r in got} == expected
    assert all(r["size_bytes"] == len(r["payload"]) and r["received_at"] is not None for r in got)


def test_bundle_listing_reports_unreadable(spark, tmp_path):
    # A bundle of random bytes, made up for the test.
    (tmp_path / "AC.zip").write_bytes(b"not a zip at all")
    with zipfile.ZipFile(tmp_path / "AL.zip", "w") as z:
        z.writestr("m1.logjez", b"x")
        z.writestr("m1.pdf", b"y")
    rows = {(r["region"], r["member"]) for r in A.bundle_listing(spark, str(tmp_path)).collect()}
    assert rows == {("AC", None), ("AL", "m1.logjez"), ("AL", "m1.pdf")}
    assert {r["member"] for r in A.bundle_files(spark, str(tmp_path)).collect()} == {"m1.logjez"}


def test_loose_log_files(spark, tmp_path):
    # Two short logs, made up for the test: one ends with LF, one with CRLF and no final line feed.
    (tmp_path / "m1").mkdir()
    (tmp_path / "m2").mkdir()
    (tmp_path / "m1" / "logd.dat").write_bytes(b"a\tb\n\xa4\n")
    (tmp_path / "m2" / "logd.dat").write_bytes(b"x\r\ny")
    got = sorted((r["member"], r["log_file"], r["line_no"], bytes(r["line"]))
                 for r in A.log_files(spark, str(tmp_path), "AC").collect())
    assert got == [("m1", "logd.dat", 1, b"a\tb"), ("m1", "logd.dat", 2, b"\xa4"),
                   ("m2", "logd.dat", 1, b"x\r"), ("m2", "logd.dat", 2, b"y")]
