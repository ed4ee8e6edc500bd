"""Expansion of nested log archives on the executors.

Bundle members are ZIP containers (``.logjez``) holding ``.dat`` logs and,
possibly, further archives (``.jez``).  Expansion is a flat-map over bundle
members: every member is walked by one task with Python's ``zipfile``, and
each log found becomes one row carrying its bytes.  Splitting logs into lines
and judging the lines happens afterwards in Spark SQL.

Members whose names end in a companion suffix are filtered out before any
payload is opened.  Whatever cannot be opened as a ZIP archive whose central
directory reads completely yields no log and one ``archive`` reject row; a 7z
archive yields a row with its bytes instead, for ``sources.seven_zip`` to open.
"""

from __future__ import annotations

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votetrail.constants import LOG_SUFFIX, SKIP_SUFFIXES
from votetrail.sources.tables import spread_for_cpu

# The functions below run in Python workers; shipping them by value means
# executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What zipfile and its decompressors raise on damaged, encrypted or unsupported entries.
BROKEN = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, lzma.LZMAError, ValueError, OSError, EOFError,
          NotImplementedError, RuntimeError)

KIND_LOG = "log"
KIND_REJECT = "reject"
KIND_UNREADABLE = "unreadable log"
KIND_7Z = "7z"
SIGNATURE_7Z = b"7z\xbc\xaf\x27\x1c"

EXPANDED_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def is_skipped(name) -> F.Column:
    """True for companion files, matched case-sensitively by suffix."""
    col = F.col(name) if isinstance(name, str) else name
    cond = None
    for suffix in SKIP_SUFFIXES:
        c = col.endswith(suffix)
        cond = c if cond is None else (cond | c)
    return cond


def _skipped(name: str) -> bool:
    return name.endswith(SKIP_SUFFIXES)


def _open_zip(data: bytes):
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        zf.infolist()
        return zf
    except BROKEN:
        return None


def opens_as_zip(data: bytes) -> bool:
    """True when ``data`` is a ZIP container whose entry directory reads completely."""
    return _open_zip(bytes(data)) is not None


def opens_as_zip_series(payload: pd.Series) -> pd.Series:
    """Vectorised :func:`opens_as_zip` for a pandas UDF."""
    return payload.map(opens_as_zip)


def archive_entries(chain: list[str], archive: zipfile.ZipFile, stated_length: bool = False):
    """Yield ``(chain, info, content, opens)`` for every entry of an archive and of the archives inside it.

    Folders and companion files are left out unread.  ``chain`` names the
    archives from the bundle member down to the one that holds the entry.
    ``content`` is None if the entry cannot be unpacked or has another checksum
    (or, with ``stated_length``, another length) than stated; ``opens`` tells whether an entry that is no log is an archive, whose
    entries then follow.  Archives may be nested to any depth.
    """
    held = [(archive, iter(archive.infolist()), chain)]
    while held:
        archive, entries, chain = held[-1]
        info = next(entries, None)
        if info is None:
            archive.close()
            held.pop()
            continue
        if info.is_dir() or _skipped(info.filename):
            continue
        try:
            content = archive.read(info)
            if stated_length and len(content) != info.file_size:
                content = None
        except BROKEN:
            content = None
        is_log = info.filename.endswith(LOG_SUFFIX)
        inner = None if content is None or is_log else _open_zip(content)
        yield chain, info, content, inner is not None
        if inner is not None:
            held.append((inner, iter(inner.infolist()), [*chain, info.filename]))


def walk_archive(chain: list[str], data: bytes):
    """Yield ``(kind, chain, log_file, content, depth)`` for one archive and everything inside it.

    ``chain`` names the archive itself, from the bundle member down.  Logs are
    yielded with the chain of the archive that holds them; archives that do
    not open are yielded once as rejects, or with their bytes if they are 7z
    files, and logs that cannot be decompressed as unreadable logs without content.
    """
    archive = _open_zip(data)
    if archive is None:
        yield (KIND_7Z, chain, None, data, 0) if data.startswith(SIGNATURE_7Z) else (KIND_REJECT, chain, None, None, 0)
        return
    for holder, info, content, opens in archive_entries(chain, archive):
        depth = len(holder) - len(chain)
        if info.filename.endswith(LOG_SUFFIX):
            yield KIND_LOG if content is not None else KIND_UNREADABLE, holder, info.filename, content, depth
        elif not opens:
            is_7z = (content or b"").startswith(SIGNATURE_7Z)
            yield KIND_7Z if is_7z else KIND_REJECT, [*holder, info.filename], None, content if is_7z else None, depth + 1


# Expanded logs are handed back to Spark in chunks of about this many bytes.
OUTPUT_CHUNK_BYTES = 64 * 1024 * 1024


def _expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in EXPANDED_SCHEMA.fields]
    out, size = [], 0
    for pdf in batches:
        for region, member, payload, received in zip(pdf["region"], pdf["member"], pdf["payload"],
                                                     pdf["received_at"]):
            for kind, chain, log_file, content, depth in walk_archive([member], bytes(payload)):
                out.append((region, "/".join(chain), chain[-1], log_file, depth, kind, content, received))
                size += len(content or b"")
                if size >= OUTPUT_CHUNK_BYTES:
                    yield pd.DataFrame(out, columns=columns)
                    out, size = [], 0
    if out:
        yield pd.DataFrame(out, columns=columns)


def expand_members(members: DataFrame) -> DataFrame:
    """Walk every non-companion bundle member; one row per log found or archive rejected.

    Members are expanded where they are read: a large table arrives as many
    scan splits, so payload bytes are never shuffled; only an input with
    fewer splits than cores is spread first.  Each output row is one log
    (``kind = 'log'``, with its bytes) or one reject (``kind = 'reject'``,
    with the chain down to the entry that failed and its depth).
    """
    todo = members.where(~is_skipped("member")).select("region", "member", "payload", "received_at")
    return spread_for_cpu(todo).mapInPandas(_expand_batches, EXPANDED_SCHEMA)


def expand_inner(entries: DataFrame) -> DataFrame:
    """Walk entries of opened archives (``member`` is their chain, ``source`` their own name) like bundle members."""
    def run(batches):
        for pdf in batches:
            for row in pdf.itertuples():
                payload = b"" if row.payload is None else bytes(row.payload)
                part = pd.DataFrame({"region": [row.region], "member": [row.source], "payload": [payload], "received_at": [row.received_at]})
                outer = row.member[:len(row.member) - len(row.source)]
                for found in _expand_batches(iter([part])):
                    yield found.assign(member=outer + found["member"], depth=found["depth"] + row.depth)

    return entries.mapInPandas(run, EXPANDED_SCHEMA)


CHECKED_SCHEMA = "region string, member string, entry string, bytes long, whole boolean"


def _check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["region", "member", "entry", "bytes", "whole"]
    for batch in batches:
        for region, member, payload in zip(*(batch.column(c) for c in ("region", "member", "payload"))):
            archive = _open_zip(payload.as_py())
            found = [] if archive is None else [
                (region.as_py(), "/".join(chain), info.filename, info.file_size, content is not None)
                for chain, info, content, _ in archive_entries([member.as_py()], archive, stated_length=True)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)


def check_members(members: DataFrame) -> DataFrame:
    """Unpack every entry of the archives among ``members``; one row per entry, ``whole`` if it is undamaged."""
    todo = members.where(~is_skipped("member")).select("region", "member", "payload")
    return spread_for_cpu(todo).mapInArrow(_check_batches, CHECKED_SCHEMA)


def log_lines_of(logs: DataFrame) -> DataFrame:
    """Split expanded logs at LF into numbered raw lines (a final LF ends the last line).

    Bytes are mapped one-to-one to characters and back, so every line keeps
    its exact bytes, a trailing CR included.
    """
    text = F.decode(F.col("content"), "ISO-8859-1")
    trimmed = F.regexp_replace(text, r"\n\z", "")
    pieces = F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(trimmed, "\n", -1))
    exploded = logs.select("region", "member", "source", "log_file", F.posexplode(pieces).alias("pos", "text"))
    return exploded.select("region", "member", "source", "log_file",
                           (F.col("pos") + 1).cast("long").alias("line_no"),
                           F.encode(F.col("text"), "ISO-8859-1").alias("line"))


def line_count(content) -> F.Column:
    """Lines of a log when split at LF, a final LF ending the last line."""
    col = F.col(content) if isinstance(content, str) else content
    text = F.decode(col, "ISO-8859-1")
    feeds = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    unterminated = (F.length(text) > 0) & ~text.endswith("\n")
    return (feeds + F.when(unterminated, 1).otherwise(0)).cast("long")


# ---------------------------------------------------------------- bundle files on storage

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def _open_uri(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    fs, path = pafs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)


def _list_bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in LISTING_SCHEMA.fields]
    for pdf in batches:
        out = []
        for path, modified in zip(pdf["path"], pdf["modificationTime"]):
            region = path.rsplit("/", 1)[-1].rsplit(".", 1)[0].upper()
            received = pd.Timestamp(modified).tz_localize(None) if pd.Timestamp(modified).tzinfo else modified
            try:
                with _open_uri(path) as handle, zipfile.ZipFile(handle) as zf:
                    for info in zf.infolist():
                        if not info.is_dir():
                            out.append((path, region, info.filename, info.file_size, received))
            except (zipfile.BadZipFile, OSError, ValueError, EOFError):
                out.append((path, region, None, None, received))
        yield pd.DataFrame(out, columns=columns)


def _read_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["region", "member", "received_at", "size_bytes", "payload"]
    out, size = [], 0
    for pdf in batches:
        for path, region, member, received in zip(pdf["path"], pdf["region"], pdf["member"], pdf["received_at"]):
            with _open_uri(path) as handle, zipfile.ZipFile(handle) as zf:
                payload = zf.read(member)
            out.append((region, member, received, len(payload), payload))
            size += len(payload)
            if size >= OUTPUT_CHUNK_BYTES:
                yield pd.DataFrame(out, columns=columns)
                out, size = [], 0
    if out:
        yield pd.DataFrame(out, columns=columns)


def bundle_listing(spark, path: str, glob: str = "*.zip"):
    """Top-level members of region bundles stored as ZIP files (``<REGION>.zip``), without their bytes.

    Bundle files are listed without loading their contents and each bundle's
    directory is read by a task.  A bundle that is not a readable ZIP gives
    one row with a null member, so it can be reported instead of vanishing.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
             .select("path", "modificationTime"))
    return spread_for_cpu(files).mapInPandas(_list_bundles, LISTING_SCHEMA)


def bundle_files(spark, path: str, glob: str = "*.zip"):
    """Members of region bundles stored as ZIP files, as ``bundle_members`` rows.

    The members listed by :func:`bundle_listing` are spread over the cluster
    and every task reads only its own members from shared storage, so a
    bundle of any size is read in parallel and never passes through one JVM
    value.  Companion files are dropped before any member is read.
    """
    from votetrail.sources.tables import BUNDLE_MEMBERS_SCHEMA

    listing = bundle_listing(spark, path, glob)
    readable = listing.where(F.col("member").isNotNull() & ~is_skipped("member"))
    spread = readable.repartition(F.xxhash64("path", "member"))
    return spread.mapInPandas(_read_members, BUNDLE_MEMBERS_SCHEMA)


def log_files(spark, path: str, region: str, glob: str = "*.dat"):
    """Loose ``.dat`` logs on storage as raw lines, in the ``log_lines`` shape.

    The folder that holds a log is its machine key (``member`` and
    ``source``).  Each log is one value read by one task and split at LF in
    Spark, exactly like logs found inside archives.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    parts = F.split(F.col("path"), "/")
    logs = files.select(F.lit(region).alias("region"),
                        F.element_at(parts, -2).alias("member"),
                        F.element_at(parts, -2).alias("source"),
                        F.element_at(parts, -1).alias("log_file"),
                        F.col("content"))
    return log_lines_of(logs)
