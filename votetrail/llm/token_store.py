"""Token files: documents as token ids, compressed one by one with a shared dictionary.

A token file set is a folder of three Parquet tables, written by Spark and so
usable on any storage that Spark reads:

* ``blocks``     -- runs of documents in ascending id order; ``before`` counts the
  ids before a block in its shard.  ``payload`` is the
  documents' zstandard frames end to end; ``ends`` is the offset index, so one
  short document is read by decompressing its own frame alone.
* ``shards``     -- one row per output partition, in document order, with the
  number of ids before it and the hash of the dictionary that its frames need.
* ``dictionary`` -- the shared dictionary and its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.llm.word_encoder import packed, word_encoder
from votetrail.session import shared_dir

FRAME_SCHEMA = "doc_id long, n_tokens long, frame binary"
BLOCK_SCHEMA = ("shard int, before long, first_doc long, last_doc long, n_tokens long, doc_ids array<long>, "
                "counts array<long>, ends array<long>, payload binary")
TOKEN_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class Frames:
    """Compresses and opens single documents; an empty dictionary means none."""

    def __init__(self, dictionary: bytes, level: int = 3):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if shared:
            shared.precompute_compress(level)
        self.pack = zstandard.ZstdCompressor(level=level, dict_data=shared).compress
        self.open = zstandard.ZstdDecompressor(dict_data=shared).decompress


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def encoded_parts(batch: pa.RecordBatch, encode, pack, size: int = 512) -> Iterator[pa.RecordBatch]:
    """Encode ``size`` documents at a time: their texts and ids take far more memory than their frames."""
    for start in range(0, len(batch), size):
        part = batch.slice(start, size)
        ids = [encode(text) for text in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
             pa.array([pack(x) for x in ids], pa.binary())], names=["doc_id", "n_tokens", "frame"])


def encoded(docs: DataFrame, tokenizer_json: str, end_id: int | None, finish, schema: str) -> DataFrame:
    """Rows of ``finish(ids as bytes)`` for each document, with ``doc_id`` and ``n_tokens`` in front."""
    end = b"" if end_id is None else packed([end_id])

    def run(batches):
        encoder, out = word_encoder(tokenizer_json), finish()
        for batch in batches:
            yield from encoded_parts(batch, lambda text: encoder.encode(text or "") + end, out)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int | None, sample_docs: int,
                     sample_bytes: int, size: int) -> bytes:
    """A dictionary from the id arrays of about ``sample_docs`` documents, chosen by a hash of their id.

    Each contributes ``sample_bytes`` at most, which bounds what reaches the
    Spark driver.  Too few ids to train on give an empty dictionary.
    """
    rows = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, sample_docs / max(rows, 1))))
    pieces = encoded(chosen.limit(2 * sample_docs), tokenizer_json, end_id,
                     lambda: lambda ids: ids[:sample_bytes], FRAME_SCHEMA)
    samples = sorted(bytes(r.frame) for r in pieces.select("frame").collect())
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None = 1,
                 sample_docs: int = 2000, sample_bytes: int = 8192, dictionary_size: int = 65536,
                 block_bytes: int = 1 << 20, block_docs: int = 4096) -> str:
    """Write the whole texts of ``docs`` (``doc_id``, ``text``) as a token file set below ``path``.

    A null or empty text holds the end id alone (nothing, if ``end_id`` is
    None).  Rows with a null id come first; repeated ids are kept, one after the
    other.  An empty table gives a valid, empty file set.  Other columns are
    ignored.  ``sample_docs`` and ``sample_bytes`` only bound the training of the
    dictionary; every document is written whole.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_json, end_id, sample_docs, sample_bytes, dictionary_size)
    digest = dictionary_hash(dictionary)

    # Documents are encoded and compressed once; only small frames are then sorted.
    staged = shared_dir(spark, "token-frames")
    encoded(docs, tokenizer_json, end_id, lambda: Frames(dictionary).pack, FRAME_SCHEMA) \
        .write.mode("overwrite").parquet(staged)

    def blocks(batches):
        shard, before, held, held_bytes = TaskContext.get().partitionId(), 0, [], 0

        def block():
            nonlocal before
            ids, counts, frames = zip(*held)
            ends, at = [], 0
            for frame in frames:
                ends.append(at := at + len(frame))
            known = [i for i in ids if i is not None]
            row = [shard, before, min(known, default=None), max(known, default=None), sum(counts),
                   ids, counts, ends, b"".join(frames)]
            before += sum(counts)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

        longs = pa.list_(pa.int64())
        types = [pa.int32(), *[pa.int64()] * 4, longs, longs, longs, pa.binary()]
        names = [part.split()[0] for part in BLOCK_SCHEMA.split(", ")]
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "frame"))):
                held.append(row)
                held_bytes += len(row[2])
                if held_bytes >= block_bytes or len(held) >= block_docs:
                    yield block()
                    held, held_bytes = [], 0
        if held:
            yield block()

    (spark.read.schema(FRAME_SCHEMA).parquet(staged)
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame")
     .mapInArrow(blocks, BLOCK_SCHEMA)
     .write.mode("overwrite").option("compression", "none").parquet(f"{path}/blocks"))

    # One small row per output partition: the file set's table of contents.
    totals = (spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
              .groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).collect())
    contents, start = [], 0
    for row in sorted(totals, key=lambda r: r.shard):
        contents.append((row.shard, start, row.n_tokens, digest))
        start += row.n_tokens
    spark.createDataFrame(contents, "shard int, start long, n_tokens long, dictionary_hash string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/shards")
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, dictionary binary") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/dictionary")
    return path


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token file set: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``doc_ids`` reads those documents alone: Parquet skips the blocks that can't
    hold them, and only their own frames are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, digest = bytes(stored.dictionary), stored.dictionary_hash
    if dictionary_hash(dictionary) != digest:
        raise ValueError("the dictionary doesn't match its hash")
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        holds = F.lit(False)
        for i in sorted(wanted):
            holds |= (F.col("first_doc") <= i) & (F.col("last_doc") >= i)
        blocks = blocks.where(holds)

    def run(batches):
        frames = Frames(dictionary)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError("a shard needs another dictionary")
                out, begin, at = [], 0, row["before"]
                for doc, count, end in zip(row["doc_ids"], row["counts"], row["ends"]):
                    if wanted is None or doc in wanted:
                        out.append((doc, at, count, frames.open(row["payload"][begin:end]) if count else b""))
                    begin, at = end, at + count
                for k in range(0, len(out), 256):
                    columns = zip(*out[k:k + 256])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                        names=["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(f"{path}/shards").select("shard", "start", "dictionary_hash")
    return (blocks.join(shards, "shard")
            .select("doc_ids", "counts", "ends", "payload", "dictionary_hash",
                    (F.col("start") + F.col("before")).alias("before"))
            .mapInArrow(run, TOKEN_SCHEMA))
