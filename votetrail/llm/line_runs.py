"""Drop lines that many documents share, with line counts kept in levelled sorted runs.

Documents arrive in batches.  A batch's line hashes are counted, anti-joined with
the runs, whose lines are already known to be shared, and added as a run of its
own.  When a level holds two runs they are merged into one of the next level, so
there are few runs and each count is seldom written again.  Runs are tables bucketed
and sorted by hash: anti-joins and merges read them in place, so only a new batch's
counts cross the network.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HASH = ["hi", "lo"]  # the halves of a line key's 128-bit hash


def line_hashes(text: bytes, min_chars: int = 1) -> list[bytes | None]:
    """The hash of each line's key, in order; None for a key of fewer than ``min_chars`` code points.

    A line's key is the line without ASCII white space at both ends and with A-Z lower-cased.
    """
    digest = xxhash.xxh3_128_digest
    keys = [line.strip() for line in text.lower().split(b"\n")]  # bytes: ASCII case and white space only
    if min_chars > 1:
        keys = [key if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars else b"" for key in keys]
    return [digest(key) if key or min_chars < 1 else None for key in keys]


def hash_columns(hashes) -> list[pa.Array]:
    halves = np.frombuffer(b"".join(hashes), ">i8").astype(np.int64).reshape(-1, 2)
    return [pa.array(halves[:, 0]), pa.array(halves[:, 1])]


def merged(a: DataFrame, b: DataFrame) -> DataFrame:
    """The counts of two runs added up."""
    total = F.coalesce("n", F.lit(0)) + F.coalesce("m", F.lit(0))
    return a.join(b.withColumnRenamed("n", "m"), HASH, "full").select(*HASH, total.alias("n"))


class LineRuns:
    """Counts of the documents that hold each line, growing batch by batch.

    A line is shared once ``min_docs`` documents hold it.  Every row of a batch
    is a document, also if it repeats an id; a line counts once in each.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 10, min_chars: int = 1):
        self.spark, self.folder = spark, folder
        self.min_docs, self.min_chars = min_docs, min_chars
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch of documents (column ``text``)."""
        min_chars = self.min_chars

        def distinct_lines(batches):
            for batch in batches:
                found = [set(line_hashes(text.as_py() or b"", min_chars)) - {None} for text in batch.column(0)]
                yield pa.RecordBatch.from_arrays(hash_columns(h for hashes in found for h in hashes), names=HASH)

        counts = (docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(distinct_lines, "hi long, lo long")
                  .groupBy(*HASH).agg(F.count("*").alias("n")))
        for run in self.runs():
            counts = counts.join(run.where(F.col("n") >= self.min_docs), HASH, "left_anti")
        self.write(counts, 0)
        level = 0
        while len(self.levels[level]) == 2:
            pair, self.levels[level] = self.levels[level], []
            self.write(merged(*map(self.spark.table, pair)), level + 1)
            level += 1

    def write(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(name)

    def shared_lines(self) -> DataFrame:
        """(``hi``, ``lo``, ``n``) of all shared lines; ``n`` stops growing once a line is known to be shared."""
        if not self.runs():
            return self.spark.createDataFrame([], "hi long, lo long, n long")
        return reduce(merged, self.runs()).where(F.col("n") >= self.min_docs)

    def drop_shared_lines(self, docs: DataFrame, frequent: int = 50_000) -> DataFrame:
        """(``doc_id``, ``text``, ``n_lines``, ``n_dropped``) of every row, without its shared lines.

        A null or empty text is one empty line.  Lines with a key shorter than
        ``min_chars`` always stay.  Other columns are ignored.  Repeated rows are
        returned each.  The ``frequent`` most common shared lines are sent to every
        task; a document's other shared lines are found by a join, which thus meets
        no very common line.
        """
        min_chars = self.min_chars
        shared = self.shared_lines()
        shared.write.parquet(path := f"{self.folder}/shared-{uuid.uuid4().hex}")
        shared = self.spark.read.schema(shared.schema).parquet(path)
        top = shared.orderBy(F.desc("n"), *HASH).limit(frequent + 1).toArrow()
        halves = np.stack([top[h].to_numpy() for h in HASH], 1).astype(">i8").tobytes()
        known = {halves[i:i + 16] for i in range(0, len(halves), 16)}

        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
        place = F.coalesce("doc_id", F.xxhash64("text"))  # rows that agree in it may also share their lists
        if len(known) <= frequent:
            texts = texts.withColumn("also", F.lit(None).cast("array<binary>"))
        else:
            def rare_lines(batches):
                for batch in batches:
                    found = [(place, h) for place, text in zip(batch.column(0).to_pylist(), batch.column(1))
                             for h in set(line_hashes(text.as_py() or b"", min_chars)) - known - {None}]
                    places, hashes = zip(*found) if found else ((), ())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(places, pa.int64()), pa.array(hashes, pa.binary()), *hash_columns(hashes)], names=["place", "hash", *HASH])

            rare = (texts.select(place.alias("place"), "text").mapInArrow(rare_lines, "place long, hash binary, hi long, lo long")
                    .join(shared, HASH, "left_semi").groupBy("place").agg(F.collect_set("hash").alias("also")))
            texts = texts.withColumn("place", place).join(rare, "place", "left").select("doc_id", "text", "also")

        def kept(batches):
            for batch in batches:
                rows = []
                for text, also in zip(batch.column("text"), batch.column("also")):
                    text, drop = text.as_py() or b"", set(also.as_py() or ())
                    lines = text.split(b"\n")
                    stay = [line for line, h in zip(lines, line_hashes(text, min_chars)) if h not in known and h not in drop]
                    rows.append((b"\n".join(stay), len(lines), len(lines) - len(stay)))
                text, n_lines, n_dropped = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                     pa.array(n_dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

        return texts.mapInArrow(kept, "doc_id long, text string, n_lines long, n_dropped long")
