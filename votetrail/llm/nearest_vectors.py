"""Exact nearest neighbours by largest inner product, as a join of blocks of vectors.

Each tile pairs a block of queries with a block of candidates.  Products of
8-bit codes give every inner product with a bound on its error; only pairs that
can still be among the nearest are computed again in double precision.  Heaps
merge the tiles of a query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 64  # queries whose surviving pairs are computed together


def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scales, the norms of what they stand for, and the norms of what they miss."""
    scale = np.abs(vectors).max(1, keepdims=True) / 127
    codes = np.rint(vectors / scale)
    stands_for = codes * scale
    return (codes.astype(np.int8), scale[:, 0], np.linalg.norm(stands_for, axis=1),
            np.linalg.norm(vectors - stands_for, axis=1))


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query, (-inner product, id) of all candidates that can be among its ``k`` nearest in the tile."""
    codes, scale, norm, missed = coded(vectors)
    codes = codes.astype(np.float32 if vectors.shape[1] <= 1000 else np.float64)  # whole numbers: products stay exact
    for begin in range(0, len(queries), CHUNK):
        part, part_ids = queries[begin:begin + CHUNK], query_ids[begin:begin + CHUNK]
        q_codes, q_scale, _, q_missed = coded(part)
        product = (q_codes.astype(codes.dtype) @ codes.T) * q_scale[:, None] * scale
        error = np.linalg.norm(part, axis=1)[:, None] * missed + q_missed[:, None] * norm
        error += 1e-6 * (np.abs(product) + error)  # rounding
        product[part_ids[:, None] == ids] = -np.inf
        least = np.partition(product - error, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        row, column = np.nonzero((product + error >= least[:, None]) & (product > -np.inf))
        exact = (part[row] * vectors[column]).sum(1)
        order = np.lexsort((ids[column], -exact, row))
        row, column, exact = row[order], column[order], exact[order]
        starts = np.searchsorted(row, np.arange(len(part) + 1))
        for i in range(len(part)):
            best = slice(starts[i], min(starts[i] + k, starts[i + 1]))
            yield part_ids[i], list(zip((-exact[best]).tolist(), ids[column[best]].tolist()))


def nearest(vectors: DataFrame, is_query: Column | str, k: int = 20, block_rows: int = 2048) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``) of the ``k`` nearest of each row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Score is the inner product in
    double precision; ties go to the smaller id.  A row is never its own
    neighbour; rows that repeat an id are candidates each, but a repeated query asks once.  Vectors that are null, empty, zero or hold
    null or non-finite components take no part, nor do rows without an id;
    vectors are only compared with those of the same length.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
              .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
              .where(~odd & F.exists("embedding", lambda x: x != 0))
              .withColumn("length", F.size("embedding")))

    def blocks(rows: DataFrame, name: str, deal_by: Column) -> tuple[DataFrame, int]:
        """Rows dealt evenly into blocks of about ``block_rows``, by the hash of ``deal_by``."""
        count = max(1, -(-rows.count() // block_rows))
        dealt = rows.withColumn(name, F.pmod(F.xxhash64(deal_by), F.lit(count)))
        return dealt.groupBy("length", name).agg(
            F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("embedding")).alias(f"{name}_values")), count

    asked = usable.where(is_query).dropDuplicates(["vec_id", "embedding"])
    queries, n_queries = blocks(asked, "q", F.struct("vec_id", "embedding"))
    candidates, n_candidates = blocks(usable, "c", F.monotonically_increasing_id())
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Every query meets every candidate, as asked; a tile is the unit that tasks share.
    tiles = (queries.withColumn("c", each(n_candidates))
             .join(candidates.withColumn("q", each(n_queries)), ["length", "q", "c"]))

    def run(batches):
        heaps: dict[int, list] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values, query_ids, query_values = (
                    batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in ("c_ids", "c_values", "q_ids", "q_values"))
                tile = nearest_in_tile(query_ids, query_values.reshape(len(query_ids), -1), ids, values.reshape(len(ids), -1), k)
                for query, found in tile:
                    known = heaps.get(int(query))
                    heaps[int(query)] = found if known is None else heapq.nsmallest(k, heapq.merge(known, found))
        rows = [(query, other, -score) for query, found in heaps.items() for score, other in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["query_id", "vec_id", "score"])

    found = tiles.select("c_ids", "c_values", "q_ids", "q_values").mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
