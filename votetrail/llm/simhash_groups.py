"""Group near-duplicate documents by SimHash, with vantage-point trees over Hamming distances.

Fingerprints that differ in few bits agree in one of several equal parts of their
bits.  Each part has a small tree, built from a sample of fingerprints, whose nodes
split the rest by the distance of that part to a vantage point; what agrees there
takes the same way to one leaf, its home.  Where very many fingerprints agree in a
part, nodes go on with the distance of all bits.  By the triangle inequality a
linked fingerprint can then only lie across a boundary if this one is near it, and it
also visits the other side.  Leaves are searched on their own, in parallel, and find
every pair exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.llm.budget_thresholds import writer
from votetrail.session import shared_dir

SAMPLE = 20_000
LEAF = 4_096
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes
    (seed 42), repeated shingles included.  A shorter text is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII case and white space only
    if not words:
        return 0
    joined, starts = b" ".join(words), [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    digest, n = xxhash.xxh64_intdigest, min(shingle_words, len(words))
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in zip(starts, starts[n:])], "<u8")
    counts = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        part = hashes[begin:begin + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def bit_parts(bits: int) -> list[int]:
    """Masks of ``bits + 1`` parts of 64 bits: of two fingerprints that differ in ``bits`` bits, one part is equal."""
    cuts = [64 * k // (bits + 1) for k in range(bits + 2)]
    return [(1 << end) - (1 << begin) for begin, end in zip(cuts, cuts[1:])]


def build_tree(sample: np.ndarray, scale: float, mask: int = ALL_BITS, leaf: int = LEAF) -> tuple | int:
    """A node: (mask, vantage point, radius, inner, outer), a leaf's number of slots, or 1 for a plain leaf.

    ``scale`` is how many fingerprints each one of the sample stands for.  Of a
    few candidates, the vantage point with the widest spread of distances, which
    count the bits of ``mask``, is taken.  Where they don't part the fingerprints,
    all bits count; those that no distance parts are dealt to slots by hash.
    """
    if len(sample) * scale <= leaf or len(sample) < 2:
        return 1
    part = sample & np.uint64(mask)
    spread = [(distance(part, v).std(), int(v)) for v in part[np.linspace(0, len(part) - 1, 8).astype(int)]]
    point = max(spread)[1]
    far = distance(part, np.uint64(point))
    radius = int(np.median(far))
    if (far <= radius).all():
        radius -= 1
    inner = far <= radius
    if not inner.any() or max(inner.mean(), 1 - inner.mean()) > 0.95:
        return build_tree(sample, scale, ALL_BITS, leaf) if mask != ALL_BITS else -int(-(-len(sample) * scale // leaf))
    return mask, point, radius, build_tree(sample[inner], scale, mask, leaf), build_tree(sample[~inner], scale, mask, leaf)


def route(tree, prints: np.ndarray, home: np.ndarray, rows: np.ndarray, bits: int, name: int = 1) -> Iterator[tuple]:
    """(leaf, rows, whether it is their home) for all leaves that the fingerprints live in or must visit.

    Where only a part of the bits counts, nothing visits: what is linked by that
    part has the same distances.  Otherwise, of two linked fingerprints on both
    sides of a boundary, the inner one visits, so each pair meets in one leaf.
    """
    if not len(rows):
        return
    if isinstance(tree, int):
        if tree == 1:
            yield name << 20, rows, home
            return
        slots = -tree
        slot = (prints * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(slots)
        for k in range(slots):  # a pair meets in the later of its two slots
            here = ~home | (slot <= k)
            yield (name << 20) + k, rows[here], (home & (slot == k))[here]
        return
    mask, point, radius, inner, outer = tree
    reach = bits if mask == ALL_BITS else 0
    far = distance(prints & np.uint64(mask), np.uint64(point)).astype(int)
    inside, near_inside, near_outside = far <= radius, far <= radius + reach, far > radius - reach
    go = np.where(home, inside, near_inside)
    yield from route(inner, prints[go], home[go], rows[go], bits, 2 * name)
    go = np.where(home & ~inside, True, near_outside)
    yield from route(outer, prints[go], (home & ~inside)[go], rows[go], bits, 2 * name + 1)


def link_leaf(prints: np.ndarray, nodes: np.ndarray, home: np.ndarray, bits: int, chunk: int = 1 << 21) -> np.ndarray:
    """The least node that each fingerprint of a leaf reaches over links that involve a home fingerprint.

    Only fingerprints whose distances to a vantage point differ by ``bits`` at
    most are compared.  Groups are merged as links appear, so that a dense group
    never needs a list of all its pairs.
    """
    far = distance(prints, prints[0])
    order = np.lexsort((nodes, far))
    prints, home, far = prints[order], home[order], far[order].astype(int)
    group = np.arange(len(prints))
    edges = np.searchsorted(far, np.arange(-bits, 66 + bits))  # where each distance begins
    for d in np.unique(far[home]):
        lives = np.arange(edges[d + bits], edges[d + bits + 1])
        lives = lives[home[lives]]
        begin, end = edges[d], edges[min(d + 2 * bits + 1, len(edges) - 1)]
        step = max(1, chunk // max(1, end - begin))
        for k in range(0, len(lives), step):
            a, b = np.nonzero(distance(prints[lives[k:k + step], None], prints[None, begin:end]) <= bits)
            a, b = lives[k + a], begin + b
            while len(a):
                x, y = group[a], group[b]
                apart = x != y
                a, b, x, y = a[apart], b[apart], x[apart], y[apart]
                np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
                while (group[group] != group).any():
                    group = group[group]
    least = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(least, group, nodes[order])
    found = np.empty(len(group), np.int64)
    found[order] = least[group]
    return found


def components(edges: DataFrame, written) -> DataFrame:
    """(``node``, ``root``) for every node of ``edges`` (``node``, ``root``): the least node of its component.

    Alternately every node ties its larger, then its smaller neighbours to the
    least one, until nothing changes; groups of any size become stars in few rounds.
    """
    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    links = written(edges.where("node != root").distinct(), "links-0")
    before, k = None, 0
    while (now := state(links)) != before:
        before, k = now, k + 1
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        large = (both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .where("node != root").distinct())
        large = written(large, f"large-{k}")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .union(least.select("node", F.col("least").alias("root"))).distinct())
        links = written(small, f"links-{k}")
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 3, bits: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every row of ``docs``.

    Documents are linked if their fingerprints differ in ``bits`` bits at most;
    ``component_id`` is the smallest id that can be reached over links.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Rows with a
    null id link nothing and get the component of their fingerprint, null if it
    has no other document.  Repeated rows are returned each.
    """
    spark = docs.sparkSession
    written = writer(spark, shared_dir(spark, "simhash"))

    def run(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"])

    prints = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, print long"), "prints")
    # Equal fingerprints are one node, named by its smallest document.
    distinct = written(prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")), "distinct")
    count = distinct.count()
    rate = min(1.0, SAMPLE / max(count, 1))
    sample = (distinct.where(F.pmod(F.xxhash64("print"), F.lit(1 << 40)) < int(rate * (1 << 40)))
              .limit(2 * SAMPLE).select("print").toArrow()["print"].to_numpy())
    parts = bit_parts(bits)
    trees = [build_tree(np.sort(sample).view(np.uint64), count / max(1, len(sample)), mask) for mask in parts]

    def deal(batches):
        for batch in batches:
            found, nodes = batch.column("print").to_numpy(), batch.column("node").to_numpy()
            rows = np.arange(len(found))
            for number, tree in enumerate(trees, len(trees)):  # a name of its own for each tree's root
                for leaf, at, home in route(tree, found.view(np.uint64), np.ones(len(found), bool), rows, bits, number):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), leaf)), pa.array(found[at]), pa.array(nodes[at]), pa.array(home)],
                                                     names=["leaf", "print", "node", "home"])

    def search(group: pa.Table) -> pa.Table:
        found, nodes, home = (group[name].to_numpy() for name in ("print", "node", "home"))
        roots = link_leaf(found.view(np.uint64), nodes, home.astype(bool), bits)
        linked = roots != nodes
        return pa.table({"node": nodes[linked], "root": roots[linked]})

    links = (distinct.mapInArrow(deal, "leaf long, print long, node long, home boolean")
             .groupBy("leaf").applyInArrow(search, "node long, root long"))
    roots = components(links, written)
    named = distinct.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return (prints.join(named, "print", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
