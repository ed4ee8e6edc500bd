"""Align the tokens of two tokenizers over whole texts, and score their links by how common they are.

Both tokenizers cut the same bytes.  Tokens are grouped between the byte offsets
where both end one.  Most tokens match one to one for a while, so the search keeps
the current shift between the two lists of ends and probes ever longer stretches at
it.  Where the ends differ, it walks to the next common one and goes on with the
shift found there.

For counts over all documents, documents are taken together in blocks: what crosses
the network is each block's distinct links, not those of each document.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from votetrail.llm.budget_thresholds import writer
from votetrail.session import shared_dir

# Neither tokenizer joins a space and what follows it to what stands before, if neither neighbour is white space.
PIECES = re.compile(r"(?<=\S)(?= \S)")


def irregular_groups(a: list[int], b: list[int]) -> tuple[list[tuple[int, int, int, int]], list[int], list[int]]:
    """Where two ascending lists of ends with the same last end don't match one to one.

    Returns (first in ``a``, first in ``b``, end in ``a``, end in ``b``) of each
    irregular group, and the places in ``a`` and ``b`` of all pairs of tokens in
    them that share bytes.
    """
    i, j, n = 0, 0, len(a)
    groups, links_a, links_b = [], [], []
    while True:
        step = 1
        while i < n and a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, step * 2
        while step > 1:  # the last stretch was too long; what remains of it is shorter
            step //= 2
            if i < n and a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        if i >= n:
            return groups, links_a, links_b
        first, x, y = (i, j), a[i], b[j]
        links_a.append(i)
        links_b.append(j)
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
            links_a.append(i)
            links_b.append(j)
        i, j = i + 1, j + 1
        groups.append((*first, i, j))


def aligned(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens of each side end a group, and the places of all pairs that share bytes."""
    groups, links_a, links_b = irregular_groups(ends_a.tolist(), ends_b.tolist())
    closes = []
    single = []
    for size, first, end in ((len(ends_a), 0, 2), (len(ends_b), 1, 3)):
        begin, stop = (np.array([g[k] for g in groups], np.int64) for k in (first, end))
        steps = np.zeros(size + 1, np.int64)
        steps[begin] += 1
        steps[stop] -= 1
        inside = np.cumsum(steps[:-1]) > 0
        single.append(np.flatnonzero(~inside))
        inside[stop - 1] = False
        closes.append(~inside)
    return *closes, np.append(single[0], np.array(links_a, np.int64)), np.append(single[1], np.array(links_b, np.int64))


class TokenizerPair:
    """Encodes texts with a byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model (B).

    No token and so no group crosses from one piece of text to the next.  Each distinct
    piece is encoded and aligned once; ``cached_chars`` bounds the memory for them, after
    which it starts anew.
    """

    def __init__(self, byte_json: str, piece_model: bytes, cached_chars: int = 4_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores already
        self.a, self.b = Tokenizer.from_str(byte_json), SentencePieceProcessor(model_proto=piece_model)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.cached_chars, self.chars, self.known = cached_chars, 0, {}
        letters = byte_letters()
        self.text_a = {i: bytes(letters.get(c, 0) for c in token) for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece of this model may cross white space")
        self.text_b = dict(enumerate(bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                                     for i, name in enumerate(names)))
        self.sizes_a, self.sizes_b = (np.array([len(texts.get(i, b"")) for i in range(max(texts) + 1)]) for texts in (self.text_a, self.text_b))
        label = lambda end: np.array([f"{i}{end}" for i in range(max(max(self.text_a), len(names)) + 1)], object)
        self.labels = {end: label(end) for end in ",|;\n"}

    def tokens(self, text: str) -> list[np.ndarray] | None:
        """Ids and ends of the tokens of a space and ``text`` by A and by B; None if they spell something else."""
        whole = " " + text
        a, b = self.a.encode_batch_fast([whole], add_special_tokens=False)[0].ids, self.b.encode(text)
        if not b"".join(map(self.text_a.__getitem__, a)) == whole.encode() == b"".join(map(self.text_b.__getitem__, b)):
            return None
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        return [ids_a, np.cumsum(self.sizes_a[ids_a]), ids_b, np.cumsum(self.sizes_b[ids_b])]

    def pieces(self, texts: list[str]) -> list[tuple[int, int, str, bytes]] | None:
        """Align pieces as one text and part the result: see ``align``.  None if that can't be done."""
        found = self.tokens(" ".join(texts))
        if found is None:
            return None
        ids_a, ends_a, ids_b, ends_b = found
        ends = np.cumsum([len(text.encode()) + 1 for text in texts])
        last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        if not (np.array_equal(ends_a[last_a], ends) and np.array_equal(ends_b[last_b], ends)):
            return None
        close_a, close_b, link_a, link_b = aligned(ends_a, ends_b)
        order = np.argsort(link_a, kind="stable")
        pairs = (ids_a[link_a] << 32 | ids_b[link_b])[order].tobytes()
        upto = (np.searchsorted(link_a[order], last_a, side="right") * 8).tolist()
        counts = (np.diff(last, prepend=-1).tolist() for last in (last_a, last_b))
        groups = self.listed(ids_a, close_a, ids_b, close_b, last_b).split("\n")
        return list(zip(*counts, groups, map(pairs.__getitem__, map(slice, [0, *upto], upto))))

    def learn(self, keys: list[str]) -> None:
        """Remember pieces, halving what can't be aligned as one text; None for one whose tokens spell something else."""
        found = self.pieces([key.removeprefix(" ") for key in keys])
        if found is None and len(keys) > 1:
            self.learn(keys[::2])
            self.learn(keys[1::2])
        else:
            self.known.update(zip(keys, found or [None]))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray] | None]:
        """For a space and each text: numbers of tokens by A and by B, their groups, and the ids of all pairs that share bytes.

        Groups are listed as ids of A, a bar and ids of B, and parted by semicolons.  A pair
        has A's id in the upper 32 bits.  None if the tokens of either spell something else.
        """
        if self.chars > self.cached_chars:
            self.known, self.chars = {}, 0
        rows = [text.split(" ") for text in texts]
        new = set().union(*rows).difference(self.known)
        if not all(map(is_word, new)):  # more than single spaces between words; such pieces keep their first space
            rows = [[piece[1:] if is_word(piece[1:]) else piece for piece in PIECES.split(" " + text)] for text in texts]
            new = set().union(*rows).difference(self.known)
        self.chars += sum(map(len, new))
        if words := [key for key in new if key[0] != " "]:
            self.learn(words)
        for key in new.difference(words):
            self.learn([key])
        for keys in rows:
            found = [self.known[key] for key in keys]
            if None in found:
                yield None
            else:
                n_a, n_b, groups, pairs = zip(*found)
                yield sum(n_a), sum(n_b), ";".join(groups), np.frombuffer(b"".join(pairs), np.int64)

    def listed(self, ids_a: np.ndarray, close_a: np.ndarray, ids_b: np.ndarray, close_b: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as text: ids of A, a bar, ids of B; semicolons part groups, line ends those after ``last_b``."""
        group_a, group_b = np.cumsum(close_a) - close_a, np.cumsum(close_b) - close_b
        before_b, upto_a = np.append(0, np.flatnonzero(close_b) + 1), np.flatnonzero(close_a) + 1
        parts = np.empty(len(ids_a) + len(ids_b), object)
        parts[np.arange(len(ids_a)) + before_b[group_a]] = np.where(close_a, self.labels["|"][ids_a], self.labels[","][ids_a])
        names_b = np.where(close_b, self.labels[";"][ids_b], self.labels[","][ids_b])
        names_b[last_b] = self.labels["\n"][ids_b[last_b]]
        parts[np.arange(len(ids_b)) + upto_a[group_b]] = names_b
        return "".join(parts.tolist())[:-1]


def is_word(text: str) -> bool:
    """Whether ``text`` neither is empty nor begins or ends with white space."""
    return text != "" and not (text[0].isspace() or text[-1].isspace())


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves; all others follow from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def tokenizer_pair(byte_json: str, piece_model: bytes) -> TokenizerPair:
    """The tokenizers of this Python process, so that later tasks find their pieces again."""
    return TokenizerPair(byte_json, piece_model)


def neighbours(tokenizers: TokenizerPair, batch: pa.RecordBatch, size: int = 16) -> Iterator[tuple]:
    """Id, text and alignment of every row; ``size`` rows at a time share the work on their new words."""
    for start in range(0, len(batch), size):
        ids, texts = (batch.column(name).slice(start, size).to_pylist() for name in ("doc_id", "text"))
        found = tokenizers.align([text for text in texts if text])
        for doc_id, text in zip(ids, texts):
            yield doc_id, text, next(found) if text else None


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "block long, pairs array<long>, times array<int>")


def align_documents(docs: DataFrame, byte_json: str, piece_model: bytes, block_chars: int = 4 << 20) -> DataFrame:
    """Align the tokens of every row of ``docs`` (``doc_id``, ``text``).

    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3`` with the ids of both
    tokenizers.  ``pairs`` has the distinct linked ids, A's in the upper 32 bits,
    and ``times`` how often each is linked.  Rows of one ``block`` are neighbours.
    A null or empty text, or one that either tokenizer doesn't keep byte for
    byte, has no tokens.  Other columns are ignored.
    """
    def run(batches):
        tokenizers = tokenizer_pair(byte_json, piece_model)
        block, chars, rows = TaskContext.get().partitionId() << 32, 0, []

        def part():
            columns = zip(*rows) if rows else [()] * 9
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc_id, text, found in neighbours(tokenizers, batch):
                if found is None:
                    rows.append((doc_id, 0, 0, 0, 0, "", block, [], []))
                else:
                    n_a, n_b, groups, links = found
                    pairs, times = np.unique(links, return_counts=True)
                    rows.append((doc_id, n_a, n_b, groups.count("|"), len(links), groups, block, pairs, times))
                    chars += len(text)
                if chars > block_chars or len(rows) >= 10_000:
                    yield part()
                    block, chars, rows = block + 1, 0, []
        yield part()

    kinds = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ALIGNED.split(", "))])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def score_links(documents: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to rows that come from ``align_documents``.

    A link counts as many documents as hold its pair of ids.  ``count_sum`` adds that
    up over a document's links; ``n_best`` is how many of them have the highest
    count of all pairs with their id of A.  ``block``, ``pairs`` and ``times`` go.
    """
    written = writer(documents.sparkSession, shared_dir(documents.sparkSession, "alignment"))
    documents = written(documents, "documents")
    used = written(documents.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("docs")), "used")
    counts = used.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    known = used.select("block", "pair").join(counts, "pair")
    kept = documents.drop("pairs", "times", "block")
    names, schema = kept.columns, kept.schema.add("n_best", "long").add("count_sum", "long")

    def score(documents: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs = documents["pairs"].combine_chunks()
        at = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        times = documents["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        ends = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))
        out = documents.select(names)
        for name, value in (("n_best", "best"), ("count_sum", "docs")):
            total = np.append(0, np.cumsum(times * known[value].to_numpy()[at]))
            out = out.append_column(name, pa.array(total[ends[1:]] - total[ends[:-1]]))
        return out

    return (documents.groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(score, schema))
