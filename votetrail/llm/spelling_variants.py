"""Group spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

One edit changes a word's letter counts by a squared distance of two at most, and
its length by one at most.  Words are dealt into blocks by length and by how many
of their letters fall into each of a few groups of letters; an edit leads to few
other blocks.  A matrix product of two blocks' letter counts gives all squared distances
at once, and the few pairs that remain are compared letter by letter.

Tables of words grow with the corpus, so they are joined by a shuffle: a broadcast
would gather each of them in the driver.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.llm.budget_thresholds import writer
from votetrail.session import shared_dir

WORD = re.compile("[A-Za-zÀ-ÿ]+")
GROUPS = 5  # of letters, by code point
WORDS_A_FLUSH = 300_000
LETTERS = 26 + 64  # a to z and U+00C0 to U+00FF


def count_words(docs: DataFrame, min_chars: int, min_count: int) -> DataFrame:
    """(``word``, ``n``) of the words of whole texts (column ``text``); only A-Z are lower-cased."""
    def run(batches):
        counts = Counter()

        def flush():
            part = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return part

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))  # bytes: ASCII case only
                if len(counts) > WORDS_A_FLUSH:
                    yield flush()
        yield flush()

    return (docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(run, "word string, n long")
            .where(F.length("word") >= min_chars).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def letters_of(words: list[str], width: int) -> np.ndarray:
    """One row of code points a word, zeros behind its end."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    place = np.where(letters >= 0xC0, letters - (0xC0 - 26), letters - ord("a"))
    place[letters == 0] = LETTERS
    counts, rows = np.zeros((len(letters), LETTERS + 1), np.float32), np.arange(len(letters))
    for column in place.T:
        counts[rows, column] += 1
    return counts[:, :LETTERS]


def blocks_of(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, length, block, whether it is the word's own) of all blocks where a word's variants can live.

    A word is sent where one more letter or a replaced one leads; of two words in
    different blocks, just one is sent to the other.
    """
    width = max(map(len, words), default=1)
    letters = letters_of(words, width)
    group = np.stack([((letters % GROUPS == g) & (letters > 0)).sum(1) for g in range(GROUPS)], 1)
    steps = [np.zeros(GROUPS, int), *np.eye(GROUPS, dtype=int)]
    steps += [a - b for i, a in enumerate(steps[1:]) for b in steps[1:i + 1]]
    went = np.stack([group + step for step in steps])
    length = went.sum(2)
    block = (np.minimum(went, 4095) << (12 * np.arange(GROUPS))).sum(2)
    row = np.broadcast_to(np.arange(len(words)), length.shape)
    own = np.arange(len(steps))[:, None] == np.zeros(len(words), int)
    possible = (went >= 0).all(2)
    return row[possible], length[possible], block[possible], own[possible]


def one_edit(a: np.ndarray, b: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether the words in rows of ``a`` and ``b`` are one edit apart; ``shorter``: that of ``b`` lacks a letter."""
    differ = a != b
    found = differ.sum(1) == 1
    if shorter.any():
        a, b, differ = a[shorter], b[shorter], differ[shorter]
        behind = np.logical_or.accumulate(differ, axis=1)[:, :-1]
        found[shorter] = ((a[:, 1:] == b[:, :-1]) | ~behind).all(1)
    return found


def near_in_blocks(length: int, words: list[str], guests: list[str], chunk: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """(index of word, index of guest) of all pairs one edit apart; words have ``length`` letters, guests at most."""
    home, visit = letters_of(words, length), letters_of(guests, length)
    a, b = letter_counts(home), letter_counts(visit)
    norm_a, norm_b, shorter = (a * a).sum(1), (b * b).sum(1), visit[:, -1] == 0
    found = [(np.zeros(0, int), np.zeros(0, int))]
    step = max(1, chunk // len(guests))
    for begin in range(0, len(words), step):
        squared = norm_a[begin:begin + step, None] + norm_b - 2 * (a[begin:begin + step] @ b.T)
        i, j = np.nonzero(squared <= 2)
        for k in range(0, len(i), part := max(1, chunk * 8 // length)):
            x, y = i[k:k + part] + begin, j[k:k + part]
            near = one_edit(home[x], visit[y], shorter[y])
            found.append((x[near], y[near]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_forms(words: DataFrame, block_letters: int = 1 << 19) -> DataFrame:
    """(``word``, ``n_near``, ``form``, ``form_n``) of all words that have a near one.

    ``words`` has distinct words and their counts ``n``.  ``form`` is the most
    common near word, the first in code-point order of several.
    """
    def place(batches):
        for batch in batches:
            if batch.num_rows:
                row, length, block, own = blocks_of(batch.column("word").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("word").take(pa.array(row)), batch.column("n").take(pa.array(row)), pa.array(length), pa.array(block), pa.array(own)],
                    names=["word", "n", "length", "block", "own"])

    placed = words.mapInArrow(place, "word string, n long, length long, block long, own boolean")
    # A block with more words than a task should hold is cut, and its parts are compared pair by pair.
    parts = lambda count: F.ceil(count * F.greatest("length", F.lit(LETTERS)) / block_letters)
    sizes = (placed.groupBy("length", "block").agg(F.count_if("own").alias("own_rows"), F.count("*").alias("rows")).where("own_rows > 0")
             .select("length", "block", parts(F.col("own_rows")).alias("own_parts"), parts(F.col("rows")).alias("guest_parts")))
    each = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    one = lambda count: F.array(F.pmod(F.xxhash64("word"), F.col(count)))
    rows = placed.join(sizes.hint("shuffle_merge"), ["length", "block"])
    hosts = rows.where("own").select("*", F.lit(True).alias("host"), one("own_parts").alias("x"), each("guest_parts").alias("y"))
    guests = rows.select("*", F.lit(False).alias("host"), each("own_parts").alias("x"), one("guest_parts").alias("y"))
    pairs = (hosts.union(guests).withColumn("x", F.explode("x")).withColumn("y", F.explode("y"))
             .select("length", "block", "x", "y", "word", "n", "own", "host"))

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        hosts, guests = rows.filter(rows["host"]), rows.filter(pc.invert(rows["host"]))
        found = {"word": [], "n_near": [], "form": [], "form_n": []}
        if len(hosts) and len(guests):
            words = hosts["word"].to_pylist() + guests["word"].to_pylist()
            n = np.concatenate([hosts["n"].to_numpy(), guests["n"].to_numpy()])
            i, j = near_in_blocks(key[0].as_py(), words[:len(hosts)], words[len(hosts):])
            foreign = ~guests["own"].to_numpy()[j]  # words of one block meet as host and guest both ways
            j = j + len(hosts)
            i, j = np.concatenate([i, j[foreign]]), np.concatenate([j, i[foreign]])
            rank = np.unique(np.array(words), return_inverse=True)[1] if len(i) else i
            order = np.lexsort((rank[j], -n[j], i))
            i, j = i[order], j[order]
            word, first, count = np.unique(i, return_index=True, return_counts=True)
            form = j[first]
            found = {"word": [words[k] for k in word], "n_near": count, "form": [words[k] for k in form], "form_n": n[form]}
        types = {"word": pa.string(), "n_near": pa.int64(), "form": pa.string(), "form_n": pa.int64()}
        return pa.table({name: pa.array(values, types[name]) for name, values in found.items()})

    near = pairs.groupBy("length", "block", "x", "y").applyInArrow(compare, "word string, n_near long, form string, form_n long")
    return (near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rarity"), "form")).alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.rarity")).alias("form_n")))


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``) of the words of whole texts (column ``text``).

    Words have ``min_chars`` letters and occur ``min_count`` times at least.
    ``form`` is the most common word one edit away if it is ``ratio`` times as
    frequent, else null; ``root`` is where following the forms ends, the word
    itself if it has none.  Null and empty texts have no words, repeated rows count
    each, and other columns are ignored.
    """
    written = writer(docs.sparkSession, shared_dir(docs.sparkSession, "spelling"))
    words = written(count_words(docs, min_chars, min_count), "words")
    near = written(words.join(nearest_forms(words).hint("shuffle_merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        *(F.when(F.col("form_n") >= ratio * F.col("n"), F.col(name)).alias(name) for name in ("form", "form_n"))), "near")
    roots, k = near.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), 0
    # Each step doubles how far a word looks; counts grow along the way, so it is short.
    while k == 0 or roots.where("moved").limit(1).count():
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(ahead.hint("shuffle_merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{k}")
        k += 1
    return (near.join(roots.select("word", "root").hint("shuffle_merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
