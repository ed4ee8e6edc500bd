"""Score documents by the difference of two language models' losses.

A target model (texts labelled good) and a background model (all texts) are
bigram models of the same form over one shared vocabulary.  The mean over a
document's words of target loss minus background loss is low for texts that are
more typical of the target than of the whole.

Every distinct word and word pair has a count of its own, under a 64-bit key.
Documents are dealt into blocks.  A block sends the distinct keys of its texts,
with their counts, to the ranges of keys they belong to; each range adds up what
all blocks sent and answers them with the sums for their keys.  So a very common
word is one entry a block, and no task holds the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.llm.text_blocks import row_sums, text_blocks

PAIR_SHARE = 0.7  # weight of the bigram estimate against the word's own frequency
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BASE = np.uint64(0x9E3779B97F4A7C15)
RUN_BYTES = 1 << 19
TURNS = 4
START = np.uint64(0)  # stands before the first word of a text; words have odd keys, all others even ones


def mixed(keys: np.ndarray) -> np.ndarray:
    """The keys with every bit depending on all bits, so that ranges of them are about equally full."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        keys = (keys ^ (keys >> np.uint64(shift))) * np.uint64(factor)
    return keys ^ (keys >> np.uint64(32))


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of each word, and the number of words of each row."""
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    letters = (data.astype(np.uint64) + np.uint64(1)) * np.cumprod(np.full(place.max() + 1, BASE))[place]
    letters[~inside] = 0
    return mixed(np.add.reduceat(letters, starts)) | np.uint64(1), np.diff(np.searchsorted(starts, offsets))


class KeyedTexts:
    """The distinct keys of texts, and for each word the places of its own key, of the one before and of the pair.

    Texts are worked on in short runs, each with a small list of its own keys.
    """

    def __init__(self, texts: pa.ChunkedArray):
        self.runs, lists = [], [np.array([START])]
        for chunk in texts.chunks:
            for _, offsets, data in text_blocks(chunk, RUN_BYTES):
                word, sizes = word_keys(data, offsets)
                first = (np.cumsum(sizes) - sizes)[sizes > 0]
                before = np.roll(word, 1)
                before[first] = START
                pair = mixed(before * BASE + word) & ~np.uint64(1)
                keys, place = np.unique(np.concatenate([[START], word, pair]), return_inverse=True)
                place = place.astype(np.int32)
                at_word, at_pair = place[1:len(word) + 1], place[len(word) + 1:]
                at_before = np.roll(at_word, 1)
                at_before[first] = place[0]
                self.runs.append((at_word, at_before, at_pair, sizes))
                lists.append(keys)
        self.keys, place = np.unique(np.concatenate(lists), return_inverse=True)
        self.start, *self.places = np.split(place, np.cumsum([len(keys) for keys in lists])[:-1])  # of each run's keys
        self.sizes = np.concatenate([np.zeros(0, np.int64), *(sizes for *_, sizes in self.runs)])

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts; START counts once for each text with words."""
        total, row = np.zeros(len(self.keys), np.int64), 0
        for (word, _, pair, sizes), place in zip(self.runs, self.places):
            words = np.repeat(chosen[row:row + len(sizes)], sizes)
            for keys in (word, pair):
                total[place] += np.bincount(keys[words], minlength=len(place))
            row += len(sizes)
        total[self.start] += ((self.sizes > 0) & chosen).sum()
        return total


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(columns: pa.ChunkedArray, kind: type = np.int64) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(8, -1).T).view(kind)[:, 0] for b in columns.to_pylist()]


def losses(counts: np.ndarray, words: int, vocabulary: int, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Negative log probability of each word after the one before, by one model.

    The end of a text counts as one of the things that can follow a word.
    """
    frequency = (counts[word] + 0.5) / (words + 0.5 * vocabulary)
    return -np.log(PAIR_SHARE * counts[pair] / np.maximum(counts[before], 1) + (1 - PAIR_SHARE) * frequency)


def score_documents(docs: DataFrame, labels: DataFrame, block_bytes: int = 4 << 20, range_bytes: int = 6 << 20) -> DataFrame:
    """(``doc_id``, ``n_words``, ``target_loss``, ``background_loss``, ``score``) of every row of ``docs``.

    Losses are means over the document's words; ``score`` is their difference.
    They are null for a null text or one without words.  Every document labelled
    good teaches the target model.  Repeated rows are scored each; other columns
    are ignored.  ``block_bytes`` is the text that a task works on at once, and
    ``range_bytes`` the text whose distinct keys make up a range.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, ranges = (max(1, -(-size // each)) for each in (block_bytes, range_bytes))
    block = lambda *keys: F.pmod(F.xxhash64(*keys), F.lit(blocks)).alias("block")
    # Each id spreads over a few blocks by its text, so that many rows that repeat one id don't all meet in one task.
    turn = F.pmod(F.xxhash64("text"), F.lit(TURNS))
    texts = docs.select(block(F.coalesce("doc_id", F.xxhash64("text")), turn.cast("int")), "doc_id", "text").groupBy("block")
    good = (labels.where(F.col("quality") == 1).select(F.col("doc_id").cast("long").alias("good_id")).distinct()
            .select("good_id", F.explode(F.sequence(F.lit(0), F.lit(TURNS - 1))).alias("turn"))
            .select(block("good_id", "turn"), "good_id").groupBy("block"))

    def count(key: tuple, docs: pa.Table, good: pa.Table) -> pa.Table:
        texts = KeyedTexts(docs["text"])
        is_good = pc.is_in(docs["doc_id"], value_set=good["good_id"].combine_chunks()).to_numpy().astype(bool)
        sums = {"background": texts.counts(np.ones(len(docs), bool)), "target": texts.counts(is_good)}
        number = (texts.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        cuts = np.searchsorted(number, np.arange(ranges + 1, dtype=np.uint64))
        # Every range gets a row, so that every block hears the totals of all ranges.
        part = lambda numbers: pa.array([packed(numbers[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.table({"block": pa.array([key[0].as_py()] * ranges, pa.int64()), "range": pa.array(np.arange(ranges)),
                         "keys": part(texts.keys)} | {name: part(values) for name, values in sums.items()})

    def add_up(sent: pa.Table) -> pa.Table:
        each = unpacked(sent["keys"], np.uint64)
        keys = np.unique(np.concatenate(each))
        is_word = (keys & np.uint64(1)).astype(bool)
        answer = {"block": sent["block"], "range": sent["range"]}
        totals = {"vocabulary": is_word.sum()}
        for name in ("background", "target"):
            sums = np.zeros(len(keys), np.int64)
            for held, counts in zip(each, unpacked(sent[name])):
                sums[np.searchsorted(keys, held)] += counts
            answer[name] = pa.array([packed(sums[np.searchsorted(keys, held)]) for held in each], pa.binary())
            totals[f"{name}_words"] = sums[is_word].sum()
        return pa.table(answer | {name: pa.array(np.full(len(each), total)) for name, total in totals.items()})

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        texts, answers = KeyedTexts(docs["text"]), answers.sort_by("range")
        totals = {name: pc.sum(answers[name]).as_py() or 0 for name in ("vocabulary", "background_words", "target_words")}
        sums = {name: np.concatenate([np.zeros(0, np.int64), *unpacked(answers[name])]) for name in ("background", "target")}
        loss = {name: [np.zeros(0)] for name in sums}
        for (*keys, sizes), place in zip(texts.runs, texts.places):
            word, before, pair = (place[part] for part in keys)
            for name, counts in sums.items():
                each = losses(counts, totals[f"{name}_words"], totals["vocabulary"], word, before, pair)
                loss[name].append(row_sums(each, np.append(0, np.cumsum(sizes))) / np.maximum(sizes, 1))
        background, target = (np.concatenate(loss[name]) for name in ("background", "target"))
        values = {"target_loss": target, "background_loss": background, "score": target - background}
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(texts.sizes)}
                        | {k: pa.array(v, mask=texts.sizes == 0) for k, v in values.items()})

    sent = texts.cogroup(good).applyInArrow(count, "block long, range long, keys binary, background binary, target binary")
    answers = sent.groupBy("range").applyInArrow(
        add_up, "block long, range long, background binary, target binary, vocabulary long, background_words long, target_words long")
    return texts.cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double, score double")
