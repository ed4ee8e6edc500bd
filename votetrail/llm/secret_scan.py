"""Find secrets in texts: fixed patterns, and credential values that are hard to guess.

The patterns find assigned secrets, access keys and long hexadecimal strings.
Beyond them, the value that follows a credential word is judged by what guessing
it would cost: the cheapest way to write it as a row of common words, dates,
repeats, keyboard walks and arbitrary characters, found by dynamic programming.
Common words are those of usual passwords and the most frequent words of all texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.llm.text_blocks import text_blocks

KINDS = ("assign", "access", "hex", "guess")
VALUE = r"[A-Za-z0-9+/_.=-]+"
ASSIGN = re.compile(rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, with the wider set of characters that passwords use.
CREDENTIAL = re.compile(r"""(?-i:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api_?key|access_?key|credentials?|auth|pin)["']?\x20*[:=]\x20*["']?([^\s"',;<>]+)""", re.ASCII | re.IGNORECASE)

#: Every credential word contains one of these.
STEMS = ("pass", "pwd", "secret", "token", "api", "access", "credential", "auth", "pin")

#: Words that people put into passwords, the most common first.
WORDS = """password admin welcome login secret changeme letmein master dragon monkey shadow sunshine princess
football baseball superman batman michael jordan jennifer hunter trustno killer soccer hockey george charlie andrew
michelle love jessica pepper daniel access joshua maggie starwars silver william dallas yankees orange summer winter
spring autumn computer internet server test user guest root default example sample token key pass word hello thank
you the my is and null none true false your here insert""".split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./_]?(?:0[1-9]|1[0-2])(?:[-./_]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./_]?(?:0[1-9]|1[0-2])[-./_]?(?:19|20)\d\d")
RANKS = {word: math.log10(rank + 1) for rank, word in enumerate(WORDS, 1)}
LONGEST_WORD = 20
#: A whole word of a text that doesn't follow a colon or equals sign, where it could be a secret itself.
CORPUS_WORD = rf"""(?<![\p{{L}}\p{{N}}_])(?<![:=]["' ]{{0,2}})\p{{L}}{{4,{LONGEST_WORD}}}+(?![\p{{L}}\p{{N}}_])"""
NEXT_KEYS = {(a, b) for row in KEY_ROWS for pair in zip(row, row[1:]) for a, b in (pair, pair[::-1])}
PART_COST = math.log10(2)  # the guesser must also find where a part ends


def character_cost(c: str) -> float:
    """Decimal logarithm of the size of the character's class."""
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def word_ranks(docs: DataFrame, text: str = "text", most: int = 20_000) -> dict[str, float]:
    """Decimal logarithm of each common word's rank: the usual password words, then those of all texts by frequency.

    ``most`` words of the texts at most are kept and sent to all tasks (about half a megabyte).
    """
    words = F.regexp_extract_all(F.col(text).cast("string"), F.lit(CORPUS_WORD), F.lit(0))
    counts = docs.select(F.explode(words).alias("word")).groupBy(F.lower("word").alias("word")).count()
    frequent = [r.word for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()]
    return {word: math.log10(rank + 1) for rank, word in enumerate(dict.fromkeys(WORDS + frequent), 1)}


def guess_cost(value: str, ranks: Mapping[str, float] = RANKS) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs.

    Each end position keeps the least cost over the parts that can end there: one
    arbitrary character, a common word, a date, or the whole stretch of equal
    characters or neighbouring keys up to there, from 3 characters on.  That is
    linear in the length of the value.
    """
    low = value.lower()
    dates: dict[int, list[int]] = {}
    for begin in range(len(value)):
        if value[begin].isdigit() and (found := DATE.match(value, begin)):
            dates.setdefault(found.end(), []).append(begin)
    best, same, walk = [0.0], 0, 0
    for end in range(1, len(value) + 1):
        c = low[end - 1]
        if end > 1:
            same = same if c == low[end - 2] else end - 1
            walk = walk if (low[end - 2], c) in NEXT_KEYS else end - 1
        cost = best[-1] + character_cost(value[end - 1])
        for begin in range(max(0, end - LONGEST_WORD), end - 1):
            if (word := ranks.get(low[begin:end])) is not None:
                capitals = 0 if value[begin:end] == low[begin:end] else PART_COST
                cost = min(cost, best[begin] + word + capitals + PART_COST)
        for begin in dates.get(end, ()):
            cost = min(cost, best[begin] + math.log10(365 * 100) + PART_COST)
        for begin in (same, walk):
            if end - begin >= 3:
                cost = min(cost, best[begin] + math.log10(40 * (end - begin)) + PART_COST)
        best.append(cost)
    return best[-1]


def find_secrets(text: str, least_cost: float = 10.0, long_hex: bool = True,
                 cost: Callable[[str], float] = guess_cost) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets by start, then kind.

    A ``guess`` span covers just a credential's value, from 8 characters and
    ``10**least_cost`` guesses on.  ``long_hex`` may be false for a text known to
    have no long hexadecimal string.
    """
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if long_hex:
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    assigns = (":" in text or "=" in text) and (low := text.lower()) and any(stem in low for stem in STEMS)
    if assigns:  # searching for the bare stems first is many times faster
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for m in CREDENTIAL.finditer(text) if assigns else ():
        value = m[1].rstrip(".)]}")
        if len(value) >= 8 and cost(value) >= least_cost:
            spans.append((m.start(1), 3, m.start(1) + len(value)))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def with_long_hex(texts: pa.Array) -> np.ndarray:
    """Which texts hold at least 24 hexadecimal digits in a row."""
    digit = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
    flags = np.zeros(len(texts), bool)
    for row, offsets, data in text_blocks(texts):
        upto = np.concatenate([[0], np.cumsum(digit[data], dtype=np.int32)])
        starts = np.flatnonzero(upto[24:] - upto[:-24] == 24)
        flags[row + np.searchsorted(offsets, starts, "right") - 1] = True
    return flags


def scan(docs: DataFrame, text: str = "text", least_cost: float = 10.0) -> DataFrame:
    """``docs`` with ``secrets``, an array of (``kind``, ``start``, ``end``) in code points, end exclusive.

    A null or empty text has none.  Other columns pass through, but a column
    ``secrets`` is replaced.  Texts are read twice: first for the common words.
    """
    ranks = word_ranks(docs, text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def secrets(texts: pa.Array) -> pa.Array:
        cost = lru_cache(maxsize=50_000)(partial(guess_cost, ranks=ranks))
        found = map(find_secrets, (t or "" for t in texts.to_pylist()), repeat(least_cost), with_long_hex(texts).tolist(), repeat(cost))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)

    return docs.withColumn("secrets", secrets(F.col(text).cast("string")))
