"""Fast, exact token ids of whole texts with a ``tokenizers`` file.

Encoding a long text in one call costs the library a few microseconds per word.
Where a tokenizer drops white space and never lets a token cross it, the ids of
a text are the ids of its words in order, so each distinct word needs encoding
only once per Python worker.  Whether a tokenizer has that property is probed
when it is loaded; any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
# Letters, then any punctuation that can't begin an English contraction.
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([!-&(-/:-@\\[-`{{-~]*)")
PROBES = ("Word", "straße", "Éèêïñ", "internationalisation", "don't", "a,b", "x.", "(Was", "ist!!", "a|", "b_***,")


def packed(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class WordEncoder:
    """Encodes texts.

    ``cached_words`` bounds the memory for remembered words; when it is reached
    the memory starts anew, which costs time but changes no result.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = 250_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cached_words = cached_words
        self.words: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {}
        self.by_word = self.plain = False
        self.by_word = all(
            self.library(f"{a} {b}\n{a}") == self.library(a) + self.library(b) + self.library(a)
            for a, b in zip(PROBES, PROBES[1:]))
        if self.by_word and self.tokenizer.normalizer and self.tokenizer.pre_tokenizer:
            self.letters = {ord(c): self.spelled(c) for c in LETTERS}
            self.ends = {"": b""}
            self.plain = all(self.plain_word(m) == self.library(m[0])
                             for m in map(PLAIN_WORD.fullmatch, [*PROBES, *LETTERS, LETTERS]) if m)
        self.stems.clear()

    def library(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def spelled(self, letter: str) -> str:
        """The letter as the vocabulary writes it."""
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
        return "".join(piece for piece, _ in parts)

    def plain_word(self, match: re.Match) -> bytes:
        """Ids of a word of letters that may end in punctuation."""
        stem = match[1].translate(self.letters)
        ids = self.stems.get(stem)
        if ids is None:
            ids = self.stems[stem] = packed(t.id for t in self.tokenizer.model.tokenize(stem))
        end = self.ends.get(match[2])
        if end is None:
            end = self.ends[match[2]] = self.library(match[2])
        return ids + end

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self.library(text)
        words = text.replace("\n", " ").split(" ")
        known = self.words
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            pass
        if len(known) > self.cached_words:
            self.words = known = {"": b""}
            self.stems.clear()
            self.ends = {"": b""}
        for word in set(words).difference(known):
            match = self.plain and PLAIN_WORD.fullmatch(word)
            known[word] = self.plain_word(match) if match else self.library(word)
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this Python process, so that later tasks find its words again."""
    return WordEncoder(tokenizer_json)
