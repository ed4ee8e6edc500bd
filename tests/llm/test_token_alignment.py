"""Token alignment against a plain search for common ends.  All texts are made up."""

from __future__ import annotations

import os
import random
from bisect import bisect, bisect_left
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from votetrail.llm import token_alignment
from votetrail.llm.queries import tokenizer_json
from votetrail.llm.token_alignment import TokenizerPair, align_documents, aligned, byte_letters, score_links

SCHEMA = "doc_id long, text string, pairs string, block string"  # the last two clash with inner names


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def expected(texts, model):
    """Tokens, groups and links of whole texts, and counts over all of them."""
    a_side, b_side = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json")), SentencePieceProcessor(model_proto=model)
    a_side.encode_special_tokens = True
    letters = byte_letters()
    spell_a = lambda i: bytes(letters[c] for c in a_side.id_to_token(i))
    spell_b = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    rows, holders = [], Counter()
    for doc_id, text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(spell_a, a)) != whole or b"".join(map(spell_b, b)) != whole:
            rows.append((doc_id, [], [], "", []))
            continue
        ends_a, ends_b = np.cumsum([len(spell_a(i)) for i in a]).tolist(), np.cumsum([len(spell_b(i)) for i in b]).tolist()
        common = sorted(set(ends_a) & set(ends_b))
        group = lambda ids, ends, end, start: ",".join(map(str, ids[bisect(ends, start):bisect(ends, end)]))
        groups = ";".join(f"{group(a, ends_a, e, s)}|{group(b, ends_b, e, s)}" for s, e in zip([0, *common], common))
        every = sorted({*ends_a, *ends_b})
        links = [(a[bisect_left(ends_a, e)], b[bisect_left(ends_b, e)]) for e in every]
        holders.update(set(links))
        rows.append((doc_id, a, b, groups, links))
    most = Counter()
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    return sorted((str(doc_id), len(a), len(b), groups.count("|") if a else 0, len(links), groups, sum(holders[p] == most[p[0]] for p in links),
                   sum(holders[p] for p in links)) for doc_id, a, b, groups, links in rows)


@pytest.mark.parametrize("block_chars", [50, 4 << 20])
def test_alignment(spark, model, block_chars):
    rng = random.Random(5)
    words = "don't internationalisation straße Éèêïñ 3.1415 x  \n\n the of, (Was) ist!! naïve\n\tq <|endoftext|> </s> ½ ﬁ 漢字 𝛼   　 á ▁".split(" ")
    texts = [(i, " ".join(rng.choice(words[:-3]) for _ in range(rng.randrange(1, 60)))) for i in range(60)]
    texts += [(i, text) for i, text in enumerate([None, "", " ", "  two", "end ", "\n", "▁ bar", "á", "ﬁ", "é" * 3000, "a b " * 5_000, texts[0][1]])]
    texts += [(None, "no id"), (0, texts[0][1])]
    docs = spark.createDataFrame([(*row, "p", "b") for row in texts], SCHEMA).repartition(3)
    rows = score_links(align_documents(docs, tokenizer_json("byte_bpe_50k.json"), model, block_chars))
    assert rows.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted((str(r[0]), *r[1:]) for r in rows.collect()) == expected(texts, model)


def test_random_ends():
    rng = np.random.default_rng(2)
    for _ in range(300):
        n = int(rng.integers(1, 80))
        a, b = (np.append(np.flatnonzero(rng.random(n) < rng.random()) + 1, n + 1) for _ in "ab")
        close_a, close_b, link_a, link_b = aligned(a, b)
        assert a[close_a].tolist() == b[close_b].tolist() == sorted(set(a) & set(b))
        every = np.union1d(a, b)
        assert sorted(zip(link_a, link_b)) == list(zip(np.searchsorted(a, every), np.searchsorted(b, every)))


def test_small_cache(model):
    small, large = (TokenizerPair(tokenizer_json("byte_bpe_50k.json"), model, chars) for chars in (3, 1000))
    for text in ("one two three", "two", "four five"):
        assert all((x == y).all() for x, y in zip(small.tokens(text), large.tokens(text)))


def test_words_are_aligned_once(model, monkeypatch):
    sizes = []
    monkeypatch.setattr(token_alignment, "aligned", lambda a, b: sizes.append(len(a)) or aligned(a, b))
    pair = TokenizerPair(tokenizer_json("byte_bpe_50k.json"), model)
    (first,) = pair.align(["one internationalisation three"])
    for n_a, n_b, groups, pairs in pair.align(["three internationalisation one"] * 20):
        assert (n_a, n_b, len(pairs)) == (first[0], first[1], len(first[3]))
        assert sorted(groups.split(";")) == sorted(first[2].split(";"))
    assert sum(sizes) == first[0]


def test_small_cache_of_alignments(model):
    small, large = (TokenizerPair(tokenizer_json("byte_bpe_50k.json"), model, chars) for chars in (3, 1000))
    for text in ("one two three", "two", " two  three ", "▁ two", "four five"):
        (x,), (y,) = small.align([text]), large.align([text])
        assert (x is None) == (y is None) == (text == "▁ two")
        assert x is None or x[:3] == y[:3] and (x[3] == y[3]).all()


def test_no_documents(spark, model):
    empty = spark.createDataFrame([], SCHEMA)
    assert score_links(align_documents(empty, tokenizer_json("byte_bpe_50k.json"), model)).collect() == []
