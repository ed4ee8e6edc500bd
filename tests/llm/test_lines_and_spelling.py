"""Shared lines and spelling variants against plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from votetrail.llm import spelling_variants
from votetrail.llm.line_runs import LineRuns

SCHEMA = "doc_id long, text string, hi long, place string, n string"  # the last three clash with inner names
SPACE = " \t\n\r\x0b\x0c"


def frame(spark, texts):
    return spark.createDataFrame([(i, text, 1, "p", "n") for i, text in texts], SCHEMA).repartition(3)


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def without_shared(texts, min_docs, min_chars=1):
    """Expected rows: texts are (id, text) pairs."""
    split = [(i, (text or "").split("\n")) for i, text in texts]
    docs = Counter(key for _, lines in split for key in {line_key(line) for line in lines} if len(key) >= min_chars)
    kept = [(i, [line for line in lines if docs[line_key(line)] < min_docs], len(lines)) for i, lines in split]
    return sorted((str(i), "\n".join(lines), n, n - len(lines)) for i, lines, n in kept)


@pytest.fixture(scope="module")
def batches():
    rng = random.Random(3)
    common = ["Share this page", " share THIS page\r", "Ünder", "ünder", " read more", "read more", "read more\t\x0b", "é"]
    batches = []
    for b in range(7):
        batch = [(100 * b + i, "\n".join(rng.choice(common) if rng.random() < 0.4 else f"line {rng.randrange(300)}"
                                         for _ in range(rng.randrange(1, 9)))) for i in range(20)]
        batches.append(batch)
    batches[1] += [(100, batches[1][0][1]), (None, "read more\n\n x"), (None, None), (7, ""), (8, "\n\n"), (9, "a\n" * 50_000)]
    return batches


@pytest.mark.parametrize("min_chars, frequent", [(1, 50_000), (2, 3), (1, 0)])
def test_shared_lines(spark, batches, tmp_path, min_chars, frequent):
    runs = LineRuns(spark, str(tmp_path / "runs"), min_docs=4, min_chars=min_chars)
    for batch in batches:
        runs.add(frame(spark, batch))
    assert len(runs.runs()) == 3  # seven batches, merged in pairs
    texts = [row for batch in batches for row in batch]
    got = runs.drop_shared_lines(frame(spark, texts), frequent)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == without_shared(texts, 4, min_chars)


def test_shared_lines_of_nothing(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path / "runs"))
    assert runs.drop_shared_lines(frame(spark, [(1, "a\nb")])).collect() == [(1, "a\nb", 2, 0)]
    runs.add(frame(spark, []))
    assert runs.drop_shared_lines(frame(spark, [])).collect() == []


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_of(texts, min_chars, min_count, ratio):
    lower = ["".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") for text in texts]
    counts = Counter(word for text in lower for word in re.findall("[A-Za-zÀ-ÿ]+", text) if len(word) >= min_chars)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    form, near = {}, {}
    for word, n in counts.items():
        found = [other for other in counts if one_edit(word, other)]
        near[word], best = len(found), min(found, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], near[word], counts.get(form[word])))
    return sorted(rows)


@pytest.mark.parametrize("block_letters", [1 << 19, 300])  # the second cuts blocks into parts of three words
def test_spelling_variants(spark, monkeypatch, block_letters):
    rng = random.Random(11)
    words = [w for w in ("".join(rng.choice("abcéÿ") for _ in range(rng.randrange(3, 7))) for _ in range(150))]
    texts = [(i, " ".join(rng.choice(words[:1 + rng.randrange(150)]) for _ in range(60))) for i in range(40)]
    texts += [(1, None), (None, ""), (2, "x" * 5000 + " " + "x" * 5001 + " ") , (3, "ÀÉ÷×À ÀÉ÷×À abcabc's ABCABC_abcabc")] * 3
    monkeypatch.setattr(spelling_variants.nearest_forms, "__defaults__", (block_letters,))
    got = spelling_variants.spelling_variants(frame(spark, texts), 3, 2, 2)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = variants_of([text for _, text in texts], 3, 2, 2)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected
    assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_no_words(spark):
    assert spelling_variants.spelling_variants(frame(spark, [])).collect() == []
    assert spelling_variants.spelling_variants(frame(spark, [(1, None), (2, "a b")])).collect() == []


def test_tables_of_words_are_not_gathered_in_the_driver(spark, monkeypatch):
    writes, plans = spelling_variants.writer, []

    def recorded(*args):
        written = writes(*args)
        return lambda rows, name: plans.append(rows) or written(rows, name)

    monkeypatch.setattr(spelling_variants, "writer", recorded)
    plans.append(spelling_variants.spelling_variants(frame(spark, [(1, "letter letter letter lettr")]), 3, 1, 2))
    assert sorted(plans[-1].select("word", "root").collect()) == [("letter", "letter"), ("lettr", "letter")]
    assert not [plan for rows in plans if "Broadcast" in (plan := rows._jdf.queryExecution().executedPlan().toString())]
