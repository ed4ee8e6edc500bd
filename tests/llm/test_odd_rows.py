"""Text operators on odd rows: repeats, nulls, clashing column names, everyday phrases and ordinary words.

All texts, credentials among them, are made up for these tests.
"""

from __future__ import annotations

import random
import re
import string

from votetrail.llm import benchmark_leaks, language_id, license_scan, nearest_vectors, quality_resample, secret_scan

NAMES = "doc_id long, text string, lang string, guess string, found string, notices string, spaced_words string, secrets string, score string"
KEPT = ("guess", "found", "notices", "spaced_words")


def test_columns_with_clashing_names_pass_through(spark):
    rows = [(i, text, lang, "a", "b", "c", "d", "e", "f") for i, (text, lang) in enumerate(
        [("der Hund und die Katze", "de"), ("the dog and the cat", "en"), (None, None), ("", "en")] * 5)]
    docs = spark.createDataFrame(rows, NAMES)
    model = language_id.train(docs.select("doc_id", "text", "lang"))
    for out in (language_id.identify(docs, model), license_scan.scan(docs), secret_scan.scan(docs)):
        assert {tuple(r[c] for c in KEPT) for r in out.collect()} == {("a", "b", "c", "d")}


def test_ordinary_words_are_easy_to_guess(spark):
    prose = "each identifier names an ingredient, and nocturnes are required Schlüsselworte " * 3
    cases = ["Chopin: Nocturnes", "token: identifier", "secret: ingredient", "auth: required", "pin: Schlüsselworte",
             "token: qzkvwxjpfh", "dbPassword = x7Kp2qLm9Zt4"]
    docs = spark.createDataFrame(list(enumerate([prose, *cases])), "doc_id int, text string")
    guesses = {r.doc_id for r in secret_scan.scan(docs).collect() if any(s.kind == "guess" for s in r.secrets)}
    assert guesses == {6, 7}


def test_fixed_patterns_against_a_plain_scan(spark):
    rng = random.Random(11)
    parts = ["password", "PassWd", "secret", "api_key", "APIKEY", "token", "'", '"', " ", "  ", ":", "=", "é", "\n", "AKIA", "x-", "0123456789abcdef"]
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randrange(n)))
    texts = ["".join(rng.choice([*parts, some(string.ascii_letters + string.digits + "+/_.=-", 12), some("0123456789abcdef", 30),
                                 some(string.ascii_uppercase + string.digits, 24)]) for _ in range(60)) for _ in range(400)] + [None, ""]

    def plain(text):
        letters = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
        names = "|".join(map(letters, ("password", "passwd", "secret", "token"))) + f"|{letters('api')}_?{letters('key')}"
        found = [(m.start(), 0, m.end()) for m in re.finditer(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return [(secret_scan.KINDS[kind], start, end) for start, kind, end in sorted(found)]

    rows = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    base = {r.doc_id: [tuple(s) for s in r.secrets if s.kind != "guess"] for r in rows}
    assert base == {i: plain(text or "") for i, text in enumerate(texts)}
    assert {kind for spans in base.values() for kind, _, _ in spans} == {"assign", "access", "hex"}


def test_a_repeated_query_asks_once(spark):
    rows = [(i, [1.0, i / 10]) for i in range(12)] + [(0, [1.0, 0.0])] * 3
    found = nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id = 0", k=5)
    assert [(r.rank, r.vec_id) for r in found.orderBy("rank").collect()] == [(i, i) for i in range(1, 6)]


def test_texts_without_ngrams_are_not_drawn(spark):
    rows = [(i, f"a plain sentence about subject {i} " * 5) for i in range(80)] + [(100 + i, [None, "", "abc"][i % 3]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    for share, real, others in ((0.5, 40, 0), (1.0, 80, 20)):
        kept = [r.doc_id for r in quality_resample.resample(docs, labels, keep_share=share).collect()]
        assert (sum(i < 100 for i in kept), sum(i >= 100 for i in kept)) == (real, others)


def test_everyday_phrases_are_no_leaks(spark):
    docs = [(i, f"Text {i} says yes to that and good morning to you") for i in range(40)]
    docs += [(50, "He asked: who painted the blue horse? Nobody knew."), (51, None)]
    items = [(1, "yes"), (2, "Good morning"), (3, "Who painted the blue horse?"), (4, None), (5, "")]
    leaks = benchmark_leaks.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in leaks.collect()] == [(50, 3)]


def test_versions_and_clauses_are_told_apart(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n1. ..."
    third = ("\n3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived from\n"
             "this software without specific prior written permission.")
    lesser = "under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or"
    cases = [("bsd-2", bsd), ("bsd-3", bsd + third), ("lgpl-2.1", lesser.format("2.1")), ("lgpl-3", lesser.format("3")),
             ("mpl-2", "Mozilla Public License Version 2.0\n====\n\n1. Definitions"), ("", "a public license version 2.0")]
    for r in license_scan.scan(spark.createDataFrame(cases, "label string, text string")).collect():
        assert ",".join(r.noticed) == r.label
