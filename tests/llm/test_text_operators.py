"""Operators on documents against brute force, round trips and held-out accuracy.  All texts are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from votetrail.llm import (
    benchmark_leaks, domain_score, language_id, license_scan, nearest_vectors, quality_resample, secret_scan,
    simhash_groups, source_mix, token_store)
from votetrail.llm.queries import tokenizer_json
from votetrail.llm.word_encoder import WordEncoder

SCHEMA = "doc_id long, text string, lang string, source string, threshold int, part string"  # the last two clash with inner names


def sentence(rng: random.Random, words: int = 40) -> str:
    stems = "the of and river stone green walked under seven lamps window evening market slowly bright paper train".split()
    return " ".join(rng.choice(stems) + rng.choice(["", "", "er", "ly"]) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def docs(spark):
    """Clean, empty, null, very long, repeated and near-equal rows."""
    rng = random.Random(7)
    rows = [(i, sentence(rng), "en", f"s{i % 4}", i, "p") for i in range(120)]
    rows += [(200, None, None, None, None, None), (201, "", "en", "s0", 1, "p"), (202, " \t\n", "en", None, 1, "p"),
             (203, "Hi", "en", "s1", 1, "p"), (204, sentence(rng, 60_000), "en", "s2", 1, "p")]
    rows += [(300 + i, rows[5][1], "en", "s3", 1, "p") for i in range(30)] + [(5, rows[5][1], "en", "s1", 5, "p")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_encoder_equals_library(name):
    text = tokenizer_json(name)
    encoder, library = WordEncoder(text, cached_words=5), Tokenizer.from_str(text)
    for t in ("Don't stop, ΑΣ ΌΔΟΣ!", "a\x1cb c d  e", "é é ñ\ńx", "<|endoftext|> x<|endoftext|>y", "İI ª½ 12.5 x٣ word*** 'tis", "", " "):
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    path = token_store.write_tokens(docs, str(tmp_path / "t"), tokenizer_json(), block_docs=7)
    got = sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_store.read_tokens(spark, path).collect())
    library, texts, start = Tokenizer.from_str(tokenizer_json()), texts_of(docs), 0
    assert len(got) == docs.count()
    for doc, begin, n, ids in sorted(got, key=lambda r: r[1]):
        assert begin == start and n == len(ids) // 4
        assert np.frombuffer(ids, "<u4").tolist() == [*library.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        start += n
    assert [r[0] for r in sorted(got, key=lambda r: r[1])] == sorted(r[0] for r in got)
    assert sorted(r.doc_id for r in token_store.read_tokens(spark, path, [5, 204]).collect()) == [5, 5, 204]
    assert token_store.read_tokens(spark, token_store.write_tokens(empty, str(tmp_path / "e"), tokenizer_json())).count() == 0


def test_secrets():
    key = "x7Kp2qLm9Zt4"
    text = f'é password = "{key}" secret: token: abcdefgh PaſSword=abcdefg AKIA{"A" * 16} {"0123abcdef" * 3}'
    found = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", f'password = "{key}'), ("guess", key), ("access", "AKIA" + "A" * 16), ("hex", "0123abcdef" * 3)]
    cheap = [secret_scan.guess_cost(v) for v in ("password1", "aaaaaaaaaa", "qwertyuiop", "20241231")]
    assert max(cheap) < 6 < secret_scan.guess_cost(key)

    def brute(value):  # the least cost over all ways to cut the value, without date and walk spans
        costs = [0.0]
        for end in range(1, len(value) + 1):
            options = [costs[end - 1] + secret_scan.character_cost(value[end - 1])]
            options += [costs[b] + secret_scan.RANKS[value[b:end]] + secret_scan.PART_COST for b in range(end) if end - b > 1 and value[b:end] in secret_scan.RANKS]
            costs.append(min(options))
        return costs[-1]

    for value in ("lovemonkeyx", "xpasswordpass", "zmasterkz"):
        assert abs(brute(value) - secret_scan.guess_cost(value)) < 1e-9


def test_secret_and_licence_scans_take_odd_rows(docs, empty):
    for scan in (secret_scan.scan, license_scan.scan):
        assert scan(docs).count() == docs.count() and scan(empty).count() == 0
        assert set(docs.columns) <= set(scan(docs).columns) | {"places"}


def test_licence_phrases_against_word_lists(spark):
    rng, words = random.Random(3), "under the mit license apache version 2 cc by nc x É".split()
    texts = [" ".join(rng.choice(words) for _ in range(300)) for _ in range(20)] + ["cc by nc cc BY-nc", None, "", "under the MIT licenses"]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in rows:
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        assert r.n_words == len(split)
        for label, phrase in license_scan.PHRASES.items():
            p = phrase.split()
            at = [i for i in range(len(split)) if split[i:i + len(p)] == p]
            assert (r.places[label] and tuple(r.places[label])) == ((len(at), at[0], at[-1]) if at else None)


def test_standard_file_headers_have_labels(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, {}version {} of the License{}."""
    later = ", or\n# (at your option) any later version"
    cases = [("gpl-2", "", "either ", 2, later), ("gpl-3", "", "either ", 3, later), ("lgpl-3", "Lesser ", "either ", 3, later),
             ("agpl-3", "Affero ", "either ", 3, later), ("gpl-2", "", "", 2, ""), ("agpl-3", "Affero ", "", 3, "")]
    rows = [(label, f"x = 1\n{header.format(*rest)}\ny = 2") for label, *rest in cases]
    for r in license_scan.scan(spark.createDataFrame(rows, "label string, text string")).collect():
        assert r.noticed == [r.label] and r.score > 0.99


def test_languages_held_out(docs, empty):
    syllables = {"en": "the ing and er th", "de": "der ung sch ein ich", "fr": "les eau que ou tion", "es": "ción los ado que rra"}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(s.split()) + rng.choice(s.split()) for _ in range(25)), lang)
            for i, (lang, s) in enumerate(list(syllables.items()) * 60)]
    spark = docs.sparkSession
    model = language_id.train(spark.createDataFrame(rows[:160], "doc_id long, text string, lang string"))
    found = language_id.identify(spark.createDataFrame(rows[160:], "doc_id long, text string, lang string"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(docs, model).collect()}
    assert odd[200] == odd[201] == odd[202] == "und" and odd[203] in syllables
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(empty)).collect()} == {"und"}


def test_benchmark_leaks(spark, docs, empty):
    question = "Then the farmer Alice sold 12 apples to Bob for 3 dollars and kept the other baskets for the winter"
    changed = question.replace("Alice", "Carol").replace("12", "40").replace("Bob", "Dan")
    mixed = "he saw the farmer Carol sold 40 apples to Dan for 3 dollars. " + "Nothing else of it is here, only other words."
    items = spark.createDataFrame([(1, question), (2, "Hi"), (3, None), (1, question)], "item_id long, text string")
    rows = spark.createDataFrame([(900, f"Intro. {changed}. End."), (901, mixed), (902, question.upper())], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs.select("doc_id", "text").union(rows), items).collect()}
    assert (900, 1) in found and not {d for d, i in found if i == 1} & set(range(400))
    assert benchmark_leaks.benchmark_leaks(empty, items).count() == 0
    assert benchmark_leaks.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_and_valued_questions_inside_documents(spark):
    items = spark.createDataFrame([(1, "Who built the old lighthouse?"), (2, "12 7 99 4 1,024 63 5 8 41 17"), (3, "Add 3 and 4")], "item_id long, text string")
    texts = ["Some words first. Who built the old lighthouse? Nobody knew.", "The row 12 7 99 4 1024 63 5 8 41 17 goes on.",
             "Please add 3 and 4 now.", "Who built the lighthouse? 13 7 99 4 1,024 and 3 and 4"]
    rows = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(rows, items).collect()} == {(1, 1), (2, 2), (3, 3)}


def test_literal_copies_count_whatever_their_values(spark):
    question = "The baker puts 3 loaves on the long wooden table near the door and later sells 3 loaves to the man from the village"
    german = "Der Bauer trug am Morgen den Korb mit Brot und Wein durch den Wald zur Hütte am See"
    items = spark.createDataFrame([(1, question), (2, german)], "item_id long, text string")
    rows = spark.createDataFrame([(1, question.replace("sells 3", "sells 5")), (2, german.lower())], "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.share) for r in benchmark_leaks.benchmark_leaks(rows, items).collect()} == {(1, 1, 1.0), (2, 2, 1.0)}


def test_nearest_vectors_against_all_products(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(400, 8)), 1)
    vectors[100:180] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(500, None), (520, []), (540, [0.0] * 8), (560, [float("nan")] * 8), (580, [None] * 8), (600, [float("inf")] * 8), (620, [1.0])]
    found = nearest_vectors.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 20 = 0", k=5, block_rows=64).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 400, 20):
        products = [(-(vectors[q] * vectors[i]).sum(), i) for i in range(400) if i != q]
        assert got[q] == [i for _, i in sorted(products)[:5]]
    assert set(got) == set(range(0, 400, 20))


def test_simhash_components_against_all_pairs(docs, empty, monkeypatch):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(300)]
    prints = np.array(sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(3))) & (2**64 - 1) for b in base for _ in range(4)}), np.uint64)
    for tree in (simhash_groups.build_tree(prints, 1, leaf=60), -5, 1):
        found = set()
        for _, rows, home in simhash_groups.route(tree, prints, np.ones(len(prints), bool), np.arange(len(prints)), 3):
            a, b = np.nonzero((simhash_groups.distance(prints[rows, None], prints[None, rows]) <= 3) & home[:, None])
            found |= {tuple(sorted(p)) for p in zip(rows[a].tolist(), rows[b].tolist()) if p[0] != p[1]}
        a, b = np.nonzero(simhash_groups.distance(prints[:, None], prints[None]) <= 3)
        assert found == {(x, y) for x, y in zip(a.tolist(), b.tolist()) if x < y}

    # One tree for each quarter of the bits; in the last one, a quarter value with far more fingerprints than a leaf holds.
    crowd = np.array(sorted({rng.choice(base) >> 16 << 16 ^ 1 << rng.randrange(16, 64) for _ in range(400)}), np.uint64)
    for some in (prints, np.unique(np.append(prints, crowd))):
        found, visits = set(), 0
        for number, mask in enumerate(simhash_groups.bit_parts(3), 4):
            tree = simhash_groups.build_tree(some, 1, mask, leaf=60)
            for _, rows, home in simhash_groups.route(tree, some, np.ones(len(some), bool), np.arange(len(some)), 3, number):
                visits += len(rows)
                a, b = np.nonzero((simhash_groups.distance(some[rows, None], some[None, rows]) <= 3) & home[:, None])
                found |= {tuple(sorted(p)) for p in zip(rows[a].tolist(), rows[b].tolist()) if p[0] != p[1]}
        a, b = np.nonzero(simhash_groups.distance(some[:, None], some[None]) <= 3)
        assert found == {(x, y) for x, y in zip(a.tolist(), b.tolist()) if x < y}
        assert visits == 4 * len(some) or some is not prints

    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows, texts = simhash_groups.near_duplicates(docs).collect(), texts_of(docs)
    assert all(int(r.fingerprint, 16) == plain(texts[r.doc_id]) for r in rows) and len(rows) == docs.count()
    group = {r.doc_id: r.component_id for r in rows}
    assert {group[i] for i in (5, *range(300, 330))} == {5} and {group[i] for i in (200, 201, 202)} == {200}
    assert simhash_groups.near_duplicates(empty).count() == 0


def test_source_mix_meets_targets(docs, empty):
    rows = source_mix.mix_sources(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    texts = texts_of(docs)
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and r.taken in (0, r.size, 2 * r.size)
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 and all(target[s] <= 2 * size[s] for s in size)
    for source in ("s0", "s1", "s3"):  # s2 is mostly one very long document
        assert abs(taken[source] - target[source]) <= 80
    assert sorted(rows) == sorted(source_mix.mix_sources(docs.repartition(2)).collect())
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and source_mix.mixed_documents(empty).count() == 0


def test_resampling_and_domain_scores(spark, docs, empty):
    junk = [(1000 + i, "@@## " * 60 + f"{i} $$%% " * 30, None, "s0", 1, "p") for i in range(40)]
    every = docs.union(spark.createDataFrame(junk, docs.schema))
    labels = spark.createDataFrame([(i, 1) for i in range(0, 120, 2)] + [(1000 + i, 0) for i in range(0, 40, 2)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    kept = {r.doc_id for r in quality_resample.resample(every, labels, keep_share=0.79).collect()}
    assert set(range(120)) <= kept and not kept & set(range(1000, 1040))
    assert quality_resample.resample(docs, labels.limit(0)).count() == docs.count()
    assert quality_resample.resample(empty, labels).count() == 0
    scores = {r.doc_id: r.score for r in domain_score.score_documents(every, labels).collect()}
    assert max(scores[i] for i in range(120)) < min(scores[i] for i in range(1000, 1040)) and scores[200] is scores[201] is None
    assert domain_score.score_documents(empty, labels).count() == 0


def test_domain_scores_against_plain_counts(spark, docs):
    """Every word and pair has its own count, and every good document teaches the target model, in any number of blocks."""
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    good = {*range(0, 120, 2), 204}
    labels = spark.createDataFrame([(i, 1) for i in good] + [(1, 0), (None, 1)], "doc_id long, quality int")
    split = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in texts]
    models = []
    for rows in ([w for d, w in split if d in good], [w for _, w in split]):
        models.append((Counter(w for words in rows for w in words), Counter(p for words in rows for p in zip([None, *words], words)), sum(map(bool, rows))))
    vocabulary = len(models[1][0])

    def loss(model, words):
        single, pairs, begun = model
        chance = lambda a, b: 0.7 * pairs[a, b] / max(single[a] if a else begun, 1) + 0.3 * (single[b] + 0.5) / (single.total() + 0.5 * vocabulary)
        return sum(-np.log(chance(a, b)) for a, b in zip([None, *words], words)) / len(words)

    expected = sorted((d, len(w), *(round(loss(m, w), 6) for m in models)) for d, w in split if w)
    for block_bytes in (1 << 24, 20_000):
        rows = domain_score.score_documents(docs, labels, block_bytes=block_bytes).collect()
        assert sorted((r.doc_id, r.n_words, round(r.target_loss, 6), round(r.background_loss, 6)) for r in rows if r.n_words) == expected
        assert len(rows) == len(texts)


def test_every_good_document_teaches_the_target_model(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "concat('w', id) AS text", "1 AS quality")
    least, most = domain_score.score_documents(docs, docs).selectExpr("min(target_loss)", "max(target_loss)").first()
    assert most - least < 1e-9  # a document left out would have a higher loss


def test_documents_are_encoded_in_small_parts():
    batch, seen = pa.RecordBatch.from_pydict({"doc_id": list(range(25)), "text": [str(i) for i in range(25)]}), []
    parts = token_store.encoded_parts(batch, lambda text: seen.append(text) or b"1234", bytes, size=10)
    assert next(parts).num_rows == 10 == len(seen)
    assert [part["doc_id"].to_pylist() for part in parts] == [list(range(10, 20)), list(range(20, 25))]


def test_tokenizer_folder_is_a_setting():
    assert tokenizer_json(folder=os.environ["TOKENIZER_DIR"]).startswith("{")
