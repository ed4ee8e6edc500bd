"""Language identification in two steps: the language family, then the language within it.

Features are relative frequencies of hashed byte trigrams of the lower-cased
text.  Families are told apart first; then one-versus-one linear support vector
machines separate the languages of the chosen family, which share many trigrams.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.llm.text_blocks import free_name, ngram_buckets, row_sums, text_blocks

NGRAM = 3
BITS = 11
#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
}


def family_of(lang: str) -> str:
    return next((name for name, langs in FAMILIES.items() if lang in langs), lang)


def trigram_shares(texts: pa.Array) -> pa.Array:
    """Share of each trigram bucket in each text."""
    rows = []
    for _, offsets, data in text_blocks(texts):
        grams = ngram_buckets(data, offsets, NGRAM, BITS)
        for begin, end in zip(offsets[:-1], offsets[1:]):
            counts = np.bincount(grams[begin:end], minlength=(1 << BITS) + 1)[:-1]
            rows.append((counts / max(1, counts.sum())).astype(np.float32))
    return pa.array(rows, pa.list_(pa.float32()))


def fit_separator(features: np.ndarray, positive: np.ndarray, regularisation: float = 1e-3,
                  steps: int = 120) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss.

    Both classes count the same, whatever their sizes.  Features are scaled by
    their spread; the loss is smooth, so accelerated gradient steps reach it.
    """
    scale = 1 / np.maximum(features.std(0), 1e-4)
    x = np.column_stack([(features - features.mean(0)) * scale / np.sqrt(features.shape[1]), np.ones(len(features))]).astype(np.float32)
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())
    step = 1 / (2 * (share * (x ** 2).sum(1)).sum() + regularisation)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (regularisation * ahead - 2 * x.T @ (share * y * short))
        w, ahead = new, new + k / (k + 3) * (new - w)
    weights = w[:-1] * scale / np.sqrt(features.shape[1])
    return np.append(weights, 0.0), float(w[-1] - features.mean(0) @ weights)


def letters(text: Column) -> Column:
    """Lower-cased text with everything between words reduced to one space."""
    return F.lower(F.regexp_replace(text.cast("string"), r"[\x00-@\[-`{-\x7F]+", " "))


class LanguageModel:
    """Linear separators of pairs of families and of pairs of languages within a family."""

    def __init__(self, langs: list[str], separators: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.langs, self.separators = sorted(langs), separators
        self.families = sorted({family_of(lang) for lang in langs})

    def choose(self, names: list[str], margins: dict, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Of ``names``, the index with the most support in its duels, and the mean support."""
        support = np.zeros((len(names), rows))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            wins = 1 / (1 + np.exp(-np.clip(2 * margins[a, b], -50, 50)))
            support[i] += wins
            support[j] += 1 - wins
        if len(names) == 1:
            return np.zeros(rows, int), np.ones(rows)
        best = support.argmax(0)
        return best, support[best, np.arange(rows)] / (len(names) - 1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        found, scores = [], [np.zeros(0)]
        for _, offsets, data in text_blocks(texts):
            grams, rows = ngram_buckets(data, offsets, NGRAM, BITS), len(offsets) - 1
            total = np.maximum(1, np.diff(offsets) - NGRAM + 1)
            margins = {pair: row_sums(weights[grams], offsets) / total + bias
                       for pair, (weights, bias) in self.separators.items()}
            family, sure = self.choose(self.families, margins, rows)
            names, scored = np.empty(rows, object), np.zeros(rows)
            for k, name in enumerate(self.families):
                inside = [lang for lang in self.langs if family_of(lang) == name]
                lang, within = self.choose(inside, margins, rows)
                mine = family == k
                names[mine], scored[mine] = np.array(inside, object)[lang[mine]], (sure * within)[mine]
            found.extend(names)
            scores.append(scored)
        return found, np.concatenate(scores)


def train(examples: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from rows (``doc_id``, ``text``, ``lang``), about ``per_language`` of each language at most.

    The rows are chosen by a hash of their id.  Rows without a language or
    without letters teach nothing.
    """
    known = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r.lang: r["count"] for r in examples.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1.0, per_language / n) * (1 << 40)))]) \
        if counts else F.lit(None)
    if not counts:
        return LanguageModel([], {})
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 40)) < rate[F.col("lang")]
    shares = F.arrow_udf(trigram_shares, "array<float>")
    rows = (known.where(chosen).limit(2 * per_language * len(counts))
            .select("doc_id", F.col("lang").cast("string"), shares(letters(F.col("text"))).alias("shares"))
            .toArrow().combine_chunks().sort_by([("lang", "ascending"), ("doc_id", "ascending")]))
    taught = np.array(rows["lang"].to_pylist(), object)
    langs = sorted(set(taught))
    if not langs:
        return LanguageModel([], {})
    features = np.concatenate([chunk.flatten().to_numpy() for chunk in rows["shares"].chunks]).reshape(len(taught), -1)
    groups = {family: [lang for lang in langs if family_of(lang) == family] for family in map(family_of, langs)}
    duels = [(a, b, groups[a], groups[b]) for a, b in combinations(sorted(groups), 2)]
    duels += [(a, b, [a], [b]) for inside in groups.values() for a, b in combinations(inside, 2)]
    separators = {}
    for a, b, of_a, of_b in duels:
        pair = np.isin(taught, of_a + of_b)
        separators[a, b] = fit_separator(features[pair], np.isin(taught[pair], of_a))
    return LanguageModel(langs, separators)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Only the text is used.  A null text or one without letters, and any text when
    the model has learned no language, gives ``und`` with score 0.  Other columns
    pass through; earlier ``lang_pred`` and ``score`` are replaced.
    """
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    guess = predict(letters(F.col(text))) if model.langs else F.lit(None).cast("struct<lang:string,score:double>")
    known = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.langs))
    name = free_name(docs, "guess")
    return (docs.withColumn(name, guess)
            .withColumns({"lang_pred": F.when(known, F.col(name)["lang"]).otherwise("und"),
                          "score": F.when(known, F.col(name)["score"]).otherwise(0.0)})
            .drop(name))
