"""Find licence notices in texts with a positional index of rare words.

Each licence has one or more notices as its templates.  The index holds the words of a
template that occur in the fewest templates (the highest inverse document
frequency) with their positions.  Where a text has such words, each gives the
places at which the template could start; places on which two of them agree are
candidates, and a candidate counts if the licence's key phrase stands there.
All of this runs in Spark's own expressions, within one row of the input.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.llm.text_blocks import free_name

#: Phrases that name a licence by themselves.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Notices with the key phrase that must stand in them.
NOTICES = {
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction", "to deal in the software without restriction"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "for any purpose with or without fee is hereby granted"),
    "bsd-2": ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met", "redistribution and use in source and binary forms"),
    "bsd-3": ("nor the names of its contributors may be used to endorse or promote products derived from this software without "
              "specific prior written permission", "may be used to endorse or promote products derived from this software"),
    "apache-2": ("you may not use this file except in compliance with the license you may obtain a copy of the license at",
                 "you may not use this file except in compliance with the license"),
    "gpl-2": ("licensed under the gnu general public license version 2", "gnu general public license version 2"),
    "gpl-3": ("licensed under the gnu general public license version 3", "gnu general public license version 3"),
    "lgpl-2.1": ("licensed under the gnu lesser general public license version 2 1", "gnu lesser general public license version 2 1"),
    "lgpl-3": ("licensed under the gnu lesser general public license version 3", "gnu lesser general public license version 3"),
    "agpl-3": ("licensed under the gnu affero general public license version 3", "gnu affero general public license version 3"),
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    "unlicense": ("this is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    "cc-by": ("licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    "cc-by-sa": ("licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike 4 0"),
    "cc-by-nc": ("licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial 4 0"),
}
#: Licences whose usual file header names the version only after the publisher: (family, version).
HEADERS = {"gpl-2": ("", "2"), "gpl-3": ("", "3"), "lgpl-2.1": ("lesser ", "2 1"), "lgpl-3": ("lesser ", "3"), "agpl-3": ("affero ", "3")}
#: The licence's own title, as its full text has it.
TITLES = {"mpl-2": "mozilla public license version 2 0"}
#: Licences that hold another one's notice and a clause more: where they are found, the other isn't meant.
EXTENDED = {"bsd-2": "bsd-3"}


def header_notices(family: str, version: str) -> list[tuple[str, str]]:
    """The file headers for "this version or any later" and for this version only."""
    published = f"gnu {family}general public license as published by the free software foundation"
    return [(f"under the terms of the {key}", key) for key in (
        f"{published} either version {version} of the license", f"{published} version {version}")]


#: (label, notice, key phrase) of every template; a label can have several.
TEMPLATES = [(label, *notice) for label, notice in NOTICES.items()]
TEMPLATES += [(label, *notice) for label, header in HEADERS.items() for notice in header_notices(*header)]
TEMPLATES += [(label, title, title) for label, title in TITLES.items()]
INDEXED_WORDS = 3


def position_index(notices: list[str], words: int = INDEXED_WORDS) -> list[list[tuple[str, int, float]]]:
    """(word, position, inverse document frequency) of each notice's rarest words that occur in it once."""
    split = [notice.split() for notice in notices]
    rarity = {w: math.log(1 + len(split) / sum(w in other for other in split)) for text in split for w in text}
    return [sorted(((w, i, rarity[w]) for i, w in enumerate(text) if text.count(w) == 1), key=lambda e: (-e[2], -len(e[0]), e[1]))[:words]
            for text in split]


def spaced_words(text: Column) -> Column:
    """The words (digits, letters and all non-ASCII characters; A-Z lower-cased), each between single spaces."""
    lower = F.translate(text.cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spaced = F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.coalesce(spaced, F.lit(" "))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(words: Column, phrase: str) -> Column:
    """(count, first, last) of the places of a phrase, as word numbers from 0; null if there are none."""
    length = len(phrase.split())
    # Between the places lie the parts of the text; spaces around the phrase stay with them.
    parts = lambda: F.split(words, f"(?<= ){phrase}(?= )")
    found = let(parts(), lambda p: F.struct(
        (F.size(p) - 1).cast("long").alias("n"), (spaces(p[0]) - 1).alias("first"),
        (spaces(words) - spaces(F.element_at(p, -1)) - length).alias("last")))
    return F.when(F.contains(words, F.lit(f" {phrase} ")), found)


def possible_starts(tokens: Column, word: str, at: int) -> Column:
    """Where a notice would start, by every place of the word that is its number ``at``."""
    places = F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: tokens[i] == F.lit(word))
    return F.transform(places, lambda i: i - at)


def notice_score(words: Column, entries: list[tuple[str, int, float]], key: str, key_at: int) -> Column:
    """Share of a notice's indexed rarity that stands in place around its key phrase; null if it isn't there."""
    here = [F.contains(words, F.lit(f" {word} ")).cast("int") for word, _, _ in entries]
    enough = min(2, len(entries))

    def aligned(tokens: Column) -> Column:
        starts = [possible_starts(tokens, word, at) for word, at, _ in entries]

        def judged(lists: Column) -> Column:
            pairs = [F.array_intersect(lists[a], lists[b]) for a in range(len(entries)) for b in range(a)] or [lists[0]]
            candidates = reduce(F.array_union, pairs)
            width = len(key.split())
            verified = F.filter(candidates, lambda s: F.when(s + key_at >= 0, F.array_join(
                F.slice(tokens, s + key_at + 1, width), " ") == key).otherwise(False))
            total = sum(rarity for _, _, rarity in entries)
            weights = F.transform(verified, lambda s: reduce(
                lambda x, y: x + y, [F.when(F.array_contains(lists[k], s), rarity / total).otherwise(0.0)
                                     for k, (_, _, rarity) in enumerate(entries)]))
            return F.array_max(weights)

        return let(F.array(*starts), judged)

    return F.when(reduce(lambda x, y: x + y, here) >= enough, let(F.split(F.trim(words), " "), aligned))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``places`` (of the phrases), ``named`` and ``noticed`` (labels) and ``score``.

    ``score`` is 1 where a phrase names a licence, else the best notice's share of
    rare words in place, else 0.  A null or empty text has no words and no labels.
    Other columns pass through; earlier columns with these names are replaced.
    """
    spaced, found = free_name(docs, "spaced_words"), free_name(docs, "found")
    words = F.col(spaced)
    index = position_index([notice for _, notice, _ in TEMPLATES])
    places = F.struct(*[phrase_places(words, phrase).alias(label) for label, phrase in PHRASES.items()])
    scores = {label: [] for label in NOTICES}
    for (label, notice, key), entries in zip(TEMPLATES, index):
        scores[label].append(notice_score(words, entries, key, len(notice.split(key)[0].split())))
    notices = F.struct(*[(F.greatest(*each) if len(each) > 1 else each[0]).alias(label) for label, each in scores.items()])
    groups = F.col(found)
    labels = lambda group, names: F.array_sort(F.array_compact(F.array(*[F.when(
        group[n].isNotNull() & (group[EXTENDED[n]].isNull() if n in EXTENDED else F.lit(True)), n) for n in names])))
    named = labels(groups["places"], PHRASES)
    return (docs.withColumn(spaced, spaced_words(F.col(text)))
            .withColumn(found, F.explode(F.array(F.struct((spaces(words) - 1).alias("n_words"), places.alias("places"), notices.alias("notices")))))
            .withColumns({"places": groups["places"], "n_words": groups["n_words"], "named": named,
                          "noticed": labels(groups["notices"], NOTICES),
                          "score": F.when(F.size(named) > 0, 1.0).otherwise(
                              F.coalesce(F.greatest(*[groups["notices"][n] for n in NOTICES]), F.lit(0.0)))})
            .drop(spaced, found))
