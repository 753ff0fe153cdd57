"""Licence notices in texts, found through a positional index of the notices' rarest words.

Each notice is indexed by its few words that are rarest in the corpus, with their places in the notice.  A
text is searched for indexed words only; each one proposes where a notice would begin.  The other indexed
words are then looked for at their own distance from there, and the notice's key phrase must stand in full.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words: ASCII characters other than digits and letters, once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
INDEXED_WORDS = 4
LEAST_AGREEMENT = 0.5


@dataclass(frozen=True)
class Notice:
    """A stretch of a licence notice without names or years, and the part of it that must stand in full."""

    label: str
    text: str
    key: str = ""

    @property
    def words(self) -> list[str]:
        return re.findall("[a-z0-9]+", self.text)

    @property
    def key_words(self) -> list[str]:
        return re.findall("[a-z0-9]+", self.key or self.text)

    @property
    def key_start(self) -> int:
        n = len(self.key_words)
        return next(k for k in range(len(self.words)) if self.words[k:k + n] == self.key_words)


#: Phrases that name a licence or reserve rights.
PHRASES = (Notice("cc-by", "cc by"), Notice("gpl", "general public license"), Notice("reserved", "all rights reserved"))
#: The fixed parts of public licences' own notices, and the names by which texts refer to them.
NOTICES = PHRASES + (
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is "
                         "distributed on an as is basis", "distributed on an as is basis"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "cc by nc"), Notice("cc-by-nd", "cc by nd"), Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by", "creative commons attribution"), Notice("cc0-1.0", "cc0 1 0 universal"),
    Notice("epl", "eclipse public license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu",
           "this program is free software"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "for any purpose with or without fee is hereby granted"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files", "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
)


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and of characters beyond ASCII; A-Z count as a-z."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def document_frequencies(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text_column: str = "text") -> dict[str, int]:
    """In how many texts each word of the notices occurs; the driver gets one number for each of these words."""
    vocabulary = sorted({w for n in notices for w in n.words})
    found = docs.select(F.explode(F.array_distinct(F.filter(words(docs[text_column]), lambda w: w.isin(vocabulary)))).alias("word"))
    return dict.fromkeys(vocabulary, 0) | dict(map(tuple, found.groupBy("word").count().collect()))


def find_licenses(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text_column: str = "text") -> DataFrame:
    """``docs`` as the column ``row``, with ``n_words`` and ``licenses``, the notices found in each whole text.

    A licence has ``notice`` (its place in ``notices``), ``start`` (its first word's place, from 0) and ``share``
    (indexed words at their place, up to 1); a notice that stands there only in part can start before the
    text does, at a negative place.  They are ordered by start, then notice.  Null and empty texts have none.
    Every row is judged by itself, so repeated rows give equal results, and no rows give none.
    """
    frequency = document_frequencies(docs, notices, text_column)
    places: list[dict[str, int]] = []
    for notice in notices:
        rarest = sorted(set(notice.words), key=lambda w: (frequency[w], w))[:INDEXED_WORDS]
        places.append({w: notice.words.index(w) for w in rarest})
    indexed = sorted({w for p in places for w in p})
    #: From a word to the notices that it may belong to and its place there.
    postings = F.create_map(*[x for w in indexed for x in (F.lit(w), F.array(*[
        F.struct(F.lit(k).alias("notice"), F.lit(p[w]).alias("place")) for k, p in enumerate(places) if w in p]))])
    entries = F.array(*[F.struct(
        F.array(*[F.struct(F.lit(w).alias("word"), F.lit(at).alias("place")) for w, at in p.items()]).alias("indexed"),
        F.array(*map(F.lit, n.key_words)).alias("key"), F.lit(n.key_start).alias("key_start")) for n, p in zip(notices, places)])

    def judged(text_words: Column, proposal: Column) -> Column:
        notice, start = F.pmod(proposal, F.lit(len(notices))).cast("int"), F.floor(proposal / len(notices)).cast("int")
        entry = F.get(entries, notice)
        agreeing = F.filter(entry["indexed"], lambda i: F.get(text_words, start + i["place"]) == i["word"])
        begins = start + entry["key_start"]
        complete = (begins >= 0) & (F.slice(text_words, F.greatest(begins, F.lit(0)) + 1, F.size(entry["key"])) == entry["key"])
        return F.struct(notice.alias("notice"), start.alias("start"),
                        F.when(complete, F.size(agreeing) / F.size(entry["indexed"])).alias("share"))

    def searched(text_words: Column) -> Column:
        hits = F.array_compact(F.transform(text_words, lambda w, at: F.when(w.isin(indexed), at)))
        # A proposal is one number, so that repeated ones are found by hashing.
        proposals = F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda at: F.transform(
            F.element_at(postings, F.get(text_words, at)),
            lambda p: (at - p["place"]).cast("long") * len(notices) + p["notice"])))))
        licenses = F.filter(F.transform(proposals, lambda c: judged(text_words, c)), lambda f: f["share"] >= LEAST_AGREEMENT)
        return F.struct(F.size(text_words).cast("long").alias("n_words"), licenses.alias("licenses"))

    # The words are the one value of a list: so they have a name below, and are neither split again nor copied.
    found = F.get(F.transform(F.array(words(docs[text_column])), searched), F.lit(0))
    return (docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), found.alias("found"))
            .select("row", "found.n_words", "found.licenses"))


def labels(found: Column, notices: tuple[Notice, ...] = NOTICES) -> Column:
    """The distinct labels of found licences, sorted and joined with commas."""
    names = F.array(*[F.lit(n.label) for n in notices])
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: F.get(names, f["notice"])))), ",")
