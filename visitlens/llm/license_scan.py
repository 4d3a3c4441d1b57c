"""Finds licence notices by exact set-similarity search.

A notice is a set of words.  A block of text, as long as the notice, matches if
it contains at least ``threshold`` of that set.  Words are ordered by how often
the whole corpus has them, rarest first; a block that matches must contain one
of the notice's first ``size - needed + 1`` words in that order, so texts without
any of these are passed over, and around the others only blocks that begin with
a word of the notice are compared.  Every matching block is found.

Texts are read once, to note where they have words of any notice; all else works
on these places.  Everything is DataFrame expressions; nothing leaves the JVM.

Null and empty texts have no words and no labels.  Each input row gives one row,
repeated ones too; an empty table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.quality_rules import let
from visitlens.llm.storage import stored

#: Phrases that name a licence when their words follow each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
GPL = "under the terms of the +gnu +general public license as published by the free software foundation"
CREATIVE = "this work is licensed under a +creative commons attribution"
#: Short notices, and the usual headers and grants, by label.  A block must have the
#: words after ``+`` and none of those after ``-``; ``*`` is room for any word.
NOTICES = {
    "mit": ("released under the mit license", "permission is hereby granted free of charge",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    "apache-2": ("licensed under the apache license",
                 "licensed under the +apache license version 2 0 the license you may not use this file except in compliance with the license"),
    "gpl": ("licensed under the gnu general public license", f"{GPL} -lesser -library -affero"),
    "gpl-3": ("licensed under the gnu general public license version 3", f"{GPL} either version +3 of the license -lesser -library -affero"),
    "cc-by-nc": ("licensed under cc by nc", f"{CREATIVE} +noncommercial * * international license"),
    "cc-by-sa": ("licensed under cc by sa", f"{CREATIVE} +sharealike * * international license -noncommercial"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted",),
    "mpl-2": ("subject to the terms of the +mozilla public license v 2 0",),
}
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_places(docs: DataFrame, vocabulary: list[str], id_col: str, text_col: str) -> DataFrame:
    """``n_words`` and ``hits``, the positions of words of the vocabulary."""
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    words = F.array_remove(F.split(text, BREAKS), "")
    hit = F.transform(F.col("words"), lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("i"), w.alias("w"))))
    return docs.select(F.col(id_col).alias("id"), words.alias("words")).select(
        "id", F.size("words").cast("long").alias("n_words"), F.array_compact(hit).alias("hits"))


def phrase_starts(phrase: str) -> Column:
    """Where all words of the phrase stand in a row."""
    words, hits = phrase.split(), F.col("hits")

    def here(x: Column, j: Column) -> Column:
        found = x.w == words[0]
        for k, word in enumerate(words[1:], 1):
            then = F.get(hits, j + k)
            found &= F.coalesce((then.w == word) & (then.i == x.i + k), F.lit(False))
        return found

    return F.transform(F.filter(hits, here), lambda x: x.i)


def best_block(notice: str, rank: dict[str, int], threshold: float) -> Column:
    """Largest share of the notice's words in a block, 0 below the threshold."""
    tokens = [w for w in notice.split() if w[0] != "-"]
    must, never = ([w[1:] for w in notice.split() if w[0] == mark] for mark in "+-")
    length, words = len(tokens), sorted({w.lstrip("+") for w in tokens if w != "*"}, key=lambda w: (rank.get(w, 0), w))
    needed = math.ceil(threshold * len(words) - 1e-9)
    prefix, hits = words[:len(words) - needed + 1], F.col("hits")
    own = F.filter(hits, lambda x: x.w.isin(words + never))

    def count(found: Column) -> Column:
        right = F.lit(True)
        for word in must:
            right &= F.array_contains(found, word)
        for word in never:
            right &= ~F.array_contains(found, word)
        return F.when(right, F.size(found)).otherwise(0)

    def blocks(places: Column) -> Column:
        def inside(x: Column, j: Column) -> Column:
            block = F.filter(F.slice(places, j + 1, length), lambda y: y.i < x.i + length)
            found = F.array_distinct(F.transform(block, lambda y: y.w))
            return F.when(F.get(places, j + needed - 1).i < x.i + length, let(found, count) if must or never else F.size(found)).otherwise(0)

        return F.coalesce(F.array_max(F.transform(places, inside)), F.lit(0))

    found = F.when(F.exists(hits, lambda x: x.w.isin(prefix)), let(own, blocks)).otherwise(0)
    return let(found, lambda n: F.when(n >= needed, n / len(words)).otherwise(0.0))


def scan_licenses(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, phrases: dict[str, str] = PHRASES, threshold: float = 0.9,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Labels of every text.

    Returns ``id_col``, ``n_words``, the places of ``phrases`` (``n_base``, and
    the smallest and largest as ``first_word`` and ``last_word``), their
    ``base_labels``, all ``labels`` and ``score``, the best share of a notice.
    """
    templates = [(label, text) for label, texts in notices.items() for text in texts]
    vocabulary = sorted({w.lstrip("+-") for text in [*(t for _, t in templates), *phrases] for w in text.split()} - {"*"})
    places = stored(word_places(docs, vocabulary, id_col, text_col), "word-places")
    counts = places.select(F.explode("hits.w").alias("w")).groupBy("w").count().orderBy("count", "w").collect()  # notices' words only
    rank = {row.w: i for i, row in enumerate(counts, 1)}

    starts = F.array(*[F.struct(F.lit(label).alias("label"), phrase_starts(p).alias("at")) for p, label in phrases.items()])
    scores = F.array(*[F.struct(F.lit(label).alias("label"), best_block(n, rank, threshold).alias("score")) for label, n in templates])
    some = F.size("hits") > 0
    found = places.select("id", "n_words", F.when(some, starts).alias("starts"), F.when(some, scores).alias("scores"))
    named = lambda array, test: F.coalesce(F.transform(F.filter(array, test), lambda x: x.label), F.array().cast("array<string>"))
    base = named(F.col("starts"), lambda x: F.size(x["at"]) > 0)
    more = named(F.col("scores"), lambda x: x.score > 0)
    at = F.flatten(F.col("starts.at"))
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        F.col("id").alias(id_col), "n_words", F.when(at.isNull(), 0).otherwise(F.size(at)).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        join(base).alias("base_labels"), join(F.concat(base, more)).alias("labels"),
        F.when(F.size(at) > 0, 1.0).otherwise(F.coalesce(F.array_max("scores.score"), F.lit(0.0))).alias("score"))
