"""Removes passages that earlier documents already have, line by line.

A later document is paired with the first document that has one of its lines,
and with the first that has one of its passages: neighbouring lines of just
``min_words`` words.  So a line in a million documents makes a million pairs, not
their square, and a copied passage is found whole even if each of its lines was
somewhere else before.  Each pair is aligned by patience diff over all lines they
share: lines that are unique in both are anchors, and what lies between anchors is
aligned the same way.  Aligned blocks that are unbroken in both documents and have at
least ``min_words`` words are deleted from the later one, and the rest is aligned
again until no such block is left, so a block that comes twice is deleted twice.
Single short lines that both happen to have, like those of a menu, stay.

Documents are ordered by identifier (null last), then by a hash of the text.
Rows with the same identifier and text count as one document: both lose the
same lines.  Null and empty texts stay as they are, and an empty table gives an
empty table.  Other columns stay; those with the names of the results are replaced.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.quality_rules import SPACE
from visitlens.llm.storage import stored


def long_blocks(at: list[int], words: list[int], least: int, follow: Callable[[int, int | None, int], int | None]) -> list[int]:
    """Indexes of the lines in unbroken blocks with enough words.

    ``at`` are line numbers.  ``follow(i, place, step)`` is the place of line ``i``
    next to ``place`` in the direction of ``step``, or None where a block must end.
    The shortest blocks from each line, forwards and backwards, cover all longer ones.
    """
    kept = set()
    for step in (1, -1):
        for start in range(len(at)):
            i, total, place = start, 0, None
            while 0 <= i < len(at) and at[i] - at[start] == i - start and (place := follow(i, place, step)) is not None:
                total, i = total + words[i], i + step
                if total >= least:
                    kept.update(range(start, i, step))
                    break
    return sorted(kept)


def patience_pairs(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Indexes of lines that a patience diff of ``a`` and ``b`` aligns, in order."""
    pairs, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        i, end_a, j, end_b = open_.pop()
        while i < end_a and j < end_b and a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        while i < end_a and j < end_b and a[end_a - 1] == b[end_b - 1]:
            end_a, end_b = end_a - 1, end_b - 1
            pairs.append((end_a, end_b))
        uses, places = Counter(a[i:end_a]), {}
        for place in range(j, end_b):
            places.setdefault(b[place], []).append(place)
        both = {line: n * len(places[line]) for line, n in uses.items() if line in places}
        if not both:
            continue
        if min(both.values()) > 1:  # no line is unique in both: the rarest leads, from its first place in each
            rarest = min(both, key=both.get)
            anchors = [(a.index(rarest, i), places[rarest][0])]
        else:
            anchors = rising([(k, places[a[k]][0]) for k in range(i, end_a) if both.get(a[k]) == 1])
        pairs += anchors
        open_ += [(k + 1, m, l + 1, n) for (k, l), (m, n) in itertools.pairwise([(i - 1, j - 1), *anchors, (end_a, end_b)])]
    return sorted(pairs)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most pairs whose second numbers rise too; the first ones do already."""
    ends, tops, before = [], [], {}
    for pair in pairs:
        at = bisect.bisect_left(ends, pair[1])
        ends[at:at + 1], tops[at:at + 1] = [pair[1]], [pair]
        before[pair] = tops[at - 1] if at else None
    out, pair = [], tops[-1] if tops else None
    while pair:
        out.append(pair)
        pair = before[pair]
    return out[::-1]


def runs_of(lines: list[int], at: list[int], words: list[int], least: int) -> dict[tuple[int, ...], int]:
    """The shortest unbroken runs with enough words, and where the first of each begins."""
    out, end, total = {}, 0, 0
    for start in range(len(lines)):
        if end <= start:
            end, total = start, 0
        while end < len(lines) and total < least and (end == start or at[end] == at[end - 1] + 1):
            total, end = total + words[end], end + 1
        if total >= least:
            out.setdefault(tuple(lines[start:end]), start)
        total -= words[start]
    return out


def shared_blocks(a: list[int], b: list[int], at: list[int], places: list[int], words: list[int], words_b: list[int], least: int) -> list[int]:
    """Indexes of the lines of ``a`` in blocks that ``b`` has too, unbroken in both;
    ``at`` and ``places`` are the line numbers of ``a`` and ``b``."""
    cut, left, known = set(), list(range(len(a))), None
    while left:
        pairs, found = patience_pairs([a[i] for i in left], b), set()
        steps = [(at[left[i]], places[j]) for i, j in pairs]
        breaks = [n for n in range(1, len(steps)) if steps[n] != (steps[n - 1][0] + 1, steps[n - 1][1] + 1)]
        for start, end in itertools.pairwise([0, *breaks, len(steps)]):
            block = [left[i] for i, _ in pairs[start:end]]
            if sum(words[i] for i in block) >= least:
                found.update(block)
        if not found:  # a block may have lost its lines to a longer alignment elsewhere
            known = runs_of(b, places, words_b, least) if known is None else known
            rest = runs_of(*([x[i] for i in left] for x in (a, at, words)), least)
            found = {left[start + k] for run, start in rest.items() if run in known for k in range(len(run))}
        if not found:
            break
        cut |= found
        left = [i for i in left if i not in found]
    return sorted(cut)


def passages(lines: list[int], words: list[int], least: int) -> list[int]:
    """Hashes of the shortest runs of two or more lines with enough words that
    begin or end at each line.  Every longer run consists of such runs."""
    total = [0, *itertools.accumulate(words)]
    runs = {(i, bisect.bisect_left(total, n + least)) for i, n in enumerate(total)}
    runs |= {(bisect.bisect_right(total, n - least) - 1, i) for i, n in enumerate(total)}
    return list({hash(tuple(lines[i:j])) for i, j in runs if 0 <= i < j - 1 < len(lines)})


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 15) -> DataFrame:
    """Lines to delete: ``key`` (identifier and text hash), ``cut`` (line
    numbers from 0) and ``sources``, the identifiers of the earlier documents."""
    line = lambda x: F.btrim(x, F.lit(SPACE))
    numbered = F.transform(F.split(F.col(text_col), "\n"), lambda x, i: F.when(line(x) != "", F.struct(
        i.alias("at"), F.xxhash64(line(x)).alias("line"), F.size(F.split(line(x), r"[\x20\x09-\x0D]+")).alias("words"))))
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    lines = stored(docs.select(key.alias("key"), F.explode(F.array_compact(numbered)).alias("x")).select("key", "x.*"), "lines")

    # a line of one document alone, however often it is there, is no shared line
    owners = lines.groupBy("line").agg(F.min("key").alias("owner"), F.max("key").alias("last")).where("owner != last").drop("last")
    owned = lines.join(owners, "line").distinct()
    texts = owned.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("at", "line", "words", "owner"))).alias("lines"))

    @F.pandas_udf("passages array<long>, places array<int>")
    def parts(at: pd.Series, line: pd.Series, words: pd.Series, old: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"passages": [passages(x.tolist(), n.tolist(), min_words) for x, n in zip(line, words)],
                             "places": [long_blocks(a.tolist(), n.tolist(), min_words, lambda i, *_: 0 if o[i] else None) for a, n, o in zip(at, words, old)]})

    old = F.transform("lines", lambda x: x.owner != F.col("key"))
    texts = stored(texts.withColumn("parts", parts("lines.at", "lines.line", "lines.words", old)), "shared-lines")
    by_line = texts.select("key", F.explode(F.transform("parts.places", lambda i: F.get("lines.owner", i))).alias("owner"))
    runs = texts.select("key", F.explode("parts.passages").alias("passage"))
    firsts = runs.groupBy("passage").agg(F.min("key").alias("owner"), F.max("key").alias("last")).where("owner != last").drop("last")
    pairs = by_line.union(runs.join(firsts, "passage").where("key != owner").select("key", "owner")).distinct()

    @F.pandas_udf("array<int>")
    def cut(at: pd.Series, line: pd.Series, words: pd.Series, places: pd.Series, source: pd.Series, its_words: pd.Series) -> pd.Series:
        return pd.Series([a[shared_blocks(x.tolist(), y.tolist(), a.tolist(), p.tolist(), n.tolist(), m.tolist(), min_words)]
                          for a, x, n, p, y, m in zip(at, line, words, places, source, its_words)])

    later = texts.select("key", F.col("lines.at").alias("at"), F.col("lines.line").alias("line"), F.col("lines.words").alias("words"))
    first = texts.select(F.col("key").alias("owner"), F.col("lines.at").alias("places"), F.col("lines.line").alias("source"), F.col("lines.words").alias("its_words"))
    aligned = pairs.join(later, "key").join(first, "owner").select("key", "owner", cut("at", "line", "words", "places", "source", "its_words").alias("cut"))
    return aligned.where(F.size("cut") > 0).groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut"), F.array_sort(F.collect_set("owner.id")).alias("sources"))


def remove_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 15) -> DataFrame:
    """The documents without those lines, with ``removed_lines`` (how many) and
    ``sources`` (identifiers of the documents that have them)."""
    cuts = shared_lines(docs, id_col, text_col, min_words)
    cuts = cuts.select(F.col("key.id").alias("_id"), F.col("key.hash").alias("_hash"), F.col("cut").alias("_cut"), F.col("sources").alias("_sources"))
    joined = docs.join(cuts, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash")), "left")
    rest = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains("_cut", i)), "\n")
    return joined.withColumns({
        text_col: F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(rest),
        "removed_lines": F.when(F.col("_cut").isNull(), 0).otherwise(F.size("_cut")), "sources": F.col("_sources"),
    }).drop("_id", "_hash", "_sources", "_cut")
