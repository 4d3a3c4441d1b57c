"""Quality rules whose thresholds follow the corpus.

Every text is measured once.  Mergeable quantile sketches of the measures, kept
for each language and source, replace fixed cutoffs: a text fails a rule if its
measure lies beyond the fences that the quartiles of its own language and source
set.  Groups with few texts use the merged sketches of their language, and
languages with few texts those of all texts.  The thresholds are then joined to
the texts.  Everything is DataFrame expressions; nothing leaves the JVM.

Null texts have no words and fail.  Null languages and sources are groups like
any other; repeated rows count and are judged each.  An empty table gives an
empty table.  Other columns stay, but columns with the names of the measures
are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

SPACE = " \t\n\x0b\f\r"
WINDOW = 5

#: Each measure with the least distance of its fences from the quartiles, which
#: keeps groups whose texts hardly differ from failing small deviations.
RULES = {"word_length": 1.5, "symbol_share": 0.03, "capital_share": 0.1, "mark_share": 0.05,
         "repeat_share": 0.3, "dup_line_share": 0.35}
#: Measures that also fail when they are too low.
BOTH_SIDES = {"word_length"}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more, the first included."""
    hashes = F.slice(F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, WINDOW))),
                     1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def places(found: Column) -> Column:
        twice = F.transform(found, lambda x, i: F.when((x.h == F.get(found, i - 1).h) | (x.h == F.get(found, i + 1).h), x.i))
        return F.sort_array(F.array_compact(twice))

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(let(ordered, places), covered)).otherwise(0)

    return let(hashes, count).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts of each text and the shares that the rules judge."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    out = docs.withColumn("_words", F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")))
    words = F.col("_words")
    out = out.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_marks": F.regexp_count(text, F.lit(r"[!?]")).cast("long"),
        "_lines": let(lines, lambda found: F.struct(F.size(found).alias("n"), F.size(F.array_distinct(found)).alias("d"))),
        "n_repeat_words": repeated_words(words),
    })
    share = lambda n, of: F.coalesce(F.try_divide(n.cast("double"), of), F.lit(0.0))
    n_words, chars = F.col("n_words"), F.col("word_chars")
    return out.withColumns({
        "n_dup_lines": (F.col("_lines.n") - F.col("_lines.d")).cast("long"),
        "word_length": share(chars, n_words), "symbol_share": share(F.col("n_symbols"), chars),
        "capital_share": share(F.col("n_capitals"), chars), "mark_share": share(F.col("n_marks"), chars),
        "repeat_share": share(F.col("n_repeat_words"), n_words),
        "dup_line_share": share(F.col("_lines.n") - F.col("_lines.d"), F.col("_lines.n")),
    }).drop("_words", "_lines")


def thresholds(measured: DataFrame, lang_col: str = "lang", source_col: str = "source", reach: float = 3.0,
               min_texts: int = 50, k: int = 200) -> DataFrame:
    """Fences for each language and source: the quartiles, moved outwards by
    ``reach`` times their distance.  ``k`` sets the sketches' accuracy."""
    groups = [lang_col, source_col]
    sketched = measured.groupBy(*groups).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, F.lit(k)).alias(m) for m in RULES])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m, F.lit(k)).alias(m) for m in RULES]]
    by_lang = sketched.groupBy(lang_col).agg(*merged)
    overall = sketched.agg(*merged)

    def fences(level: DataFrame, name: str) -> DataFrame:
        out = []
        for m, least in RULES.items():
            low, high = [F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75)]
            room = F.greatest(reach * (high - low), F.lit(least))
            out.append(F.struct(low.alias("low"), high.alias("high"), room.alias("room")).alias(m))
        return level.select(*[c for c in groups if c in level.columns], F.struct("n", *out).alias(name))

    own, lang, every = fences(sketched, "own"), fences(by_lang, "of_lang"), fences(overall, "of_all")
    lang = lang.withColumnRenamed(lang_col, "_lang")
    out = own.join(lang, F.col(lang_col).eqNullSafe(F.col("_lang")), "left").join(F.broadcast(every), F.lit(True), "left")
    chosen = F.when(F.col("own.n") >= min_texts, F.col("own")).when(F.col("of_lang.n") >= min_texts, F.col("of_lang")).otherwise(F.col("of_all"))
    return out.select(F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"), chosen.alias("fences"))


def judge(measured: DataFrame, fences: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Adds ``failed``, the rules that a text fails.  Shares of short texts vary
    more, so their fences are wider."""
    same = F.col(lang_col).eqNullSafe(F.col("_lang")) & F.col(source_col).eqNullSafe(F.col("_source"))
    wider = 1 + 3 / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    rules = [F.when(F.col("n_words") == 0, F.lit("no_words"))]
    for m in RULES:
        fence = F.col("fences")[m]
        beyond = F.col(m) > fence.high + fence.room * wider
        if m in BOTH_SIDES:
            beyond |= F.col(m) < fence.low - fence.room * wider
        rules.append(F.when(beyond, F.lit(m)))
    return measured.join(fences, same, "left").withColumn("failed", F.array_compact(F.array(*rules))).drop("_lang", "_source", "fences")


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and failed rules of every text, without the texts."""
    measured = stored(measure(docs.select(id_col, text_col, "lang", "source"), text_col).drop(text_col), "measures")
    return judge(measured, thresholds(measured))


def filter_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose texts fail no rule, with the columns they had."""
    columns = docs.columns
    packed = docs.select(F.struct(*docs.columns).alias("row"), text_col, "lang", "source")
    measured = stored(measure(packed, text_col).drop(text_col), "measured-texts")
    kept = judge(measured, thresholds(measured)).where(F.size("failed") == 0)
    return kept.select(*[F.col("row")[c].alias(c) for c in columns])
