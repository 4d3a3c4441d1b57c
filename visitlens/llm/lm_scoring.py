"""Scores every text with a context-tree model learnt from the corpus.

One pass counts all byte runs of the training texts.  The context tree is then built
in parts, grouped by the last two bytes of the context, and gives every run its code
length.  All tasks share the codes of the ``shared_runs`` most frequent runs; a second
pass over the texts looks those up and joins all others by run.  For comparison each text also gets the add-one unigram score of its
words: the pass notes the distinct words of some ten thousand texts at a time as
one block, Spark sums the training counts of each word over all blocks, and each
block gets back the counts of its own words.

Null and empty texts are scored as their end alone.  Rows with a null or repeated
identifier are scored each.  An empty table gives an empty table; other columns
are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.context_tree import FrequentRuns, TopLevels, byte_runs, expect, part_sums, run_codes, stretches
from visitlens.llm.storage import stored
from visitlens.llm.word_hashes import chunks

#: Stands for the end of a text among the hashes of words.
END_WORD = np.uint64(0xE0D)
#: Bytes of text in a block.
BLOCK = 1 << 22
#: Runs in a part of the context tree, about.
PART = 250_000


def fold(key: str | None, folds: int = 7) -> int:
    """Fold of a document by the checksum of its identifier's text."""
    return zlib.crc32((key or "").encode()) % folds


def learn(docs: DataFrame, depth: int, held_out: Callable[[str | None], bool]) -> DataFrame:
    """``code`` of every ``run`` of ``depth + 1`` bytes in any text, learnt from those that are
    not held out, and how often it was ``seen``; ``docs`` has ``id`` and ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = ((held_out(key), (text or "").encode()) for batch in batches for key, text in zip(batch["id"], batch["text"]))
        for some in stretches(texts, 1 << 20):
            for held in (False, True):
                if own := [text for flag, text in some if flag == held]:
                    runs, n = np.unique(byte_runs(own, depth)[0], return_counts=True)
                    yield pd.DataFrame({"run": runs.view(np.int64), "n": n * (not held), "seen": n})

    runs = stored(docs.mapInPandas(count, "run long, n long, seen long").groupBy("run").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "runs")
    context = F.shiftright("run", 8).bitwiseAND(0xFFFF)
    parts = runs.groupBy(F.pmod(F.hash(context), F.lit(1 + runs.count() // PART)).alias("part"))

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        part = part[part["n"] > 0]
        keys, zero, one, below = part_sums(part["run"].to_numpy().view(np.uint64), part["n"].to_numpy(), depth)
        return pd.DataFrame({"key": keys.astype(np.int64), "zero": zero, "one": one, "below": below})

    sums = parts.applyInPandas(add_up, "key long, zero double, one double, below double").groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("zero", "one", "below")]).toPandas()  # at most 256 * 255 rows
    top = TopLevels(sums["key"].to_numpy(np.uint64), *[sums[c].to_numpy(float) for c in ("zero", "one", "below")])

    def codes(part: pd.DataFrame) -> pd.DataFrame:
        code = run_codes(part["run"].to_numpy().view(np.uint64), part["n"].to_numpy(), depth, top)
        return pd.DataFrame({"run": part["run"], "code": code, "seen": part["seen"]})

    return stored(parts.applyInPandas(codes, "run long, code float, seen long"), "codes")


def most_frequent(codes: DataFrame, most: int, depth: int) -> FrequentRuns:
    """At most ``most`` runs: all that were seen more than some number of times."""
    size = F.floor(F.log2("seen") * 8)
    total, least = 0, None
    for row in codes.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # at most 8 * 64 rows
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    table = codes.where(F.lit(False) if least is None else size >= least).select("run", "code").toArrow()
    return FrequentRuns(table["run"].to_numpy().view(np.uint64), table["code"].to_numpy(), depth)


def score_texts(docs: DataFrame, depth: int = 5, shared_runs: int = 1_000_000, held_out_fold: int = 2,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``id_col``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (those in training), ``train_tokens``, ``base_score`` (unigram),
    ``score`` (log10 of the model's probability of the lower-cased text) and
    ``bits_per_byte``, the code length.  ``depth`` is the longest context in bytes, 2 to 6."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    held_out = lambda key: fold(key) == held_out_fold
    codes = learn(rows, depth, held_out)
    model = spark.sparkContext.broadcast(most_frequent(codes, shared_runs, depth))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, scores, sizes, lengths, words, others, held = [], [], [], [], [], [], 0

        def block(number: int) -> pd.DataFrame:
            distinct, places, uses = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            order = np.argsort(-uses)  # frequent words get small numbers, which pack well
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            distinct, places = distinct[order], rank[places]
            training = np.repeat([not held_out(i) for i in ids], lengths)
            counts = np.bincount(places[training], minlength=len(distinct))
            packed = pa.compress(places.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
            runs, run_at = np.unique(np.concatenate([o[1] for o in others]), return_inverse=True)
            return pd.DataFrame({"block": [(int(part) << 32) + number], "runs": [runs.view(np.int64)], "run_at": [run_at.astype(np.int32)],
                                 "run_text": [np.concatenate([o[0] for o in others]).astype(np.int32)], "hints": [np.concatenate([o[2] for o in others])],
                                 "ids": [ids], "scores": [scores], "sizes": [sizes], "lengths": [lengths],
                                 "words": [distinct.view(np.int64)], "counts": [counts], "places": [packed]})

        number = 0
        for batch in batches:
            part = batch["part"].iloc[0] if len(batch) else 0
            keys, texts = batch["id"].tolist(), batch["text"].tolist()
            for first, end, hashes, offsets in chunks(texts, 1 << 20):
                data = [(t or "").encode() for t in texts[first:end]]
                known, text, *other = model.value.scores(data)
                others.append((text + len(ids), *other))
                scores += known.tolist()
                ids += keys[first:end]
                sizes += [len(d) for d in data]
                lengths += (np.diff(offsets) + 1).tolist()
                words.append(np.insert(hashes, offsets[1:], END_WORD))
                held += sum(map(len, data))
                if held >= BLOCK:
                    yield block(number)
                    ids, scores, sizes, lengths, words, others, held, number = [], [], [], [], [], [], 0, number + 1
        if ids:
            yield block(number)

    blocks = stored(rows.withColumn("part", F.spark_partition_id()).mapInPandas(
        measure, "block long, runs array<long>, run_at array<int>, run_text array<int>, hints array<float>, ids array<string>, "
        "scores array<double>, sizes array<long>, lengths array<long>, words array<long>, counts array<int>, places binary"), "blocks")
    model.unpersist()
    word = Window.partitionBy("word")
    totals = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "x")).select(
        "block", "place", F.col("x.words").alias("word"), F.col("x.counts").alias("n"))
    totals = totals.select("block", "place", F.sum("n").over(word).alias("total"), (F.min("block").over(word) == F.col("block")).alias("first"))
    totals = totals.groupBy("block").agg(F.collect_list(F.struct("place", "total")).alias("totals"), F.count_if(F.col("first") & (F.col("total") > 0)).alias("new"))

    others = blocks.select("block", F.posexplode("runs").alias("place", "run")).join(codes, "run").groupBy("block").agg(
        F.collect_list(F.struct("place", "code")).alias("codes"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                total, tokens = np.empty(len(b.place), np.int64), int(b.lengths.sum())
                total[b.place] = b.total
                planes = np.frombuffer(pa.decompress(b.places, 4 * tokens, "zstd", asbytes=True), np.uint8).reshape(4, tokens)
                n = total[np.ascontiguousarray(planes.T).view(np.int32).ravel()]
                at = np.cumsum(b.lengths) - b.lengths
                scores = b.scores
                if len(b.run_at):
                    code = np.empty(len(b.code_place))
                    code[b.code_place] = b.code
                    scores = scores + np.bincount(b.run_text, expect(code[b.run_at], b.hints), len(scores))
                out = pd.DataFrame({"id": b.ids, "score": scores, "size": b.sizes, "n_tokens": b.lengths, "n_known": np.add.reduceat((n > 0).astype(np.int64), at),
                                    "logs": np.add.reduceat(np.log10(n + 1.0), at), "held_out": [held_out(i) for i in b.ids]})
                out["new"] = [b.new] + [0] * (len(out) - 1)
                yield out

    joined = blocks.join(totals, "block").join(others, "block", "left").select(
        "run_at", "run_text", "hints", F.col("codes.place").alias("code_place"), F.col("codes.code").alias("code"),
        "ids", "scores", "sizes", "lengths", "places", "new", F.col("totals.place").alias("place"), F.col("totals.total").alias("total"))
    scored = stored(joined.mapInPandas(
        compare, "id string, score double, size long, n_tokens long, n_known long, logs double, held_out boolean, new long"), "scores")
    trained, distinct = scored.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("new")).first()
    trained, distinct = trained or 0, distinct or 0
    return scored.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "held_out", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(trained + distinct + 1)))).alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / (F.col("size") + 1)).alias("bits_per_byte"))
