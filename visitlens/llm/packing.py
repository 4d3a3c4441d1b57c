"""Packs tokenised documents into training windows of fixed length.

Each input partition keeps a fixed number of open windows.  A document longer
than a window fills windows of its own; what is left of it goes to the open
window where it fits best.  When it fits in none, the fullest window is closed;
if its gap is larger than ``slack``, the head of the document fills it first.
Windows still open at the end of a partition are packed again, many partitions
at a time, until one group is left, so padding stays small however many
partitions there are.

Every row of the input is packed, repeated rows and null ids included; a null
or empty text is a document of just the end token.  An empty table gives an
empty table, and other columns are ignored.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

#: Letters, perhaps with marks behind them.
PLAIN = re.compile(r"([^\W\d_]+)([.,!?;:#*$%&|<>()-]*)")
#: Texts that a task holds as Python strings at a time.
AT_ONCE = 256
#: Partitions whose open windows are packed together in one task.
MERGED = 64


class WordTokens(dict):
    """Packed tokens of recent words; white space separates words and has no tokens.

    Once there are ``entries`` words they become the older half, from which words
    that come again are taken over; all others are forgotten with the next change.
    """

    def __init__(self, path: str, entries: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.entries, self.older = entries, {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = self.tokenizer.get_added_tokens_decoder()
        self.gap, self.gap_id = next(((t.content, i) for i, t in special.items() if t.special), (None, -1))

    def of(self, texts: list[str]) -> Iterator[bytes]:
        for at in range(0, len(texts), 256):
            split = [t.replace("\n", " ").split(" ") for t in texts[at:at + 256]]
            if len(self) > self.entries:
                self.older = self.copy()
                self.clear()
            found = [[*map(self.get, words)] for words in split]
            gaps = [[i for i, known in enumerate(ids) if known is None] for ids in found]
            new = {words[i] for words, missing in zip(split, gaps) for i in missing}
            if new:
                self.learn(new)
            for words, ids, missing in zip(split, found, gaps):
                for i in missing:
                    ids[i] = self[words[i]]
                yield b"".join(ids)

    def learn(self, words: set[str]) -> None:
        """Letters are looked up apart from the marks behind them, since the vocabulary
        splits there, and ASCII ones in lower case, as it knows no upper case.  All new parts are
        encoded in one text with a special token between them, which no other token crosses."""
        known = {w: self.older[w] for w in words if w in self.older}
        self.update(known)
        words = words.difference(known)
        letters = {w: w.lower() for w in words if w.isascii() and w.isalpha()}
        parts = {w: (m[1].lower() if m[1].isascii() else m[1], m[2]) if (m := PLAIN.fullmatch(w)) else (w,) for w in words.difference(letters)}
        new = {p for part in (letters.values(), *parts.values()) for p in part if p not in self}
        apart = [p for p in new if self.gap is None or "<|" in p]
        joined = [*new.difference(apart)]
        if joined:
            ids = np.array(self.tokenizer.encode_batch_fast([self.gap.join(joined)], add_special_tokens=False)[0].ids, "<u4")
            data, start = ids.tobytes(), 0
            for part, end in zip(joined, [*(4 * np.flatnonzero(ids == self.gap_id)).tolist(), len(data)], strict=True):
                self[part] = data[start:end]
                start = end + 4
        for part, found in zip(apart, self.tokenizer.encode_batch_fast(apart, add_special_tokens=False)):
            self[part] = array("I", found.ids).tobytes()
        for word, part in letters.items():
            self[word] = self[part]
        for word, part in parts.items():
            if len(part) > 1:
                self[word] = self[part[0]] + self[part[1]]


@functools.lru_cache(maxsize=1)
def _words(path: str, entries: int) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordTokens(path, entries)


class OpenWindows:
    """A bounded set of windows that are still being filled."""

    def __init__(self, first_id: int, size: int, count: int, slack: int):
        self.next, self.size, self.count, self.slack = first_id, size, count, slack
        self.fill: dict[int, int] = {}

    def new(self) -> int:
        self.next += 1
        return self.next - 1

    def place(self, length: int, cut: bool = True) -> Iterator[tuple[int, int, int]]:
        """(window, offset there, tokens) of each piece of the next document."""
        while cut and length >= self.size:
            yield self.new(), 0, self.size
            length -= self.size
        while length:
            window = max((w for w, n in self.fill.items() if n + length <= self.size), key=self.fill.get, default=None)
            if window is None and len(self.fill) >= self.count:
                fullest = max(self.fill, key=self.fill.get)
                offset = self.fill.pop(fullest)
                if cut and self.size - offset > self.slack:
                    yield fullest, offset, self.size - offset
                    length -= self.size - offset
                    continue
            if window is None:
                window = self.new()
            offset = self.fill.get(window, 0)
            self.fill[window] = offset + length
            yield window, offset, length
            if self.fill[window] == self.size:
                del self.fill[window]
            return


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_token: int = 1, open_windows: int = 64,
                   slack: int = 16, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True, words: int = 1_000_000) -> DataFrame:
    """One row per piece of a document.

    ``id_col``, ``start`` and ``length`` name the piece within the document's
    tokens (``doc_tokens`` of them, with the end token), ``sequence_id`` and
    ``offset`` its place; ``ids_crc32`` is the checksum of its tokens as
    little-endian unsigned 32-bit numbers, and ``ids`` are the tokens
    themselves, unless ``with_ids`` is false.  A task remembers the tokens of some
    ``words`` to twice as many recent words, about 200 bytes each; fewer take more time.
    """
    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "part", "closed"] + ["ids"] * with_ids
    kinds = {"key": "string", "part": "int", "closed": "boolean", "ids": "array<int>"}
    schema = ", ".join(f"{n} {kinds.get(n, 'long')}" for n in names)
    arrow = {"key": pa.string(), "part": pa.int32(), "closed": pa.bool_(), "ids": pa.list_(pa.int32())}
    end = np.array([end_token], "<u4").tobytes()

    def frame(rows: list[list]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, arrow.get(n, pa.int64())) for n, c in zip(names, columns)], names=names)

    def closed(held: dict[int, list[list]], windows: OpenWindows) -> pa.RecordBatch:
        """Takes out the pieces of windows that are full."""
        return frame([row for w in [w for w in held if w not in windows.fill] for row in held.pop(w)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, windows = _words(tokenizer_path, words), None
        held: dict[int, list[list]] = {}  # pieces by window, until it is closed
        for some in (b.slice(at, AT_ONCE) for b in batches for at in range(0, b.num_rows, AT_ONCE)):
            part = some.column("part")[0].as_py()
            windows = windows or OpenWindows(part << 32, size, open_windows, slack)
            for key, ids in zip(some.column("id").to_pylist(), tokens.of([t or "" for t in some.column("text").to_pylist()])):
                ids, start = ids + end, 0
                total = len(ids) // 4
                for window, offset, length in windows.place(total):
                    piece = ids[4 * start:4 * (start + length)]
                    row = [key, start, length, zlib.crc32(piece), total, window, offset, part, True]
                    held.setdefault(window, []).append(row + [np.frombuffer(piece, "<u4").astype("i4")] * with_ids)
                    start += length
                if len(held) > 4 * open_windows:
                    yield closed(held, windows)
        tokens.older = {}  # the worker may go on to other work
        if windows:
            yield closed(held, windows)
            yield frame([[*row[:8], False, *row[9:]] for rows in held.values() for row in rows])

    source = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("part"))
    pieces = stored(source.mapInArrow(run, schema), "pieces")
    left = pieces.where("not closed")
    parts = (left.agg(F.max("part")).first()[0] or 0) + 1
    out, level = pieces.where("closed"), 1
    while True:
        groups = -(-parts // MERGED)
        last = groups == 1
        left = stored(left.withColumn("part", F.floor(F.col("part") / MERGED).cast("int")).groupBy("part").applyInPandas(
            _repack(size, open_windows, slack, level, last), schema), "open-windows")
        out = out.unionByName(left.where("closed"))
        if last:
            return out.select(F.col("key").cast(docs.schema[id_col].dataType).alias(id_col), *[n for n in names[1:] if n not in ("part", "closed")])
        left, parts, level = left.where("not closed"), groups, level + 1


def _repack(size: int, open_windows: int, slack: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Best fit, largest first, for the pieces of the windows that stayed open."""

    def run(left: pd.DataFrame) -> pd.DataFrame:
        left = left.sort_values(["length", "sequence_id", "offset"], ascending=[False, True, True], ignore_index=True)
        windows = OpenWindows((level << 58) + (int(left["part"].iloc[0]) << 32), size, len(left), slack)
        spots = [next(windows.place(n, cut=False)) for n in left["length"]]
        left["sequence_id"], left["offset"] = [s[0] for s in spots], [s[1] for s in spots]
        emptiest = sorted(windows.fill, key=windows.fill.get)[:open_windows]
        left["closed"] = last | ~left["sequence_id"].isin(emptiest)
        return left

    return run
