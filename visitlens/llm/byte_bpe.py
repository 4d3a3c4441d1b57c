"""Byte-level BPE as a streaming transducer, and its inverse.

A merge list fixes how far new text can still change earlier tokens: a merge
that new bytes bring about can only take a token away from its left neighbour,
and each further step to the left needs a merge of later rank.  The longest
such chain, in bytes, is the list's *sufficient lookahead* (``MergeList.lookahead``).
Tokens that end at least that many bytes before the end of what has been read
are final, so even a word without end is encoded in constant memory.

``encode_texts`` returns one row per row of its input: null texts count as
empty (no tokens, empty decoded text), repeated rows stay repeated, an empty
table gives an empty table, and other columns of the input are ignored.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import heapq
import json
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabulary.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The rest of a piece that began earlier, by the kind of its characters.
RUNS = {"letter": regex.compile(r"\p{L}*"), "number": regex.compile(r"\p{N}*"),
        "space": regex.compile(r"\s*"), "other": regex.compile(r"[^\s\p{L}\p{N}]*")}
#: Where a new piece always begins: at a space before a character that is none.
EDGE = regex.compile(r" (?=\S)")
ODD_SPACES = regex.compile(r" \s| $")
#: Above every rank.
NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """Characters by which vocabulary files write bytes: printable ones stand for
    themselves, the others are numbered from 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeList:
    """Vocabulary and ranked merges of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for word, i in vocab.items():
            self.bytes_of[i] = word.encode() if word in self.special else bytes(letters[c] for c in word)
        for word, i in self.special.items():
            self.bytes_of[i] = word.encode()
        self.first = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.new = [vocab[a + b] for a, b in pairs]
        self.lookahead = self._lookahead()

    def _lookahead(self) -> int:
        """Longest way, in bytes, that a change at the end can spread leftwards.

        ``reach[t]`` is the longest spread by merges ranked later than the one at
        hand whose right part begins with token ``t``.
        """
        left_part = {self.new[rank]: a for (a, _), rank in self.rank.items()}
        reach: dict[int, int] = {}
        longest = 1
        for (a, b), _ in sorted(self.rank.items(), key=lambda m: -m[1]):
            spread = len(self.bytes_of[a]) + reach.get(a, 0)
            longest = max(longest, spread)
            while b is not None:
                reach[b] = max(reach.get(b, 0), spread)
                b = left_part.get(b)
        return longest + max(map(len, self.bytes_of))

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of one whole piece: always the merge of lowest rank, leftmost first."""
        ids = [self.first[b] for b in piece]
        if len(ids) > 48:
            return self._encode_long(ids)
        rank, new = self.rank.get, self.new
        ranks = [rank(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            i = ranks.index(best)
            ids[i:i + 2] = [new[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NEVER)
        return ids

    def _encode_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of candidate merges, for long pieces."""
        end = len(ids)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        heap = [(rank, i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := self.rank.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= end or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.new[rank], -1, after[j]
            if after[i] < end:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < end and (rank := self.rank.get(pair := (ids[k], ids[after[k]]))) is not None:
                    heapq.heappush(heap, (rank, k, *pair))
        return [i for i in ids if i >= 0]


class WordCache(dict):
    """Packed tokens of short pieces of text, forgotten when there are too many."""

    def __init__(self, merges: MergeList, entries: int = 300_000):
        super().__init__()
        self.merges, self.entries = merges, entries

    def __missing__(self, word: str) -> bytes:
        ids = []
        for piece in PIECES.findall(" " + word):
            ids += self.merges.encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= 64:
            if len(self) >= self.entries:
                self.clear()
            self[word] = packed
        return packed


class Encoder:
    """Reads a text in parts and gives out packed tokens as soon as they are final.

    It keeps at most one ``block`` of undecided characters and, inside a piece
    longer than that, the bytes of the merge list's lookahead.
    """

    def __init__(self, merges: MergeList, words: WordCache | None = None, block: int = 1 << 15):
        self.merges, self.block = merges, block
        self.words = WordCache(merges) if words is None else words
        self.special = regex.compile("|".join(map(regex.escape, merges.special)) or r"(?!)")
        self.held = max(map(len, merges.special), default=1)
        self.text, self.kind, self.window = "", None, b""

    def feed(self, part: str) -> Iterator[bytes]:
        self.text += part
        while found := self.special.search(self.text):
            yield from self._drain(self.text[:found.start()], True)
            yield np.array([self.merges.special[found[0]]], "<u4").tobytes()
            self.text = self.text[found.end():]
        if len(self.text) > self.block + self.held:
            tail = self.text[-self.held:]
            rest = yield from self._drain(self.text[:-self.held], False)
            self.text = rest + tail

    def finish(self) -> Iterator[bytes]:
        yield from self.feed("")
        yield from self._drain(self.text, True)
        self.text = ""

    def _drain(self, text: str, last: bool) -> Iterator[bytes]:
        """Gives out what is decided of ``text`` and returns the rest of it."""
        if self.kind:
            end = RUNS[self.kind].match(text).end()
            goes_on = end == len(text) and not last
            if self.kind == "space" and (goes_on or end < len(text)):
                end = max(0, end - 1)  # the last white character may begin the next piece
            yield self._open_piece(text[:end], not goes_on)
            text = text[end:]
            if goes_on:
                return text
            self.kind = None
        if last:
            yield self._whole(text)
            return ""
        cut = max((m.start() for m in EDGE.finditer(text, max(0, len(text) - 4096))), default=0)
        if not cut:
            cut = max((m.start() for m in EDGE.finditer(text)), default=0)
        if cut:
            yield self._whole(text[:cut])
            return text[cut:]
        pieces = PIECES.findall(text)
        if len(pieces) > 2 or len(pieces) == 2 and len(pieces[-1]) > 2:
            decided = pieces[:-2] or pieces[:1]
            yield self._encoded(decided)
            return text[sum(map(len, decided)):]
        if len(pieces) == 1 and len(text) > 3:
            end = text[-1]
            self.kind = "space" if end.isspace() else next(k for k in ("letter", "number", "other") if RUNS[k].fullmatch(end))
            rest = text[-1:] if self.kind == "space" else ""
            yield self._open_piece(text[:len(text) - len(rest)], False)
            return rest
        return text

    def _open_piece(self, text: str, ends: bool) -> bytes:
        """More characters of one piece: final tokens leave, the window stays short."""
        out, data, step = [], text.encode(), 8 * self.merges.lookahead
        for at in range(0, len(data), step):
            self.window += data[at:at + step]
            keep = len(self.window) - self.merges.lookahead
            done = 0
            for i in self.merges.encode(self.window):
                if done + (n := len(self.merges.bytes_of[i])) > keep:
                    break
                out.append(i)
                done += n
            self.window = self.window[done:]
        if ends:
            out += self.merges.encode(self.window)
            self.window = b""
        return np.array(out, "<u4").tobytes()

    def _whole(self, text: str) -> bytes:
        """Tokens of a text that ends where a piece ends."""
        if not text:
            return b""
        if text[0] != " ":
            cut = found.start() if (found := EDGE.search(text)) else len(text)
            head, text = self._encoded(PIECES.findall(text[:cut])), text[cut:]
        else:
            head = b""
        if ODD_SPACES.search(text) or not text:
            return head + self._encoded(PIECES.findall(text))
        words = text[1:].split(" ")
        return head + b"".join([self.words[w] for w in words])

    def _encoded(self, pieces: list[str]) -> bytes:
        out = []
        for piece in pieces:
            if len(piece) > self.block:
                out.append(self._open_piece(piece, True))
            else:
                out.append(np.array(self.merges.encode(piece.encode()), "<u4").tobytes())
        return b"".join(out)


def parts(text: str, size: int = 1 << 17) -> Iterator[str]:
    return (text[at:at + size] for at in range(0, len(text), size))


def decode(merges: MergeList, packed: Iterable[bytes]) -> Iterator[str]:
    """Text of packed tokens, part by part; bytes of an unfinished character wait."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for part in packed:
        yield state.decode(b"".join(map(merges.bytes_of.__getitem__, np.frombuffer(part, "<u4").tolist())))
    yield state.decode(b"", True)


@functools.lru_cache(maxsize=1)
def _worker(path: str) -> tuple[MergeList, WordCache]:
    merges = MergeList(path)
    return merges, WordCache(merges)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[str, ...] = ("tokens", "decoded")) -> DataFrame:
    """Encodes and decodes every text.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the tokens as
    little-endian unsigned 32-bit numbers), ``decoded_sha256`` (of the decoded
    text in UTF-8), and, as named in ``keep``, ``tokens`` (array<int>) and
    ``decoded`` (string).
    """
    columns = {"tokens": "array<int>", "decoded": "string"}
    schema = "key string, n_tokens long, ids_sha256 string, decoded_sha256 string" + "".join(f", {k} {columns[k]}" for k in keep)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges, words = _worker(tokenizer_path)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                encoder, ids, back, packed, decoded = Encoder(merges, words), hashlib.sha256(), hashlib.sha256(), [], []

                def tokens():
                    for part in parts(text or ""):
                        yield from encoder.feed(part)
                    yield from encoder.finish()

                def noted():
                    for part in tokens():
                        ids.update(part)
                        packed.append(part if "tokens" in keep else len(part))
                        yield part

                for part in decode(merges, noted()):
                    back.update(part.encode())
                    if "decoded" in keep:
                        decoded.append(part)
                row = [key, sum(len(p) if "tokens" in keep else p for p in packed) // 4, ids.hexdigest(), back.hexdigest()]
                rows.append(row + [np.frombuffer(b"".join(packed), "<u4").astype("i4") if k == "tokens" else "".join(decoded) for k in keep])
            yield pd.DataFrame(rows, columns=["key", "n_tokens", "ids_sha256", "decoded_sha256", *keep])

    out = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)
    return out.select(F.col("key").cast(docs.schema[id_col].dataType).alias(id_col), *out.columns[1:])
