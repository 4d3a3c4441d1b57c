"""Finds secrets in texts: fixed patterns, and values that would be hard to guess.

The patterns find assignments to credential names, cloud access keys and long
hexadecimal strings.  Beyond them, a value that stands where a credential would
(``password is ...``, ``Authorization: ...``) is split into the segments an
attacker would guess with least effort: words of the text around such values, dates,
repeats, keyboard walks and plain characters.  If the cheapest split still
takes 10**``min_guesses`` guesses, the value is reported as ``guess``.  Where no colon or
equals sign assigns the value, words that can be read are taken for the rest of a
sentence (``keep the password confidential``).

Null and empty texts have no spans.  Rows and all other columns stay as they
are; a column that has the name of the result is replaced.
"""

from __future__ import annotations

import bisect
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Where a credential's value may stand, in ways the patterns above don't cover.  The
#: value is only looked at, so a keyword that stands in its place has a value too.
CONTEXT = re.compile(r"""(?ai)\b(?:(?:api|access|private|secret)[ _-]?key|pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|authorization|bearer)\b["']?(?=(?:\s*[:=]+\s*|\s+(?:is|was)\s+|\s+)(?:bearer\s+|basic\s+)?["'`]?([^\s"'`<>,;]{8,}))""")
#: One of these is in every text that ASSIGN or CONTEXT can match.
HINTS = ("pass", "pwd", "secret", "token", "credential", "authorization", "bearer", "key")

KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])[-/.]?(?:0?[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d")
#: What can be read in a sentence: parts in lower, upper or title case, with marks behind
#: them, and no run of letters that can't be spoken.
READABLE = re.compile(r"""(?:(?:[^\W\d_A-Z]{1,20}|[A-Z][^\W\d_A-Z]{1,19}|[A-Z]{1,20})(?:[-/'\u2019.,!?;:)\]*]+|$))+""")
UNSPOKEN = re.compile(r"(?i)[bcdfghjklmnpqrstvwxz]{5}")
#: Longest part whose repetition is looked for.
LONGEST_REPEATED = 8
WORD = re.compile(r"[^\W\d_]{3,}")
#: Longest word looked up; log10 of the guesses for a date, and for one more segment.
LONGEST, DATE_COST, JOINT = 24, math.log10(366 * 200), math.log10(2)


def walk_length(value: str, at: int) -> int:
    """How many characters from ``at`` are neighbours on one keyboard row."""
    for row in KEYBOARD:
        here, end = row.find(value[at]), at + 1
        if here < 0:
            continue
        step = row.find(value[end]) - here if end < len(value) and value[end] in row else 0
        while abs(step) == 1 and end < len(value) and 0 <= here + step < len(row) and value[end] == row[here + step]:
            here, end = here + step, end + 1
        return end - at
    return 1


def repeats(value: str) -> list[tuple[int, int]]:
    """For each place the shortest part that is repeated from there on, and how often it comes; (0, 0) if none."""
    out, n = [(0, 0)] * len(value), len(value)
    for size in range(min(LONGEST_REPEATED, n // 2), 0, -1):
        alike = 0  # places from here on that equal the one ``size`` further
        for i in range(n - size - 1, -1, -1):
            alike = alike + 1 if value[i] == value[i + size] else 0
            if alike >= size:
                out[i] = size, alike // size + 1
    return out


def guess_cost(value: str, words: set[str]) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes."""
    low, n = value.lower(), len(value)
    kinds = [(str.isdigit, 10), (str.islower, 26), (str.isupper, 26)]
    alphabet = sum(size for test, size in kinds if any(map(test, value))) + 33 * any(not c.isalnum() for c in value)
    char, word_cost = math.log10(max(alphabet, 10)), math.log10(len(words) + 1000)
    cost, repeated = [0.0] + [math.inf] * n, repeats(value)
    for i in range(n):
        def reach(end: int, price: float) -> None:
            cost[end] = min(cost[end], cost[i] + price)

        reach(i + 1, char)
        for end in range(i + 3, min(n, i + LONGEST) + 1):
            if low[i:end] in words:
                reach(end, word_cost + JOINT * (1 + (value[i:end] != low[i:end])))
        if (steps := walk_length(low, i)) >= 3:
            reach(i + steps, math.log10(4 * 10 * 2 * steps) + JOINT)
        if found := DATE.match(value, i):
            reach(found.end(), DATE_COST + JOINT)
        size, times = repeated[i]
        if size:
            reach(i + size * times, char * size + math.log10(times) + JOINT)
    return cost[n]


def find_spans(text: str, min_guesses: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, in code points, the end exclusive."""
    low = text.lower()
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if any(h in low for h in HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        taken, words, found = [], None, list(CONTEXT.finditer(text))
        for a, b in sorted((a, b) for _, a, b in spans):
            if taken and a <= taken[-1][1]:
                taken[-1] = taken[-1][0], max(b, taken[-1][1])
            else:
                taken.append((a, b))
        assigned = {m.span(1) for m in found if not {":", "="}.isdisjoint(text[m.end():m.start(1)])}
        for a, b in sorted({m.span(1) for m in found}):
            before = bisect.bisect(taken, a, key=lambda span: span[0]) - 1
            if before >= 0 and taken[before][1] >= b:  # the patterns cover all of it
                continue
            if (a, b) not in assigned and READABLE.fullmatch(text, a, b) and not UNSPOKEN.search(text, a, b):
                continue
            if words is None:
                rest = redact(text, [("guess", *m.span(1)) for m in found], " ")
                words = set(WORD.findall(" ".join([rest, *(m[0] for m in found)]).lower()))
            if guess_cost(text[a:b], words) >= min_guesses:
                spans.append(("guess", a, b))
    order = {"assign": 0, "access": 1, "hex": 2, "guess": 3}
    return sorted(spans, key=lambda s: (s[1], order[s[0]]))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    out, at = [], 0
    for _, start, end in spans:
        if end > at:
            out += [text[at:max(at, start)], mark] if start >= at else []
            at = end
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets", min_guesses: float = 14.0) -> DataFrame:
    """Adds ``out_col``: an array of (kind, start, end) by start."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find_spans(t or "", min_guesses)])

    return docs.withColumn(out_col, spans(text_col))


def redact_secrets(docs: DataFrame, text_col: str = "text", min_guesses: float = 14.0, mark: str = "[secret]") -> DataFrame:
    """Puts ``mark`` in place of every secret; texts without one stay as they are."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, find_spans(t, min_guesses), mark) if t else t)

    return docs.withColumn(text_col, cleaned(text_col))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
