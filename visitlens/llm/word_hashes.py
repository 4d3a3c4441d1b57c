"""64-bit hashes of the words of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that separate words, and the lower case of A-Z.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Random odd base of a polynomial hash modulo 2**64, its inverse, and a value for each byte.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the base and its inverse, as many as the longest chunk needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(n + 1, base)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


POWERS = Powers()


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word in UTF-8 ``data``, lower-casing A-Z."""
    gap = SPACE[data]
    edge = np.diff(np.concatenate(([True], gap, [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = POWERS.upto(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[LOWER[data]] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts


def chunks(texts: list[str | None], size: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, end, word hashes, word offset of each text and the end) of runs
    of texts of about ``size`` bytes; a longer text is a run of its own."""
    data, at, held = [], 0, 0
    for i, text in enumerate(texts, 1):
        data.append((text or "").encode())
        held += len(data[-1]) + 1
        if held >= size or i == len(texts):
            hashes, starts = hash_words(np.frombuffer(b"\n".join(data) + b"\n", np.uint8))
            first = np.cumsum([0, *[len(d) + 1 for d in data]])
            yield at, i, hashes, np.searchsorted(starts, first)
            data, at, held = [], i, 0


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; fewer words make one run."""
    k = min(k, len(hashes))
    if not k:
        return hashes
    out = np.full(len(hashes) - k + 1, k, np.uint64)
    for i in range(k):
        out = out * BASE + hashes[i:len(hashes) - k + 1 + i]
    return mix(out)
