"""Context-tree weighting over the bytes of a corpus.

Every byte is eight binary decisions.  A decision's context is the path of bits
so far in its byte and the last 0 to ``depth`` bytes.  Each context has a
Krichevsky-Trofimov estimate from its counts, and the estimates of all depths
are mixed with the weights that context-tree weighting gives them on the
training texts.  Contexts that training never had end their path early.

One deeper context comes from the scored text itself: where its last ``OWN`` bytes
were there before, the byte that followed then is expected again, by a
Krichevsky-Trofimov estimate of how often that was right so far in this text.

The tree is built in parts.  All contexts that end in the same two bytes lie in one
part, which grows its levels from the deepest up to depth 2 by itself; what those
add up to makes the two shallowest levels (at most 65,280 and 255 nodes), which every
part then needs to weigh its own nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from visitlens.llm.word_hashes import LOWER, mix

#: Ends each text, and stands before it; no UTF-8 text has this byte.
END = 0xFF
#: Bytes of the context that is looked up in the text itself.
OWN = 12
#: Prior weight of a context's own estimate against those of longer contexts.
STAY = 0.5


def ln_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 6."""
    shift = np.ones_like(x)
    for i in range(6):
        shift = shift * (x + i)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(shift)


def byte_runs(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each byte of each text and at its end, as a number
    with the last byte lowest, and where each text begins among them."""
    gap = bytes([END]) * depth
    data = LOWER[np.frombuffer(gap + gap.join(t + bytes([END]) for t in texts), np.uint8)]
    runs = data[:len(data) - depth].astype(np.uint64)
    for ahead in range(1, depth + 1):  # in place, as these are the largest arrays of a task
        runs <<= np.uint64(8)
        runs |= data[ahead:len(data) - depth + ahead]
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes + depth) - sizes - depth
    keep = np.ones(len(runs), bool)
    for back in range(depth):
        keep[(starts[1:] - 1 - back)] = False
    return runs[keep], np.cumsum(sizes) - sizes


def leaves(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The deepest contexts of all bits of the runs' last bytes, and how often a zero and a one came next."""
    bits, byte = np.arange(8, dtype=np.uint64), (runs & np.uint64(255))[:, None]
    nodes = ((runs >> np.uint64(8)) << np.uint64(8))[:, None] | (np.uint64(1) << bits) | (byte >> (np.uint64(8) - bits))
    keys, at = np.unique(nodes.ravel(), return_inverse=True)
    one, weight = ((byte >> (np.uint64(7) - bits)) & np.uint64(1)).ravel(), np.repeat(counts.astype(float), 8)
    ones = np.bincount(at, weight * one, len(keys))
    return keys, np.bincount(at, weight, len(keys)) - ones, ones


class Level(NamedTuple):
    """Contexts of one depth: their own estimates, its share in their mixture, and the place of their parent."""

    keys: np.ndarray
    estimate: np.ndarray
    share: np.ndarray | float
    parent: np.ndarray


def climb(nodes: tuple, below: np.ndarray | None, depths: range) -> tuple[list[Level], tuple, np.ndarray]:
    """Mixes the levels from the deepest up.  Also returns the next level's contexts and
    their counts, and the logarithm of what their longer contexts make of them."""
    levels = []
    for depth in depths:
        keys, zero, one = nodes
        own = ln_gamma(zero + 0.5) + ln_gamma(one + 0.5) - ln_gamma(zero + one + 1) - np.log(np.pi)
        mixed = own if below is None else np.logaddexp(own + np.log(STAY), below + np.log(1 - STAY))
        parents, up = np.unique(keys & np.uint64((1 << 8 * depth) - 1), return_inverse=True)
        levels.append(Level(keys, (one + 0.5) / (zero + one + 1), 1.0 if below is None else STAY * np.exp(own - mixed), up))
        zero, one, below = (np.bincount(up, part, len(parents)) for part in (zero, one, mixed))
        nodes = parents, zero, one
    return levels, nodes, below


def descend(levels: list[Level], done: np.ndarray, left: np.ndarray) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Probabilities of a one bit at each level, the shallowest first.  ``done`` is what the
    levels above give to each parent's probability, and ``left`` the weight they leave over."""
    known = []
    for level in reversed(levels):
        done, left = done[level.parent], left[level.parent]
        known.append((level.keys, np.clip(done + left * level.estimate, 1e-6, 1 - 1e-6).astype(np.float32)))
        done, left = done + left * level.share * level.estimate, left * (1 - level.share)
    return known, done, left


class TopLevels:
    """The contexts of no byte and of one, from the sums of all parts by context."""

    def __init__(self, keys: np.ndarray, zero: np.ndarray, one: np.ndarray, below: np.ndarray):
        order = np.argsort(keys)
        levels, _, _ = climb((keys[order], zero[order], one[order]), below[order], range(1, -1, -1))
        self.keys = keys[order]
        self.known, self.done, self.left = descend(levels, np.zeros(1), np.ones(1))


def part_sums(runs: np.ndarray, counts: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """What a part adds to the contexts of one byte: their keys, counts of zeros and ones, and mixtures."""
    _, nodes, below = climb(leaves(runs, counts), None, range(depth, 1, -1))
    return *nodes, below


def run_codes(runs: np.ndarray, counts: np.ndarray, depth: int, top: TopLevels) -> np.ndarray:
    """log10 of the probability of each run's last byte after the others, for all runs of a
    part.  A run without a count takes the longest contexts that have one."""
    seen = counts > 0
    levels, (parents, _, _), _ = climb(leaves(runs[seen], counts[seen]), None, range(depth, 1, -1))
    at = np.searchsorted(top.keys, parents)
    known = top.known + descend(levels, top.done[at], top.left[at])[0]
    total, byte, context = np.zeros(len(runs)), runs & np.uint64(255), (runs >> np.uint64(8)) << np.uint64(8)
    for bit in range(8):
        node = context | np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))
        one, open_ = np.full(len(runs), 0.5), np.arange(len(runs))
        for d, (keys, ones) in reversed([*enumerate(known)]):
            if len(keys) and len(open_):
                key = node[open_] & np.uint64((1 << 8 * (d + 1)) - 1)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                hit = keys[at] == key
                one[open_[hit]] = ones[at[hit]]
                open_ = open_[~hit]
        total += np.log10(np.where((byte >> np.uint64(7 - bit)) & np.uint64(1), one, 1 - one))
    return total


class FrequentRuns:
    """Codes of the most frequent runs, in hash tables that each take what found no slot in the one before."""

    def __init__(self, runs: np.ndarray, codes: np.ndarray, depth: int):
        self.depth, self.tables = depth, []
        while len(runs):
            shift = np.uint64(64 - max(10, int(np.ceil(np.log2(2 * len(runs) + 1)))))
            slots = mix(runs + np.uint64(len(self.tables))) >> shift
            slot_run, slot_code = np.full(1 << 64 - int(shift), (1 << 64) - 1, np.uint64), np.zeros(1 << 64 - int(shift), np.float32)
            slot_run[slots] = runs
            kept = slot_run[slots] == runs
            slot_code[slots[kept]] = codes[kept]
            self.tables.append((shift, slot_run, slot_code))
            runs, codes = runs[~kept], codes[~kept]

    def scores(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """log10 of the probability of each text and its end, without its other runs; and of
        those the text, the run, and how far it was expected from the text itself (see ``expect``)."""
        long, starts = byte_runs(texts, 7)
        runs = long & np.uint64((1 << 8 * (self.depth + 1)) - 1)
        code, other = np.zeros(len(runs)), np.arange(len(runs))
        for number, (shift, slot_run, slot_code) in enumerate(self.tables):
            slots = mix(runs[other] + np.uint64(number)) >> shift
            hit = slot_run[slots] == runs[other]
            code[other[hit]] = slot_code[slots[hit]]
            other = other[~hit]
        at, right, trust = repeats(long, starts)
        hint = np.zeros(len(runs), np.float32)
        hint[at] = np.where(right, trust, -trust)
        del long
        code[at] = expect(code[at], hint[at])
        code[other] = 0
        return np.add.reduceat(code, starts), np.searchsorted(starts, other, "right") - 1, runs[other], hint[other]


def expect(code: np.ndarray, hint: np.ndarray) -> np.ndarray:
    """``code`` mixed with what the text itself led to expect: ``hint`` is the trust in it,
    below zero where another byte came, and zero where there was nothing to expect."""
    trust = np.abs(hint).astype(float)
    return np.log10(trust * (hint > 0) + (1 - trust) * 10 ** code)


def repeats(runs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes whose context was in their text before: their places, whether the same
    byte followed the last time, and the estimate of that from earlier places.
    ``runs`` are of eight bytes."""
    text = np.repeat(np.arange(len(starts), dtype=np.uint64), np.diff(np.append(starts, len(runs))))
    context = mix(mix(np.roll(runs, 1) ^ mix(np.roll(runs, OWN - 7))) + text)
    place = np.uint64((1 << len(runs).bit_length()) - 1)
    ordered = np.sort(context & ~place | np.arange(len(runs), dtype=np.uint64))
    again = np.flatnonzero((ordered[1:] ^ ordered[:-1]) <= place)
    last, at = ((ordered[again + i] & place).astype(np.int64) for i in (0, 1))
    order = np.argsort(at)
    last, at = last[order], at[order]
    right = (runs[at] ^ runs[last]) & np.uint64(255) == 0
    hits, first = np.concatenate(([0], np.cumsum(right))), np.searchsorted(at, starts)[text[at].astype(np.int64)]
    seen = np.arange(len(at))
    return at, right, (hits[seen] - hits[first] + 0.5) / (seen - first + 1)


def stretches(texts: Iterator[tuple[bool, bytes]], size: int) -> Iterator[list[tuple[bool, bytes]]]:
    """Neighbouring texts, each with its flag, of about ``size`` bytes together."""
    held, total = [], 0
    for flag, text in texts:
        held.append((flag, text))
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held
