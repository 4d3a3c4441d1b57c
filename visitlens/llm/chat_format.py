"""Repairs the roles of conversations at least cost and renders them for training.

A legal conversation may begin with a system turn, then user and assistant take
turns, the user first.  Turns that don't fit are merged with the one before,
given another role, or preceded by an empty turn; dynamic programming over the
role of the last turn finds the cheapest repair of the whole conversation.

Long conversations are cut into segments by turn number.  Each segment is
summed up as the cheapest cost from every role before it to every role at its
end; these small tables are chained to fix where each segment begins and ends,
and then all segments are repaired and rendered on their own.  Concatenated in
order, the parts of a conversation are its rendered text.

Turns are ordered by number (null first), then role and text, and exact repeats
of a turn count once.  A null or unknown role may take any role at the price of
a relabel; a null text is empty.  Rows without a conversation identifier form one
conversation.  An empty table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.storage import stored

ROLES = ("system", "user", "assistant")
#: Before the first turn; the other states are the role of the last turn.
START = 3
#: Turns to insert so that a role (second) may follow a state (first).
MISSING = {(3, 0): (), (3, 1): (), (3, 2): (1,), (0, 1): (), (0, 2): (1,), (1, 2): (), (2, 1): (), (1, 1): (2,), (2, 2): (1,)}
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0


def moves(role: str | None) -> list[tuple[int, int, float, str, tuple[int, ...]]]:
    """(state before, after, cost, action, inserted turns) for a turn of this role."""
    out = []
    for now, name in enumerate(ROLES):
        price = 0.0 if role == name else RELABEL
        if now != START:
            out.append((now, now, price + MERGE, "merge", ()))
        out += [(before, now, price + INSERT * len(gap), "turn", gap) for (before, after), gap in MISSING.items() if after == now]
    return out


MOVES = {role: moves(role) for role in (*ROLES, None)}


def cheapest(roles: list[str | None], before: int) -> tuple[list[float], list[list[tuple | None]]]:
    """Cost of ending in each state, and the move into each state at each turn."""
    cost, steps = [0.0 if s == before else math.inf for s in range(4)], []
    for role in roles:
        new, best = [math.inf] * 4, [None] * 4
        for move in MOVES.get(role, MOVES[None]):
            total = cost[move[0]] + move[2]
            if total < new[move[1]]:
                new[move[1]], best[move[1]] = total, move
        cost = new
        steps.append(best)
    return cost, steps


def chain(tables: list[list[list[float]]]) -> list[tuple[int, int]]:
    """State before and after each segment on the cheapest way through all."""
    cost, steps = [math.inf] * 3 + [0.0], []
    for table in tables:
        ways = [min((cost[a] + table[a][b], a) for a in range(4)) for b in range(4)]
        cost = [w[0] for w in ways]
        steps.append([w[1] for w in ways])
    at, out = min(range(4), key=cost.__getitem__), []
    for step in reversed(steps):
        out.append((step[at], at))
        at = step[at]
    return out[::-1]


def render(turns: list[dict], before: int, after: int, last: bool) -> tuple[str, float, list[str]]:
    """Text, cost and actions of a repaired segment."""
    cost, steps = cheapest([t["role"] for t in turns], before)
    path, at = [], after
    for best in reversed(steps):
        path.append(best[at])
        at = best[at][0]
    out, actions = [], []
    for turn, (state, role, _, action, gap) in zip(turns, reversed(path)):
        if action == "merge":
            out.append("\n")
        for i, name in enumerate([*gap, role] if action == "turn" else []):
            out.append(("<|im_end|>\n" if state != START or i else "") + f"<|im_start|>{ROLES[name]}\n")
        out.append((turn["text"] or "").replace("<|im_", "<| im_"))  # a text can't begin or end a turn
        actions.append(action + "+empty" * len(gap) + ("" if turn["role"] == ROLES[role] else f">{ROLES[role]}"))
    return "".join(out) + "<|im_end|>\n" * last, cost[after], actions


def format_chats(conversations: DataFrame, segment: int = 256, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per part of a conversation (``conv_col``, ``part`` from 0 in order):
    ``n_turns``, ``repair_cost``, the ``actions`` taken for each turn, and ``rendered``."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    place = F.coalesce(F.floor(F.col(turn_col) / segment), F.lit(-(1 << 62))).cast("long")
    parts = stored(conversations.select(F.col(conv_col).alias("conv"), place.alias("place"), turn.alias("turn")).groupBy("conv", "place").agg(
        F.array_sort(F.collect_set("turn")).alias("turns")), "chat-parts")

    @F.pandas_udf("array<array<double>>")
    def costs(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: [cheapest(list(r), before)[0] for before in range(4)])

    @F.pandas_udf("array<struct<before: int, after: int>>")
    def states(tables: pd.Series) -> pd.Series:
        return tables.map(lambda t: [{"before": a, "after": b} for a, b in chain([[list(row) for row in x] for x in t])])

    @F.pandas_udf("rendered string, repair_cost double, actions array<string>")
    def text(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for turns, before, after, last in parts:
            yield pd.DataFrame([render(list(t), a, b, end) for t, a, b, end in zip(turns, before, after, last)], columns=["rendered", "repair_cost", "actions"])

    tables = parts.select("conv", "place", costs("turns.role").alias("costs"))
    ways = tables.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("place", "costs"))).alias("parts"))
    ways = ways.select("conv", "parts.place", states("parts.costs").alias("way"))
    ways = ways.select(F.col("conv").alias("c"), F.size("place").alias("n"), F.posexplode(F.arrays_zip("place", "way")).alias("part", "x"))
    joined = parts.join(ways, F.col("conv").eqNullSafe(F.col("c")) & (F.col("place") == F.col("x.place")))
    done = joined.select("conv", "part", F.size("turns").alias("n_turns"), text("turns", "x.way.before", "x.way.after", F.col("part") == F.col("n") - 1).alias("out"))
    return done.select(F.col("conv").alias(conv_col), "part", "n_turns", "out.repair_cost", "out.actions", "out.rendered")
