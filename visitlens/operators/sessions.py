"""From raw visit rows to valid, de-duplicated, flat sessions.

A raw row is valid when all four JSON cells parse as JSON objects.  Exact
repeat rows count once.  Repeats are found by grouping on the eight scalar
columns exactly plus a 128-bit fingerprint of the four JSON texts, so the
de-duplication shuffle moves narrow rows instead of the raw JSON (which is most
of a row's bytes).  Two different rows are merged only if they agree on every
scalar column and on both 64-bit hashes of their JSON text;
``exact=True`` groups on the raw text itself instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from visitlens.functions.json_cells import (
    all_cells_ok, first_bad_cell, flat_leaf_columns, parse_cells,
)
from visitlens.schemas import FLAT_COLUMNS, JSON_COLUMNS, SCALAR_COLUMNS

_FP = ["_fp_a", "_fp_b"]
#: Two hashes of the whole raw row: they find a flat session again among the raw rows.
ROW_ID = ["row_a", "row_b"]
#: Rows that one task sorts in a large table, if they are narrow.
TASK_ROWS = 500_000
#: Flat rows among which one task looks for repeats.  It holds them up to three times, at about 700 bytes each: twice to compare and once to write them.
FLAT_TASK_ROWS = 100_000


def json_fingerprint() -> list[Column]:
    """Two independent 64-bit hashes of the four JSON texts."""
    cells = [F.col(c) for c in JSON_COLUMNS]
    return [F.xxhash64(*cells).alias(_FP[0]), F.xxhash64(F.lit("\u0001fp"), *cells).alias(_FP[1])]


def row_ids() -> list[Column]:
    return [F.xxhash64(F.lit(name), *SCALAR_COLUMNS, *_FP).alias(name) for name in ROW_ID]


def flatten_valid(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Valid raw rows as flat typed columns, repeats still present.

    The flat table has the scalar columns followed by one column per JSON leaf,
    named by its path joined with '_'.
    """
    parsed = parse_cells(raw).where(all_cells_ok())
    extra = [F.col(c) for c in JSON_COLUMNS] if keep_raw else []
    return parsed.select(*[F.col(c) for c in SCALAR_COLUMNS], *flat_leaf_columns(), *json_fingerprint(), *extra)


def valid_sessions(raw: DataFrame, exact: bool = False, keep_raw: bool = False, row_id: bool = False) -> DataFrame:
    """Distinct valid rows of a raw visit table, flattened.

    Rows that share a sessionId on different dates are different rows and all
    stay.  Columns: the flat sessions columns (see ``schemas.FLAT_COLUMNS``),
    followed by ``ROW_ID`` when ``row_id`` is set, and by the four raw JSON cells
    when ``keep_raw`` is set (for orders defined on the raw row).
    """
    flat = flatten_valid(raw, keep_raw=exact or keep_raw)
    parts = -(-raw.count() // FLAT_TASK_ROWS)
    # A given number of tasks stays as it is; a small table is dealt out by the session's settings.
    many = [max(parts, raw.sparkSession.sparkContext.defaultParallelism)] if parts > 1 else []
    # Repeats agree in every column.  They meet first and are dropped then, so no task sorts or holds more than its share.
    once = flat.repartition(*many, *SCALAR_COLUMNS, *_FP).distinct()
    return once.select(*FLAT_COLUMNS, *(row_ids() if row_id else []), *(JSON_COLUMNS if keep_raw else []))


def with_split(df: DataFrame, split: str) -> DataFrame:
    return df.select(F.lit(split).alias("split"), *df.columns)


def malformed_rows(raw: DataFrame, split: str) -> DataFrame:
    """Every raw row (repeats included) with a cell that is not a JSON object,
    naming the first failing cell."""
    parsed = parse_cells(raw)
    return parsed.where(~all_cells_ok()).select(
        F.lit(split).alias("split"), "sessionId", "date", first_bad_cell().alias("bad_cell")
    )


def quarantine(raw: DataFrame, split: str) -> DataFrame:
    """Invalid raw rows with all their raw cells and the reason, for a quarantine table."""
    parsed = parse_cells(raw)
    return parsed.where(~all_cells_ok()).select(
        F.lit(split).alias("split"),
        *raw.columns,
        F.concat(F.lit("invalid JSON object in "), first_bad_cell()).alias("reason"),
    )
