"""DuckDB text shared by the reference SQL of the queries.

``valid_sessions_cte(table, name)`` defines the distinct valid flat sessions of
one raw visit table as a common table expression, with the same column names
and types as the Spark flat sessions table.
"""

from __future__ import annotations

from visitlens.schemas import BOOLEAN_LEAVES, INTEGER_LEAVES, JSON_COLUMNS, SCALAR_COLUMNS, leaf_paths


def _leaf_sql(name: str, path: list[str]) -> str:
    text = f"(CASE WHEN json_valid({path[0]}) THEN json_extract_string({path[0]}, '$.{'.'.join(path[1:])}') END)"
    if name in INTEGER_LEAVES:
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]{{1,18}}') THEN CAST({text} AS BIGINT) END AS {name}"
    if name in BOOLEAN_LEAVES:
        return f"CASE {text} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS {name}"
    return f"{text} AS {name}"


def _object_check(cell: str) -> str:
    return f"(CASE WHEN json_valid({cell}) THEN json_type({cell}) = 'OBJECT' ELSE FALSE END)"


ALL_CELLS_OK = " AND ".join(_object_check(c) for c in JSON_COLUMNS)


def valid_sessions_cte(table: str, name: str = "s") -> str:
    leaves = ",\n    ".join(_leaf_sql(n, p) for n, p in leaf_paths())
    return f"""{name}_raw AS (SELECT DISTINCT * FROM {table}),
{name} AS (
  SELECT {', '.join(SCALAR_COLUMNS)},
    {leaves}
  FROM {name}_raw
  WHERE {ALL_CELLS_OK}
)"""


TRAIN = "WITH " + valid_sessions_cte("sessions_train") + "\n"
