"""Finding every JSON leaf path of the visit cells, with its value type.

Each cell is read as a map from key to variant, so a leaf keeps its JSON type
(a quoted number stays a string).  Objects are opened within the row, so one
scan counts every (path, type) pair, and rare keys are found however few rows
hold them.  Only if an object is left then do deeper levels take another scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from visitlens.runtime import materialize
from visitlens.schemas import JSON_COLUMNS

_KV = "map<string,variant>"


def _type_name(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (
        F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "number")
        .otherwise(F.lower(F.regexp_extract(t, r"^([A-Z]+)", 1)))
    )


def _is_object(leaf: Column) -> Column:
    return F.schema_of_variant(leaf["v"]).startswith("OBJECT")


def _members(prefix: Column, members: Column) -> Column:
    """(path, v) of each entry of a map from key to variant."""
    return F.transform(F.map_entries(members), lambda m: F.struct(F.concat(prefix, F.lit("_"), m["key"]).alias("path"), m["value"].alias("v")))


def _opened(leaf: Column) -> Column:
    """The members of an object, or the leaf itself."""
    return F.when(_is_object(leaf), _members(leaf["path"], F.variant_get(leaf["v"], "$", _KV))).otherwise(F.array(leaf))


def leaf_observations(rows: DataFrame, cells: list[str], levels: int) -> DataFrame:
    """(split, path, value_type) for every non-null leaf of every row; what lies
    deeper than ``levels`` levels in a cell's members is one leaf of type 'object'.

    ``rows`` needs a ``split`` column and the JSON text cells.
    """
    leaves = F.flatten(F.array_compact(F.array(*[_members(F.lit(cell), F.from_json(F.col(cell), _KV)) for cell in cells])))
    for _ in range(levels):
        leaves = F.flatten(F.transform(leaves, _opened))
    found = rows.select("split", F.inline(leaves)).where(~F.is_variant_null("v"))
    return found.select("split", "path", _type_name(F.col("v")).alias("value_type"))


def discover_json_schema(rows: DataFrame, cells: list[str] = JSON_COLUMNS) -> DataFrame:
    """One row per (split, path): its value type ('mixed' when rows disagree) and
    how many rows hold a non-null value there."""
    levels, left = 0, True
    while left:
        levels += 1
        per_type = materialize(leaf_observations(rows, cells, levels).groupBy("split", "path", "value_type").agg(F.count(F.lit(1)).alias("n")))
        left = not per_type.where(F.col("value_type") == "object").isEmpty()
    return per_type.groupBy("split", "path").agg(
        F.when(F.count(F.lit(1)) > 1, F.lit("mixed")).otherwise(F.first("value_type")).alias("value_type"),
        F.sum("n").alias("rows_present"),
    )
