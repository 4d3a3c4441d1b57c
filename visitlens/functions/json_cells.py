"""Decoding the four JSON cells of a visit row into typed flat columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from visitlens.schemas import (
    ADWORDS_LEAVES, BOOLEAN_LEAVES, INTEGER_LEAVES, JSON_COLUMNS, cell_schema, leaf_paths,
)

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _objects(cells: list[str]) -> Column:
    """The cells' structs, NULL unless each text is exactly one JSON object.

    All cells are parsed at once, as the elements of one array that an empty object
    ends: text behind an object breaks the array or changes its length."""
    leaves = T.StructType([field for cell in cells for field in cell_schema(cell)])
    parts = [part for cell in cells for part in (F.col(cell), F.lit(","))]
    return F.from_json(F.concat(F.lit("["), *parts, F.lit("{}]")), T.ArrayType(leaves), _PARSE_OPTIONS)


def _whole(objects: Column, n: int) -> Column:
    """Whether ``n`` cells were parsed as one object each."""
    found = F.size(objects) == n + 1
    for i in range(n):
        found = found & F.get(objects, F.lit(i)).isNotNull()
    return F.coalesce(found, F.lit(False))


def parse_cells(raw: DataFrame) -> DataFrame:
    """Adds the parsed struct of each JSON cell, and that of the ad click within; all are
    NULL when a cell is not exactly one JSON object (cut off, an array, a bare value, text
    behind the object).

    One-row generators keep the optimizer from copying a parse into every place
    that reads it."""
    once = lambda df, **columns: df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
    objects = F.when(_whole(F.col("_objects"), len(JSON_COLUMNS)), F.col("_objects"))
    cells = {parsed_name(c): F.get(F.col("_cells"), F.lit(i)) for i, c in enumerate(JSON_COLUMNS)}
    clicks = T.StructType([T.StructField(n, T.StringType()) for n in ADWORDS_LEAVES])
    click = F.from_json(F.get(F.col("_cells"), F.lit(JSON_COLUMNS.index("trafficSource")))["adwordsClickInfo"], clicks, _PARSE_OPTIONS)
    parsed = once(raw, _objects=_objects(JSON_COLUMNS)).withColumn("_cells", objects).drop("_objects")
    return once(parsed, **cells, **{parsed_name("adwordsClickInfo"): click}).drop("_cells")


def parsed_name(cell: str) -> str:
    return f"_p_{cell}"


def all_cells_ok() -> Column:
    """True when every cell of a row from ``parse_cells`` is a JSON object."""
    return F.col(parsed_name(JSON_COLUMNS[0])).isNotNull()


def first_bad_cell() -> Column:
    """Name of the first cell, in device, geoNetwork, totals, trafficSource order,
    that is not a valid JSON object; NULL when all four are.  Parses the cells one by one."""
    expr = F.lit(None).cast("string")
    for cell in reversed(JSON_COLUMNS):
        expr = F.when(~_whole(_objects([cell]), 1), F.lit(cell)).otherwise(expr)
    return expr


def integer_text(c: Column) -> Column:
    """A whole number written as text (quoted or bare in the JSON); anything else,
    or beyond 64 bits, is NULL."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def boolean_text(c: Column) -> Column:
    """A JSON boolean read as text; anything but true/false is NULL."""
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def leaf_column(name: str, path: list[str]) -> Column:
    """Typed flat column for one leaf of a parsed cell."""
    c = F.col(parsed_name(path[-2])).getField(path[-1])
    if name in INTEGER_LEAVES:
        c = integer_text(c)
    elif name in BOOLEAN_LEAVES:
        c = boolean_text(c)
    return c.alias(name)


def flat_leaf_columns(names: list[str] | None = None) -> list[Column]:
    """Flat leaf columns (all, or the named ones) from the parsed cells."""
    wanted = None if names is None else set(names)
    return [leaf_column(n, p) for n, p in leaf_paths() if wanted is None or n in wanted]
