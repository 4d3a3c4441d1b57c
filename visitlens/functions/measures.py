"""Per-session measures and the parsing of the export's formatted text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue_or_zero(c: Column | str = "totals_transactionRevenue") -> Column:
    """Revenue in millionths, 0 when absent."""
    return F.coalesce(_col(c), F.lit(0).cast("bigint"))


def is_purchase(c: Column | str = "totals_transactionRevenue") -> Column:
    """True when zero-filled revenue is not zero."""
    return revenue_or_zero(c) != 0


def log_revenue(c: Column | str) -> Column:
    """ln(1 + revenue)."""
    return F.log1p(_col(c).cast("double"))


def undo_log(c: Column | str) -> Column:
    return F.expm1(_col(c))


def pageviews_per_hit(pageviews: Column | str, hits: Column | str) -> Column:
    """Page views per hit with absent page views as 0; 0 when hits is 0,
    NULL when hits is absent."""
    pv = F.coalesce(_col(pageviews), F.lit(0)).cast("double")
    h = _col(hits).cast("double")
    return F.when(h == 0, F.lit(0.0)).otherwise(pv / h)


def is_high_hits(hits: Column | str, pageviews: Column | str, threshold: int = 5) -> Column:
    """1 when either count is above the threshold, else 0; NULL never exceeds it."""
    cond = (F.coalesce(_col(hits) > threshold, F.lit(False))) | (F.coalesce(_col(pageviews) > threshold, F.lit(False)))
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def visit_id_from_client_id(c: Column | str) -> Column:
    """Everything after the first '.' of a client id (the tail may hold dots); NULL without one."""
    c = _col(c)
    pos = F.instr(c, ".")
    return F.when(pos > 0, F.substring(c, pos + 1, 1 << 30))


def count_text(c: Column | str) -> Column:
    """'1,024' as 1024; unparsable text is NULL."""
    t = F.regexp_replace(F.trim(_col(c)), ",", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def percent_text(c: Column | str) -> Column:
    """'50.00%' as 50.0; unparsable text is NULL."""
    t = F.regexp_replace(F.trim(_col(c)), "[%,]", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), t.try_cast("double"))


def money_text(c: Column | str) -> Column:
    """'$1,200.50' as 1200.5; unparsable text is NULL."""
    t = F.regexp_replace(F.trim(_col(c)), "[$,]", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"), t.try_cast("double"))


def duration_text(c: Column | str) -> Column:
    """'HH:MM:SS' as seconds; anything else is NULL."""
    t = F.trim(_col(c))
    parts = F.split(t, ":")
    ok = t.rlike(r"^[0-9]+:[0-5]?[0-9]:[0-5]?[0-9]$")
    seconds = (
        F.try_add(F.try_multiply(F.get(parts, 0).try_cast("bigint"), F.lit(3600)),
                  F.get(parts, 1).try_cast("bigint") * 60 + F.get(parts, 2).try_cast("bigint"))
    )
    return F.when(ok, seconds)


def rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
