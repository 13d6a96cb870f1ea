"""Pieces shared by the SQL statements that state each metric's result."""

from __future__ import annotations


def sql_round(a: str, b: str) -> str:
    """``a / b`` rounded to two decimals, halves away from zero, for
    non-negative values, in exact integer arithmetic; NULL when ``b`` is 0."""
    ua = f"CAST(({a}) * 1000000 AS HUGEINT)"
    ub = f"CAST(NULLIF({b}, 0) * 1000000 AS HUGEINT)"
    return f"CAST(CAST((200 * {ua} + {ub}) // (2 * {ub}) AS DECIMAL(22,0)) * 0.01 AS DECIMAL(20,2))"


def sql_pct(hits: str, rows: str) -> str:
    """``100 * hits / rows`` rounded like :func:`sql_round`."""
    return sql_round(f"100 * ({hits})", rows)
