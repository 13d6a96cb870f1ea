"""Aggregation building blocks over the text staging tables.

Every helper pre-aggregates on the natural key before any join, so repeated
rows or a hot key collapse in the map-side partial aggregate instead of
fanning out through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censoflow.config import SCHOOL_COLUMN, YEAR_COLUMN
from censoflow.functions.numeric import SUM_TYPE, text_to_number

NATURAL_KEY = [YEAR_COLUMN, SCHOOL_COLUMN]


def measure_totals(fact: DataFrame, measure: str, alias: str = "total") -> DataFrame:
    """One row per ``(nu_ano_censo, co_entidade)`` of a fact table with the
    sum of a text measure (NULLs skipped, NULL when all are NULL) and the
    number of fact rows."""
    return fact.groupBy(*NATURAL_KEY).agg(
        F.sum(text_to_number(F.col(measure))).cast(SUM_TYPE).alias(alias),
        F.count(F.lit(1)).alias(alias + "_rows"),
    )


def school_copies(escola: DataFrame, dims: dict[str, Column]) -> DataFrame:
    """One row per natural key and dimension values, with how many escola
    rows carry them.  A fact row pairs with each of those copies."""
    cols = [F.col(c) for c in NATURAL_KEY] + [expr.alias(name) for name, expr in dims.items()]
    return escola.select(*cols).groupBy(*NATURAL_KEY, *dims).agg(F.count(F.lit(1)).alias("copies"))


def paired_totals(fact: DataFrame, measure: str, escola: DataFrame, dims: dict[str, Column], alias: str) -> DataFrame:
    """Inner pairing of fact rows with escola rows of the same school and
    year, reduced before the join.

    The sum over all pairs of a fact measure equals, per natural key, the
    fact total times the number of matching escola copies; the output holds
    that product per natural key and dimension values.  Orphan facts drop
    out, as with an inner join.
    """
    totals = measure_totals(fact, measure, "_t")
    copies = school_copies(escola, dims)
    joined = totals.join(copies, NATURAL_KEY, "inner")
    return joined.select(
        *NATURAL_KEY,
        *dims,
        (F.col("_t") * F.col("copies")).cast(SUM_TYPE).alias(alias),
    )


def sum_measure(c: str) -> Column:
    """Sum of an already numeric measure, typed as the published sums."""
    return F.sum(F.col(c)).cast(SUM_TYPE)


def paired_measures(fact: DataFrame, measures: dict[str, str], escola: DataFrame, dims: dict[str, Column]) -> DataFrame:
    """:func:`paired_totals` for several measures of one fact at once: one
    pre-aggregation of the fact, one join."""
    totals = fact.groupBy(*NATURAL_KEY).agg(
        *[F.sum(text_to_number(F.col(src))).cast(SUM_TYPE).alias(f"_t_{alias}") for alias, src in measures.items()]
    )
    joined = totals.join(school_copies(escola, dims), NATURAL_KEY, "inner")
    return joined.select(
        *NATURAL_KEY,
        *dims,
        *[(F.col(f"_t_{alias}") * F.col("copies")).cast(SUM_TYPE).alias(alias) for alias in measures],
    )
