"""Numeric expressions for text measures, flags and exactly rounded ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are counts written as text; six decimals keep fractional input exact.
MEASURE_TYPE = "decimal(28,6)"
SUM_TYPE = "decimal(38,6)"
RATIO_TYPE = "decimal(20,2)"


def text_to_number(c: Column) -> Column:
    """Strict cast of a text measure.  NULL stays NULL; malformed or empty
    text raises at execution time (ANSI cast)."""
    return c.cast(MEASURE_TYPE)


def _to_units(c: Column) -> Column:
    """A decimal with at most six fractional digits as an exact integer of millionths."""
    return (c.cast(SUM_TYPE) * F.lit(1_000_000)).cast("decimal(38,0)")


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to two decimals, halves away from zero.

    Computed in integers as ``(200 * |a| + |b|) div (2 * |b|)`` hundredths, so
    neither a binary double nor a twice-rounded decimal quotient can move a
    tie.  NULL when either side is NULL or the denominator is zero.
    """
    a = _to_units(numerator)
    b = _to_units(denominator)
    n = (F.lit(200) * F.abs(a) + F.abs(b)).cast("decimal(38,0)")
    d = (F.lit(2) * F.abs(b)).cast("decimal(38,0)")
    # Integer division without a rounded intermediate quotient: remove the
    # remainder first, so the decimal division below is exact.
    whole = ((n - n % d) / d).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -whole).otherwise(whole)
    value = (signed * F.lit(Decimal("0.01"))).cast(RATIO_TYPE)
    return F.when(b != 0, value)


def percent_of_rows(hits: Column, rows: Column) -> Column:
    """``100 * hits / rows`` rounded to two decimals, halves away from zero."""
    return round_ratio(hits.cast(SUM_TYPE) * F.lit(100), rows.cast(SUM_TYPE))
