"""Exact half-away-from-zero rounding of ratios, checked against Python's
decimal arithmetic on random numerators and denominators."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from censoflow.functions.numeric import round_ratio

amounts = st.integers(min_value=0, max_value=10**12).map(lambda n: Decimal(n) / Decimal(10**6))


def expected(a: Decimal, b: Decimal):
    if b == 0:
        return None
    return (a / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if (a / b) >= 0 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(amounts, amounts), min_size=1, max_size=40))
def test_round_ratio_matches_decimal(spark, pairs):
    from decimal import getcontext

    getcontext().prec = 60
    df = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string")
    got = df.select(round_ratio(F.col("a").cast("decimal(28,6)"), F.col("b").cast("decimal(28,6)")).alias("r")).collect()
    for (a, b), row in zip(pairs, got):
        assert row["r"] == expected(a, b), (a, b)
