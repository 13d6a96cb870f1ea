"""Decoding of census codes into labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censoflow.config import LOOKUPS


def decode(code: Column, lookup_name: str) -> Column:
    """Label of a code from a seeded lookup, by exact text equality.

    The lookups are fixed literals of a handful of rows, so the decode is an
    inline map lookup evaluated in generated code: no join, no broadcast and
    no shuffle.  Unknown and NULL codes give NULL, exactly like a left join
    against the lookup table.
    """
    pairs = LOOKUPS[lookup_name]
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))
    return F.when(code.isNotNull(), F.try_element_at(mapping, code))
