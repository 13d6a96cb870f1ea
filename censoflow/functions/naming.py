"""Column expressions over file and column names.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not Unicode letters, digits or underscore.
_NON_WORD = r"[^\p{L}\p{Nd}_]+"


def snake_case(c: Column) -> Column:
    """Trim, lower-case, turn each run of non-word characters into ``_``,
    collapse repeated ``_`` and strip them from both ends.  Accents are kept
    and camel case is not split."""
    lowered = F.lower(F.trim(c))
    replaced = F.regexp_replace(lowered, _NON_WORD, "_")
    collapsed = F.regexp_replace(replaced, "_+", "_")
    return F.regexp_replace(collapsed, "^_|_$", "")


def base_name(path: Column) -> Column:
    """Last non-empty ``/`` component of a path."""
    return F.regexp_extract(path, r"([^/]+)/*$", 1)


def table_from_member(name: Column) -> Column:
    """Table name of an archive member: drop a leading ``tabela_`` and a
    trailing ``_YYYY.csv`` (any case), then lower-case.  A name without the
    year keeps its extension, so ``Tabela_Escola.csv`` gives ``escola.csv``."""
    return F.lower(F.regexp_replace(name, r"(?i)^tabela_|_\d{4}\.csv$", ""))


def match_key(name: Column) -> Column:
    """Upper-cased member name with ``_YYYY`` removed just before ``.csv``."""
    return F.upper(F.regexp_replace(name, r"(?i)_\d{4}(?=\.csv$)", ""))


_LANDING_NAME = r"(?i)^(.*?)_(\d+)\.csv$"


def landing_table(name: Column) -> Column:
    """Table part of a ``<table>_<digits>.csv`` landing name, lower-cased; NULL if it does not parse."""
    return F.when(name.rlike(_LANDING_NAME), F.lower(F.regexp_extract(name, _LANDING_NAME, 1)))


def landing_stamp(name: Column) -> Column:
    """Stamp part of a ``<table>_<digits>.csv`` landing name as a bigint; NULL if it does not parse."""
    return F.when(name.rlike(_LANDING_NAME), F.regexp_extract(name, _LANDING_NAME, 2).try_cast("bigint"))


def landing_path(dataset: str, table: Column, year: Column, stamp: Column) -> Column:
    """``landing/<dataset>/<table>/<year>/<table>_<stamp>.csv``."""
    return F.concat(
        F.lit(f"landing/{dataset}/"), table, F.lit("/"), year, F.lit("/"), table, F.lit("_"), stamp.cast("string"), F.lit(".csv")
    )
