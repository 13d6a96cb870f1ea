"""Census configuration: lookups, member selection rules and the column mapping."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Name of the dataset folder under raw/ and landing/.
DATASET = "censo_escolar"

# Archive folder that holds the data tables, compared lower-cased.
DATA_DIR = "dados"

# Comma-separated keywords naming the archive members to land.
DEFAULT_KEYWORDS = "TABELA_ESCOLA,tabela_turma,Tabela_Matricula,Tabela_Docente_2025"

# The census started publishing microdata in this year; earlier years are rejected.
MIN_YEAR = 1995

# Seed rows of the two code lookups: (code, label), as published by the census.
DEPENDENCIA_ADMINISTRATIVA = (
    ("1", "federal"),
    ("2", "estadual"),
    ("3", "municipal"),
    ("4", "privada"),
)
LOCALIZACAO = (
    ("1", "urbana"),
    ("2", "rural"),
)
LOOKUPS = {
    "dependencia_administrativa": DEPENDENCIA_ADMINISTRATIVA,
    "localizacao": LOCALIZACAO,
}

# The six infrastructure flags of the school table: (output suffix, staging column).
INFRASTRUCTURE_FLAGS = (
    ("internet", "in_internet"),
    ("biblioteca", "in_biblioteca"),
    ("laboratorio_informatica", "in_laboratorio_informatica"),
    ("laboratorio_ciencias", "in_laboratorio_ciencias"),
    ("agua_potavel", "in_agua_potavel"),
    ("energia_rede_publica", "in_energia_rede_publica"),
)

# Column of every staging table that carries the census year.
YEAR_COLUMN = "nu_ano_censo"
SCHOOL_COLUMN = "co_entidade"


def validate_year(year: int | str) -> int:
    """Return the year as an int, rejecting years before the first census release."""
    value = int(year)
    if value < MIN_YEAR:
        raise ValueError(f"census year {value} is before {MIN_YEAR}")
    return value


@dataclass(frozen=True)
class TableMapping:
    """How one staging table projects into one model table."""

    source_table: str
    target_table: str
    year_column: str
    columns: tuple[tuple[str, str], ...]  # (source column, target column) in target order

    @property
    def target_year_column(self) -> str:
        for src, dst in self.columns:
            if src == self.year_column:
                return dst
        raise KeyError(f"year column {self.year_column} is not mapped for {self.source_table}")

    @property
    def key_column(self) -> str:
        return surrogate_key_name(self.target_table)

    @property
    def target_columns(self) -> list[str]:
        return [dst for _, dst in self.columns]


def surrogate_key_name(target_table: str) -> str:
    """``sk_`` plus the table name without a leading ``dim_`` or ``fato_``."""
    return "sk_" + re.sub(r"^(dim_|fato_)", "", target_table)


# The shipped staging-to-model mapping, in mapping order.
DEFAULT_MAPPINGS = (
    TableMapping(
        "escola",
        "dim_escola",
        "nu_ano_censo",
        (
            ("nu_ano_censo", "ano_censo"),
            ("co_entidade", "id_escola"),
            ("no_entidade", "nome_escola"),
            ("sg_uf", "sigla_uf"),
            ("co_municipio", "id_municipio"),
            ("no_municipio", "nome_municipio"),
            ("tp_dependencia", "id_dependencia_administrativa"),
            ("tp_localizacao", "id_localizacao"),
            ("in_internet", "possui_internet"),
            ("in_biblioteca", "possui_biblioteca"),
            ("in_laboratorio_informatica", "possui_laboratorio_informatica"),
            ("in_laboratorio_ciencias", "possui_laboratorio_ciencias"),
            ("in_agua_potavel", "possui_agua_potavel"),
            ("in_energia_rede_publica", "possui_energia_rede_publica"),
        ),
    ),
    TableMapping("docente", "dim_docente", "nu_ano_censo", (("nu_ano_censo", "ano_censo"), ("co_entidade", "id_escola"))),
    TableMapping(
        "turma",
        "dim_turma",
        "nu_ano_censo",
        (("nu_ano_censo", "ano_censo"), ("co_entidade", "id_escola"), ("qt_tur_bas", "quantidade_turmas")),
    ),
    TableMapping(
        "matricula",
        "fato_matricula",
        "nu_ano_censo",
        (("nu_ano_censo", "ano_censo"), ("co_entidade", "id_escola"), ("qt_mat_bas", "quantidade_matriculas")),
    ),
)


def mappings_from_table(column_mappings: DataFrame) -> tuple[TableMapping, ...]:
    """Build mappings from a ``column_mappings`` table.

    The table is configuration (one row per mapped column), so it is read on
    the driver.  Sources keep their first-seen order by smallest position;
    columns are ordered by ``position``.  Repeated rows are copies.
    """
    rows = (
        column_mappings.select("source_table", "target_table", "year_column", "position", "source_column", "target_column")
        .dropDuplicates(["source_table", "position"])
        .collect()
    )
    by_source: dict[str, list] = {}
    for r in rows:
        by_source.setdefault(r["source_table"], []).append(r)
    order = ["escola", "docente", "turma", "matricula"]
    sources = sorted(by_source, key=lambda s: (order.index(s) if s in order else len(order), s))
    result = []
    for s in sources:
        cols = sorted(by_source[s], key=lambda r: r["position"])
        result.append(
            TableMapping(
                s,
                cols[0]["target_table"],
                cols[0]["year_column"],
                tuple((r["source_column"], r["target_column"]) for r in cols),
            )
        )
    return tuple(result)
