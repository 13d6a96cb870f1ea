"""Data-quality reports over the text staging tables.

These surface what the metric views silently absorb: repeated natural keys,
facts of unknown schools, schools without facts, codes the lookups cannot
decode, and per-column profiles.  Every report aggregates before it joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.config import INFRASTRUCTURE_FLAGS, LOOKUPS, SCHOOL_COLUMN, YEAR_COLUMN
from censoflow.operators.keys import natural_key_violations as key_violations

NATURAL_KEY = [YEAR_COLUMN, SCHOOL_COLUMN]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def natural_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """School-year keys held by more than one row of each given table."""
    return _union(
        [
            key_violations(df, NATURAL_KEY).select(
                F.lit(name).alias("table_name"), YEAR_COLUMN, SCHOOL_COLUMN, "copies", "distinct_versions"
            )
            for name, df in tables.items()
        ]
    )


def orphan_fact_report(escola: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose school has no escola row of the same year.

    Each fact is first reduced to one row per school-year with its row
    count, so the anti join compares keys, not raw rows."""
    known = escola.select(*NATURAL_KEY).distinct()
    frames = []
    for name, fact in facts.items():
        per_key = fact.groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("_n"))
        orphans = per_key.join(known, NATURAL_KEY, "left_anti")
        frames.append(
            orphans.groupBy(YEAR_COLUMN).agg(
                F.sum("_n").cast("bigint").alias("orphan_rows"),
                F.count(SCHOOL_COLUMN).alias("orphan_schools"),
            ).select(F.lit(name).alias("table_name"), YEAR_COLUMN, "orphan_rows", "orphan_schools")
        )
    return _union(frames)


def schools_missing_facts(escola: DataFrame, turma: DataFrame, matricula: DataFrame) -> DataFrame:
    """Per year and state, schools with no class row and with no enrolment row."""
    schools = escola.select(YEAR_COLUMN, SCHOOL_COLUMN, "sg_uf").distinct()
    has_t = turma.select(*NATURAL_KEY).distinct().withColumn("_t", F.lit(True))
    has_m = matricula.select(*NATURAL_KEY).distinct().withColumn("_m", F.lit(True))
    flagged = schools.join(has_t, NATURAL_KEY, "left").join(has_m, NATURAL_KEY, "left")
    return flagged.groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), F.col("sg_uf").alias("sigla_uf")).agg(
        F.count_distinct(SCHOOL_COLUMN).alias("quantidade_escolas"),
        F.count_distinct(F.when(F.col("_t").isNull(), F.col(SCHOOL_COLUMN))).alias("sem_turma"),
        F.count_distinct(F.when(F.col("_m").isNull(), F.col(SCHOOL_COLUMN))).alias("sem_matricula"),
    )


_CODE_COLUMNS = {"tp_dependencia": "dependencia_administrativa", "tp_localizacao": "localizacao"}


def unknown_code_report(escola: DataFrame) -> DataFrame:
    """Code values the seeded lookups cannot decode (NULL included), with
    their row and distinct-school counts."""
    frames = []
    for column, lookup in _CODE_COLUMNS.items():
        known = [code for code, _ in LOOKUPS[lookup]]
        unknown = escola.where(F.col(column).isNull() | ~F.col(column).isin(known))
        frames.append(
            unknown.groupBy(F.col(column).alias("value")).agg(
                F.count(F.lit(1)).alias("rows"), F.count_distinct(SCHOOL_COLUMN).alias("schools")
            ).select(F.lit(column).alias("column_name"), "value", "rows", "schools")
        )
    return _union(frames)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of one text table: rows, NULLs, empty strings, distinct
    values and longest value.

    The table is unpivoted to (column, value) and reduced per distinct value
    first; repeated values collapse map-side before the per-column merge.
    """
    cols = df.columns
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == F.lit(""), F.col("_n"))), F.lit(0)).cast("bigint").alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    ).select(F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "empty_count", "distinct_count", "max_length")


def staging_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`column_profile` of every given table."""
    return _union([column_profile(name, df) for name, df in tables.items()])


def staging_rows_by_year(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct schools per staging table and census year."""
    return _union(
        [
            df.groupBy(YEAR_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(SCHOOL_COLUMN).alias("schools"))
            .select(F.lit(name).alias("table_name"), YEAR_COLUMN, "rows", "schools")
            for name, df in tables.items()
        ]
    )


# --- strict typing of the school table --------------------------------------

_DIGITS = r"^[0-9]+\z"
_REQUIRED_DIGITS = ("nu_ano_censo", "co_entidade")
_OPTIONAL_DIGITS = ("tp_dependencia", "tp_localizacao", "qt_salas_utilizadas")
_CASTS = {
    "nu_ano_censo": "int",
    "co_entidade": "bigint",
    "tp_dependencia": "int",
    "tp_localizacao": "int",
    "qt_salas_utilizadas": "int",
}


def _failing_column(escola: DataFrame):
    """Name of the first column that does not parse, NULL for a clean row."""
    checks = []
    for c in _REQUIRED_DIGITS:
        ok = F.col(c).isNotNull() & F.col(c).rlike(_DIGITS) & F.col(c).try_cast(_CASTS[c]).isNotNull()
        checks.append((c, ok))
    for c in _OPTIONAL_DIGITS:
        ok = F.col(c).isNull() | (F.col(c).rlike(_DIGITS) & F.col(c).try_cast(_CASTS[c]).isNotNull())
        checks.append((c, ok))
    for _, c in INFRASTRUCTURE_FLAGS:
        checks.append((c, F.col(c).isNull() | F.col(c).isin("0", "1")))
    expr = F.lit(None).cast("string")
    for c, ok in reversed(checks):
        expr = F.when(~ok, F.lit(c)).otherwise(expr)
    return expr


def split_typed_schools(escola: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strictly typed clean school rows, and the unclean rows unchanged with
    the first failing column (``failed_column``)."""
    tagged = escola.withColumn("failed_column", _failing_column(escola))
    clean = tagged.where(F.col("failed_column").isNull())
    typed = clean.select(
        F.col("nu_ano_censo").cast("int").alias("ano_censo"),
        F.col("co_entidade").cast("bigint").alias("id_escola"),
        F.col("sg_uf").alias("sigla_uf"),
        F.col("tp_dependencia").cast("int").alias("id_dependencia_administrativa"),
        F.col("tp_localizacao").cast("int").alias("id_localizacao"),
        *[(F.col(src) == F.lit("1")).alias(f"possui_{name}") for name, src in INFRASTRUCTURE_FLAGS],
        F.col("qt_salas_utilizadas").cast("int").alias("qt_salas_utilizadas"),
    )
    quarantine = tagged.where(F.col("failed_column").isNotNull())
    return typed, quarantine


def type_staging_columns(escola: DataFrame) -> DataFrame:
    """The clean, strictly typed school rows (see :func:`split_typed_schools`)."""
    return split_typed_schools(escola)[0]


def write_typed_schools(escola: DataFrame, typed_table: str, quarantine_table: str) -> DataFrame:
    """Write the typed school rows and, unchanged, the rows that do not
    parse with their first failing column; returns the typed table."""
    typed, quarantine = split_typed_schools(escola)
    spark = escola.sparkSession
    typed.write.mode("overwrite").format("parquet").saveAsTable(typed_table)
    quarantine.write.mode("overwrite").format("parquet").saveAsTable(quarantine_table)
    return spark.table(typed_table)


# --- SQL statements of the same results --------------------------------------

def _profile_sql(table: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count, "
        f"COUNT(*) - COUNT({c}) AS null_count, COUNT(*) FILTER (WHERE {c} = '') AS empty_count, "
        f"COUNT(DISTINCT {c}) AS distinct_count, CAST(MAX(LENGTH({c})) AS INTEGER) AS max_length FROM {table}"
        for c in cols
    ]
    return "\nUNION ALL\n".join(parts)


NATURAL_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, nu_ano_censo, co_entidade, SUM(n) AS copies, COUNT(*) AS distinct_versions
FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL) v
GROUP BY nu_ano_censo, co_entidade HAVING SUM(n) > 1"""
    for t in ("escola", "turma", "matricula")
)

ORPHAN_FACT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, f.nu_ano_censo, COUNT(*) AS orphan_rows, COUNT(DISTINCT f.co_entidade) AS orphan_schools
FROM {t} f WHERE NOT EXISTS (SELECT 1 FROM escola e WHERE e.co_entidade = f.co_entidade AND e.nu_ano_censo = f.nu_ano_censo)
GROUP BY f.nu_ano_censo"""
    for t in ("turma", "matricula", "docente")
)

SCHOOLS_MISSING_FACTS_SQL = """
WITH s AS (SELECT DISTINCT nu_ano_censo, co_entidade, sg_uf FROM escola)
SELECT s.nu_ano_censo AS ano_censo, s.sg_uf AS sigla_uf, COUNT(DISTINCT s.co_entidade) AS quantidade_escolas,
       COUNT(DISTINCT s.co_entidade) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM turma t WHERE t.co_entidade = s.co_entidade AND t.nu_ano_censo = s.nu_ano_censo)) AS sem_turma,
       COUNT(DISTINCT s.co_entidade) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM matricula m WHERE m.co_entidade = s.co_entidade AND m.nu_ano_censo = s.nu_ano_censo)) AS sem_matricula
FROM s GROUP BY 1, 2
"""

UNKNOWN_CODE_REPORT_SQL = """
SELECT 'tp_dependencia' AS column_name, tp_dependencia AS value, COUNT(*) AS rows, COUNT(DISTINCT co_entidade) AS schools
FROM escola WHERE tp_dependencia IS NULL OR tp_dependencia NOT IN ('1', '2', '3', '4') GROUP BY 2
UNION ALL
SELECT 'tp_localizacao', tp_localizacao, COUNT(*), COUNT(DISTINCT co_entidade)
FROM escola WHERE tp_localizacao IS NULL OR tp_localizacao NOT IN ('1', '2') GROUP BY 2
"""

STAGING_ROWS_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, nu_ano_censo, COUNT(*) AS rows, COUNT(DISTINCT co_entidade) AS schools FROM {t} GROUP BY 2"
    for t in ("escola", "turma", "matricula", "docente")
)

STAGING_COLUMNS = {
    "escola": [
        "nu_ano_censo", "no_regiao", "co_regiao", "sg_uf", "co_uf", "no_municipio", "co_municipio", "no_entidade",
        "co_entidade", "tp_dependencia", "tp_categoria_escola_privada", "tp_localizacao", "tp_localizacao_diferenciada",
        "tp_situacao_funcionamento", "dt_ano_letivo_inicio", "dt_ano_letivo_termino", "ds_endereco", "ds_complemento",
        "in_agua_potavel", "in_energia_rede_publica", "in_biblioteca", "in_laboratorio_ciencias",
        "in_laboratorio_informatica", "in_internet", "in_acessibilidade_rampas", "qt_salas_utilizadas",
    ],
    "turma": ["nu_ano_censo", "co_entidade", "qt_tur_bas", "qt_tur_inf", "qt_tur_fund", "qt_tur_med", "qt_tur_prof", "qt_tur_eja", "qt_tur_esp"],
    "matricula": [
        "nu_ano_censo", "co_entidade", "qt_mat_bas", "qt_mat_inf", "qt_mat_fund", "qt_mat_med", "qt_mat_prof",
        "qt_mat_eja", "qt_mat_esp", "qt_mat_bas_fem", "qt_mat_bas_masc",
    ],
    "docente": [
        "nu_ano_censo", "co_pessoa_fisica", "id_turma", "co_entidade", "co_municipio", "sg_uf", "tp_dependencia",
        "tp_sexo", "nu_idade", "tp_cor_raca", "tp_escolaridade", "tp_tipo_docente", "in_especializacao",
    ],
}

STAGING_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t, cols) for t, cols in STAGING_COLUMNS.items())

_SQL_FLAGS = " AND ".join(f"({src} IS NULL OR {src} IN ('0', '1'))" for _, src in INFRASTRUCTURE_FLAGS)

TYPE_STAGING_COLUMNS_SQL = f"""
SELECT CAST(nu_ano_censo AS INTEGER) AS ano_censo, CAST(co_entidade AS BIGINT) AS id_escola, sg_uf AS sigla_uf,
       CAST(tp_dependencia AS INTEGER) AS id_dependencia_administrativa, CAST(tp_localizacao AS INTEGER) AS id_localizacao,
       {", ".join(f"{src} = '1' AS possui_{name}" for name, src in INFRASTRUCTURE_FLAGS)},
       CAST(qt_salas_utilizadas AS INTEGER) AS qt_salas_utilizadas
FROM escola
WHERE regexp_full_match(coalesce(nu_ano_censo, ''), '[0-9]+') AND regexp_full_match(coalesce(co_entidade, ''), '[0-9]+')
  AND (tp_dependencia IS NULL OR regexp_full_match(tp_dependencia, '[0-9]+'))
  AND (tp_localizacao IS NULL OR regexp_full_match(tp_localizacao, '[0-9]+'))
  AND (qt_salas_utilizadas IS NULL OR regexp_full_match(qt_salas_utilizadas, '[0-9]+'))
  AND {_SQL_FLAGS}
"""
