"""Teacher metrics over ``docente``, the teacher-class link table.

``docente`` is the largest census table and one municipality holds about a
tenth of its rows.  Distinct counts here are planned by Spark as a partial
aggregate keyed by group *and* counted value, so the hot municipality is
spread over many shuffle partitions by teacher code before its final,
one-row-per-partition merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.config import SCHOOL_COLUMN, YEAR_COLUMN
from censoflow.functions.numeric import round_ratio
from censoflow.plans.sqltext import sql_round

ROWS_A_TASK = 1 << 20


def teachers_by_state(docente: DataFrame) -> DataFrame:
    """Distinct teachers, distinct schools with teachers and mean teachers
    per school (distinct teacher-school pairs over schools), per year and state."""
    pairs = (
        docente.select(F.col(YEAR_COLUMN).alias("ano_censo"), F.col("sg_uf").alias("sigla_uf"), "co_pessoa_fisica", SCHOOL_COLUMN)
        .distinct()
    )
    agg = pairs.groupBy("ano_censo", "sigla_uf").agg(
        F.count_distinct("co_pessoa_fisica").alias("quantidade_docentes"),
        F.count_distinct(SCHOOL_COLUMN).alias("quantidade_escolas"),
        F.count_if(F.col("co_pessoa_fisica").isNotNull() & F.col(SCHOOL_COLUMN).isNotNull()).alias("_pairs"),
    )
    return agg.select(
        "ano_censo",
        "sigla_uf",
        "quantidade_docentes",
        "quantidade_escolas",
        round_ratio(F.col("_pairs"), F.col("quantidade_escolas")).alias("media_docentes_por_escola"),
    )


def teachers_per_school(docente: DataFrame) -> DataFrame:
    """Distinct teachers, distinct classes and teacher-class links per school and year.

    Each distinct count has a pass of its own over as many partitions as the
    rows need, so that no task holds more than about ``ROWS_A_TASK`` values."""
    tasks = max(docente.sparkSession.sparkContext.defaultParallelism, docente.count() // ROWS_A_TASK + 1)
    keys = [YEAR_COLUMN, SCHOOL_COLUMN]
    counts = {"quantidade_docentes": "co_pessoa_fisica", "quantidade_turmas": "id_turma"}

    def counted(name: str, value: str) -> DataFrame:
        rows = docente.select(*keys, value).repartition(tasks, *keys).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
        links = F.sum("_rows") if name == "quantidade_docentes" else F.lit(0)
        own = {name: F.count(value)}
        return rows.groupBy(*keys).agg(*(own.get(c, F.lit(0)).cast("long").alias(c) for c in counts), links.cast("long").alias("vinculos"))

    both = reduce(DataFrame.unionByName, (counted(*c) for c in counts.items()))
    return both.groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*counts, "vinculos")))


def teachers_by_municipality(docente: DataFrame) -> DataFrame:
    """Distinct teachers and schools and teacher-class links per year and municipality."""
    return docente.groupBy(YEAR_COLUMN, "co_municipio").agg(
        F.count_distinct("co_pessoa_fisica").alias("quantidade_docentes"),
        F.count_distinct(SCHOOL_COLUMN).alias("quantidade_escolas"),
        F.count(F.lit(1)).alias("vinculos"),
    )


def approx_distinct_teachers_by_state(docente: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct teachers per year and state.

    Sketches are fixed-size and merge map-side; the same input always gives
    the same estimate."""
    return docente.groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), F.col("sg_uf").alias("sigla_uf")).agg(
        F.approx_count_distinct("co_pessoa_fisica", relative_error).cast("double").alias("quantidade_docentes_estimada")
    )


TEACHERS_BY_STATE_SQL = f"""
WITH g AS (
  SELECT nu_ano_censo AS ano_censo, sg_uf AS sigla_uf,
         COUNT(DISTINCT co_pessoa_fisica) AS quantidade_docentes,
         COUNT(DISTINCT co_entidade) AS quantidade_escolas,
         COUNT(DISTINCT (co_pessoa_fisica, co_entidade)) AS pairs
  FROM docente GROUP BY 1, 2)
SELECT ano_censo, sigla_uf, quantidade_docentes, quantidade_escolas,
       {sql_round('pairs', 'quantidade_escolas')} AS media_docentes_por_escola
FROM g
"""

TEACHERS_PER_SCHOOL_SQL = """
SELECT nu_ano_censo, co_entidade, COUNT(DISTINCT co_pessoa_fisica) AS quantidade_docentes,
       COUNT(DISTINCT id_turma) AS quantidade_turmas, COUNT(*) AS vinculos
FROM docente GROUP BY 1, 2
"""

TEACHERS_BY_MUNICIPALITY_SQL = """
SELECT nu_ano_censo, co_municipio, COUNT(DISTINCT co_pessoa_fisica) AS quantidade_docentes,
       COUNT(DISTINCT co_entidade) AS quantidade_escolas, COUNT(*) AS vinculos
FROM docente GROUP BY 1, 2
"""
