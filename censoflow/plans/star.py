"""A flattened star: one wide row per school row for self-service reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.config import SCHOOL_COLUMN, YEAR_COLUMN
from censoflow.functions.labels import decode
from censoflow.operators.aggregates import NATURAL_KEY, measure_totals

FLATTENED_COMMENTS = {
    "ano_censo": "Census year of the data.",
    "id_escola": "School code.",
    "nome_escola": "School name.",
    "sigla_uf": "State abbreviation.",
    "id_municipio": "Municipality code.",
    "dependencia_administrativa": "Administrative dependency label (federal, estadual, municipal or privada).",
    "localizacao": "Location label (urbana or rural).",
    "quantidade_turmas": "Basic education classes reported for the school and year.",
    "quantidade_matriculas": "Basic education enrolments reported for the school and year.",
}


# Copies expanded by one generator call; larger groups are split into chunks first.
COPY_CHUNK = 4096


def expand_copies(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row ``count`` times.

    A row with up to :data:`COPY_CHUNK` copies expands where it is.  A larger
    group is cut into chunks of that size, the chunk rows are spread over
    the shuffle partitions (an explicit count, which adaptive execution keeps)
    and each chunk expands in its own task, so no task builds or emits a
    whole large group.
    """
    n = F.col(count).cast("long")
    small = df.where(n <= COPY_CHUNK).withColumn("_copy", F.explode(F.sequence(F.lit(1), n.cast("int"))))
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / COPY_CHUNK).cast("long"))).alias("_chunk")
    big = df.where(n > COPY_CHUNK).select("*", chunk)
    size = F.least(F.lit(COPY_CHUNK).cast("long"), n - F.col("_chunk") * COPY_CHUNK).cast("int")
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = big.repartition(partitions, F.col("_chunk")).withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).drop("_chunk")
    return small.unionByName(spread)


def flattened_school_star(escola: DataFrame, turma: DataFrame, matricula: DataFrame) -> DataFrame:
    """Every school row with decoded labels and the school-year's class and
    enrolment totals.

    The facts are reduced to one row per school-year before the left joins,
    so repeated fact rows add to the totals and never multiply school rows.
    Identical school rows are collapsed to one row with a copy count before
    the joins and expanded after them, so a school repeated across a large
    share of the table crosses the shuffle once.
    """
    t = measure_totals(turma, "qt_tur_bas", "quantidade_turmas").drop("quantidade_turmas_rows")
    m = measure_totals(matricula, "qt_mat_bas", "quantidade_matriculas").drop("quantidade_matriculas_rows")
    rows = escola.select(
        YEAR_COLUMN,
        SCHOOL_COLUMN,
        F.col("no_entidade").alias("nome_escola"),
        F.col("sg_uf").alias("sigla_uf"),
        F.col("co_municipio").alias("id_municipio"),
        decode(F.col("tp_dependencia"), "dependencia_administrativa").alias("dependencia_administrativa"),
        decode(F.col("tp_localizacao"), "localizacao").alias("localizacao"),
    )
    collapsed = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    joined = collapsed.join(t, NATURAL_KEY, "left").join(m, NATURAL_KEY, "left")
    expanded = expand_copies(joined, "_copies")
    return expanded.select(
        F.col(YEAR_COLUMN).alias("ano_censo"),
        F.col(SCHOOL_COLUMN).alias("id_escola"),
        "nome_escola",
        "sigla_uf",
        "id_municipio",
        "dependencia_administrativa",
        "localizacao",
        "quantidade_turmas",
        "quantidade_matriculas",
    )


FLATTENED_SCHOOL_STAR_SQL = """
WITH t AS (SELECT nu_ano_censo, co_entidade, CAST(SUM(CAST(qt_tur_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS q
           FROM turma GROUP BY 1, 2),
     m AS (SELECT nu_ano_censo, co_entidade, CAST(SUM(CAST(qt_mat_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS q
           FROM matricula GROUP BY 1, 2)
SELECT e.nu_ano_censo AS ano_censo, e.co_entidade AS id_escola, e.no_entidade AS nome_escola, e.sg_uf AS sigla_uf,
       e.co_municipio AS id_municipio,
       CASE e.tp_dependencia WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual' WHEN '3' THEN 'municipal'
            WHEN '4' THEN 'privada' END AS dependencia_administrativa,
       CASE e.tp_localizacao WHEN '1' THEN 'urbana' WHEN '2' THEN 'rural' END AS localizacao,
       t.q AS quantidade_turmas, m.q AS quantidade_matriculas
FROM escola e
LEFT JOIN t ON t.nu_ano_censo = e.nu_ano_censo AND t.co_entidade = e.co_entidade
LEFT JOIN m ON m.nu_ano_censo = e.nu_ano_censo AND m.co_entidade = e.co_entidade
"""
