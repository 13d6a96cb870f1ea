"""The census metric views and their drill-downs.

Each function takes the text staging DataFrames and returns the metric as a
lazy DataFrame.  Groups are by census year (``ano_censo``) and state
(``sigla_uf``), NULL states forming their own group.  Codes decode through
the seeded lookups by exact text equality.  Facts pair with the school rows
of the same school code and year; the pairing is reduced per school-year
before the join (see :mod:`censoflow.operators.aggregates`).

The ``*_SQL`` constants state the same results in plain SQL over tables
named like the staging tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.config import INFRASTRUCTURE_FLAGS, SCHOOL_COLUMN, YEAR_COLUMN
from censoflow.functions.labels import decode
from censoflow.functions.numeric import SUM_TYPE, percent_of_rows, round_ratio
from censoflow.operators.aggregates import paired_measures, paired_totals, sum_measure
from censoflow.operators.keys import number_rows
from censoflow.plans.sqltext import sql_pct, sql_round


def _year_state(df: DataFrame) -> list:
    """``nu_ano_censo`` and ``sg_uf`` under their published names."""
    return [F.col(YEAR_COLUMN).alias("ano_censo"), F.col("sg_uf").alias("sigla_uf")]


def schools_by_dependency(escola: DataFrame) -> DataFrame:
    """Distinct schools per year, state and administrative dependency label."""
    return (
        escola.select(
            *_year_state(escola),
            decode(F.col("tp_dependencia"), "dependencia_administrativa").alias("dependencia_administrativa"),
            F.col(SCHOOL_COLUMN),
        )
        .groupBy("ano_censo", "sigla_uf", "dependencia_administrativa")
        .agg(F.count_distinct(SCHOOL_COLUMN).alias("quantidade_escolas"))
    )


def schools_by_location(escola: DataFrame) -> DataFrame:
    """Distinct schools per year, state and urban or rural label."""
    return (
        escola.select(
            *_year_state(escola),
            decode(F.col("tp_localizacao"), "localizacao").alias("localizacao"),
            F.col(SCHOOL_COLUMN),
        )
        .groupBy("ano_censo", "sigla_uf", "localizacao")
        .agg(F.count_distinct(SCHOOL_COLUMN).alias("quantidade_escolas"))
    )


def _coverage(escola: DataFrame, group: list[str], extra: dict) -> DataFrame:
    hits = [F.count_if(F.col(src) == F.lit("1")).alias(f"_hit_{name}") for name, src in INFRASTRUCTURE_FLAGS]
    agg = (
        escola.select(*_year_state(escola), *[e.alias(n) for n, e in extra.items()], SCHOOL_COLUMN, *[s for _, s in INFRASTRUCTURE_FLAGS])
        .groupBy(*group)
        .agg(F.count_distinct(SCHOOL_COLUMN).alias("quantidade_escolas"), F.count(F.lit(1)).alias("_rows"), *hits)
    )
    return agg.select(
        *group,
        "quantidade_escolas",
        *[percent_of_rows(F.col(f"_hit_{name}"), F.col("_rows")).alias(f"percentual_escolas_com_{name}") for name, _ in INFRASTRUCTURE_FLAGS],
    )


def infrastructure_coverage(escola: DataFrame) -> DataFrame:
    """Distinct schools and the percentage of school rows with each of six
    infrastructure items, per year and state.  Rows, not schools, are the
    denominator, as in the published view."""
    return _coverage(escola, ["ano_censo", "sigla_uf"], {})


def infrastructure_by_municipality(escola: DataFrame) -> DataFrame:
    """The coverage view drilled down to municipality."""
    return _coverage(escola, ["ano_censo", "sigla_uf", "id_municipio"], {"id_municipio": F.col("co_municipio")})


def class_state_totals(turma: DataFrame, escola: DataFrame) -> DataFrame:
    """Classes of known schools and schools with a class row, per year and
    state (NULL state kept).  Both class metrics derive from this one frame,
    so a plan that needs both computes the pairing once (Spark reuses the
    identical exchange)."""
    pairs = paired_totals(turma, "qt_tur_bas", escola, {"sigla_uf": F.col("sg_uf")}, "turmas")
    return pairs.groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), "sigla_uf").agg(
        sum_measure("turmas").alias("quantidade_turmas"),
        F.count_distinct(SCHOOL_COLUMN).alias("quantidade_escolas"),
    )


def classes_per_school(turma: DataFrame, escola: DataFrame) -> DataFrame:
    """Total classes, schools with a class row and mean classes per such school."""
    agg = class_state_totals(turma, escola)
    return agg.select(
        "ano_censo",
        "sigla_uf",
        "quantidade_turmas",
        "quantidade_escolas",
        round_ratio(F.col("quantidade_turmas"), F.col("quantidade_escolas")).alias("media_turmas_por_escola"),
    )


def enrolments_by_dependency(matricula: DataFrame, escola: DataFrame) -> DataFrame:
    """Enrolments of known schools per year, state and dependency label."""
    dims = {
        "sigla_uf": F.col("sg_uf"),
        "dependencia_administrativa": decode(F.col("tp_dependencia"), "dependencia_administrativa"),
    }
    pairs = paired_totals(matricula, "qt_mat_bas", escola, dims, "matriculas")
    return pairs.groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), "sigla_uf", "dependencia_administrativa").agg(
        sum_measure("matriculas").alias("quantidade_matriculas")
    )


def enrolments_by_municipality(matricula: DataFrame, escola: DataFrame) -> DataFrame:
    """Enrolments and schools with enrolment rows per year, state and municipality."""
    dims = {"sigla_uf": F.col("sg_uf"), "id_municipio": F.col("co_municipio")}
    pairs = paired_totals(matricula, "qt_mat_bas", escola, dims, "matriculas")
    return pairs.groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), "sigla_uf", "id_municipio").agg(
        sum_measure("matriculas").alias("quantidade_matriculas"),
        F.count_distinct(SCHOOL_COLUMN).alias("quantidade_escolas"),
    )


def enrolment_totals(matricula: DataFrame, escola: DataFrame) -> DataFrame:
    """Enrolments of known schools per year and state (NULL state kept)."""
    pairs = paired_totals(matricula, "qt_mat_bas", escola, {"sigla_uf": F.col("sg_uf")}, "matriculas")
    return pairs.groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), "sigla_uf").agg(
        sum_measure("matriculas").alias("quantidade_matriculas")
    )


def class_totals(turma: DataFrame, escola: DataFrame) -> DataFrame:
    """Classes of known schools per year and state (NULL state kept)."""
    return class_state_totals(turma, escola).select("ano_censo", "sigla_uf", "quantidade_turmas")


def students_per_class(matricula: DataFrame, turma: DataFrame, escola: DataFrame) -> DataFrame:
    """Enrolment and class totals computed separately, then joined on year
    and state; the ratio of the two totals.  Groups with a NULL state or on
    one side only drop out, as with a plain inner join."""
    m = enrolment_totals(matricula, escola)
    t = class_totals(turma, escola)
    joined = m.join(t, ["ano_censo", "sigla_uf"], "inner")
    return joined.select(
        "ano_censo",
        "sigla_uf",
        "quantidade_matriculas",
        "quantidade_turmas",
        round_ratio(F.col("quantidade_matriculas"), F.col("quantidade_turmas")).alias("razao_alunos_por_turma"),
    )


def rank_states_by_schools(escola: DataFrame) -> DataFrame:
    """Schools by dependency ordered by school count, largest first, with
    the ordinal of each row in that order.

    The sort is a distributed range sort; ordinals come from per-partition
    offsets, so no single task sees every row.
    """
    ranked = schools_by_dependency(escola).orderBy(
        F.col("quantidade_escolas").desc_nulls_first(),
        F.col("ano_censo").asc_nulls_first(),
        F.col("sigla_uf").asc_nulls_first(),
        F.col("dependencia_administrativa").asc_nulls_first(),
    )
    return number_rows(ranked, "ordinal").orderBy("ordinal")


def state_year_dashboard(escola: DataFrame, turma: DataFrame, matricula: DataFrame) -> DataFrame:
    """One row per year and state of the coverage view, with mean classes per
    school and the students-per-class figures of the same year and state.

    Each aggregate is computed once: class totals and enrolment totals meet
    in one outer join, and the students-per-class figures are kept only where
    both sides exist with a non-NULL state, as in that view."""
    cov = infrastructure_coverage(escola).select("ano_censo", "sigla_uf", "quantidade_escolas", "percentual_escolas_com_internet")
    cls = class_state_totals(turma, escola).select(
        F.col("ano_censo").alias("_a1"), F.col("sigla_uf").alias("_u1"), F.col("quantidade_turmas").alias("_t"),
        F.col("quantidade_escolas").alias("_s"),
    )
    enr = enrolment_totals(matricula, escola).select(
        F.col("ano_censo").alias("_a2"), F.col("sigla_uf").alias("_u2"), F.col("quantidade_matriculas").alias("_m")
    )
    both = cls.join(enr, (cls._a1 == enr._a2) & cls._u1.eqNullSafe(enr._u2), "full_outer").select(
        F.coalesce("_a1", "_a2").alias("_a"),
        F.when(F.col("_a1").isNotNull(), F.col("_u1")).otherwise(F.col("_u2")).alias("_u"),
        round_ratio(F.col("_t"), F.col("_s")).alias("media_turmas_por_escola"),
        F.when(F.col("_a1").isNotNull() & F.col("_a2").isNotNull() & F.col("_u1").isNotNull(), F.col("_m")).alias("quantidade_matriculas"),
        F.when(F.col("_a1").isNotNull() & F.col("_a2").isNotNull() & F.col("_u1").isNotNull(), round_ratio(F.col("_m"), F.col("_t"))).alias(
            "razao_alunos_por_turma"
        ),
    )
    out = cov.join(both, (cov.ano_censo == both._a) & cov.sigla_uf.eqNullSafe(both._u), "left")
    return out.select(
        "ano_censo",
        "sigla_uf",
        "quantidade_escolas",
        "percentual_escolas_com_internet",
        "media_turmas_por_escola",
        "quantidade_matriculas",
        "razao_alunos_por_turma",
    )


def year_over_year_enrolment_change(matricula: DataFrame, escola: DataFrame) -> DataFrame:
    """Per state, each year's enrolment total beside the previous year's."""
    totals = (
        enrolment_totals(matricula, escola)
        .where(F.col("sigla_uf").isNotNull())
        .withColumn("_year", F.col("ano_censo").try_cast("bigint"))
        .where(F.col("_year").isNotNull())
    )
    prev = totals.select(
        (F.col("_year") + 1).alias("_year"), F.col("sigla_uf"), F.col("quantidade_matriculas").alias("quantidade_ano_anterior")
    )
    out = totals.join(prev, ["_year", "sigla_uf"], "left")
    return out.select(
        "ano_censo",
        "sigla_uf",
        "quantidade_matriculas",
        "quantidade_ano_anterior",
        (F.col("quantidade_matriculas") - F.col("quantidade_ano_anterior")).cast(SUM_TYPE).alias("variacao"),
    )


def students_per_teacher_by_state(matricula: DataFrame, escola: DataFrame, docente: DataFrame) -> DataFrame:
    """Enrolments of known schools, distinct teachers and their ratio per year and state."""
    m = enrolment_totals(matricula, escola).where(F.col("sigla_uf").isNotNull())
    d = (
        docente.where(F.col("sg_uf").isNotNull())
        .groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), F.col("sg_uf").alias("sigla_uf"))
        .agg(F.count_distinct("co_pessoa_fisica").alias("quantidade_docentes"))
    )
    out = m.join(d, ["ano_censo", "sigla_uf"], "inner")
    return out.select(
        "ano_censo",
        "sigla_uf",
        "quantidade_matriculas",
        "quantidade_docentes",
        round_ratio(F.col("quantidade_matriculas"), F.col("quantidade_docentes")).alias("razao_alunos_por_docente"),
    )


def approx_distinct_schools_by_state(escola: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct schools per year, state and
    dependency label; fixed-size sketches merge map-side, so a hot group
    costs no more than a small one."""
    return (
        escola.select(
            *_year_state(escola),
            decode(F.col("tp_dependencia"), "dependencia_administrativa").alias("dependencia_administrativa"),
            SCHOOL_COLUMN,
        )
        .groupBy("ano_censo", "sigla_uf", "dependencia_administrativa")
        .agg(F.approx_count_distinct(SCHOOL_COLUMN, relative_error).cast("double").alias("quantidade_escolas_estimada"))
    )


def enrolments_by_location(matricula: DataFrame, escola: DataFrame) -> DataFrame:
    """Enrolments of known schools per year, state and urban or rural label."""
    dims = {"sigla_uf": F.col("sg_uf"), "localizacao": decode(F.col("tp_localizacao"), "localizacao")}
    pairs = paired_totals(matricula, "qt_mat_bas", escola, dims, "matriculas")
    return pairs.groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), "sigla_uf", "localizacao").agg(
        sum_measure("matriculas").alias("quantidade_matriculas")
    )


def enrolments_by_sex(matricula: DataFrame, escola: DataFrame) -> DataFrame:
    """Female and male enrolments of known schools per year and state, and
    the female share of the two, in percent, rounded half away from zero."""
    measures = {"fem": "qt_mat_bas_fem", "masc": "qt_mat_bas_masc"}
    pairs = paired_measures(matricula, measures, escola, {"sigla_uf": F.col("sg_uf")})
    agg = pairs.groupBy(F.col(YEAR_COLUMN).alias("ano_censo"), "sigla_uf").agg(
        sum_measure("fem").alias("quantidade_matriculas_feminino"),
        sum_measure("masc").alias("quantidade_matriculas_masculino"),
    )
    fem, masc = F.col("quantidade_matriculas_feminino"), F.col("quantidade_matriculas_masculino")
    return agg.select(
        "ano_censo",
        "sigla_uf",
        "quantidade_matriculas_feminino",
        "quantidade_matriculas_masculino",
        round_ratio(fem * F.lit(100), (fem + masc).cast(SUM_TYPE)).alias("percentual_feminino"),
    )


def students_per_class_by_dependency(matricula: DataFrame, turma: DataFrame, escola: DataFrame) -> DataFrame:
    """Students per class per year, state and dependency label, from
    enrolment and class totals computed separately.  As in the state view,
    groups with a NULL state or on one side only drop out; the NULL label of
    unknown codes is a group of its own."""
    dims = {
        "sigla_uf": F.col("sg_uf"),
        "dependencia_administrativa": decode(F.col("tp_dependencia"), "dependencia_administrativa"),
    }
    keys = [F.col(YEAR_COLUMN).alias("ano_censo"), "sigla_uf", "dependencia_administrativa"]
    m = paired_totals(matricula, "qt_mat_bas", escola, dims, "m").groupBy(*keys).agg(sum_measure("m").alias("quantidade_matriculas"))
    t = paired_totals(turma, "qt_tur_bas", escola, dims, "t").groupBy(*keys).agg(sum_measure("t").alias("quantidade_turmas"))
    t = t.select(F.col("ano_censo").alias("_a"), F.col("sigla_uf").alias("_u"), F.col("dependencia_administrativa").alias("_d"), "quantidade_turmas")
    cond = (m.ano_censo == t._a) & (m.sigla_uf == t._u) & m.dependencia_administrativa.eqNullSafe(t._d)
    joined = m.join(t, cond, "inner")
    return joined.select(
        "ano_censo",
        "sigla_uf",
        "dependencia_administrativa",
        "quantidade_matriculas",
        "quantidade_turmas",
        round_ratio(F.col("quantidade_matriculas"), F.col("quantidade_turmas")).alias("razao_alunos_por_turma"),
    )


# --- SQL statements of the same results --------------------------------------

SQL_DEPENDENCY_LABEL = (
    "CASE tp_dependencia WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual' "
    "WHEN '3' THEN 'municipal' WHEN '4' THEN 'privada' END"
)
SQL_LOCATION_LABEL = "CASE tp_localizacao WHEN '1' THEN 'urbana' WHEN '2' THEN 'rural' END"

SCHOOLS_BY_DEPENDENCY_SQL = f"""
SELECT nu_ano_censo AS ano_censo, sg_uf AS sigla_uf, {SQL_DEPENDENCY_LABEL} AS dependencia_administrativa,
       COUNT(DISTINCT co_entidade) AS quantidade_escolas
FROM escola GROUP BY 1, 2, 3
"""

SCHOOLS_BY_LOCATION_SQL = f"""
SELECT nu_ano_censo AS ano_censo, sg_uf AS sigla_uf, {SQL_LOCATION_LABEL} AS localizacao,
       COUNT(DISTINCT co_entidade) AS quantidade_escolas
FROM escola GROUP BY 1, 2, 3
"""

_SQL_PCTS = ",\n       ".join(
    sql_pct(f"COUNT(*) FILTER (WHERE {src} = '1')", "COUNT(*)") + f" AS percentual_escolas_com_{name}"
    for name, src in INFRASTRUCTURE_FLAGS
)

INFRASTRUCTURE_COVERAGE_SQL = f"""
SELECT nu_ano_censo AS ano_censo, sg_uf AS sigla_uf, COUNT(DISTINCT co_entidade) AS quantidade_escolas,
       {_SQL_PCTS}
FROM escola GROUP BY 1, 2
"""

INFRASTRUCTURE_BY_MUNICIPALITY_SQL = f"""
SELECT nu_ano_censo AS ano_censo, sg_uf AS sigla_uf, co_municipio AS id_municipio,
       COUNT(DISTINCT co_entidade) AS quantidade_escolas,
       {_SQL_PCTS}
FROM escola GROUP BY 1, 2, 3
"""

CLASSES_PER_SCHOOL_SQL = f"""
WITH g AS (
  SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf,
         CAST(SUM(CAST(t.qt_tur_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS quantidade_turmas,
         COUNT(DISTINCT e.co_entidade) AS quantidade_escolas
  FROM turma t JOIN escola e ON t.co_entidade = e.co_entidade AND t.nu_ano_censo = e.nu_ano_censo
  GROUP BY 1, 2)
SELECT ano_censo, sigla_uf, quantidade_turmas, quantidade_escolas,
       {sql_round('quantidade_turmas', 'quantidade_escolas')} AS media_turmas_por_escola
FROM g
"""

ENROLMENTS_BY_DEPENDENCY_SQL = f"""
SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf,
       CASE e.tp_dependencia WHEN '1' THEN 'federal' WHEN '2' THEN 'estadual'
            WHEN '3' THEN 'municipal' WHEN '4' THEN 'privada' END AS dependencia_administrativa,
       CAST(SUM(CAST(m.qt_mat_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS quantidade_matriculas
FROM matricula m JOIN escola e ON m.co_entidade = e.co_entidade AND m.nu_ano_censo = e.nu_ano_censo
GROUP BY 1, 2, 3
"""

ENROLMENTS_BY_MUNICIPALITY_SQL = """
SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf, e.co_municipio AS id_municipio,
       CAST(SUM(CAST(m.qt_mat_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS quantidade_matriculas,
       COUNT(DISTINCT e.co_entidade) AS quantidade_escolas
FROM matricula m JOIN escola e ON m.co_entidade = e.co_entidade AND m.nu_ano_censo = e.nu_ano_censo
GROUP BY 1, 2, 3
"""

_SQL_TOTALS = """
m AS (
  SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf,
         CAST(SUM(CAST(x.qt_mat_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS quantidade_matriculas
  FROM matricula x JOIN escola e ON x.co_entidade = e.co_entidade AND x.nu_ano_censo = e.nu_ano_censo
  GROUP BY 1, 2),
t AS (
  SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf,
         CAST(SUM(CAST(x.qt_tur_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS quantidade_turmas
  FROM turma x JOIN escola e ON x.co_entidade = e.co_entidade AND x.nu_ano_censo = e.nu_ano_censo
  GROUP BY 1, 2)"""

STUDENTS_PER_CLASS_SQL = f"""
WITH {_SQL_TOTALS}
SELECT m.ano_censo, m.sigla_uf, m.quantidade_matriculas, t.quantidade_turmas,
       {sql_round('m.quantidade_matriculas', 't.quantidade_turmas')} AS razao_alunos_por_turma
FROM m JOIN t ON m.ano_censo = t.ano_censo AND m.sigla_uf = t.sigla_uf
"""

STATE_YEAR_DASHBOARD_SQL = f"""
WITH {_SQL_TOTALS},
cov AS (
  SELECT nu_ano_censo AS ano_censo, sg_uf AS sigla_uf, COUNT(DISTINCT co_entidade) AS quantidade_escolas,
         {sql_pct("COUNT(*) FILTER (WHERE in_internet = '1')", "COUNT(*)")} AS percentual_escolas_com_internet
  FROM escola GROUP BY 1, 2),
cls AS (
  SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf,
         {sql_round('CAST(SUM(CAST(x.qt_tur_bas AS DECIMAL(28,6))) AS DECIMAL(38,6))', 'COUNT(DISTINCT e.co_entidade)')}
           AS media_turmas_por_escola
  FROM turma x JOIN escola e ON x.co_entidade = e.co_entidade AND x.nu_ano_censo = e.nu_ano_censo
  GROUP BY 1, 2),
spc AS (
  SELECT m.ano_censo, m.sigla_uf, m.quantidade_matriculas,
         {sql_round('m.quantidade_matriculas', 't.quantidade_turmas')} AS razao_alunos_por_turma
  FROM m JOIN t ON m.ano_censo = t.ano_censo AND m.sigla_uf = t.sigla_uf)
SELECT cov.ano_censo, cov.sigla_uf, cov.quantidade_escolas, cov.percentual_escolas_com_internet,
       cls.media_turmas_por_escola, spc.quantidade_matriculas, spc.razao_alunos_por_turma
FROM cov
LEFT JOIN cls ON cov.ano_censo = cls.ano_censo AND cov.sigla_uf IS NOT DISTINCT FROM cls.sigla_uf
LEFT JOIN spc ON cov.ano_censo = spc.ano_censo AND cov.sigla_uf IS NOT DISTINCT FROM spc.sigla_uf
"""

YEAR_OVER_YEAR_ENROLMENT_CHANGE_SQL = f"""
WITH {_SQL_TOTALS},
y AS (SELECT *, TRY_CAST(ano_censo AS BIGINT) AS yr FROM m WHERE sigla_uf IS NOT NULL)
SELECT a.ano_censo, a.sigla_uf, a.quantidade_matriculas, b.quantidade_matriculas AS quantidade_ano_anterior,
       CAST(a.quantidade_matriculas - b.quantidade_matriculas AS DECIMAL(38,6)) AS variacao
FROM y a LEFT JOIN y b ON b.sigla_uf = a.sigla_uf AND b.yr = a.yr - 1
WHERE a.yr IS NOT NULL
"""

STUDENTS_PER_TEACHER_BY_STATE_SQL = f"""
WITH {_SQL_TOTALS},
d AS (SELECT nu_ano_censo AS ano_censo, sg_uf AS sigla_uf, COUNT(DISTINCT co_pessoa_fisica) AS quantidade_docentes
      FROM docente WHERE sg_uf IS NOT NULL GROUP BY 1, 2)
SELECT m.ano_censo, m.sigla_uf, m.quantidade_matriculas, d.quantidade_docentes,
       {sql_round('m.quantidade_matriculas', 'd.quantidade_docentes')} AS razao_alunos_por_docente
FROM m JOIN d ON m.ano_censo = d.ano_censo AND m.sigla_uf = d.sigla_uf
"""


ENROLMENTS_BY_LOCATION_SQL = """
SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf,
       CASE e.tp_localizacao WHEN '1' THEN 'urbana' WHEN '2' THEN 'rural' END AS localizacao,
       CAST(SUM(CAST(m.qt_mat_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS quantidade_matriculas
FROM matricula m JOIN escola e ON m.co_entidade = e.co_entidade AND m.nu_ano_censo = e.nu_ano_censo
GROUP BY 1, 2, 3
"""

ENROLMENTS_BY_SEX_SQL = f"""
WITH g AS (
  SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf,
         CAST(SUM(CAST(m.qt_mat_bas_fem AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS f,
         CAST(SUM(CAST(m.qt_mat_bas_masc AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS h
  FROM matricula m JOIN escola e ON m.co_entidade = e.co_entidade AND m.nu_ano_censo = e.nu_ano_censo
  GROUP BY 1, 2)
SELECT ano_censo, sigla_uf, f AS quantidade_matriculas_feminino, h AS quantidade_matriculas_masculino,
       {sql_round('100 * f', 'f + h')} AS percentual_feminino
FROM g
"""

STUDENTS_PER_CLASS_BY_DEPENDENCY_SQL = f"""
WITH m AS (
  SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf, {SQL_DEPENDENCY_LABEL.replace('tp_dependencia', 'e.tp_dependencia')} AS dep,
         CAST(SUM(CAST(x.qt_mat_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS quantidade_matriculas
  FROM matricula x JOIN escola e ON x.co_entidade = e.co_entidade AND x.nu_ano_censo = e.nu_ano_censo
  GROUP BY 1, 2, 3),
t AS (
  SELECT e.nu_ano_censo AS ano_censo, e.sg_uf AS sigla_uf, {SQL_DEPENDENCY_LABEL.replace('tp_dependencia', 'e.tp_dependencia')} AS dep,
         CAST(SUM(CAST(x.qt_tur_bas AS DECIMAL(28,6))) AS DECIMAL(38,6)) AS quantidade_turmas
  FROM turma x JOIN escola e ON x.co_entidade = e.co_entidade AND x.nu_ano_censo = e.nu_ano_censo
  GROUP BY 1, 2, 3)
SELECT m.ano_censo, m.sigla_uf, m.dep AS dependencia_administrativa, m.quantidade_matriculas, t.quantidade_turmas,
       {sql_round('m.quantidade_matriculas', 't.quantidade_turmas')} AS razao_alunos_por_turma
FROM m JOIN t ON m.ano_censo = t.ano_censo AND m.sigla_uf = t.sigla_uf AND m.dep IS NOT DISTINCT FROM t.dep
"""
