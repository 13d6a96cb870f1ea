"""School history across census years: the current record and a type 2
slowly changing dimension of its descriptive attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censoflow.config import SCHOOL_COLUMN, YEAR_COLUMN

# Attributes whose changes open a new version of a school.
TRACKED = ("no_entidade", "sg_uf", "co_municipio", "no_municipio", "tp_dependencia", "tp_localizacao")


def latest_school_record(escola: DataFrame) -> DataFrame:
    """One row per school code: a row of its latest census year (years
    compared as numbers).

    ``max`` over a struct that leads with the numeric year is an ordinary
    partial aggregate, so a school repeated across a third of the table
    still reduces map-side.  Ties within the year resolve to the largest
    whole row, which makes the choice repeatable.
    """
    cols = escola.columns
    best = escola.groupBy(SCHOOL_COLUMN).agg(
        F.max(F.struct(F.col(YEAR_COLUMN).try_cast("int").alias("_year"), *[F.col(c) for c in cols])).alias("_best")
    )
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def school_scd2_history(escola: DataFrame) -> DataFrame:
    """Type 2 history of each school's name, place, dependency and location.

    Each school-year is first reduced to one version (the largest whole
    tracked row, so duplicates and conflicting reports resolve the same way
    every run).  Consecutive years with equal attributes form one version;
    a version is valid from its first year until the year before the next
    version starts, and the last version is current.

    Columns: co_entidade, versao, the tracked attributes, ano_inicio,
    ano_fim (last census year seen in this version), valido_ate (year before
    the next version, NULL when current) and atual.
    """
    per_year = (
        escola.select(SCHOOL_COLUMN, F.col(YEAR_COLUMN).try_cast("int").alias("ano"), *TRACKED)
        .where(F.col("ano").isNotNull())
        .groupBy(SCHOOL_COLUMN, "ano")
        .agg(F.max(F.struct(*TRACKED)).alias("_v"))
        .select(SCHOOL_COLUMN, "ano", *[F.col(f"_v.{c}").alias(c) for c in TRACKED])
    )
    w = Window.partitionBy(SCHOOL_COLUMN).orderBy("ano")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    flagged = per_year.withColumn("_new", F.when(F.lag("ano").over(w).isNull() | ~same, 1).otherwise(0))
    versioned = flagged.withColumn("versao", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    spans = versioned.groupBy(SCHOOL_COLUMN, "versao", *TRACKED).agg(
        F.min("ano").alias("ano_inicio"), F.max("ano").alias("ano_fim")
    )
    w2 = Window.partitionBy(SCHOOL_COLUMN).orderBy("versao")
    nxt = F.lead("ano_inicio").over(w2)
    return spans.select(
        SCHOOL_COLUMN,
        "versao",
        *TRACKED,
        "ano_inicio",
        "ano_fim",
        (nxt - 1).alias("valido_ate"),
        nxt.isNull().alias("atual"),
    )
