"""Readers for census tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGING_TABLES = ("escola", "turma", "matricula", "docente")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame.  Column pruning and
    filters reach the Parquet scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_staging(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four text staging tables by name."""
    return {name: read_table(spark, tables_dir, name) for name in STAGING_TABLES}
