"""Shared fixtures: one local Spark session and DuckDB comparison helpers."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="censoflow-test-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("censoflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("n", Decimal(repr(v)).normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    if v is None:
        return ("~",)
    return ("s", v)


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables: str, sql: str, names: list[str]):
    import duckdb

    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(tables, n)}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows):
    got = normalized(spark_df.collect())
    exp = normalized(expected_rows)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"{g} != {e}"
