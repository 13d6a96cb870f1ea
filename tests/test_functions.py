"""Column expressions: names, numbers and labels."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from censoflow.config import surrogate_key_name, validate_year
from censoflow.functions.labels import decode
from censoflow.functions.naming import base_name, landing_stamp, landing_table, match_key, snake_case, table_from_member
from censoflow.functions.numeric import percent_of_rows, round_ratio, text_to_number

import pytest


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" Nome  da Escola ", "nome_da_escola"),
        ('"CO_ENTIDADE"', "co_entidade"),
        ("Município (UF)", "município_uf"),
        ("__a--b__", "a_b"),
        ("NU_ANO_CENSO", "nu_ano_censo"),
        ("CoEntidade", "coentidade"),
        ("  ", ""),
    ],
)
def test_snake_case(spark, raw, expected):
    assert _one(spark, snake_case, raw) == expected
    assert _one(spark, lambda c: snake_case(snake_case(c)), raw) == expected


@pytest.mark.parametrize(
    "name, table",
    [
        ("Tabela_Escola_2025.csv", "escola"),
        ("TABELA_DOCENTE_2024.CSV", "docente"),
        ("Tabela_Escola_Extra_2025.csv", "escola_extra"),
        ("Tabela_Escola.csv", "escola.csv"),
    ],
)
def test_table_from_member(spark, name, table):
    assert _one(spark, table_from_member, name) == table


def test_match_key_and_base_name(spark):
    assert _one(spark, match_key, "Tabela_Escola_2025.csv") == "TABELA_ESCOLA.CSV"
    assert _one(spark, match_key, "Tabela_Escola_2025.csv.bak") == "TABELA_ESCOLA_2025.CSV.BAK"
    assert _one(spark, base_name, "x/dados/Tabela_Escola_2025.csv") == "Tabela_Escola_2025.csv"
    assert _one(spark, base_name, "x/dados/") == "dados"


@pytest.mark.parametrize(
    "name, table, stamp",
    [
        ("escola_1000.csv", "escola", 1000),
        ("Escola_999.CSV", "escola", 999),
        ("escola_2025_123.csv", "escola_2025", 123),
        ("escola.csv", None, None),
        ("escola_12.csv.part", None, None),
    ],
)
def test_landing_name(spark, name, table, stamp):
    assert _one(spark, landing_table, name) == table
    assert _one(spark, landing_stamp, name) == stamp


@pytest.mark.parametrize(
    "a, b, expected",
    [
        ("2300", "160", Decimal("14.38")),
        ("201", "8", Decimal("25.13")),
        ("205", "8", Decimal("25.63")),
        ("100499999", "100000000", Decimal("1.00")),
        ("1", "3", Decimal("0.33")),
        ("2", "3", Decimal("0.67")),
        ("5", "0", None),
        (None, "4", None),
        ("-1", "8", Decimal("-0.13")),
    ],
)
def test_round_ratio(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(round_ratio(text_to_number(F.col("a")), text_to_number(F.col("b"))).alias("r")).first()["r"]
    assert got == expected


def test_percent_of_rows(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (0, 7)], "h long, n long")
    got = [r["p"] for r in df.select(percent_of_rows(F.col("h"), F.col("n")).alias("p")).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), Decimal("0.00")]


def test_text_to_number_rejects_malformed(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(text_to_number(F.col("v"))).collect()


@pytest.mark.parametrize("code, label", [("1", "federal"), ("4", "privada"), (" 2", None), ("02", None), ("9", None), (None, None), ("", None)])
def test_decode(spark, code, label):
    assert _one(spark, lambda c: decode(c, "dependencia_administrativa"), code) == label


def test_config_helpers():
    assert surrogate_key_name("dim_escola") == "sk_escola"
    assert surrogate_key_name("fato_matricula") == "sk_matricula"
    assert surrogate_key_name("other") == "sk_other"
    assert surrogate_key_name("dim_fato_x") == "sk_fato_x"
    assert validate_year("2025") == 2025
    with pytest.raises(ValueError):
        validate_year(1994)
