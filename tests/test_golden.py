"""The six metric views on a small hand-built census with every edge case:
quoting, an unknown code, NULL flags and measures, a duplicated school, a
school without classes, a zero denominator, a NULL state, an orphan fact and
rounding ties.  The rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest

from censoflow.plans import metrics

ESCOLA_COLS = [
    "nu_ano_censo", "co_entidade", "no_entidade", "sg_uf", "co_municipio", "no_municipio", "tp_dependencia",
    "tp_localizacao", "in_internet", "in_biblioteca", "in_laboratorio_informatica", "in_laboratorio_ciencias",
    "in_agua_potavel", "in_energia_rede_publica",
]
ESCOLA = [
    ("2024", "1", "Escola São João", "SP", "100", "São Paulo", "2", "1", "0", "1", "1", "0", "1", "1"),
    ("2025", "1", "Escola São João", "SP", "100", "São Paulo", "2", "1", "1", "1", "1", "0", "1", "1"),
    ("2025", "2", 'Escola "A"; anexo', "SP", "100", "São Paulo", "3", "2", "0", "0", "0", "0", "1", "1"),
    ("2025", "3", "Escola Fechada", "SP", "101", "Jundiaí", "9", None, None, None, None, None, None, None),
    ("2025", "4", "Colégio Duplo", "RJ", "200", "Niterói", "4", "1", "1", "1", "0", "1", "1", "1"),
    ("2025", "4", "Colégio Duplo", "RJ", "200", "Niterói", "4", "1", "1", "1", "0", "1", "1", "1"),
    ("2025", "5", "Escola Cinco", "RJ", "200", "Niterói", "4", "1", "0", "0", "0", "0", "1", "1"),
    ("2025", "6", "Escola Zero", "AC", "300", "Xapuri", "1", "2", "1", "0", "0", "0", "0", "0"),
    ("2025", "7", "Sem UF", None, "400", "Nenhum", "3", "1", "1", "0", "0", "0", "1", "1"),
    ("2025", "8", "Sem Turma", "BA", "500", "Ilhéus", "3", "2", "0", "0", "0", "0", "1", "0"),
]
TURMA = [("2024", "1", "8"), ("2025", "1", "10"), ("2025", "2", "5"), ("2025", "3", None), ("2025", "4", "4"),
         ("2025", "6", "0"), ("2025", "7", "2"), ("2025", "99", "7")]
MATRICULA = [("2024", "1", "201"), ("2025", "1", "300"), ("2025", "2", "101"), ("2025", "3", None), ("2025", "4", "90"),
             ("2025", "5", "25"), ("2025", "6", "12"), ("2025", "7", "40"), ("2025", "8", "30"), ("2025", "99", "70")]


@pytest.fixture(scope="module")
def census(spark):
    escola = spark.createDataFrame(ESCOLA, ", ".join(f"{c} string" for c in ESCOLA_COLS))
    turma = spark.createDataFrame(TURMA, "nu_ano_censo string, co_entidade string, qt_tur_bas string")
    matricula = spark.createDataFrame(MATRICULA, "nu_ano_censo string, co_entidade string, qt_mat_bas string")
    return escola, turma, matricula


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _expect(rows):
    return sorted(rows, key=repr)


def D(x):
    return None if x is None else Decimal(x)


def test_schools_by_dependency(census):
    escola, _, _ = census
    assert _rows(metrics.schools_by_dependency(escola)) == _expect([
        ("2024", "SP", "estadual", 1), ("2025", "SP", "estadual", 1), ("2025", "SP", "municipal", 1),
        ("2025", "SP", None, 1), ("2025", "RJ", "privada", 2), ("2025", "AC", "federal", 1),
        ("2025", "BA", "municipal", 1), ("2025", None, "municipal", 1),
    ])


def test_schools_by_location(census):
    escola, _, _ = census
    assert _rows(metrics.schools_by_location(escola)) == _expect([
        ("2024", "SP", "urbana", 1), ("2025", "SP", "urbana", 1), ("2025", "SP", "rural", 1), ("2025", "SP", None, 1),
        ("2025", "RJ", "urbana", 2), ("2025", "AC", "rural", 1), ("2025", "BA", "rural", 1), ("2025", None, "urbana", 1),
    ])


def test_infrastructure_coverage(census):
    escola, _, _ = census
    exp = [
        ("2024", "SP", 1, "0.00", "100.00", "100.00", "0.00", "100.00", "100.00"),
        ("2025", "SP", 3, "33.33", "33.33", "33.33", "0.00", "66.67", "66.67"),
        ("2025", "RJ", 2, "66.67", "66.67", "0.00", "66.67", "100.00", "100.00"),
        ("2025", "AC", 1, "100.00", "0.00", "0.00", "0.00", "0.00", "0.00"),
        ("2025", "BA", 1, "0.00", "0.00", "0.00", "0.00", "100.00", "0.00"),
        ("2025", None, 1, "100.00", "0.00", "0.00", "0.00", "100.00", "100.00"),
    ]
    assert _rows(metrics.infrastructure_coverage(escola)) == _expect([r[:3] + tuple(D(x) for x in r[3:]) for r in exp])


def test_classes_per_school(census):
    escola, turma, _ = census
    exp = [("2024", "SP", "8", 1, "8.00"), ("2025", "SP", "15", 3, "5.00"), ("2025", "RJ", "8", 1, "8.00"),
           ("2025", "AC", "0", 1, "0.00"), ("2025", None, "2", 1, "2.00")]
    assert _rows(metrics.classes_per_school(turma, escola)) == _expect([(a, b, D(c), d, D(e)) for a, b, c, d, e in exp])


def test_enrolments_by_dependency(census):
    escola, _, matricula = census
    exp = [("2024", "SP", "estadual", "201"), ("2025", "SP", "estadual", "300"), ("2025", "SP", "municipal", "101"),
           ("2025", "SP", None, None), ("2025", "RJ", "privada", "205"), ("2025", "AC", "federal", "12"),
           ("2025", "BA", "municipal", "30"), ("2025", None, "municipal", "40")]
    assert _rows(metrics.enrolments_by_dependency(matricula, escola)) == _expect([(a, b, c, D(d)) for a, b, c, d in exp])


def test_students_per_class(census):
    escola, turma, matricula = census
    exp = [("2024", "SP", "201", "8", "25.13"), ("2025", "SP", "401", "15", "26.73"), ("2025", "RJ", "205", "8", "25.63"),
           ("2025", "AC", "12", "0", None)]
    got = _rows(metrics.students_per_class(matricula, turma, escola))
    assert got == _expect([(a, b, D(c), D(d), D(e)) for a, b, c, d, e in exp])


def test_results_do_not_depend_on_partitioning(spark, census):
    escola, turma, matricula = census
    a = _rows(metrics.students_per_class(matricula, turma, escola))
    b = _rows(metrics.students_per_class(matricula.repartition(7), turma.repartition(3), escola.repartition(5)))
    assert a == b


def test_rank_states_ordinals(census):
    escola, _, _ = census
    rows = metrics.rank_states_by_schools(escola).collect()
    assert sorted(r["ordinal"] for r in rows) == list(range(1, len(rows) + 1))
    for r in rows:
        larger = sum(1 for o in rows if o["quantidade_escolas"] > r["quantidade_escolas"])
        at_least = sum(1 for o in rows if o["quantidade_escolas"] >= r["quantidade_escolas"])
        assert larger + 1 <= r["ordinal"] <= at_least


def test_expand_copies_splits_large_groups(spark):
    from censoflow.plans.star import COPY_CHUNK, expand_copies

    df = spark.createDataFrame([("a", 3), ("b", COPY_CHUNK * 2 + 5), ("c", COPY_CHUNK)], "k string, n long")
    out = expand_copies(df, "n").groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in out} == {"a": 3, "b": COPY_CHUNK * 2 + 5, "c": COPY_CHUNK}


def test_rank_rows_come_back_in_order(spark):
    from censoflow import queries
    from tests.conftest import tables_dir

    rows = queries.rank_states_by_schools(spark, tables_dir("sf0.01")).collect()
    assert [r["ordinal"] for r in rows] == list(range(1, len(rows) + 1))
    counts = [r["quantidade_escolas"] for r in rows]
    assert counts == sorted(counts, reverse=True)
