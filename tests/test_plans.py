"""Physical plans: reports stay in the JVM, scans read only the columns they
need, and a year of a model table is read by partition pruning."""

from __future__ import annotations

import re
import uuid

import pytest

from censoflow import queries
from censoflow.config import DEFAULT_MAPPINGS
from censoflow.plans import teachers
from censoflow.plans import warehouse as wh
from tests.conftest import tables_dir
from tests.filebuild import fresh_root

PYTHON_OPERATORS = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")
# Reports that parse file headers inside tasks by design.
READS_FILE_HEADERS = {"header_columns", "schema_drift_report"}


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    sorted(
        n for n in vars(queries) if not n.startswith("_") and callable(getattr(queries, n)) and getattr(queries, n).__module__ == queries.__name__
    ),
)
def test_reports_run_without_python_workers(spark, capsys, name):
    if name in READS_FILE_HEADERS:
        pytest.skip("reads file headers in tasks")
    text = plan_text(getattr(queries, name)(spark, tables_dir("sf0.001")), capsys)
    assert not [op for op in PYTHON_OPERATORS if op in text]


def test_scans_read_only_needed_columns(spark, capsys):
    text = plan_text(queries.enrolments_by_dependency(spark, tables_dir("sf0.001")), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    columns = [{c.split(":")[0] for c in s.split(",")} for s in schemas]
    assert {"nu_ano_censo", "co_entidade", "qt_mat_bas"} in columns
    assert {"nu_ano_censo", "sg_uf", "co_entidade", "tp_dependencia"} in columns


def test_lookups_decode_without_a_join(spark, capsys):
    text = plan_text(queries.schools_by_dependency(spark, tables_dir("sf0.001")), capsys)
    assert "Join" not in text and "BroadcastExchange" not in text


def test_model_year_read_prunes_partitions(spark, capsys):
    token = uuid.uuid4().hex[:6]
    w = wh.Warehouse(spark, fresh_root("censoflow-plan-"), f"stg_p_{token}", f"ana_p_{token}")
    w.ensure_namespaces()
    w.create_model(DEFAULT_MAPPINGS[0])
    text = plan_text(w.model_table(DEFAULT_MAPPINGS[0]).where("ano_censo = '2025'"), capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*ano_censo", text)


def test_teachers_per_school_multiplies_no_rows(spark, capsys, monkeypatch):
    """Each distinct count has its own partitions, as many as its rows need."""
    monkeypatch.setattr(teachers, "ROWS_A_TASK", 1)
    rows = [("2025", "1", "p", "a"), ("2025", "1", "p", "b"), ("2025", "1", "q", None), ("2025", "1", "q", None), ("2025", None, "p", "a"), ("2024", "1", None, "a")]
    found = teachers.teachers_per_school(spark.createDataFrame(rows, "nu_ano_censo string, co_entidade string, co_pessoa_fisica string, id_turma string"))
    assert {tuple(r) for r in found.collect()} == {("2025", "1", 2, 2, 4), ("2025", None, 1, 1, 1), ("2024", "1", 0, 1, 1)}
    assert "Expand" not in plan_text(found, capsys)
