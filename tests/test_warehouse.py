"""Model tables, keys, lookups, merges, views and the end-to-end run, on
small made-up census rows."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from censoflow.config import DEFAULT_MAPPINGS
from censoflow.operators.keys import assign_surrogate_keys, natural_key_violations
from censoflow.plans import census_run, metrics, views
from censoflow.plans import warehouse as wh
from tests.filebuild import csv_bytes, fresh_root, write_files, write_zip
from tests.test_golden import ESCOLA, ESCOLA_COLS, MATRICULA, TURMA

ESCOLA_MAP = DEFAULT_MAPPINGS[0]


def _warehouse(spark, tag):
    token = uuid.uuid4().hex[:6]
    return wh.Warehouse(spark, fresh_root("censoflow-wh-"), f"stg_{tag}_{token}", f"ana_{tag}_{token}")


def staging_tables(spark):
    escola = spark.createDataFrame(ESCOLA, ", ".join(f"{c} string" for c in ESCOLA_COLS))
    turma = spark.createDataFrame(TURMA, "nu_ano_censo string, co_entidade string, qt_tur_bas string")
    matricula = spark.createDataFrame(MATRICULA, "nu_ano_censo string, co_entidade string, qt_mat_bas string")
    docente = spark.createDataFrame([("2024", "1"), ("2025", "1"), ("2025", "2")], "nu_ano_censo string, co_entidade string")
    return {"escola": escola, "turma": turma, "matricula": matricula, "docente": docente}


@pytest.fixture(scope="module")
def staging(spark):
    return staging_tables(spark)


def test_surrogate_keys_unique_above_max_and_split_free(spark, staging):
    rows = wh.project_year(staging["escola"], ESCOLA_MAP, "2025")
    sets = []
    for parts in (1, 3, 7):
        keyed = assign_surrogate_keys(rows.repartition(parts), "sk_escola", 41).collect()
        keys = [r["sk_escola"] for r in keyed]
        assert len(keys) == len(set(keys)) == 9
        assert min(keys) == 42
        sets.append(set(keys))
    assert sets[0] == sets[1] == sets[2]


def test_transform_year_is_repeatable_and_leaves_other_years(spark, staging):
    w = _warehouse(spark, "tr")
    out1 = {r["target_table"]: r for r in wh.transform_year(w, staging, DEFAULT_MAPPINGS, "2024").collect()}
    assert out1["dim_escola"]["rows_for_year"] == 1 and out1["dim_escola"]["column_count"] == 15
    first_2024 = sorted(w.model_table(ESCOLA_MAP).drop("sk_escola").collect())
    wh.transform_year(w, staging, DEFAULT_MAPPINGS, "2025")
    rows_a = Counter(tuple(r) for r in w.model_table(ESCOLA_MAP).where("ano_censo = '2025'").drop("sk_escola").collect())
    wh.transform_year(w, staging, DEFAULT_MAPPINGS, "2025")
    rows_b = Counter(tuple(r) for r in w.model_table(ESCOLA_MAP).where("ano_censo = '2025'").drop("sk_escola").collect())
    assert rows_a == rows_b and sum(rows_a.values()) == 9
    assert sorted(w.model_table(ESCOLA_MAP).where("ano_censo = '2024'").drop("sk_escola").collect()) == first_2024
    keys = [r["sk_escola"] for r in w.model_table(ESCOLA_MAP).collect()]
    assert len(keys) == len(set(keys))
    assert w.model_table(ESCOLA_MAP).columns[0] == "sk_escola"


def test_empty_year_drops_the_partition(spark, staging):
    w = _warehouse(spark, "emp")
    wh.transform_year(w, staging, DEFAULT_MAPPINGS, "2025")
    empty = {k: v.where("1 = 0") for k, v in staging.items()}
    wh.transform_year(w, empty, DEFAULT_MAPPINGS, "2025")
    assert w.model_table(ESCOLA_MAP).count() == 0


def test_lookup_upsert_keeps_keys_and_other_codes(spark):
    w = _warehouse(spark, "lk")
    current = spark.createDataFrame(
        [("dependencia_administrativa", 5, "1", "old"), ("dependencia_administrativa", 8, "7", "x")],
        "lookup_name string, sk long, code string, label string",
    )
    first = {(r["lookup_name"], r["code"]): (r["sk"], r["label"]) for r in wh.upsert_lookups(w, current).collect()}
    assert first[("dependencia_administrativa", "1")] == (5, "federal")
    assert first[("dependencia_administrativa", "7")] == (8, "x")
    new_keys = [first[("dependencia_administrativa", c)][0] for c in "234"]
    assert len(set(new_keys)) == 3 and min(new_keys) > 8
    assert {first[("localizacao", c)][1] for c in "12"} == {"urbana", "rural"}
    again = {(r["lookup_name"], r["code"]): (r["sk"], r["label"]) for r in wh.upsert_lookups(w).collect()}
    assert again == first


def test_merge_by_business_key(spark, staging):
    w = _warehouse(spark, "mg")
    source = wh.project_year(staging["escola"], ESCOLA_MAP, "2025")
    changed = source.withColumn("nome_escola", F.when(F.col("id_escola") == "5", F.lit("Outra")).otherwise(F.col("nome_escola")))
    conflicting = source.unionByName(changed.where("id_escola = '5'"))
    keys = ["ano_censo", "id_escola"]
    first = {r["id_escola"]: r for r in wh.merge_by_business_key(w, ESCOLA_MAP, conflicting, keys).collect()}
    assert "5" not in first and len(first) == 7
    rejects = w.table(w.analytics, "dim_escola_rejects").collect()
    assert {r["id_escola"] for r in rejects} == {"5"} and len(rejects) == 2
    second = {r["id_escola"]: r for r in wh.merge_by_business_key(w, ESCOLA_MAP, source, keys).collect()}
    assert {k: second[k]["sk_escola"] for k in first} == {k: v["sk_escola"] for k, v in first.items()}
    assert second["5"]["nome_escola"] == "Escola Cinco"
    third = {r["id_escola"]: tuple(r) for r in wh.merge_by_business_key(w, ESCOLA_MAP, source, keys).collect()}
    assert third == {k: tuple(v) for k, v in second.items()}


def test_published_views_match_dataframe_forms(spark, staging):
    w = _warehouse(spark, "vw")
    wh.backfill_model_years(w, staging, DEFAULT_MAPPINGS)
    wh.upsert_lookups(w)
    listed = views.publish_metric_views(w, DEFAULT_MAPPINGS).collect()
    assert len(listed) == 31 and all(r["has_comment"] for r in listed)
    a = w.analytics
    e, t, m = staging["escola"], staging["turma"], staging["matricula"]
    pairs = {
        "view_escolas_por_uf_dependencia": metrics.schools_by_dependency(e),
        "view_escolas_por_uf_localizacao": metrics.schools_by_location(e),
        "view_percentual_escolas_infraestrutura": metrics.infrastructure_coverage(e),
        "view_turmas_por_escola_uf": metrics.classes_per_school(t, e),
        "view_matriculas_por_uf_dependencia": metrics.enrolments_by_dependency(m, e),
        "view_razao_alunos_por_turma": metrics.students_per_class(m, t, e),
    }
    for view, df in pairs.items():
        got = sorted(spark.table(f"{a}.{view}").collect(), key=repr)
        assert got == sorted(df.collect(), key=repr), view
    # Views are not materialised: a later load shows without republishing.
    before = spark.table(f"{a}.view_escolas_por_uf_dependencia").count()
    extra = spark.createDataFrame([("2026",) + r[1:] for r in ESCOLA[:1]], e.schema)
    wh.transform_year(w, {"escola": extra}, DEFAULT_MAPPINGS[:1], "2026")
    assert spark.table(f"{a}.view_escolas_por_uf_dependencia").count() == before + 1


def test_backfill_model_years_counts(spark, staging):
    w = _warehouse(spark, "bm")
    got = {(r["target_table"], r["ano_censo"]): r["rows"] for r in wh.backfill_model_years(w, staging, DEFAULT_MAPPINGS).collect()}
    assert got[("dim_escola", "2025")] == 9 and got[("dim_escola", "2024")] == 1
    assert got[("fato_matricula", "2025")] == 9 and got[("dim_turma", "2025")] == 7
    again = {(r["target_table"], r["ano_censo"]): r["rows"] for r in wh.backfill_model_years(w, staging, DEFAULT_MAPPINGS).collect()}
    assert again == got
    keys = [r["sk_escola"] for r in w.model_table(ESCOLA_MAP).collect()]
    assert len(keys) == len(set(keys))


def test_key_gate_reports_repeats(spark, staging):
    v = natural_key_violations(staging["escola"], ["nu_ano_censo", "co_entidade"]).collect()
    assert [(r["co_entidade"], r["copies"], r["distinct_versions"]) for r in v] == [("4", 2, 1)]


def _zip_census(root: str) -> None:
    # Made-up census files for one year, packed like a yearly archive.
    escola = csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;NO_ENTIDADE;SG_UF;CO_MUNICIPIO;NO_MUNICIPIO;TP_DEPENDENCIA;TP_LOCALIZACAO;"
                        "IN_INTERNET;IN_BIBLIOTECA;IN_LABORATORIO_INFORMATICA;IN_LABORATORIO_CIENCIAS;IN_AGUA_POTAVEL;IN_ENERGIA_REDE_PUBLICA",
                        "2025;1;Um;SP;1;A;2;1;1;1;0;0;1;1", "2025;2;Dois;SP;1;A;3;2;0;1;0;0;1;1", "2024;3;Velha;RJ;2;B;4;1;1;1;1;1;1;1"])
    turma = csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS", "2025;1;4", "2025;2;3"])
    matricula = csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_MAT_BAS", "2025;1;100", "2025;2;51"])
    docente = csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE", "2025;1", "2025;1", "2025;2"])
    write_zip(root, "raw/censo_escolar/2025/micro_2025.zip", {
        "m/dados/TABELA_ESCOLA_2025.CSV": escola, "m/dados/Tabela_Turma_2025.csv": turma,
        "m/dados/Tabela_Matricula_2025.csv": matricula, "m/dados/Tabela_Docente_2025.csv": docente,
    })


def test_run_census_year_end_to_end(spark):
    root = fresh_root("censoflow-run-")
    _zip_census(root)
    # An older, ragged landing version must lose to the archive's version.
    write_files(root, {"landing/censo_escolar/turma/2025/turma_10.csv": csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS", "2025;1"])})
    w = _warehouse(spark, "run")
    out = {r["target_table"]: r["rows_for_year"] for r in census_run.run_census_year(spark, root, w, 2025, "raw/censo_escolar/2025/micro_2025.zip", 2000, reset=True).collect()}
    assert out == {"dim_escola": 2, "dim_docente": 3, "dim_turma": 2, "fato_matricula": 2}
    ratio = spark.table(f"{w.analytics}.view_razao_alunos_por_turma").collect()
    assert [(r["sigla_uf"], str(r["razao_alunos_por_turma"])) for r in ratio] == [("SP", "21.57")]
    again = {r["target_table"]: r["rows_for_year"] for r in census_run.run_census_year(spark, root, w, 2025, "raw/censo_escolar/2025/micro_2025.zip", 2001, reset=True).collect()}
    assert again == out
    assert census_run.model_rows_for_year(w, DEFAULT_MAPPINGS, "2025").count() == 4


def test_run_stages_members_without_a_year_in_their_name(spark):
    """Such a member lands as the table ``turma.csv``, which feeds no model table."""
    root = fresh_root("censoflow-run-")
    # Made-up census files.
    turma = csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS", "2025;1;4", "2025;2;3"])
    write_zip(root, "raw/censo_escolar/2025/micro_2025.zip", {"m/dados/Tabela_Turma_2025.csv": turma, "m/dados/Tabela_Turma.csv": turma})
    w = _warehouse(spark, "undated")
    out = {r["target_table"]: r["rows_for_year"] for r in census_run.run_census_year(spark, root, w, 2025, "raw/censo_escolar/2025/micro_2025.zip", 2000, reset=True).collect()}
    assert out == {"dim_escola": 0, "dim_docente": 0, "dim_turma": 2, "fato_matricula": 0}
    assert w.staging_table("turma.csv").count() == 2


def test_run_rejects_early_years_before_any_change(spark):
    root = fresh_root("censoflow-run-")
    w = _warehouse(spark, "early")
    with pytest.raises(ValueError):
        census_run.run_census_year(spark, root, w, 1994, "raw/censo_escolar/1994/x.zip", 1, reset=True)
    assert not spark.catalog.databaseExists(w.staging)


def test_restart_after_stop_matches_clean_run(spark):
    root = fresh_root("censoflow-run-")
    _zip_census(root)
    clean = _warehouse(spark, "clean")
    expected = sorted(census_run.run_census_year(spark, root, clean, 2025, "raw/censo_escolar/2025/micro_2025.zip", 3000).collect())
    w = _warehouse(spark, "restart")
    from censoflow.plans.landing_jobs import load_year
    from censoflow.sources.archives import extract_archive

    extract_archive(spark, root, "raw/censo_escolar/2025/micro_2025.zip", 3001)
    load_year(spark, root, w, "2025")
    wh.transform_year(w, census_run.staging_inputs(w, DEFAULT_MAPPINGS[:1]), DEFAULT_MAPPINGS[:1], "2025")
    got = sorted(census_run.run_census_year(spark, root, w, 2025, "raw/censo_escolar/2025/micro_2025.zip", 3002).collect())
    assert got == expected
    for m in DEFAULT_MAPPINGS:
        a = Counter(tuple(r) for r in clean.model_table(m).drop(m.key_column).collect())
        b = Counter(tuple(r) for r in w.model_table(m).drop(m.key_column).collect())
        assert a == b


def test_key_gate_refuses_duplicate_keys(spark, staging):
    w = _warehouse(spark, "gate")
    wh.transform_year(w, staging, DEFAULT_MAPPINGS[:1], "2025")
    before = sorted(w.model_table(ESCOLA_MAP).collect())
    with pytest.raises(ValueError, match="key check"):
        wh.transform_year(w, staging, DEFAULT_MAPPINGS[:1], "2025", key_gate=("dim_escola",))
    assert sorted(w.model_table(ESCOLA_MAP).collect()) == before


def test_typed_schools_and_quarantine(spark):
    from censoflow.plans.quality import write_typed_schools

    w = _warehouse(spark, "typed")
    w.ensure_namespaces()
    cols = ["nu_ano_censo", "co_entidade", "sg_uf", "tp_dependencia", "tp_localizacao", "qt_salas_utilizadas",
            "in_internet", "in_biblioteca", "in_laboratorio_informatica", "in_laboratorio_ciencias", "in_agua_potavel",
            "in_energia_rede_publica"]
    rows = [
        ("2025", "11", "SP", "02", None, "7", "1", "0", None, "1", "1", "1"),
        ("2025", "12", "SP", " 2", "1", "7", "1", "0", "0", "1", "1", "1"),
        ("2025", "13", "SP", "1", "1", "7", "S", "0", "0", "1", "1", "1"),
        ("", "14", "SP", "1", "1", "7", "1", "0", "0", "1", "1", "1"),
    ]
    escola = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    typed = write_typed_schools(escola, f"{w.analytics}.escola_tipada", f"{w.analytics}.escola_quarentena").collect()
    assert [(r["id_escola"], r["id_dependencia_administrativa"], r["id_localizacao"], r["possui_laboratorio_informatica"]) for r in typed] == [(11, 2, None, None)]
    bad = {r["co_entidade"]: r["failed_column"] for r in spark.table(f"{w.analytics}.escola_quarentena").collect()}
    assert bad == {"12": "tp_dependencia", "13": "in_internet", "14": "nu_ano_censo"}


def test_flattened_star_view(spark, staging):
    from censoflow.plans.star import flattened_school_star

    w = _warehouse(spark, "star")
    wh.backfill_model_years(w, staging, DEFAULT_MAPPINGS)
    wh.upsert_lookups(w)
    view = views.publish_flattened_star(w)
    got = sorted(spark.table(view).collect(), key=repr)
    assert got == sorted(flattened_school_star(staging["escola"], staging["turma"], staging["matricula"]).collect(), key=repr)
    assert spark.catalog.getTable(view).description


def test_merge_matches_null_key_parts(spark, staging):
    w = _warehouse(spark, "mgnull")
    source = wh.project_year(staging["escola"], ESCOLA_MAP, "2025").withColumn(
        "id_escola", F.when(F.col("id_escola") == "7", F.lit(None)).otherwise(F.col("id_escola"))
    )
    keys = ["ano_censo", "id_escola"]
    first = sorted(tuple(r) for r in wh.merge_by_business_key(w, ESCOLA_MAP, source, keys).collect())
    second = sorted(tuple(r) for r in wh.merge_by_business_key(w, ESCOLA_MAP, source, keys).collect())
    assert first == second and len(first) == 8


def test_lookup_violations_found_before_writing(spark):
    bad = spark.createDataFrame(
        [("localizacao", 1, "1", "urbana"), ("localizacao", 1, "2", "rural"), ("localizacao", 3, "3", None)],
        "lookup_name string, sk long, code string, label string",
    )
    problems = {r["problem"] for r in wh.lookup_violations(bad).collect()}
    assert problems == {"duplicate_key", "null_value"}


def test_flattened_star_view_ignores_extra_lookup_codes(spark, staging):
    from censoflow.plans.star import flattened_school_star

    w = _warehouse(spark, "star2")
    wh.backfill_model_years(w, staging, DEFAULT_MAPPINGS)
    # A made-up lookup state with a label for the unknown code 9.
    current = spark.createDataFrame([("dependencia_administrativa", 9, "9", "outra")], "lookup_name string, sk long, code string, label string")
    wh.upsert_lookups(w, current)
    view = views.publish_flattened_star(w)
    got = sorted(spark.table(view).collect(), key=repr)
    assert got == sorted(flattened_school_star(staging["escola"], staging["turma"], staging["matricula"]).collect(), key=repr)


def test_metric_views_take_labels_from_the_lookup_tables(spark, staging):
    w = _warehouse(spark, "vw2")
    wh.backfill_model_years(w, staging, DEFAULT_MAPPINGS)
    # A made-up lookup state with a label for the unknown code 9.
    current = spark.createDataFrame([("dependencia_administrativa", 9, "9", "outra")], "lookup_name string, sk long, code string, label string")
    wh.upsert_lookups(w, current)
    views.publish_metric_views(w, DEFAULT_MAPPINGS)
    got = [tuple(r) for r in spark.table(f"{w.analytics}.view_escolas_por_uf_dependencia").collect()]
    seeded = [tuple(r) for r in metrics.schools_by_dependency(staging["escola"]).collect()]
    assert ("2025", "SP", "outra", 1) in got
    unlabelled = [(year, state, None if label == "outra" else label, n) for year, state, label, n in got]
    assert sorted(unlabelled, key=repr) == sorted(seeded, key=repr)


def test_stopped_writes_leave_the_previous_rows(spark, staging, monkeypatch):
    """A write that stops before its rows are complete changes neither the
    lookups nor a model year, and the next run succeeds."""
    from pyspark.sql import DataFrameWriter

    w = _warehouse(spark, "stop")
    wh.transform_year(w, staging, DEFAULT_MAPPINGS, "2024")
    mapping = ESCOLA_MAP
    lookups = lambda: sorted(map(tuple, w.read_lookup("localizacao").collect()))
    model = lambda: sorted(map(tuple, w.model_table(mapping).collect()), key=repr)
    before = lookups(), model()
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError):
        wh.upsert_lookups(w)
    with pytest.raises(RuntimeError):
        w.replace_model_year(mapping, "2024", wh.project_year(staging["escola"], mapping, "2024"))
    assert (lookups(), model()) == before
    monkeypatch.undo()
    wh.transform_year(w, staging, DEFAULT_MAPPINGS, "2024")
    assert lookups() == before[0] and len(model()) == len(before[1])


def test_conflicting_lookup_codes_fail_before_any_write(spark):
    w = _warehouse(spark, "stop")
    current = spark.createDataFrame([("localizacao", 1, "1", "urbana"), ("localizacao", 2, "1", "urbana")], "lookup_name string, sk bigint, code string, label string")
    with pytest.raises(ValueError):
        wh.upsert_lookups(w, current)
    assert w.read_lookup("localizacao") is None


def test_lookup_label_drift(spark):
    rows = [("localizacao", 4, "1", "urbana "), ("localizacao", 5, "2", "rural"), ("localizacao", 6, "9", "x")]
    current = spark.createDataFrame(rows, "lookup_name string, sk bigint, code string, label string")
    assert [tuple(r) for r in wh.lookup_label_drift(current).collect()] == [("localizacao", "1", 4, "urbana ", "urbana")]


RUN_YEAR = """
import sys
from censoflow.config import DEFAULT_MAPPINGS
from censoflow.plans import views, warehouse
from censoflow.session import census_session
from tests.test_warehouse import staging_tables

location, year = sys.argv[1:]
spark = census_session("local[2]", conf={"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": location + "-checkpoints", "spark.sql.warehouse.dir": location + "-spark"})
w = warehouse.Warehouse(spark, location, "stg_apart", "ana_apart")
warehouse.transform_year(w, staging_tables(spark), DEFAULT_MAPPINGS, year)
views.publish_metric_views(w, DEFAULT_MAPPINGS)
"""


def test_years_of_separate_processes_meet_in_the_stored_warehouse(spark, staging):
    location = fresh_root("censoflow-wh-") + "/apart"
    for year in ("2025", "2024"):
        subprocess.run([sys.executable, "-c", RUN_YEAR, location, year], check=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    w = wh.Warehouse.reopen(spark, location)
    assert (w.staging, w.analytics) == ("stg_apart", "ana_apart")
    whole = _warehouse(spark, "whole")
    wh.backfill_model_years(whole, {t: df.where("nu_ano_censo IN ('2024', '2025')") for t, df in staging.items()}, DEFAULT_MAPPINGS)
    views.publish_metric_views(whole, DEFAULT_MAPPINGS)
    values = lambda of: sorted(map(tuple, views.metric_values(of).collect()), key=repr)
    assert {r[1] for r in values(w)} == {"2024", "2025"} and values(w) == values(whole)
    keys = [r[0] for r in w.model_table(ESCOLA_MAP).select(ESCOLA_MAP.key_column).collect()]
    assert len(keys) == len(set(keys))
    w.close()
    with pytest.raises(ValueError):
        wh.Warehouse.reopen(spark, location + "-none")
