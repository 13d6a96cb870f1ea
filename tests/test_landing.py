"""Landing-area jobs on a small hand-built landing area.

All file contents are made up for the tests; they carry the defects the
jobs must classify: quoted separators and line breaks, empty and quoted
empty fields, a ragged record, an empty file, a header-only file, colliding
header names, unparseable names and records of the wrong year."""

from __future__ import annotations

import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from censoflow.plans import landing_jobs
from censoflow.plans.warehouse import Warehouse
from censoflow.sources import landing
from tests.filebuild import csv_bytes, fresh_root, write_files

L = "landing/censo_escolar"

ESCOLA_2024 = csv_bytes([
    "NU_ANO_CENSO;CO_ENTIDADE;NO_ENTIDADE;SG_UF",
    '2024;1;"Escola ""A""; anexo";SP',
    '2024;2;"Escola do Sol\nSala 2";RJ',
    "2024;3;;\"\"",
    "2023;4;Escola Velha;MG",
    "2024;5;São José;BA",
])
ESCOLA_2025_OLD = csv_bytes([
    "NU_ANO_CENSO;CO_ENTIDADE;NO_ENTIDADE;SG_UF",
    "2025;1;Um;SP",
    "2025;2;Dois;RJ",
    "2025;2;Dois;RJ",
    "2025;3;Tres;MG",
])
ESCOLA_2025_NEW = csv_bytes([
    "SG_UF;NO_ENTIDADE;CO_ENTIDADE;NU_ANO_CENSO",
    "SP;Um;1;2025",
    "RJ;Dois novo;2;2025",
    "BA;Quatro;4;2025",
    "SP;Um;1;2025",
])
TURMA_RAGGED = csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS", "2025;1;3", "2025;2", "2025;3;4"])
TURMA_OK = csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS", "2025;1;3", "2025;2;07"])
HEADER_ONLY = csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_MAT_BAS"])
DUPLICATE_HEADER = csv_bytes(["A B;a_b", "1;2"])


def validation_area() -> str:
    return write_files(fresh_root(), {
        f"{L}/escola/2024/escola_100.csv": ESCOLA_2024,
        f"{L}/escola/2025/escola_999.csv": ESCOLA_2025_OLD,
        f"{L}/escola/2025/escola_1000.csv": ESCOLA_2025_NEW,
        f"{L}/turma/2025/turma_5.csv": TURMA_RAGGED,
        f"{L}/turma/2025/turma_4.csv": TURMA_OK,
        f"{L}/matricula/2025/matricula_7.csv": b"",
        f"{L}/matricula/2025/matricula_6.csv": HEADER_ONLY,
        f"{L}/docente/2025/docente_3.csv": DUPLICATE_HEADER,
        f"{L}/docente/2025/docente.csv": TURMA_OK,
        f"{L}/docente/2025/docente_4.csv.part": TURMA_OK,
    })


@pytest.fixture(scope="module")
def area():
    return validation_area()


def test_validation_statuses(spark, area):
    got = {r["path"]: (r["status"], r["records"], r["wrong_year"]) for r in landing_jobs.landing_file_validation(spark, area).collect()}
    assert got == {
        f"{L}/escola/2024/escola_100.csv": ("ok", 5, 1),
        f"{L}/escola/2025/escola_999.csv": ("ok", 4, 0),
        f"{L}/escola/2025/escola_1000.csv": ("ok", 4, 0),
        f"{L}/turma/2025/turma_5.csv": ("ragged", 3, None),
        f"{L}/turma/2025/turma_4.csv": ("ok", 2, 0),
        f"{L}/matricula/2025/matricula_7.csv": ("empty", None, None),
        f"{L}/matricula/2025/matricula_6.csv": ("header_only", 0, None),
        f"{L}/docente/2025/docente_3.csv": ("duplicate_header", None, None),
        f"{L}/docente/2025/docente.csv": ("bad_name", None, None),
        f"{L}/docente/2025/docente_4.csv.part": ("not_csv", None, None),
    }


def test_version_audit(spark, area):
    rows = {r["path"]: r for r in landing_jobs.landing_version_audit(spark, area).collect()}
    assert f"{L}/docente/2025/docente_4.csv.part" not in rows
    assert rows[f"{L}/escola/2025/escola_1000.csv"]["is_newest"] is True
    assert rows[f"{L}/escola/2025/escola_999.csv"]["is_newest"] is False
    assert rows[f"{L}/docente/2025/docente.csv"]["table_name"] is None
    assert rows[f"{L}/docente/2025/docente.csv"]["is_newest"] is False


def test_header_columns_flag_collisions(spark, area):
    rows = landing_jobs.header_columns(spark, area).where(F.col("path").endswith("docente_3.csv")).orderBy("position").collect()
    assert [(r["raw_name"], r["column_name"], r["duplicate"]) for r in rows] == [("A B", "a_b", True), ("a_b", "a_b", True)]


def _python_records(path: str) -> list[list[str]]:
    with open(path, "rb") as f:
        text = f.read().decode("ISO-8859-1")
    return list(csv.reader(io.StringIO(text, newline=""), delimiter=";"))


def test_scan_matches_python_csv(spark, area):
    got = {(r["path"], r["record"], r["column_name"]): r["value"] for r in landing_jobs.scan_landing_records(spark, area).collect()}
    expected = {}
    for rel in ["escola/2024/escola_100.csv", "escola/2025/escola_999.csv", "escola/2025/escola_1000.csv", "turma/2025/turma_4.csv"]:
        rows = _python_records(os.path.join(area, L, rel))
        names = [h.lower() for h in rows[0]]
        for i, rec in enumerate(rows[1:], start=1):
            for n, v in zip(names, rec):
                expected[(f"{L}/{rel}", i, n)] = v
    # Python's reader cannot tell an unquoted empty field from a quoted one:
    # the unquoted one is NULL, the quoted one the empty string.
    key = (f"{L}/escola/2024/escola_100.csv", 3, "no_entidade")
    assert got[key] is None
    expected[key] = None
    assert got == expected


def test_changed_school_rows(spark, area):
    got = {r["co_entidade"]: r["change"] for r in landing_jobs.changed_school_rows(spark, area, "2025").collect()}
    assert got == {"2": "changed", "3": "removed", "4": "new"}


def test_changed_school_rows_needs_two_versions(spark, area):
    with pytest.raises(ValueError):
        landing_jobs.changed_school_rows(spark, area, "2024")


def _warehouse(spark, tag):
    import uuid

    token = uuid.uuid4().hex[:6]
    return Warehouse(spark, fresh_root("censoflow-wh-"), f"stg_{tag}_{token}", f"ana_{tag}_{token}")


def test_load_year_replaces_only_its_year(spark):
    root = write_files(fresh_root(), {
        f"{L}/escola/2024/escola_100.csv": ESCOLA_2024,
        f"{L}/escola/2025/escola_999.csv": ESCOLA_2025_OLD,
        f"{L}/escola/2025/escola_1000.csv": ESCOLA_2025_NEW,
        f"{L}/turma/2025/turma_4.csv": TURMA_OK,
    })
    w = _warehouse(spark, "load")
    r24 = {r["table_name"]: r for r in landing_jobs.load_year(spark, root, w, "2024").collect()}
    assert r24["escola"]["rows_loaded"] == 5 and r24["escola"]["column_count"] == 4
    report = {r["table_name"]: r for r in landing_jobs.load_year(spark, root, w, "2025").collect()}
    assert report["escola"]["source_path"] == f"{L}/escola/2025/escola_1000.csv"
    assert report["escola"]["stamp"] == 1000
    first = sorted(w.table(w.staging, "escola").collect())
    landing_jobs.load_year(spark, root, w, "2025")
    assert sorted(w.table(w.staging, "escola").collect()) == first
    by_year = {r["load_year"]: r["count"] for r in w.table(w.staging, "escola").groupBy("load_year").count().collect()}
    assert by_year == {"2024": 5, "2025": 4}
    # Columns are matched by name although the newer file reorders them.
    row = w.table(w.staging, "escola").where("load_year = '2025' AND co_entidade = '4'").first()
    assert (row["nu_ano_censo"], row["no_entidade"], row["sg_uf"]) == ("2025", "Quatro", "BA")
    # Quoted empty stays empty; unquoted empty is NULL; quoted line breaks stay inside the field.
    r3 = w.table(w.staging, "escola").where("load_year = '2024' AND co_entidade = '3'").first()
    assert r3["no_entidade"] is None and r3["sg_uf"] == ""
    r2 = w.table(w.staging, "escola").where("load_year = '2024' AND co_entidade = '2'").first()
    assert r2["no_entidade"] == "Escola do Sol\nSala 2"


def test_failed_table_keeps_previous_rows(spark):
    root = write_files(fresh_root(), {f"{L}/turma/2025/turma_4.csv": TURMA_OK})
    w = _warehouse(spark, "fail")
    landing_jobs.load_year(spark, root, w, "2025")
    before = sorted(w.table(w.staging, "turma").collect())
    write_files(root, {f"{L}/turma/2025/turma_5.csv": TURMA_RAGGED})
    report = landing_jobs.load_year(spark, root, w, "2025").collect()
    assert report == []
    assert sorted(w.table(w.staging, "turma").collect()) == before
    with pytest.raises(landing_jobs.LoadError):
        landing_jobs.load_year(spark, root, w, "2025", strict=True)
    write_files(root, {f"{L}/turma/2025/turma_6.csv": b""})
    landing_jobs.load_year(spark, root, w, "2025")
    assert sorted(w.table(w.staging, "turma").collect()) == before


def test_header_only_reload_empties_year(spark):
    root = write_files(fresh_root(), {f"{L}/turma/2025/turma_4.csv": TURMA_OK})
    w = _warehouse(spark, "empty")
    landing_jobs.load_year(spark, root, w, "2025")
    assert w.table(w.staging, "turma").count() == 2
    write_files(root, {f"{L}/turma/2025/turma_9.csv": csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS"])})
    report = landing_jobs.load_year(spark, root, w, "2025").collect()
    assert report[0]["rows_loaded"] == 0
    assert w.table(w.staging, "turma").count() == 0


def test_bad_name_fails_the_job(spark):
    """A name that does not parse fails its table alone, and a strict load as a whole."""
    root = write_files(fresh_root(), {
        f"{L}/turma/2025/turma_4.csv": TURMA_OK, f"{L}/turma/2025/turma.csv": TURMA_OK, f"{L}/escola/2025/escola_999.csv": ESCOLA_2025_OLD,
    })
    w = _warehouse(spark, "badname")
    assert [(r["table_name"], r["rows_loaded"]) for r in landing_jobs.load_year(spark, root, w, "2025").collect()] == [("escola", 4)]
    assert not w.exists(w.staging, "turma")
    with pytest.raises(landing_jobs.LoadError, match="turma.csv"):
        landing_jobs.load_year(spark, root, w, "2025", strict=True)
    assert not w.exists(w.staging, "turma")


def test_table_name_with_a_dot_is_staged(spark):
    """An archive member without a year in its name lands as a table named ``escola.csv``."""
    root = write_files(fresh_root(), {
        f"{L}/escola.csv/2025/escola.csv_7.csv": ESCOLA_2025_OLD, f"{L}/escola_csv/2025/escola_csv_7.csv": TURMA_OK,
    })
    w = _warehouse(spark, "dotted")
    loaded = landing_jobs.load_year(spark, root, w, "2025", strict=True).collect()
    assert sorted((r["table_name"], r["rows_loaded"]) for r in loaded) == [("escola.csv", 4), ("escola_csv", w.staging_table("escola_csv").count())]
    again = Warehouse.reopen(spark, w.location)
    assert again.staging_table("escola.csv").count() == 4


def test_unknown_column_fails_and_missing_column_is_null(spark):
    root = write_files(fresh_root(), {f"{L}/turma/2024/turma_1.csv": TURMA_OK})
    w = _warehouse(spark, "drift")
    landing_jobs.load_year(spark, root, w, "2024")
    write_files(root, {f"{L}/turma/2025/turma_2.csv": csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS;EXTRA", "2025;1;3;x"])})
    assert landing_jobs.load_year(spark, root, w, "2025").collect() == []
    write_files(root, {f"{L}/turma/2025/turma_3.csv": csv_bytes(["CO_ENTIDADE;NU_ANO_CENSO", "7;2025"])})
    assert [r["rows_loaded"] for r in landing_jobs.load_year(spark, root, w, "2025").collect()] == [1]
    row = w.table(w.staging, "turma").where("load_year = '2025'").first()
    assert (row["co_entidade"], row["qt_tur_bas"]) == ("7", None)


def test_backfill_staging_years(spark, area):
    w = _warehouse(spark, "bf")
    got = {(r["table_name"], r["year"]): (r["status"], r["stamp"], r["rows_loaded"]) for r in landing_jobs.backfill_staging_years(spark, area, w).collect()}
    assert got == {
        ("escola", "2024"): ("loaded", 100, 5),
        ("escola", "2025"): ("loaded", 1000, 4),
        ("turma", "2025"): ("failed", 5, None),
        ("matricula", "2025"): ("failed", 7, None),
        ("docente", "2025"): ("failed", 3, None),
    }
    assert w.table(w.staging, "escola").count() == 9


def test_schema_drift(spark, area):
    rows = {(r["folder"], r["column_name"]): r for r in landing_jobs.schema_drift_report(spark, area).collect()}
    esc = rows[("escola", "co_entidade")]
    assert (esc["files_with"], esc["files_of_folder"], esc["first_stamp"], esc["last_stamp"]) == (3, 3, 100, 1000)
    dup = rows[("docente", "a_b")]
    assert dup["files_with"] == 1 and dup["files_of_folder"] == 2


def test_listing_includes_empty_files(spark, area):
    files = landing.list_landing(spark, area)
    assert files.where(F.col("length") == 0).count() == 1


def test_names_with_spaces_and_plus_signs(spark):
    # Made-up folder and file names with characters that URIs encode.
    root = write_files(fresh_root(), {f"{L}/turma a+b/2025/turma x+y_4.csv": TURMA_OK})
    got = {r["path"]: (r["status"], r["records"]) for r in landing_jobs.landing_file_validation(spark, root).collect()}
    assert got == {f"{L}/turma a+b/2025/turma x+y_4.csv": ("ok", 2)}
    cells = landing_jobs.scan_landing_records(spark, root).collect()
    assert len(cells) == 6 and {r["path"] for r in cells} == {f"{L}/turma a+b/2025/turma x+y_4.csv"}


def test_unnamed_header_field_fails_only_its_table(spark):
    root = write_files(fresh_root(), {
        f"{L}/turma/2025/turma_4.csv": csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;", "2025;1;x"]),
        f"{L}/escola/2025/escola_4.csv": csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE", "2025;1"]),
    })
    w = _warehouse(spark, "unnamed")
    assert [r["table_name"] for r in landing_jobs.load_year(spark, root, w, "2025").collect()] == ["escola"]
    assert not w.exists(w.staging, "turma")


def test_blank_lines_and_single_columns(spark):
    # Made-up files: a blank record makes a file of two columns ragged, whatever
    # its length, and is a record of one column.
    root = write_files(fresh_root(), {
        f"{L}/turma/2025/turma_1.csv": b"NU_ANO_CENSO;B\r\n2025;1\r\n   \r\n",
        f"{L}/turma/2025/turma_2.csv": b"NU_ANO_CENSO;B\r\n2025;1\r\n\r\n2025;2\r\n",
        f"{L}/escola/2025/escola_1.csv": b"NU_ANO_CENSO\r\n2025\r\n\r\n2024\r\n",
        f"{L}/docente/2025/docente_1.csv": b"\r\n",
    })
    got = {r["path"].rsplit("/", 1)[1]: (r["status"], r["records"], r["wrong_year"]) for r in landing_jobs.landing_file_validation(spark, root).collect()}
    assert got == {"turma_1.csv": ("ragged", 2, None), "turma_2.csv": ("ragged", 3, None), "escola_1.csv": ("ok", 3, 2), "docente_1.csv": ("header_only", 0, None)}
    w = _warehouse(spark, "blank")
    assert [(r["table_name"], r["rows_loaded"]) for r in landing_jobs.load_year(spark, root, w, "2025").collect()] == [("escola", 3)]
    assert sorted(map(str, w.staging_table("escola").collect())) == ["Row(nu_ano_censo='2024')", "Row(nu_ano_censo='2025')", "Row(nu_ano_censo=None)"]


def test_backfill_takes_up_new_columns(spark):
    root = write_files(fresh_root(), {
        f"{L}/turma/2024/turma_1.csv": csv_bytes(["NU_ANO_CENSO;A", "2024;1"]),
        f"{L}/turma/2025/turma_1.csv": csv_bytes(["NU_ANO_CENSO;NOVA;A", "2025;x;2"]),
    })
    w = _warehouse(spark, "grow")
    assert {r["status"] for r in landing_jobs.backfill_staging_years(spark, root, w).collect()} == {"loaded"}
    assert sorted(w.staging_table("turma").select("nu_ano_censo", "a", "nova").collect()) == [("2024", "1", None), ("2025", "2", "x")]


def test_stopped_staging_keeps_every_year(spark, monkeypatch):
    """A staging write that stops at any step leaves all old years or has all
    new ones, and the next run completes it."""
    old = {f"{L}/turma/{y}/turma_1.csv": csv_bytes(["NU_ANO_CENSO;A", f"{y};old"]) for y in (2023, 2024)}
    new = {f"{L}/turma/{y}/turma_2.csv": csv_bytes(["NU_ANO_CENSO;A", f"{y};new"]) for y in (2023, 2024, 2025)}
    for step, expected in (("_write_json", ["old", "old"]), ("_show", ["new", "new", "new"])):
        root, w = write_files(fresh_root(), old), _warehouse(spark, "stopped")
        landing_jobs.backfill_staging_years(spark, root, w)
        write_files(root, new)

        def stop(*args):
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, step, stop)
            patch.setattr(Warehouse, "ensure_namespaces", lambda self: None)
            patch.setattr(Warehouse, "create_staging", lambda *args: None)
            with pytest.raises(RuntimeError):
                landing_jobs.backfill_staging_years(spark, root, w)
        values = lambda: sorted(r["a"] for r in w.staging_table("turma").collect())
        assert values() == ["old", "old"]
        w.ensure_namespaces()
        assert values() == expected
        landing_jobs.backfill_staging_years(spark, root, w)
        assert values() == ["new", "new", "new"]


def test_header_columns_from_listed_content(spark):
    """Headers of a listing that holds the files' bytes, with accents and a quoted line break."""
    files = spark.createDataFrame(
        [("a.csv", bytearray(csv_bytes(["NO_MUNICÍPIO;a b", "x;1"]))), ("b.csv", bytearray(csv_bytes(['"A\nB";a_b;C', "1;2;3"])))], "path string, content binary"
    )
    got = landing.header_columns(landing.read_headers_from_content(files)).orderBy("path", "position").collect()
    assert [tuple(r) for r in got] == [
        ("a.csv", 1, "NO_MUNICÍPIO", "no_município", False),
        ("a.csv", 2, "a b", "a_b", False),
        ("b.csv", 1, "A\nB", "a_b", True),
        ("b.csv", 2, "a_b", "a_b", True),
        ("b.csv", 3, "C", "c", False),
    ]
