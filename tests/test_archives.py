"""Archive listing, member selection and landing on small made-up ZIPs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from censoflow.sources import archives
from tests.filebuild import fresh_root, write_zip

ESCOLA = b"NU_ANO_CENSO;CO_ENTIDADE\r\n2025;1\r\n"
DOCENTE = b"NU_ANO_CENSO;CO_ENTIDADE\r\n2024;9\r\n"

MEMBERS = {
    "micro/": None,
    "micro/DADOS/": None,
    "micro/DADOS/Tabela_Docente_2024.CSV": DOCENTE,
    "micro/DADOS/Tabela_Escola_2025.csv": ESCOLA,
    "micro/DADOS/Tabela_Escola_Extra_2025.csv": ESCOLA,
    "micro/DADOS/Tabela_Gestor_2025.csv": ESCOLA,
    "micro/DADOS/Tabela_Escola_2025.txt": ESCOLA,
    "micro/DADOS/Tabela_Matricula_2025.csv.bak": ESCOLA,
    "micro/DADOS/sub/Tabela_Turma_2025.csv": ESCOLA,
    "micro/anexos/Tabela_Escola_2025.csv": ESCOLA,
    "micro/leia-me/Leia-me 2025.pdf": b"%PDF made up",
}


def archive_root(members=MEMBERS, name="raw/censo_escolar/2025/micro_2025.zip") -> str:
    root = fresh_root("censoflow-zip-")
    write_zip(root, name, members)
    return root


def test_list_members(spark):
    root = archive_root()
    rows = {r["member_path"]: r for r in archives.list_archive_members(spark, root).collect()}
    assert set(rows) == set(MEMBERS)
    assert rows["micro/DADOS/"]["is_directory"] is True and rows["micro/DADOS/"]["file_size"] == 0
    assert rows["micro/DADOS/"]["base_name"] == "DADOS"
    assert rows["micro/DADOS/Tabela_Escola_2025.csv"]["file_size"] == len(ESCOLA)
    assert rows["micro/leia-me/Leia-me 2025.pdf"]["base_name"] == "Leia-me 2025.pdf"
    assert {r["archive_path"] for r in rows.values()} == {"raw/censo_escolar/2025/micro_2025.zip"}


def test_select_members(spark):
    root = archive_root()
    members = archives.archive_members(archives.list_archives(spark, root))
    got = {r["member_path"]: (r["table_name"], r["year"]) for r in archives.select_members(members).collect()}
    assert got == {
        "micro/DADOS/Tabela_Docente_2024.CSV": ("docente", "2025"),
        "micro/DADOS/Tabela_Escola_2025.csv": ("escola", "2025"),
        "micro/DADOS/Tabela_Escola_Extra_2025.csv": ("escola_extra", "2025"),
        "micro/DADOS/sub/Tabela_Turma_2025.csv": ("turma", "2025"),
    }


def test_empty_keyword_selects_every_csv_in_data_folder(spark):
    root = archive_root()
    members = archives.archive_members(archives.list_archives(spark, root))
    got = {r["member_path"] for r in archives.select_members(members, keywords="").collect()}
    assert "micro/DADOS/Tabela_Gestor_2025.csv" in got
    assert "micro/anexos/Tabela_Escola_2025.csv" not in got


def test_extract_copies_bytes_unchanged(spark):
    root = archive_root()
    landed = {r["member_path"]: r for r in archives.extract_archive(spark, root, "raw/censo_escolar/2025/micro_2025.zip", 1700000000).collect()}
    assert len(landed) == 4
    row = landed["micro/DADOS/Tabela_Escola_2025.csv"]
    assert row["landing_path"] == "landing/censo_escolar/escola/2025/escola_1700000000.csv"
    with open(os.path.join(root, row["landing_path"]), "rb") as f:
        assert f.read() == ESCOLA
    assert row["bytes"] == len(ESCOLA)
    assert not [n for _, _, files in os.walk(os.path.join(root, "landing")) for n in files if n.endswith(".tmp")]


def test_extract_fails_on_clash(spark):
    members = dict(MEMBERS)
    members["micro/DADOS/sub/TABELA_ESCOLA_2025.CSV"] = ESCOLA
    root = archive_root(members)
    with pytest.raises(ValueError, match="landing path"):
        archives.extract_archive(spark, root, "raw/censo_escolar/2025/micro_2025.zip", 1)
    assert not os.path.exists(os.path.join(root, "landing"))


def test_extract_fails_when_nothing_selected(spark):
    root = archive_root({"micro/anexos/Tabela_Escola_2025.csv": ESCOLA})
    with pytest.raises(ValueError, match="no archive member"):
        archives.extract_archive(spark, root, "raw/censo_escolar/2025/micro_2025.zip", 1)


def test_extract_rejects_empty_member(spark):
    root = archive_root({"micro/dados/Tabela_Escola_2025.csv": b""})
    with pytest.raises(ValueError, match="empty"):
        archives.extract_archive(spark, root, "raw/censo_escolar/2025/micro_2025.zip", 1)


def test_extract_all_archives_stamps_in_path_order(spark):
    root = archive_root()
    write_zip(root, "raw/censo_escolar/2024/a_2024.zip", {"m/dados/Tabela_Escola_2024.csv": ESCOLA})
    landed = archives.extract_all_archives(spark, root, 500).select("archive_path", "landing_path").collect()
    paths = {r["landing_path"] for r in landed}
    assert "landing/censo_escolar/escola/2024/escola_500.csv" in paths
    assert "landing/censo_escolar/escola/2025/escola_501.csv" in paths
    assert len(landed) == 5


def test_extract_all_fails_if_an_archive_has_nothing(spark):
    root = archive_root()
    write_zip(root, "raw/censo_escolar/2024/a_2024.zip", {"m/outros/Tabela_Escola_2024.csv": ESCOLA})
    with pytest.raises(ValueError, match="no member selected"):
        archives.extract_all_archives(spark, root, 500)
    assert not os.path.exists(os.path.join(root, "landing"))


def test_members_spread_over_tasks(spark):
    root = archive_root()
    members = archives.archive_members(archives.list_archives(spark, root))
    plan = archives.plan_landing(archives.select_members(members), F.lit(1))
    assert plan.count() == 4


def test_extract_refuses_to_overwrite_a_version(spark):
    root = archive_root()
    archives.extract_archive(spark, root, "raw/censo_escolar/2025/micro_2025.zip", 77)
    with pytest.raises(ValueError, match="already exist"):
        archives.extract_archive(spark, root, "raw/censo_escolar/2025/micro_2025.zip", 77)


def test_archive_names_with_spaces(spark):
    root = archive_root(name="raw/censo_escolar/2025/micro dados+extra 2025.zip")
    rows = archives.list_archive_members(spark, root).collect()
    assert {r["archive_path"] for r in rows} == {"raw/censo_escolar/2025/micro dados+extra 2025.zip"}
