"""The command line writes reports and runs loads."""

from __future__ import annotations

import os

from censoflow.__main__ import REPORTS, main
from tests.conftest import tables_dir
from tests.filebuild import fresh_root


def test_report_command_writes_parquet(spark):
    out = os.path.join(fresh_root("censoflow-cli-"), "report")
    assert "enrolments_by_dependency" in REPORTS and "read_table" not in REPORTS and "SparkSession" not in REPORTS
    assert main(["report", "enrolments_by_dependency", "--tables", tables_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["ano_censo", "sigla_uf", "dependencia_administrativa", "quantidade_matriculas"]


def test_load_year_command_stages_files(spark):
    from tests.filebuild import csv_bytes, write_files

    # Made-up landing file for one table and year.
    root = write_files(fresh_root("censoflow-cli-"), {
        "landing/censo_escolar/turma/2025/turma_7.csv": csv_bytes(["NU_ANO_CENSO;CO_ENTIDADE;QT_TUR_BAS", "2025;1;3"]),
    })
    warehouse = fresh_root("censoflow-cli-wh-")
    assert main(["load-year", "--storage", root, "--warehouse", warehouse, "--year", "2025"]) == 0
    assert spark.table("staging.turma").where("load_year = '2025'").count() == 1
    spark.sql("DROP DATABASE IF EXISTS staging CASCADE")
    spark.sql("DROP DATABASE IF EXISTS analytics CASCADE")
