"""The staging-to-model mapping read from its configuration table."""

from __future__ import annotations

from censoflow.config import DEFAULT_MAPPINGS, mappings_from_table
from censoflow.sources.tables import read_table
from tests.conftest import tables_dir


def test_mapping_table_matches_the_shipped_mapping(spark):
    table = read_table(spark, tables_dir("sf0.001"), "column_mappings")
    assert mappings_from_table(table) == DEFAULT_MAPPINGS
    # A repeated configuration row is a copy and changes nothing.
    assert mappings_from_table(table.unionByName(table.limit(3))) == DEFAULT_MAPPINGS


def test_mapping_properties():
    escola = DEFAULT_MAPPINGS[0]
    assert escola.key_column == "sk_escola"
    assert escola.target_year_column == "ano_censo"
    assert escola.target_columns[:2] == ["ano_censo", "id_escola"]
    assert [m.target_table for m in DEFAULT_MAPPINGS] == ["dim_escola", "dim_docente", "dim_turma", "fato_matricula"]
