"""Each table-driven report equals its SQL statement run by DuckDB."""

from __future__ import annotations

import pytest

from censoflow import queries
from censoflow.plans import metrics, quality, star, teachers
from censoflow.sources import archives, landing
from tests.conftest import assert_same_rows, duckdb_rows, tables_dir

ALL = ["escola", "turma", "matricula", "docente", "landing_files", "archive_entries"]

CASES = {
    "schools_by_dependency": metrics.SCHOOLS_BY_DEPENDENCY_SQL,
    "schools_by_location": metrics.SCHOOLS_BY_LOCATION_SQL,
    "infrastructure_coverage": metrics.INFRASTRUCTURE_COVERAGE_SQL,
    "infrastructure_by_municipality": metrics.INFRASTRUCTURE_BY_MUNICIPALITY_SQL,
    "classes_per_school": metrics.CLASSES_PER_SCHOOL_SQL,
    "enrolments_by_dependency": metrics.ENROLMENTS_BY_DEPENDENCY_SQL,
    "enrolments_by_municipality": metrics.ENROLMENTS_BY_MUNICIPALITY_SQL,
    "students_per_class": metrics.STUDENTS_PER_CLASS_SQL,
    "state_year_dashboard": metrics.STATE_YEAR_DASHBOARD_SQL,
    "year_over_year_enrolment_change": metrics.YEAR_OVER_YEAR_ENROLMENT_CHANGE_SQL,
    "students_per_teacher_by_state": metrics.STUDENTS_PER_TEACHER_BY_STATE_SQL,
    "teachers_by_state": teachers.TEACHERS_BY_STATE_SQL,
    "teachers_per_school": teachers.TEACHERS_PER_SCHOOL_SQL,
    "teachers_by_municipality": teachers.TEACHERS_BY_MUNICIPALITY_SQL,
    "natural_key_violations": quality.NATURAL_KEY_VIOLATIONS_SQL,
    "orphan_fact_report": quality.ORPHAN_FACT_REPORT_SQL,
    "schools_missing_facts": quality.SCHOOLS_MISSING_FACTS_SQL,
    "unknown_code_report": quality.UNKNOWN_CODE_REPORT_SQL,
    "staging_column_profile": quality.STAGING_COLUMN_PROFILE_SQL,
    "staging_rows_by_year": quality.STAGING_ROWS_BY_YEAR_SQL,
    "type_staging_columns": quality.TYPE_STAGING_COLUMNS_SQL,
    "flattened_school_star": star.FLATTENED_SCHOOL_STAR_SQL,
    "enrolments_by_location": metrics.ENROLMENTS_BY_LOCATION_SQL,
    "enrolments_by_sex": metrics.ENROLMENTS_BY_SEX_SQL,
    "students_per_class_by_dependency": metrics.STUDENTS_PER_CLASS_BY_DEPENDENCY_SQL,
    "select_archive_members": archives.SELECT_ARCHIVE_MEMBERS_SQL,
    "landing_version_audit": landing.LANDING_VERSION_AUDIT_SQL,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    d = tables_dir(folder)
    df = getattr(queries, name)(spark, d)
    assert_same_rows(df, duckdb_rows(d, CASES[name], ALL))


@pytest.mark.parametrize("name", ["enrolments_by_dependency", "teachers_by_municipality", "rank_states_by_schools", "flattened_school_star"])
def test_results_independent_of_shuffle_partitions(spark, name):
    d = tables_dir("sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = getattr(queries, name)(spark, d)
        one_rows = one.drop("ordinal").collect() if "ordinal" in one.columns else one.collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = getattr(queries, name)(spark, d)
        many_rows = many.drop("ordinal").collect() if "ordinal" in many.columns else many.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(one_rows, key=repr) == sorted(many_rows, key=repr)
