"""Ready-to-run census reports over a folder of Parquet tables.

Each function takes a session and the folder holding the census tables
(``escola``, ``turma``, ``matricula``, ``docente`` and the configuration
tables, one ``<name>.parquet`` each) and returns the report as a lazy
DataFrame.  The DataFrame-level logic lives in :mod:`censoflow.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censoflow.plans import history, landing_jobs, metrics, quality, star, teachers, warehouse
from censoflow.sources import archives, landing
from censoflow.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def schools_by_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct schools per census year, state and dependency label."""
    return metrics.schools_by_dependency(*_t(spark, tables_dir, "escola"))


def schools_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct schools per census year, state and location label."""
    return metrics.schools_by_location(*_t(spark, tables_dir, "escola"))


def infrastructure_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools and infrastructure percentages per census year and state."""
    return metrics.infrastructure_coverage(*_t(spark, tables_dir, "escola"))


def infrastructure_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infrastructure coverage per census year, state and municipality."""
    return metrics.infrastructure_by_municipality(*_t(spark, tables_dir, "escola"))


def classes_per_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes, schools with classes and mean classes per school."""
    return metrics.classes_per_school(*_t(spark, tables_dir, "turma", "escola"))


def enrolments_by_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments of known schools per census year, state and dependency."""
    return metrics.enrolments_by_dependency(*_t(spark, tables_dir, "matricula", "escola"))


def enrolments_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments and schools with enrolments per census year and municipality."""
    return metrics.enrolments_by_municipality(*_t(spark, tables_dir, "matricula", "escola"))


def students_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment and class totals and their ratio per census year and state."""
    return metrics.students_per_class(*_t(spark, tables_dir, "matricula", "turma", "escola"))


def rank_states_by_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools by dependency, largest count first, with ordinals."""
    return metrics.rank_states_by_schools(*_t(spark, tables_dir, "escola"))


def state_year_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage, classes per school and students per class side by side."""
    return metrics.state_year_dashboard(*_t(spark, tables_dir, "escola", "turma", "matricula"))


def year_over_year_enrolment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's enrolment total beside the previous year's."""
    return metrics.year_over_year_enrolment_change(*_t(spark, tables_dir, "matricula", "escola"))


def students_per_teacher_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments, distinct teachers and their ratio per census year and state."""
    return metrics.students_per_teacher_by_state(*_t(spark, tables_dir, "matricula", "escola", "docente"))


def approx_distinct_schools_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct schools per census year, state and dependency."""
    return metrics.approx_distinct_schools_by_state(*_t(spark, tables_dir, "escola"))


def teachers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct teachers and schools and mean teachers per school by state."""
    return teachers.teachers_by_state(*_t(spark, tables_dir, "docente"))


def teachers_per_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct teachers and classes and links per school and year."""
    return teachers.teachers_per_school(*_t(spark, tables_dir, "docente"))


def teachers_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct teachers and schools and links per municipality and year."""
    return teachers.teachers_by_municipality(*_t(spark, tables_dir, "docente"))


def approx_distinct_teachers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct teachers per census year and state."""
    return teachers.approx_distinct_teachers_by_state(*_t(spark, tables_dir, "docente"))


def natural_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated school-year keys in escola, turma and matricula."""
    names = ("escola", "turma", "matricula")
    return quality.natural_key_violations(dict(zip(names, _t(spark, tables_dir, *names))))


def orphan_fact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, enrolment and teacher rows of schools unknown for their year."""
    escola, turma, matricula, docente = _t(spark, tables_dir, "escola", "turma", "matricula", "docente")
    return quality.orphan_fact_report(escola, {"turma": turma, "matricula": matricula, "docente": docente})


def schools_missing_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schools without class or enrolment rows per census year and state."""
    return quality.schools_missing_facts(*_t(spark, tables_dir, "escola", "turma", "matricula"))


def unknown_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependency and location codes the lookups cannot decode."""
    return quality.unknown_code_report(*_t(spark, tables_dir, "escola"))


def staging_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empties, distinct values and longest value of every staging column."""
    names = ("escola", "turma", "matricula", "docente")
    return quality.staging_column_profile(dict(zip(names, _t(spark, tables_dir, *names))))


def staging_rows_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct schools per staging table and census year."""
    names = ("escola", "turma", "matricula", "docente")
    return quality.staging_rows_by_year(dict(zip(names, _t(spark, tables_dir, *names))))


def type_staging_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School rows cast to strict types; unparseable rows are left out."""
    return quality.type_staging_columns(*_t(spark, tables_dir, "escola"))


def latest_school_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per school from its latest census year."""
    return history.latest_school_record(*_t(spark, tables_dir, "escola"))


def school_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of school attributes across census years."""
    return history.school_scd2_history(*_t(spark, tables_dir, "escola"))


def flattened_school_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per school row with labels and fact totals."""
    return star.flattened_school_star(*_t(spark, tables_dir, "escola", "turma", "matricula"))


def select_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census table members picked out of the archive member listing
    (``archive_entries``), with the year and table each one feeds."""
    # Rows repeating an (archive, member) pair are copies of one entry.
    members = read_table(spark, tables_dir, "archive_entries").select("archive_path", "member_path").distinct()
    return archives.select_members(members).select("archive_path", "member_path", "year", "table_name")


def _landing_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``landing_files`` table: a binaryFile-shaped listing of the landing area."""
    return read_table(spark, tables_dir, "landing_files")


def landing_version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing CSV version with table, stamp and newest flag."""
    return landing.version_audit(_landing_listing(spark, tables_dir).select("path"))


def header_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of every non-empty landing CSV as staging column names."""
    files = _landing_listing(spark, tables_dir).where(F.col("path").endswith(".csv") & (F.col("length") > 0))
    return landing.header_columns(landing.read_headers_from_content(files))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised columns per table folder and the versions that carry them."""
    files = _landing_listing(spark, tables_dir).where(F.col("path").endswith(".csv") & (F.col("length") > 0))
    headers = landing.header_columns(landing.read_headers_from_content(files))
    return landing_jobs.drift_from_headers(files.select("path", "length"), headers)


def enrolments_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments of known schools per census year, state and location label."""
    return metrics.enrolments_by_location(*_t(spark, tables_dir, "matricula", "escola"))


def enrolments_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female and male enrolments and the female share per census year and state."""
    return metrics.enrolments_by_sex(*_t(spark, tables_dir, "matricula", "escola"))


def students_per_class_by_dependency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per class per census year, state and dependency label."""
    return metrics.students_per_class_by_dependency(*_t(spark, tables_dir, "matricula", "turma", "escola"))


def lookup_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that the next lookup upsert would relabel (``code_labels``)."""
    return warehouse.lookup_label_drift(read_table(spark, tables_dir, "code_labels"))
