"""Jobs over the landing area: audits, validation, record scans, change
detection and staging loads.

All take the storage root that holds ``landing/<dataset>/`` and return lazy
DataFrames or, for the loads, a report of what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censoflow.config import DATASET, SCHOOL_COLUMN, YEAR_COLUMN
from censoflow.plans.warehouse import LOAD_YEAR, TABLES_AT_ONCE, Warehouse
from censoflow.sources import landing, records

LOADABLE = ("ok", "header_only")
_CHOSEN = pa.schema([("path", pa.string()), ("length", pa.int64()), ("field_count", pa.int32()), ("names", pa.list_(pa.string())), (LOAD_YEAR, pa.string())])
REPORT_SCHEMA = "table_name string, source_path string, stamp bigint, rows_loaded bigint, column_count int"


def landing_version_audit(spark: SparkSession, storage_root: str, dataset: str = DATASET) -> DataFrame:
    """Every landing CSV version with its parsed table and stamp, marking the
    newest version of each table folder and year."""
    return landing.version_audit(landing.list_landing(spark, storage_root, dataset), dataset)


def _readable_csvs(files: DataFrame) -> DataFrame:
    return files.where(F.col("path").endswith(".csv") & (F.col("length") > 0))


def header_columns(spark: SparkSession, storage_root: str, dataset: str = DATASET) -> DataFrame:
    """Each landing file's header fields as staging column names, flagging
    names that collide after normalisation."""
    files = _readable_csvs(landing.list_landing(spark, storage_root, dataset))
    return landing.header_columns(landing.read_headers(files, storage_root))


def drift_from_headers(files: DataFrame, columns: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Per table folder and normalised column: versions carrying it, all
    versions of the folder, and the first and last parsed stamp carrying it.

    ``files`` lists the non-empty ``.csv`` files; ``columns`` is their
    :func:`censoflow.sources.landing.header_columns`."""
    parts = landing.with_landing_parts(files, dataset).where(F.col("folder").isNotNull())
    info = parts.select("path", "folder", "stamp")
    per_folder = info.groupBy("folder").agg(F.count(F.lit(1)).alias("files_of_folder"))
    having = columns.select("path", "column_name").distinct().join(info, "path")
    return (
        having.groupBy("folder", "column_name")
        .agg(
            F.count_distinct("path").alias("files_with"),
            F.min("stamp").alias("first_stamp"),
            F.max("stamp").alias("last_stamp"),
        )
        .join(per_folder, "folder")
        .select("folder", "column_name", "files_with", "files_of_folder", "first_stamp", "last_stamp")
    )


def schema_drift_report(spark: SparkSession, storage_root: str, dataset: str = DATASET) -> DataFrame:
    """Which normalised columns appear in which landing versions of each
    table folder, to spot layout drift between files."""
    files = landing.with_landing_parts(_readable_csvs(landing.list_landing(spark, storage_root, dataset)), dataset)
    files = files.where(F.col("folder").isNotNull()).select("path", "length")
    return drift_from_headers(files, landing.header_columns(landing.read_headers(files, storage_root)), dataset)


def landing_file_validation(
    spark: SparkSession, storage_root: str, dataset: str = DATASET, warehouse: Warehouse | None = None
) -> DataFrame:
    """Every landing file with its status (first defect or ``ok``), data
    records and, for ``ok`` files, records of another census year.  With a
    warehouse, the files that must not be staged are kept there as the
    quarantine list."""
    files = landing.list_landing(spark, storage_root, dataset)
    validation = landing.validate(spark, storage_root, files, dataset).select("path", "status", "records", "wrong_year")
    if warehouse is not None:
        write_quarantine(warehouse, validation)
    return validation


def quarantine(validation: DataFrame) -> DataFrame:
    """Files that must not be staged: status other than ``ok`` or ``header_only``."""
    return validation.where(~F.col("status").isin(*LOADABLE))


def write_quarantine(warehouse: Warehouse, validation: DataFrame, table: str = "landing_quarantine") -> None:
    """Keep the quarantine list as a staging-side table."""
    warehouse.ensure_namespaces()
    warehouse.replace_table(warehouse.staging, table, quarantine(validation).select("path", "status"))


def scan_landing_records(spark: SparkSession, storage_root: str, dataset: str = DATASET) -> DataFrame:
    """Every cell of every ``ok`` landing file: path, record number (from 1,
    file order), normalised column name and text value."""
    files = landing.list_landing(spark, storage_root, dataset)
    valid = landing.validate(spark, storage_root, files, dataset).where("status = 'ok'")
    return records.read_cells(valid, storage_root)


def changed_school_rows(spark: SparkSession, storage_root: str, year: str, dataset: str = DATASET, table: str = "escola") -> DataFrame:
    """School codes whose set of distinct records differs between the two
    newest valid versions of a year's school file: ``new``, ``removed`` or
    ``changed``.  Column order and repeated records make no difference; a
    column one version lacks counts as NULL in it."""
    files = landing.list_landing(spark, storage_root, dataset, str(year)).where(F.col("path").startswith(f"landing/{dataset}/{table}/"))
    valid = landing.validate(spark, storage_root, files, dataset).where(
        (F.col("status") == "ok") & (F.col("folder") == table) & (F.col("year") == str(year))
    )
    newest = valid.orderBy(F.col("stamp").desc(), F.col("path").desc()).limit(2).collect()
    if len(newest) < 2:
        raise ValueError(f"fewer than two valid versions of {table} for {year}")
    b, a = newest[0], newest[1]
    columns = sorted(set(a["names"]) | set(b["names"]))
    rows = records.read_columns(valid.where(F.col("path").isin(a["path"], b["path"])), storage_root, columns, ("path",))
    side = F.when(F.col("path") == F.lit(b["path"]), F.lit("b")).otherwise(F.lit("a"))
    keyed = rows.select(F.col(SCHOOL_COLUMN).alias("_code") if SCHOOL_COLUMN in columns else F.lit(None).cast("string").alias("_code"),
                        F.struct(*columns).alias("_rec"), side.alias("_side"))
    per_record = keyed.groupBy("_code", "_rec").agg(
        F.max((F.col("_side") == "a").cast("int")).alias("_in_a"), F.max((F.col("_side") == "b").cast("int")).alias("_in_b")
    )
    per_code = per_record.groupBy("_code").agg(
        F.max("_in_a").alias("_has_a"),
        F.max("_in_b").alias("_has_b"),
        F.max((F.col("_in_a") != F.col("_in_b")).cast("int")).alias("_differs"),
    )
    change = F.when(F.col("_has_a") == 0, "new").when(F.col("_has_b") == 0, "removed").otherwise("changed")
    return per_code.where(F.col("_differs") == 1).select(F.col("_code").alias(SCHOOL_COLUMN), change.alias("change"))


# --- staging loads -----------------------------------------------------------------


class LoadError(RuntimeError):
    """Raised when some tables failed to load; carries the per-table report."""

    def __init__(self, message: str, report: DataFrame, failures: dict):
        super().__init__(message)
        self.report = report
        self.failures = failures


def stage_versions(spark: SparkSession, storage_root: str, warehouse: Warehouse, chosen: list, grow: bool = False) -> tuple[list, dict]:
    """Stage the chosen landing versions, at most one per (table, year).

    ``chosen`` holds validation rows.  Per table, every chosen year is
    written by one job: the table is created from the oldest version's
    header if absent, and each file's columns are matched to the table by name.
    Absent columns are NULL.  Columns that the table lacks are added to it with
    ``grow``, and fail that version otherwise.  All years written replace their
    partitions at once.  Returns the loaded
    ``(table, year, path, stamp, records, columns)`` tuples and the failures
    by ``(table, year)``.
    """
    warehouse.ensure_namespaces()
    loaded, failures = [], {}
    by_table: dict[str, list] = {}
    for r in chosen:
        if r["status"] not in LOADABLE:
            failures[(r["table_name"], r["year"])] = f"{r['path']}: {r['status']}"
            continue
        by_table.setdefault(r["table_name"], []).append(r)

    def stage(table: str) -> None:
        rows = []
        for r in sorted(by_table[table], key=lambda r: r["year"]):
            if "" in (r["names"] or []):
                failures[(table, r["year"])] = f"{r['path']}: a header field has no name after normalising"
            else:
                rows.append(r)
        if not rows:
            return
        if not warehouse.exists(warehouse.staging, table):
            warehouse.create_staging(table, list(rows[0]["names"]))
        if grow:
            warehouse.create_staging(table, list(dict.fromkeys(name for r in rows for name in r["names"])))
        columns = warehouse.staging_columns(table)
        good = []
        for r in rows:
            unknown = sorted(set(r["names"]) - set(columns))
            if unknown:
                failures[(table, r["year"])] = f"{r['path']}: unknown columns {unknown}"
            else:
                good.append(r)
        if good:
            files = [{"path": r["path"], "length": r["length"], "field_count": r["field_count"], "names": r["names"], LOAD_YEAR: r["year"]} for r in good]
            described = spark.createDataFrame(pa.Table.from_pylist(files, _CHOSEN))
            warehouse.replace_partitions(warehouse.staging, table, records.read_columns(described, storage_root, columns, (LOAD_YEAR,)), [r["year"] for r in good])
        for r in good:
            loaded.append((table, r["year"], r["path"], r["stamp"], r["records"], r["field_count"]))

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:  # each thread only waits for its table's Spark jobs
        list(pool.map(stage, sorted(by_table)))
    return loaded, failures


def _with_names(files: DataFrame, dataset: str) -> DataFrame:
    """The listing with its layout parts and name checks, from paths alone."""
    parts = landing.with_landing_parts(files, dataset)
    return parts.withColumn("is_csv", F.col("name").endswith(".csv")).withColumn(
        "name_ok", F.col("is_csv") & F.col("stamp").isNotNull()
    )


def _newest_parseable(parts: DataFrame) -> DataFrame:
    """Per (table, year) the file with the largest stamp among parseable
    ``.csv`` names in the landing layout."""
    parseable = parts.where(F.col("folder").isNotNull() & F.col("name_ok"))
    top = parseable.groupBy("table_name", "year").agg(F.max("stamp").alias("_top"))
    return parseable.join(top, ["table_name", "year"]).where(F.col("stamp") == F.col("_top")).drop("_top")


def _validate_newest(spark: SparkSession, storage_root: str, newest: DataFrame, dataset: str) -> list:
    """Validate only the winning versions: older versions are never read."""
    listing = newest.select("path", "length", "modification_time")
    validation = landing.validate(spark, storage_root, listing, dataset)
    return validation.orderBy("table_name", "year", "path").collect()


def load_year(
    spark: SparkSession, storage_root: str, warehouse: Warehouse, year: str, dataset: str = DATASET, strict: bool = False
) -> DataFrame:
    """Stage the newest landing version of every table for one year.

    Files directly in ``landing/<dataset>/<folder>/<year>/`` ending in
    ``.csv`` are considered; without any the job fails.  Per table the largest
    stamp wins.  A table whose folder holds a name that does not parse, or
    whose winner is empty, has colliding header names, a ragged record or
    unknown columns, fails and keeps its previous rows for the year; the
    others still load.  With ``strict`` a failure raises :class:`LoadError`
    after the other tables are loaded.  Returns one row per table loaded.
    """
    files = landing.list_landing(spark, storage_root, dataset, str(year))
    files = files.where(F.col("path").rlike(rf"^landing/{dataset}/[^/]+/{year}/[^/]+\.csv$"))
    if not files.limit(1).collect():
        raise ValueError(f"no landing files for {year} under {storage_root}")
    parts = _with_names(files, dataset)
    bad = dict(parts.where(~F.col("name_ok")).groupBy("folder").agg(F.min("path")).collect())
    per_table: dict[str, object] = {}
    for r in _validate_newest(spark, storage_root, _newest_parseable(parts), dataset):
        per_table.setdefault(r["table_name"], r)
    loaded, failures = stage_versions(spark, storage_root, warehouse, [r for r in per_table.values() if r["folder"] not in bad])
    failures |= {(folder, str(year)): f"{path}: a name that does not parse" for folder, path in bad.items()}
    report = spark.createDataFrame(
        [(t, p, s, n if n is not None else 0, c) for t, _, p, s, n, c in loaded], REPORT_SCHEMA
    )
    if failures and strict:
        raise LoadError(f"tables failed to load for {year}: {failures}", report, failures)
    return report


def backfill_staging_years(spark: SparkSession, storage_root: str, warehouse: Warehouse, dataset: str = DATASET) -> DataFrame:
    """Stage every (table, year) present in the landing area from its newest
    version and report each group as ``loaded`` or ``failed``.

    A group fails when its folder holds a ``.csv`` name that does not parse,
    or its newest parseable version is empty, has colliding header names or
    a ragged record.  Failed groups keep their previous staging rows; the rest
    load, one job per table, and staging tables take up new columns.
    """
    files = landing.list_landing(spark, storage_root, dataset)
    parts = _with_names(files, dataset).where(F.col("folder").isNotNull() & F.col("is_csv"))
    broken = {(r["folder"], r["year"]) for r in parts.where(~F.col("name_ok")).select("folder", "year").distinct().collect()}
    candidates = [
        r.asDict() | {"_broken": (r["folder"], r["year"]) in broken}
        for r in _validate_newest(spark, storage_root, _newest_parseable(parts), dataset)
    ]
    chosen, failed = {}, {}
    for r in candidates:
        key = (r["table_name"], r["year"])
        if key in chosen or key in failed:
            continue
        if r["_broken"] or r["status"] not in LOADABLE:
            failed[key] = r
        else:
            chosen[key] = r
    loaded, failures = stage_versions(spark, storage_root, warehouse, list(chosen.values()), grow=True)
    done = {(t, y) for t, y, *_ in loaded}
    rows = []
    for key, r in sorted({**chosen, **failed}.items()):
        ok = key in done and key not in failures
        rows.append((key[0], key[1], "loaded" if ok else "failed", r["path"], r["stamp"], (r["records"] or 0) if ok else None))
    return spark.createDataFrame(
        rows, "table_name string, year string, status string, source_path string, stamp bigint, rows_loaded bigint"
    )


def staging_wrong_year_report(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """For each staged table and load year of ``loads`` (``table_name, year,
    status``), the rows staged and those whose census year is another text than
    the load year.  A table without a census year column has only such rows."""
    out = None
    loads = loads.where("status = 'loaded'").select("table_name", F.col("year").alias(LOAD_YEAR))
    for (table,) in loads.select("table_name").distinct().collect():
        staged = warehouse.table(warehouse.staging, table)
        right = F.col(YEAR_COLUMN).eqNullSafe(F.col(LOAD_YEAR)) if YEAR_COLUMN in staged.columns else F.lit(False)
        counts = staged.groupBy(LOAD_YEAR).agg(F.count("*").alias("rows_loaded"), F.count_if(~right).alias("wrong_year_rows"))
        years = loads.where(F.col("table_name") == table).join(counts, LOAD_YEAR, "left").na.fill(0, ["rows_loaded", "wrong_year_rows"])
        years = years.select("table_name", LOAD_YEAR, "rows_loaded", "wrong_year_rows")
        out = years if out is None else out.unionByName(years)
    return out if out is not None else loads.select("*", F.lit(0).cast("bigint").alias("rows_loaded"), F.lit(0).cast("bigint").alias("wrong_year_rows"))
