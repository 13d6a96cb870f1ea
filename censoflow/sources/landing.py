"""The landing area: versioned CSV files at
``landing/<dataset>/<table folder>/<year>/<table>_<stamp>.csv``.

Files are ISO-8859-1, ``;``-separated, ``"``-quoted with ``""`` escapes and
carry one header record.  All of them are listed and read inside tasks.  Paths
in every result are relative to the storage root.
"""

from __future__ import annotations

import io

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censoflow.config import DATASET, YEAR_COLUMN
from censoflow.functions.naming import landing_stamp, landing_table, snake_case
from censoflow.session import checkpoint_dir
from censoflow.sources import records, storage

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)
AREA = "landing"  # folder of the storage root that holds the versions
HEADER_SCHEMA = "path string, position int, raw_name string"


def _listed(base: str, prefix: str):
    """Files below folders, whose paths are relative to ``base``."""

    def run(batches):
        for pdf in batches:
            rows = [(f"{prefix}/{path}", size, changed) for folder in pdf["folder"] for path, size, changed in storage.list_files(base, folder)]
            listed = pd.DataFrame(rows, columns=["path", "length", "modification_time"])
            yield listed.assign(modification_time=pd.to_datetime(listed["modification_time"], unit="ms"))

    return run


def list_landing(spark: SparkSession, storage_root: str, dataset: str = DATASET, year: str | None = None, area: str = AREA) -> DataFrame:
    """Every file under ``<storage_root>/<area>/<dataset>/``, or only those of
    one year, zero-byte files included: path relative to the storage root,
    size and modification time (in the session's time zone, which is UTC).

    Only the folders of tables and years are looked up here; each is listed
    by a task."""
    prefix = f"{area}/{dataset}"
    base = storage.join(storage_root, prefix)
    tables = storage.list_level(base)
    years = [y for t in tables for y in storage.list_level(base, t)] if year is None else [f"{t}/{year}" for t in tables]
    below = {y.rsplit("/", 1)[0] for y in years}
    folders = spark.createDataFrame([(f,) for f in [*years, *(t for t in tables if t not in below)]], "folder string")
    return folders.repartition(max(1, min(len(years), 4 * spark.sparkContext.defaultParallelism)), "folder").mapInPandas(_listed(base, prefix), LISTING_SCHEMA)


def with_landing_parts(files: DataFrame, dataset: str = DATASET, area: str = AREA) -> DataFrame:
    """Add ``folder``, ``year`` and ``name`` for paths of the form
    ``<area>/<dataset>/<folder>/<year>/<name>`` (NULL otherwise), plus the
    parsed ``table_name`` and ``stamp`` (NULL for names that do not parse)."""
    shape = rf"^{area}/{dataset}/([^/]+)/([^/]+)/([^/]+)$"
    matches = F.col("path").rlike(shape)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(
        "*",
        F.when(matches, F.regexp_extract("path", shape, 1)).alias("folder"),
        F.when(matches, F.regexp_extract("path", shape, 2)).alias("year"),
        name.alias("name"),
        landing_table(name).alias("table_name"),
        landing_stamp(name).alias("stamp"),
    )


def version_audit(files: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Every ``.csv`` (exact case) in a table folder and year, with its
    parsed table and stamp and whether it is the newest parseable version of
    that folder and year.  Ties at the largest stamp are all newest."""
    parts = with_landing_parts(files, dataset).where(F.col("folder").isNotNull() & F.col("name").endswith(".csv"))
    newest = parts.groupBy("folder", "year").agg(F.max("stamp").alias("_newest"))
    return parts.join(newest, ["folder", "year"]).select(
        "path",
        "folder",
        "year",
        "table_name",
        "stamp",
        F.coalesce(F.col("stamp") == F.col("_newest"), F.lit(False)).alias("is_newest"),
    )


def _header_rows(opened):
    """Header fields of the files that ``opened`` gives for a batch."""

    def run(batches):
        for pdf in batches:
            rows = []
            for path, file in opened(pdf):
                with file:
                    rows.extend((path, i, name) for i, name in enumerate(records.header_fields(file), start=1))
            yield pd.DataFrame(rows, columns=["path", "position", "raw_name"])

    return run


def read_headers_from_content(files: DataFrame) -> DataFrame:
    """Header fields of files given as a ``binaryFile``-shaped DataFrame
    (``path``, ``content``), parsed inside tasks.  Of a file whose first line
    holds no quotes, only that line is looked at."""
    begin = F.decode(F.substring("content", 1, 1 << 16), "ISO-8859-1")
    line = F.substring_index(begin, "\n", 1)
    alone = begin.contains("\n") & ~line.contains('"')
    content = F.when(alone, F.encode(F.concat(line, F.lit("\n")), "ISO-8859-1")).otherwise(F.col("content"))
    opened = lambda pdf: zip(pdf["path"], (io.BytesIO(bytes(c)) for c in pdf["content"]))
    return files.select("path", content.alias("content")).mapInPandas(_header_rows(opened), HEADER_SCHEMA)


def read_headers(files: DataFrame, storage_root: str) -> DataFrame:
    """One row per header field of each listed (non-empty) file, read from
    the first record only: ``path``, ``position`` (from 1), ``raw_name``."""
    opened = lambda pdf: ((path, storage.open_input(storage.join(storage_root, path))) for path in pdf["path"])
    return files.select("path").mapInPandas(_header_rows(opened), HEADER_SCHEMA)


def header_columns(headers: DataFrame) -> DataFrame:
    """Normalised staging name of each header field and whether another
    field of the same header normalises to the same name."""
    named = headers.withColumn("column_name", snake_case(F.col("raw_name")))
    dup = F.count(F.lit(1)).over(Window.partitionBy("path", "column_name")) > 1
    return named.select("path", "position", "raw_name", "column_name", dup.alias("duplicate"))


def validate(spark: SparkSession, storage_root: str, files: DataFrame, dataset: str = DATASET, area: str = AREA) -> DataFrame:
    """Classify every listed file by its first defect.

    Columns: path, folder, year, table_name, stamp, length, status, records,
    wrong_year, field_count, names.  ``status`` is the first of
    ``not_csv``, ``bad_name``, ``empty``, ``duplicate_header``,
    ``header_only``, ``ragged`` or ``ok``.  ``records`` counts data records
    of readable files; ``wrong_year`` counts, for ``ok`` files, records whose
    census-year field differs from the folder year.  The result is
    checkpointed, so that using it twice reads no file again.
    """
    checkpoint_dir(spark)
    total, longest = records.sizes(files)
    parts = with_landing_parts(records.spread(files.select("path", "length"), total), dataset, area)
    is_csv = F.col("name").endswith(".csv")
    about = records.with_header_fields(parts.withColumn("has_header", is_csv & F.col("stamp").isNotNull() & (F.col("length") > 0)), storage_root)
    about = about.withColumn("names", F.transform("fields", snake_case)).drop("fields", "has_header").withColumns(
        {
            "field_count": F.array_size("names"),
            "year_position": F.nullif(F.array_position("names", YEAR_COLUMN), F.lit(0).cast("long")),
            "readable": F.coalesce(F.array_size(F.array_distinct("names")) == F.array_size("names"), F.lit(False)),
        }
    )
    if longest > records.RANGE_BYTES:
        about = about.checkpoint(eager=True)
        found = about.join(records.count_records(about.where("readable"), storage_root), "path", "left")
    else:
        found = records.with_counts(about, storage_root)
    readable = F.col("readable")
    number = F.when(readable, F.coalesce("records", F.lit(0)))
    status = (
        F.when(~is_csv, "not_csv")
        .when(F.col("stamp").isNull(), "bad_name")
        .when(F.col("length") == 0, "empty")
        .when(~readable, "duplicate_header")
        .when(number == 0, "header_only")
        .when(F.col("ragged") > 0, "ragged")
        .otherwise("ok")
    )
    return found.withColumns({"status": status, "records": number}).select(
        "path", "folder", "year", "table_name", "stamp", "length", "status", "records",
        F.when(F.col("status") == "ok", F.col("wrong")).alias("wrong_year"), "field_count", "names",
    ).checkpoint(eager=True)


# The version audit over the ``landing_files`` listing, stated in SQL for DuckDB.
LANDING_VERSION_AUDIT_SQL = """
WITH p AS (
  SELECT path,
         regexp_extract(path, '^landing/censo_escolar/([^/]+)/([^/]+)/([^/]+)$', 1) AS folder,
         regexp_extract(path, '^landing/censo_escolar/([^/]+)/([^/]+)/([^/]+)$', 2) AS year,
         regexp_extract(path, '^landing/censo_escolar/([^/]+)/([^/]+)/([^/]+)$', 3) AS name
  FROM landing_files
  WHERE regexp_matches(path, '^landing/censo_escolar/[^/]+/[^/]+/[^/]+$')),
n AS (
  SELECT path, folder, year,
         CASE WHEN regexp_matches(name, '(?i)^(.*?)_([0-9]+)\\.csv$')
              THEN lower(regexp_extract(name, '(?i)^(.*?)_([0-9]+)\\.csv$', 1)) END AS table_name,
         CASE WHEN regexp_matches(name, '(?i)^(.*?)_([0-9]+)\\.csv$')
              THEN TRY_CAST(regexp_extract(name, '(?i)^(.*?)_([0-9]+)\\.csv$', 2) AS BIGINT) END AS stamp
  FROM p WHERE ends_with(name, '.csv'))
SELECT path, folder, year, table_name, stamp,
       coalesce(stamp = max(stamp) OVER (PARTITION BY folder, year), false) AS is_newest
FROM n
"""
