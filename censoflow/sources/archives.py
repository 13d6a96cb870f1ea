"""Census ZIP archives: listing members, selecting data tables and landing
them as versioned CSV files.

ZIP is not splittable, so the unit of parallelism is the member: one task
reads each archive's central directory (a few kilobytes even for very large
archives), and the selected members are then spread over tasks that each
stream one member, in 1 MiB pieces, from the archive to its landing path.
Member bytes never pass through the driver.
"""

from __future__ import annotations

import zipfile
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censoflow.config import DATA_DIR, DATASET, DEFAULT_KEYWORDS
from censoflow.operators.keys import number_rows
from censoflow.functions.naming import base_name, landing_path, match_key, table_from_member
from censoflow.session import checkpoint_dir
from censoflow.sources import storage

MEMBER_SCHEMA = (
    "archive_path string, member_path string, base_name string, is_directory boolean, file_size bigint, compress_size bigint"
)
LANDED_SCHEMA = "archive_path string, member_path string, table_name string, landing_path string, bytes bigint"


def list_archives(spark: SparkSession, storage_root: str, dataset: str = DATASET) -> DataFrame:
    """Every ``.zip`` under ``<storage_root>/raw/<dataset>/``: its path
    relative to the storage root (``archive_path``), URI and size.  Only the
    file listing is read, never the content."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[zZ][iI][pP]")
        .load(storage.join(storage_root, "raw", dataset))
        .select("path", "length")
    )
    path = storage.decoded_path(F.col("path"))
    return listing.select(
        F.regexp_extract(path, rf"^.*/(raw/{dataset}/.*)$", 1).alias("archive_path"),
        path.alias("uri"),
        "length",
    )


def _member_rows(batches):
    for pdf in batches:
        rows = []
        for uri, apath in zip(pdf["uri"], pdf["archive_path"]):
            with storage.open_input(uri) as handle, zipfile.ZipFile(handle) as archive:
                for info in archive.infolist():
                    name = info.filename
                    is_dir = name.endswith("/")
                    parts = [p for p in name.split("/") if p]
                    rows.append(
                        (apath, name, parts[-1] if parts else "", is_dir, 0 if is_dir else info.file_size, info.compress_size)
                    )
        yield pd.DataFrame(rows, columns=["archive_path", "member_path", "base_name", "is_directory", "file_size", "compress_size"])


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member entry of each listed archive, read from the
    archive's central directory inside a task."""
    return archives.select("archive_path", "uri").mapInPandas(_member_rows, MEMBER_SCHEMA)


def list_archive_members(spark: SparkSession, storage_root: str, dataset: str = DATASET) -> DataFrame:
    """Members of every census archive in storage: path as stored, base
    name, whether it is a directory, and uncompressed size."""
    return archive_members(list_archives(spark, storage_root, dataset)).select(
        "archive_path", "member_path", "base_name", "is_directory", "file_size"
    )


def select_members(
    members: DataFrame, data_dir: str = DATA_DIR, keywords: str = DEFAULT_KEYWORDS, dataset: str = DATASET
) -> DataFrame:
    """Keep the data-table members and name the table each feeds.

    A member is kept when one ``/`` component of its path, lower-cased, is
    the data folder, and its base name without ``_YYYY`` before ``.csv``,
    upper-cased, ends in ``.CSV`` and contains a keyword.  ``year`` is the
    four-digit folder after ``raw/<dataset>/`` in the archive path.
    """
    name = base_name(F.col("member_path"))
    key = match_key(name)
    # A keyword is compared as a member name without its extension.
    wanted = [F.regexp_replace(match_key(F.lit(f"{k.strip()}.csv")), r"\.CSV$", "") for k in keywords.split(",")]
    has_keyword = reduce(lambda a, b: a | b, [key.contains(k) for k in wanted])
    in_data_dir = F.array_contains(F.split(F.lower(F.col("member_path")), "/"), data_dir.lower())
    year = F.regexp_extract("archive_path", rf"(?:^|/)raw/{dataset}/(\d{{4}})(?:/|$)", 1)
    return members.where(~F.col("member_path").endswith("/") & in_data_dir & key.endswith(".CSV") & has_keyword).select(
        "*",
        F.when(year != "", year).alias("year"),
        table_from_member(name).alias("table_name"),
    )


def plan_landing(selected: DataFrame, stamp: F.Column, dataset: str = DATASET) -> DataFrame:
    """Add each selected member's landing path for the run stamp."""
    return selected.withColumn("landing_path", landing_path(dataset, F.col("table_name"), F.col("year"), stamp))


def archive_stamps(archives: DataFrame, base_stamp: int) -> DataFrame:
    """Run stamp per archive: ``base_stamp + i`` for the i-th archive in
    ascending path order, numbered without gathering the archives in one task."""
    ordered = archives.select("archive_path").distinct().orderBy("archive_path")
    return number_rows(ordered, "stamp", start=int(base_stamp), materialize=True).select("archive_path", "stamp")


def check_landing_plan(plan: DataFrame, archives: DataFrame | None = None) -> int:
    """Fail before anything is written when nothing is selected, when an
    archive has no selected member, when two members would land on one path,
    or when a selected member is empty.  Returns the number of members."""
    stats = plan.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("file_size") <= 0).alias("empty"),
        F.count_if(F.col("year").isNull()).alias("no_year"),
    ).first()
    if stats["n"] == 0:
        raise ValueError("no archive member was selected")
    if stats["empty"]:
        raise ValueError(f"{stats['empty']} selected member(s) are empty")
    if stats["no_year"]:
        raise ValueError("an archive path has no census year folder")
    clash = plan.groupBy("landing_path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"two members map to landing path {clash[0]['landing_path']}")
    if archives is not None:
        missing = archives.select("archive_path").join(plan.select("archive_path").distinct(), "archive_path", "left_anti").limit(1).collect()
        if missing:
            raise ValueError(f"no member selected in archive {missing[0]['archive_path']}")
    return int(stats["n"])


def _copy_members(storage_root: str):
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                with storage.open_input(row.uri) as handle, zipfile.ZipFile(handle) as archive:
                    with archive.open(row.member_path) as src:
                        written = storage.write_atomically(
                            storage.join(storage_root, row.landing_path), iter(lambda: src.read(storage.CHUNK), b"")
                        )
                if written == 0:
                    raise ValueError(f"member {row.member_path} of {row.archive_path} is empty")
                out.append((row.archive_path, row.member_path, row.table_name, row.landing_path, written))
            yield pd.DataFrame(out, columns=["archive_path", "member_path", "table_name", "landing_path", "bytes"])

    return run


def _taken_paths(storage_root: str):
    def run(batches):
        for pdf in batches:
            yield pd.DataFrame({"landing_path": storage.existing(storage_root, list(pdf["landing_path"]))}, dtype=object)

    return run


def check_new_versions(storage_root: str, plan: DataFrame) -> None:
    """Landing versions are immutable: fail before writing when a planned
    landing path already exists.  Tasks look the paths up."""
    taken = plan.select("landing_path").mapInPandas(_taken_paths(storage_root), "landing_path string").limit(5).collect()
    if taken:
        raise ValueError(f"landing versions already exist: {[r['landing_path'] for r in taken]}")


def land_members(spark: SparkSession, storage_root: str, plan: DataFrame, archives: DataFrame, members: int) -> DataFrame:
    """Copy each planned member unchanged to its landing path and return the
    landed manifest.

    Members are hash-spread over as many partitions as there are members, so
    each task streams one member; writes are atomic renames, so a retried
    task rewrites the same bytes.  The manifest is checkpointed, which runs
    the copy exactly once for the caller.
    """
    work = plan.join(archives.select("archive_path", "uri"), "archive_path").repartition(
        max(1, members), "archive_path", "member_path"
    )
    landed = work.select("archive_path", "member_path", "table_name", "landing_path", "uri").mapInPandas(
        _copy_members(storage_root), LANDED_SCHEMA
    )
    checkpoint_dir(spark)
    return landed.checkpoint(eager=True)


def extract_archive(
    spark: SparkSession,
    storage_root: str,
    archive_path: str,
    run_stamp: int,
    data_dir: str = DATA_DIR,
    keywords: str = DEFAULT_KEYWORDS,
    dataset: str = DATASET,
) -> DataFrame:
    """Land the selected CSV members of one archive (path relative to the
    storage root) with one run stamp, and list what was landed."""
    archives = list_archives(spark, storage_root, dataset).where(F.col("archive_path") == F.lit(archive_path))
    plan = plan_landing(select_members(archive_members(archives), data_dir, keywords, dataset), F.lit(int(run_stamp)), dataset)
    checkpoint_dir(spark)
    plan = plan.checkpoint(eager=True)
    n = check_landing_plan(plan)
    check_new_versions(storage_root, plan)
    return land_members(spark, storage_root, plan, archives, n)


def extract_all_archives(
    spark: SparkSession,
    storage_root: str,
    base_stamp: int,
    data_dir: str = DATA_DIR,
    keywords: str = DEFAULT_KEYWORDS,
    dataset: str = DATASET,
) -> DataFrame:
    """Land the selected members of every archive, archive ``i`` (ascending
    path order) using stamp ``base_stamp + i``.  Every check runs before the
    first file is written."""
    archives = list_archives(spark, storage_root, dataset)
    stamps = archive_stamps(archives, base_stamp)
    selected = select_members(archive_members(archives), data_dir, keywords, dataset).join(stamps, "archive_path")
    plan = plan_landing(selected, F.col("stamp"), dataset)
    checkpoint_dir(spark)
    plan = plan.checkpoint(eager=True)
    n = check_landing_plan(plan, archives)
    check_new_versions(storage_root, plan)
    return land_members(spark, storage_root, plan, archives, n)


# The selection rule over an archive member listing (``archive_entries``),
# stated in SQL for DuckDB with the default data folder and keywords.
SELECT_ARCHIVE_MEMBERS_SQL = """
WITH m AS (
  SELECT DISTINCT archive_path, member_path, regexp_extract(member_path, '([^/]+)/*$', 1) AS base
  FROM archive_entries),
k AS (
  SELECT *, upper(regexp_replace(base, '(?i)_[0-9]{4}(\\.csv)$', '\\1')) AS key FROM m)
SELECT archive_path, member_path,
       NULLIF(regexp_extract(archive_path, '(?:^|/)raw/censo_escolar/([0-9]{4})(?:/|$)', 1), '') AS year,
       lower(regexp_replace(base, '(?i)^tabela_|_[0-9]{4}\\.csv$', '', 'g')) AS table_name
FROM k
WHERE NOT ends_with(member_path, '/')
  AND list_contains(string_split(lower(member_path), '/'), 'dados')
  AND ends_with(key, '.CSV')
  AND (contains(key, 'TABELA_ESCOLA') OR contains(key, 'TABELA_TURMA')
       OR contains(key, 'TABELA_MATRICULA') OR contains(key, 'TABELA_DOCENTE'))
"""
