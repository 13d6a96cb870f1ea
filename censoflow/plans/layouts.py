"""Census years of different layouts in the same staging tables.

Files lie at ``history/<dataset>/<table>/<year>/<name>``; all files of a table
and year belong together.  Their columns either keep their names, and a staging
table grows by each new one, or take today's names from a layout table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censoflow.config import DATASET
from censoflow.plans.landing_jobs import LOADABLE
from censoflow.plans.warehouse import LOAD_YEAR, Warehouse
from censoflow.sources import landing, records

AREA = "history"


def history_files(spark: SparkSession, storage_root: str, dataset: str = DATASET) -> DataFrame:
    """The files that can be loaded, with their column names in order."""
    files = landing.list_landing(spark, storage_root, dataset, area=AREA)
    valid = landing.validate(spark, storage_root, files, dataset, AREA)
    return valid.where(F.col("status").isin(*LOADABLE) & F.col("folder").isNotNull())


def stage_files(storage_root: str, warehouse: Warehouse, files: DataFrame) -> None:
    """Load files (as :func:`history_files` gives them) into one staging table
    for each folder.  The tables take up new columns, and the years loaded are
    replaced together.  Columns with an empty name are left out."""
    warehouse.ensure_namespaces()
    for (table,) in files.select("folder").distinct().orderBy("folder").collect():
        own = files.where(F.col("folder") == table)
        names = own.select("year", F.posexplode("names").alias("place", "name")).where("name <> ''").groupBy("name").agg(F.min(F.struct("year", "place")).alias("first"))
        warehouse.create_staging(table, [r["name"] for r in names.orderBy("first", "name").collect()])
        years = [r[0] for r in own.select("year").distinct().collect()]
        rows = records.read_columns(own.withColumnRenamed("year", LOAD_YEAR), storage_root, warehouse.staging_columns(table), (LOAD_YEAR,))
        warehouse.replace_partitions(warehouse.staging, table, rows, years)


def grow_staging_tables(spark: SparkSession, storage_root: str, warehouse: Warehouse, dataset: str = DATASET) -> DataFrame:
    """Load all years under their own column names and report, for each table,
    load year and column, the staged rows and those that have a value."""
    files = history_files(spark, storage_root, dataset)
    stage_files(storage_root, warehouse, files)
    out = None
    for (table,) in files.select("folder").distinct().collect():
        columns = warehouse.staging_columns(table)
        counts = warehouse.table(warehouse.staging, table).groupBy(LOAD_YEAR).agg(F.count("*").alias("row_count"), F.array(*(F.count(c) for c in columns)).alias("filled"))
        years = files.where(F.col("folder") == table).select(F.col("year").alias(LOAD_YEAR)).distinct().join(counts, LOAD_YEAR, "left")
        filled = F.arrays_zip(F.array(*map(F.lit, columns)).alias("column_name"), F.coalesce("filled", F.array_repeat(F.lit(0).cast("long"), len(columns))).alias("n"))
        rows = years.select(LOAD_YEAR, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), F.explode(filled).alias("one"))
        rows = rows.select(F.lit(table).alias("table_name"), LOAD_YEAR, "one.column_name", "row_count", F.col("one.n").alias("filled_rows"))
        out = rows if out is None else out.unionByName(rows)
    return out if out is not None else spark.createDataFrame([], "table_name string, load_year string, column_name string, row_count long, filled_rows long")


def unify_census_years(spark: SparkSession, storage_root: str, warehouse: Warehouse, layouts: DataFrame, dataset: str = DATASET) -> None:
    """Load all years under today's column names.

    ``layouts`` (``census_year, source_table, source_column, target_column``)
    names the columns that each year's files have.  Others are ignored, even if
    they bear a name of today: it meant something else then.  A column that a
    year lacks is NULL."""
    pairs = F.map_from_entries(F.collect_list(F.struct("source_column", "target_column")))
    renamed = layouts.groupBy(F.col("source_table").alias("folder"), F.col("census_year").cast("string").alias("year")).agg(pairs.alias("renamed"))
    files = history_files(spark, storage_root, dataset).join(renamed, ["folder", "year"], "left")
    files = files.withColumn("names", F.transform("names", lambda name: F.coalesce(F.element_at("renamed", name), F.lit("")))).drop("renamed")
    for table, columns in layouts.groupBy("source_table").agg(F.array_sort(F.collect_set("target_column"))).orderBy("source_table").collect():
        warehouse.ensure_namespaces()
        warehouse.create_staging(table, columns)
    stage_files(storage_root, warehouse, files)
