"""Continuous intake of census archives, from arrival to the metric views.

Each batch of new archives is landed, validated and compared with what the
model tables are built from.  Per table and year the valid member of the
archive with the largest path wins, in whatever order archives arrive.  The
winners are the stream's only state, stored with the warehouse after all else;
every step before replaces whole years, so a batch that stops is repeated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from censoflow.config import DATASET, TableMapping
from censoflow.plans.landing_jobs import LOADABLE, stage_versions
from censoflow.plans.views import publish_metric_views
from censoflow.plans.warehouse import LOAD_YEAR, TABLES_AT_ONCE, Warehouse, project_year
from censoflow.session import checkpoint_dir
from censoflow.sources import archives, landing, storage
from censoflow.streaming.landing import BINARY_FILE_SCHEMA

WINNERS = "archive_winners"
_WINNER = "table_name string, year string, archive_path string"


def winners(warehouse: Warehouse) -> DataFrame:
    """The archive that each staged table and year comes from."""
    if warehouse.exists(warehouse.staging, WINNERS):
        return warehouse.table(warehouse.staging, WINNERS)
    return warehouse.spark.createDataFrame([], _WINNER)


def land_arrivals(spark: SparkSession, storage_root: str, arrived: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Land the selected members of some archives (``archive_path, uri``) and
    validate them.  An archive with two members for one table is refused whole.
    Landing names carry a number made from the archive's path, so a repeated
    batch writes the same files again."""
    checkpoint_dir(spark)
    selected = archives.select_members(archives.archive_members(arrived), dataset=dataset).where(F.col("year").isNotNull()).checkpoint(eager=True)
    refused = selected.groupBy("archive_path", "table_name").count().where("count > 1").select("archive_path").distinct()
    accepted = selected.where("file_size > 0").join(refused, "archive_path", "left_anti")
    plan = archives.plan_landing(accepted, F.shiftrightunsigned(F.xxhash64("archive_path"), 2), dataset)
    landed = archives.land_members(spark, storage_root, plan, arrived, accepted.count())
    files = landed.select(F.col("landing_path").alias("path"), F.col("bytes").alias("length"))
    return landing.validate(spark, storage_root, files, dataset).join(landed.select("archive_path", F.col("landing_path").alias("path")), "path")


def process_archives(spark: SparkSession, storage_root: str, warehouse: Warehouse, mappings: tuple[TableMapping, ...], arrived: DataFrame, dataset: str = DATASET) -> None:
    """Take a batch of archives through to the model tables and views."""
    warehouse.ensure_namespaces()
    valid = land_arrivals(spark, storage_root, arrived, dataset).where(F.col("status").isin(*LOADABLE))
    held = winners(warehouse).withColumnRenamed("archive_path", "held")
    best = valid.groupBy("table_name", "year").agg(F.max("archive_path").alias("archive_path"))
    better = best.join(held, ["table_name", "year"], "left").where(F.col("held").isNull() | (F.col("archive_path") > F.col("held"))).drop("held")
    chosen = valid.join(better, ["table_name", "year", "archive_path"]).collect()  # a row for each table and year
    if not chosen:
        return
    _, failures = stage_versions(spark, storage_root, warehouse, chosen, grow=True)
    taken = {(r["table_name"], r["year"]): r["archive_path"] for r in chosen if (r["table_name"], r["year"]) not in failures}
    mappings_taken = [m for m in mappings if any(table == m.source_table for table, _ in taken)]
    for mapping in mappings_taken:
        warehouse.create_staging(mapping.source_table, [source for source, _ in mapping.columns])

    def build(mapping: TableMapping) -> None:
        for year in sorted(year for table, year in taken if table == mapping.source_table):
            staged = warehouse.table(warehouse.staging, mapping.source_table).where(F.col(LOAD_YEAR) == year)
            warehouse.replace_model_year(mapping, year, project_year(staged, mapping, year))

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:  # each thread only waits for its table's Spark jobs
        list(pool.map(build, mappings_taken))
    publish_metric_views(warehouse, mappings)
    new = spark.createDataFrame([(*key, path) for key, path in taken.items()], _WINNER)
    kept = winners(warehouse).join(new, ["table_name", "year"], "left_anti")
    warehouse.replace_table(warehouse.staging, WINNERS, kept.unionByName(new))


def start_archive_stream(
    spark: SparkSession, storage_root: str, warehouse: Warehouse, mappings: tuple[TableMapping, ...], checkpoint: str,
    dataset: str = DATASET, archives_per_batch: int = 8, available_now: bool = True,
) -> StreamingQuery:
    """Watch ``<storage_root>/raw/<dataset>/<year>/`` for ZIP archives.  Only
    their paths flow through the stream."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFilesPerTrigger", str(archives_per_batch)).option("pathGlobFilter", "*.[zZ][iI][pP]")
    uri = storage.decoded_path(F.col("path"))
    arrivals = reader.load(storage.join(storage_root, "raw", dataset, "*")).select(F.regexp_extract(uri, rf"^.*/(raw/{dataset}/.*)$", 1).alias("archive_path"), uri.alias("uri"))
    run = lambda batch, _: process_archives(spark, storage_root, warehouse, mappings, batch, dataset)
    writer = arrivals.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def ingested_years(warehouse: Warehouse, mappings: tuple[TableMapping, ...]) -> DataFrame:
    """The rows of each model table and year, with the archive they come from."""
    out = None
    for mapping in mappings:
        year = mapping.target_year_column
        counts = warehouse.table(warehouse.analytics, mapping.target_table).groupBy(F.col(year).alias("year")).agg(F.count("*").alias("n"))
        rows = winners(warehouse).where(F.col("table_name") == mapping.source_table).join(counts, "year", "left").select(
            F.lit(mapping.target_table).alias("target_table"), F.col("year").alias("ano_censo"), "archive_path", F.coalesce("n", F.lit(0)).cast("long").alias("rows_for_year")
        )
        out = rows if out is None else out.unionByName(rows)
    return out
