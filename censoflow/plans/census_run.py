"""The census year entry point: extract, load, transform and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censoflow.config import DATA_DIR, DATASET, DEFAULT_KEYWORDS, DEFAULT_MAPPINGS, TableMapping, validate_year
from censoflow.plans.landing_jobs import load_year
from censoflow.plans.views import publish_metric_views
from censoflow.plans.warehouse import Warehouse, transform_year
from censoflow.sources.archives import extract_archive


def staging_inputs(warehouse: Warehouse, mappings: tuple[TableMapping, ...]) -> dict[str, DataFrame]:
    """The staging table of each mapping source; an absent table reads as
    empty with the mapped columns."""
    spark = warehouse.spark
    out = {}
    for m in mappings:
        if warehouse.exists(warehouse.staging, m.source_table):
            out[m.source_table] = warehouse.staging_table(m.source_table)
        else:
            cols = sorted({src for src, _ in m.columns} | {m.year_column})
            out[m.source_table] = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols))
    return out


def run_census_year(
    spark: SparkSession,
    storage_root: str,
    warehouse: Warehouse,
    year: int | str,
    archive_path: str,
    run_stamp: int,
    reset: bool = False,
    mappings: tuple[TableMapping, ...] = DEFAULT_MAPPINGS,
    current_lookups: DataFrame | None = None,
    data_dir: str = DATA_DIR,
    keywords: str = DEFAULT_KEYWORDS,
    dataset: str = DATASET,
) -> DataFrame:
    """Run one census year end to end and return ``target_table,
    rows_for_year`` per mapping target.

    The year is validated before anything changes.  ``reset`` drops the
    staging and analytics namespaces (landing files stay).  Then the archive
    is landed, the year's newest versions are staged, the model year is
    rebuilt and the metric views are published, stopping at the first
    error.  Every step replaces whole years, so rerunning after a stop ends
    as one clean run would.
    """
    y = str(validate_year(year))
    if reset:
        warehouse.reset()
    warehouse.ensure_namespaces()
    extract_archive(spark, storage_root, archive_path, run_stamp, data_dir, keywords, dataset)
    load_year(spark, storage_root, warehouse, y, dataset, strict=True)
    result = transform_year(warehouse, staging_inputs(warehouse, mappings), mappings, y, current_lookups)
    publish_metric_views(warehouse, mappings)
    return result.select("target_table", "rows_for_year")


def model_rows_for_year(warehouse: Warehouse, mappings: tuple[TableMapping, ...], year: str) -> DataFrame:
    """Rows of ``year`` in each model table: ``target_table, rows_for_year``."""
    frames = []
    for m in mappings:
        t = warehouse.table(warehouse.analytics, m.target_table)
        frames.append(
            t.where(F.col(m.target_year_column) == F.lit(str(year)))
            .agg(F.count(F.lit(1)).alias("rows_for_year"))
            .select(F.lit(m.target_table).alias("target_table"), "rows_for_year")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
