"""Enrolments by year, state and dependency, maintained as enrolment rows
arrive as a stream.

Each micro-batch is an ordinary DataFrame, so it runs the batch metric
(:func:`censoflow.plans.metrics.enrolments_by_dependency`), which reduces
enrolments and school rows per school-year before pairing them: a school
repeated across a large share of a batch is summed map-side, never sent to
one task as raw rows.  The batch's per-group totals are stored under its
batch id; a re-run batch replaces its own totals, and the query checkpoint
records which input files each batch consumed, so restarts neither lose nor
double-count a row.  The result sums the stored totals per group, which
equals the batch metric over every row that arrived: sums of sums skip
NULLs and stay NULL only when every contribution is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from censoflow.functions.numeric import SUM_TYPE
from censoflow.plans.metrics import enrolments_by_dependency
from censoflow.sources import storage

GROUP = ["ano_censo", "sigla_uf", "dependencia_administrativa"]


def _totals_dir(output_dir: str) -> str:
    return storage.join(output_dir, "batch_totals")


def start_enrolment_stream(
    spark: SparkSession,
    source_dir: str,
    escola: DataFrame,
    output_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Read Parquet files of enrolment rows as they land in ``source_dir``
    and keep per-batch group totals under ``output_dir``."""
    schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)
    totals_dir = _totals_dir(output_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = enrolments_by_dependency(batch, escola).withColumn("batch_id", F.lit(int(batch_id)))
        # The micro-batch runs in its own session, so the overwrite mode goes
        # with the write rather than the session.
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(totals_dir)

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_enrolments(spark: SparkSession, output_dir: str) -> DataFrame:
    """The running result: ``ano_censo, sigla_uf, dependencia_administrativa,
    quantidade_matriculas`` over every batch processed so far."""
    totals_dir = _totals_dir(output_dir)
    if not storage.exists(totals_dir):
        return spark.createDataFrame([], "ano_censo string, sigla_uf string, dependencia_administrativa string, quantidade_matriculas decimal(38,6)")
    totals = spark.read.parquet(totals_dir)
    return totals.groupBy(*GROUP).agg(F.sum("quantidade_matriculas").cast(SUM_TYPE).alias("quantidade_matriculas"))
