"""Streaming jobs agree with their batch forms across stops and restarts."""

from __future__ import annotations

import os
import uuid

from censoflow.plans import metrics
from censoflow.plans.warehouse import Warehouse
from censoflow.streaming import enrolments
from tests.filebuild import fresh_root
from tests.test_golden import ESCOLA, ESCOLA_COLS, MATRICULA


def test_enrolment_stream_equals_batch_after_restart(spark):
    # Enrolment rows arrive in three waves; the stream stops after each and
    # resumes from its checkpoint.
    base = fresh_root("censoflow-stream-")
    source, out, ckpt = (os.path.join(base, p) for p in ("source", "out", "ckpt"))
    escola = spark.createDataFrame(ESCOLA, ", ".join(f"{c} string" for c in ESCOLA_COLS))
    schema = "nu_ano_censo string, co_entidade string, qt_mat_bas string"
    waves = [MATRICULA[:4], MATRICULA[4:7], MATRICULA[7:]]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        q = enrolments.start_enrolment_stream(spark, source, escola, out, ckpt, max_files_per_trigger=1)
        q.awaitTermination()
    got = sorted(enrolments.stream_enrolments(spark, out).collect(), key=repr)
    expected = sorted(metrics.enrolments_by_dependency(spark.createDataFrame(MATRICULA, schema), escola).collect(), key=repr)
    assert got == expected


def test_rerun_batch_replaces_its_own_totals(spark):
    base = fresh_root("censoflow-stream-")
    out = os.path.join(base, "out")
    escola = spark.createDataFrame(ESCOLA, ", ".join(f"{c} string" for c in ESCOLA_COLS))
    batch = spark.createDataFrame(MATRICULA, "nu_ano_censo string, co_entidade string, qt_mat_bas string")
    from pyspark.sql import functions as F

    totals_dir = os.path.join(out, "batch_totals")
    for _ in range(2):
        totals = metrics.enrolments_by_dependency(batch, escola).withColumn("batch_id", F.lit(0))
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(totals_dir)
    got = sorted(enrolments.stream_enrolments(spark, out).collect(), key=repr)
    assert got == sorted(metrics.enrolments_by_dependency(batch, escola).collect(), key=repr)
