"""Task-side storage helpers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from censoflow.sources import storage
from tests.filebuild import fresh_root, write_files


def test_decoded_path_keeps_plus_signs(spark):
    df = spark.createDataFrame([("file:/tmp/a%20b/c+d%25e.csv",)], "p string")
    assert df.select(storage.decoded_path(F.col("p")).alias("d")).first()["d"] == "file:/tmp/a b/c+d%e.csv"


def test_existing_checks_many_paths_at_once():
    root = write_files(fresh_root(), {"x/a.csv": b"1", "x/b.csv": b""})
    assert storage.existing(root, ["x/a.csv", "x/b.csv", "x/c.csv"]) == ["x/a.csv", "x/b.csv"]
    assert storage.existing(root, []) == []


def test_write_atomically_leaves_no_temporary_file():
    root = fresh_root()
    n = storage.write_atomically(storage.join(root, "d/e/f.csv"), iter([b"ab", b"c"]))
    assert n == 3 and os.listdir(os.path.join(root, "d/e")) == ["f.csv"]
    assert [rel for rel, size, _ in storage.list_files(root)] == ["d/e/f.csv"]
