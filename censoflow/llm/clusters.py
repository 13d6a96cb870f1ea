"""k-means over vectors whose dimensions are sharded.

Each vector is stored as blocks of columns.  A task measures the exact distance
of its blocks to the matching slices of all centroids; the blocks' distances
are added by vector, and the smallest sum names the cluster.  For the next
round each shard of columns sums its own slices by cluster and so updates its
own part of the centroids.  No task needs whole vectors or whole centroids, so
very wide vectors and many centroids fit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censoflow.llm.common import numbered, saved, scratch
from censoflow.llm.integers import is_finite, matrix, whole

COLUMNS = 32  # of a vector in one block


def _block_distances(slices: dict[int, np.ndarray]):
    """Squared distances of each block to its slice of every centroid."""

    def run(batches):
        for batch in batches:
            shard = batch.column("shard").to_numpy()
            out = np.zeros((batch.num_rows, len(slices[0])), np.int64)
            for s in np.unique(shard):
                rows = np.flatnonzero(shard == s)
                centres = slices[int(s)]
                part = matrix(batch.column("part").take(pa.array(rows)), centres.shape[1]).astype(np.int64)
                for i, centre in enumerate(centres):
                    out[rows, i] = ((part - centre) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *(pa.array(c) for c in out.T.copy())], ["_row", *(f"d{i}" for i in range(out.shape[1]))])

    return run


def _nearest(parts: DataFrame, slices: dict[int, np.ndarray]) -> DataFrame:
    """The nearest centroid of each vector (ties: the first) and its distance."""
    k = len(slices[0])
    names = [f"d{i}" for i in range(k)]
    blocks = parts.mapInArrow(_block_distances(slices), "_row long, " + ", ".join(f"{d} long" for d in names))
    sums = blocks.groupBy("_row").agg(F.array(*(F.sum(d) for d in names)).alias("sums"))
    least = F.array_min("sums")
    return sums.select("_row", (F.array_position("sums", least) - 1).cast("int").alias("cluster"), least.alias("distance"))


def _part_sums(batches):
    """Sum and number of the blocks of each shard and cluster in a batch."""
    for batch in batches:
        shard, cluster = batch.column("shard").to_numpy(), batch.column("cluster").to_numpy()
        out = []
        for s, c in sorted(set(zip(shard.tolist(), cluster.tolist()))):
            rows = np.flatnonzero((shard == s) & (cluster == c))
            part = batch.column("part").take(pa.array(rows))
            out.append((s, c, len(rows), matrix(part, len(part[0])).sum(0, dtype=np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out) if out else [[]] * 4, _SUMS)], ["shard", "cluster", "n", "total"])


_SUMS = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())]


def _updated(parts: DataFrame, clusters: DataFrame, slices: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Each shard's slices moved to the floor of the mean of their vectors;
    those of empty clusters stay."""
    sums = parts.join(clusters.select("_row", "cluster"), "_row").drop("_row").mapInArrow(_part_sums, "shard int, cluster int, n long, total array<long>")
    each = sums.select("shard", "cluster", "n", F.posexplode("total").alias("column", "value"))
    totals = each.groupBy("shard", "cluster", "column").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    moved = {s: centres.copy() for s, centres in slices.items()}
    for r in totals.collect():  # one number for each component of each centroid
        moved[r["shard"]][r["cluster"], r["column"]] = r["value"] // r["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, order: Column, column: str = "embedding", dimensions: int = 64) -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors of exactly ``dimensions`` finite components, taken as
    whole numbers (``integers.whole``); all others are left out.

    The first centroids are the ``k`` vectors that come first by ``order``, or
    all if there are fewer; equal vectors may then share the work of one, and the
    first of them gets it.  After ``rounds`` updates the vectors are assigned
    once more.  Returns ``doc`` (a struct of the row's own columns), ``cluster``
    and ``distance`` (squared), and the centroids: ``cluster, centroid``.  No
    rows give two empty tables."""
    own = F.struct(*[vectors[c] for c in vectors.columns])
    kept = numbered(vectors.where(is_finite(F.col(column)) & (F.size(column) == dimensions)).select(own.alias("doc"), order.alias("_order"), whole(F.col(column)).alias("_whole")))
    first = [r[0] for r in kept.orderBy("_order", "_row").limit(k).select("_whole").collect()]
    spark = vectors.sparkSession
    if not first:
        return kept.select("doc", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), spark.createDataFrame([], "cluster int, centroid array<long>")
    starts = range(0, dimensions, COLUMNS)
    centres = np.array(first, np.int64)
    slices = {s: centres[:, at : at + COLUMNS] for s, at in enumerate(starts)}
    with scratch(spark):
        blocks = F.array(*(F.slice("_whole", at + 1, COLUMNS) for at in starts))
        parts = saved(kept.select("_row", F.posexplode(blocks).alias("shard", "part")))
        for _ in range(rounds):
            slices = _updated(parts, _nearest(parts, slices), slices)
        found = saved(_nearest(parts, slices), keep=True)
    final = np.concatenate([slices[s] for s in sorted(slices)], axis=1).tolist()
    return kept.select("_row", "doc").join(found, "_row").drop("_row"), spark.createDataFrame(list(enumerate(final)), "cluster int, centroid array<long>")
