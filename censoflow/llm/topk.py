"""Exact search for the largest inner products.

Vectors are grouped by length, and large groups are split into parts.  A first
pass compares every query with one part of the longest vectors, which gives it
a score to beat.  That score, divided by the lengths of the query and of a
part's longest vector, is the cosine that a vector of the part must reach.  A
part from which nothing can reach it is never visited.  Elsewhere the local
cosine decides how to prune: a high one leaves a narrow range in the sorted
list of some coordinate; under a low one only vectors that are too short go.
What is left is verified by exact products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censoflow.llm.common import numbered, saved, scratch
from censoflow.llm.integers import is_finite, matrix, products, whole

PART = 1 << 14  # vectors in a part, and queries compared with it at once
STEPS = 8  # groups of lengths for each factor e
PAIRED = 64  # parts that one task pairs with some queries
BLOCK = 128  # queries multiplied at once
SLACK = 1e-9  # for rounding in bounds; scores are exact
FEW = 16  # a coordinate's range is used if it holds less than one in so many vectors
LAST = 2**63 - 1  # stands for a missing id

_FOUND = pa.schema([("query", pa.int64()), ("vector", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def _parts(rows: DataFrame, length: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a group of similar lengths and a part of it, and one row
    for each group.  There are a few hundred groups for each dimension."""
    group, part = f"{name}_group", f"{name}_part"
    rows = rows.withColumn(group, F.when(length > 0, F.floor(F.log(length) * STEPS)).otherwise(-(10**6)).cast("int"))
    sizes = rows.groupBy("dimensions", group).agg(F.count("*").alias("n"), F.max(length).alias(f"{name}_longest"))
    sizes = saved(sizes.withColumn(f"{name}_parts", F.ceil(F.col("n") / PART)))
    held = rows.join(F.broadcast(sizes), ["dimensions", group]).withColumn(part, F.pmod(F.xxhash64("_row"), F.col(f"{name}_parts")))
    return held.drop("n", f"{name}_parts", f"{name}_longest"), sizes


def _best(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query among (query, vector, score); ties go to the smaller id."""
    query, vector, score = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
    order = np.lexsort((vector, ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return tuple(v[place < k] for v in (query, vector, score))


def search_part(queries: np.ndarray, own: np.ndarray, beat: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best vectors of a part for each query, among those that reach the
    score to ``beat`` and are not the query's ``own`` row: places of query and
    vector, and the score."""
    size, length = (np.sqrt((v.astype(float) ** 2).sum(1)) for v in (queries, vectors))
    order = np.argsort(-length, kind="stable")
    vectors, length, rows, ids = vectors[order], length[order], rows[order], ids[order]
    with np.errstate(divide="ignore", invalid="ignore"):
        enough = np.where((beat > 0) & (size > 0), beat / size, 0) * (1 - SLACK)  # the length a vector needs
        cosine = np.where(enough > 0, enough / length[0], -1)
        units = np.where(length[:, None] > 0, vectors / length[:, None], 0)
        directions = np.where(size[:, None] > 0, queries / size[:, None], 0)
    reach = np.searchsorted(-length, -enough, "right")  # how many vectors are long enough
    reach[cosine > 1] = 0

    # The range of each coordinate in which a vector within the angle must lie; the one with the fewest vectors counts.
    narrow, fewest = np.flatnonzero((cosine > 0) & (reach > 0)), np.full(len(queries), len(vectors) + 1)
    where = np.zeros((3, len(queries)), np.int64)  # coordinate, and first and last place in its sorted list
    lists = []
    if len(narrow):
        angle = np.arccos(np.clip(cosine[narrow], -1, 1)) + SLACK
        for i in range(vectors.shape[1]):
            lists.append(np.argsort(units[:, i]).astype(np.int32))
            values = units[lists[i], i]
            axis = np.arccos(np.clip(directions[narrow, i], -1, 1))
            low = np.searchsorted(values, np.cos(np.minimum(np.pi, axis + angle)) - SLACK, "left")
            high = np.searchsorted(values, np.cos(np.maximum(0, axis - angle)) + SLACK, "right")
            better = high - low < fewest[narrow]
            at = narrow[better]
            fewest[at] = (high - low)[better]
            where[0, at], where[1, at], where[2, at] = i, low[better], high[better]

    found, by_coordinate = [], fewest * FEW < reach
    for q in np.flatnonzero(by_coordinate):
        i, low, high = where[:, q]
        near = lists[i][low:high]
        score = products(queries[q : q + 1], vectors[near])[0]
        good = (score >= beat[q]) & (rows[near] != own[q])
        found.append((np.full(good.sum(), q), near[good].astype(np.int64), score[good]))
    by_length = np.flatnonzero(~by_coordinate & (reach > 0))
    by_length = by_length[np.argsort(-reach[by_length], kind="stable")]
    by_row = np.argsort(rows)
    for start in range(0, len(by_length), BLOCK):
        block = by_length[start : start + BLOCK]
        score = products(queries[block], vectors[: reach[block[0]]])
        self = by_row[np.minimum(np.searchsorted(rows, own[block], sorter=by_row), len(rows) - 1)]
        hidden = np.flatnonzero((rows[self] == own[block]) & (self < score.shape[1]))
        lowest = np.iinfo(np.int64).min
        score[hidden, self[hidden]] = lowest
        least = np.partition(score, -k, axis=1)[:, -k] if score.shape[1] > k else np.full(len(block), lowest)
        q, v = np.nonzero((score >= np.maximum(least, beat[block])[:, None]) & (score > lowest))
        found.append((block[q], v, score[q, v]))
    query, vector, score = _best(found, ids, k)
    return query, order[vector], score


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return _FOUND.empty_table()
        width = queries.column("dimensions")[0].as_py()
        number = lambda table, column: table.column(column).to_numpy()
        rows, ids, own = number(vectors, "_row"), number(vectors, "_id"), number(queries, "_row")
        query, vector, score = search_part(matrix(queries.column("_whole"), width), own, number(queries, "beat"), matrix(vectors.column("_whole"), width), rows, ids, k)
        return pa.table([own[query], rows[vector], ids[vector], score], schema=_FOUND)

    return run


def _visit(queries: DataFrame, vectors: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Search the parts for the queries with which ``pairs`` match them."""
    salts = pairs.groupBy("dimensions", "q_group", "q_part").count().agg(F.max("count")).first()[0] or 0
    salts = salts // PAIRED + 1
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("v_group", "v_part"), F.lit(salts)))
    asked = queries.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))).join(salted, ["dimensions", "q_group", "q_part", "salt"]).drop("salt")
    held = vectors.join(pairs, ["dimensions", "v_group", "v_part"])
    keys = ["dimensions", "q_group", "q_part", "v_group", "v_part"]
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_search(k), "query long, vector long, id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "vector")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query row, all
    if there are fewer: ``query_id, rank`` (from 1), the id column and ``score``.

    Components count as whole numbers (``integers.whole``).  Every row but the
    query's own is searched, copies of it too; ties go to the smaller id, and
    rows without an id come last among them.  Vectors that are null or hold null
    or non-finite components take no part, and only vectors of one dimension are
    compared.  A repeated query row has its own results."""
    spark = vectors.sparkSession
    given = vectors.where(is_finite(F.col(column))).select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST)).alias("_id"), F.coalesce(is_query, F.lit(False)).alias("_asks"), F.size(column).alias("dimensions"), whole(F.col(column)).alias("_whole")
    )
    with scratch(spark):
        length = F.sqrt(F.aggregate("_whole", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        rows = numbered(given.where("dimensions > 0").withColumn("_length", length))
        held, lengths = _parts(rows.drop("_asks"), F.col("_length"), "v")
        held = saved(held.drop("_length"))
        asking = rows.where("_asks").drop("_asks", "_id")

        longer = F.sum("n").over(Window.partitionBy("dimensions").orderBy(F.desc("v_group")).rowsBetween(Window.unboundedPreceding, -1))
        longest = saved(lengths.withColumn("longer", longer).where(F.coalesce("longer", F.lit(0)) < PART).select("dimensions", "v_group", F.lit(0).cast("long").alias("v_part")))
        queries, groups = _parts(asking.withColumn("beat", F.lit(-LAST)), F.lit(0.0), "q")
        every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{name}_parts") - 1)).alias(f"{name}_part")
        pairs = groups.select("dimensions", "q_group", every("q")).join(F.broadcast(longest), "dimensions")
        first = saved(_ranked(_visit(queries, held, pairs, k), k))

        beat = first.where(F.col("rank") == k).select(F.col("query").alias("_row"), F.col("score").alias("least"))
        asking = asking.join(beat, "_row", "left").withColumn("beat", F.coalesce("least", F.lit(-LAST))).drop("least")
        need = F.when((F.col("beat") > 0) & (F.col("_length") > 0), F.col("beat") / F.col("_length")).otherwise(0.0)
        queries, groups = _parts(saved(asking), need, "q")
        least = F.when(F.col("q_group") > -(10**6), F.exp(F.col("q_group") / STEPS)).otherwise(0.0)
        pairs = groups.select("dimensions", "q_group", every("q"), least.alias("least")).join(F.broadcast(lengths), "dimensions")
        pairs = pairs.where(F.col("v_longest") >= F.col("least") * (1 - SLACK)).select("dimensions", "q_group", "q_part", "v_group", every("v"))
        second = _visit(queries, held, saved(pairs.join(F.broadcast(longest), ["dimensions", "v_group", "v_part"], "left_anti")), k)

        found = saved(_ranked(first.drop("rank").unionByName(second), k), keep=True)
    ids = rows.where("_asks").select(F.col("_row").alias("query"), F.col("_id").alias("query_id"))
    real = lambda c: F.nullif(F.col(c), F.lit(LAST))
    return found.join(ids, "query").select(real("query_id").alias("query_id"), "rank", real("id").alias(id_column), "score")
