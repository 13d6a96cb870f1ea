"""Similarity join of texts on word shingles by chosen paths.

Each text is the set of its five-word shingles, and each set a sketch of
minhash tokens.  A run sends every set to buckets of tokens that a seeded hash
chooses from its sketch, about ``1 / THRESHOLD`` for each set, so two similar
sets are likely to choose one they share.  Buckets that are still large are
split again on further chosen tokens; small ones are compared outright.  In those
that stay large, sets are first compared in parts, and then with all sets that
this has not tied to them.  Runs
repeat until a pair at the threshold is missed with at most ``1 - RECALL``.

The join itself only ties together sets that may be similar.  Within such a
family every pair is then compared by its exact Jaccard similarity, in blocks,
so links are exact, and only counts and one root for each set are returned.
Equal sets are joined as one, with their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.llm.common import components, giving_back, join_few, map_groups, numbered, saved, scratch
from censoflow.llm.words import local_roots, mixed, shingle_sets

THRESHOLD = 0.8
RECALL = 0.999
TOKENS = 64
DEPTH = 3
SMALL = 64  # sets compared outright in a bucket
MEETING = 1024  # sets of a large bucket in one block
LIKELY = 0.6  # shared sketch tokens, three standard errors below the threshold
BLOCK = 256  # sets of a family in one block
COLUMNS = 4096  # shingles compared at a time

_seed = np.random.default_rng(2)
_times = _seed.integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_plus = _seed.integers(0, 2**63, TOKENS, dtype=np.uint64)


def runs_needed(recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has met with this chance.  The
    tokens that both sets choose are about Poisson with mean 1 at each level."""
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    least = np.full(TOKENS, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 8192):
        least = np.minimum(least, (shingles[at : at + 8192, None] * _times + _plus).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


@giving_back
def _describe(batches):
    for batch in batches:
        size, digest, sketch = [], [], []
        for s in shingle_sets(batch.column("text")):
            size.append(len(s))
            digest.append(s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mixed(s + np.uint64(1)), initial=np.uint64(0)).tobytes())
            sketch.append(_sketch(s).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("_row"), pa.array(size, pa.int32()), pa.array(digest, pa.binary()), pa.array(sketch, pa.binary())], ["_row", "size", "digest", "sketch"]
        )


def _sketches(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, TOKENS)


def _choose(runs: int):
    """Each set's next buckets: for every path so far (run 0.. at the start),
    those of its tokens whose hash with the path is below the rate."""
    rate = np.uint64(2**64 / (THRESHOLD * TOKENS))
    place = np.arange(1, TOKENS + 1, dtype=np.uint64) << np.uint64(32)

    @giving_back
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = mixed(_sketches(batch.column("sketch")) + place)
            row = batch.column("_row").to_numpy()
            paths = batch.column("path").to_numpy().view(np.uint64) if "path" in batch.schema.names else None
            for r in range(runs if paths is None else 1):
                before = np.full(len(row), mixed(np.array([r + 1], np.uint64))[0]) if paths is None else paths
                next_ = mixed(tokens ^ before[:, None])
                i, j = np.nonzero(mixed(next_ + np.uint64(7)) < rate)
                yield pa.RecordBatch.from_arrays([pa.array(next_[i, j].view(np.int64)), pa.array(row[i])], ["path", "_row"])

    return run


def _likely_ties(table: pa.Table) -> pa.Table:
    """Ties each set of a bucket to the first that its likely similar sets lead
    to.  Sets with the same ``root``, if given, are known to be tied."""
    path, row, sketch = table.column("path").to_numpy(), table.column("_row").to_numpy(), _sketches(table.column("sketch"))
    part = table.column("part").to_numpy()
    known = table.column("root").to_numpy() if "root" in table.column_names else None
    a, b, at = [], [], np.arange(len(row))
    for apart in range(1, len(row)):
        at = at[at < len(row) - apart]
        at = at[(path[at] == path[at + apart]) & (part[at] == part[at + apart])]
        if not len(at):
            break
        like = at if known is None else at[known[at] != known[at + apart]]
        like = like[(sketch[like] == sketch[like + apart]).mean(1) >= LIKELY]
        a.append(like)
        b.append(like + apart)
    root = local_roots(len(row), np.concatenate([*a, at[:0]]), np.concatenate([*b, at[:0]]))
    tied = np.flatnonzero(root != np.arange(len(row)))
    return pa.table({"a": row[tied], "b": row[root[tied]]})


def _families(sets: DataFrame) -> DataFrame:
    """``node, root`` of the sets that chosen paths tie to others."""
    paths = saved(sets.select("_row", "sketch").mapInArrow(_choose(runs_needed()), "path long, _row long"))
    buckets = None
    for depth in range(1, DEPTH + 1):
        place = F.xxhash64("path", "_row")
        sizes = saved(paths.groupBy("path").agg(F.count("*").alias("n"), F.min(F.struct(place, "_row"))["_row"].alias("pivot")).where("n > 1"))
        last = depth == DEPTH
        # Sets that no path can part are dealt into parts, which share one set,
        # so that most are tied before all of them are compared.
        parts = F.ceil(F.col("n") / SMALL).cast("int")
        part = F.when(F.col("_row") == F.col("pivot"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(place, parts).cast("int")))
        small = paths.join(sizes if last else sizes.where(F.col("n") <= SMALL), "path").select("path", F.explode(part).alias("part"), "_row")
        buckets = small if buckets is None else buckets.unionByName(small)
        if last:
            break
        large = paths.join(sizes.where(F.col("n") > SMALL), "path").select("path", "_row")
        paths = saved(large.join(sets.select("_row", "sketch"), "_row").mapInArrow(_choose(1), "path long, _row long"))
    full = buckets.join(sets.select("_row", "sketch"), "_row")
    families = components(map_groups(full, ["path", "part"], _likely_ties, "a long, b long"))
    more = saved(_ties_between(paths.join(sizes.where(F.col("n") > SMALL).select("path", "n"), "path"), families, sets))
    if more.isEmpty():
        return families
    return components(families.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def _ties_between(large: DataFrame, families: DataFrame, sets: DataFrame) -> DataFrame:
    """Ties (a, b) between sets of different families in the same one of some
    ``large`` buckets (``path, _row, n``).  Blocks of a bucket meet in pairs."""
    members = saved(large.join(families.withColumnRenamed("node", "_row"), "_row", "left").withColumn("root", F.coalesce("root", "_row")))
    several = members.groupBy("path").agg(F.min("root").alias("_least"), F.max("root").alias("_most")).where("_least < _most").select("path")
    blocks = F.ceil(F.col("n") / MEETING).cast("long")
    own = F.pmod(F.xxhash64("_row", "path"), blocks)
    meets = members.join(several, "path").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    part = F.least(own, "other") * blocks + F.greatest(own, "other")
    full = meets.select("path", part.alias("part"), "_row", "root").join(sets.select("_row", "sketch"), "_row")
    return map_groups(full, ["path", "part"], _likely_ties, "a long, b long")


def _compare(table: pa.Table) -> pa.Table:
    """Exact links within blocks of families: for each set the texts it links
    to here, and the first set that links lead to."""
    keys = [table.column(k).to_numpy() for k in ("root", "left", "right")]
    cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], 0)) + 1
    row, block, copies = (table.column(k).to_numpy() for k in ("_row", "block", "copies"))
    shingles = table.column("shingles")
    out = []
    for a, b in zip([0, *cuts], [*cuts, len(row)]):
        sets = [np.frombuffer(x, np.uint64) for x in shingles.slice(a, b - a).to_pylist()]
        size = np.array([len(s) for s in sets])
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        shared = np.bincount(column) > 1
        owner, column = np.repeat(np.arange(b - a), size)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
        both = np.zeros((b - a, b - a), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(shared.sum()), COLUMNS):
            i, j = np.searchsorted(column, [start, start + COLUMNS])
            has = np.zeros((b - a, COLUMNS), np.float32)
            has[owner[i:j], column[i:j] - start] = 1
            both += has @ has.T
        link = both >= THRESHOLD * (size[:, None] + size - both) - 1e-6
        np.fill_diagonal(link, False)
        if keys[1][a] != keys[2][a]:
            link &= block[a:b, None] != block[a:b]  # pairs within one block are compared there
        i, j = np.nonzero(link)
        out.append((row[a:b], link @ copies[a:b], row[a:b][local_roots(b - a, i, j)]))
    return pa.table({k: np.concatenate(v).astype(np.int64) for k, v in zip(("_row", "links", "first"), zip(*out))})


@giving_back
def _sets_as_binary(batches):
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(sets, pa.binary())], ["_row", "shingles"])


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``, with all its columns in the struct ``doc``:

    ``class_id``: the smallest id reachable by links of similarity 0.8 or more
    (null ids come last); ``n_links``: other rows linked directly, equal texts
    included; ``kept``: one row of each class.  Words are runs without ASCII
    white space.  Texts without words, null ones too, link with nothing.
    """
    rows = numbered(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")))
    own, text = (F.col("doc").getField(c) for c in (id_column, text_column))
    texts = rows.select("_row", text.alias("text"))
    with scratch(docs.sparkSession):
        sets = saved(texts.mapInArrow(_describe, "_row long, size int, digest binary, sketch binary"))
        first = saved(sets.where("size > 0").groupBy("digest").agg(F.min("_row").alias("_row"), F.count("*").alias("copies")))
        families = saved(_families(saved(first.select("_row").join(sets, "_row").select("_row", "sketch"))))
        links = _links(texts, first, families)
        classes = components(links.select(F.col("_row").alias("a"), F.col("first").alias("b")))

        counts = links.groupBy("_row").agg(F.sum("links").alias("links"))
        linked = first.join(counts, "_row", "left").join(classes.withColumnRenamed("node", "_row"), "_row", "left").where("copies > 1 OR root IS NOT NULL")
        linked = saved(linked.select("digest", F.coalesce("root", "_row").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
        members = saved(sets.select("_row", "digest").join(linked, "digest").join(rows.select("_row", own.alias("id")), "_row").drop("digest"))
        least = saved(members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("least")))
        found = saved(members.join(least, "root").select("_row", "n_links", "least"), keep=True)
    return join_few(rows, found, ["_row"], "left").select(
        "doc",
        F.when(F.col("least").isNull(), own).otherwise(F.col("least.id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce(F.col("least._row") == F.col("_row"), F.lit(True)).alias("kept"),
    )


def _links(texts: DataFrame, first: DataFrame, families: DataFrame) -> DataFrame:
    """Exact links of the sets in ``families``, whose blocks meet in pairs."""
    sizes = saved(families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    members = families.join(sizes, "root").withColumnRenamed("node", "_row").join(first, "_row")
    members = members.withColumn("block", F.pmod(F.xxhash64("_row"), "blocks").cast("int"))
    shingles = join_few(texts, families.select(F.col("node").alias("_row")), ["_row"]).mapInArrow(_sets_as_binary, "_row long, shingles binary")
    pairs = members.join(shingles, "_row").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("root", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "_row", "copies", "shingles")
    return saved(map_groups(pairs, ["root", "left", "right"], _compare, "_row long, links long, first long"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each class of similar texts, as they were."""
    return near_groups(docs, id_column, text_column).where("kept").select("doc.*")
