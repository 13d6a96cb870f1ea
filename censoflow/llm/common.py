"""What the text operators share: tables saved between steps, row numbers,
work on whole groups of rows, and connected components."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.  A local session without one gets a
    temporary folder; a cluster must name one in ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir")
        if not named and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="censoflow-"))
    return context.getCheckpointDir()


_scratch: list[str] = []  # folders of the open scratch blocks


@contextmanager
def scratch(spark: SparkSession):
    """Tables saved inside the block are removed when it ends, unless they are
    to be kept.  What the block leaves behind must not read them any more."""
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    _scratch.append(folder)
    try:
        yield
    finally:
        _scratch.remove(folder)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, keep: bool = False) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    It cuts the lineage, so a lost executor costs no earlier step, and later
    steps read only the columns they need.  Tables that are kept go with the
    session's checkpoint folder."""
    spark = df.sparkSession
    path = f"{shared_folder(spark) if keep or not _scratch else _scratch[-1]}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` saved, and kept, with a unique number for each row, so that rows
    without an id, or with a repeated one, stay apart."""
    return saved(df.withColumn(name, F.monotonically_increasing_id()), keep=True)


def sampled(df: DataFrame, key: str, n: int, total: int) -> DataFrame:
    """``n`` of the ``total`` rows of ``df``, or all if there are fewer: those
    whose ``key`` comes first by hash.  A limit on the hash leaves about twice
    as many before they are sorted, however large the table is."""
    place = F.shiftrightunsigned(F.xxhash64(key), 1)
    share = (2 * n + 100) / max(1, total)
    return (df.where(place < int(share * 2**63)) if share < 1 else df).orderBy(place, key).limit(n)


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``, at most ``most`` of them.
    Rows with about the same ``n`` are taken together or not at all, so only a
    short histogram is needed to find the limit."""
    size = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for r in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        if total + r["rows"] > most:
            break
        least, total = r["size"], total + r["rows"]
    return counts.where(F.lit(False) if least is None else size >= least)


def one_space(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE, " ")


def _marked(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``_marked``: true wherever the keys are in ``wanted``, and
    seldom elsewhere.  The keys of ``wanted`` set bits of a bitmap that is sent
    to all tasks and has 4 MB at most, whatever their number."""
    spot = F.pmod(F.xxhash64(*keys), F.lit(1 << 25)) + 1
    bit = F.bitmap_bit_position(spot)
    marks = wanted.groupBy(F.bitmap_bucket_number(spot).alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(marks), F.bitmap_bucket_number(spot) == F.col("_bucket"), "left")
    return found.withColumn("_marked", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits")


def join_few(rows: DataFrame, few: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Inner or left join for wide ``rows`` of which few have a partner: only
    those that may have one are shuffled."""
    marked = _marked(rows, few, keys)
    joined = marked.where("_marked").drop("_marked").join(few, keys, how)
    return joined if how == "inner" else joined.unionByName(marked.where("NOT _marked").drop("_marked"), allowMissingColumns=True)


def giving_back(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` over the batches of a task, at whose end Arrow's memory pool gives
    back what it no longer uses.  Workers that wait for later steps would hold it."""

    @wraps(run)
    def whole(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return whole


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to tables that hold whole groups of ``keys``, sorted
    by them, many small groups at a time.  Callers bound the group size."""

    @giving_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(k)[batch.num_rows - 1] for k in keys]
            same = lambda part, row: all(part.column(k)[row] == v for k, v in zip(keys, last))
            start, end = 0, batch.num_rows - 1  # the first row of the last group
            while start < end:
                mid = (start + end) // 2
                start, end = (start, mid) if same(batch, mid) else (mid + 1, end)
            if start or (held and not same(held[-1], held[-1].num_rows - 1)):
                yield from function(pa.Table.from_batches([*held, batch.slice(0, start)])).to_batches()
                held = []
            held.append(batch.slice(start))
        if held:
            yield from function(pa.Table.from_batches(held)).to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b): one row ``node, root`` for
    each node of an edge between two nodes; root is the component's smallest.

    Every node takes its smallest neighbour as parent, parents are followed to
    their roots, and the edges between roots go into the next pass.  Each pass
    leaves at most half of the nodes, and only joins and aggregates run."""
    edge = lambda df, a, b: df.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).distinct()
    links = saved(edge(edges, "a", "b"))
    labels = None
    while not links.isEmpty():
        tree = saved(links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root")))
        while True:
            above = tree.select(F.col("node").alias("root"), F.col("root").alias("_up"))
            tree = saved(tree.join(above, "root", "left").select("node", F.coalesce("_up", "root").alias("root"), F.col("_up").isNotNull().alias("moved")))
            if tree.where("moved").isEmpty():
                break
            tree = tree.drop("moved")
        tree = tree.select("node", "root")
        up = lambda df, column: df.join(tree.select(F.col("node").alias(column), F.col("root").alias("_up")), column, "left").withColumn(column, F.coalesce("_up", column)).drop("_up")
        tops = links.select(F.col("lo").alias("node")).union(links.select("hi")).distinct().join(tree, "node", "left_anti")
        here = tree.unionByName(tops.withColumn("root", F.col("node")))
        labels = saved(here if labels is None else up(labels, "root"))
        links = saved(edge(up(up(links, "lo"), "hi"), "lo", "hi"))
    return labels if labels is not None else links.select(F.col("lo").alias("node"), F.col("hi").alias("root"))


_KEPT: dict = {}


def kept_by_worker(key, make: Callable):
    """What a Python worker makes once and keeps from batch to batch.  A worker
    outlives queries, so it keeps only the latest of each kind, ``key[0]``."""
    if key not in _KEPT:
        for old in [k for k in _KEPT if k[0] == key[0]]:
            del _KEPT[old]
        _KEPT[key] = make()
    return _KEPT[key]
