"""Row numbering, surrogate keys and natural-key checks.

Numbering never funnels rows through one task: each partition counts its
rows, a running sum over the (one row per partition) counts gives each
partition its offset, and rows take ``offset + position in partition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partition_offsets(tagged: DataFrame) -> tuple[DataFrame, int]:
    """Offset of each partition's first row and the total row count.

    The counts have one row per partition, so they are brought to the driver,
    summed there and sent back as a broadcast table of the same size.
    """
    counts = sorted((r["_pid"], r["_n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = tagged.sparkSession
    return spark.createDataFrame(offsets, "_pid int, _offset long"), running


def number_rows_counted(df: DataFrame, name: str, start: int = 1, materialize: bool = False) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` consecutively from ``start`` in partition
    order (global order after a sort), and return the row count too.

    The set of numbers is ``start .. start + count - 1`` however the data is
    split.  With ``materialize`` the tagged rows are checkpointed first, so a
    recomputed partition can never renumber differently; this needs the
    session's checkpoint directory.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    if materialize:
        checkpoint_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    offsets, total = _partition_offsets(tagged)
    within = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.lit(start).cast("bigint") + F.col("_offset") + within).cast("bigint")
    )
    return numbered.drop("_pid", "_mono", "_offset"), total


def number_rows(df: DataFrame, name: str, start: int = 1, materialize: bool = False) -> DataFrame:
    """:func:`number_rows_counted` without the count."""
    return number_rows_counted(df, name, start, materialize)[0]


def assign_surrogate_keys_counted(df: DataFrame, key: str, current_max: int = 0) -> tuple[DataFrame, int]:
    """Give every row a unique bigint key above ``current_max``, placed
    first, and return the number of rows keyed.

    Repeated rows each get their own key.  Which row receives which key is
    not specified; the keys are ``current_max + 1 ..`` without gaps.
    """
    numbered, total = number_rows_counted(df, key, start=int(current_max) + 1, materialize=True)
    return numbered.select(key, *df.columns), total


def assign_surrogate_keys(df: DataFrame, key: str, current_max: int = 0) -> DataFrame:
    """:func:`assign_surrogate_keys_counted` without the count."""
    return assign_surrogate_keys_counted(df, key, current_max)[0]


def current_max_key(df: DataFrame | None, key: str) -> int:
    """Largest key of a table, 0 for an absent or empty table."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def natural_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row: ``copies`` (rows) and
    ``distinct_versions`` (distinct whole rows, NULLs equal).

    Exact repeats collapse in a first aggregation on the whole row, which
    runs map-side, so a key repeated across a third of the table never
    reaches one task as raw rows.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("distinct_versions")
    )
    return per_key.where(F.col("copies") > 1)


def require_no_violations(violations: DataFrame, what: str) -> None:
    """Raise when a violations DataFrame has any row (a write gate)."""
    sample = violations.limit(5).collect()
    if sample:
        raise ValueError(f"{what}: key check failed, e.g. {[r.asDict() for r in sample]}")
