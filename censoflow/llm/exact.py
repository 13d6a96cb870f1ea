"""Exact deduplication by deterministic block naming.

Texts are equal when they are identical after each run of ASCII white space
has become one space.  Every text is cut into blocks of one size; distinct
blocks are sorted and numbered, and the number is the block's name.  Adjacent
names are then named as pairs, again and again, until one name is left for
each text.  Names stand for whole contents, never for a hash of them, so two
texts share a name exactly if they are equal.

Naming stops early for a text whose length and opening occur once: nothing
can equal it.  All other texts go the whole way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.llm.common import join_few, numbered, one_space, saved, scratch

BLOCK = 4096
OPENING = 64


def _named(rows: DataFrame, parts: list[str]) -> DataFrame:
    """``rows`` with the integer ``name`` of their ``parts``, equal for equal
    parts and in their order.  The distinct parts are gathered before they
    are sorted; frequent ones are split over tasks in the join."""
    names = saved(rows.select(*parts).distinct().orderBy(*parts).withColumn("name", F.monotonically_increasing_id()))
    return rows.join(names, parts)


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``, with all its columns in the struct ``doc``:

    ``keep_id``: id of the row that stays, the smallest of its group (null ids
    come last; of rows that repeat an id, one stays);
    ``group_size``: rows with this text; ``kept``; ``text_sha256`` of the
    normalised text.  A null text counts as empty.  An empty table gives no rows.
    """
    rows = numbered(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")))
    own, text = (F.col("doc").getField(c) for c in (id_column, text_column))
    with scratch(docs.sparkSession):
        texts = rows.select("_row", one_space(text).alias("text"))
        texts = texts.withColumn("length", F.length("text")).withColumn("opening", F.left("text", F.lit(OPENING)))
        openings = ["length", "opening"]
        repeated = saved(texts.groupBy(*openings).agg(F.count("*").alias("n")).where("n > 1").drop("n"))
        names = _text_names(saved(join_few(texts, repeated, openings).select("_row", "length", "text")))
        names = saved(names.join(rows.select("_row", own.alias("id")), "_row"))
        groups = names.groupBy("length", "name").agg(F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("first"), F.count("*").alias("group_size"))
        groups = saved(groups.where("group_size > 1"))
        found = saved(names.join(groups, ["length", "name"]).select("_row", "first", "group_size"), keep=True)
    return join_few(rows.withColumn("text_sha256", F.sha2(one_space(text), 256)), found, ["_row"], "left").select(
        "doc",
        F.when(F.col("first").isNull(), own).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first._row") == F.col("_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def _text_names(texts: DataFrame) -> DataFrame:
    """``_row, length, name``: one name for each text; names of texts of one
    length are comparable."""
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)).cast("int"), F.lit(BLOCK)), lambda at: F.substr("text", at + 1, F.lit(BLOCK)))
    level = saved(_named(texts.select("_row", "length", F.posexplode(blocks).alias("at", "block")), ["block"]).drop("block"))
    done, span = [], BLOCK
    while True:
        done.append(level.where(F.col("length") <= span).select("_row", "length", "name"))
        level = level.where(F.col("length") > span)
        if level.isEmpty():
            break
        half = lambda odd: F.coalesce(F.max(F.when(F.col("at") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = level.groupBy("_row", "length", F.floor(F.col("at") / 2).alias("at")).agg(half(0).alias("left"), half(1).alias("right"))
        level = saved(_named(pairs, ["left", "right"]).drop("left", "right"))
        span *= 2
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, as they were."""
    return copy_groups(docs, id_column, text_column).where("kept").select("doc.*")
