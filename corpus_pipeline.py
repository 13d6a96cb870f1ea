"""From raw documents to training tokens, in stages.

Each stage takes the documents that the one before has kept.  ``run`` writes
every stage's result to the shared folder and reads it again for the next, so
a lost executor never sends the work back to the start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censoflow.llm import bpe, exact, mixing, near, quality, queries
from censoflow.llm.common import WORD, saved


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = queries.quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(model.score(quality.statistics(docs["text"])) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar texts."""
    return near.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a weighted mix of the sources, each as often as the
    mix takes it."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    taken = queries.mixed(docs.withColumns({"_size": size, "_hash": mixing.seeded_hash(F.col("doc_id"), 1)}))[0]
    return taken.where("repeats > 0").select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("repeats"))).alias("_")).drop("_")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    found = docs.select("doc_id", "source", tokenizer.encode_checked(docs["text"]).alias("done"))
    return found.select("doc_id", "source", bpe.token_count(F.col("done.ids")).alias("n_tokens"), "done.ids", F.col("done.whole").alias("decodes"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
