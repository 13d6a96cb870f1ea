"""The operators applied to whole tables: each function takes the session and
the folder that holds the tables, and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censoflow.llm import bpe, clusters, exact, infill, licenses, lm, mixing, near, quality, repeats, secrets, topk, vectors
from censoflow.llm.common import WORD, saved

VOCABULARY = "byte_bpe_multi_50k.tiktoken"  # in the folder that TOKENIZER_DIR names
#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5  # of all words
MOST_REPEATS = 2


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def token_digests(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded
    from them."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = bpe.Tokenizer(spark, path)
    found = read(spark, tables, "documents").select("doc_id", tokenizer.encode_and_decode(F.col("text")).alias("text"))
    return found.select(
        "doc_id", bpe.token_count(F.col("text.ids")).alias("n_tokens"), F.sha2("text.ids", 256).alias("ids_sha256"), F.sha2("text.decoded", 256).alias("decoded_sha256")
    )


def mixed(docs: DataFrame) -> tuple[DataFrame, dict, dict]:
    """``docs`` with the ``repeats`` that a mix of 1.5 times all words takes of
    each row, and the sources' sizes and quotas.  ``docs`` has ``source``,
    ``_size`` and ``_hash``."""
    docs = docs.withColumn("_sources", F.array("source"))
    small = saved(docs.select(F.col("_sources").alias("sources"), F.col("_size").alias("size"), F.col("_hash").alias("hash")))
    sizes = {r[0]: r[1] for r in small.groupBy(F.col("sources")[0]).agg(F.sum("size")).collect()}
    quota = mixing.quotas_by_weight(sizes, SOURCE_WEIGHTS, MIX_SHARE * sum(sizes.values()), MOST_REPEATS)
    return mixing.take(docs, mixing.plan(small, quota, MOST_REPEATS), "_sources", "_hash"), sizes, quota


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of 1.5 times all documents takes from each document."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    docs = saved(read(spark, tables, "documents").select("doc_id", "source", words.alias("_size"), mixing.seeded_hash(F.col("doc_id"), 1).alias("_hash")))
    taken, sizes, quota = mixed(docs)
    targets = spark.createDataFrame([(s, sizes[s], quota[s]) for s in quota], "_source string, source_size long, target double")
    return taken.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("repeats")).alias("taken"), "source"
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    found = exact.copy_groups(read(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The class of similar texts that each document belongs to, and its links."""
    found = near.near_groups(read(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "class_id", "n_links", "kept")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Trees:
    """Trees fitted on the labelled documents outside the held-out third."""
    return quality.train(docs, labels.where(~held_out("doc_id", 3)).withColumn("label", F.col("quality")))


def held_out(column: str, parts: int) -> Column:
    """Whether a row is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == 1, F.lit(False))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability of being good text."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    model = quality_model(docs, read(spark, tables, "labels"))
    scored = docs.select("doc_id", held_out("doc_id", 3).alias("held_out"), model.score(quality.statistics(F.col("text"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, places and a digest of the secrets in each document."""
    docs = read(spark, tables, "documents")
    docs = docs.select("doc_id", secrets.secrets(F.col("text"), secrets.common_words(docs)).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS[:3]),
        F.sha2(joined(of(*secrets.KINDS[:3])), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        F.array_max(F.transform("found", lambda s: s["guesses"])).alias("hardest"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states or is."""
    return licenses.find_licenses(read(spark, tables, "documents"), licenses.known_licenses(spark))


def without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once long passages that repeat are gone."""
    found = repeats.repeated_passages(read(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def vector_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The component of near-duplicate embeddings that each vector belongs to."""
    return vectors.similar_vectors(read(spark, tables, "embeddings")).select("doc.vec_id", "n_links", "component_id", "kept")


def language_scores(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's log10 probability by both language models, which learn
    from the four fifths that are not held out."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = read(spark, tables, "documents").select("doc_id", "text")
    scored = lm.text_scores(docs, ~held_out("doc_id", 5), path)
    return scored.select("doc.doc_id", held_out("doc.doc_id", 5).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def best_matches(spark: SparkSession, tables: str, k: int = 5, every: int = 50) -> DataFrame:
    """The vectors with the largest inner products for every 50th embedding."""
    return topk.top_products(read(spark, tables, "embeddings"), F.col("vec_id") % every == 0, k)


def vector_clusters(spark: SparkSession, tables: str, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """The cluster of each embedding, and how close the clusters are."""
    order = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id").cast("binary"), 256)
    found, centroids = clusters.cluster_vectors(read(spark, tables, "embeddings").select("vec_id", "embedding"), k, rounds, order)
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256")
    about = centroids.select("cluster", digest).join(spread, "cluster").crossJoin(total)  # a row for each cluster
    return found.join(F.broadcast(about), "cluster").select("doc.vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def infilled(spark: SparkSession, tables: str, share: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Each document rearranged to train filling a gap, and restored again.
    ``share`` percent are rearranged, ``suffix_first`` percent of these with
    the suffix first."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), "doc_id").cast("binary"), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    form = F.when(h[2] % 100 >= share, infill.PLAIN).when(h[3] % 100 < suffix_first, infill.SPM).otherwise(infill.PSM)
    done = read(spark, tables, "documents").select("doc_id", infill.fill_in_middle(F.col("text"), h[0], h[1], form).alias("done"))
    return done.select(
        "doc_id", "done.n", "done.form", "done.prefix_chars", "done.middle_chars", F.sha2("done.output", 256).alias("output_sha256"), F.sha2("done.restored", 256).alias("restored_sha256")
    )
