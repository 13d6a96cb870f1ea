"""Top products, clusters and rearranged texts against plain Python, on small
rows that the tests make up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from censoflow.llm import clusters, infill, integers, queries, topk

NAN, INF = float("nan"), float("inf")
ODD = [(9001, None), (9002, []), (9003, [1.0, None]), (9004, [NAN] * 4), (9050, [INF, 0.0, 0.0, 0.0]), (9100, [0.0] * 4), (9101, [0.0] * 4), (None, [9.0, 1.0, 1.0, 1.0]), (9150, [1.5, -2.0]), (9151, [2.0, 1.0])]
COLUMNS = "vec_id long, embedding array<float>, label int, _row string, cluster string"


def vectors(spark, rows):
    """Vectors with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 1, "x", "y") for i, v in rows], COLUMNS)


def made(n, seed, width=4, lengths=False):
    random = np.random.default_rng(seed)
    rows = random.normal(size=(n, width)) + 3 * random.normal(size=(5, width))[random.integers(0, 5, n)]
    rows = rows / np.linalg.norm(rows, axis=1)[:, None] * (np.exp(random.normal(size=(n, 1)) * 2) if lengths else 1)
    return [(i, [float(np.float32(x)) for x in row]) for i, row in enumerate(rows)]


def as_whole(vector):
    return [int(np.floor(256 * float(np.float32(x)))) for x in vector]


def finite(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


def top_by_hand(rows, k):
    good = [(i, as_whole(v)) for i, v in rows if finite(v) and v]
    out = []
    for at, (q, a) in enumerate(good):
        if q is not None and q % 50 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b)), i is None, i) for other, (i, b) in enumerate(good) if other != at and len(a) == len(b)]
            out += [(q, r, i, -s) for r, (s, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("part, lengths", [(1 << 14, False), (64, False), (64, True)])
def test_top_products_match_all_pairs(spark, monkeypatch, part, lengths):
    monkeypatch.setattr(topk, "PART", part)
    monkeypatch.setattr(topk, "PAIRED", 2)
    rows = made(500, 1, lengths=lengths)
    rows += ODD + rows[100:103] + [(10_000 + i, rows[7][1]) for i in range(60)]  # repeated rows, and many copies
    got = topk.top_products(vectors(spark, rows), F.col("vec_id") % 50 == 0, 5)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == top_by_hand(rows, 5)


def test_pruning_of_a_part_loses_nothing():
    rows = np.array([as_whole(v) for _, v in made(3000, 2, width=8, lengths=True)])
    ids, asks = np.arange(3000), np.arange(0, 3000, 30)
    exact = rows[asks] @ rows.T
    exact[np.arange(100), asks] = -(2**62)
    fifth = np.sort(exact, axis=1)[:, -5]
    query, vector, score = topk.search_part(rows[asks], asks, fifth, rows, ids, ids, 5)
    expected = [(q, v) for q in range(100) for v in sorted(range(3000), key=lambda v: (-exact[q, v], v))[:5]]
    assert list(zip(query, vector)) == expected and (score == exact[query, vector]).all()


def test_large_components_stay_exact(spark):
    a = np.array([[integers.LARGEST, 3], [1, 1]])
    assert integers.products(a, a).tolist() == [[integers.LARGEST**2 + 9, integers.LARGEST + 3], [integers.LARGEST + 3, 2]]
    assert vectors(spark, [(1, [1e30, -1e30])]).select(integers.whole(F.col("embedding"))).first()[0] == [integers.LARGEST, -integers.LARGEST]


def clusters_by_hand(rows, k, rounds, width):
    kept = sorted(((i, as_whole(v)) for i, v in rows if finite(v) and len(v) == width), key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in kept[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in kept), centres


@pytest.mark.parametrize("columns", [32, 3])
def test_clusters_match_plain_rounds(spark, monkeypatch, columns):
    monkeypatch.setattr(clusters, "COLUMNS", columns)
    rows = made(300, 3, width=4) + [r for r in ODD if r[0] is not None] + [(20_000 + i, [0.5] * 4) for i in range(40)]
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found, centroids = clusters.cluster_vectors(vectors(spark, rows), 12, 3, order, dimensions=4)
    expected, centres = clusters_by_hand(rows, 12, 3, 4)
    assert sorted(tuple(r) for r in found.select("doc.vec_id", "cluster", "distance").collect()) == expected
    assert [r["centroid"] for r in centroids.orderBy("cluster").collect()] == centres
    assert found.select("doc.*").columns == ["vec_id", "embedding", "label", "_row", "cluster"]


def test_fewer_vectors_than_clusters_and_none(spark):
    found, centroids = clusters.cluster_vectors(vectors(spark, [(1, [1.0, 2.0]), (2, [3.0, 4.0])]), 5, 2, F.col("vec_id"), dimensions=2)
    assert sorted(found.select("doc.vec_id", "cluster", "distance").collect()) == [(1, 0, 0), (2, 1, 0)]
    for rows in ([], [(1, None)]):
        found, centroids = clusters.cluster_vectors(vectors(spark, rows), 5, 2, F.col("vec_id"), dimensions=2)
        assert not found.collect() and not centroids.collect()
        assert not topk.top_products(vectors(spark, rows), F.col("vec_id") % 50 == 0, 5).collect()


TEXTS = [
    None, "", "one", "one\n", "\n", "\n\n\n", "a\nb\nc", "é\nß\n\n日本\nend\n", "has <P> inside\nb", "<S>", "<M", ">x\n<", "<\nP>\n", "x" * 5 + "\n" + "long " * 200_000 + "\nlast",
    *("\n".join(f"line {i} {j} ü" for j in range(i)) for i in range(40)),
]


def infill_by_hand(i, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text):
        return i, len(lines), "plain", None, None, text, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(p) for p in (lines[:a], lines[a:b], lines[b:]))
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return i, len(lines), "spm" if h[3] % 100 < 50 else "psm", len(prefix), len(middle), out, text


def test_infilled_documents_match_plain_slicing(spark, tmp_path):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3])]
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = [(*r[:5], digest(r[5]), digest(r[6])) for r in (infill_by_hand(i, t) for i, t in rows)]
    got = [tuple(r) for r in queries.infilled(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_infill_of_no_rows_and_plain_share(spark, tmp_path):
    text = F.col("text")
    empty = spark.createDataFrame([], "text string")
    assert not empty.select(infill.fill_in_middle(text, F.lit(1), F.lit(2), F.lit(1))).collect()
    one = spark.createDataFrame([("a\nb",)], "text string").select(infill.fill_in_middle(text, F.lit(1), F.lit(2), F.lit(infill.PLAIN)).alias("done"))
    assert one.select("done.form", "done.output", "done.prefix_chars").first() == ("plain", b"a\nb", None)
