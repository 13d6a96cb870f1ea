"""The text operators against brute force, on small rows that the tests make up."""

from __future__ import annotations

import base64
import gc
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from censoflow.llm import bpe, exact, licenses, lm, mixing, near, quality, repeats, secrets, vectors
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, source string, _row string, length int, n int"


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "x", 1, None) for i, t in texts], COLUMNS)


def words(n, seed):
    pick = random.Random(seed)
    return [f"w{pick.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    long = words(400, 1)
    return [
        (5, "a  b\n"), (3, "a b "), (3, "a b "), (None, "a b "), (7, None), (8, ""), (9, " "),
        (10, " ".join(long)), (11, "\t".join(long)), (12, " ".join(long[:200] + ["new"] + long[200:])),
        (13, " ".join(words(3000, 2))), (14, " ".join(words(3000, 2)[:-1] + ["end"])), (15, "é" * 9000), (16, "é" * 9000), (17, "one two"),
    ]


def test_exact_copies_match_grouping_in_python(spark, texts):
    got = exact.copy_groups(table(spark, texts)).select("doc.doc_id", "doc.text", "keep_id", "group_size", "kept").collect()
    plain = lambda t: re.sub(r"[\x20\x09-\x0d]+", " ", t or "")
    groups = {}
    for i, t in texts:
        groups.setdefault(plain(t), []).append(i)
    assert len(got) == len(texts)
    for r in got:
        group = groups[plain(r["text"])]
        assert (r["keep_id"], r["group_size"]) == (min((i for i in group if i is not None), default=None), len(group))
    assert sum(r["kept"] for r in got) == len(groups)
    assert exact.drop_copies(table(spark, texts)).columns == table(spark, texts).columns


def test_near_copies_match_all_pairs(spark, texts):
    got = near.near_groups(table(spark, texts)).select("doc.doc_id", "doc.text", "class_id", "n_links").collect()

    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0d]+", t or "")
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for _, t in texts]
    like = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    want = sorted((t or "", sum(like(s, o) for o in sets) - bool(s)) for (_, t), s in zip(texts, sets))
    assert sorted((r["text"] or "", r["n_links"]) for r in got) == want
    classes = {r["doc_id"]: r["class_id"] for r in got if r["doc_id"] and r["doc_id"] >= 10}
    assert classes == {10: 10, 11: 10, 12: 10, 13: 13, 14: 13, 15: 15, 16: 15, 17: 17}


def test_near_copies_in_large_buckets_all_meet(spark, monkeypatch):
    monkeypatch.setattr(near, "SMALL", 2)
    monkeypatch.setattr(near, "MEETING", 8)
    common = words(60, 5)
    docs = [(2 * i + k, " ".join(common + words(40, 100 + i) + [f"end{k}"])) for i in range(250) for k in range(2)]
    got = near.near_groups(table(spark, docs)).select("doc.doc_id", "class_id", "n_links").collect()
    assert sorted(map(tuple, got)) == [(i, i - i % 2, 1) for i in range(500)]


def test_repeated_passages_match_counting_every_string(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MANY", 2)
    shared, other = " ".join(words(120, 3)), " ".join(words(120, 4))
    docs = [(i, " ".join(words(60, 10 + i)) + shared + " ".join(words(60, 20 + i))) for i in range(4)]
    docs += [(10, other + "x" + other[:450]), (11, "ab" * 700), (12, None), (13, "é" * 150), (14, shared[5:403])]
    n, data = repeats.LENGTH, {i: (t or "").encode() for i, t in docs}
    seen = {}
    for t in data.values():
        for k in range(len(t) - n + 1):
            seen[t[k : k + n]] = seen.get(t[k : k + n], 0) + 1
    for r in repeats.repeated_passages(table(spark, docs)).select("doc.doc_id", "n_removed", "kept_sha256").collect():
        text = data[r["doc_id"]]
        gone = {k + j for k in range(len(text) - n + 1) if seen[text[k : k + n]] > 1 for j in range(n)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        assert (r["n_removed"], r["kept_sha256"]) == (len(gone), hashlib.sha256(kept).hexdigest())


def test_token_ids_match_the_reference_coder_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    coder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["", None, "Hello  world's\n\n end ", "a" * 5000, "été 東京 🙂\x00\x1c x", "".join(chr(random.Random(5).randrange(32, 0x2FFF)) for _ in range(500)), "thhahend" * 900]
    tokenizer = bpe.Tokenizer(spark, path)
    rows = table(spark, list(enumerate(texts))).select("text", tokenizer.encode(F.col("text")).alias("ids"))
    for r in rows.select("text", "ids", tokenizer.decode(F.col("ids")).alias("back")).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == coder.encode_ordinary(r["text"] or "")
        assert bytes(r["back"]).decode() == (r["text"] or "")
    both = rows.select("text", "ids", tokenizer.encode_checked(F.col("text")).alias("a"), tokenizer.encode_and_decode(F.col("text")).alias("b"))
    for r in both.collect():
        assert r["a"] == (r["ids"], True) and r["b"] == (r["ids"], (r["text"] or "").encode())


def test_pieces_merged_together_keep_the_order_of_ranks():
    pick = random.Random(8)
    parts = {"".join(pick.choices("ab\0", k=pick.randrange(2, 7))).encode() for _ in range(150)}
    tokens = [bytes([i]) for i in range(256)] + pick.sample(sorted(parts), len(parts))  # a merge may make way for one of lower rank
    ranks = {t: i for i, t in enumerate(tokens)}
    coder = tiktoken.Encoding("test", pat_str=r"[^ ]+| ", mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(pick.choices("aabb\0 ", k=pick.randrange(90))) for _ in range(3000)]
    ids = bpe.Encoder(ranks, r"[^ ]+| ").encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [coder.encode_ordinary(t) for t in texts]


def test_mix_fills_quotas_of_overlapping_sources(spark):
    pick = random.Random(6)
    rows = [(i, pick.choice([["a"], ["b"], ["a", "b"], [None], []]), pick.randrange(0, 50)) for i in range(3000)] + [(1, None, None)]
    docs = spark.createDataFrame(rows, "id long, sources array<string>, size long").withColumn("hash", mixing.seeded_hash(F.col("id"), 1))
    quota = {"a": 20_000, "b": 30_000, None: 5_000}
    taken = mixing.take(docs, mixing.plan(docs, quota, 2)).collect()
    assert len(taken) == len(rows) and {r["repeats"] for r in taken} <= {0, 1, 2}
    assert abs(sum((r["size"] or 0) * r["repeats"] for r in taken) - 55_000) <= 10
    assert all(r["repeats"] == 0 for r in taken if not r["sources"])
    assert mixing.quotas_by_weight({"b": 10, "a": 100, None: 50}, [3, 1, 2], 160, 2) == {"a": 84.0, "b": 20.0, None: 56.0}


def test_similar_vectors_match_all_pairs(spark):
    random_ = np.random.default_rng(7)
    base = random_.normal(size=(300, 16))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(np.concatenate([base, base[:90] + random_.normal(size=(90, 16)) * 0.2]))]
    rows += [(900, rows[0][1], 0), (901, None, 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None), (905, [1.0], 1)]
    got = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).select("doc.vec_id", "n_links").collect()
    good = [(i, np.array(v, np.float32).astype(float), k) for i, v, k in rows if i < 901]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    link = (unit @ unit.T >= 0.93) & (np.array([k for *_, k in good])[:, None] == np.array([k for *_, k in good]))
    want = dict.fromkeys((r[0] for r in rows), 0) | {i: int(n) - 1 for (i, *_), n in zip(good, link.sum(1))}
    assert sum(want.values()) > 50 and {r["vec_id"]: r["n_links"] for r in got} == want


def test_vectors_of_every_dimension_link_among_themselves(spark):
    random_ = np.random.default_rng(4)
    rows = []
    for size, n in ((16, 700), (24, 1200), (3, 2)):  # one list, several lists, hardly any
        base = random_.normal(size=(n, size))
        rows += [(len(rows) + i, v.tolist(), 1) for i, v in enumerate(np.concatenate([base, base[: n // 2] * 2 + 0.01]))]
    got = {r[0]: r[1] for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).select("doc.vec_id", "n_links").collect()}
    for size in (16, 24, 3):
        ids, x = zip(*((i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if len(v) == size))
        unit = np.stack(x) / np.linalg.norm(x, axis=1, keepdims=True)
        assert [got[i] for i in ids] == ((unit @ unit.T >= 0.93).sum(1) - 1).tolist()


def test_no_link_is_lost_between_lists_of_vectors_along_few_directions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 40)
    random_ = np.random.default_rng(11)
    few = random_.normal(size=(6, 256))  # neighbours differ along these alone
    base = random_.normal(size=(1000, 6))
    step = random_.normal(size=base.shape)
    near_ = base + step * (0.37 * np.linalg.norm(base, axis=1) / np.linalg.norm(step, axis=1))[:, None]
    x = np.concatenate([base, near_]) @ few
    got = vectors.similar_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int"))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    assert want.sum() > 1000 and [r[0] for r in got.orderBy("doc.vec_id").select("n_links").collect()] == want.tolist()


def test_trees_learn_an_interaction():
    x = np.random.default_rng(8).normal(size=(4000, 5)).astype(np.float32)
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    trees = quality.fit(x[:3000], y[:3000])
    assert ((trees.probability(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95
    assert quality.fit(x[:0], y[:0]).probability(x[:2]).tolist() == [0.5, 0.5]


def test_secrets():
    # All credentials here are made up for the test.
    text = f'é Password = "abc123" token: ab AKIA{"Q7" * 8} {"0f" * 12} https://me:tR9!xq#Lw2Vz@host pwd=password1'
    found = [(kind, text[a:b]) for kind, a, b, _ in secrets.find(text)]
    assert found == [("assign", 'Password = "abc123'), ("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 12), ("value", "tR9!xq#Lw2Vz")]
    assert secrets.guesses("password1987") < secrets.guesses("qwertyuiopx7") + 6 < secrets.guesses("xK9#vLq2!mZt") and secrets.find("") == []


def test_secret_values_are_found_whole_under_every_name():
    # All credentials here are made up for the test.
    long = "eyJ" + "".join(random.Random(3).choices("abcXYZ019-_.", k=700))
    hard = "Xk#9v!Lq2$"
    places = {
        f'password="{hard}"': hard, f"DB_PASS={hard}": hard, f"MYSQL_PWD='{hard} and more'": f"{hard} and more", f"dbPass: {hard}, next": hard,
        f"aws_secret_access_key={hard}/{long}": f"{hard}/{long}", f"Authorization: Bearer {long}": long, f"token=abcdefgh{hard}&user=me": f"abcdefgh{hard}", f"redis://:{hard}@host": hard,
    }
    for text, value in places.items():
        assert [text[a:b] for kind, a, b, _ in secrets.find(f"{text}\n") if kind == "value"] == [value]
    assert [s[0] for s in secrets.find(f"token=abcdefgh{hard}")] == ["assign", "value"]
    assert secrets.find(f"compass={hard} http://host:8080/some/long/path@x") == []
    assert secrets.guesses(long) > 2 * secrets.guesses(long[:300]) and secrets.guesses("qw" * 20_000) < secrets.HARD


def test_plain_words_of_the_corpus_are_no_secrets(spark):
    # All credentials here are made up for the test.
    docs = table(spark, [(i, f"The description, of downtown number {i} xK9vLq2mZt") for i in range(3)] + [(8, "pin: downtown area"), (9, None), (10, "")])
    words_ = secrets.common_words(docs)
    assert words_[:2] == ["downtown", "description"] and "xk" not in "".join(words_)
    ranks = secrets.ranked(words_)
    assert secrets.find("pin: downtown-description") and secrets.find("pin: downtown-description", ranks) == []
    assert [s[0] for s in secrets.find("pin: xK9#vLq2!mZt", ranks)] == ["value"]
    assert secrets.common_words(docs.limit(0)) == []


def test_base_secrets_match_plain_patterns_in_odd_and_long_texts(spark):
    # All credentials here are made up for the test.
    pick = random.Random(12)
    part = lambda: pick.choice(["password=", "API_KEY: '", "token ", "secret\":\"", "AKIA", "0f3a9c", "Qz7", "é", "\n", " ", "=", "x" * 6, "abcdef0123456789", "://h:abc/p?"])
    texts = [None, "", *("".join(part() for _ in range(pick.randrange(60))) for _ in range(400)), "".join(f"password=hunter{i}\n" for i in range(20_000))]
    got = table(spark, list(enumerate(texts))).select("doc_id", secrets.secrets(F.col("text")).alias("found")).collect()
    for r in got:
        text = texts[r["doc_id"]] or ""
        want = [("assign", *m.span()) for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20] + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(s)[:3] for s in r["found"] if s["kind"] != "value"] == sorted(want, key=lambda s: (s[1], secrets.KINDS.index(s[0])))
    hidden = "https://h:abc/p?password=Xk#9v!Lq2$"
    assert [hidden[a:b] for _, a, b, _ in secrets.find(hidden)] == ["Xk#9v!Lq2$"]


def test_licenses_in_lines_and_entire_texts(spark):
    mit = "Copyright (c) 2020 Somebody\n" + licenses.TEXTS["MIT"].upper()
    docs = [(1, "x\nReleased under the MIT Licence!\ny"), (2, mit), (3, None), (None, "Licensed under the Apache License, v2.0")]
    got = {r[0]: (r[1], r[2]) for r in licenses.find_licenses(table(spark, docs), licenses.known_licenses(spark)).collect()}
    assert got == {1: (None, ["MIT"]), 2: ("MIT", ["MIT"]), 3: (None, []), None: ("Apache-2.0", ["Apache-2.0"])}


def test_every_known_notice_is_found_whatever_its_words(spark):
    known = spark.createDataFrame([("own", "Free for all to use")], "license string, text string").unionByName(licenses.known_licenses(spark), allowMissingColumns=True)
    docs = [(1, "x\nReleased under CC BY 4.0\ny"), (2, "Distributed under GPL-3.0"), (3, "Released under MIT."), (4, "a\r\nfree for all to use!"), (5, "free to use")]
    got = {r[0]: r[2] for r in licenses.find_licenses(table(spark, docs), known).collect()}
    assert got == {1: ["CC-BY-4.0"], 2: ["GPL-3.0"], 3: ["MIT"], 4: ["own"], 5: []}


def test_entire_texts_of_long_licenses_are_recognised(spark):
    folder = "/usr/share/common-licenses"
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    here = [(i, name, open(f"{folder}/{file}").read()) for i, (file, name) in enumerate(files.items()) if os.path.exists(f"{folder}/{file}")]
    head = "BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n"
    here += [(10 + i, name, head[: 99 * (name == "BSD-3-Clause")] + text) for i, (name, text) in enumerate(licenses.BSD_TEXTS)]
    here += [(30, "MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + licenses.TEXTS["MIT"]), (31, None, here[0][2][:5000])]
    got = licenses.find_licenses(table(spark, [(i, text) for i, _, text in here]), licenses.known_licenses(spark)).collect()
    assert {r[0]: r[1] for r in got} == {i: name for i, name, _ in here}


def test_attention_gradients_and_scores():
    ids = [np.random.default_rng(i).integers(0, 300, n) for i, n in enumerate((0, 1, 47, 48, 49, 500))]
    model = lm.fit(np.bincount(np.concatenate(ids), minlength=300), 6, [])
    x = np.random.default_rng(9).integers(0, lm.OUTPUTS, (2, lm.WINDOW + 1))
    loss = lambda: -np.log(np.exp(h := model._hidden(x[:, :-1])[0] @ model.weights["out"] + model.weights["bias"])[np.arange(2)[:, None], np.arange(lm.WINDOW), x[:, 1:]] / np.exp(h).sum(2)).mean()
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    for name, gradient in model.step(x[:, :-1], x[:, 1:]).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3)
        model.weights[name][at] += 1e-5
    together = model.score(ids)
    assert together == pytest.approx([model.score([t])[0] for t in ids]) and (together < 0).all()


def test_base_language_score_matches_counting_in_python(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["The cat the CAT", "a\u00a0b É é", None, "", " \t\n", "the end the end", "unseen words here", "the " * 30_000]
    docs = list(enumerate(texts)) + [(0, texts[0]), (None, "cat")]
    split = lambda t: re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = {}
    for i, t in docs:
        if i is not None and i != 6:
            for w in split(t):
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    want = []
    for i, t in docs:
        found = [counts.get(w, 0) for w in split(t)]
        want.append((i is None, i or 0, len(found), sum(c > 0 for c in found), total, sum(np.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in found)))
    scored = lm.text_scores(table(spark, docs), F.coalesce(F.col("doc_id") != 6, F.lit(False)), path).collect()
    got = sorted((r["doc"]["doc_id"] is None, r["doc"]["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in scored)
    assert [g[:5] for g in got] == [w[:5] for w in sorted(want)]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in sorted(want)]) and all(r["score"] < 0 for r in scored)


def test_attention_learns_from_the_ends_of_long_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

    def score(end):
        docs = [(1, " a b" * 1500 + end), (2, " x y" * 20)]
        return lm.text_scores(table(spark, docs), F.col("doc_id") == 1, path).where("doc.doc_id = 2").first()["score"]

    assert score(" x y" * 1000) > score(" x" * 1000 + " y" * 1000) + 5


def test_empty_tables(spark):
    none = table(spark, [])
    assert exact.copy_groups(none).count() == near.near_groups(none).count() == repeats.repeated_passages(none).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    assert lm.text_scores(none, F.lit(True), path).count() == 0
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_memory_is_given_back_at_the_end_of_a_task():
    def batches():
        for first in (0, 10_000):
            texts = [" ".join(map(str, range(i, i + 500))) for i in range(first, first + 10_000)]
            yield pa.RecordBatch.from_pydict({"_row": list(range(10_000)), "text": texts})

    def held():
        gc.collect()
        with open("/proc/self/smaps_rollup") as file:
            return int(re.search(r"Anonymous:\s+(\d+)", file.read())[1]) / 1024

    for _ in batches():  # what making the texts takes is there before
        pass
    pa.default_memory_pool().release_unused()
    before = held()
    for _ in near._sets_as_binary(batches()):
        pass
    assert held() < before + 100
