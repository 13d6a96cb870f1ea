"""Language-model scores of texts.

Two models learn from the training documents.  The base is a smoothed word
frequency model over all of their words.  The other is a causal self-attention
model on subword ids: it predicts the next output, and a subword's share of its
output comes from counts.  Both learn from every word of every document.  Tasks
train the attention weights side by side, each on its own documents, and
continue from the average of all tasks after each part of the documents.
The most frequent subwords have an output of their own, the others share one
with subwords about as frequent.

Long texts are read in windows that overlap, so that each token is scored once
and, except at the start, with at least ``WINDOW - STEP`` tokens before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censoflow.llm.bpe import SPLIT_PATTERN, load_ranks
from censoflow.llm.common import frequent, kept_by_worker, numbered, saved, scratch
from censoflow.llm.words import text_bytes, word_hashes

OUTPUTS, OWN = 128, 96  # outputs, and those of a single subword
WIDTH = 16
WINDOW, STEP = 48, 32
PARTS = [1, 4, 16, 64]  # ends of the parts of 64ths of the training documents; weights are averaged often at first
RATES = [0.02, 0.02, 0.015, 0.01]  # of learning at the start of each part
STEPS, BATCH = 500, 64  # fewer documents than make so many steps are read several times; a task makes about as many
TOGETHER = 1000  # texts whose windows are shuffled together
FREQUENT_WORDS = 1 << 18  # whose counts every task holds: 4 MB


def subwords(spark, path: str, text: Column) -> Column:
    """Ids of a text as little-endian 16-bit binary; null has none."""
    shared = spark.sparkContext.broadcast(load_ranks(spark, path))
    if len(shared.value) > 1 << 16:
        raise ValueError("the vocabulary has more than 65,536 tokens")

    def ids(texts: pa.Array) -> pa.Array:
        coder = kept_by_worker(("subwords", path), lambda: tiktoken.Encoding("subwords", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={}))
        return pa.array((np.array(coder.encode_ordinary(t.as_py() or ""), "<u2").tobytes() for t in texts), pa.binary())

    return F.arrow_udf(ids, "binary")(text)


@dataclass
class Attention:
    """One causal self-attention layer between embedded and predicted outputs."""

    output: np.ndarray  # of each subword id, then of the end of a text
    share: np.ndarray  # log10 of the id's share of its output
    weights: dict[str, np.ndarray]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each text and its end."""
        total = np.zeros(len(texts))
        inputs, targets, owner, first = [], [], [], []
        for i, ids in enumerate(texts):
            path = self.output[np.concatenate([[len(self.output) - 1], ids, [len(self.output) - 1]])]
            total[i] = self.share[ids].sum() + self.share[-1]
            windows = 1 + max(0, -(-(len(path) - 1 - WINDOW) // STEP))
            path = np.concatenate([path, np.full(windows * STEP + WINDOW + 1 - len(path), -1)]) if len(path) <= windows * STEP + WINDOW else path
            at = np.arange(windows)[:, None] * STEP + np.arange(WINDOW)
            inputs.append(path[at])
            targets.append(path[at + 1])
            owner.append(np.full(windows, i))
            first.append(np.arange(windows) == 0)
        inputs, targets, owner, first = map(np.concatenate, (inputs, targets, owner, first))
        targets[~first, : WINDOW - STEP] = -1  # scored in the window before
        for at in range(0, len(owner), BATCH):
            part = slice(at, at + BATCH)
            hidden = self._hidden(np.maximum(inputs[part], 0))[0]
            row, place = np.nonzero(targets[part] >= 0)
            logits = hidden[row, place] @ self.weights["out"] + self.weights["bias"]
            logits -= logits.max(1, keepdims=True)
            right = logits[np.arange(len(row)), targets[part][row, place]]
            np.exp(logits, out=logits)
            total += np.bincount(owner[part][row], (right - np.log(logits.sum(1))) / np.log(10), len(texts))
        return total

    def _hidden(self, inputs: np.ndarray) -> tuple:
        w = self.weights
        x = w["embed"][inputs] + w["place"]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        looks = q @ k.transpose(0, 2, 1)
        np.exp(np.clip(looks, -30, 30, out=looks), out=looks)
        looks *= _CAUSAL
        looks /= looks.sum(2, keepdims=True)
        return x + looks @ v, x, q, k, v, looks

    def step(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over targets of 0 or more."""
        w = self.weights
        hidden, x, q, k, v, looks = self._hidden(np.maximum(inputs, 0))
        p = hidden @ w["out"] + w["bias"]
        p -= p.max(2, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(2, keepdims=True)
        row, place = np.nonzero(targets >= 0)
        p[row, place, targets[row, place]] -= 1
        p *= ((targets >= 0) / len(row)).astype(p.dtype)[..., None]
        flat = lambda a: a.reshape(-1, a.shape[-1])
        up = p @ w["out"].T
        look = up @ v.transpose(0, 2, 1)
        look -= np.einsum("bij,bij->bi", look, looks)[..., None]
        look *= looks
        dq, dk, dv = look @ k, look.transpose(0, 2, 1) @ q, looks.transpose(0, 2, 1) @ up
        dx = up + dq @ w["query"].T + dk @ w["key"].T + dv @ w["value"].T
        seen = np.zeros((inputs.size, OUTPUTS), dx.dtype)
        seen[np.arange(inputs.size), np.maximum(inputs, 0).ravel()] = 1
        embed = seen.T @ flat(dx)
        into = lambda d: flat(x).T @ flat(d)
        return {"embed": embed, "place": dx.sum(0), "query": into(dq), "key": into(dk), "value": into(dv), "out": flat(hidden).T @ flat(p), "bias": p.sum((0, 1))}

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and targets of some texts in a row: each token and each end
        is a target once, and targets of -1 fill the last window."""
        output = self.output.astype(np.int16)
        end = output[-1:]
        path = np.concatenate([end, *(part for ids in texts for part in (output[ids], end))])
        fill = np.full(-(len(path) - 1) % WINDOW, -1, np.int16)
        return tuple(np.concatenate([p, fill]).reshape(-1, WINDOW) for p in (path[:-1], path[1:]))


_CAUSAL = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def _trained(model: Attention, rate: float, passes: int):
    """Train the weights on all texts of a task.  Returns their sum over the
    task's steps, by place in the joined weights, and the number of steps last."""

    def run(batches):
        weights = model.weights = {k: v.copy() for k, v in model.weights.items()}
        mean, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        n = 0
        for batch in batches:
            texts = [np.frombuffer(ids.as_buffer(), "<u2") for ids in batch.column("ids")]
            for first in range(0, len(texts), TOGETHER):
                inputs, targets = model.windows(texts[first : first + TOGETHER])
                order = np.random.default_rng(5).permutation(len(inputs))
                inputs, targets = inputs[order], targets[order]
                for at in [*range(0, len(inputs), BATCH)] * passes:
                    n += 1
                    for k, g in model.step(inputs[at : at + BATCH], targets[at : at + BATCH]).items():
                        mean[k] += 0.1 * (g - mean[k])
                        spread[k] += 0.01 * (g * g - spread[k])
                        weights[k] -= (rate / (1 + n / 50) ** 0.5 / (1 - 0.9**n) * mean[k] / (np.sqrt(spread[k] / (1 - 0.99**n)) + 1e-8)).astype(np.float32)
        if n:
            total = np.append(np.concatenate([w.ravel() for w in weights.values()]).astype(float) * n, n)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    return run


def fit(counts: np.ndarray, ends: int, parts: list[DataFrame]) -> Attention:
    """Fit the model: outputs from ``counts`` of all ids and text ends, weights
    from all texts (``ids``) of one part after another.  Without parts the
    weights stay random."""
    order = np.argsort(-counts, kind="stable")
    output = np.empty(len(counts) + 1, np.int64)
    smooth = np.append(counts, ends) + 0.5
    rest = np.cumsum(smooth[order[OWN:]])
    output[order] = np.concatenate([np.arange(OWN), OWN + np.minimum((rest / rest[-1] * (OUTPUTS - OWN - 1)).astype(int), OUTPUTS - OWN - 2)])
    output[-1] = OUTPUTS - 1
    share = np.log10(smooth / np.bincount(output, smooth, OUTPUTS)[output])
    random = np.random.default_rng(4)
    shapes = {"embed": (OUTPUTS, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH), "out": (WIDTH, OUTPUTS)}
    weights = {k: random.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
    mass = np.bincount(output, smooth, OUTPUTS)
    weights["bias"] = np.log((mass + 1) / (mass + 1).sum()).astype(np.float32)
    model = Attention(output, share, weights)
    windows = (counts.sum() + ends) / WINDOW
    passes = max(1, round(STEPS * BATCH / max(windows, BATCH * len(PARTS))))
    for part, rate, share in zip(parts, RATES, np.diff(PARTS, prepend=0) / PARTS[-1]):
        tasks = max(1, int(windows * share / (STEPS * BATCH)))
        sums = part.select("ids").coalesce(tasks).mapInArrow(_trained(model, rate, passes), "place long, total double").groupBy("place").agg(F.sum("total")).toPandas()
        if len(sums):
            total = sums.sort_values("place").iloc[:, 1].to_numpy()
            ends_at = np.cumsum([w.size for w in weights.values()])
            joined = np.split((total[:-1] / total[-1]).astype(np.float32), ends_at[:-1])
            weights = model.weights = {k: new.reshape(w.shape) for (k, w), new in zip(weights.items(), joined)}
    return model


def _id_counts(batches):
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            total += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=1 << 16)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _word_counts(batches):
    for batch in batches:
        for _, data, offsets in text_bytes(batch.column("text")):
            words, n = np.unique(word_hashes(data, offsets, lower=True)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _look_up(words: np.ndarray, counts: np.ndarray):
    """For each text the sum over its frequent words (``word`` null), and its
    other words one by one."""

    def run(batches):
        for batch in batches:
            rows = batch.column("_row").to_numpy()
            for at, data, offsets in text_bytes(batch.column("text")):
                found, _, _, first = word_hashes(data, offsets, lower=True)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                place = np.minimum(np.searchsorted(words, found), max(0, len(words) - 1))
                known = words[place] == found if len(words) else np.zeros(len(found), bool)
                n = len(offsets) - 1
                logs = np.bincount(text[known], np.log10(counts[place[known]] + 0.5), n)
                rare, times = np.unique(np.stack([text[~known].astype(np.uint64), found[~known]]), axis=1, return_counts=True) if (~known).any() else (np.zeros((2, 0), np.uint64), np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([rows[at : at + n], rows[at + rare[0].astype(np.int64)]])),
                        pa.array(np.concatenate([np.zeros(n, np.int64), rare[1].view(np.int64)]), mask=np.arange(n + len(times)) < n),
                        pa.array(np.concatenate([np.diff(first), times])),
                        pa.array(np.concatenate([np.bincount(text[known], minlength=n), np.zeros(len(times), np.int64)])),
                        pa.array(np.concatenate([logs, np.zeros(len(times))])),
                    ],
                    ["_row", "word", "n", "known", "logs"],
                )

    return run


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, at most ``FREQUENT_WORDS``, by hash."""
    found = frequent(counts, FREQUENT_WORDS).toArrow()
    words = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found.column("n").to_numpy()[order]


def text_scores(docs: DataFrame, training: Column, vocabulary: str, text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``, with all its columns in the struct ``doc``:

    ``n_tokens``: words, and the end of the text; ``n_known`` of them occur in
    the ``training`` rows, which hold ``train_tokens``; ``base_score`` and
    ``score``: log10 probabilities of the text by both models.  A null text is
    empty: an end alone."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("doc").getField(text_column), F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), training.alias("train"))
    rows = numbered(rows.withColumn("ids", subwords(spark, vocabulary, text)))
    texts, train = rows.select("_row", text.alias("text")), rows.where("train")

    with scratch(spark):
        counts = saved(train.select(text.alias("text")).mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
        ends = train.count()
        words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        total, distinct = words + ends, distinct + (ends > 0)
        parts = saved(texts.mapInArrow(_look_up(*_frequent(counts)), "_row long, word long, n long, known long, logs double"))
        rare = parts.where("word IS NOT NULL").join(counts.withColumnRenamed("n", "count"), "word", "left")
        rare = rare.select("_row", F.when(F.col("count") > 0, F.col("n")).otherwise(0).alias("known"), (F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("logs"))
        rare = rare.groupBy("_row").agg(*(F.sum(c).alias(f"more_{c}") for c in ("known", "logs")))
        base = parts.where("word IS NULL").join(rare, "_row", "left")
        both = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0))

        n = F.col("n") + 1
        smoothing = np.log10(total + 0.5 * (distinct + 1))
        base = saved(base.select(
            "_row", n.alias("n_tokens"), (both("known") + int(ends > 0)).alias("n_known"), (both("logs") + float(np.log10(ends + 0.5)) - n * float(smoothing)).alias("base_score")
        ), keep=True)

    ids = np.zeros(len(load_ranks(spark, vocabulary)), np.int64)
    for r in train.select("ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        ids[r[0]] = r[1]
    share = F.pmod(F.xxhash64("_row"), PARTS[-1])
    model = fit(ids, ends, [train.where((share >= start) & (share < end)) for start, end in zip([0, *PARTS], PARTS)])

    def score(rows: pa.Array) -> pa.Array:
        texts = [np.frombuffer(r.as_buffer(), "<u2") for r in rows]
        return pa.array(np.concatenate([model.score(texts[i : i + 50]) for i in range(0, len(texts), 50)]) if texts else [], pa.float64())

    scored = rows.select("_row", "doc", F.arrow_udf(score, "double")("ids").alias("score"))
    return scored.join(base, "_row").select("doc", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
