"""Removal of long repeated passages with a run-length index.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts
elsewhere in the corpus.  The corpus is never indexed as one piece.  Every
string of that length is filed under an anchor: the place in it whose next
``GRAM`` bytes have the least hash.  Equal strings have equal anchors, so only
strings under one anchor need comparing.  Strings that follow each other under
one anchor make up one context.

Contexts that are equal are repeats.  Different contexts under one anchor go
into a run-length index: their Burrows-Wheeler transform is cut into runs of
one byte, and the suffix positions at the ends of the runs are its samples.
The longest match elsewhere is measured at the samples only.  From any other
position to the next it shrinks by one byte, so it streams out of the samples.
Repetitive texts have few runs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.llm.common import join_few, map_groups, numbered, saved, scratch
from censoflow.llm.words import mixed

LENGTH = 400
GRAM = 128
PIECE = 1 << 19  # bytes worked on together; each takes some 100 bytes of memory
INDEXED = 1 << 20  # bytes of contexts in one index
MANY = 1024  # different contexts under one anchor, from which single strings are counted instead

_random = np.random.default_rng(3)
_value = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CONTEXT = ["key", "content", "before", "strings"]


class Hashes:
    """Hashes of any parts of some bytes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_value[data] * np.cumprod(np.full(len(data), _BASE)))])
        self.back = np.cumprod(np.full(len(data), _INVERSE))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _pieces(batch):
    """Texts of ``LENGTH`` bytes or more, joined up to ``PIECE`` bytes: data,
    and row, place in the text and end in the data of each.  Longer texts are cut
    so that each string lies in one piece."""
    held, size = [], 0
    for row, text in zip(batch.column("_row").to_pylist(), batch.column("text")):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        for at in range(0, len(data) - LENGTH + 1, PIECE):
            held.append((row, at, data[at : at + PIECE + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= PIECE:
                yield held
                held, size = [], 0
    if held:
        yield held


def _anchors(batches):
    """The contexts of all texts: ``key`` of the anchor, hash of the ``content``,
    bytes ``before`` the anchor, number of ``strings``, and where it starts."""
    width = LENGTH - GRAM + 1
    for batch in batches:
        for held in _pieces(batch):
            data = np.concatenate([d for _, _, d in held])
            ends = np.cumsum([len(d) for _, _, d in held])
            hashes, at = Hashes(data), np.arange(len(data) - GRAM + 1)
            grams = hashes.of(at, at + GRAM)
            order = (grams >> np.uint64(24) << np.uint64(24)) | at.astype(np.uint64)
            rest = -len(order) % width
            blocks = np.concatenate([order, np.full(rest, 2**64 - 1, np.uint64)]).reshape(-1, width)
            ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
            behind = np.minimum.accumulate(blocks, 1).ravel()
            n = len(data) - LENGTH + 1
            anchor = (np.minimum(ahead[:n], behind[width - 1 : width - 1 + n]) & np.uint64(2**24 - 1)).astype(np.int64)
            text = np.searchsorted(ends, np.arange(n), "right")
            inside = np.arange(n) + LENGTH <= ends[text]
            new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]) & inside
            start = np.flatnonzero(new)
            stop = np.concatenate([start[1:], [n]])
            last = np.minimum(stop, ends[text[start]] - LENGTH + 1)  # after the context's last string
            where = text[start]
            begins = ends - [len(d) for _, _, d in held]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[anchor[start]].view(np.int64)),
                    pa.array(hashes.of(start, last + LENGTH - 1).view(np.int64)),
                    pa.array((anchor[start] - start).astype(np.int32)),
                    pa.array((last - start).astype(np.int32)),
                    pa.array(np.array([r for r, _, _ in held], np.int64)[where]),
                    pa.array(start - begins[where] + np.array([a for _, a, _ in held], np.int64)[where]),
                ],
                [*_CONTEXT, "_row", "start"],
            )


def longest_elsewhere(symbols: np.ndarray) -> np.ndarray:
    """For each position of a text the length of the longest match that starts
    at another position, from a run-length index.  Symbols are above 0."""
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(8, np.int64)])
    rank, size, levels = sum(padded[k : k + n] << 9 * (6 - k) for k in range(7)), 7, []
    while True:  # ranks of ever longer parts, until all suffixes differ
        suffixes = np.argsort(rank)
        ordered = rank[suffixes]
        rank = np.empty(n, np.int64)
        rank[suffixes] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        levels.append((size, np.concatenate([rank, [0]])))
        if rank[suffixes[-1]] == n:
            break
        rank = rank * (n + 1) + np.concatenate([rank[size:], np.zeros(min(size, n), np.int64)])
        size *= 2
    transform = np.where(suffixes > 0, symbols[suffixes - 1], 0)
    longest = np.zeros(n, np.int64)
    run_ends = np.flatnonzero(transform[1:] != transform[:-1])
    for here, there in ((run_ends + 1, run_ends), (run_ends, run_ends + 1)):
        a, b = suffixes[here], suffixes[there]
        match = np.zeros(len(a), np.int64)
        for size, ranks in reversed(levels):
            same = ranks[np.minimum(a + match, n)] == ranks[np.minimum(b + match, n)]
            match += size * same
        for _ in range(6):
            match += padded[np.minimum(a + match, n)] == padded[np.minimum(b + match, n)]
        sample = np.full(n, -1)
        sample[a] = match
        nearest = np.maximum.accumulate(np.where(sample >= 0, np.arange(n), 0))
        longest = np.maximum(longest, sample[nearest] - (np.arange(n) - nearest))
    return longest


def _runs(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _index(table: pa.Table) -> pa.Table:
    """Which strings of each context are repeated: first and end, by context."""
    key, strings = table.column("key").to_numpy(), table.column("strings").to_numpy()
    groups = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
    sizes = np.concatenate([[0], np.cumsum(strings + LENGTH)])
    found, first = [], 0
    while first < len(groups) - 1:
        last = max(first + 1, int(np.searchsorted(sizes[groups], sizes[groups[first]] + INDEXED, "right")) - 1)
        a, b = groups[first], groups[last]
        texts = table.column("bytes").slice(a, b - a).to_pylist()
        data = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8).astype(np.int64) + 2
        at = np.cumsum([0, *(len(t) + 1 for t in texts)])
        data[at[1:] - 1] = 1
        long = longest_elsewhere(data) >= LENGTH
        for i in range(b - a):
            for start, end in zip(*_runs(long[at[i] : at[i] + strings[a + i]])):
                found.append((a + i, start, end))
        first = last
    rows, start, end = np.array(found, np.int64).reshape(-1, 3).T
    return table.select(_CONTEXT).take(pa.array(rows)).append_column("first", pa.array(start)).append_column("end", pa.array(end))


def _cut(batches):
    """The bytes of the contexts wanted from each text."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = text.as_buffer()
            rows = [w | {"bytes": data[w["start"] : w["start"] + w["strings"] + LENGTH - 1].to_pybytes()} for w in wanted]
            yield pa.RecordBatch.from_pylist([{k: r[k] for k in (*_CONTEXT, "many", "bytes")} for r in rows], schema=_CUT)


_CUT = pa.schema([("key", pa.int64()), ("content", pa.int64()), ("before", pa.int32()), ("strings", pa.int32()), ("many", pa.bool_()), ("bytes", pa.binary())])


def _single_strings(batches):
    """Each string of a context by its hash and its place at the anchor."""
    for batch in batches:
        for i, text in enumerate(batch.column("bytes").to_pylist()):
            at = np.arange(batch.column("strings")[i].as_py())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([batch.column(k)[i].as_py()] * len(at), batch.column(k).type) for k in _CONTEXT), pa.array(at), pa.array(Hashes(np.frombuffer(text, np.uint8)).of(at, at + LENGTH).view(np.int64))],
                [*_CONTEXT, "first", "string"],
            )


def _removed(batches):
    for batch in batches:
        out = []
        for row, text, spans in zip(batch.column("_row").to_pylist(), batch.column("text"), batch.column("spans").to_pylist()):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            for s in spans:
                depth[s["from"]] += 1
                depth[s["to"]] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            starts, ends = _runs(gone)
            out.append((row, int(gone.sum()), hashlib.sha256(data[~gone].tobytes()).hexdigest(), [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)]))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 4, kinds)], ["_row", "n_removed", "kept_sha256", "spans"])


def repeated_passages(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``, with all its columns in the struct ``doc``:
    ``n_bytes`` of the text in UTF-8 (null: 0), ``n_removed``, the removed
    ``spans`` (start and end in bytes, apart from each other) and the
    ``kept_sha256`` of the other bytes joined.  Equal strings within one text
    count as repeats too, and so do the texts of repeated rows."""
    rows = numbered(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")))
    texts = rows.select("_row", F.coalesce(F.col("doc").getField(text_column), F.lit("")).alias("text"))
    with scratch(docs.sparkSession):
        where = "key long, content long, before int, strings int, _row long, start long"
        anchors = saved(texts.mapInArrow(_anchors, where))
        contexts = saved(anchors.groupBy(*_CONTEXT).agg(F.count("*").alias("copies"), F.min(F.struct("_row", "start")).alias("at")))
        shared = saved(contexts.groupBy("key").agg(F.sum("copies").alias("all"), F.count("*").alias("kinds")).where("all > 1"))
        sharing = saved(anchors.join(shared, "key", "left_semi").select("_row").distinct())
        candidates = saved(join_few(texts, sharing, ["_row"]))

        different = contexts.join(shared.where("kinds > 1"), "key").select(F.col("at._row").alias("_row"), F.struct(*_CONTEXT, F.col("at.start").alias("start"), (F.col("kinds") > MANY).alias("many")).alias("one"))
        wanted = different.groupBy("_row").agg(F.collect_list("one").alias("wanted"))
        cut = saved(candidates.join(wanted, "_row").select("text", "wanted").mapInArrow(_cut, "key long, content long, before int, strings int, many boolean, bytes binary"))
        spans = "key long, content long, before int, strings int, first long, end long"
        indexed = map_groups(cut.where("NOT many").drop("many"), ["key"], _index, spans)
        strings = saved(cut.where("many").mapInArrow(_single_strings, "key long, content long, before int, strings int, first long, string long"))
        place = ["key", (F.col("before") - F.col("first")).alias("place"), "string"]
        often = saved(strings.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1").drop("n"))
        counted = strings.withColumn("place", F.col("before") - F.col("first")).join(often, ["key", "place", "string"], "left_semi").select(*_CONTEXT, "first", (F.col("first") + 1).alias("end"))
        whole = contexts.where("copies > 1").select(*_CONTEXT, F.lit(0).cast("long").alias("first"), F.col("strings").cast("long").alias("end"))
        repeated = saved(whole.unionByName(indexed).unionByName(counted))

        hits = anchors.join(repeated, _CONTEXT).select("_row", F.struct((F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("end") + LENGTH - 1).alias("to")).alias("span"))
        found = candidates.join(hits.groupBy("_row").agg(F.collect_list("span").alias("spans")), "_row")
        found = saved(found.mapInArrow(_removed, "_row long, n_removed long, kept_sha256 string, spans array<struct<start:long,end:long>>"), keep=True)
    text = F.coalesce(F.col("doc").getField(text_column), F.lit(""))
    own = rows.select("_row", "doc", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_whole"))
    return join_few(own, found, ["_row"], "left").select(
        "doc",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"),
        F.coalesce("kept_sha256", "_whole").alias("kept_sha256"),
    )
