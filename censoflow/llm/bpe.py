"""Byte-level BPE encoding and decoding.

A text is split by a pattern and each piece merged on its own.  Merges run
off a rank queue: one bucket for each merge rank holds the positions in the
linked list of parts where that merge applies, and a hierarchical bitmap over
the buckets finds the lowest rank with find-first-set.  Entries that a later
merge has made stale are skipped.  A piece of n bytes costs O(n log n), so one
very long word needs no special case.  Many short pieces share one queue, and
where a bucket holds many positions they are merged at once.
"""

from __future__ import annotations

import base64
import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from censoflow.llm.common import giving_back, kept_by_worker

#: How the rank files' texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEPT_PIECES = 100_000
TOGETHER = 1 << 21  # characters of texts whose pieces are merged together
PART = 1 << 22  # bytes of ids that go back to Spark together
MANY = 32  # positions of a bucket from which numpy merges them at once


def load_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: a line for each token, base64 and rank."""
    pairs = (line.value.split() for line in spark.read.text(path).collect())
    return {base64.b64decode(p[0]): int(p[1]) for p in pairs if len(p) == 2}


class Merger:
    """Merges many pieces in one pass: they stand in one linked list, with a gap
    after each that no merge crosses.  Every byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        # Which two tokens make which: left << 32 | right, sorted, and the rank of both together.
        made = [
            (ranks[token[:at]] << 32 | ranks[token[at:]], rank)
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if token[:at] in ranks and token[at:] in ranks
        ]
        self.made, self.makes = np.array(sorted(made), np.int64).reshape(-1, 2).T.copy()
        self.rank_of = dict(made).get
        codes = np.arange(256)
        self.pairs = self.pair_ranks(self.bytes[codes.repeat(256)], self.bytes[np.tile(codes, 256)])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of merging each two tokens, or -1; a gap has the id -1."""
        if not len(self.made):
            return np.full(len(left), -1)
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.made, key), len(self.made) - 1)
        return np.where(self.made[at] == key, self.makes[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian 32-bit integers."""
        if not pieces:
            return []
        data, rank_of = b"\0".join([b"", *pieces, b""]), self.rank_of
        n = len(data)
        gaps = np.cumsum([1, *(len(p) + 1 for p in pieces)]) - 1
        codes = np.frombuffer(data, np.uint8).astype(np.int32)
        ranks = np.append(self.pairs[codes[:-1] << 8 | codes[1:]], -1).astype(np.int32)
        ranks[gaps] = ranks[gaps[1:] - 1] = -1
        start = self.bytes[codes]
        start[gaps] = -1
        # Single positions are quicker in arrays, many at once in the numpy views of the same memory.
        ids, pair, after, before = (array("i", a.astype(np.int32).tobytes()) for a in (start, ranks, np.arange(1, n + 1), np.arange(-1, n - 1)))
        views = tuple(np.frombuffer(a, np.int32) for a in (ids, pair, after, before))
        # The queue.  Bit i of top: words[i] is not 0; bit j of words[i]: bucket 256 i + j has positions.
        buckets, top, words = {}, 0, {}
        order = np.flatnonzero(ranks >= 0)
        order = order[np.argsort(ranks[order], kind="stable")]
        cuts = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        bytewise = dict(zip(ranks[order[cuts]].tolist(), np.split(order, cuts[1:])))  # what a bucket holds at the start
        for rank in bytewise:
            buckets[rank] = []
            words[rank >> 8] = words.get(rank >> 8, 0) | 1 << (rank & 255)
            top |= 1 << (rank >> 8)
        while top:
            word = (top & -top).bit_length() - 1
            low = words[word] & -words[word]
            rank = (word << 8) + low.bit_length() - 1
            words[word] ^= low
            if not words[word]:
                top ^= 1 << word
            bucket = buckets.pop(rank)
            if rank in bytewise:
                here = bytewise.pop(rank)
                bucket += here[views[1][here] == rank].tolist()
            if len(bucket) >= MANY:
                found = self._merge_many(rank, np.sort(np.array(bucket, np.int32)), gaps, *views)
            else:
                bucket.sort()  # the leftmost position goes first
                found = []
                for done, at in enumerate(bucket, 1):
                    if pair[at] != rank:
                        continue  # stale: a merge has changed the parts here
                    gone, left = after[at], before[at]
                    end = after[at] = after[gone]
                    before[end] = at
                    ids[at], ids[gone], pair[gone] = rank, -1, -1
                    pair[at] = right = rank_of(rank << 32 | ids[end], -1) if ids[end] >= 0 else -1
                    pair[left] = new = rank_of(ids[left] << 32 | rank, -1) if ids[left] >= 0 else -1
                    if new >= 0:
                        found.append((new, left))
                    if right >= 0:
                        found.append((right, at))
                    if -1 < new < rank or -1 < right < rank:  # that merge goes before the rest
                        found += [(rank, later) for later in bucket[done:]]
                        break
            for new, at in found:
                if new in buckets:
                    buckets[new].append(at)
                else:
                    buckets[new] = [at]
                    words[new >> 8] = words.get(new >> 8, 0) | 1 << (new & 255)
                    top |= 1 << (new >> 8)
        ids = views[0]
        ends = np.cumsum(ids >= 0)[gaps] * 4
        joined = ids[ids >= 0].astype("<u4").tobytes()
        # A piece that is a token stands for itself, even where merges do not lead to it.
        return [self.ranks[p].to_bytes(4, "little") if p in self.ranks else joined[a:b] for p, a, b in zip(pieces, ends[:-1].tolist(), ends[1:].tolist())]

    def _merge_many(self, rank: int, at: np.ndarray, gaps: np.ndarray, ids: np.ndarray, pair: np.ndarray, after: np.ndarray, before: np.ndarray) -> Iterable[tuple[int, int]]:
        """Merges at sorted positions that do not touch each other, and returns
        the new entries of the queue, those that have to wait among them."""
        at = at[(pair[at] == rank) & (np.diff(at, prepend=-1) > 0)]
        end = after[after[at]]
        free = np.append(True, at[1:] > end[:-1])[: len(at)]  # an untouched part lies between
        wait, at, end = at[~free], at[free], end[free]
        left = before[at]
        right, new = self.pair_ranks(np.full(len(at), rank), ids[end]), self.pair_ranks(ids[left], np.full(len(at), rank))
        early = ((right >= 0) & (right < rank)) | ((new >= 0) & (new < rank))
        if early.any():  # such a merge goes before the rest of its piece
            piece = np.searchsorted(gaps, at)
            ready = ~np.isin(piece, piece[early]) | np.append(True, piece[1:] != piece[:-1])
            wait = np.append(wait, at[~ready])
            at, end, left, right, new = (a[ready] for a in (at, end, left, right, new))
        gone = after[at]
        after[at], before[end] = end, at
        ids[at], ids[gone], pair[gone] = rank, -1, -1
        pair[at], pair[left] = right, new
        ranks = np.concatenate([new, right, np.full(len(wait), rank)])
        places = np.concatenate([left, at, wait])
        return zip(ranks[ranks >= 0].tolist(), places[ranks >= 0].tolist())


class Encoder:
    """Ids of whole texts; the ids of short pieces are kept."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.split, self.merger, self.known, self.older = regex.compile(pattern).findall, Merger(ranks), {}, {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        held, size = [], 0
        for text in texts:
            held.append(self.split(text))
            size += len(text)
            if size >= TOGETHER:
                yield from self._joined(held)
                held, size = [], 0
        yield from self._joined(held)

    def _joined(self, texts: list[list[str]]) -> Iterator[bytes]:
        known, older = self.known, self.older
        new = set().union(*texts).difference(known)
        again = new.intersection(older)
        known.update((p, older[p]) for p in again)
        new = list(new - again)
        known.update(zip(new, self.merger.merge([p.encode() for p in new])))
        for pieces in texts:
            yield b"".join(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) >= 100:
                del known[piece]
        if len(known) > KEPT_PIECES:  # pieces not seen again until the next time are forgotten
            self.known, self.older = {}, known


def _text_of(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


def _parts(rows: Iterable[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row)
        if size >= PART:
            yield held
            held, size = [], 0
    if held:
        yield held


class Tokenizer:
    """Column functions for the ranks of one vocabulary.  The ranks are sent
    to the executors once; a vocabulary has a fixed size.  Results go back in
    small parts, so a worker never holds those of a whole batch."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = spark.sparkContext.broadcast(load_ranks(spark, path))
        self.pattern = pattern
        self.name = uuid.uuid4().hex

    def _encoding(self, text: Column, result: Callable[[list[bytes], pa.Array, dict[int, bytes]], pa.Array], kind: str) -> Column:
        """``result`` of the ids, the texts and the tokens by id, for some texts
        at a time.  One worker does it all with one copy of the tokens."""
        shared, pattern, name = self.ranks, self.pattern, self.name

        @giving_back
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = kept_by_worker(("encode", name), lambda: Encoder(shared.value, pattern))
            tokens = kept_by_worker(("decode", name), lambda: {i: t for t, i in shared.value.items()})
            for texts in batches:
                done = 0
                for ids in _parts(encoder.encode(t.as_py() or "" for t in texts)):
                    yield result(ids, texts[done : done + len(ids)], tokens)
                    done += len(ids)

        # Spark repeats a deterministic function wherever its result is used.
        return F.arrow_udf(run, kind).asNondeterministic()(text)

    def encode(self, text: Column) -> Column:
        """Ids of the whole text as binary, little-endian unsigned 32-bit.
        Special tokens are plain text; null and empty texts have no ids."""
        return self._encoding(text, lambda ids, texts, tokens: pa.array(ids, pa.binary()), "binary")

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of the text's ``ids``, as :meth:`encode` gives them, and the
        ``decoded`` bytes."""

        def both(ids: list[bytes], texts: pa.Array, tokens: dict[int, bytes]) -> pa.Array:
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array((_text_of(i, tokens) for i in ids), pa.binary())], ["ids", "decoded"])

        return self._encoding(text, both, "ids binary, decoded binary")

    def encode_checked(self, text: Column) -> Column:
        """A struct of the text's ``ids`` and whether they decode to all of it
        (``whole``).  The decoded texts stay in the worker, one at a time."""

        def checked(ids: list[bytes], texts: pa.Array, tokens: dict[int, bytes]) -> pa.Array:
            whole = (_text_of(i, tokens) == (t.as_py() or "").encode() for i, t in zip(ids, texts))
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(whole, pa.bool_())], ["ids", "whole"])

        return self._encoding(text, checked, "ids binary, whole boolean")

    def decode(self, ids: Column) -> Column:
        """The bytes that binary ids stand for."""
        shared, name = self.ranks, self.name

        @giving_back
        def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = kept_by_worker(("decode", name), lambda: {i: t for t, i in shared.value.items()})
            for rows in batches:
                for part in _parts(_text_of(i.as_py() or b"", tokens) for i in rows):
                    yield pa.array(part, pa.binary())

        return F.arrow_udf(text, "binary")(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
