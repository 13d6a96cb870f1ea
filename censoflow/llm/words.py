"""Words and word shingles as 64-bit hashes, computed on whole Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # texts hashed together, with some 40 bytes of memory for each byte; a longer text goes alone
SHINGLE_WORDS = 5

_space = np.zeros(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(1)
_value = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_place = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32  # A-Z


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column: index of the first text, the bytes, and the
    offsets of the texts in them.  Null texts are empty."""
    texts = (pc.fill_null(texts, "") if texts.null_count else texts).cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word (a run without ASCII white space), and
    the index of each text's first word, with the number of words last."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64)
    word = ~_space[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = word & ~np.concatenate([[False], word[:-1]])
    begins[edges] = word[edges]
    ends = word & ~np.concatenate([word[1:], [False]])
    ends[edges - 1] = word[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers = np.cumprod(np.full(len(data), _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_value[_lower[data] if lower else data] * powers)])
    back = np.cumprod(np.full(len(data), _INVERSE))
    hashes = mixed((sums[stops] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))
    return hashes, starts, stops, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct five-word shingles of each text.  A text of one to
    four words is one shingle; a text without words has none."""
    for _, data, offsets in text_bytes(texts):
        words, _, _, first = word_hashes(data, offsets)
        n = len(words) - SHINGLE_WORDS + 1
        shingles = mixed(sum((words[k : k + n] * _place[k] for k in range(SHINGLE_WORDS)), np.zeros(max(n, 0), np.uint64))) if n > 0 else words[:0]
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed((words[a:b] * _place[: b - a]).sum(keepdims=True))
            else:
                yield words[:0]


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node connected to it by edges a-b."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            break
    return root
