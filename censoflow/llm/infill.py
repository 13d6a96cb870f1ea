"""Fill-in-the-middle rearrangement of texts, and its inverse.

A text is cut into lines, and into a prefix, a middle and a suffix between
lines.  The middle moves to the end, with a marker before each part, so that a
model learns to fill gaps.

All texts of a batch are moved at once.  A difference array holds, where a part
starts, by how much the displacement of its bytes differs from that of the
bytes before it.  The cumulative sum gives every byte its place in the output,
and one scatter writes them all.  The inverse finds the parts from the markers
and gathers the bytes back the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from censoflow.llm.words import text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a marker
PLAIN, PSM, SPM = range(3)
FORMS = ["plain", "psm", "spm"]
RESULT = "n long, form string, prefix_chars long, middle_chars long, output binary, restored binary"

#: Which part (0 prefix, 1 middle, 2 suffix) comes first, second and third in a form, and the marker before each.
_ORDER = {PSM: ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), SPM: ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}


def _marks(data: np.ndarray) -> np.ndarray:
    """Where markers start in some bytes."""
    if len(data) < MARK:
        return np.zeros(0, np.int64)
    letter = np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8))
    return np.flatnonzero((data[:-2] == ord("<")) & letter & (data[2:] == ord(">")))


def _displaced(size: int, starts: np.ndarray, lengths: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Each of ``size`` places plus the shift of the part it lies in.  Parts
    cover all places; empty ones are skipped."""
    order = np.argsort(starts[lengths > 0], kind="stable")
    at, by = starts[lengths > 0][order], shifts[lengths > 0][order]
    change = np.zeros(size, np.int64)
    change[at] = np.diff(by, prepend=0)
    return np.arange(size) + np.cumsum(change)


def rearrange(data: np.ndarray, offsets: np.ndarray, choice: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rearrange joined texts.  ``choice`` has two unsigned numbers for each
    text that choose its cuts, ``form`` the wanted form; texts that are empty or
    hold a marker stay plain.  Returns the number of lines, the forms, the code
    points of prefix and middle, and the output with its offsets."""
    starts, ends, breaks = offsets[:-1], offsets[1:], np.flatnonzero(data == 10)
    first, last = np.searchsorted(breaks, starts), np.searchsorted(breaks, ends)
    open_end = (ends > starts) & ~np.isin(ends - 1, breaks)
    lines = last - first + open_end

    marks = _marks(data)
    inside = np.searchsorted(marks, starts) < np.searchsorted(marks, ends - MARK + 1)
    form = np.where((ends == starts) | inside, PLAIN, form)

    breaks = np.append(breaks, len(data))
    cut = np.sort(choice % (lines + 1)[:, None], axis=1).T  # lines before the middle and before the suffix
    place = [np.where(c == 0, starts, np.where(c > last - first, ends, breaks[np.minimum(first + c - 1, len(breaks) - 1)] + 1)) for c in cut]
    edge = np.stack([starts, *place, ends])
    length = np.diff(edge, axis=0)

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.diff(points[edge[:3]], axis=0)

    out = np.concatenate([[0], np.cumsum(ends - starts + np.where(form == PLAIN, 0, 3 * MARK))])
    shift = np.repeat((out[:-1] - starts)[None], 3, axis=0)
    result = np.zeros(out[-1], np.uint8)
    for kind, parts in _ORDER.items():
        rows = np.flatnonzero(form == kind)
        at = out[:-1][rows]
        for part, marker in parts:
            result[at[:, None] + np.arange(MARK)] = np.frombuffer(marker, np.uint8)
            shift[part, rows] = at + MARK - edge[part, rows]
            at = at + MARK + length[part, rows]
    result[_displaced(len(data), edge[:3].ravel(), length.ravel(), shift.ravel())] = data
    return lines, form, chars[0], chars[1], result, out


def restore(data: np.ndarray, offsets: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts behind joined outputs of :func:`rearrange`, from their markers."""
    starts, ends, marks = offsets[:-1], offsets[1:], _marks(data)
    back = np.concatenate([[0], np.cumsum(ends - starts - np.where(form == PLAIN, 0, 3 * MARK))])
    plain = np.flatnonzero(form == PLAIN)
    begins, lengths, shifts = [back[plain]], [(ends - starts)[plain]], [starts[plain] - back[plain]]
    for kind, parts in _ORDER.items():
        rows = np.flatnonzero(form == kind)
        mark = marks[np.searchsorted(marks, starts[rows])[:, None] + np.arange(3)] if len(rows) else np.zeros((0, 3), np.int64)
        end = np.column_stack([mark[:, 1:], ends[rows]])
        at = back[rows]
        for part in range(3):
            place = [p for p, _ in parts].index(part)
            source = mark[:, place] + MARK
            size = end[:, place] - source
            begins.append(at)
            lengths.append(size)
            shifts.append(source - at)
            at = at + size
    index = _displaced(back[-1], *(np.concatenate(v) for v in (begins, lengths, shifts)))
    return data[index], back


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    made = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())])
    return made.cast(pa.binary())


def fill_in_middle(text: Column, first: Column, second: Column, form: Column) -> Column:
    """A struct for each text: ``n`` lines, the ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` in code points (null if plain), the
    ``output``, and the text ``restored`` from output and form alone, both as
    UTF-8.

    ``first`` and ``second``, modulo n + 1, are the lines before the two cuts;
    ``form`` is the wanted form, 1 for psm and 2 for spm, or 0 for plain.  A
    null text is an empty one; texts that are empty or hold a marker are plain.
    A null choice counts as 0."""

    def run(texts: pa.Array, *choices: pa.Array) -> pa.Array:
        chosen = np.column_stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in choices]).astype(np.int64)
        parts = []
        for start, data, offsets in text_bytes(texts):
            own = chosen[start : start + len(offsets) - 1]
            lines, kinds, prefix, middle, out, ends = rearrange(data, offsets, own[:, :2], own[:, 2])
            plain = kinds == PLAIN
            parts.append(
                pa.StructArray.from_arrays(
                    [
                        pa.array(lines.astype(np.int64)),
                        pa.array(np.array(FORMS)[kinds]).cast(pa.string()),
                        pa.array(prefix.astype(np.int64), mask=plain),
                        pa.array(middle.astype(np.int64), mask=plain),
                        _binary(out, ends),
                        _binary(*restore(out, ends, kinds)),
                    ],
                    ["n", "form", "prefix_chars", "middle_chars", "output", "restored"],
                )
            )
        return pa.concat_arrays(parts) if parts else pa.array([], _TYPE)

    return F.arrow_udf(run, RESULT).asNondeterministic()(text, first, second, form)


_TYPE = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary()), ("restored", pa.binary())])
