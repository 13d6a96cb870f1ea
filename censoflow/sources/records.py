"""Records of census CSV files, read in parallel ranges whatever their size.

A quoted field may hold line breaks, so where a record begins depends on all
the text before it.  At a line break, though, only one thing matters: whether a
quoted field is open.  Each range of a file is therefore summed up twice, once
for either case, by how it ends and how many records end in it.  Following
these summaries through a file tells every range how it begins and how its
records are numbered; then all ranges are parsed at once.  A record belongs to
the range in which it begins.

Files are ISO-8859-1, ``;``-separated and ``"``-quoted.  A line feed, with or
without a carriage return before it, ends a record; a lone carriage return is
text.  An unquoted empty field is NULL and a quoted one the empty string.  A
blank line is a record of one empty field.
"""

from __future__ import annotations

import csv as python_csv
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from censoflow.sources import storage

RANGE_BYTES = 32 << 20
OUTPUT_ROWS = 1 << 15

#: A quoted field from its opening quote, and the rest of one from within.
_QUOTED = re.compile(rb'(?:\A|(?<=[;\n]))"[^"]*+(?:""[^"]*+)*+("?)')
_REST = re.compile(rb'[^"]*+(?:""[^"]*+)*+("?)')
_BLANK_LINE = re.compile(rb"(?:\A|(?<=\n))\r?\n")
_LONE_RETURN = re.compile("\r(?!\n)")
_RETURN_MARK = "\ue00d"  # stands for a lone carriage return while parsing; no ISO-8859-1 text holds it


def _quoted(data: bytes, inside: bool) -> Iterator[tuple[int, int, bool]]:
    """Start and end of each quoted part of some whole lines, and whether it is closed."""
    at = 0
    if inside:
        rest = _REST.match(data)
        yield 0, rest.end(), bool(rest[1])
        at = rest.end()
    for field in _QUOTED.finditer(data, at):
        yield field.start(), field.end(), bool(field[1])


def _summary(data: bytes, inside: bool) -> tuple[bool, int]:
    """Whether a quoted field is open after some lines, and the records that end in them."""
    records = data.count(b"\n")
    for start, end, closed in _quoted(data, inside):
        records -= data.count(b"\n", start, end)
        inside = not closed
    return inside, records


def _first_end(data: bytes, inside: bool) -> int | None:
    """Where the first record that ends in some lines ends."""
    at = 0
    for start, end, closed in _quoted(data, inside):
        found = data.find(b"\n", at, start)
        if found >= 0:
            return found + 1
        if not closed:
            return None
        at = end
    return data.find(b"\n", at) + 1 or None


def header_fields(file) -> list[str]:
    """Fields of a file's first record; a blank line has one, without a name."""
    data, stop = b"", None
    while stop is None:
        piece = file.read(storage.CHUNK)
        data += piece
        stop = _first_end(data, False) if piece else len(data)
    text = _LONE_RETURN.sub(_RETURN_MARK, data[:stop].decode("ISO-8859-1"))
    fields = next(python_csv.reader([text], delimiter=";"), []) or [""]
    return [field.replace(_RETURN_MARK, "\r") for field in fields]


def _lines(file, start: int, end: int) -> bytes:
    """The whole lines that begin in a range of a file, which is left where they end."""
    at = max(start - 1, 0)
    file.seek(at)
    data = file.read(end - at)
    if start:
        skipped = data.find(b"\n") + 1 or len(data)
        at, data = at + skipped, data[skipped:]
    parts = [data]
    while parts[-1] and not parts[-1].endswith(b"\n"):
        more = file.read(storage.CHUNK)
        parts.append(more[: more.find(b"\n") + 1] if b"\n" in more else more)
    data = b"".join(parts)
    file.seek(at + len(data))
    return data


def _records(file, start: int, end: int, inside: bool) -> bytes:
    """The whole records that begin in a range, without the file's header."""
    data = _lines(file, start, end)
    if inside or not start:
        data = data[_first_end(data, inside) or len(data) :]
    if data and _summary(data, False)[0]:  # the last record goes on behind the range
        more, size = b"", storage.CHUNK
        while (stop := _first_end(more, True)) is None:
            piece = file.read(size)
            more, size = more + piece, size * 2
            if not piece:
                stop = len(more)
                break
        data += more[:stop]
    return data


def _without_blank_lines(data: bytes) -> tuple[bytes, int]:
    """Records without those that are empty lines, and the number of these."""
    at, blank = 0, []
    for start, end, _ in [*_quoted(data, False), (len(data), len(data), True)]:
        blank += [line.span() for line in _BLANK_LINE.finditer(data, at, start)]
        at = end
    starts = [0, *(end for _, end in blank)]
    return b"".join(data[a:b] for a, b in zip(starts, [*(start for start, _ in blank), len(data)])), len(blank)


def _parsed(data: bytes, width: int, wanted: list[int] | None = None) -> tuple[pa.Table, int]:
    """Records as text columns named by their position from 0, and the number
    of other records, whose field count is not ``width``."""
    names = [str(i) for i in range(width)]
    columns = names if wanted is None else [str(i) for i in wanted]
    ragged, blank = [], 0
    if width > 1 and _BLANK_LINE.search(data):  # the parser would fill such a record up
        data, blank = _without_blank_lines(data)
    if not data:
        return pa.table({c: pa.array([], pa.string()) for c in columns}), blank
    text = data.decode("ISO-8859-1")
    lone = _LONE_RETURN.search(text) is not None
    text = (_LONE_RETURN.sub(_RETURN_MARK, text) if lone else text).encode()
    table = csv.read_csv(
        pa.BufferReader(text),
        csv.ReadOptions(use_threads=False, block_size=len(text) + 1, column_names=names),
        csv.ParseOptions(delimiter=";", newlines_in_values=True, ignore_empty_lines=False, invalid_row_handler=lambda row: ragged.append(1) or "skip"),
        csv.ConvertOptions(column_types={c: pa.string() for c in columns}, include_columns=columns, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False),
    )
    if lone:
        table = pa.table({c: pc.replace_substring(table[c], _RETURN_MARK, "\r") for c in columns})
    return table, len(ragged) + blank


def _summaries(storage_root: str):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with storage.open_input(storage.join(storage_root, row["path"])) as file:
                    data = _lines(file, row["start"], row["end"])
                (a, n), (b, m) = _summary(data, False), _summary(data, True)
                yield pa.RecordBatch.from_pylist([row | {"outside_open": a, "outside_ends": n, "inside_open": b, "inside_ends": m}])

    return run


def _followed(batches):
    """How each range of a file begins; ranges come in order of file and place."""
    path, inside, ended = None, False, 0
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if r["path"] != path:
                path, inside, ended = r["path"], False, 0
            out.append({"path": path, "start": r["start"], "end": r["end"], "inside": inside, "ended": ended})
            case = "inside" if inside else "outside"
            inside, ended = r[f"{case}_open"], ended + r[f"{case}_ends"]
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=_RANGE)


_RANGE = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("inside", pa.bool_()), ("ended", pa.int64())])


def ranges(files: DataFrame, storage_root: str, tasks: int) -> DataFrame:
    """The ranges of each file (``path, length``): ``start``, ``end``, whether
    it begins ``inside`` a quoted field, and the records ``ended`` before it."""
    at = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start")
    parts = files.where("length > 0").select("path", at, "length").select("path", "start", F.least("length", F.col("start") + RANGE_BYTES).alias("end"), (F.col("length") > RANGE_BYTES).alias("several"))
    one = parts.where("NOT several").select("path", "start", "end", F.lit(False).alias("inside"), F.lit(0).cast("long").alias("ended"))
    summed = parts.where("several").drop("several").repartition(tasks, "path", "start").mapInArrow(
        _summaries(storage_root), "path string, start long, end long, outside_open boolean, outside_ends long, inside_open boolean, inside_ends long"
    )
    followed = summed.repartition("path").sortWithinPartitions("path", "start").mapInArrow(_followed, "path string, start long, end long, inside boolean, ended long")
    return one.unionByName(followed)


def sizes(files: DataFrame) -> tuple[int, int]:
    """The number of ranges of all files, and the length of the longest file."""
    total, longest = files.agg(F.sum(F.ceil(F.col("length") / RANGE_BYTES)), F.max("length")).first()
    return int(total or 1), longest or 0


def _tasks(spark: SparkSession, total: int) -> int:
    return min(total, 2 * spark.sparkContext.defaultParallelism + math.isqrt(total) * 64)


def each_range(files: DataFrame, storage_root: str, make: Callable[[dict, pa.Table, int, int], Iterator[pa.Table]], schema: str, wanted: Callable[[dict], list[int]] | None = None) -> DataFrame:
    """Parse all files in parallel.  ``files`` has ``path``, ``length``,
    ``field_count`` and what ``make`` needs.  For each range, ``make`` gets its
    file's row, the records as text columns, the number of the first (from 1),
    and how many others have another field count.  ``wanted`` names the only
    positions to read."""
    total, longest = sizes(files)
    tasks = _tasks(files.sparkSession, total)
    if longest > RANGE_BYTES:
        work = ranges(files.select("path", "length"), storage_root, tasks).join(files, "path")
    else:
        zero = F.lit(0).cast("long")
        work = files.where("length > 0").withColumns({"start": zero, "end": F.col("length"), "inside": F.lit(False), "ended": zero})
    work = work.repartition(tasks, "path", "start")

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with storage.open_input(storage.join(storage_root, row["path"])) as file:
                    data = _records(file, row["start"], row["end"], row["inside"])
                table, ragged = _parsed(data, row["field_count"], wanted(row) if wanted else None)
                first = row["ended"] + row["inside"] if row["start"] else 1
                for out in make(row, table, first, ragged):
                    yield from out.combine_chunks().to_batches(max_chunksize=OUTPUT_ROWS)

    return work.mapInArrow(run, schema)


def _counts(row: dict, table: pa.Table, ragged: int) -> list[int]:
    """Records, those with another field count, and those of another census
    year; ``table`` begins with the column at ``year_position``."""
    year = table.column(0) if row["year_position"] else pa.nulls(table.num_rows, pa.string())
    right = pc.sum(pc.equal(year, pa.scalar(row["year"], pa.string()))).as_py() or 0
    missing = year.null_count if row["year"] is None else 0
    return [table.num_rows + ragged, ragged, table.num_rows - right - missing]


def _year_column(row: dict) -> list[int]:
    return [(row["year_position"] or 1) - 1]


COUNTS = ("records", "ragged", "wrong")


def count_records(files: DataFrame, storage_root: str) -> DataFrame:
    """``path``, ``records``, those with a wrong field count (``ragged``), and
    those whose census year, at ``year_position``, is not the text ``year``."""

    def counts(row, table, first, ragged):
        yield pa.table({"path": [row["path"]]} | {c: [n] for c, n in zip(COUNTS, _counts(row, table, ragged))})

    files = files.select("path", "length", "field_count", "year_position", "year")
    found = each_range(files, storage_root, counts, "path string, records long, ragged long, wrong long", _year_column)
    return found.groupBy("path").agg(*(F.sum(c).alias(c) for c in COUNTS))


def spread(files: DataFrame, total: int) -> DataFrame:
    """The files, dealt out to the tasks that ``total`` ranges need."""
    return files.repartition(_tasks(files.sparkSession, total), "path")


def with_header_fields(files: DataFrame, storage_root: str) -> DataFrame:
    """The files with the ``fields`` of their headers, NULL unless ``has_header``."""

    def run(batches):
        for batch in batches:
            found = []
            for path, wanted in zip(batch.column("path").to_pylist(), batch.column("has_header").to_pylist()):
                if not wanted:
                    found.append(None)
                    continue
                with storage.open_input(storage.join(storage_root, path)) as file:
                    found.append(header_fields(file))
            yield _with_columns(batch, {"fields": pa.array(found, pa.list_(pa.string()))})

    return files.mapInArrow(run, T.StructType([*files.schema.fields, T.StructField("fields", T.ArrayType(T.StringType()))]))


def with_counts(files: DataFrame, storage_root: str) -> DataFrame:
    """The files with the counts of :func:`count_records`, NULL unless
    ``readable``.  Each is read as a whole by the task that holds its row, so
    none may be longer than a range."""

    def run(batches):
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if not row["readable"]:
                    found.append([None] * len(COUNTS))
                    continue
                with storage.open_input(storage.join(storage_root, row["path"])) as file:
                    data = _records(file, 0, row["length"], False)
                found.append(_counts(row, *_parsed(data, row["field_count"], _year_column(row))))
            yield _with_columns(batch, {c: pa.array([n[i] for n in found], pa.int64()) for i, c in enumerate(COUNTS)})

    return files.mapInArrow(run, T.StructType([*files.schema.fields, *(T.StructField(c, T.LongType()) for c in COUNTS)]))


def _with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *new.values()], [*batch.schema.names, *new])


def read_cells(files: DataFrame, storage_root: str) -> DataFrame:
    """Each field of each record: ``path, record, column_name, value``.  The
    files' ``names`` are the column names in order."""

    def cells(row, table, first, ragged):
        number = pa.array(range(first, first + table.num_rows), pa.int64())
        for name, values in zip(row["names"], table.columns):
            for at in range(0, table.num_rows, OUTPUT_ROWS):
                part = values.slice(at, OUTPUT_ROWS)
                yield pa.table({"path": pa.repeat(row["path"], len(part)), "record": number.slice(at, len(part)), "column_name": pa.repeat(name, len(part)), "value": part})

    return each_range(files.select("path", "length", "field_count", "names"), storage_root, cells, "path string, record long, column_name string, value string")


def read_columns(files: DataFrame, storage_root: str, columns: list[str], carried: tuple[str, ...] = ()) -> DataFrame:
    """Records of files of different layouts as rows of the given columns, found
    by name in each file's ``names``; a column that a file lacks is NULL.  The
    text columns of ``files`` to be ``carried`` along come first."""

    def rows(row, table, first, ragged):
        found = dict(zip([n for n in row["names"] if n in columns], table.columns))
        n = table.num_rows
        made = [pa.repeat(pa.scalar(row[c], pa.string()), n) for c in carried] + [found.get(c, pa.nulls(n, pa.string())) for c in columns]
        yield pa.table(made, names=[*carried, *columns])

    schema = ", ".join(f"`{c}` string" for c in (*carried, *columns))
    used = lambda row: [i for i, n in enumerate(row["names"]) if n in columns] or [0]
    return each_range(files.select("path", "length", "field_count", "names", *(c for c in carried if c != "path")), storage_root, rows, schema, used)
