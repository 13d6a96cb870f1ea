"""Reading records in ranges of any size, against a plain character-by-character
reader.  All file contents are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from censoflow.sources import records
from tests.filebuild import fresh_root, write_files


def read_by_hand(data: bytes) -> list[list[str | None]]:
    """Fields of each record, one character after another."""
    rows, fields, text, quoted, inside, at = [], [], "", False, False, 0
    data = data.decode("ISO-8859-1")

    def close():
        nonlocal text, quoted
        fields.append(text if text or quoted else None)
        text, quoted = "", False

    begun = False
    while at < len(data):
        c, begun = data[at], True
        if inside:
            if c == '"' and data[at + 1 : at + 2] == '"':
                text, at = text + '"', at + 1
            elif c == '"':
                inside = False
            else:
                text += c
        elif c == '"' and not text and not quoted:
            inside = quoted = True
        elif c == ";":
            close()
        elif c == "\n" or data[at : at + 2] == "\r\n":
            at += c == "\r"
            close()
            rows.append(fields)
            fields, begun = [], False
        else:
            text += c
        at += 1
    if begun:
        close()
        rows.append(fields)
    return rows


FILES = {
    "plain": b"a;b\r\n1;2\r\n3;4\r\n",
    "no last break": b"a;b\n1;2\n3;4",
    "breaks in quotes": b'a;b\r\n1;"x\r\ny\r\n\r\nz"\r\n"2\n";3\r\n',
    "quotes in quotes": b'a;b\n"""";""\n"a""\n""b";"c;d"\n"";""""""\n',
    "stray quotes": b'a;b\nx"y;z\n1"2";3\n5;6\n"a"b;c"\n',
    "blank lines": b"a;b\n1;2\n\n   \n3;4\n",
    "one column": b'a\r\n1\r\n\r\n   \r\n""\r\n2\r\n',
    "lone returns": b'a;b\r\n1\r2;"x\ry"\r\n3;4\r\n',
    "open quote": b'a;b\n1;2\n3;"never closed\nx;y\n',
    "accents": "a;b\nSão;é\n".encode("ISO-8859-1"),
    "only a break": b"\r\n",
    "header": b"a;b",
}


def shuffled(seed: int) -> bytes:
    pick = random.Random(seed)
    field = lambda: pick.choice(["", '""', "x", "12 3", '"a;b"', '"l\r\nm"', '"q""\nr"', '"\n\n\n"', 'w"v'])
    return b"a;b;c\r\n" + "".join(";".join(field() for _ in range(3)) + "\r\n" for _ in range(200)).encode()


@pytest.mark.parametrize("size", [1, 3, 7, 64, 1 << 20])
def test_results_do_not_depend_on_the_ranges(size):
    for name, data in (FILES | {f"made {i}": shuffled(i) for i in range(3)}).items():
        path = os.path.join(write_files(fresh_root(), {"f.csv": data}), "f.csv")
        header, *expected = read_by_hand(data)
        found, ragged, inside, ended = [], 0, False, 0
        with open(path, "rb") as file:
            for start in range(0, len(data), size):
                end = min(len(data), start + size)
                own = records._records(file, start, end, inside)
                table, others = records._parsed(own, len(header))
                if table.num_rows and not others:
                    assert (ended + inside if start else 1) == len(found) + ragged + 1, name
                found += [list(r.values()) for r in table.to_pylist()]
                ragged += others
                inside, n = records._summary(records._lines(file, start, end), inside)
                ended += n
        assert found == [r for r in expected if len(r) == len(header)], name
        assert ragged == sum(len(r) != len(header) for r in expected), name


@pytest.mark.parametrize("size", [50, 1 << 20])
def test_files_are_read_in_parallel_ranges(spark, monkeypatch, size):
    monkeypatch.setattr(records, "RANGE_BYTES", size)
    root = write_files(fresh_root(), {f"{i}.csv": shuffled(i) for i in range(3)})
    files = spark.createDataFrame([(f"{i}.csv", len(shuffled(i)), 3, ["a", "b", "c"], 2, "x") for i in range(3)], "path string, length long, field_count int, names array<string>, year_position int, year string")
    expected = {(f"{i}.csv", n, c): v for i in range(3) for n, r in enumerate(read_by_hand(shuffled(i))[1:], 1) for c, v in zip("abc", r)}
    assert {(r["path"], r["record"], r["column_name"]): r["value"] for r in records.read_cells(files, root).collect()} == expected
    counts = {r["path"]: (r["records"], r["ragged"], r["wrong"]) for r in records.count_records(files, root).collect()}
    assert counts == {f"{i}.csv": (200, 0, sum(v != "x" for (p, _, c), v in expected.items() if (p, c) == (f"{i}.csv", "b"))) for i in range(3)}
    rows = records.read_columns(files, root, ["c", "other", "a"], ("path",)).collect()
    assert len(rows) == 600
    assert {(r["path"], r["c"], r["other"], r["a"]) for r in rows} == {(f"{i}.csv", r[2], None, r[0]) for i in range(3) for r in read_by_hand(shuffled(i))[1:]}
