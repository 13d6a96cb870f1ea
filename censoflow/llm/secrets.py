"""Secret scan: known credential forms, and values that would be hard to guess.

Three forms are always reported: assignments to a credential name, access
keys and long hexadecimal strings.  Further values that stand where a
credential would stand are reported whole if guessing them would cost much,
also where one of the three forms covers a part of them.  The cost comes from
dynamic programming over all ways to cut a value into common words, dates,
repeats, keyboard walks and brute-force spans.  Common words are those people
build passwords from, then the words that stand in most texts of the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censoflow.llm.common import frequent, saved, scratch

KINDS = ("assign", "access", "hex", "value")
HARD = 10.0  # log10 of the guesses from which a value counts as a secret
WORDS, LONGEST_WORD = 20_000, 20  # words taken from a corpus, and their letters
LONGEST_WALK = 128  # keys of one keyboard walk; a longer one counts as several

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Names that credentials are assigned to.  Short ones must begin a word, as in DB_PASS or dbPass, but not in compass.
_NAMES = r"""(?:password|passwd|secret|token|(?:api|access|secret|private|signing|encryption|account)[_-]?key
    |(?:(?<![a-z])|(?-i:(?<=[a-z])(?=[A-Z])))(?:pwd|pass|passphrase|passcode|pin|credentials?|auth|authorization))"""
#: A bare value ends at white space, a quote, or a separator that ends a phrase or stands before the next name.
_BARE = r"""(?:[^\s"',;&]|[,;&](?![\s"',;&]|$|[a-z_][\w.-]+=))+"""
#: Places of credentials: named values, user information in URLs (but not ports), bearer headers.
_PLACES = re.compile(
    rf"""{_NAMES}["']?\x20*[:=]\x20*
        (?:"(?:(?:bearer|basic)\x20+)?(?P<double>(?:[^"\\\n]|\\.)+)"|'(?:(?:bearer|basic)\x20+)?(?P<single>(?:[^'\\\n]|\\.)+)'|["']?(?:(?:bearer|basic)\x20+)?(?P<bare>{_BARE}))
    |://[^\s:/@]*:(?!\d{{1,5}}(?:[^\w@]|$))(?P<url>(?:[^\s"'@/]|/(?!/)|@(?=[^\s"'/@]*@))++)(?=@)
    |\bbearer\x20+(?P<bearer>{_BARE})""",
    re.I | re.X,
)
#: Words people build passwords from, most common first.
_WORDS = """password qwerty admin welcome letmein monkey dragon login master hello freedom secret love
shadow sunshine princess football baseball superman batman trustno iloveyou access flower hottie
summer winter spring autumn test guest root user default changeme example sample none null true
false token key pass pwd server database home office company""".split()


def ranked(words: list[str]) -> dict[str, float]:
    """log10 of the guesses that each word takes, tried in the given order
    after the usual password words."""
    return {w: log10(i + 2) for i, w in enumerate(dict.fromkeys([*_WORDS, *words]))}


_RANK = ranked([])
_KEYS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_WALK = {a + b for row in _KEYS for line in (row, row[::-1]) for a, b in zip(line, line[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_PLAIN = str.maketrans("@430$5!17", "aaeossiit")  # letters written as digits or signs


def _alphabet(value: str) -> float:
    """log10 of the symbols that brute force must try for each character."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    size = sum(n for is_kind, n in kinds if any(map(is_kind, value))) + 33 * any(not c.isalnum() for c in value)
    return log10(max(10, size))


def guesses(value: str, ranks: dict[str, float] = _RANK) -> float:
    """log10 of the guesses for the cheapest segmentation of ``value``."""
    n, low, each = len(value), value.lower(), _alphabet(value)
    plain = low.translate(_PLAIN)
    cost = [0.0] + [float("inf")] * n
    alike = {unit: [0] * (n + 1) for unit in range(1, min(8, n // 2) + 1)}  # characters from here on that come again one unit later
    for unit, run in alike.items():
        for i in range(n - unit - 1, -1, -1):
            run[i] = run[i + 1] + 1 if value[i] == value[i + unit] else 0
    for i in range(n):
        here = cost[i]
        cost[i + 1] = min(cost[i + 1], here + each)
        for size in range(3, min(LONGEST_WORD, n - i) + 1):
            rank = ranks.get(low[i : i + size])
            rank = ranks.get(plain[i : i + size]) if rank is None else rank - 0.5
            if rank is None:
                continue
            changed = 0.0 if value[i : i + size].islower() else 0.5
            cost[i + size] = min(cost[i + size], here + rank + 0.5 + changed)
        if date := _DATE.match(value, i):
            cost[date.end()] = min(cost[date.end()], here + 4.5)
        end = i + 1
        while end < min(n, i + LONGEST_WALK) and low[end - 1 : end + 1] in _WALK:
            end += 1
            if end - i >= 3:
                cost[end] = min(cost[end], here + 1.5 + log10(end - i))
        for unit in range(1, min(8, (n - i) // 2) + 1):
            end = i + unit + alike[unit][i] // unit * unit
            if end - i >= max(3, 2 * unit):
                cost[end] = min(cost[end], here + unit * each + log10((end - i) / unit))
    return cost[n]


def find(text: str, ranks: dict[str, float] = _RANK) -> list[tuple[str, int, int, float]]:
    """``kind, start, end, guesses`` of all secrets in a text, by start, then kind."""
    found, signs = [], ":" in text or "=" in text
    if signs:
        found += [("assign", *m.span(), guesses(m[2], ranks)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), guesses(m[0][4:], ranks)) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), guesses(m[0], ranks)) for m in _HEX.finditer(text)]
    if signs or "bearer" in text.lower():
        known = sorted(span[1:3] for span in found)
        starts, reach = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]  # the farthest end so far
        for m in _PLACES.finditer(text):
            start, end = m.span(m.lastgroup)
            if end <= reach[bisect_right(starts, start)]:
                continue
            if (cost := guesses(m[m.lastgroup], ranks)) >= HARD:
                found.append(("value", start, end, cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def common_words(texts: DataFrame, text_column: str = "text", n: int = WORDS) -> list[str]:
    """The words that occur in most texts, ``n`` at most, most common first;
    ties go by alphabet.  Only plain words between white space count, so that parts of
    credentials don't."""
    plain = rf"(?<!\S)[A-Za-z]{{3,{LONGEST_WORD}}}(?=[.,;:!?)]*(?:\s|$))"
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_column), F.lit(plain), F.lit(0)))
    with scratch(texts.sparkSession):
        counts = saved(texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n")))
        return [r["word"] for r in sorted(frequent(counts, n).collect(), key=lambda r: (-r["n"], r["word"]))]


def secrets(text: Column, words: list[str] = ()) -> Column:
    """All secrets of a text as an array of ``kind, start, end, guesses``:
    places in code points with the end exclusive, and log10 of the guesses that
    the value would take.  ``words`` are easy to guess, the first ones most.
    Null and empty texts have none."""
    ranks = ranked(words)

    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("guesses", pa.float64())]))
        return pa.array(([dict(zip(("kind", "start", "end", "guesses"), s)) for s in find(t.as_py() or "", ranks)] for t in texts), kind)

    return F.arrow_udf(scan, "array<struct<kind:string,start:int,end:int,guesses:double>>")(text)
