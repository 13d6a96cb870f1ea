"""License scan by canonical digests.

Case, punctuation, copyright lines and equivalent spellings are normalised
away, and the digest of what is left is joined to those of known licences.
Both the entire text of a document and each of its lines are looked up, so a
notice inside a longer text is found as well.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences by identifier, with the names that notices give them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: How notices state a licence.
NOTICES = ["Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}", "This software is licensed under {}", "SPDX-License-Identifier: {}"]
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: {0[0]} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. {0[1]} Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {1} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {2} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_NO_NAMES = """{} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
#: The BSD texts with numbered or bulleted conditions.
BSD_TEXTS = [
    (name, _BSD.format(marks, last.format(marks[2]), holder))
    for marks in (("1.", "2.", "3."), "***")
    for holder in ("HOLDER", "OWNER")
    for name, last in (("BSD-2-Clause", ""), ("BSD-3-Clause", _NO_NAMES))
]
#: Digests of long licences' canonical texts, with and without what follows their terms.  All hold the word LONG_WORD.
LONG_WORD = "under"
DIGESTS = {
    "Apache-2.0": [
        "e5ba962ae0e23842807e90fea44b52edc69f595370b362568e023899fa1d31dd",
        "62633579f0bc3b7c161e5b8f973713e843169481f13eb7a0c2fb55f65de22971",
        "47bd2ac283ea160b49e4b392642a3b04b04ec7af51d0ddcc0494ac8f706718b2",
        "729d77b99274c656e7ed60103be17f6f325a4d62878d4c3591546fcce297ba87",
        "9fb20f6e8ac66c19ec779a740f3275a098caf3216da8cfae6fc20aa0d9fa9f77",
        "5c7ee32591e5f35349604be490e6ff3a5b3ab52805c786451efc00f3d4c8df25",
        "038724d26d0bc426ed70da73212f76a14d52d18debbbc79019ca0a16f7c1ef6b",
        "f770a4c4c4e3f25a8e56195737771e7844a21ffba7b6b2063afd43386b001111",
    ],
    "MPL-2.0": [
        "0547be317bea144588756ee8b4a6ee6e273567147c19f7c6da81ed0bde618ef3",
        "c05dde130c3a0ffcb60fc8c4b818c2673f20e705b89bbb3589c855c8fb18d222",
        "45ce6f2b6c5db55f832bc52206aaccb2928528e452626042a7e83e59a0f4593a",
    ],
    "GPL-2.0": [
        "15a4f60910a393b2cb184ceff36860c43e5d349135ac5bd9bf0ad875f8d356a5",
        "a85c4a6214d6121f874de242c1e4d86bf3ebe94bc23a0815271b3694e2487499",
        "fe8f40d465d3c5fa5eaf6d7cd9e2375cdf7ba1b0e4aca03142bdd876f2d3f99d",
        "d083da936103a62604f30e21f92cec2758fd423bdd13a8472b03bdc0126a94e7",
        "5476e6a286b6282e8116e7d7f278c64b7e18b8da870daf1bdf778c1377cb6e8a",
        "fd85376bf52fee09d9d9444188ac805be508837afcbbac50dc1005607bad237b",
    ],
    "GPL-3.0": [
        "8ee6a99c0c610edb49b8387e2c6dc1f2537e7a2c9e1cd55cdc5d7c89fea7189c",
        "4abc9f6dc53466b692d9f61d40e022784f8c4a351a8f4bc88e1992ab43a797d6",
        "4c48b6d7650a4d11c4a92b2e33cdb8d5d135b5740ee9646f579594837be3fd8b",
        "0bec93f88b0970a68ac6e2fa1ffc12cd0eba96bee40b9f3a566531336ebed451",
    ],
    "LGPL-3.0": [
        "2946f630945ea80ee90de7463a00d751967c13fc7e719603b967cf8083b57d48",
    ],
    "CC0-1.0": [
        "a7bed473f9b907143e2aea7eae307ce91a6ff6898f380464b7096676ec52d79d",
    ],
    "CC-BY-SA-4.0": [
        "dea53ff7b3f8b81d61be3c3335c2a18fa96b6265367fc2e9b0877d004011f8ec",
    ],
}
#: Spellings that mean the same, by what replaces them.
SPELLINGS = {"license": r"licen[cs]e", "noncommercial": r"non commercial", "sharealike": r"share alike", "version ": r"\bv(?:er)?(?= ?[0-9])", "": r"\b(?:the|a|an)\b"}


def canonical(text: Column) -> Column:
    """Text without case, copyright lines, punctuation and variant spellings."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^a-z\n]*(?:(?:copyright\b|\(c\)|©)[^\n]*(?:[0-9]{4}|all rights reserved)[^\n]*|all rights reserved[^a-z\n]*)$", " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for plain, variants in SPELLINGS.items():
        text = F.regexp_replace(text, variants, plain)
    return F.trim(F.regexp_replace(text, " +", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license, text, digest`` of the licences and notices known here.  Where
    there is a digest, the text is only a word of what it was made from."""
    rows = [(i, notice.format(name), None) for i, names in NAMES.items() for name in [i, *names] for notice in NOTICES]
    rows += [(i, f"{title} {text}", None) for i, text in [*TEXTS.items(), *BSD_TEXTS] for title in ["", *NAMES[i], f"{i} License ({i})"]]
    rows += [(i, LONG_WORD, digest) for i, digests in DIGESTS.items() for digest in digests]
    return spark.createDataFrame(rows, "license string, text string, digest string")


def shared_words(texts: list[str]) -> list[str]:
    """Few words of which each canonical text has one, spelt as in any text that
    it stands for; none if a text has no such word."""
    made = [plain.strip() for plain in SPELLINGS if plain]
    left, chosen = [{w for w in text.split() if not any(m in w for m in made)} for text in texts], []
    while left:
        if not all(left):
            return []
        chosen.append(max(Counter(w for words in left for w in words).items(), key=lambda c: (c[1], len(c[0]), c[0]))[0])
        left = [words for words in left if chosen[-1] not in words]
    return chosen


def find_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text_license`` (the licence that
    the entire text is, else null) and ``licenses`` (all found, sorted; empty
    if none).  Rows that repeat an id share what is found in any of them.

    ``known`` has ``license``, ``text`` and, if wanted, ``digest`` as in
    ``known_licenses``, and goes to every task.  Texts and lines without any of
    the words that its texts share cannot match and are not looked up."""
    digest = lambda text: F.sha2(canonical(text), 256)
    words = shared_words([r[0] for r in known.select(canonical(F.col("text"))).where("text IS NOT NULL").distinct().collect()])
    may_match = lambda text: F.lower(text).rlike("|".join(words))
    given = F.col("digest") if "digest" in known.columns else F.lit(None)
    known = known.select(F.coalesce(given, digest(F.col("text"))).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).where(may_match(F.col("text")))
    lines = F.filter(F.split("text", r"[\n\r]+"), may_match)
    parts = F.concat(F.array(F.struct(F.col("text").alias("part"), F.lit(True).alias("whole"))), F.transform(lines, lambda line: F.struct(line.alias("part"), F.lit(False).alias("whole"))))
    looked_up = texts.select("id", F.explode(parts).alias("part")).select("id", "part.whole", digest(F.col("part.part")).alias("digest"))
    found = looked_up.join(F.broadcast(known), "digest").groupBy("id").agg(F.max(F.when(F.col("whole"), F.col("license"))).alias("text_license"), F.array_sort(F.collect_set("license")).alias("licenses"))
    ids = docs.select(docs[id_column])
    return ids.join(found, ids[id_column].eqNullSafe(found["id"]), "left").select(id_column, "text_license", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
