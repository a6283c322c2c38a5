"""Licence notices and texts in documents, found in Spark's own expressions.

Runs of a document's normalised words, across line breaks, are compared with
short notices and full licence texts by the Dice coefficient of their word
bigrams. The closest run begins and ends with a bigram of the template, so only
such runs are tried. To reach a coefficient of t, a run must hold t / (2 - t) of
the template's bigrams; documents that can't are dropped by a few words alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.frames import documents
from marketpulse.llm.quality_rules import let

LEAST = 0.8  # Dice coefficient

WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """

# Full licence texts without their copyright lines.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", BSD + WARRANTY),
    ("BSD-3-Clause", BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission. """ + WARRANTY),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
"AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
]

# Short notices by SPDX identifier, as projects put them into files and pages.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
]


def normalised(text: Column) -> Column:
    """Words in lower case without punctuation; version numbers keep their dots."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")
    return F.array_remove(F.split(plain, " "), "")


def bigrams(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    return F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                                lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.array().cast("array<string>"))


def telling_words(grams: list[str], least_share: float) -> set[str]:
    """Long words of a template, one of which any run has that holds
    ``least_share`` of its distinct bigrams."""
    left, chosen = set(grams), set()
    for word in sorted({w for g in grams for w in g.split(" ")}, key=lambda w: (-len(w), w)):
        if len(left) < least_share * len(set(grams)):
            break
        chosen.add(word)
        left = {g for g in left if word not in g.split(" ")}
    return chosen


def licence_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES + TEXTS, least: float = LEAST,
                    id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, line, licence, dice) for each run of words that comes close enough
    to a notice or text of at least two words. Of runs that overlap, the one
    with the most bigrams of its template counts, then the closest, then the
    first template.

    ``line`` is where the run begins, from 1. Null and empty texts have no
    notices; repeated rows each report their own.
    """
    spark = docs.sparkSession
    known = (spark.createDataFrame(notices, "licence string, notice string").select("licence", normalised(F.col("notice")).alias("w"))
             .filter(F.size("w") > 1).select("licence", bigrams(F.col("w")).alias("grams")).collect())
    if not known:
        return spark.createDataFrame([], f"doc_id {dict(docs.dtypes)[id]}, line int, licence string, dice double")
    low, high = least / (2 - least), (2 - least) / least
    templates = F.array(*[F.struct(F.lit(i).alias("order"), F.lit(r.licence).alias("licence"), F.lit(len(r.grams)).alias("length"),
                                   F.array(*map(F.lit, dict.fromkeys(r.grams))).alias("grams")) for i, r in enumerate(known)])
    telling = sorted(set().union(*(telling_words(r.grams, low) for r in known)))
    telling = [w for w in telling if not any(v != w and v in w for v in telling)]

    def runs(grams: Column, t: Column) -> Column:
        """The runs of ``grams`` that are close enough to template ``t``."""
        enough = F.ceil(F.size(t.grams) * low - 1e-9).cast("int")

        def compare(start: Column, end: Column) -> Column:
            return let(F.array_distinct(F.slice(grams, start + 1, end - start + 1)), lambda own: let(
                F.size(F.array_intersect(own, t.grams)), lambda both: F.struct(
                    both.alias("both"), (2 * both / (F.size(own) + F.size(t.grams))).alias("dice"), (-t.order).alias("order"),
                    (-start).alias("start"), end.alias("end"), t.licence.alias("licence"))))

        def tried(hits: Column) -> Column:
            """The best run from each hit that doesn't carry on from the one before.
            The number of hits up to each end tells how close that run is."""
            first = F.filter(F.transform(hits, lambda hit, k: F.struct(hit.at.alias("at"), k.alias("k"), let(
                F.get(hits, k - 1), lambda last: last.isNull() | (last["at"] < hit["at"] - 1) | (last["place"] >= hit["place"])).alias("new"))),
                lambda hit: hit.new)
            close = lambda start: F.array_max(F.transform(
                F.slice(hits, start.k + enough, F.ceil(t["length"] * high).cast("int")), lambda end, more: F.struct(
                    (F.least(more + enough, t["length"]) / (end["at"] - start["at"] + 1 + t["length"])).alias("near"), end["at"].alias("end"))))
            return F.transform(F.filter(F.transform(first, lambda start: F.struct(start["at"].alias("start"), close(start).alias("best"))),
                                        lambda run: 2 * run.best.near >= low), lambda run: compare(run.start, run.best.end))

        hits = F.filter(F.transform(grams, lambda g, i: F.struct(i.alias("at"), F.array_position(t.grams, g).alias("place"))),
                        lambda hit: hit.place > 0)
        return F.filter(let(hits, tried), lambda r: r.dice >= least)

    def apart(found: Column) -> Column:
        """The best runs that don't overlap."""
        return F.aggregate(F.sort_array(found, asc=False), F.slice(found, 1, 0), lambda kept, r: F.when(
            F.exists(kept, lambda k: (-k.start <= r.end + 1) & (-r.start <= k.end + 1)), kept).otherwise(F.concat(kept, F.array(r))))

    def search(grams: Column) -> Column:
        near = F.filter(templates, lambda t: F.size(F.array_intersect(grams, t.grams)) >= F.size(t.grams) * low - 1e-9)
        return let(F.flatten(F.transform(near, lambda t: runs(grams, t))), apart)

    lower = F.lower(F.col("text"))
    some = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).filter(
        let(lower, lambda x: F.exists(F.array(*map(F.lit, telling)), lambda w: F.contains(x, w))))
    lines = F.transform(F.split("text", "\n"), normalised)
    found = some.select("doc_id", F.explode(let(lines, lambda by_line: F.transform(
        let(bigrams(F.flatten(by_line)), search), lambda r: F.struct(
            # The line whose words, with those of all lines before, first pass the start.
            F.aggregate(by_line, F.struct(F.lit(1).alias("line"), F.lit(0).alias("words")), lambda at, own: F.struct(
                (at.line + F.when(at.words + F.size(own) <= -r.start, 1).otherwise(0)).alias("line"),
                (at.words + F.size(own)).alias("words"))).line.alias("line"),
            r.licence.alias("licence"), r.dice.alias("dice"))))).alias("r"))
    return found.select("doc_id", "r.line", "r.licence", "r.dice")


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice and licence text in a document."""
    return licence_notices(documents(spark, sf_dir))
