"""Licence notices in texts, by the Dice coefficient over word pairs.

Texts and templates are normalised to lower-case words.  A text's units are its lines, its
paragraphs and the whole text.  With threshold t, a unit can only match a template if the numbers
of their different word pairs are within a factor of t / (2 - t), so most templates are never compared.

Notices inside a sentence or over several paragraphs are found in windows of words.  A window begins
at a word pair of the template, where enough more of its pairs follow closely, and may have any length
that the threshold allows.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices and short licences in their usual wording, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
NOT_WORDS = r"[^\p{L}\p{N}]+"
# A word and what separates it from the next one.
PIECE = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"


def neighbours(words: Column) -> Column:
    """All pairs of neighbouring words in order, each as one string."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, F.lit(1), F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))


def word_pairs(text: Column) -> Column:
    """The different pairs of neighbouring words of a normalised text, each as one string."""
    return F.array_distinct(neighbours(F.filter(F.split(F.lower(text), NOT_WORDS), lambda w: w != "")))


def earlier_places(pairs: str) -> Column:
    """For each word pair of a text, where the same pair was last (-1: nowhere)."""
    placed = F.sort_array(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))))
    before = F.zip_with(
        placed,
        F.concat(F.array(F.struct(F.lit(None).cast("string").alias("pair"), F.lit(-1).alias("at"))), placed),
        lambda own, last: F.when(own.isNotNull(), F.struct(own["at"].alias("at"), F.when(own["pair"] == last["pair"], last["at"]).otherwise(-1).alias("last"))),
    )
    return F.transform(F.sort_array(F.filter(before, lambda b: b.isNotNull())), lambda b: b["last"])


def window_starts(own: list[str], span: int, least: float) -> Column:
    """Where in ``__pairs`` a match may begin; the template has ``span`` pairs, ``own`` are the different ones.

    A window never gets worse by a shared pair right before it, so only the first of a run of shared pairs counts.
    """
    pairs, need = F.array(*map(F.lit, own)), ceil(len(own) * least - 1e-9)
    hits = F.filter(F.transform("__pairs", lambda p, i: F.when(F.array_contains(pairs, p), i)), lambda i: i.isNotNull())
    near = F.transform(
        F.array(hits),
        lambda h: F.filter(
            h,
            lambda at, k: (F.coalesce(F.get(h, k - 1), F.lit(-2)) < at - 1)
            & F.coalesce(F.get(h, k + (need - 1)) - at < int(span / least), F.lit(False)),
        ),
    )
    return F.when(F.size(F.array_intersect("__shared", pairs)) >= need, near[0])


def best_window(own: list[str], span: int, least: float, starts: Column) -> Column:
    """Coefficient, length and start of the window most like the template, the longest of equally good ones.

    One pass from each start counts the different pairs, and those shared with the template, of every window
    that begins there: a pair is new to a window if its last place lies before the start.  After a window equal
    to the template no further start is tried.
    """
    pairs = F.array(*map(F.lit, own))
    longest = int(span / least)

    def extend(state: Column, pair: Column, start: Column) -> Column:
        new = pair["last"] < start
        shared = state["shared"] + F.when(new & pair["hit"], 1).otherwise(0)
        count = state["count"] + F.when(new, 1).otherwise(0)
        length = state["length"] + 1
        window = F.struct((2 * shared / (count + len(own))).alias("dice"), length.alias("length"), start.alias("at"))
        best = F.when(pair["hit"] & (window > state["best"]), window).otherwise(state["best"])
        return F.struct(shared.alias("shared"), count.alias("count"), length.alias("length"), best.alias("best"))

    nothing = F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("length"), F.lit(-1).alias("at"))

    def widen(best: Column, start: Column, marked: Column) -> Column:
        begin = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("count"), F.lit(0).alias("length"), best.alias("best"))
        return F.aggregate(F.slice(marked, start + 1, longest), begin, lambda s, p: extend(s, p, start), lambda s: s["best"])

    marks = F.zip_with("__pairs", "__last", lambda p, last: F.struct(last.alias("last"), F.array_contains(pairs, p).alias("hit")))
    # The marks are an item of an array, so that they are computed once and not for each start.
    found = F.transform(
        F.array(marks), lambda m: F.aggregate(starts, nothing, lambda best, at: F.when(best["dice"] >= 1, best).otherwise(widen(best, at, m)))
    )
    return F.when(F.size(starts) > 0, found[0])


def anchor_words(templates: list[list[str]], least: float) -> list[str]:
    """Words of which every match holds at least one.

    A match shares at least the part ``least`` of a template's pairs.  So if more pairs than the
    rest hold one of a few words, a text without these words cannot match.  Long words come first.
    """
    chosen: set[str] = set()
    for pairs in templates:
        spare = len(pairs) - ceil(len(pairs) * least - 1e-9)
        uses = Counter(w for p in pairs for w in set(p.split(" ")))
        for word in sorted(uses, key=lambda w: (len(w) < 6, w not in chosen, -uses[w], w)):
            if sum(any(w in chosen for w in p.split(" ")) for p in pairs) > spare:
                break
            chosen.add(word)
    return sorted(chosen)


def scan_licenses(
    docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """``docs`` with ``licenses``: the matched templates' names, coefficients and texts, best first.

    Of each licence and document, the unit or window with the highest coefficient is returned, if it
    reaches ``threshold``.  NULL, empty and one-word texts match nothing; every row and column stays, and
    an existing column ``licenses`` is replaced.
    """
    spark = docs.sparkSession
    named = spark.createDataFrame(templates, "license string, body string")
    ordered = neighbours(F.filter(F.split(F.lower("body"), NOT_WORDS), lambda w: w != ""))
    bodies = named.select("license", word_pairs(F.col("body")).alias("pairs"), F.size(ordered).alias("span")).collect()
    known, spans = [(r["license"], r["pairs"]) for r in bodies], [r["span"] for r in bodies]
    least = threshold / (2 - threshold)
    anchors = anchor_words([own for _, own in known], least)

    def may_match(unit: Column) -> Column:
        return F.arrays_overlap(F.split(F.lower(unit), NOT_WORDS), F.array(*map(F.lit, anchors)))

    def matches(unit: Column) -> Column:
        pairs = unit["pairs"]
        found = []
        for name, own in known:
            count = F.size(pairs)
            fits = (count >= len(own) * least) & (count <= len(own) / least)
            dice = 2 * F.size(F.array_intersect(pairs, F.array(*map(F.lit, own)))) / (count + len(own))
            hit = F.struct(dice.alias("dice"), F.lit(name).alias("license"), F.lit(1).alias("unit"), unit["unit"].alias("passage"))
            found.append(F.when(fits & (dice >= threshold), hit))
        return F.filter(F.array(*found), lambda m: m.isNotNull())

    units = F.array_distinct(F.concat(F.split(text, r"\n"), F.split(text, r"\n\s*\n"), F.array(text)))
    likely = F.filter(units, may_match)
    paired = F.transform(likely, lambda u: F.struct(u.alias("unit"), word_pairs(u).alias("pairs")))
    words = F.transform("__pieces", lambda p: F.lower(F.regexp_replace(p, NOT_WORDS, "")))
    shared = F.array_intersect("__pairs", F.array(*map(F.lit, sorted({p for _, own in known for p in own}))))
    starts = F.array(*[window_starts(own, span, least) for (_, own), span in zip(known, spans, strict=True)])
    windows = F.array(*[best_window(own, spans[k], least, F.col("__starts")[k]) for k, (_, own) in enumerate(known)])

    def passage(window: Column, name: str) -> Column:
        inside = F.array_join(F.slice("__pieces", window["at"] + 1, window["length"] + 1), "")
        hit = F.struct(window["dice"].alias("dice"), F.lit(name).alias("license"), F.lit(0).alias("unit"), F.regexp_replace(inside, r"\s+$", "").alias("passage"))
        return F.when(window["dice"] >= threshold, hit)

    placed = F.array(*[passage(F.col("__windows")[k], name) for k, (name, _) in enumerate(known)])
    in_windows = F.filter(placed, lambda m: m.isNotNull())
    every = F.sort_array(F.concat(F.flatten(F.transform("__paired", matches)), in_windows), asc=False)
    names = F.array_distinct(F.transform("__every", lambda m: m["license"]))
    best = F.transform(names, lambda n: F.filter("__every", lambda m: m["license"] == n)[0].dropFields("unit"))
    # Each step is a column of its own, so that Spark computes it once.
    steps = docs.withColumn("__paired", F.when(may_match(F.col(text)), paired))
    steps = steps.withColumn("__pieces", F.when(F.col("__paired").isNotNull(), F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))))
    steps = steps.withColumn("__pairs", neighbours(words)).withColumn("__shared", shared).withColumn("__starts", starts)
    begun = F.exists("__starts", lambda s: F.size(s) > 0)
    steps = steps.withColumn("__last", F.when(begun, earlier_places("__pairs"))).withColumn("__windows", windows)
    scanned = steps.withColumn("__every", every).withColumn(
        "licenses", F.coalesce(best, F.array().cast("array<struct<dice:double,license:string,passage:string>>"))
    )
    return scanned.drop("__paired", "__pieces", "__pairs", "__shared", "__starts", "__last", "__windows", "__every")
