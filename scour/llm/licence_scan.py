"""Licence notices and licence texts, by similarity to templates.

Every line of a text, the text as a whole, and word windows that slide over it across line
ends are normalised to lower-case words and compared with each template by the Dice
coefficient of their sets of word bigrams. A pair is compared only if the two sets can reach
the coefficient wanted.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.llm.columns import let

RESERVED = "All rights reserved"
# Words that occur in most English texts.
COMMON = frozenset("a all an and any are as at be by for from if in is it may not of on or that the this to under use "
                   "with you your".split())

_MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction")
_BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
              "provided that the following conditions are met")
_GPL_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
              "General Public License as published by the Free Software Foundation, either version 3 of the License")

# Notices that name a licence, in their common wording, and the texts of licences that are usually given
# in full. The long licences end with the notice to be used, by which their full texts are found, or have
# their title here.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License."],
    "MIT": [
        "Released under the MIT License", "This project is licensed under the MIT License", _MIT_GRANT,
        _MIT_GRANT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY "
        "KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
        "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License", _BSD_GRANT,
        _BSD_GRANT + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
        "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED "
        "BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
        "EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, "
        "OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
        "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, "
        "STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
        "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3", _GPL_GRANT,
        _GPL_GRANT + ", or (at your option) any later version. This program is distributed in the hope that it will be "
        "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU General Public License for more details."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 "
                  "International License", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    RESERVED: ["All rights reserved"],
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Word bigrams in order; a single word is its own, no word gives none."""
    return let(words, lambda w: F.when(F.size(w) < 2, w).otherwise(F.zip_with(
        F.slice(w, F.lit(1), F.size(w) - 1), F.slice(w, F.lit(2), F.size(w) - 1), lambda a, b: F.concat(a, F.lit(" "), b))))


def _telling_words(pairs: list[str], least: float) -> set[str]:
    """Words of which every text that reaches ``least`` with a template has at least one.

    Such a text shares at least least / (2 - least) of the template's bigrams. The words
    returned are in more bigrams than may be missing."""
    missing = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9)
    rest, chosen = set(pairs), set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (w in COMMON, -len(w), w)):
        if len(pairs) - len(rest) > missing:
            break
        chosen.add(word)
        rest = {p for p in rest if word not in p.split()}
    return chosen


def find_licences(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Add licences, an array of (line, licence, dice), to every row: the places that reach
    ``least`` with a template. Lines are counted from 1, a place that runs over several
    having the number of its first; 0 stands for the whole text. A null text has none.

    Places are lines, the whole text, and windows as long as a template that begin with one
    of its bigrams. Of places that overlap, the most similar counts, of equal ones the whole
    text before a line and a line before a window, then the last licence by name.

    With b bigrams, only sets of b * least / (2 - least) to b * (2 - least) / least can reach
    ``least``, and they share the lower number at least. Texts without any word that this
    takes are not split into words."""
    rows = [(name, t) for name, texts in sorted(templates.items()) for t in texts]
    found = docs.sparkSession.createDataFrame(rows, "licence string, text string").select(
        "licence", _pairs(_words(F.col("text"))).alias("pairs")).collect()
    known = [{"licence": r.licence, "length": len(r.pairs), "pairs": list(dict.fromkeys(r.pairs))} for r in found if r.pairs]
    telling = sorted(set().union(*(_telling_words(t["pairs"], least) for t in known)))
    low, high = least / (2 - least) - 1e-9, (2 - least) / least + 1e-9
    patterns = F.from_json(F.lit(json.dumps(known)), "array<struct<licence:string,length:int,pairs:array<string>>>")
    place = "array<struct<dice:double,kind:int,licence:string,line:int,start:int,end:int>>"

    def match(b: Column, t: Column, kind: int, line: Column, start: Column, end: Column) -> Column:
        dice = 2 * F.size(F.array_intersect(b, t["pairs"])) / (F.size(b) + F.size(t["pairs"]))
        return F.struct(dice.alias("dice"), F.lit(kind).alias("kind"), t["licence"].alias("licence"),
                        line.alias("line"), start.alias("start"), end.alias("end"))

    def whole(words: Column, known: Column, kind: int, line: Column, start: Column) -> Column:
        """Best match of all of ``words``, as an array of one or none."""
        return let(F.array_distinct(_pairs(words)), lambda b: F.filter(F.array(F.array_max(F.transform(
            F.filter(known, lambda t: F.size(b).between(F.size(t["pairs"]) * low, F.size(t["pairs"]) * high)),
            lambda t: match(b, t, kind, line, start, start + F.size(words))))), lambda m: m["dice"] >= least))

    def windows(pairs: Column, all_lines: Column, t: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda i: F.array_contains(t["pairs"], F.get(pairs, i - 1)))
        return F.filter(F.transform(starts, lambda i: let(
            F.array_distinct(F.slice(pairs, i, t["length"])),
            lambda b: match(b, t, 0, F.get(all_lines, i - 1), i - 1, i + t["length"]))), lambda m: m["dice"] >= least)

    def places(lines: Column, known: Column) -> Column:
        """All matches in the words of each line."""
        numbers = F.flatten(F.transform(lines, lambda x, i: F.array_repeat(i + 1, F.size(x))))
        return let(F.flatten(lines), lambda words: let(numbers, lambda all_lines: let(_pairs(words), lambda pairs: F.concat(
            whole(words, known, 2, F.lit(0), F.lit(0)),
            F.when(F.size(lines) > 1, F.flatten(F.transform(lines, lambda x, i: whole(
                x, known, 1, i + 1, F.array_position(all_lines, i + 1).cast("int") - 1)))).otherwise(F.array().cast(place)),
            let(F.array_distinct(pairs), lambda b: F.flatten(F.transform(
                F.filter(known, lambda t: F.size(F.array_intersect(b, t["pairs"])) >= F.size(t["pairs"]) * low),
                lambda t: windows(pairs, all_lines, t))))))))

    def apart(matches: Column) -> Column:
        """The best of each set of matches that overlap."""
        return F.aggregate(F.reverse(F.array_sort(matches)), F.array().cast(place), lambda kept, m: F.when(
            F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m))))

    lines = F.transform(F.split("text", "\n"), _words)
    matched = F.when(F.lower("text").rlike(r"(?<![\p{L}\p{N}])(?:" + "|".join(telling) + r")(?![\p{L}\p{N}])"),
                     let(lines, lambda x: let(patterns, lambda known: apart(places(x, known)))))
    return docs.withColumn("licences", F.array_sort(F.transform(
        F.coalesce(matched, F.array().cast(place)), lambda m: F.struct(m["line"].alias("line"), m["licence"].alias("licence"),
                                                                       m["dice"].alias("dice")))))


def licence_report(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Per row: doc_id, licence and dice of the best match (null if none; reserved rights only
    where no licence is found), n_notices (places that match), lines (their numbers)."""
    found = find_licences(docs.select("doc_id", "text"), templates, least)
    top = F.array_max(F.transform("licences", lambda m: F.struct(
        (m["licence"] != RESERVED).alias("named"), m["dice"].alias("dice"), m["licence"].alias("licence"))))
    return found.select("doc_id", top["licence"].alias("licence"), top["dice"].alias("dice"),
                        F.size("licences").cast("long").alias("n_notices"),
                        F.transform("licences", lambda m: m["line"]).alias("lines"))
