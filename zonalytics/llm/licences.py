"""Finding licence notices in documents by aligning them with templates."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalytics.llm.words import words_of
from zonalytics.sources.tables import read_table

COVERAGE = 0.8
#: Templates above this many words are aligned once around their deciding words.
LONG = 40
MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: Usual notices and texts of public licences, each with the words that decide which licence it is.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Released under the Apache License 2.0", "Apache License 2.0"),
    ("MIT", "Released under the MIT License", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "granted, free of charge, to any person"),
    ("MIT", MIT_TEXT, "granted, free of charge, to any person"),
    ("ISC", ISC_TEXT, "for any purpose with or without fee"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3", "GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2", "GNU General Public License, version 2"),
    ("GPL-3.0", "under the terms of the GNU General Public License version 3", "GNU General Public License version 3"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2", "GNU General Public License version 2"),
    ("LGPL-2.1", "under the terms of the GNU Lesser General Public License version 2.1", "GNU Lesser General Public License version 2.1"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License version 3", "GNU Lesser General Public License version 3"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted", "in source and binary forms"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0", "CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", "CC BY-NC 4.0"),
)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, sorted by the first number, whose second numbers rise."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [place], [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def aligned(text: Sequence[bytes], template: Sequence[bytes]) -> list[tuple[int, int]]:
    """Patience alignment: places of equal words, (in text, in template), rising in both.

    Equal words at both ends are matched first; then words that occur once on either side
    anchor the rest, and the gaps between anchors are aligned in the same way.
    """
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {w: n for n, w in enumerate(text[a:b], a) if here[w] == 1}
        anchors = _rising([(n, place[w]) for n, w in enumerate(template[c:d], c) if there[w] == 1 and w in place])
        for there_at, here_at in anchors:
            found.append((here_at, there_at))
            gaps.append((a, here_at, c, there_at))
            a, c = here_at + 1, there_at + 1
        if anchors:
            gaps.append((a, b, c, d))
    return sorted(found)


class Notices:
    """Templates with the words that decide which licence each is.

    Hyphens part words, so ``CC BY-SA`` doesn't hold the deciding words ``CC BY 4.0``.
    """

    def __init__(self, notices: Sequence[tuple[str, str, str]]) -> None:
        self.templates = [(name, words_of(text), words_of(decides)) for name, text, decides in notices]
        # The longest deciding word tells where to look.
        self.telling = [max(decides, key=len) for _, _, decides in self.templates]
        self.any = set(self.telling)

    @staticmethod
    def _decided(words: list[bytes], decides: list[bytes], telling: bytes, places: list[int]) -> list[int]:
        """Where the deciding words stand next to each other, and no further digit makes it another version."""
        offset = decides.index(telling)
        starts = [n - offset for n in places if n >= offset and words[n - offset : n - offset + len(decides)] == decides]
        ends = [(n, words[n + len(decides) : n + len(decides) + 1]) for n in starts]
        return [n for n, after in ends if not (decides[-1].isdigit() and after and after[0].isdigit() and after[0] != b"0")]

    def found(self, text: str, coverage: float) -> list[tuple[str, float, int, int]]:
        """Best match of each licence: name, coverage, first word and number of words.

        Where matches overlap, the one with most words found stays, then the one with the
        shortest template.
        """
        data = text.encode("utf-8", "surrogatepass").lower()
        if not any(w in data for w in self.any):
            return []
        words = words_of(text)
        places: dict[bytes, list[int]] = {}
        for n, w in enumerate(words):
            if w in self.any:
                places.setdefault(w, []).append(n)
        matches = []
        for (name, template, decides), telling in zip(self.templates, self.telling):
            at = self._decided(words, decides, telling, places.get(telling, []))
            found = self._matches(words, template, decides, at, coverage)
            matches += [(-count, len(template), size, start, name) for count, start, size in found]
        taken, best = bytearray(len(words)), {}
        for count, length, size, start, name in sorted(matches):
            if not any(taken[start : start + size]):
                taken[start : start + size] = b"\1" * size
                match = (count / length, start, size)
                best[name] = min(match, best.get(name, match))
        return [(name, -share, start, size) for name, (share, start, size) in best.items()]

    @staticmethod
    def _matches(
        words: list[bytes], template: list[bytes], decides: list[bytes], places: list[int], coverage: float
    ) -> set[tuple[int, int, int]]:
        """Stretches that cover the template: words found, first word and number of words.

        Every stretch from a template word at or before the deciding words to one at or after
        them is aligned, if it has enough template words. It is at most a quarter longer than
        the template, or common words would add up. Of a long template, only the widest is.
        """
        width, least = len(template) * 5 // 4 + 1, max(1, ceil(coverage * len(template) - 1e-9))
        wanted, size = set(template), len(decides)
        before = next(n for n in range(len(template)) if template[n : n + size] == decides)
        found, seen = set(), {}
        for n in places:
            if len(template) > LONG:
                slack = (width - len(template)) // 2
                stretches = [(max(0, n - before - slack), min(len(words), n - before + len(template) + slack))]
            else:
                starts = [m for m in range(max(0, n + size - width), n + 1) if words[m] in wanted]
                ends = [m + 1 for m in range(n + size - 1, min(len(words), n + width)) if words[m] in wanted]
                stretches = [(a, b) for a in starts for b in ends if least <= b - a <= width]
            for start, end in stretches:
                stretch = tuple(words[start:end])
                if stretch not in seen:
                    seen[stretch] = aligned(stretch, template)
                match = seen[stretch]
                if len(match) >= least and start + match[0][0] <= n and start + match[-1][0] >= n + size - 1:
                    found.add((len(match), start + match[0][0], match[-1][0] - match[0][0] + 1))
        return found


def licence_notices(
    docs: DataFrame,
    notices: Sequence[tuple[str, str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
    coverage: float = COVERAGE,
) -> DataFrame:
    """Licences whose notice or text a document holds, one row per document and licence.

    ``notices`` are (licence, template, deciding words). The deciding words, such as name and
    version, must stand in the text exactly; the share ``coverage`` of the template is enough.

    Columns: ``id_col``, ``licence``, ``coverage`` (share of the template's words found, in
    order), ``first_word`` and ``n_words``. Whole texts are searched; case and ASCII
    punctuation don't count. Of equal matches the first counts. Null and empty texts have no
    row; repeated rows are each reported.
    """
    known = Notices(notices)
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(n, *m) for n, text in enumerate(batch.column(1)) for m in known.found(text.as_py() or "", coverage)]
            if out:
                row, *rest = map(pa.array, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), *rest], names=["id", "licence", "coverage", "first_word", "n_words"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, licence string, coverage double, first_word long, n_words long"
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read_table(spark, data_dir, "documents", ("doc_id", "text")))
