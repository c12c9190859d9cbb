"""Find license notices in documents.

Each template is cut into word 3-grams, and of every few in a row the one with
the smallest hash is kept (winnowing).  An index from these fingerprints to
templates names the candidates of a document.  A candidate is then aligned with
the document word by word, in a band around the diagonal that the shared
fingerprints lie on, so changed, missing or added words are tolerated, but not
in the name and version of the license.  What is reported is the share of the
template's words that were matched, and where.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrates.llm import words as W

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT "
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
    "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
    "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# License notices as their licenses prescribe or commonly abbreviate them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to "
        "in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
        "KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", f"{_BSD} {_BSD_DISCLAIMER}"),
    (
        "BSD-3-Clause",
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        f"derived from this software without specific prior written permission. {_BSD_DISCLAIMER}",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("GPL-1.0", "This work is licensed under the GNU General Public License, version 1."),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    *[
        (
            f"GFDL-{version}",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
            f"Version {version} or any later version published by the Free Software Foundation",
        )
        for version in ("1.2", "1.3")
    ],
    *[(f"GFDL-{version}", f"This work is licensed under the GNU Free Documentation License, version {version}.") for version in ("1.2", "1.3")],
    *[
        (f"EPL-{version}", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{version}")
        for version in ("1.0", "2.0")
    ],
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    *[
        (f"CC-{kind}-{version}", text)
        for kind, name in CREATIVE_COMMONS.items()
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
        for text in (
            f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
            f"Licensed under CC {kind} {version}.",
        )
    ],
]
# How each family of licenses is named in its notices, before its version. Templates without a name are told by their wording.
NAMES = {
    "Apache": "Apache License", "GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License",
    "AGPL": "GNU Affero General Public License", "GFDL": "GNU Free Documentation License", "MPL": "Mozilla Public License",
    "EPL": "Eclipse Public License", "MIT": "MIT License",
} | {f"CC-{kind}": f"(?:Creative Commons {name}|CC {kind})" for kind, name in CREATIVE_COMMONS.items()}
GRAM, WINDOW = 3, 2
BAND = 12  # words that may be added or missing on the way through a template, of short ones a fifth
LEAST_HITS = 5  # a notice shares one in so many of its template's fingerprints at least
SLICE_BYTES = 4 << 20


@dataclass
class Index:
    """Fingerprints of all templates and where they stand."""

    names: list[str]
    words: list[np.ndarray]
    prints: np.ndarray
    places: dict[int, list[tuple[int, int]]]
    sizes: list[int]  # fingerprints of each template
    named: list[bool]  # whether each template names its license

    @classmethod
    def of(cls, templates: list[tuple[str, str]]) -> Index:
        found = W.find_words(pa.array([text for _, text in templates], pa.string()))
        grams, first = W.ngrams(found, GRAM)
        places, sizes = defaultdict(list), []
        for k in range(len(templates)):
            own = grams[first[k] : first[k + 1]]
            chosen = winnow(own)
            sizes.append(len(chosen))
            for at in chosen:
                places[int(own[at])].append((k, at))
        words = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        return cls([name for name, _ in templates], words, np.array(sorted(places), np.uint64), dict(places), sizes, [right_name(name, text) for name, text in templates])


def right_name(license: str, text: str) -> bool:
    """Whether a text names the license, and its version if it has one, exactly."""
    family, _, version = (license, "", "") if license in NAMES else license.rpartition("-")
    if family not in NAMES:
        return False
    name = re.sub("[ -]", r"\\W+", NAMES[family])
    if not version:
        return re.search(rf"\b{name}\b", text, re.I) is not None
    number = re.escape(version.removesuffix(".0")) + (r"(?:\.0)?" if version.endswith(".0") else "")
    # Between the two stand at most the words "as published by the Free Software Foundation, either version".
    return re.search(rf"\b{name}\b[^\d]{{0,90}}{number}(?!\.?\d)", text, re.I) is not None


def winnow(hashes: np.ndarray, window: int = WINDOW) -> list[int]:
    """Places of the smallest of every few hashes in a row, the last of equal ones."""
    chosen = []
    for start in range(max(1, len(hashes) - window + 1)) if len(hashes) else []:
        part = hashes[start : start + window]
        at = start + len(part) - 1 - int(np.argmin(part[::-1]))
        if not chosen or chosen[-1] != at:
            chosen.append(at)
    return chosen


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int, int]:
    """Best local alignment near the diagonal ``word = template place + shift``.

    Returns the score, the matched words, and the first and one past the last
    document word.  A match scores 2, a changed, missing or added word -1.
    """
    width = 2 * band + 1
    nothing = (0, 0, 0, 0)
    row = [nothing] * width
    best = nothing
    for i, word in enumerate(template):
        new = [nothing] * width
        for b in range(width):
            j = i + shift + b - band
            if not 0 <= j < len(words):
                continue
            same = bool(word == words[j])
            score, matched, start, _ = row[b]
            options = [(score + (2 if same else -1), matched + same, start if score else j, j + 1)]
            if b + 1 < width:
                up = row[b + 1]
                options.append((up[0] - 1, *up[1:]))
            if b:
                left = new[b - 1]
                options.append((left[0] - 1, *left[1:]))
            top = max(options, key=lambda o: o[0])
            if top[0] > 0:
                new[b] = top
                best = max(best, top, key=lambda o: o[0])
        row = new
    return best


def _notices(index: Index, words: np.ndarray, grams: np.ndarray, hits: np.ndarray, least: float, named) -> list[tuple[str, float, int, int]]:
    """License, coverage and word span of the notices of one document, the best where several overlap."""
    diagonals = defaultdict(int)
    for at in hits:
        for template, place in index.places[int(grams[at])]:
            diagonals[template, int(at) - place] += 1
    found, tried = [], set()
    for template, shift in sorted(diagonals, key=lambda d: (-diagonals[d], d)):
        band = min(BAND, len(index.words[template]) // 5)
        # Hits of one occurrence lie on diagonals close to each other.
        if any((template, near) in tried for near in range(shift - band // 2, shift + band // 2 + 1)):
            continue
        near_hits = sum(diagonals.get((template, near), 0) for near in range(shift - band, shift + band + 1))
        if near_hits * LEAST_HITS < index.sizes[template]:
            continue
        tried.add((template, shift))
        score, matched, start, stop = align(index.words[template], words, shift, band)
        coverage = matched / len(index.words[template])
        if coverage >= least and (not index.named[template] or named(index.names[template], start, stop)):
            found.append((matched, coverage, index.names[template], start, stop))
    chosen: list[tuple] = []
    for notice in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
        if all(notice[4] <= c[3] or notice[3] >= c[4] for c in chosen):
            chosen.append(notice)
    return [(name, coverage, start, stop) for _, coverage, name, start, stop in sorted(chosen, key=lambda c: c[3])]


NOTICES = "array<struct<license:string,coverage:double,start:bigint,stop:bigint,text:string>>"


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_coverage: float = 0.8,
) -> DataFrame:
    """``id, notices`` of every row.

    A notice has its license, the share of the template's words found in order,
    the characters from ``start`` up to ``stop`` that it spans, and their text.
    Of templates that match at one place the one with most matched words
    counts.  A text without notices, a missing and an empty one have an empty list.
    """
    held = docs.sparkSession.sparkContext.broadcast(Index.of(templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: Index = held.value
        for batch in batches:
            for part in W.slices(batch, "text", SLICE_BYTES):
                found = W.find_words(part.column("text"))
                grams, first = W.ngrams(found, GRAM)
                raw, offsets = W.text_bytes(part.column("text"))
                hits = np.flatnonzero(np.isin(grams, index.prints))
                owner = np.searchsorted(first, hits, side="right") - 1
                notices: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for k in np.unique(owner):
                    a, b = found.first[k], found.first[k + 1]
                    own = hits[owner == k] - first[k]
                    page = raw[offsets[k] : offsets[k + 1]]

                    def named(license: str, start: int, stop: int) -> bool:
                        # A version may go on after the words that matched.
                        begin, end = found.starts[a + start] - offsets[k], found.ends[a + stop - 1] - offsets[k] + 4
                        return right_name(license, page[begin:end].tobytes().decode(errors="ignore"))

                    for name, coverage, start, stop in _notices(index, found.hashes[a:b], grams[first[k] : first[k + 1]], own, least_coverage, named):
                        begin, end = found.starts[a + start] - offsets[k], found.ends[a + stop - 1] - offsets[k]
                        text = page[begin:end].tobytes().decode()
                        at = len(page[:begin].tobytes().decode())
                        notices[k].append({"license": name, "coverage": coverage, "start": at, "stop": at + len(text), "text": text})
                yield pa.record_batch([part.column("id"), pa.array(notices, NOTICE_TYPE)], ["id", "notices"])

    kind = docs.schema[id_column].dataType.simpleString()
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(scan, f"id {kind}, notices {NOTICES}").withColumnRenamed("id", id_column)


NOTICE_TYPE = pa.list_(
    pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("stop", pa.int64()), ("text", pa.string())])
)
