"""License notices that were put whole, cut and changed into invented texts."""

from __future__ import annotations

import time

import numpy as np

from panelrates.llm.license_scan import TEMPLATES, align, scan_licenses, winnow

FILLER = "words that have nothing to do with it "


def found_in(spark, *texts):
    rows = [(k, t) for k, t in enumerate(texts)]
    return {r["doc_id"]: r["notices"] for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}


def test_every_template_is_found_where_it_stands(spark):
    found = found_in(spark, *[f"É {FILLER}{text} {FILLER}" for _, text in TEMPLATES])
    for k, (name, text) in enumerate(TEMPLATES):
        (notice,) = found[k]
        assert (notice["license"], notice["coverage"]) == (name, 1.0)
        assert notice["start"] == 2 + len(FILLER) and text.startswith(notice["text"])


def test_changed_notices_and_texts_without_any(spark):
    mit = TEMPLATES[4][1]
    changed = mit.replace("free of charge", "at no cost").replace("merge, publish, ", "").replace("Software is", "good Software is").upper()
    found = found_in(
        spark, FILLER + changed, mit[: len(mit) // 3], "under the License", None, "", FILLER * 3000,
        f"{TEMPLATES[0][1]} {FILLER} {TEMPLATES[2][1]} {FILLER} {TEMPLATES[0][1]}",
    )
    assert [n["license"] for n in found[0]] == ["MIT"] and 0.9 < found[0][0]["coverage"] < 1
    assert all(found[k] == [] for k in (1, 2, 3, 4, 5))
    assert [n["license"] for n in found[6]] == ["Apache-2.0", "MIT", "Apache-2.0"]


def test_licenses_are_told_from_their_neighbours(spark):
    whole = {name: text for name, text in TEMPLATES if name.startswith("BSD")}
    found = found_in(
        spark, "Licensed under CC BY-ND 4.0.", "This work is licensed under the GNU Affero General Public License, version 3.",
        whole["BSD-2-Clause"], whole["BSD-3-Clause"], "Licensed under CC BY 3.0.", "Licensed under CC BY 4.0.",
    )
    names = ["CC-BY-ND-4.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-3.0", "CC-BY-4.0"]
    assert [[n["license"] for n in found[k]] for k in range(6)] == [[name] for name in names]


def test_names_and_versions_count_exactly(spark):
    texts = {
        "Licensed under the Apache License, Version 1.1.": ["Apache-1.1"],
        "Licensed under the Apache License, Version 3.0.": [],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 1.": ["GPL-1.0"],
        "This work is licensed under the GNU General Public License, version 2.1.": [],
        "This work is licensed under the GNU General Public License, version 3.0, as it is.": ["GPL-3.0"],
        "This work is licensed under the GNU Library General Public License, version 2.": [],
        "This work is licensed under the GNU Free Documentation License, version 1.3.": ["GFDL-1.3"],
        "This work is licensed under a Creative Commons Attribution 2.0 Unported License.": [],
    }
    found = found_in(spark, *texts)
    assert [[n["license"] for n in found[k]] for k in range(len(texts))] == list(texts.values())


def test_every_repeated_notice_counts(spark):
    line = "Released under the MIT License.\n"
    found = found_in(spark, line * 2, line * 7, TEMPLATES[4][1] * 3)
    assert [len(found[k]) for k in range(3)] == [2, 7, 3] and {n["license"] for k in range(3) for n in found[k]} == {"MIT"}


def test_much_text_like_licenses(spark):
    phrase = " ".join(TEMPLATES[4][1].split()[:13]) + " "
    began = time.monotonic()
    found = found_in(spark, phrase * 10_000, TEMPLATES[1][1] * 300)
    assert time.monotonic() - began < 60 and found[0] == [] and len(found[1]) == 300


def test_winnowing_keeps_one_of_every_window():
    hashes = np.random.default_rng(2).integers(0, 50, 200).astype(np.uint64)
    chosen = set(winnow(hashes, 4))
    assert all(chosen & set(range(k, k + 4)) for k in range(197))


def test_alignment_counts_matched_words():
    template = np.arange(10, dtype=np.uint64)
    words = np.array([50, 0, 1, 2, 99, 4, 5, 6, 7, 98, 8, 9, 60], np.uint64)
    assert align(template, words, 1)[1:] == (9, 1, 12)
