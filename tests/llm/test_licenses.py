"""Licence names aren't taken for others, and blocks match notices as a scan of every block finds them."""

from __future__ import annotations

import math
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import license_texts, licenses
from playledger.llm.textbatch import ALPHANUMERIC, words

STATED = {
    "Released under the BSD License": "bsd",
    "Licensed under the Eclipse Public License, Version 2.0": "epl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
    "This work is licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
    "under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "under a Creative Commons Attribution 4.0 International License": "cc-by",
    "They released it under the old driving license": "",
    "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
    "All of the rights that they had reserved": "",
}


def test_names_are_not_taken_for_others(spark):
    texts = list(STATED)
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {texts[x.doc_id]: x.labels for x in found} == STATED


@pytest.mark.parametrize("width", [30, 72, 10_000])
def test_whole_notices_are_found_however_they_wrap(spark, width):
    def commented(text: str) -> str:
        return "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(text.split()), width))

    rows = [(k, f"def f(): pass\n{commented(text)}\nsome more words") for k, (text, _) in enumerate(license_texts.NOTICES)]
    found = {x.doc_id: x.labels.split(",") for x in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    own = {k: label for k, (_, label) in enumerate(license_texts.NOTICES)}
    assert all(own[k] in x for k, x in found.items())
    assert not any(set(x) & (set(own.values()) - {own[k]}) for k, x in found.items())


def test_blocks_match_as_in_a_scan_of_all_blocks():
    draw, vocabulary = random.Random(8), [f"w{k}" for k in range(14)]
    for _ in range(150):
        notices = [(" ".join(draw.choices(vocabulary, k=draw.randint(1, 9))), f"n{k}") for k in range(3)]
        texts = [" ".join(draw.choices(vocabulary + ["x", "y"] * 6, k=draw.randint(0, 40))) for _ in range(4)]
        scanner = licenses.Scanner.of((), (), notices)
        hashes, at = words(pa.array(texts), ALPHANUMERIC)
        scanner.counts = scanner.count(hashes)
        expected = {}
        for k, text in enumerate(texts):
            for notice, label in notices:
                own, some = set(notice.split()), text.split()
                size = math.ceil(len(notice.split()) / licenses.MIN_CONTAINED)
                best = max(len(own & set(some[a : a + size])) for a in range(max(1, len(some))))
                if best >= math.ceil(licenses.MIN_CONTAINED * len(own) - 1e-9):
                    expected[k, label] = best / len(own)
        found: dict = {}
        for k, label, share in scanner.contained(hashes, at):
            found[k, label] = max(found.get((k, label), 0), share)
        assert found == pytest.approx(expected) and np.all(scanner.counts >= 0)
