"""Near copies in awkward collections: large ids, texts that are nearly similar enough, and one text with many copies."""

from __future__ import annotations

import random

import numpy as np
import pytest

from playledger.llm import near_copies


def _changed(words: list[str], changes: int, seed: int) -> str:
    """The words with single ones replaced, far apart from each other, so each replaces five sequences."""
    out, step = list(words), len(words) // changes
    for k in range(changes):
        out[k * step + random.Random(seed * 1000 + k).randrange(max(1, step - 5))] = f"new{seed}x{k}"
    return " ".join(out)


@pytest.fixture(scope="module")
def base():
    return [f"w{random.Random(9 + k).randrange(10**6)}" for k in range(400)]


def test_ids_may_be_as_large_as_they_can(spark, base):
    text, top = " ".join(base), 2**63 - 1
    rows = [(top - k, text + f" end{k}") for k in range(6)] + [(-(2**63), "some other words that link with nothing"), (5, None)]
    found = {x.doc_id: x.component_id for x in near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: top - 5 if k > 5 else k for k, _ in rows}


def test_texts_with_a_common_part_are_not_compared(spark, base, monkeypatch):
    compared, similar = [], near_copies._similar
    monkeypatch.setattr(near_copies, "_similar", lambda pairs, docs: compared.append(pairs.count()) or similar(pairs, docs))
    rows = [(k, " ".join(base[:300] + [f"own{k}x{i}" for i in range(100)])) for k in range(400)]  # three quarters are the same
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(x.component_id == x.doc_id for x in found) and sum(compared) < 400  # of 79,800 pairs


def test_a_text_with_many_near_copies(spark, base):
    rows = [(k, _changed(base, 2, k)) for k in range(1000)]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.component_id for x in found} == {0}


def test_common_elements_are_found_in_files(spark):
    some = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 5000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    common = near_copies.CommonElements(spark.createDataFrame([(int(x),) for x in some[:3000]], "element long"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(common.files) > 1 and common.among(some.view(np.uint64)).tolist() == [True] * 3000 + [False] * 2000
    assert not near_copies.CommonElements(spark.createDataFrame([], "element long")).among(some.view(np.uint64)).any()
