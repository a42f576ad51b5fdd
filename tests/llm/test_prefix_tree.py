"""The tree of conversations against a plain version that holds every beginning as a tuple."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm.ordered import in_order, scan
from playledger.llm.prefix_tree import conversation_tree, ordered_turns, prefix_tree, rank_list, with_shared_beginnings


def _plain(rows: list[tuple]) -> set[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [x[2:] for x in sorted(some)] for conv, some in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        n = zlib.crc32(str(conv).encode()) % 6
        whole = (*own.get(conv - conv % 100, [])[:n], *own[conv][n:])
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
        ends[whole].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, some in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(some) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node: hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
    return {
        (some[0], len(node), members[node[:-1]][0] if node else None, len(some), children[node], leaves[node], saved[node], digest(node)) for node, some in members.items()
    }


@pytest.mark.parametrize("short", [1 << 15, 20])
def test_tree_of_made_up_conversations(spark, short):
    draw = random.Random(4)  # made-up turns
    rows = [(conv, turn, draw.choice(["user", None, ""]), draw.choice(["yes", "no", "é", None])) for conv in draw.sample(range(400), 150) for turn in range(draw.randint(1, 7))]
    rows += [(7, None, "system", "first"), (7, 1, "user", "again"), (7, 1, "user", "again")] + [(100, k, "user", "on") for k in range(200)]
    table = spark.createDataFrame([(*x, "own") for x in rows], "conv_id long, turn long, role string, text string, depth string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", short > 20)  # else all rows fit one partition
    found = [tuple(x) for x in prefix_tree(with_shared_beginnings(ordered_turns(table)), short).collect()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(found)) and set(found) == _plain(rows)


def test_tree_of_a_whole_table(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = [(x.conv_id, x.turn, x.role, x.text) for x in spark.read.parquet(f"{folder}/conversations.parquet").collect()]
        assert {tuple(x) for x in conversation_tree(spark, folder).collect()} == _plain(rows)


def test_tree_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(with_shared_beginnings(ordered_turns(none))).count() == 0


def test_long_lists_are_ranked(spark):
    order = random.Random(1).sample(range(500), 500)
    arcs = [(k, 3, later, 3 if later is not None else None) for k, later in zip(order, [*order[1:], None])]
    found = rank_list(spark.createDataFrame(arcs, "conv_id long, step long, next_id long, next_step long"), 10).collect()
    assert [x.conv_id for x in sorted(found, key=lambda x: x.position)] == order and {x.position for x in found} == set(range(500))


def test_totals_run_across_partitions(spark):
    draw = np.random.default_rng(1)
    rows = sorted(zip(np.repeat([1, 2, 3, 4], [5, 900, 1, 94]).tolist(), range(1000), draw.integers(-(2**62), 2**62, 1000).tolist()))
    table = in_order(spark.createDataFrame(rows, "g long, k long, x long"), ["g", "k"], ["g", "k", "x"], 7)
    names = ["g", "k", "place", "total", "last", "previous"]
    make = lambda batch, run: pa.RecordBatch.from_arrays([batch["g"], batch["k"], *map(pa.array, (run.place, run.totals[0], run.last.astype(np.int64), run.previous))], names)
    found = scan(table, ["g"], make, ", ".join(f"{k} long" for k in names), "k", lambda batch: [batch["x"].to_numpy()]).drop("partition")
    found = found.limit(0).union(found).collect()  # tables that are put together number their tasks anew
    assert table.rdd.getNumPartitions() > 1
    plain, before = [], defaultdict(list)
    for i, (g, k, x) in enumerate(rows):
        plain.append((g, k, len(before[g]), (sum(before[g]) + 2**63) % 2**64 - 2**63, int(i == 999 or rows[i + 1][0] != g), k - 1 if k else 0))
        before[g].append(x)
    assert sorted(map(tuple, found)) == plain
