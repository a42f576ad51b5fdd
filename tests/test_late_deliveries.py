"""Late deliveries across chunk boundaries, against a brute-force answer."""

from __future__ import annotations

import random

from playledger.operators import items as it
from playledger.operators import reports as rep
from playledger.sources.store import scratch_dir
from tests.pages import item, page, pages_df


def brute_force(newest: dict[int, int]) -> dict[int, tuple[int, int]]:
    out = {}
    for p, n in newest.items():
        earlier = [(m, -q) for q, m in newest.items() if q < p]
        if earlier:
            m, neg = max(earlier)
            if m > n:
                out[p] = (-neg, (m - n) * 1000)
    return out


def test_one_listener_over_many_chunks(spark):
    rng = random.Random(7)
    newest = {pid: rng.randrange(0, 50) for pid in range(1, 61)}
    rows = [
        page("hot", pid, [item(f"2025-01-01T00:00:{sec:02d}Z", f"s{pid}", ["r1"], "b1", "B", "r1", "2020")])
        for pid, sec in newest.items()
    ]
    rows.append(page("other", 100, [item("2025-01-01T00:00:59Z", "s0", ["r1"], "b1", "B", "r1", "2020")]))
    items = it.checked_items(pages_df(spark, rows))
    got = rep.late_deliveries(items, scratch_dir(spark, "late"), chunks=8)
    assert {r.page_id: (r.ahead_page_id, r.lag_ms) for r in got.collect()} == brute_force(newest)
