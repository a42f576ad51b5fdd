"""Charts, artist ranks and changes of habit, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from playledger.operators import flow


def _plays(spark, rows):
    """Plays from (listener, instant, song)."""
    rows = [(who, at, song, f"name of {song}", dt.date.fromisoformat(at[:10])) for who, at, song in rows]
    return spark.createDataFrame(rows, "listener_id string, played_at string, song_id string, song_name string, date date")


def test_weekly_charts(spark):
    first = [("x", "2025-01-06T10:00:00Z", "a"), ("y", "2025-01-12T23:59:59Z", "a"), ("x", "2025-01-07T10:00:00Z", "b"), ("x", "2025-01-07T11:00:00Z", "c")]
    second = [("x", "2025-01-13T00:00:00Z", "b"), ("x", "2025-01-13T00:00:00Z", "b")]
    fourth = [("x", "2025-01-27T00:00:00Z", "b"), ("x", "2025-01-28T00:00:00Z", "a"), ("x", "2025-01-29T00:00:00Z", "a")]
    charts = flow.weekly_charts(_plays(spark, first + second + fourth), size=2).drop("song_name").collect()
    weeks = [dt.date(2025, 1, 6), dt.date(2025, 1, 13), dt.date(2025, 1, 27)]
    assert {(x.week, x.position, x.song_id, x.plays, x.listeners, x.previous_position, x.weeks_on_chart) for x in charts} == {
        (weeks[0], 1, "a", 2, 2, None, 1), (weeks[0], 2, "b", 1, 1, None, 1),
        (weeks[1], 1, "b", 1, 1, 2, 2),
        (weeks[2], 1, "a", 2, 1, None, 2), (weeks[2], 2, "b", 1, 1, None, 3),
    }


def test_moves_across_midnight_but_not_across_pauses(spark):
    rows = [
        ("x", "2025-01-01T23:50:00Z", "s"), ("x", "2025-01-02T00:20:00.000Z", "t"), ("x", "2025-01-02T00:50:00.001Z", "s"),
        ("x", "2025-01-02T00:51:00Z", "u"), ("x", "2025-01-02T00:51:00Z", "u"), ("y", "2025-01-02T00:51:30Z", "s"), ("y", "2025-01-02 no time", "t"),
    ]
    credits = spark.createDataFrame([("s", "A"), ("s", "A"), ("t", "B"), ("t", "A"), ("u", "C")], "song_id string, artist_id string")
    moves = flow.artist_moves(_plays(spark, rows), credits).collect()
    assert {tuple(x) for x in moves} == {("A", "B", 1), ("A", "C", 1)}


def test_artist_ranks_solve_their_equation(spark):
    draw, names = random.Random(4), "ABCDEF"
    rows = [("x", f"2025-01-01T{k // 60:02d}:{k % 60:02d}:00Z", draw.choice(names[:5])) for k in range(200)]
    rows.append(("x", "2025-01-01T03:20:00Z", "F"))  # the last play, so nothing follows this artist
    plays = _plays(spark, rows)
    credits = spark.createDataFrame([(x, x) for x in [*names, "never played"]], "song_id string, artist_id string")
    ranks = {x.artist_id: x["rank"] for x in flow.artist_rank(plays, credits).collect()}
    moves = np.zeros((6, 6))
    for (_, _, a), (_, _, b) in zip(rows, rows[1:]):
        if a != b:
            moves[names.index(a), names.index(b)] += 1
    moves[5] = 1  # without moves, to all alike
    matrix = 0.85 * (moves / moves.sum(1, keepdims=True)).T
    expected = np.linalg.solve(np.eye(6) - matrix, np.full(6, 0.15 / 6))
    assert [ranks[x] for x in names] == pytest.approx(expected, abs=1e-8) and len(ranks) == 6
    assert sum(ranks.values()) == pytest.approx(1)
    assert flow.artist_rank(plays.limit(0), credits).collect() == []


def _cost(daily, starts):
    parts = np.split(daily, starts[1:])
    return sum(10 - (x.sum() * np.log(x.sum() / len(x)) if x.sum() else 0) for x in parts)


def test_stretches_cost_as_little_as_any():
    draw = np.random.default_rng(2)
    for _ in range(60):
        daily = draw.poisson(np.repeat(draw.choice([0, 1, 5, 30], 3), draw.integers(1, 12, 3)))
        least = [0.0]
        for end in range(1, len(daily) + 1):
            least.append(min(least[k] + _cost(daily[k:end], [0]) for k in range(end)))
        assert _cost(daily, flow.steady_stretches(daily)) == pytest.approx(least[-1])


def test_activity_shifts(spark):
    day = lambda k: dt.date(2025, 1, 1) + dt.timedelta(k)
    rows = [("x", f"{day(k)}T10:{m:02d}:00Z", "s") for k in range(40) for m in range(2 if k < 20 else 12)]
    rows += [("steady", f"{day(k)}T10:00:00Z", "s") for k in range(60)] * 2
    rows += [("gap", f"{day(k)}T10:{m:02d}:00Z", "s") for k in (0, 40) for m in range(20)]
    found = {(x.listener_id, x.from_date): (x.to_date, x.plays, x.plays_per_day) for x in flow.activity_shifts(_plays(spark, rows)).collect()}
    assert found == {
        ("x", day(0)): (day(19), 40, 2.0), ("x", day(20)): (day(39), 240, 12.0), ("steady", day(0)): (day(59), 60, 1.0),
        ("gap", day(0)): (day(0), 20, 20.0), ("gap", day(1)): (day(39), 0, 0.0), ("gap", day(40)): (day(40), 20, 20.0),
    }
