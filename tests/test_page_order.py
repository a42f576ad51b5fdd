"""Pages whose items are not newest first, on made-up timestamps."""

from __future__ import annotations

from playledger.operators import reports
from tests.pages import page, pages_df


def test_pages_that_are_not_newest_first(spark):
    late, early, whole = "2022-04-09T02:00:00.000Z", "2022-04-09T01:00:00.000Z", "2022-04-09T02:00:00Z"
    times = {
        1: [late, early], 2: [early, late], 3: [early, "no time", None, late], 4: [late, whole],
        5: ["no time", early, late, whole, early], 6: [late], 7: [], 8: None,
    }
    rows = [page("u1", k, x and [{"played_at": t, "track": None} for t in x]) for k, x in times.items()]
    found = {x.page_id: (x.first_at, x.newest_at) for x in reports.unordered_pages(pages_df(spark, rows + rows[:2])).collect()}
    assert found == {2: (early, late), 3: (early, late), 5: (early, whole)}
