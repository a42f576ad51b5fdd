"""Every job with a SQL statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from playledger import jobs
from playledger.operators import statements
from tests.compare import same_rows

NAMES = sorted(statements.ALL)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    ok, detail = same_rows(df, tables_dir, statements.ALL[name])
    assert ok, f"{name} on {folder}: {detail}"
