"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["play_pages", "landed_lines", "stored_plays", "stored_albums", "stored_artists",
          "stored_song_artists", "listener_cursors"]


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def same_rows(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, drows = duck_rows(tables_dir, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    s = Counter(tuple(norm(v) for v in r) for r in srows)
    d = Counter(tuple(norm(v) for v in r) for r in drows)
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} duckdb {cols}"
    if s == d:
        return True, f"{len(srows)} rows"
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return False, f"spark {len(srows)} vs duckdb {len(drows)} rows; only spark {only_s}; only duckdb {only_d}"
