"""The idempotent batch load into the append-only store.

Protocol, per batch id:

1. Parse, cursor-filter (optional), explode and validate the pages; stage the items.
2. Quarantine every invalid item whole (and every unparseable line) into rejects.
3. If no item is valid, stop: nothing is loaded, backed up or advanced.
4. Project and deduplicate the four tables (first in payload order), anti-join
   each against the store as it was before this batch, conform to the stored
   types, number new bridge rows, and stage the new rows.
5. Append artists, albums, plays (partitioned by date), then song_artists.
6. Write CSV backups of the deduplicated batch tables, then audit rows.
7. Append cursor rows, then mark the batch as committed.

A committed batch writes nothing when it runs again. Until then, every write goes to
the batch's own folder and every read of the store leaves that folder out: a load
that stopped half-way converges on rerun, and a replayed micro-batch adds nothing twice.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.instants import LOG_ZONE
from playledger.operators import cursors as cur
from playledger.operators import incremental as inc
from playledger.operators import items as it
from playledger.operators.dedup import ALBUM_KEY, ARTIST_KEY, PAIR_KEY, PLAY_KEY
from playledger.plans.batch import Batch
from playledger.schemas import ALL_TABLES, DATA_TABLES, LOAD_AUDIT
from playledger.sources.backup import write_backups
from playledger.sources import fs
from playledger.sources.store import Store

KEYS = {"plays": PLAY_KEY, "albums": ALBUM_KEY, "artists": ARTIST_KEY, "song_artists": PAIR_KEY}
AUDIT_COLUMNS = ["table_name", "rows_in", "rows_duplicate", "rows_existing", "rows_inserted"]


class StopAfter(Exception):
    """Raised on purpose to stop a load after one table append (recovery drills)."""


def log_stamp(ts: dt.datetime) -> str:
    """The load-log time format: Sao Paulo time, day first, microseconds after a colon."""
    aware = ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(ZoneInfo(LOG_ZONE)).strftime("%d-%m-%Y %H:%M:%S:%f")


def conform(df: DataFrame, table: str, inserted_at: dt.datetime | None = None) -> DataFrame:
    """Cast to the stored types and column order; date_time_inserted stays null unless given."""
    spec = ALL_TABLES[table]
    if "date_time_inserted" in spec.columns:
        stamp = F.lit(inserted_at).cast("timestamp_ntz") if inserted_at else F.lit(None).cast("timestamp_ntz")
        df = df.withColumn("date_time_inserted", stamp)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def current_bounds(store: Store, batch_id: str, offset_ms: int = 0, whole_seconds: bool = False) -> DataFrame:
    log = store.read("cursors", exclude_batch=batch_id)
    return cur.cursor_bounds(cur.current_cursors(log), offset_ms, whole_seconds)


def rejects_of(batch: Batch, batch_id: str, broken: DataFrame | None = None) -> DataFrame:
    """Rows for the rejects table: invalid items per rule, and lines forming no page."""
    items = it.quarantine_rejects(batch.items).select(
        F.lit(batch_id).alias("batch_id"), "page_id", "item_pos",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
        "rule", "raw",
    )
    if broken is None:
        return items
    lines = broken.select(
        F.lit(batch_id).alias("batch_id"), F.lit(None).cast("long").alias("page_id"),
        F.lit(None).cast("int").alias("item_pos"), "file_name", "line_no",
        F.col("status").alias("rule"), F.col("line").alias("raw"),
    )
    return items.unionByName(lines)


def load_batch(
    pages: DataFrame,
    store: Store,
    batch_id: str,
    *,
    use_cursor: bool = False,
    offset_ms: int = 0,
    whole_seconds: bool = False,
    broken_lines: DataFrame | None = None,
    backup_root: str | None = None,
    run_ts: dt.datetime | None = None,
    inserted_at: dt.datetime | None = None,
    stop_after: str | None = None,
    tables: tuple[str, ...] | None = None,
) -> DataFrame:
    """Load one batch of pages and return its audit rows (one per data table).

    A batch id that was loaded before changes nothing and reports no row inserted.

    ``run_ts`` is the clock value for the log stamp and the backup label (the
    caller passes it, so reruns are reproducible). ``stop_after`` names a table
    after whose append the load raises :class:`StopAfter`, to rehearse recovery.
    ``tables`` restricts the load to some of the four data tables (all by default).
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    store.create_tables()
    if store.is_committed(batch_id):
        return _repeated(store, batch_id)
    scratch = store.stage_path(batch_id, "work")
    bounds = current_bounds(store, batch_id, offset_ms, whole_seconds) if use_cursor else None
    batch = Batch(pages, scratch, bounds, credit_ordinals=backup_root is not None)

    if batch.has_rejects or broken_lines is not None:
        store.append(rejects_of(batch, batch_id, broken_lines), "rejects", batch_id)

    specs = [t for t in DATA_TABLES if tables is None or t.name in tables]
    if not batch.has_valid:
        result = _write_audit(store, batch_id, [(t.name, 0, 0, 0, 0) for t in specs], run_ts)
        return _finish(store, batch_id, scratch, result)

    inserted, distinct = {}, {}
    for spec in specs:  # parents first: artists, albums, plays, song_artists
        rows, distinct[spec.name] = batch.staged_table(spec.name)
        stored = store.read(spec.name, exclude_batch=batch_id, own_filter=_date_range(rows, spec.name))
        fresh = inc.new_rows(rows, stored, KEYS[spec.name])
        if spec.name == "song_artists":
            start = inc.stored_max_index(store.read("song_artists", exclude_batch=batch_id))
            fresh = inc.assign_serial(fresh, start, f"{scratch}/serial", expected_rows=distinct[spec.name])
        inserted[spec.name] = store.append(conform(fresh, spec.name, inserted_at), spec.name, batch_id)
        if stop_after == spec.name:
            raise StopAfter(spec.name)

    if backup_root:
        write_backups(batch, backup_root, batch_id, run_ts)

    counts_in = batch.input_counts
    audit = []
    for spec in specs:
        n_in, n_keys, n_new = counts_in[spec.name], distinct[spec.name], inserted[spec.name]
        audit.append((spec.name, n_in, n_in - n_keys, n_keys - n_new, n_new))
    result = _write_audit(store, batch_id, audit, run_ts)

    store.append(cur.latest_play(batch.valid), "cursors", batch_id)
    return _finish(store, batch_id, scratch, result)


def _finish(store: Store, batch_id: str, scratch: str, result: DataFrame) -> DataFrame:
    store.commit(batch_id)
    fs.delete_own(store.spark, scratch)  # the batch's own staging, made by this run
    return result


def _audit_of(store: Store, batch_id: str) -> DataFrame:
    return store.read("load_audit", with_batch=True).where(F.col("batch_id") == F.lit(batch_id))


def _repeated(store: Store, batch_id: str) -> DataFrame:
    """The counts of a batch that is loaded already: all its keys exist."""
    existing = F.col("rows_existing") + F.col("rows_inserted")
    counts = {"rows_existing": existing, "rows_inserted": F.lit(0).cast("long")}
    return _audit_of(store, batch_id).withColumns(counts).select(*AUDIT_COLUMNS)


def _date_range(rows: DataFrame, table: str):
    """A partition filter from the batch's first to its last play date, for the plays table."""
    if table != "plays":
        return None
    first, last = rows.agg(F.min("date"), F.max("date")).first()
    return F.col("date").between(first, last)


def _write_audit(store: Store, batch_id: str, rows: list[tuple], run_ts: dt.datetime) -> DataFrame:
    spark = store.spark
    stamp = log_stamp(run_ts)
    df = spark.createDataFrame(
        [(batch_id, *r, stamp) for r in rows], LOAD_AUDIT.schema
    )
    store.append(df, "load_audit", batch_id)
    return _audit_of(store, batch_id).select(*AUDIT_COLUMNS)
