"""Continuous loading of landed lines with Structured Streaming.

The source is a folder of landed-line files (file name, line number, raw JSON
text), read as a stream in file order. Every micro-batch is parsed against the
declared page schema and loaded with the batch load protocol through
``foreachBatch``; the micro-batch's epoch id becomes its batch id.

Exactly-once follows from the store's layout: a micro-batch writes only under its
own batch id and computes against the store without it, so when a stopped query
restarts and replays its last uncommitted micro-batch, the replay overwrites the
earlier partial attempt instead of adding to it. The store, not streaming state,
holds the dedup history, so late or out-of-order plays are still compared
against everything loaded before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playledger.plans.load import load_batch
from playledger.schemas import LANDED_LINES_SCHEMA
from playledger.sources import fs
from playledger.sources import pages as src
from playledger.sources.store import Store, stage

BATCH_PREFIX = "stream"
#: Landed files that one micro-batch takes; a load has fixed costs, so small files go together.
BYTES_PER_TRIGGER = 8 << 30


def stream_batch_id(epoch_id: int) -> str:
    return f"{BATCH_PREFIX}-{epoch_id:010d}"


def load_micro_batch(lines: DataFrame, epoch_id: int, store: Store, stop_after: tuple[int, str] | None = None) -> None:
    """Load one micro-batch of landed lines (parse, stage, then the batch load).

    ``stop_after`` = (epoch, table) stops that micro-batch right after appending
    the table, as a failing executor or driver would, to rehearse recovery.
    """
    batch_id = stream_batch_id(epoch_id)
    staged_lines = store.stage_path(batch_id, "lines")
    parsed = stage(src.parse_landed_lines(lines), staged_lines)
    # a page that an earlier micro-batch loaded has nothing to add and would be counted twice
    pages = src.landed_pages(parsed).join(store.read("loaded_pages", exclude_batch=batch_id), "page_id", "left_anti")
    if not store.is_committed(batch_id):
        store.append(pages.select("page_id").distinct(), "loaded_pages", batch_id)
    load_batch(
        pages.select(*src.landed_pages(parsed).columns),
        store,
        batch_id,
        broken_lines=src.broken_lines(parsed),
        run_ts=dt.datetime.now(dt.timezone.utc),
        stop_after=stop_after[1] if stop_after and stop_after[0] == epoch_id else None,
    )
    fs.delete_own(store.spark, staged_lines)


def load_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    *,
    max_bytes_per_trigger: int = BYTES_PER_TRIGGER,
    available_now: bool = True,
    stop_after: tuple[int, str] | None = None,
) -> StreamingQuery:
    """Start the streaming load; with ``available_now`` it stops when caught up.

    ``source`` is a path or glob of Parquet files of landed lines.
    """
    store.create_tables()
    lines = (
        spark.readStream.schema(LANDED_LINES_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(source)
    )
    writer = (
        lines.writeStream.foreachBatch(lambda df, epoch_id: load_micro_batch(df, epoch_id, store, stop_after))
        .option("checkpointLocation", checkpoint)
        .queryName(f"playledger-load-{abs(hash(checkpoint)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
