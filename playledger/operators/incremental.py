"""Anti-joins against stored keys, and serial numbers for new bridge rows.

The main cost at scale is a small batch checked against a large history. Spark can
only build a hash anti-join from its right side, so the history is first semi-joined
to the batch's keys, and the batch is then anti-joined to the few matches. The batch
is staged, so Spark knows its size: it broadcasts the keys of a small batch and only
scans the history, and sorts and merges both sides for a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.sources.store import stage
from playledger.operators.dedup import ALBUM_KEY, ARTIST_KEY, CREDIT_ORDER, PAIR_KEY, PLAY_KEY

# Rows per partition when numbering new bridge rows.
SERIAL_ROWS_PER_PARTITION = 2_000_000


def new_rows(batch: DataFrame, stored: DataFrame, keys) -> DataFrame:
    """Rows of a deduplicated, staged batch whose key matches no stored row (exact strings).

    Stored plays outside the batch's range of timestamps are skipped by the scan.
    """
    keys = list(keys)
    stored_keys = stored.select(*keys)
    if "played_at" in keys:
        first, last = batch.agg(F.min("played_at"), F.max("played_at")).first()
        stored_keys = stored_keys.where(F.col("played_at").between(first, last))
    hits = stored_keys.join(batch.select(*keys), keys, "left_semi")
    return batch.join(hits, keys, "left_anti").select(*batch.columns)


def new_plays(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return new_rows(batch, stored, PLAY_KEY)


def new_albums(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return new_rows(batch, stored, ALBUM_KEY)


def new_artists(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return new_rows(batch, stored, ARTIST_KEY)


def new_song_artists(batch: DataFrame, stored: DataFrame) -> DataFrame:
    return new_rows(batch, stored, PAIR_KEY)


def stored_max_index(stored_pairs: DataFrame) -> int:
    """Greatest stored serial, 0 for an empty table (one partial aggregate)."""
    row = stored_pairs.agg(F.max("index").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def assign_serial(new_pairs: DataFrame, start: int, stage_path: str, order=CREDIT_ORDER,
                  partitions: int | None = None, expected_rows: int | None = None) -> DataFrame:
    """Number new bridge rows ``start + 1, start + 2, ...`` in payload order.

    A global ``row_number`` would move every row to one task. Instead the rows
    are range-partitioned on the order and sorted within partitions; each row
    keeps its partition and its monotonically increasing id, staged to
    ``stage_path`` so that both stay fixed. Per-partition counts (one row per
    partition, a bounded result) give each partition's offset, which a broadcast
    join adds to the row's position within its partition.
    """
    spark = new_pairs.sparkSession
    order = list(order)
    cols = new_pairs.columns
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if expected_rows:
        n_parts = max(n_parts, -(-expected_rows // SERIAL_ROWS_PER_PARTITION))
    ranged = (
        new_pairs.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .select(*cols, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    )
    staged = stage(ranged, stage_path)
    counts = (
        staged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_mono").alias("first_mono"))
        .orderBy("_part")
        .collect()
    )
    offsets, before = [], 0
    for row in counts:
        offsets.append((row["_part"], before - row["first_mono"]))
        before += row["n"]
    offset_df = spark.createDataFrame(offsets, "_part INT, _shift BIGINT")
    return staged.join(F.broadcast(offset_df), "_part").select(
        *cols, (F.lit(start) + F.col("_shift") + F.col("_mono") + F.lit(1)).alias("index")
    )
