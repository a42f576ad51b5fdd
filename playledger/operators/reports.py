"""Reports over a batch and the store: drift, lateness, ordering, redelivery,
bridge-key collisions and per-value parsing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.instants import (
    backup_label,
    epoch_ms,
    parse_instant,
    play_date,
    release_date,
    release_precision,
    zoned_stamp,
)
from playledger.functions.keys import pair_key
from playledger.operators.items import distinct_items
from playledger.sources.store import stage
from playledger.schemas import ALBUMS, ARTISTS, TableSpec


def _as_text(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return df.select(F.col(key).alias("key"), *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        "key", columns, "column_name", "value"
    )


def drift(batch: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Per stored key and column, batch values that equal no stored value of that key."""
    key = spec.key[0]
    columns = [c for c in spec.columns if c not in spec.key and c != "date_time_inserted"]
    b = _as_text(batch, key, columns).withColumnRenamed("value", "batch_value")
    s = _as_text(stored, key, columns).withColumnRenamed("value", "stored_value")
    same = F.col("stored_value").eqNullSafe(F.col("batch_value"))
    return (
        b.join(s, ["key", "column_name"])
        .groupBy("key", "column_name", "batch_value")
        .agg(
            F.max(same.cast("int")).alias("_any_same"),
            F.min(F.when(~same, F.col("stored_value"))).alias("stored_value"),
        )
        .where(F.col("_any_same") == 0)
        .select(F.lit(spec.name).alias("table_name"), "key", "column_name", "stored_value", "batch_value")
    )


def attribute_drift(albums: DataFrame, stored_albums: DataFrame, artists: DataFrame,
                    stored_artists: DataFrame) -> DataFrame:
    return drift(albums, stored_albums, ALBUMS).unionByName(drift(artists, stored_artists, ARTISTS))


def new_plays_per_date(new_plays: DataFrame) -> DataFrame:
    return new_plays.groupBy("date").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("listener_id").alias("listeners")
    )


def page_newest(items: DataFrame) -> DataFrame:
    """Per distinct page, its greatest valid instant."""
    ts = parse_instant(F.col("item.played_at"))
    return (
        items.select("page_id", "listener_id", ts.alias("_ts"))
        .where(F.col("_ts").isNotNull())
        .groupBy("page_id", "listener_id")
        .agg(F.max("_ts").alias("newest"))
    )


# Pages per chunk of the running maximum in late_deliveries.
PAGES_PER_CHUNK = 5_000_000


def late_deliveries(items: DataFrame, stage_path: str, chunks: int | None = None) -> DataFrame:
    """Pages whose newest play is older than that of an earlier page of the same listener.

    ``ahead_page_id`` is the smallest earlier page with the greatest newest play:
    a running maximum over each listener's pages in page_id order. A window per
    listener would put a very active account's pages in one task, so the pages
    are range-partitioned on (listener_id, page_id) into chunks (staged under
    ``stage_path`` so chunk ids stay fixed); running maxima are taken within each
    chunk, and each chunk's carry-in (the maximum of the listener's earlier
    chunks) comes from a summary with one row per listener and chunk.
    """
    spark = items.sparkSession
    best = F.struct(F.col("newest"), (-F.col("page_id")).alias("neg_page"))
    pages = stage(page_newest(items).withColumn("_best", best), f"{stage_path}/pages")
    n = chunks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-pages.count() // PAGES_PER_CHUNK))
    ranged = stage(
        pages.repartitionByRange(n, "listener_id", "page_id").withColumn("_chunk", F.spark_partition_id()),
        f"{stage_path}/chunks",
    )
    in_chunk = Window.partitionBy("listener_id", "_chunk").orderBy("page_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_chunks = Window.partitionBy("listener_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        ranged.groupBy("listener_id", "_chunk")
        .agg(F.max("_best").alias("_chunk_best"))
        .withColumn("_carry", F.max("_chunk_best").over(earlier_chunks))
        .select("listener_id", "_chunk", "_carry")
    )
    ahead = F.greatest(F.col("_carry"), F.col("_local"))
    return (
        ranged.withColumn("_local", F.max("_best").over(in_chunk))
        .join(carry, ["listener_id", "_chunk"])
        .withColumn("_ahead", ahead)
        .where(F.col("_ahead.newest") > F.col("newest"))
        .select(
            "page_id",
            "listener_id",
            (-F.col("_ahead.neg_page")).alias("ahead_page_id"),
            ((F.unix_micros(F.col("_ahead.newest")) - F.unix_micros(F.col("newest"))) / 1000)
            .cast("long")
            .alias("lag_ms"),
        )
    )


def unordered_pages(pages: DataFrame) -> DataFrame:
    """Pages whose valid-instant items are not newest first (checked in one pass over each row's timestamps)."""
    entry = "struct<ts: timestamp, played_at: string>"
    none = F.lit(None).cast(entry)

    def step(seen: Column, x: Column) -> Column:
        last = seen.getField("last")
        return F.when(x.getField("ts").isNull(), seen).otherwise(
            F.struct(
                F.coalesce(seen.getField("first"), x).alias("first"),
                x.alias("last"),
                F.greatest(seen.getField("newest"), x).alias("newest"),
                (seen.getField("rises") | F.coalesce(x.getField("ts") > last.getField("ts"), F.lit(False))).alias("rises"),
            )
        )

    entries = F.transform(F.col("items.played_at"), lambda x: F.struct(parse_instant(x).alias("ts"), x.alias("played_at")).cast(entry))
    start = F.struct(none.alias("first"), none.alias("last"), none.alias("newest"), F.lit(False).alias("rises"))
    start = start.cast(f"struct<first: {entry}, last: {entry}, newest: {entry}, rises: boolean>")
    return (
        pages.select("page_id", "listener_id", F.aggregate(entries, start, step).alias("seen"))
        .where("seen.rises")
        .select("page_id", "listener_id", F.col("seen.first.played_at").alias("first_at"), F.col("seen.newest.played_at").alias("newest_at"))
        .dropDuplicates(["page_id"])
    )


def redelivered_pages(play_pages: DataFrame, landed_page_ids: DataFrame) -> DataFrame:
    """Page ids delivered more than once, per source table."""

    def counted(df: DataFrame, source: str) -> DataFrame:
        return (
            df.groupBy("page_id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("page_id", F.lit(source).alias("source"), "copies")
        )

    return counted(play_pages.select("page_id"), "play_pages").unionByName(
        counted(landed_page_ids.select("page_id"), "landed_lines")
    )


def pair_key_collisions(stored_pairs: DataFrame, batch_pairs: DataFrame) -> DataFrame:
    """Bridge keys formed by two or more distinct (song_id, artist_id) pairs."""
    pairs = stored_pairs.select("song_id", "artist_id").unionByName(batch_pairs.select("song_id", "artist_id"))
    return (
        pairs.distinct()
        .groupBy(pair_key("song_id", "artist_id").alias("unique_id"))
        .agg(F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") > 1)
    )


def has_plays(pages: DataFrame, items: DataFrame) -> DataFrame:
    """Whether a batch holds anything to load, with its page and item counts."""
    per_page = pages.select("page_id", (F.size("items") == 0).alias("empty")).dropDuplicates(["page_id"]).select(
        F.lit(1).alias("p"), F.col("empty").cast("int").alias("e"), F.lit(0).alias("v")
    )
    per_item = distinct_items(items.where(F.col("valid")).select("page_id", "item_pos")).select(
        F.lit(0).alias("p"), F.lit(0).alias("e"), F.lit(1).alias("v")
    )
    totals = per_page.unionByName(per_item).agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("long").alias("pages"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("empty_pages"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("valid_items"),
    )
    return totals.select((F.col("valid_items") > 0).alias("has_plays"), "pages", "empty_pages", "valid_items")


def release_dates(items: DataFrame) -> DataFrame:
    rd = F.col("release_date")
    return (
        items.select(F.col("item.track.album.release_date").alias("release_date"))
        .where(rd.isNotNull())
        .distinct()
        .select("release_date", release_date(rd).alias("release_date_parsed"), release_precision(rd).alias("precision"))
    )


def parse_instants(items: DataFrame) -> DataFrame:
    pa = F.col("played_at")
    return (
        items.select(F.col("item.played_at").alias("played_at"))
        .where(pa.isNotNull())
        .distinct()
        .select("played_at", parse_instant(pa).alias("instant"), epoch_ms(pa).alias("epoch_ms"))
    )


def play_dates(items: DataFrame) -> DataFrame:
    pa = F.col("item.played_at")
    return distinct_items(
        items.where(pa.isNotNull()).select(
            "page_id", F.col("item_pos").cast("int").alias("item_pos"), pa.alias("played_at"),
            play_date(pa).alias("date"),
        )
    )


def zoned_stamps(pages: DataFrame) -> DataFrame:
    return (
        pages.select("page_id", "fetched_at")
        .dropDuplicates(["page_id"])
        .select("page_id", zoned_stamp("fetched_at").alias("stamp"), backup_label("fetched_at").alias("backup_label"))
    )
