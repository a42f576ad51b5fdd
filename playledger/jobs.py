"""Ready-to-run jobs over a folder of tables.

Every job takes a SparkSession and a folder holding the landed and stored tables
(``play_pages``, ``landed_lines``, ``stored_plays``, ``stored_albums``,
``stored_artists``, ``stored_song_artists``, ``listener_cursors``, one Parquet
dataset each) and returns a DataFrame. Jobs that load write into a fresh store
under the cluster's checkpoint folder; the stored tables of the input folder are
layered underneath it read-only, never copied or changed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import audience
from playledger.operators import constraints as con
from playledger.operators import cursors as cur
from playledger.operators import dedup
from playledger.operators import flow
from playledger.operators import history
from playledger.operators import incremental as inc
from playledger.operators import items as it
from playledger.operators import listening
from playledger.operators import reports as rep
from playledger.plans.batch import Batch
from playledger.plans import compact
from playledger.plans import load as loader
from playledger.plans import sequential
from playledger.schemas import ALL_TABLES
from playledger.sources import backup as bk
from playledger.sources import pages as src
from playledger.sources import database, jdbc
from playledger.sources.store import Store, scratch_dir, stage

STORED = {
    "plays": "stored_plays",
    "albums": "stored_albums",
    "artists": "stored_artists",
    "song_artists": "stored_song_artists",
    "cursors": "listener_cursors",
}

# A fixed clock for jobs whose output carries a run time, so reruns agree.
DEFAULT_RUN_TS = dt.datetime(2025, 7, 1, 12, 0, tzinfo=dt.timezone.utc)


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_pages(spark, _path(tables_dir, "play_pages"))


def stored(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    spec = ALL_TABLES[table]
    return spark.read.schema(spec.schema).parquet(_path(tables_dir, STORED[table]))


def seeded_store(spark: SparkSession, tables_dir: str, name: str) -> Store:
    """A fresh store whose history is the folder's stored tables (read-only)."""
    seed = {t: _path(tables_dir, s) for t, s in STORED.items()}
    return Store(spark, scratch_dir(spark, name), seed)


def empty_store(spark: SparkSession, name: str) -> Store:
    return Store(spark, scratch_dir(spark, name))


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.checked_items(pages(spark, tables_dir))


def batch(spark: SparkSession, tables_dir: str, name: str, credit_ordinals: bool = False) -> Batch:
    return Batch(pages(spark, tables_dir), scratch_dir(spark, name), credit_ordinals=credit_ordinals)


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.parse_landed_lines(src.read_landed_lines(spark, _path(tables_dir, "landed_lines")))


# Validation ---------------------------------------------------------------

def validate_items(spark, tables_dir):
    """Every item of every distinct page: whether it may be loaded and which rules (key, null, type) it breaks."""
    return it.validate_items(items(spark, tables_dir))


def null_violations(spark, tables_dir):
    """Items missing a value a stored table requires, with the missing field names."""
    return it.null_violations(items(spark, tables_dir))


def type_violations(spark, tables_dir):
    """Items whose values exceed declared lengths or integer ranges, or whose dates and instants are not real."""
    return it.type_violations(items(spark, tables_dir))


def item_key_violations(spark, tables_dir):
    """Items repeating a play timestamp used earlier in the same page, with the first position holding it."""
    return it.item_key_violations(items(spark, tables_dir))


def reject_counts(spark, tables_dir):
    """How many items a load quarantines under each rule, and under any rule."""
    return it.reject_counts(items(spark, tables_dir))


def quarantine_rejects(spark, tables_dir):
    """What a load puts aside: every invalid item whole, as JSON, once per broken rule."""
    store = loaded_store(spark, tables_dir, "quarantine-rejects")
    return store.read("rejects").select("page_id", "item_pos", "rule", "raw")


# Unnesting and projection --------------------------------------------------

def explode_items(spark, tables_dir):
    """One row per item of every distinct page, with its page and position; no validation."""
    return it.distinct_items(it.explode_items(items(spark, tables_dir))).withColumn(
        "item_pos", F.col("item_pos").cast("int")
    )


def project_plays(spark, tables_dir):
    """The play row of every valid item, before deduplication."""
    valid = it.valid_items(items(spark, tables_dir))
    return it.distinct_items(it.project_plays(valid)).withColumn("item_pos", F.col("item_pos").cast("int"))


def project_albums(spark, tables_dir):
    """The album row of every valid item, with its first album artist and first cover."""
    valid = it.valid_items(items(spark, tables_dir))
    return it.distinct_items(it.project_albums(valid)).withColumn("item_pos", F.col("item_pos").cast("int"))


def explode_credits(spark, tables_dir):
    """One row per credited track artist of every valid item."""
    valid = it.valid_items(items(spark, tables_dir))
    credits = it.explode_credits(valid)
    return it.distinct_items(credits, ("page_id", "item_pos", "artist_pos")).withColumn(
        "item_pos", F.col("item_pos").cast("int")
    )


def project_song_artists(spark, tables_dir):
    """The song-artist bridge row of every credit, with its combined key."""
    credits = it.explode_credits(it.valid_items(items(spark, tables_dir)))
    return it.distinct_items(it.project_song_artists(credits), ("page_id", "item_pos", "artist_pos")).withColumn(
        "item_pos", F.col("item_pos").cast("int")
    )


# Keep-first dedup -----------------------------------------------------------

def _int_pos(df: DataFrame) -> DataFrame:
    return df.withColumn("item_pos", F.col("item_pos").cast("int"))


def dedup_plays(spark, tables_dir):
    """One play per listener and timestamp: the earliest delivered copy."""
    valid = it.valid_items(items(spark, tables_dir))
    return _int_pos(dedup.dedup_plays(it.project_plays(valid)))


def dedup_albums(spark, tables_dir):
    """One album row per album id: the first in payload order."""
    valid = it.valid_items(items(spark, tables_dir))
    return _int_pos(dedup.dedup_albums(it.project_albums(valid)))


def dedup_artists(spark, tables_dir):
    """One artist row per artist id: the first credit in payload order."""
    credits = it.explode_credits(it.valid_items(items(spark, tables_dir)))
    return _int_pos(dedup.dedup_artists(it.project_artists(credits)))


def dedup_song_artists(spark, tables_dir):
    """One bridge row per combined key: the first in payload order."""
    credits = it.explode_credits(it.valid_items(items(spark, tables_dir)))
    return _int_pos(dedup.dedup_song_artists(it.project_song_artists(credits)))


def batch_ordinals(spark, tables_dir):
    """Backup ordinals of the deduplicated rows: each winner's position before deduplication."""
    b = batch(spark, tables_dir, "batch-ordinals", credit_ordinals=True)
    return dedup.batch_ordinals(b.plays, b.albums, b.artists, b.song_artists)


# New rows against the store --------------------------------------------------

KEYS = {"plays": dedup.PLAY_KEY, "albums": dedup.ALBUM_KEY, "artists": dedup.ARTIST_KEY,
        "song_artists": dedup.PAIR_KEY}


def batch_table(spark, tables_dir, table: str, scratch: str) -> DataFrame:
    """One deduplicated batch table built straight from the pages and staged.
    Jobs that need a single table skip staging the nested items."""
    b = Batch(pages(spark, tables_dir), scratch, stage_items=False)
    return stage(b.build(table), f"{scratch}/{table}")


def _new(spark, tables_dir, table: str) -> DataFrame:
    rows = batch_table(spark, tables_dir, table, scratch_dir(spark, f"new-{table}"))
    return _int_pos(inc.new_rows(rows, stored(spark, tables_dir, table), KEYS[table]))


def new_plays(spark, tables_dir):
    """Plays of the batch whose (listener, timestamp) the store does not hold yet."""
    return _new(spark, tables_dir, "plays")


def new_albums(spark, tables_dir):
    """Albums of the batch not stored yet."""
    return _new(spark, tables_dir, "albums")


def new_artists(spark, tables_dir):
    """Track artists of the batch not stored yet."""
    return _new(spark, tables_dir, "artists")


def new_song_artists(spark, tables_dir):
    """Song-artist pairs of the batch whose combined key is not stored yet."""
    return _new(spark, tables_dir, "song_artists")


def assign_serial(spark, tables_dir):
    """New bridge rows numbered after the greatest stored serial, in payload order."""
    scratch = scratch_dir(spark, "assign-serial")
    rows = batch_table(spark, tables_dir, "song_artists", scratch)
    stored_pairs = stored(spark, tables_dir, "song_artists")
    new = inc.new_rows(rows, stored_pairs, dedup.PAIR_KEY)
    start = inc.stored_max_index(stored_pairs)
    return inc.assign_serial(new, start, f"{scratch}/serial").select("song_id", "artist_id", "unique_id", "index")


def new_plays_per_date(spark, tables_dir):
    """New plays and their listeners per play date: the date partitions a load appends to."""
    return rep.new_plays_per_date(new_plays(spark, tables_dir))


def attribute_drift(spark, tables_dir):
    """Stored albums and artists whose attributes in the batch differ: what an append-only load discards."""
    b = Batch(pages(spark, tables_dir), scratch_dir(spark, "attribute-drift"), stage_items=False)
    return rep.attribute_drift(
        b.build("albums"), stored(spark, tables_dir, "albums"), b.build("artists"), stored(spark, tables_dir, "artists")
    )


def pair_key_collisions(spark, tables_dir):
    """Bridge keys formed by more than one song-artist pair because ids contain hyphens."""
    credits = it.explode_credits(it.valid_items(items(spark, tables_dir)))
    return rep.pair_key_collisions(stored(spark, tables_dir, "song_artists"), it.project_song_artists(credits))


# Cursors -------------------------------------------------------------------

def _cursor_log(spark, tables_dir) -> DataFrame:
    return stored(spark, tables_dir, "cursors")


def latest_play(spark, tables_dir):
    """Each listener's newest valid play in the batch: the next fetch's high-water mark."""
    return cur.latest_play(it.valid_items(items(spark, tables_dir)))


def current_cursors(spark, tables_dir):
    """Each listener's effective cursor: the newest instant in the appended cursor log."""
    return cur.current_cursors(_cursor_log(spark, tables_dir))


def cursor_bounds(spark, tables_dir, offset_ms: int = 0, whole_seconds: bool = False):
    """Each listener's cursor as an epoch-millisecond lower bound, exact and as the old one-host rule computed it."""
    return cur.cursor_bounds(cur.current_cursors(_cursor_log(spark, tables_dir)), offset_ms, whole_seconds)


def after_cursor(spark, tables_dir, offset_ms: int = 0, whole_seconds: bool = False):
    """Items later than their listener's cursor bound, as a cursor-filtered fetch would return them."""
    bounds = cursor_bounds(spark, tables_dir, offset_ms, whole_seconds)
    kept = cur.after_cursor(items(spark, tables_dir), bounds)
    return it.distinct_items(kept)


def advance_cursors(spark, tables_dir):
    """Cursors after a load, read back from the log it appends to; they never move back."""
    return cur.current_cursors(loaded_store(spark, tables_dir, "advance-cursors").read("cursors"))


def plays_behind_cursor(spark, tables_dir):
    """Unstored plays at or before their listener's cursor, which a cursor-filtered fetch would lose."""
    return cur.plays_behind_cursor(new_plays(spark, tables_dir), current_cursors(spark, tables_dir))


def recent_plays(spark, tables_dir, n: int = cur.RECENT_LIMIT):
    """Newest plays per listener in the store after a load: stored keys plus the
    batch's valid keys (a key the store already holds is not added twice)."""
    batch_keys = it.valid_items(items(spark, tables_dir)).select(
        "listener_id", F.col("item.played_at").alias("played_at")
    )
    keys = stored(spark, tables_dir, "plays").select("listener_id", "played_at").unionByName(batch_keys)
    return cur.recent_plays(keys, n)


# Page reports ----------------------------------------------------------------

def has_plays(spark, tables_dir):
    """Whether the batch holds anything to load, with page, empty-page and valid-item counts."""
    return rep.has_plays(pages(spark, tables_dir), items(spark, tables_dir))


def unordered_pages(spark, tables_dir):
    """Pages whose items are not newest first."""
    return rep.unordered_pages(pages(spark, tables_dir))


def late_deliveries(spark, tables_dir):
    """Pages that arrived after a newer page of the same listener, with the page ahead and the lag."""
    return rep.late_deliveries(items(spark, tables_dir), scratch_dir(spark, "late-deliveries"))


def play_dates(spark, tables_dir):
    """Each play's calendar date, read from its timestamp text."""
    return rep.play_dates(items(spark, tables_dir))


def release_dates(spark, tables_dir):
    """Every release date string parsed at its precision (year, month or day), impossible ones null."""
    return rep.release_dates(items(spark, tables_dir))


def parse_instants(spark, tables_dir):
    """Every play timestamp string as a UTC instant and epoch milliseconds."""
    return rep.parse_instants(items(spark, tables_dir))


def zoned_stamps(spark, tables_dir):
    """Each delivery's landing time as the load log writes it (Sao Paulo time) and as backup names label it."""
    return rep.zoned_stamps(pages(spark, tables_dir))


def read_landed_pages(spark, tables_dir):
    """Every non-blank raw landed line classified as page, corrupt or not a page."""
    return src.read_landed_pages(landed(spark, tables_dir))


def redelivered_pages(spark, tables_dir):
    """Deliveries that landed more than once, per source table."""
    landed_ids = landed(spark, tables_dir).where(F.col("status") == src.PAGE).select("page_id")
    return rep.redelivered_pages(pages(spark, tables_dir).select("page_id"), landed_ids)


# Stored-table checks ---------------------------------------------------------

def _stored_tables(spark, tables_dir) -> dict[str, DataFrame]:
    return {t: stored(spark, tables_dir, t) for t in ("plays", "albums", "artists", "song_artists")}


def stored_key_violations(spark, tables_dir):
    """Primary keys held by more than one stored row."""
    return con.stored_key_violations(_stored_tables(spark, tables_dir))


def stored_null_violations(spark, tables_dir):
    """Stored rows missing a value their table requires."""
    return con.stored_null_violations(_stored_tables(spark, tables_dir))


def stored_type_violations(spark, tables_dir):
    """Stored rows with over-long ids or a date that disagrees with the play timestamp."""
    return con.stored_type_violations(_stored_tables(spark, tables_dir))


# Listening history -----------------------------------------------------------

def listener_activity(spark, tables_dir):
    """Each listener's stored plays per day and their share of all plays: shows accounts that form hot keys."""
    return listening.listener_activity(stored(spark, tables_dir, "plays"))


def listening_sessions(spark, tables_dir):
    """When and how long people listen: their plays grouped into sessions separated by pauses."""
    return listening.listening_sessions(stored(spark, tables_dir, "plays"))


def monthly_recap(spark, tables_dir):
    """Each listener's month: plays, listening time, variety, discoveries and the most played artist."""
    return listening.monthly_recap(stored(spark, tables_dir, "plays"), stored(spark, tables_dir, "song_artists"))


def play_details(spark, tables_dir):
    """Every stored play with its album and all its artists, one wide row each."""
    return listening.play_details(**_stored_tables(spark, tables_dir))


def store_growth(spark, tables_dir):
    """What each load and each day added to the store, and how much of every delivery was new."""
    schema = "batch_id long, table_name string, rows_in long, rows_duplicate long, rows_existing long, rows_inserted long, logged_at string"
    audit = spark.read.schema(schema).parquet(_path(tables_dir, "load_audit"))
    return listening.store_growth(audit, _stored_tables(spark, tables_dir))


def album_history(spark, tables_dir):
    """Every version of an album's name, cover and other attributes, with the time it was valid."""
    return history.album_history(it.valid_items(items(spark, tables_dir)))


def plays_as_of(spark, tables_dir):
    """Every stored and new play with its album's name and cover as they were at that moment."""
    columns = ["listener_id", "played_at", "song_id", "album_id"]
    plays = stored(spark, tables_dir, "plays").select(columns).unionByName(new_plays(spark, tables_dir).select(columns))
    return history.plays_as_of(plays, album_history(spark, tables_dir))


def weekly_charts(spark, tables_dir):
    """The 50 most played songs of every week, with each song's place a week before and its weeks on the chart."""
    return flow.weekly_charts(stored(spark, tables_dir, "plays"))


def artist_rank(spark, tables_dir):
    """Each played artist's rank by how much listening moves on to them, directly and over several steps."""
    return flow.artist_rank(stored(spark, tables_dir, "plays"), stored(spark, tables_dir, "song_artists"))


def activity_shifts(spark, tables_dir):
    """Each listener's history as stretches of days with steady activity."""
    return flow.activity_shifts(stored(spark, tables_dir, "plays"))


def listener_retention(spark, tables_dir):
    """How many of the listeners who started in a month come back in each later month."""
    return audience.listener_retention(stored(spark, tables_dir, "plays"))


def peak_listeners(spark, tables_dir):
    """The most people listening at the same moment on each day, and when that was."""
    return audience.peak_listeners(stored(spark, tables_dir, "plays"))


def reach_by_level(spark, tables_dir):
    """About how many different listeners each song, album and artist reached, per month and overall."""
    return audience.reach_by_level(audience.reach_sketches(stored(spark, tables_dir, "plays"), stored(spark, tables_dir, "song_artists")))


# Loads -----------------------------------------------------------------------

def loaded_store(spark, tables_dir, name: str, **kw) -> Store:
    """Run the batch load of the folder's pages into a fresh seeded store."""
    store = seeded_store(spark, tables_dir, name)
    loader.load_batch(pages(spark, tables_dir), store, "batch-1", run_ts=DEFAULT_RUN_TS, **kw)
    return store


def load_batch(spark, tables_dir):
    """Load all pages once against the stored tables; return per-table counts."""
    store = seeded_store(spark, tables_dir, "load-batch")
    return loader.load_batch(
        pages(spark, tables_dir), store, "batch-1", run_ts=DEFAULT_RUN_TS,
        backup_root=f"{store.root}/_backups",
    )


def cursor_load(spark, tables_dir):
    """The batch load with cursor filtering on; per-table counts."""
    store = seeded_store(spark, tables_dir, "cursor-load")
    return loader.load_batch(pages(spark, tables_dir), store, "batch-1", use_cursor=True, run_ts=DEFAULT_RUN_TS)


def load_landed(spark, tables_dir):
    """Parse the raw landed lines with the declared schema and load them as one batch; per-table counts."""
    store = seeded_store(spark, tables_dir, "load-landed")
    parsed = landed(spark, tables_dir)
    return loader.load_batch(
        src.landed_pages(parsed), store, "landed-1", broken_lines=src.broken_lines(parsed), run_ts=DEFAULT_RUN_TS
    )


def rebuild_store(spark, tables_dir):
    """Backfill an empty store from every page; return its plays table."""
    store = empty_store(spark, "rebuild")
    loader.load_batch(pages(spark, tables_dir), store, "backfill", run_ts=DEFAULT_RUN_TS)
    return store.read("plays")


def compact_store(spark, tables_dir):
    """Rewrite the stored tables into few files with every key once; return the plays read back."""
    store = seeded_store(spark, tables_dir, "many-loads")
    return compact.compact_store(store, scratch_dir(spark, "compacted")).read("plays")


def orphan_album_plays(spark, tables_dir):
    """After a load: plays whose album has no album row."""
    store = loaded_store(spark, tables_dir, "orphan-album-plays")
    return con.orphan_album_plays(store.read("plays"), store.read("albums"))


def orphan_bridge_songs(spark, tables_dir):
    """After a load: bridge rows whose song is never played."""
    store = loaded_store(spark, tables_dir, "orphan-bridge-songs")
    return con.orphan_bridge_songs(store.read("song_artists"), store.read("plays"))


def orphan_bridge_artists(spark, tables_dir):
    """After a load: bridge rows whose artist has no artist row."""
    store = loaded_store(spark, tables_dir, "orphan-bridge-artists")
    return con.orphan_bridge_artists(store.read("song_artists"), store.read("artists"))


def orphan_album_artists(spark, tables_dir):
    """After a load: albums whose first album artist is not a stored track artist (reported only)."""
    store = loaded_store(spark, tables_dir, "orphan-album-artists")
    return con.orphan_album_artists(store.read("albums"), store.read("artists"))


def backup_csv(spark, tables_dir):
    """Load with backups on and read the plays backup back with plays types."""
    store = seeded_store(spark, tables_dir, "backup-csv")
    root = f"{store.root}/_backups"
    loader.load_batch(pages(spark, tables_dir), store, "batch-1", run_ts=DEFAULT_RUN_TS, backup_root=root)
    if not bk.backup_exists(spark, root, "batch-1", DEFAULT_RUN_TS, "plays"):
        return spark.createDataFrame([], bk.backup_schema("plays"))
    back = bk.read_backup(spark, root, "batch-1", DEFAULT_RUN_TS, "plays")
    return back.select("page_id", "ordinal", *[c for c in back.columns if c not in ("page_id", "ordinal")])




def sequential_loads(spark, tables_dir):
    """Load each delivery's bridge rows alone, in arrival order; return every inserted row."""
    store = seeded_store(spark, tables_dir, "sequential")
    sequential.sequential_loads(pages(spark, tables_dir), store, run_ts=DEFAULT_RUN_TS, tables=("song_artists",))
    return (
        store.read("song_artists", with_batch=True)
        .where(F.col("batch_id").isNotNull())
        .select("song_id", "artist_id", "unique_id", "index")
    )


def restart_load(spark, tables_dir):
    """Stop a load after its albums append, rerun it, and compare with a clean load.

    One row per data table: rows in the recovered store, rows in a store loaded
    once without interruption, and whether both hold exactly the same rows.
    """
    def appended(store: Store, table: str) -> DataFrame:
        """The SHA-256 hash of each row that the store itself holds, which moves less than the rows."""
        return Store(spark, store.root).read(table).select(F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("row"))

    recovered = seeded_store(spark, tables_dir, "restart")
    try:
        loader.load_batch(pages(spark, tables_dir), recovered, "batch-1", run_ts=DEFAULT_RUN_TS,
                          stop_after="albums")
    except loader.StopAfter:
        pass
    loader.load_batch(pages(spark, tables_dir), recovered, "batch-1", run_ts=DEFAULT_RUN_TS)
    clean = loaded_store(spark, tables_dir, "restart-clean")
    rows = []
    for table in ("artists", "albums", "plays", "song_artists", "cursors"):
        a, b = recovered.read(table).count(), clean.read(table).count()
        # both stores lie over the same history, so they are equal when their appended rows are
        same = a == b and appended(recovered, table).exceptAll(appended(clean, table)).isEmpty()
        rows.append((table, a, b, same))
    return spark.createDataFrame(
        rows, "table_name STRING, rows_recovered BIGINT, rows_clean BIGINT, identical BOOLEAN"
    )


def private_database() -> str:
    """The address of a new in-memory database that only this process sees."""
    return f"jdbc:derby:memory:playledger_{uuid.uuid4().hex[:12]};create=true"


def load_database(spark, tables_dir, url: str | None = None, user: str | None = None, password: str | None = None):
    """Load the batch into all four tables of a relational database, which itself picks the unseen rows; return its counts.

    The tables first receive the stored rows, one per key. Without ``url`` an
    in-memory database private to this process is used.
    """
    db = database.Database(spark, url or private_database(), user, password)
    for table, rows in _stored_tables(spark, tables_dir).items():
        db.insert_unseen({table: rows.dropDuplicates(list(ALL_TABLES[table].key))})
    return database.load_database(pages(spark, tables_dir), db, scratch_dir(spark, "load-database"))


def load_jdbc(spark, tables_dir, url: str | None = None, properties: dict | None = None):
    """Load the batch into a relational database and return the inserted plays.

    Without ``url`` an in-memory Derby database private to this process is used.
    """
    if url is None:
        url = private_database()
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    db = jdbc.JdbcStore(spark, url, properties)
    jdbc.seed_plays(db, stored(spark, tables_dir, "plays"))
    inserted = jdbc.load_jdbc(pages(spark, tables_dir), db, scratch_dir(spark, "load-jdbc"))
    return stage(inserted["plays"], scratch_dir(spark, "load-jdbc-out"))
