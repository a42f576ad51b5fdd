"""The same results stated as DuckDB SQL over the landed and stored tables.

Each constant is one query's result written independently of the DataFrame code
(plain SQL, row-at-a-time windows, no shared helpers with the Spark side), with
the tables registered as views under their names: ``play_pages``,
``stored_plays``, ``stored_albums``, ``stored_artists``, ``stored_song_artists``
and ``listener_cursors``. Tests run both and compare the rows.
"""

from __future__ import annotations

_INSTANT_RE = r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z"


def _is_instant(e: str) -> str:
    return (
        "(regexp_full_match(" + e + ", '" + _INSTANT_RE + "') AND substr(" + e + ", 1, 4) <> '0000'"
        " AND try_cast(substr(" + e + ", 1, 10) AS DATE) IS NOT NULL)"
    )


def _instant(e: str) -> str:
    return ("CASE WHEN " + _is_instant(e) + " THEN CAST(replace(replace(" + e
            + ", 'T', ' '), 'Z', '') AS TIMESTAMP) END")


def _play_date(e: str) -> str:
    head = "substr(" + e + ", 1, 10)"
    return ("CASE WHEN regexp_full_match(" + head + r", '\d{4}-\d{2}-\d{2}') AND substr(" + e
            + ", 1, 4) <> '0000' THEN try_cast(" + head + " AS DATE) END")


def _release(e: str) -> str:
    ok = "(regexp_full_match(" + e + r", '\d{4}(-\d{2}(-\d{2})?)?') AND substr(" + e + ", 1, 4) <> '0000')"
    padded = ("CASE length(" + e + ") WHEN 4 THEN " + e + " || '-01-01' WHEN 7 THEN " + e
              + " || '-01' ELSE " + e + " END")
    return "CASE WHEN " + ok + " THEN try_cast(" + padded + " AS DATE) END"


def _names(cases: list[str]) -> str:
    return "list_sort(list_filter([" + ",\n  ".join(cases) + "], lambda f: f IS NOT NULL))"


def _null_fields(x: str) -> str:
    t, al = x + ".track", x + ".track.album"

    def m(name, c):
        return "CASE WHEN " + t + " IS NOT NULL AND " + c + " IS NULL THEN '" + name + "' END"

    def cm(name, path):
        return ("CASE WHEN " + t + " IS NOT NULL AND list_bool_or(list_transform(" + t
                + ".artists, lambda a: a" + path + " IS NULL)) THEN '" + name + "' END")

    return _names([
        "CASE WHEN " + x + ".played_at IS NULL THEN 'played_at' END",
        "CASE WHEN " + t + " IS NULL THEN 'track' END",
        m("track.id", t + ".id"), m("track.name", t + ".name"),
        m("track.duration_ms", t + ".duration_ms"), m("track.popularity", t + ".popularity"),
        m("track.explicit", t + ".explicit"), m("track.external_urls.spotify", t + ".external_urls.spotify"),
        m("track.album.id", al + ".id"), m("track.album.name", al + ".name"),
        m("track.album.release_date", al + ".release_date"),
        m("track.album.total_tracks", al + ".total_tracks"), m("track.album.uri", al + ".uri"),
        m("track.album.external_urls.spotify", al + ".external_urls.spotify"),
        m("track.album.artists[0].id", al + ".artists[1].id"),
        m("track.album.images[0].url", al + ".images[1].url"),
        cm("track.artists[].id", ".id"), cm("track.artists[].name", ".name"),
        cm("track.artists[].uri", ".uri"), cm("track.artists[].external_urls.spotify", ".external_urls.spotify"),
    ])


def _type_fields(x: str) -> str:
    t, al = x + ".track", x + ".track.album"
    pa = x + ".played_at"
    rd = al + ".release_date"

    def out(c, lo, hi):
        return "(" + c + " < " + str(lo) + " OR " + c + " > " + str(hi) + ")"

    return _names([
        "CASE WHEN length(" + t + ".id) > 30 THEN 'track.id' END",
        "CASE WHEN length(" + al + ".id) > 30 THEN 'track.album.id' END",
        "CASE WHEN length(" + al + ".artists[1].id) > 30 THEN 'track.album.artists[0].id' END",
        "CASE WHEN list_bool_or(list_transform(" + t + ".artists, lambda a: length(a.id) > 30)) THEN 'track.artists[].id' END",
        "CASE WHEN list_bool_or(list_transform(" + t + ".artists, lambda a: length(" + t
        + ".id) + 1 + length(a.id) > 60)) THEN 'unique_id' END",
        "CASE WHEN " + pa + " IS NOT NULL AND (length(" + pa + ") > 25 OR NOT " + _is_instant(pa)
        + ") THEN 'played_at' END",
        "CASE WHEN " + out(t + ".duration_ms", -2147483648, 2147483647) + " THEN 'track.duration_ms' END",
        "CASE WHEN " + out(t + ".popularity", -32768, 32767) + " THEN 'track.popularity' END",
        "CASE WHEN " + out(al + ".total_tracks", -32768, 32767) + " THEN 'track.album.total_tracks' END",
        "CASE WHEN " + rd + " IS NOT NULL AND " + _release(rd) + " IS NULL THEN 'track.album.release_date' END",
    ])


_PLAY_PAGES = """
pages AS (
  SELECT page_id, any_value(listener_id) AS listener_id, any_value(fetched_at) AS fetched_at,
         any_value(items) AS items
  FROM play_pages GROUP BY page_id)"""


def _items_ctes(kept: str = "raw", pages: str = _PLAY_PAGES) -> str:
    """CTEs: distinct pages, raw items, checked items (``items``) and the four
    batch tables before and after keep-first dedup."""
    return """
cursors_now AS (
  SELECT listener_id, played_at FROM listener_cursors WHERE """ + _is_instant("played_at") + """
  QUALIFY row_number() OVER (PARTITION BY listener_id
                             ORDER BY """ + _instant("played_at") + """ DESC, played_at DESC) = 1),""" + pages + """,
raw AS (
  SELECT page_id, listener_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos,
         unnest(items) AS x
  FROM pages),
checked AS (
  SELECT *, """ + _null_fields("x") + """ AS null_fields,
         """ + _type_fields("x") + """ AS type_fields,
         CASE WHEN x.played_at IS NOT NULL
              THEN min(item_pos) OVER (PARTITION BY page_id, x.played_at) END AS first_pos
  FROM """ + kept + """),
ruled AS (
  SELECT *, list_filter([CASE WHEN first_pos < item_pos THEN 'key' END,
                         CASE WHEN len(null_fields) > 0 THEN 'null' END,
                         CASE WHEN len(type_fields) > 0 THEN 'type' END], lambda r: r IS NOT NULL) AS rules
  FROM checked),
items AS (SELECT *, len(rules) = 0 AS valid FROM ruled),
plays_in AS (
  SELECT page_id, item_pos, listener_id, x.track.id AS song_id, x.track.name AS song_name,
         TRY_CAST(x.track.duration_ms AS INTEGER) AS song_duration,
         TRY_CAST(x.track.popularity AS SMALLINT) AS song_popularity, x.track.explicit AS song_explicit,
         x.track.external_urls.spotify AS song_url, x.played_at AS played_at,
         """ + _play_date("x.played_at") + """ AS date, x.track.album.id AS album_id
  FROM items WHERE valid),
albums_in AS (
  SELECT page_id, item_pos, x.track.album.id AS album_id, x.track.album.name AS album_name,
         """ + _release("x.track.album.release_date") + """ AS album_release_date,
         TRY_CAST(x.track.album.total_tracks AS SMALLINT) AS album_total_tracks,
         x.track.album.uri AS album_uri, x.track.album.external_urls.spotify AS album_url,
         x.track.album.images[1].url AS album_cover_url, x.track.album.artists[1].id AS artist_id
  FROM items WHERE valid),
credit_rows AS (
  SELECT page_id, item_pos, CAST(generate_subscripts(x.track.artists, 1) - 1 AS INTEGER) AS artist_pos,
         x.track.id AS song_id, unnest(x.track.artists) AS a
  FROM items WHERE valid),
credits AS (
  SELECT page_id, item_pos, artist_pos, song_id, a.id AS artist_id, a.name AS artist_name,
         a.uri AS artist_uri, a.external_urls.spotify AS artist_url,
         row_number() OVER (PARTITION BY page_id ORDER BY item_pos, artist_pos) - 1 AS credit_ordinal
  FROM credit_rows),
pairs_in AS (
  SELECT page_id, item_pos, artist_pos, song_id, artist_id, song_id || '-' || artist_id AS unique_id,
         credit_ordinal
  FROM credits),
d_plays AS (
  SELECT * FROM plays_in
  QUALIFY row_number() OVER (PARTITION BY listener_id, played_at ORDER BY page_id, item_pos) = 1),
d_albums AS (
  SELECT * FROM albums_in
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY page_id, item_pos) = 1),
d_artists AS (
  SELECT page_id, item_pos, artist_pos, artist_id, artist_name, artist_uri, artist_url, credit_ordinal
  FROM credits
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY page_id, item_pos, artist_pos) = 1),
d_pairs AS (
  SELECT * FROM pairs_in
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY page_id, item_pos, artist_pos) = 1),
n_plays AS (
  SELECT * FROM d_plays d WHERE NOT EXISTS (
    SELECT 1 FROM stored_plays s WHERE s.listener_id = d.listener_id AND s.played_at = d.played_at)),
n_albums AS (
  SELECT * FROM d_albums d WHERE NOT EXISTS (SELECT 1 FROM stored_albums s WHERE s.album_id = d.album_id)),
n_artists AS (
  SELECT * FROM d_artists d WHERE NOT EXISTS (SELECT 1 FROM stored_artists s WHERE s.artist_id = d.artist_id)),
n_pairs AS (
  SELECT * FROM d_pairs d WHERE NOT EXISTS (
    SELECT 1 FROM stored_song_artists s WHERE s.unique_id = d.unique_id)),
serial AS (
  SELECT song_id, artist_id, unique_id,
         (SELECT coalesce(max("index"), 0) FROM stored_song_artists)
           + row_number() OVER (ORDER BY page_id, item_pos, artist_pos) AS "index"
  FROM n_pairs)
"""


def _with(body: str, kept: str = "raw", extra: str = "", pages: str = _PLAY_PAGES) -> str:
    return "WITH " + _items_ctes(kept, pages) + extra + "\n" + body


PLAY_COLUMNS = ("listener_id, song_id, song_name, song_duration, song_popularity, song_explicit, "
                "song_url, played_at, date, album_id")

VALIDATE_ITEMS = _with("SELECT page_id, item_pos, listener_id, x.played_at AS played_at, valid, rules FROM items")
NULL_VIOLATIONS = _with("SELECT page_id, item_pos, null_fields AS fields FROM items WHERE len(null_fields) > 0")
TYPE_VIOLATIONS = _with("SELECT page_id, item_pos, type_fields AS fields FROM items WHERE len(type_fields) > 0")
ITEM_KEY_VIOLATIONS = _with(
    "SELECT page_id, item_pos, listener_id, x.played_at AS played_at, first_pos FROM items "
    "WHERE first_pos < item_pos"
)
REJECT_COUNTS = _with("""
SELECT rule, count(*) AS items FROM (SELECT unnest(rules) AS rule FROM items WHERE NOT valid) GROUP BY rule
UNION ALL
SELECT 'any', count(*) FROM items WHERE NOT valid HAVING count(*) > 0""")
EXPLODE_ITEMS = _with(
    "SELECT page_id, item_pos, listener_id, x.played_at AS played_at, x.track.id AS song_id FROM items"
)
PROJECT_PLAYS = _with("SELECT * FROM plays_in")
PROJECT_ALBUMS = _with("SELECT * FROM albums_in")
EXPLODE_CREDITS = _with(
    "SELECT page_id, item_pos, artist_pos, song_id, artist_id, artist_name, artist_uri, artist_url FROM credits"
)
PROJECT_SONG_ARTISTS = _with("SELECT * EXCLUDE (credit_ordinal) FROM pairs_in")
DEDUP_PLAYS = _with("SELECT * FROM d_plays")
DEDUP_ALBUMS = _with("SELECT * FROM d_albums")
DEDUP_ARTISTS = _with("SELECT * EXCLUDE (credit_ordinal) FROM d_artists")
DEDUP_SONG_ARTISTS = _with("SELECT * EXCLUDE (credit_ordinal) FROM d_pairs")
BATCH_ORDINALS = _with("""
SELECT 'plays' AS table_name, [listener_id, played_at] AS key, page_id, CAST(item_pos AS BIGINT) AS ordinal
FROM d_plays
UNION ALL SELECT 'albums', [album_id], page_id, item_pos FROM d_albums
UNION ALL SELECT 'artists', [artist_id], page_id, credit_ordinal FROM d_artists
UNION ALL SELECT 'song_artists', [unique_id], page_id, credit_ordinal FROM d_pairs""")
NEW_PLAYS = _with("SELECT * FROM n_plays")
NEW_ALBUMS = _with("SELECT * FROM n_albums")
NEW_ARTISTS = _with("SELECT * EXCLUDE (credit_ordinal) FROM n_artists")
NEW_SONG_ARTISTS = _with("SELECT * EXCLUDE (credit_ordinal) FROM n_pairs")
ASSIGN_SERIAL = _with("SELECT * FROM serial")
NEW_PLAYS_PER_DATE = _with(
    "SELECT date, count(*) AS plays, count(DISTINCT listener_id) AS listeners FROM n_plays GROUP BY date"
)
LATEST_PLAY = _with("""
SELECT listener_id, x.played_at AS played_at FROM items WHERE valid
QUALIFY row_number() OVER (PARTITION BY listener_id
                           ORDER BY """ + _instant("x.played_at") + """ DESC, x.played_at DESC) = 1""")
CURRENT_CURSORS = _with("SELECT * FROM cursors_now")
ADVANCE_CURSORS = _with("""
SELECT listener_id, played_at FROM (
  SELECT listener_id, played_at FROM listener_cursors
  UNION ALL SELECT listener_id, x.played_at FROM items WHERE valid)
WHERE """ + _is_instant("played_at") + """
QUALIFY row_number() OVER (PARTITION BY listener_id
                           ORDER BY """ + _instant("played_at") + """ DESC, played_at DESC) = 1""")
CURSOR_BOUNDS = _with("""
SELECT listener_id, played_at AS cursor, epoch_ms(""" + _instant("played_at") + """) AS bound_ms,
       CAST(floor(epoch_ms(""" + _instant("played_at") + """) / 1000) AS BIGINT) * 1000 + 60000
         AS reference_bound_ms
FROM cursors_now""")
AFTER_CURSOR = _with("""
SELECT i.page_id, i.item_pos, i.listener_id, i.x.played_at AS played_at
FROM raw i LEFT JOIN cursors_now c ON c.listener_id = i.listener_id
WHERE """ + _is_instant("i.x.played_at") + """
  AND (c.played_at IS NULL
       OR epoch_ms(""" + _instant("i.x.played_at") + """) > epoch_ms(""" + _instant("c.played_at") + """))""")
PLAYS_BEHIND_CURSOR = _with("""
SELECT n.page_id, n.item_pos, n.listener_id, n.played_at, n.song_id, c.played_at AS cursor
FROM n_plays n JOIN cursors_now c ON c.listener_id = n.listener_id
WHERE """ + _instant("n.played_at") + " <= " + _instant("c.played_at"))
RECENT_PLAYS = _with("""
SELECT listener_id, played_at, CAST(rank AS INTEGER) AS rank FROM (
  SELECT listener_id, played_at,
         row_number() OVER (PARTITION BY listener_id
                            ORDER BY """ + _instant("played_at") + """ DESC, played_at DESC) AS rank
  FROM (SELECT DISTINCT listener_id, played_at FROM (
          SELECT listener_id, played_at FROM stored_plays
          UNION ALL SELECT listener_id, played_at FROM d_plays)
        WHERE """ + _is_instant("played_at") + """))
WHERE rank <= 50""")
HAS_PLAYS = _with("""
SELECT (SELECT count(*) FROM items WHERE valid) > 0 AS has_plays,
       (SELECT count(*) FROM pages) AS pages,
       (SELECT count(*) FROM pages WHERE len(items) = 0) AS empty_pages,
       (SELECT count(*) FROM items WHERE valid) AS valid_items""")
UNORDERED_PAGES = _with("""
SELECT page_id, any_value(listener_id) AS listener_id, arg_min(played_at, item_pos) AS first_at,
       arg_max(played_at, (ts, played_at)) AS newest_at
FROM (SELECT page_id, listener_id, item_pos, x.played_at AS played_at, """ + _instant("x.played_at") + """ AS ts
      FROM raw WHERE """ + _is_instant("x.played_at") + """)
GROUP BY page_id
HAVING bool_or(rises)""", extra="") .replace(
    "FROM (SELECT page_id, listener_id, item_pos, x.played_at AS played_at,",
    "FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY page_id ORDER BY item_pos) AS rises FROM "
    "(SELECT page_id, listener_id, item_pos, x.played_at AS played_at,",
).replace("WHERE " + _is_instant("x.played_at") + ")\nGROUP BY", "WHERE " + _is_instant("x.played_at") + "))\nGROUP BY")
LATE_DELIVERIES = _with("""
SELECT a.page_id, a.listener_id, min(b.page_id) AS ahead_page_id,
       (epoch_us(a.best) - epoch_us(a.newest)) // 1000 AS lag_ms
FROM (SELECT p.*, (SELECT max(q.newest) FROM pn q
                   WHERE q.listener_id = p.listener_id AND q.page_id < p.page_id) AS best
      FROM pn p) a
JOIN pn b ON b.listener_id = a.listener_id AND b.page_id < a.page_id AND b.newest = a.best
WHERE a.best > a.newest
GROUP BY a.page_id, a.listener_id, a.best, a.newest""", extra=""",
pn AS (SELECT page_id, any_value(listener_id) AS listener_id, max(""" + _instant("x.played_at") + """) AS newest
       FROM raw WHERE """ + _is_instant("x.played_at") + """ GROUP BY page_id)""")
PLAY_DATES = _with(
    "SELECT page_id, item_pos, x.played_at AS played_at, " + _play_date("x.played_at")
    + " AS date FROM raw WHERE x.played_at IS NOT NULL"
)
RELEASE_DATES = _with("""
SELECT release_date, """ + _release("release_date") + """ AS release_date_parsed,
       CASE WHEN """ + _release("release_date") + """ IS NULL THEN NULL
            WHEN length(release_date) = 10 THEN 'day' WHEN length(release_date) = 7 THEN 'month'
            ELSE 'year' END AS precision
FROM (SELECT DISTINCT x.track.album.release_date AS release_date FROM raw
      WHERE x.track.album.release_date IS NOT NULL)""")
PARSE_INSTANTS = _with("""
SELECT played_at, """ + _instant("played_at") + """ AS instant, epoch_ms(""" + _instant("played_at") + """) AS epoch_ms
FROM (SELECT DISTINCT x.played_at AS played_at FROM raw WHERE x.played_at IS NOT NULL)""")
ZONED_STAMPS = _with("""
SELECT page_id, strftime(timezone('America/Sao_Paulo', fetched_at), '%d-%m-%Y %H:%M:%S:%f') AS stamp,
       strftime(timezone('UTC', fetched_at), '%d-%m-%Y_%H-%M') AS backup_label
FROM pages""")
PAIR_KEY_COLLISIONS = _with("""
SELECT song_id || '-' || artist_id AS unique_id, count(*) AS pairs FROM (
  SELECT DISTINCT song_id, artist_id FROM (
    SELECT song_id, artist_id FROM stored_song_artists UNION ALL SELECT song_id, artist_id FROM pairs_in))
GROUP BY 1 HAVING count(*) > 1""")
STORED_KEY_VIOLATIONS = """
SELECT 'plays' AS table_name, [listener_id, played_at] AS key, count(*) AS rows
FROM stored_plays GROUP BY listener_id, played_at HAVING count(*) > 1
UNION ALL SELECT 'albums', [album_id], count(*) FROM stored_albums GROUP BY album_id HAVING count(*) > 1
UNION ALL SELECT 'artists', [artist_id], count(*) FROM stored_artists GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'song_artists', [unique_id], count(*) FROM stored_song_artists GROUP BY unique_id
  HAVING count(*) > 1"""
STORED_TYPE_VIOLATIONS = """
SELECT 'plays' AS table_name, [listener_id, played_at] AS key, 'album_id' AS "column" FROM stored_plays
  WHERE length(album_id) > 30
UNION ALL SELECT 'plays', [listener_id, played_at], 'played_at' FROM stored_plays WHERE length(played_at) > 25
UNION ALL SELECT 'plays', [listener_id, played_at], 'song_id' FROM stored_plays WHERE length(song_id) > 30
UNION ALL SELECT 'plays', [listener_id, played_at], 'date' FROM stored_plays
  WHERE date IS NOT NULL AND played_at IS NOT NULL AND """ + _play_date("played_at") + """ IS DISTINCT FROM date
UNION ALL SELECT 'albums', [album_id], 'album_id' FROM stored_albums WHERE length(album_id) > 30
UNION ALL SELECT 'albums', [album_id], 'artist_id' FROM stored_albums WHERE length(artist_id) > 30
UNION ALL SELECT 'artists', [artist_id], 'artist_id' FROM stored_artists WHERE length(artist_id) > 30
UNION ALL SELECT 'song_artists', [unique_id], 'artist_id' FROM stored_song_artists WHERE length(artist_id) > 30
UNION ALL SELECT 'song_artists', [unique_id], 'song_id' FROM stored_song_artists WHERE length(song_id) > 30
UNION ALL SELECT 'song_artists', [unique_id], 'unique_id' FROM stored_song_artists WHERE length(unique_id) > 60"""

_LOAD_COUNTS = """
SELECT 'plays' AS table_name, (SELECT count(*) FROM plays_in) AS rows_in,
       (SELECT count(*) FROM plays_in) - (SELECT count(*) FROM d_plays) AS rows_duplicate,
       (SELECT count(*) FROM d_plays) - (SELECT count(*) FROM n_plays) AS rows_existing,
       (SELECT count(*) FROM n_plays) AS rows_inserted
UNION ALL SELECT 'albums', (SELECT count(*) FROM albums_in),
       (SELECT count(*) FROM albums_in) - (SELECT count(*) FROM d_albums),
       (SELECT count(*) FROM d_albums) - (SELECT count(*) FROM n_albums), (SELECT count(*) FROM n_albums)
UNION ALL SELECT 'artists', (SELECT count(*) FROM credits),
       (SELECT count(*) FROM credits) - (SELECT count(*) FROM d_artists),
       (SELECT count(*) FROM d_artists) - (SELECT count(*) FROM n_artists), (SELECT count(*) FROM n_artists)
UNION ALL SELECT 'song_artists', (SELECT count(*) FROM pairs_in),
       (SELECT count(*) FROM pairs_in) - (SELECT count(*) FROM d_pairs),
       (SELECT count(*) FROM d_pairs) - (SELECT count(*) FROM n_pairs), (SELECT count(*) FROM n_pairs)"""
LOAD_BATCH = _with(_LOAD_COUNTS)
CURSOR_LOAD = _with(_LOAD_COUNTS, kept="kept", extra="") .replace(
    "checked AS (",
    """kept AS (
  SELECT r.* FROM raw r LEFT JOIN cursors_now c ON c.listener_id = r.listener_id
  WHERE """ + _is_instant("r.x.played_at") + """
    AND (c.played_at IS NULL
         OR epoch_ms(""" + _instant("r.x.played_at") + """) > epoch_ms(""" + _instant("c.played_at") + """))),
checked AS (""", 1)
REBUILD_STORE = _with("SELECT " + PLAY_COLUMNS + ", CAST(NULL AS TIMESTAMP) AS date_time_inserted FROM d_plays")
BACKUP_CSV = _with(
    "SELECT page_id, CAST(item_pos AS BIGINT) AS ordinal, " + PLAY_COLUMNS + " FROM d_plays"
)
_AFTER = """,
plays_after AS (SELECT listener_id, played_at, song_id, album_id FROM stored_plays
                UNION ALL SELECT listener_id, played_at, song_id, album_id FROM n_plays),
albums_after AS (SELECT album_id, artist_id FROM stored_albums
                 UNION ALL SELECT album_id, artist_id FROM n_albums),
artists_after AS (SELECT artist_id FROM stored_artists UNION ALL SELECT artist_id FROM n_artists),
pairs_after AS (SELECT unique_id, song_id, artist_id, "index" FROM stored_song_artists
                UNION ALL SELECT unique_id, song_id, artist_id, "index" FROM serial),
first_pairs AS (SELECT * FROM pairs_after
                QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY "index") = 1)"""
ORPHAN_ALBUM_PLAYS = _with("""
SELECT DISTINCT listener_id, played_at, album_id FROM plays_after p
WHERE album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM albums_after a WHERE a.album_id = p.album_id)""",
                           extra=_AFTER)
ORPHAN_BRIDGE_SONGS = _with("""
SELECT unique_id, song_id, artist_id FROM first_pairs f
WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM plays_after p WHERE p.song_id = f.song_id)""",
                            extra=_AFTER)
ORPHAN_BRIDGE_ARTISTS = _with("""
SELECT unique_id, song_id, artist_id FROM first_pairs f
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists_after a WHERE a.artist_id = f.artist_id)""",
                              extra=_AFTER)
ORPHAN_ALBUM_ARTISTS = _with("""
SELECT DISTINCT album_id, artist_id FROM albums_after b
WHERE artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artists_after a WHERE a.artist_id = b.artist_id)""",
                             extra=_AFTER)
ATTRIBUTE_DRIFT = _with("""
SELECT table_name, key, column_name, min(stored_value) FILTER (WHERE stored_value IS DISTINCT FROM batch_value)
         AS stored_value, batch_value
FROM (
  SELECT 'albums' AS table_name, b.key, b.column_name, b.value AS batch_value, s.value AS stored_value
  FROM album_b b JOIN album_s s ON s.key = b.key AND s.column_name = b.column_name
  UNION ALL
  SELECT 'artists', b.key, b.column_name, b.value, s.value
  FROM artist_b b JOIN artist_s s ON s.key = b.key AND s.column_name = b.column_name)
GROUP BY table_name, key, column_name, batch_value
HAVING NOT bool_or(stored_value IS NOT DISTINCT FROM batch_value)""", extra=""",
album_b AS (SELECT album_id AS key, k AS column_name, v AS value FROM (
  SELECT album_id, unnest(['album_name', 'album_release_date', 'album_total_tracks', 'album_uri', 'album_url',
                           'album_cover_url', 'artist_id']) AS k,
         unnest([album_name, CAST(album_release_date AS VARCHAR), CAST(album_total_tracks AS VARCHAR), album_uri,
                 album_url, album_cover_url, artist_id]) AS v
  FROM d_albums)),
album_s AS (SELECT album_id AS key, k AS column_name, v AS value FROM (
  SELECT album_id, unnest(['album_name', 'album_release_date', 'album_total_tracks', 'album_uri', 'album_url',
                           'album_cover_url', 'artist_id']) AS k,
         unnest([album_name, CAST(album_release_date AS VARCHAR), CAST(album_total_tracks AS VARCHAR), album_uri,
                 album_url, album_cover_url, artist_id]) AS v
  FROM stored_albums)),
artist_b AS (SELECT artist_id AS key, k AS column_name, v AS value FROM (
  SELECT artist_id, unnest(['artist_name', 'artist_uri', 'artist_url']) AS k,
         unnest([artist_name, artist_uri, artist_url]) AS v FROM d_artists)),
artist_s AS (SELECT artist_id AS key, k AS column_name, v AS value FROM (
  SELECT artist_id, unnest(['artist_name', 'artist_uri', 'artist_url']) AS k,
         unnest([artist_name, artist_uri, artist_url]) AS v FROM stored_artists))""")

ALL = {
    "validate_items": VALIDATE_ITEMS,
    "null_violations": NULL_VIOLATIONS,
    "type_violations": TYPE_VIOLATIONS,
    "item_key_violations": ITEM_KEY_VIOLATIONS,
    "reject_counts": REJECT_COUNTS,
    "explode_items": EXPLODE_ITEMS,
    "project_plays": PROJECT_PLAYS,
    "project_albums": PROJECT_ALBUMS,
    "explode_credits": EXPLODE_CREDITS,
    "project_song_artists": PROJECT_SONG_ARTISTS,
    "dedup_plays": DEDUP_PLAYS,
    "dedup_albums": DEDUP_ALBUMS,
    "dedup_artists": DEDUP_ARTISTS,
    "dedup_song_artists": DEDUP_SONG_ARTISTS,
    "batch_ordinals": BATCH_ORDINALS,
    "new_plays": NEW_PLAYS,
    "new_albums": NEW_ALBUMS,
    "new_artists": NEW_ARTISTS,
    "new_song_artists": NEW_SONG_ARTISTS,
    "assign_serial": ASSIGN_SERIAL,
    "new_plays_per_date": NEW_PLAYS_PER_DATE,
    "latest_play": LATEST_PLAY,
    "current_cursors": CURRENT_CURSORS,
    "advance_cursors": ADVANCE_CURSORS,
    "cursor_bounds": CURSOR_BOUNDS,
    "after_cursor": AFTER_CURSOR,
    "plays_behind_cursor": PLAYS_BEHIND_CURSOR,
    "recent_plays": RECENT_PLAYS,
    "has_plays": HAS_PLAYS,
    "unordered_pages": UNORDERED_PAGES,
    "late_deliveries": LATE_DELIVERIES,
    "play_dates": PLAY_DATES,
    "release_dates": RELEASE_DATES,
    "parse_instants": PARSE_INSTANTS,
    "zoned_stamps": ZONED_STAMPS,
    "pair_key_collisions": PAIR_KEY_COLLISIONS,
    "stored_key_violations": STORED_KEY_VIOLATIONS,
    "stored_type_violations": STORED_TYPE_VIOLATIONS,
    "load_batch": LOAD_BATCH,
    "cursor_load": CURSOR_LOAD,
    "rebuild_store": REBUILD_STORE,
    "backup_csv": BACKUP_CSV,
    "orphan_album_plays": ORPHAN_ALBUM_PLAYS,
    "orphan_bridge_songs": ORPHAN_BRIDGE_SONGS,
    "orphan_bridge_artists": ORPHAN_BRIDGE_ARTISTS,
    "orphan_album_artists": ORPHAN_ALBUM_ARTISTS,
    "attribute_drift": ATTRIBUTE_DRIFT,
}


# Declared JSON types of every page field, by path (``[*]`` for array elements).
_JSON_STRINGS = [
    "$.listener_id", "$.items[*].played_at", "$.items[*].track.id", "$.items[*].track.name",
    "$.items[*].track.external_urls.spotify", "$.items[*].track.album.id", "$.items[*].track.album.name",
    "$.items[*].track.album.release_date", "$.items[*].track.album.uri",
    "$.items[*].track.album.external_urls.spotify", "$.items[*].track.album.artists[*].id",
    "$.items[*].track.album.images[*].url", "$.items[*].track.artists[*].id", "$.items[*].track.artists[*].name",
    "$.items[*].track.artists[*].uri", "$.items[*].track.artists[*].external_urls.spotify",
]
_JSON_INTEGERS = ["$.page_id", "$.items[*].track.duration_ms", "$.items[*].track.popularity",
                  "$.items[*].track.album.total_tracks"]
_JSON_BOOLEANS = ["$.items[*].track.explicit"]
_JSON_OBJECTS = ["$.items[*]", "$.items[*].track", "$.items[*].track.external_urls", "$.items[*].track.album",
                 "$.items[*].track.album.external_urls", "$.items[*].track.album.artists[*]",
                 "$.items[*].track.album.images[*]", "$.items[*].track.artists[*]",
                 "$.items[*].track.artists[*].external_urls"]
_JSON_ARRAYS = ["$.items", "$.items[*].track.album.artists", "$.items[*].track.album.images",
                "$.items[*].track.artists"]


def _types_ok(paths: list[str], allowed: list[str]) -> str:
    kinds = ", ".join("'" + k + "'" for k in allowed + ["NULL"])
    checks = []
    for path in paths:
        t = "json_type(line, '" + path + "')"
        if "[*]" in path:
            checks.append("coalesce(list_bool_and(list_transform(" + t + ", lambda k: k IS NULL OR k IN (" + kinds
                          + "))), true)")
        else:
            checks.append("coalesce(" + t + " IN (" + kinds + "), true)")
    return " AND ".join(checks)


_LINE_TYPES_OK = " AND ".join([
    _types_ok(_JSON_STRINGS, ["VARCHAR"]),
    _types_ok(_JSON_INTEGERS, ["BIGINT", "UBIGINT"]),
    _types_ok(_JSON_BOOLEANS, ["BOOLEAN"]),
    _types_ok(_JSON_OBJECTS, ["OBJECT"]),
    _types_ok(_JSON_ARRAYS, ["ARRAY"]),
])

_LINES = """
lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN NOT json_valid(line) THEN 'corrupt'
              WHEN json_type(line) <> 'OBJECT' THEN 'not_a_page'
              WHEN NOT (""" + _LINE_TYPES_OK + """) THEN 'corrupt'
              WHEN json_type(line, '$.listener_id') IS DISTINCT FROM 'VARCHAR'
                OR json_type(line, '$.page_id') NOT IN ('BIGINT', 'UBIGINT')
                OR json_type(line, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'not_a_page'
              ELSE 'page' END AS status
  FROM landed_lines WHERE trim(line) <> '')"""

READ_LANDED_PAGES = "WITH " + _LINES + """
SELECT file_name, line_no, status,
       CASE WHEN status = 'page' THEN CAST(json_extract(line, '$.page_id') AS BIGINT) END AS page_id,
       CASE WHEN status = 'page' THEN json_extract_string(line, '$.listener_id') END AS listener_id,
       CASE WHEN status = 'page' THEN CAST(json_array_length(line, '$.items') AS INTEGER) END AS item_count
FROM lines"""

REDELIVERED_PAGES = "WITH " + _LINES + """
SELECT page_id, 'play_pages' AS source, count(*) AS copies FROM play_pages GROUP BY page_id HAVING count(*) > 1
UNION ALL
SELECT CAST(json_extract(line, '$.page_id') AS BIGINT), 'landed_lines', count(*) FROM lines
WHERE status = 'page' GROUP BY 1 HAVING count(*) > 1"""

ALL["read_landed_pages"] = READ_LANDED_PAGES
ALL["redelivered_pages"] = REDELIVERED_PAGES

# The page structure for reading a landed line once its types are known to fit.
_PAGE_JSON = (
    '{"listener_id": "VARCHAR", "page_id": "BIGINT", "items": [{"played_at": "VARCHAR", "track": {'
    '"id": "VARCHAR", "name": "VARCHAR", "duration_ms": "BIGINT", "popularity": "BIGINT", "explicit": "BOOLEAN", '
    '"external_urls": {"spotify": "VARCHAR"}, "album": {"id": "VARCHAR", "name": "VARCHAR", '
    '"release_date": "VARCHAR", "total_tracks": "BIGINT", "uri": "VARCHAR", "external_urls": {"spotify": "VARCHAR"}, '
    '"artists": [{"id": "VARCHAR"}], "images": [{"url": "VARCHAR"}]}, "artists": [{"id": "VARCHAR", '
    '"name": "VARCHAR", "uri": "VARCHAR", "external_urls": {"spotify": "VARCHAR"}}]}}]}'
)
_LANDED_PAGES = _LINES + """,
pages AS (
  SELECT j.page_id AS page_id, any_value(j.listener_id) AS listener_id, NULL::TIMESTAMPTZ AS fetched_at,
         any_value(j.items) AS items
  FROM (SELECT json_transform(line, '""" + _PAGE_JSON + """') AS j FROM lines WHERE status = 'page')
  GROUP BY j.page_id)"""

LOAD_LANDED = _with(_LOAD_COUNTS, pages=_LANDED_PAGES)
ALL["load_landed"] = LOAD_LANDED

_REQUIRED = {
    "plays": ("stored_plays", "[listener_id, played_at]",
              ["listener_id", "song_id", "song_name", "song_duration", "song_popularity", "song_explicit",
               "song_url", "played_at", "date", "album_id"]),
    "albums": ("stored_albums", "[album_id]",
               ["album_id", "album_name", "album_release_date", "album_total_tracks", "album_uri", "album_url",
                "album_cover_url", "artist_id"]),
    "artists": ("stored_artists", "[artist_id]", ["artist_id", "artist_name", "artist_uri", "artist_url"]),
    "song_artists": ("stored_song_artists", "[unique_id]", ["song_id", "artist_id", "unique_id", '"index"']),
}


def _null_columns(cols: list[str]) -> str:
    cases = ", ".join("CASE WHEN " + c + " IS NULL THEN '" + c.strip('"') + "' END" for c in cols)
    return "list_filter([" + cases + "], lambda c: c IS NOT NULL)"


STORED_NULL_VIOLATIONS = "\nUNION ALL\n".join(
    "SELECT * FROM (SELECT '" + name + "' AS table_name, " + key + " AS key, " + _null_columns(cols)
    + " AS columns FROM " + source + ") WHERE len(columns) > 0"
    for name, (source, key, cols) in _REQUIRED.items()
)
ALL["stored_null_violations"] = STORED_NULL_VIOLATIONS

_HISTORY = """,
history AS (
  SELECT album_id, moment AS valid_from, lead(moment) OVER (PARTITION BY album_id ORDER BY moment) AS valid_to,
         v.album_name AS album_name, v.album_release_date AS album_release_date, v.album_total_tracks AS album_total_tracks,
         v.album_uri AS album_uri, v.album_url AS album_url, v.album_cover_url AS album_cover_url, v.artist_id AS artist_id
  FROM (
    SELECT album_id, moment, v FROM (
      SELECT a.album_id, """ + _instant("i.x.played_at") + """ AS moment,
             {'album_name': a.album_name, 'album_release_date': a.album_release_date, 'album_total_tracks': a.album_total_tracks,
              'album_uri': a.album_uri, 'album_url': a.album_url, 'album_cover_url': a.album_cover_url, 'artist_id': a.artist_id} AS v
      FROM albums_in a JOIN items i USING (page_id, item_pos)
      QUALIFY row_number() OVER (PARTITION BY a.album_id, moment ORDER BY page_id, item_pos) = 1)
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY moment) = 1
         OR v IS DISTINCT FROM lag(v) OVER (PARTITION BY album_id ORDER BY moment)))"""
ALBUM_HISTORY = _with("SELECT * FROM history", extra=_HISTORY)
ALL["album_history"] = ALBUM_HISTORY

PLAYS_AS_OF = _with("""
SELECT p.listener_id, p.played_at, p.song_id, p.album_id, h.album_name, h.album_release_date, h.album_cover_url, h.valid_from
FROM (SELECT listener_id, played_at, song_id, album_id FROM stored_plays
      UNION ALL SELECT listener_id, played_at, song_id, album_id FROM n_plays) p
LEFT JOIN history h ON h.album_id = p.album_id AND h.valid_from <= """ + _instant("p.played_at") + """
                   AND coalesce(h.valid_to > """ + _instant("p.played_at") + """, true)""", extra=_HISTORY)
ALL["plays_as_of"] = PLAYS_AS_OF

LISTENER_RETENTION = """
WITH active AS (SELECT DISTINCT listener_id, CAST(date_trunc('month', date) AS DATE) AS month FROM stored_plays WHERE date IS NOT NULL),
cohorts AS (SELECT listener_id, min(month) AS cohort FROM active GROUP BY listener_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
grid AS (SELECT cohort, cohort_size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
         FROM sizes)
SELECT g.cohort, g.month, CAST(date_diff('month', g.cohort, g.month) AS INTEGER) AS months_after, g.cohort_size,
       count(a.listener_id) AS listeners, count(a.listener_id) / g.cohort_size AS retained_share
FROM grid g LEFT JOIN (active JOIN cohorts USING (listener_id)) a ON a.cohort = g.cohort AND a.month = g.month
GROUP BY g.cohort, g.month, g.cohort_size"""
ALL["listener_retention"] = LISTENER_RETENTION

PEAK_LISTENERS = """
WITH spans AS (
  SELECT listener_id, began, began + to_milliseconds(song_duration) AS ended
  FROM (SELECT listener_id, song_duration, """ + _instant("played_at") + """ AS began FROM stored_plays)
  WHERE began IS NOT NULL AND song_duration > 0),
moments AS (
  SELECT DISTINCT began AS moment FROM spans
  UNION SELECT CAST(unnest(generate_series(CAST(began AS DATE) + INTERVAL 1 DAY, ended - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS TIMESTAMP)
  FROM spans),
listening AS (
  SELECT m.moment, count(DISTINCT s.listener_id) AS n FROM moments m JOIN spans s ON s.began <= m.moment AND s.ended > m.moment GROUP BY m.moment)
SELECT CAST(moment AS DATE) AS date, n AS peak, moment AS peak_at FROM listening
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1"""
ALL["peak_listeners"] = PEAK_LISTENERS
