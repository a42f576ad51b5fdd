"""Versions of album attributes over time, and what held at the moment of a play.

An album that everybody plays has a large part of all rows. Its time is therefore cut into blocks, in which versions are
found independently. Only one or two rows per block have to know their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.instants import parse_instant
from playledger.operators.items import project_albums

ATTRIBUTES = ["album_name", "album_release_date", "album_total_tracks", "album_uri", "album_url", "album_cover_url", "artist_id"]
#: Length of a block of an album's time.
BLOCK_MINUTES = 60


def _block(at: str, minutes: int) -> Column:
    return F.floor(F.unix_micros(at) / (60_000_000 * minutes))


def album_history(valid_items: DataFrame, block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """Every version of an album's attributes, with the time from which and up to which it held.

    Each valid item observes its album when it was played, however late its page landed. Of several observations at
    one instant the first in payload order counts. A version ends when an observation differs in any attribute, so
    earlier values that return open a new one. ``valid_to`` is null for the last version.
    """
    seen = project_albums(valid_items, parse_instant("item.played_at").alias("at")).where("album_id is not null and at is not null")
    seen = seen.select("album_id", _block("at", block_minutes).alias("block"), "at", "page_id", "item_pos", F.struct(*ATTRIBUTES).alias("value"))
    seen = seen.sortWithinPartitions("album_id", "at")  # an album's texts repeat, so they take little of the shuffle side by side

    within = Window.partitionBy("album_id", "block").orderBy("at", "page_id", "item_pos")
    seen = seen.withColumn("is_repeat", F.lag("at").over(within).eqNullSafe(F.col("at"))).where("not is_repeat")
    seen = seen.withColumns({"before": F.lag("value").over(within), "is_first": F.row_number().over(within) == 1})
    changes = seen.where(F.col("is_first") | ~F.col("value").eqNullSafe(F.col("before"))).withColumn("next", F.lead("at").over(within))

    # Only the first and last change of a block (inner_block is null) meet those of other blocks.
    inner = F.when(~F.col("is_first") & F.col("next").isNotNull(), F.col("block"))
    changes = changes.select("album_id", inner.alias("inner_block"), "at", "value", "is_first", "next")
    across = Window.partitionBy("album_id", "inner_block").orderBy("at")
    # A block's first row opens a version only if the block before ended with other values.
    opens = ~F.col("is_first") | ~F.lag("value").over(across).eqNullSafe(F.col("value"))
    changes = changes.withColumn("opens", opens).withColumn("starts", F.when(F.col("opens"), F.col("at")).otherwise(F.col("next")))
    changes = changes.where("starts is not null").withColumn("later", F.lead("starts").over(across))
    return changes.where("opens").select(
        "album_id", F.col("at").alias("valid_from"), F.coalesce("next", "later").alias("valid_to"), *(F.col("value")[k].alias(k) for k in ATTRIBUTES)
    )


def plays_as_of(plays: DataFrame, versions: DataFrame, block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """Each play with its album's name, release date and cover as they were when it was played.

    ``versions`` is what :func:`album_history` returns. A play gets nulls if its album was never observed or only
    later, or if its ``played_at`` is no instant. Every row of ``plays`` gives one row.
    """
    shown = ["album_name", "album_release_date", "album_cover_url", "valid_from"]
    own = ["listener_id", "played_at", "song_id", "album_id"]
    start = versions.select("album_id", F.col("valid_from").alias("at"), F.struct(*shown).alias("version"), F.lit(False).alias("is_play"))
    start = start.withColumn("block", _block("at", block_minutes))
    played = plays.select(*own, parse_instant("played_at").alias("at"), F.lit(True).alias("is_play")).withColumn("block", _block("at", block_minutes))

    block = ["album_id", "block"]
    so_far = Window.partitionBy(*block).orderBy("at", "is_play").rowsBetween(Window.unboundedPreceding, 0)
    events = played.unionByName(start, allowMissingColumns=True).withColumn("now", F.last("version", ignorenulls=True).over(so_far))

    # What held when a block with plays began: the last version of an earlier block.
    blocks = played.where("album_id is not null and block is not null").select(*block).distinct().withColumn("is_start", F.lit(True))
    ends = start.groupBy(block).agg(F.max_by("version", "at").alias("version"), F.lit(False).alias("is_start"))
    earlier = Window.partitionBy("album_id").orderBy("block", F.desc("is_start")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.unionByName(ends, allowMissingColumns=True).withColumn("before", F.last("version", ignorenulls=True).over(earlier))
    found = events.where("is_play").join(blocks.where("is_start").select(*block, "before"), block, "left").withColumn("held", F.coalesce("now", "before"))
    return found.select(*own, *(F.col("held")[k].alias(k) for k in shown))
