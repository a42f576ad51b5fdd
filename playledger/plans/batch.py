"""A batch of pages on its way into the store.

The pages are parsed, cursor-filtered if asked, exploded and validated once; the
validated items are staged to Parquet so the four tables, the rejects and the
counts all read the same materialised items instead of re-reading the pages.
Deduplicated batch tables are staged too: their row counts then come from file
metadata, and the anti-join can check the batch's key count before deciding to
broadcast it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playledger.operators import dedup, items as it
from playledger.sources.store import observed, stage, stage_counted

STAGED_ITEM_COLUMNS = ["page_id", "listener_id", "item_pos", "item", "rules", "valid"]


class Batch:
    """Validated items of a set of pages, with lazily staged derived tables."""

    def __init__(self, pages: DataFrame, scratch: str, bounds: DataFrame | None = None,
                 credit_ordinals: bool = False, stage_items: bool = True):
        self.pages = pages
        self.scratch = scratch.rstrip("/")
        self.bounds = bounds
        self.credit_ordinals = credit_ordinals
        self.stage_items = stage_items
        self._tables: dict[str, tuple[DataFrame, int]] = {}

    def _path(self, name: str) -> str:
        return f"{self.scratch}/{name}"

    @cached_property
    def _staged_items(self) -> tuple[DataFrame, Observation]:
        checked = it.checked_items(self.pages, self.bounds).select(*STAGED_ITEM_COLUMNS)
        watched, obs = observed(
            checked,
            valid=F.count(F.when(F.col("valid"), 1)),
            invalid=F.count(F.when(~F.col("valid"), 1)),
        )
        return stage(watched, self._path("items")), obs

    @property
    def items(self) -> DataFrame:
        """Validated items: staged once when several tables are built from them,
        or a lazy plan when a single table is (``stage_items=False``)."""
        if not self.stage_items:
            return it.checked_items(self.pages, self.bounds).select(*STAGED_ITEM_COLUMNS)
        return self._staged_items[0]

    def _observed(self, name: str, valid: bool) -> int:
        try:
            return int(self._staged_items[1].get[name])
        except Exception:
            return self.items.where(F.col("valid") == F.lit(valid)).count()

    @property
    def has_valid(self) -> bool:
        return self._observed("valid", True) > 0

    @property
    def has_rejects(self) -> bool:
        return self._observed("invalid", False) > 0

    @cached_property
    def valid(self) -> DataFrame:
        return it.valid_items(self.items)

    @cached_property
    def credits(self) -> DataFrame:
        """Track artists of valid items.

        With ordinals, only the first credit of each song and artist is kept, since the tables need no other. They are
        staged, and the numbering, which shuffles every credit, moves nothing but positions.
        """
        credits = it.explode_credits(self.valid)
        if not self.credit_ordinals:
            return credits
        position = F.struct(*dedup.CREDIT_ORDER).alias("position")  # as one key, positions without a page id match too
        numbered = it.with_credit_ordinals(credits.select(*dedup.CREDIT_ORDER)).select(position, "credit_ordinal")
        first = dedup.first_credits(credits).select("*", position).join(numbered, "position").drop("position")
        return stage(first, self._path("credits"))

    def build(self, name: str) -> DataFrame:
        """A deduplicated batch table, as a lazy plan."""
        if name == "plays":
            return dedup.dedup_plays(it.project_plays(self.valid))
        if name == "albums":
            return dedup.dedup_albums(it.project_albums(self.valid))
        if name == "artists":
            return dedup.dedup_artists(it.project_artists(self.credits))
        return dedup.dedup_song_artists(it.project_song_artists(self.credits))

    def staged_table(self, name: str) -> tuple[DataFrame, int]:
        """A deduplicated batch table, staged, with its row count (distinct keys)."""
        if name not in self._tables:
            self._tables[name] = stage_counted(self.build(name), self._path(name))
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        return self.staged_table(name)[0]

    @property
    def plays(self) -> DataFrame:
        return self.table("plays")

    @property
    def albums(self) -> DataFrame:
        return self.table("albums")

    @property
    def artists(self) -> DataFrame:
        return self.table("artists")

    @property
    def song_artists(self) -> DataFrame:
        return self.table("song_artists")

    @cached_property
    def input_counts(self) -> dict[str, int]:
        """Rows built per table: one play and album per valid item, one artist and
        bridge row per credit, counting each item of a redelivered page once."""
        n_credits = F.coalesce(F.size("item.track.artists"), F.lit(0))
        row = (
            self.valid.select("page_id", "item_pos", n_credits.alias("nc"))
            .dropDuplicates(["page_id", "item_pos"])
            .agg(F.count(F.lit(1)).alias("items"), F.sum("nc").alias("credits"))
            .first()
        )
        n_items, n_credits = int(row["items"] or 0), int(row["credits"] or 0)
        return {"plays": n_items, "albums": n_items, "artists": n_credits, "song_artists": n_credits}
