"""Key construction and nested field access."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_field(col, path: str) -> Column:
    """Read a value by a dotted path of struct fields; null if any step is null."""
    c = F.col(col) if isinstance(col, str) else col
    return reduce(lambda acc, name: acc.getField(name), path.split("."), c)


def first_element(array, field: str | None = None) -> Column:
    """Element 0 of an array (or one of its fields); null for a null or empty array."""
    a = F.col(array) if isinstance(array, str) else array
    head = F.get(a, 0)
    return head.getField(field) if field else head


def pair_key(song_id, artist_id) -> Column:
    """The bridge key ``song_id-artist_id``.

    ``concat`` (not ``concat_ws``) so that a null id gives a null key instead of
    inventing one. The format is ambiguous when ids contain hyphens; see
    ``pair_key_collisions``.
    """
    s = F.col(song_id) if isinstance(song_id, str) else song_id
    a = F.col(artist_id) if isinstance(artist_id, str) else artist_id
    return F.concat(s, F.lit("-"), a)
