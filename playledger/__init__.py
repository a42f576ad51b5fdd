"""playledger: Spark-native loading of nested listening history into keyed, append-only tables.

The package turns pages of "recently played" events (one page per delivery, many
listeners) into four analysis tables -- plays, albums, artists and the song-artist
bridge -- deduplicates them deterministically, checks keys, types and references,
and appends only keys the store has not seen, in batch or with Structured Streaming.
"""

__all__ = ["schemas"]
