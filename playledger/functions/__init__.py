"""Scalar column functions: timestamps, dates, keys and nested access.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never depend on the session time zone unless stated.
"""

from playledger.functions.instants import (
    backup_label,
    cursor_bound,
    epoch_ms,
    is_instant,
    parse_instant,
    play_date,
    release_date,
    release_precision,
    zoned_stamp,
)
from playledger.functions.keys import first_element, nested_field, pair_key

__all__ = [
    "backup_label",
    "cursor_bound",
    "epoch_ms",
    "first_element",
    "is_instant",
    "nested_field",
    "pair_key",
    "parse_instant",
    "play_date",
    "release_date",
    "release_precision",
    "zoned_stamp",
]
