"""Timestamp and date parsing and formatting.

Play timestamps are ISO-8601 UTC text (``2025-03-01T01:00:00.123Z``, the fraction
optional). They are the play key as text and are parsed only to order plays and
to compute cursor bounds. Every function here gives the same result under any
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC instant: date, 'T', time, an optional 1-6 digit fraction, then 'Z'.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z"
# The parser pattern: 'X' reads the trailing Z as UTC, so no session zone is used.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
# Release dates come at year, month or day precision.
RELEASE_PATTERN = r"^(\d{4})(-(\d{2})(-(\d{2}))?)?\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# Log stamps are written in Sao Paulo time, day first, microseconds after a colon.
LOG_ZONE = "America/Sao_Paulo"
LOG_STAMP_FORMAT = "dd-MM-yyyy HH:mm:ss:SSSSSS"
# Backup names carry a minute-resolution UTC label.
BACKUP_LABEL_FORMAT = "dd-MM-yyyy_HH-mm"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year_ok(text: Column) -> Column:
    return F.substring(text, 1, 4) != F.lit("0000")


def is_instant(text) -> Column:
    """True when the text is an ISO-8601 UTC instant naming a real moment."""
    return parse_instant(text).isNotNull()


def parse_instant(text) -> Column:
    """The UTC instant written by the text, or null for any other shape.

    Strings without a fraction are whole seconds, so ``...08Z`` orders before
    ``...08.446Z`` by instant even though it sorts after it as text.
    """
    t = _col(text)
    shaped = t.rlike(INSTANT_PATTERN) & _year_ok(t)
    return F.when(shaped, F.try_to_timestamp(t, F.lit(INSTANT_FORMAT)))


def epoch_ms(text) -> Column:
    """Epoch milliseconds of an instant string (null when it is not one)."""
    return F.unix_millis(parse_instant(text))


def play_date(text) -> Column:
    """The calendar date written in the first ten characters, independent of time zone."""
    head = F.substring(_col(text), 1, 10)
    ok = head.rlike(DATE_PATTERN) & _year_ok(head)
    return F.when(ok, F.try_to_date(head, "yyyy-MM-dd"))


def _release_parts(text) -> tuple[Column, Column, Column, Column]:
    t = _col(text)
    y = F.regexp_extract(t, RELEASE_PATTERN, 1)
    m = F.regexp_extract(t, RELEASE_PATTERN, 3)
    d = F.regexp_extract(t, RELEASE_PATTERN, 5)
    ok = t.rlike(RELEASE_PATTERN) & (y != F.lit("0000"))
    return ok, y, m, d


def release_date(text) -> Column:
    """Parse a release date of year, month or day precision; missing parts are 01.

    ``1999`` gives 1999-01-01 and ``1999-07`` 1999-07-01; ``0000``, ``1999-02-30``
    or any other shape (including surrounding spaces) give null.
    """
    ok, y, m, d = _release_parts(text)
    full = F.concat_ws(
        "-",
        y,
        F.when(m == "", F.lit("01")).otherwise(m),
        F.when(d == "", F.lit("01")).otherwise(d),
    )
    return F.when(ok, F.try_to_date(full, "yyyy-MM-dd"))


def release_precision(text) -> Column:
    """``day``, ``month`` or ``year`` for a parseable release date, else null."""
    ok, _, m, d = _release_parts(text)
    precision = F.when(d != "", F.lit("day")).when(m != "", F.lit("month")).otherwise(F.lit("year"))
    return F.when(ok & release_date(text).isNotNull(), precision)


def _wall_clock(micros: Column) -> Column:
    """A timestamp_ntz whose fields are the UTC wall clock of epoch microseconds."""
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = micros - days * F.lit(_MICROS_PER_DAY)
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    secs = (rest / F.lit(1_000_000)).cast("decimal(18,6)")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def zoned_stamp(ts, zone: str = LOG_ZONE, fmt: str = LOG_STAMP_FORMAT) -> Column:
    """Format an instant as wall-clock text in ``zone``, whatever the session time zone."""
    shifted = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    return F.date_format(_wall_clock(shifted), fmt)


def backup_label(ts) -> Column:
    """Minute-resolution UTC label used in backup folder names."""
    return F.date_format(_wall_clock(F.unix_micros(_col(ts))), BACKUP_LABEL_FORMAT)


def cursor_bound(text, offset_ms: int = 0, whole_seconds: bool = False) -> Column:
    """Lower bound, in epoch milliseconds, for the fetch after a cursor.

    The defaults give the exact instant. ``whole_seconds=True, offset_ms=60000``
    reproduces the old single-host rule: truncate to seconds, add one minute.
    """
    ts = parse_instant(text)
    base = F.unix_seconds(ts) * F.lit(1000) if whole_seconds else F.unix_millis(ts)
    return base + F.lit(offset_ms)
