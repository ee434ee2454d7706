"""Millisecond time arithmetic, exact in integers and independent of the session time zone.

Any bigint is a valid event time, so the helpers use overflow-checked arithmetic and give
NULL where a pane or a calendar date cannot be represented, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The last millisecond whose microseconds since 1970 fit a timestamp; the first is its negative.
_LAST_MS = (2**63 - 1) // 1000


def epoch_ms_to_timestamp(ms) -> Column:
    """The instant ``ms`` milliseconds after 1970-01-01 00:00:00 UTC, as a timestamp (NULL where none can hold it)."""
    return F.when(_col(ms).between(-_LAST_MS, _LAST_MS), F.timestamp_millis(_col(ms)))


# Days since 1970-01-01 of 0001-01-01 and 9999-12-31, the range of a SQL date.
_FIRST_DAY = -719_162
_LAST_DAY = 2_932_896


def pane_start(ms, pane_ms: int) -> Column:
    """Start of the epoch-aligned tumbling pane of length ``pane_ms`` holding ``ms``."""
    ms = _col(ms)
    return F.try_subtract(ms, F.pmod(ms, F.lit(pane_ms)))


def pane_end(ms, pane_ms: int) -> Column:
    """Exclusive end of the pane holding ``ms``; its last millisecond is one less."""
    return F.try_add(pane_start(ms, pane_ms), F.lit(pane_ms).cast("long"))


def utc_date_of_ms(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value (NULL outside the years 1-9999)."""
    ms = _col(ms)
    days = F.floor(ms / F.lit(MS_PER_DAY))
    in_range = days.between(_FIRST_DAY, _LAST_DAY)
    return F.when(in_range, F.date_from_unix_date(days.cast("int")))
