"""Time windows over a timestamp column, aligned to the epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: The last time that a timestamp can hold.
MAX_MICROS = 2 ** 63 - 1


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def tumbling_start(ts: Column, seconds: float) -> Column:
    """Start of the ``seconds``-long tumbling window holding ``ts``.

    Exact integer arithmetic on microseconds (``pmod`` keeps times before
    the epoch in the right window).
    """
    us = F.unix_micros(ts)
    start = F.try_subtract(us, F.pmod(us, F.lit(_micros(seconds))))
    return F.timestamp_micros(F.coalesce(start, F.when(us.isNotNull(), F.lit(-MAX_MICROS - 1))))


def shift(ts: Column, seconds: float) -> Column:
    """``ts`` moved by a number of seconds, at most to the first or last time
    that a timestamp can hold."""
    us = F.unix_micros(ts)
    last = F.lit(MAX_MICROS if seconds > 0 else -MAX_MICROS - 1)
    return F.timestamp_micros(F.coalesce(F.try_add(us, F.lit(_micros(seconds)).cast("long")), F.when(us.isNotNull(), last)))


def tumbling(ts: Column, seconds: float) -> tuple[Column, Column]:
    """(start, end) of the tumbling window holding ``ts``."""
    start = tumbling_start(ts, seconds)
    return start, shift(start, seconds)


def sliding_starts(ts: Column, size_seconds: float, slide_seconds: float) -> Column:
    """Array of the starts of every sliding window holding ``ts``
    (``size / slide`` windows, when the size is a multiple of the slide)."""
    last = tumbling_start(ts, slide_seconds)
    count = int(round(size_seconds / slide_seconds))
    return F.array(*[shift(last, -slide_seconds * k) for k in range(count - 1, -1, -1)])
