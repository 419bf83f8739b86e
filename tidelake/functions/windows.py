"""Event-time windows and time-zone independent dates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.schema import WINDOW_DURATION

_MICROS_PER_DAY = 86_400_000_000
_UNIT_MICROS = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
                "minute": 60_000_000, "hour": 3_600_000_000, "day": _MICROS_PER_DAY}


def duration_micros(duration: str) -> int:
    """Length of a duration such as ``"30 minutes"`` in microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", duration.lower())
    if not m or m.group(2) not in _UNIT_MICROS:
        raise ValueError(f"unsupported duration {duration!r}")
    return int(m.group(1)) * _UNIT_MICROS[m.group(2)]


def window_start(ts: Column, duration: str = WINDOW_DURATION) -> Column:
    """Start of the tumbling ``[start, start + duration)`` window holding
    ``ts``, aligned to 1970-01-01T00:00Z; null when ``ts`` is null."""
    size = F.lit(duration_micros(duration))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def window_end(start: Column, duration: str = WINDOW_DURATION) -> Column:
    """End of the window starting at ``start`` (exclusive)."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(duration_micros(duration)))


def split_window(window: str = "window") -> list[Column]:
    """``window_start`` and ``window_end`` columns of a window struct."""
    return [F.col(f"{window}.start").alias("window_start"),
            F.col(f"{window}.end").alias("window_end")]


def utc_hour(ts: Column) -> Column:
    """UTC hour of an instant as text, ``yyyy-MM-ddTHH``, whatever the session
    time zone; sorts in time order."""
    micros = F.unix_micros(ts)
    hour = F.pmod(F.floor(micros / 3_600_000_000), F.lit(24)).cast("int")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), F.lpad(hour.cast("string"), 2, "0"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Used for partition columns, which must not move when a session's time
    zone differs from the one that wrote the table.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))
