"""Encoding events as flat JSON message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidelake.schema import EVENT_FIELDS

# Writer settings: nulls are written as JSON null rather than left out,
# timestamps keep microseconds and always carry their offset (Z for UTC),
# dates are yyyy-MM-dd.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def encode_event(fields: list[str] | tuple[str, ...] = tuple(EVENT_FIELDS)) -> Column:
    """JSON text of one flat object holding the given event columns."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), JSON_WRITE_OPTIONS)
