"""Decoding raw message bodies into the fixed 17-field event.

Every body is read against the same fixed schema; nothing is inferred.  The
parser is the JVM-side ``from_json``: a field that is missing, mistyped, out
of range or not a valid date or time becomes null while the other fields
survive, and a body that is not a JSON object gives an all-null event.  No
message is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.schema import EVENT_FIELDS, EVENT_SCHEMA

# Parser settings: double quotes only, and dates strictly yyyy-MM-dd.  Setting
# the format also switches off the lenient fallback parser, so "2024-5-7" is null.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}

# The event time is read as text: the parser would take a bare number for one.
TEXT_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "timestamp" else f.dataType, True)
    for f in EVENT_SCHEMA.fields])

# ISO-8601 with up to six fraction digits and an optional offset.
EVENT_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"


def body_text(body: Column) -> Column:
    """UTF-8 text of a binary body, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def event_time(text: Column) -> Column:
    """The instant an ISO-8601 text names, null for any other text.

    No offset means UTC, whatever the session time zone.
    """
    utc = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME), utc.try_cast("timestamp"))


def parse_body(body: Column) -> Column:
    """All values of a binary body, as an array of events.

    Read as an array, a body with text or another object after the first is
    malformed or gives two events, where a plain parser would stop after one.
    """
    text = F.concat(F.lit("["), body_text(body), F.lit("]"))
    return F.from_json(text, T.ArrayType(TEXT_SCHEMA), JSON_OPTIONS)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One event row per message row; broker columns dropped unless kept."""
    decoded = messages.select(*keep, parse_body(F.col("body")).alias("events"))
    event_cols = []
    for name in EVENT_FIELDS:
        c = F.when(F.size("events") == 1, F.get("events", F.lit(0))[name])
        if name == "timestamp":
            c = event_time(c)
        if name == "amount":
            # NaN and infinities only come from quoted "NaN"/"Infinity" text or
            # numbers beyond the float range; neither is a valid amount.
            c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
        event_cols.append(c.alias(name))
    return decoded.select(*keep, *event_cols)


def is_undecodable(event_cols: list[str] | None = None) -> Column:
    """True when every event field is null: the body gave nothing usable."""
    names = event_cols or EVENT_FIELDS
    return reduce(lambda a, b: a & b, [F.col(n).isNull() for n in names])
