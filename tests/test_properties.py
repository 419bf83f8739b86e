"""Randomised checks: encode/decode round trip and keyed merges against a model."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import normalise, spark_rows
from tidelake.functions.decode import decode_messages
from tidelake.functions.encode import encode_event
from tidelake.operators.upsert import latest_per_key, merge_by_key
from tidelake.schema import EVENT_FIELDS, EVENT_SCHEMA

# Made-up text: accents, decomposed forms, emoji, quotes, backslashes, newlines
# and padding, as customers type them.
TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(
    list("aAéÉéü ß_-.@\"\\\n\t") + ["😀", "☆", "Ω"]), max_size=12))
INT = st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))
AMOUNT = st.one_of(st.none(), st.integers(-50000, 50000).map(lambda c: c / 100))
DATE = st.one_of(st.none(), st.dates(dt.date(1970, 1, 1), dt.date(2999, 12, 31)))
TS = st.one_of(st.none(), st.datetimes(dt.datetime(1971, 1, 1), dt.datetime(2999, 1, 1)))

KINDS = {"IntegerType()": INT, "StringType()": TEXT, "FloatType()": AMOUNT,
         "DateType()": DATE, "TimestampType()": TS}
EVENT = st.tuples(*[KINDS[repr(f.dataType)] for f in EVENT_SCHEMA.fields])


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(EVENT, min_size=1, max_size=40))
def test_encode_then_decode_gives_every_field_back(spark, events):
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    body = df.select(encode_event(EVENT_FIELDS).cast("binary").alias("body"))
    back = decode_messages(body)
    assert normalise(spark_rows(back), 6) == normalise(spark_rows(df), 6)


def test_merges_match_a_dictionary_model(spark):
    rnd = random.Random(7)
    keys = [(rnd.choice([None, 1, 2]), rnd.choice([None, "a", "b"])) for _ in range(12)]
    schema = "k1 int, k2 string, v double"
    target = {k: float(i) for i, k in enumerate(dict.fromkeys(keys[:6]))}
    model = dict(target)
    batches = []
    for b in range(4):
        batch = {k: rnd.choice([None, float(b * 10 + i)]) for i, k in enumerate(rnd.sample(keys, 5))}
        batches.append(batch)
        model.update(batch)
    # Sequential merges, one batch at a time.
    current = spark.createDataFrame([(*k, v) for k, v in target.items()], schema)
    for batch in batches:
        current = merge_by_key(current, spark.createDataFrame(
            [(*k, v) for k, v in batch.items()], schema), ("k1", "k2"))
    want = normalise([(*k, v) for k, v in model.items()])
    assert normalise(spark_rows(current)) == want
    # Collapsing all batches to their latest row per key, then one merge.
    updates = spark.createDataFrame(
        [(b, *k, v) for b, batch in enumerate(batches) for k, v in batch.items()],
        "batch_id int, " + schema)
    latest = latest_per_key(updates, ("k1", "k2"))
    once = merge_by_key(spark.createDataFrame([(*k, v) for k, v in target.items()], schema),
                        latest, ("k1", "k2"))
    assert normalise(spark_rows(once)) == want
