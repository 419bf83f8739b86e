"""Publishing outbox records and decoding them back."""

from __future__ import annotations

import json

from tests.compare import assert_same_rows
from tidelake.layout import Lake
from tidelake.plans import duckdb_sql, outbox
from tidelake.schema import BRONZE_TRANSACTIONS, EVENT_FIELDS
from tidelake.sources.tables import read_table
from tidelake.streaming.pipeline import await_all, drain_bronze
from tidelake.streaming.publish import outbox_stream, start_outbox_publisher


def test_derive_fields(spark, medium):
    assert_same_rows(outbox.event_derive_fields(spark, medium),
                     duckdb_sql.EVENT_DERIVE_FIELDS_SQL, medium)


def test_publish_writes_all_seventeen_fields(spark, small):
    rows = outbox.event_publish(spark, small).collect()
    assert rows
    for r in rows:
        body = json.loads(r.body)
        assert set(body) == set(EVENT_FIELDS)
        if body["timestamp"] is not None:
            assert body["timestamp"].endswith("Z") or "+" in body["timestamp"][19:]


def test_roundtrip_gives_back_outbox_fields(spark, medium):
    assert_same_rows(outbox.outbox_roundtrip(spark, medium), duckdb_sql.OUTBOX_ROUNDTRIP_SQL,
                     medium, places=6)


def test_roundtrip_odd(spark, data_root):
    odd = str(data_root / "odd")
    assert_same_rows(outbox.outbox_roundtrip(spark, odd), duckdb_sql.OUTBOX_ROUNDTRIP_SQL,
                     odd, places=6)


def test_pseudonym_template_is_a_parameter(spark, small):
    rows = outbox.event_derive_fields(spark, small, prefix="<", suffix=">").collect()
    named = [r.pseudonym for r in rows if r.pseudonym is not None]
    assert named and all(p.startswith("<") and p.endswith(">") and "_" in p for p in named)


def test_streamed_outbox_feeds_bronze(spark, small, scratch_dir):
    lake = Lake(scratch_dir + "/lake")
    landing = scratch_dir + "/landing"
    await_all([start_outbox_publisher(outbox_stream(spark, small, "tx_outbox.parquet"), landing,
                                      lake.checkpoint("publisher"))])
    drain_bronze(spark, landing, lake, tables=(BRONZE_TRANSACTIONS,))
    bronze = read_table(spark, lake.table_path(BRONZE_TRANSACTIONS), BRONZE_TRANSACTIONS)
    assert_same_rows(bronze, duckdb_sql.OUTBOX_ROUNDTRIP_SQL, small, places=6)
