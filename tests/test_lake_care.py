"""Rollback of update batches, bronze retention and change exports, against results built from scratch."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.compare import normalise, spark_rows
from tidelake.functions.decode import decode_messages
from tidelake.layout import Lake
from tidelake.operators.gold import gold_join
from tidelake.operators.upsert import latest_per_key, merge_by_key
from tidelake.plans import changes, retention, rollback
from tidelake.plans.gold import stored_windows
from tidelake.plans.silver import silver_from_events
from tidelake.schema import BRONZE_TABLES, GOLD, SERVING_COLUMNS, SILVER_TABLES, SILVER_TRANSACTIONS
from tidelake.sources.tables import read_table
from tidelake.streaming.pipeline import run_once
from tidelake.streaming.silver import read_change_feed


def rows_of(df):
    return normalise(spark_rows(df))


def gold_of(messages):
    events = decode_messages(messages)
    return gold_join(*(silver_from_events(events, spec) for spec in SILVER_TABLES))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_withdrawn_batches_leave_gold_as_if_never_merged(spark, data_root, name):
    folder = str(data_root / name)
    tx, logs, posts = stored_windows(spark, folder)
    updates = spark.read.parquet(f"{folder}/tx_window_updates.parquet")

    def without(batches):
        left = latest_per_key(updates.where(~F.col("batch_id").isin(batches)), SILVER_TRANSACTIONS.keys)
        return rows_of(gold_join(merge_by_key(tx, left, SILVER_TRANSACTIONS.keys), logs, posts).select(*GOLD.columns))

    assert rows_of(rollback.lake_batch_rollback(spark, folder)) == without([6])
    lake = Lake(rollback.new_lake(spark, "test").root)
    rollback.versioned_transactions(spark, folder, lake)

    def gold():
        return rows_of(read_table(spark, lake.table_path(GOLD), GOLD))

    rollback.withdraw_batches(spark, lake, logs, posts, (2, 999_999))
    rollback.withdraw_batches(spark, lake, logs, posts, (2,))
    assert gold() == without([2])
    rollback.withdraw_batches(spark, lake, logs, posts, tuple(r[0] for r in updates.select("batch_id").distinct().collect()))
    assert gold() == rows_of(gold_join(tx, logs, posts).select(*GOLD.columns))


def test_archived_rows_leave_bronze_and_nothing_else_changes(spark, small):
    lake = retention.archived_lake(spark, small, retention.DEFAULT_HORIZON, retention.DEFAULT_CUT)
    messages = spark.read.parquet(f"{small}/messages.parquet")
    old = (F.col("timestamp") < F.lit(retention.DEFAULT_HORIZON)) & (F.col("enqueued_at") < F.lit(retention.DEFAULT_CUT))
    events = decode_messages(messages, keep=("enqueued_at",)).withColumn("old", F.coalesce(old, F.lit(False)))
    for spec in BRONZE_TABLES:
        for path, part in ((lake.archive(spec), "old"), (lake.table_path(spec), "not old")):
            assert rows_of(read_table(spark, path, spec)) == rows_of(events.where(part).select(*spec.columns))
    want = events.selectExpr("cast(timestamp as date) as d", "old").groupBy("d").agg(F.count_if(F.col("old")), F.count_if(~F.col("old")))
    found = retention.row_places(spark, lake)
    for spec in BRONZE_TABLES:
        assert rows_of(found.where(F.col("table_name") == spec.name).drop("table_name")) == rows_of(want)
    assert rows_of(read_table(spark, lake.table_path(GOLD), GOLD)) == rows_of(gold_of(messages).select(*GOLD.columns))


def test_processed_change_records_leave_the_feed_but_are_kept(spark, scratch_dir):
    lake, landing = Lake(scratch_dir + "/lake"), scratch_dir + "/landing"
    for chunk in ([0, 1], [2, 3], [4, 5], [6, 7]):
        golden.land(spark, landing, chunk)
        run_once(spark, landing, lake, register=False)
    for spec in SILVER_TABLES:
        listed = spark.read.option("recursiveFileLookup", "true").schema("batch_id bigint").parquet(lake.change_feed(spec))
        recorded = read_change_feed(spark, lake, spec)
        assert listed.select("batch_id").distinct().count() == 1 < recorded.select("batch_id").distinct().count()
        table = read_table(spark, lake.table_path(spec), spec)
        assert set(rows_of(recorded.select("customerID", "window_start"))) == set(rows_of(table.select("customerID", "window_start")))


def test_exports_hold_exactly_what_changed(spark, small):
    found = changes.gold_change_export(spark, small)
    messages = spark.read.parquet(f"{small}/messages.parquet")
    old, new = (rows_of(gold_of(m).select(*SERVING_COLUMNS)) for m in (messages.where(F.col("enqueued_at") < F.lit(changes.DEFAULT_LAST_EXPORT)), messages))
    added, removed = (rows_of(found.where(f"change = '{kind}'").drop("change")) for kind in ("added", "removed"))
    assert added == new - old and removed == old - new and added and isinstance(added, Counter)
    assert found.schema["lastTransactionDate"].dataType.simpleString() == "date"
    same = changes.gold_change_export(spark, small, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert same.count() == 0
