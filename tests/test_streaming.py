"""Streamed layers equal the batch result however the input is split."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.compare import normalise, spark_rows
from tidelake.functions.decode import decode_messages
from tidelake.layout import Lake
from tidelake.operators.gold import gold_join
from tidelake.operators.rollups import customer_rollup_over_gold
from tidelake.plans.silver import silver_from_events
from tidelake.schema import (BRONZE_TRANSACTIONS, GOLD, MESSAGE_SCHEMA, SILVER_LOGS, SILVER_POSTS,
                             SILVER_TRANSACTIONS)
from tidelake.sources.tables import read_table
from tidelake.streaming.pipeline import (drain_bronze, drain_gold, drain_silver, run_once,
                                         start_continuous)
from tidelake.streaming.silver import read_change_feed

ALL = list(range(8))


def batch_gold(spark):
    events = decode_messages(golden.messages(spark, ALL))
    tx, logs, posts = (silver_from_events(events, s)
                       for s in (SILVER_TRANSACTIONS, SILVER_LOGS, SILVER_POSTS))
    return gold_join(tx, logs, posts), (tx, logs, posts)


def rows_of(df):
    return normalise(spark_rows(df))


def check_lake(spark, lake):
    gold, silvers = batch_gold(spark)
    for spec, want in zip((SILVER_TRANSACTIONS, SILVER_LOGS, SILVER_POSTS), silvers):
        stored = read_table(spark, lake.table_path(spec), lake.spec(spec))
        assert rows_of(stored) == rows_of(want), spec.name
    stored = read_table(spark, lake.table_path(GOLD), lake.spec(GOLD))
    assert rows_of(stored) == rows_of(gold)
    assert stored.count() == 10
    assert set(rows_of(customer_rollup_over_gold(stored))) == set(
        normalise(golden.GOLDEN_ROLLUP))


@pytest.mark.parametrize("chunks", [
    [ALL],
    [[0, 1, 2], [3, 4, 5, 6, 7]],          # untouched groups survive the second batch
    [[0], [1], [2, 3, 4, 5, 6, 7]],        # a group is updated twice
    [[3], [0, 1, 2, 4, 5, 6, 7]],          # the later window arrives first
], ids=["one-batch", "untouched-survive", "group-updated", "late-event"])
def test_stream_equals_batch(spark, scratch_dir, chunks):
    lake = Lake(scratch_dir + "/lake")
    landing = scratch_dir + "/landing"
    for chunk in chunks:
        golden.land(spark, landing, chunk)
        run_once(spark, landing, lake, register=False)
    check_lake(spark, lake)


def test_hourly_partitioned_lake(spark, scratch_dir):
    lake = Lake(scratch_dir + "/lake", window_granularity="hour")
    landing = scratch_dir + "/landing"
    for chunk in ([0, 1, 2], [3, 4, 5, 6, 7]):
        golden.land(spark, landing, chunk)
        run_once(spark, landing, lake, register=False)
    check_lake(spark, lake)
    gold_files = read_table(spark, lake.table_path(GOLD), lake.spec(GOLD)).inputFiles()
    assert {f.rsplit("/", 2)[1] for f in gold_files} == {
        "window_hour=2024-01-01T10"}


def test_one_file_per_micro_batch(spark, scratch_dir):
    lake = Lake(scratch_dir + "/lake")
    landing = scratch_dir + "/landing"
    for chunk in ([3], [0, 1], [2, 4, 5], [6, 7]):
        golden.land(spark, landing, chunk)
    run_once(spark, landing, lake, register=False, max_files_per_trigger=1)
    check_lake(spark, lake)
    # Four landed files became four bronze micro-batches.
    bronze = spark.read.parquet(lake.table_path("bronze_transactions", "bronze"))
    assert {r.batch_id for r in bronze.select("batch_id").distinct().collect()} == {0, 1, 2, 3}


def test_restart_resumes_from_checkpoints(spark, scratch_dir):
    lake = Lake(scratch_dir + "/lake")
    landing = scratch_dir + "/landing"
    golden.land(spark, landing, [0, 1, 2, 3])
    run_once(spark, landing, lake, register=False)
    # Running again with no new input changes nothing.
    run_once(spark, landing, lake, register=False)
    golden.land(spark, landing, [4, 5, 6, 7])
    run_once(spark, landing, lake, register=False)
    check_lake(spark, lake)
    bronze = spark.read.parquet(lake.table_path("bronze_transactions", "bronze"))
    assert bronze.count() == 8


def test_one_side_arrives_later(spark, scratch_dir):
    lake = Lake(scratch_dir + "/lake")
    landing = scratch_dir + "/landing"
    golden.land(spark, landing, ALL)
    drain_bronze(spark, landing, lake)
    drain_silver(spark, lake, tables=(SILVER_TRANSACTIONS, SILVER_LOGS))
    drain_gold(spark, lake)
    assert read_table(spark, lake.table_path(GOLD), GOLD).count() == 0
    drain_silver(spark, lake, tables=(SILVER_POSTS,))
    drain_gold(spark, lake)
    check_lake(spark, lake)


def test_change_feed_names_every_silver_group(spark, scratch_dir):
    lake = Lake(scratch_dir + "/lake")
    landing = scratch_dir + "/landing"
    golden.land(spark, landing, [0, 1, 2])
    run_once(spark, landing, lake, register=False)
    golden.land(spark, landing, [3, 4, 5, 6, 7])
    run_once(spark, landing, lake, register=False)
    for spec in (SILVER_TRANSACTIONS, SILVER_LOGS, SILVER_POSTS):
        feed = read_change_feed(spark, lake, spec).select("customerID", "window_start").distinct()
        table = read_table(spark, lake.table_path(spec), spec).select(
            "customerID", "window_start").distinct()
        assert rows_of(feed) == rows_of(table)
        assert read_change_feed(spark, lake, spec).where(F.col("batch_id").isNull()).count() == 0


def test_continuous_mode_settles_on_batch_result(spark, scratch_dir):
    lake = Lake(scratch_dir + "/lake")
    landing = scratch_dir + "/landing"
    golden.land(spark, landing, [0, 1, 2, 3])
    pipeline = start_continuous(spark, landing, lake, interval="1 second")
    try:
        pipeline.settle()
        golden.land(spark, landing, [4, 5, 6, 7])
        pipeline.settle()
    finally:
        pipeline.stop()
    check_lake(spark, lake)


def test_watermark_drops_events_later_than_the_delay(spark, scratch_dir):
    landing = scratch_dir + "/landing"
    # Made-up late arrival: a purchase at 10:00 arrives after one at 14:00.
    early, late = list(golden.GOLDEN[3]), list(golden.GOLDEN[0])
    early[9] = "14:00:00"
    rows = [(1, "0", dt.datetime(2024, 1, 1, 15), None, "application/json", golden.body(early)),
            (2, "0", dt.datetime(2024, 1, 1, 15, 1), None, "application/json", golden.body(late))]
    # Each message lands and is drained as its own micro-batch.
    for row in rows:
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for name, delay in (("plain", None), ("bounded", "1 hour")):
            lake = Lake(f"{scratch_dir}/{name}")
            drain_bronze(spark, landing, lake, tables=(BRONZE_TRANSACTIONS,))
            drain_silver(spark, lake, tables=(SILVER_TRANSACTIONS,), watermark_delay=delay)
    hours = {}
    for name in ("plain", "bounded"):
        lake = Lake(f"{scratch_dir}/{name}")
        table = read_table(spark, lake.table_path(SILVER_TRANSACTIONS), SILVER_TRANSACTIONS)
        hours[name] = {r.window_start.hour for r in table.collect()}
    assert hours["plain"] == {10, 14}
    assert hours["bounded"] == {14}
