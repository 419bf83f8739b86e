"""Rebuilding days of silver and gold from bronze, on a small made-up lake and on the input tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import golden
from tests.compare import assert_same_rows, normalise, spark_rows
from tidelake.functions.decode import decode_messages
from tidelake.layout import Lake
from tidelake.plans import backfill, duckdb_sql
from tidelake.plans.chain import build_lake
from tidelake.plans.silver import silver_from_events
from tidelake.schema import GOLD, SILVER_TABLES
from tidelake.sources.tables import read_table, replace_partitions
from tidelake.streaming.pipeline import drain_bronze, run_once

DAY = dt.date(2024, 1, 1)


def contents(spark, lake):
    return {spec.name: normalise(spark_rows(read_table(spark, lake.table_path(spec), lake.spec(spec))))
            for spec in (*SILVER_TABLES, GOLD)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_matches_sql(spark, data_root, folder):
    folder = str(data_root / folder)
    assert_same_rows(backfill.lake_backfill(spark, folder), duckdb_sql.LAKE_BACKFILL_SQL, folder)


@pytest.mark.parametrize("granularity", ["day", "hour"])
def test_lost_and_wrong_rows_are_mended_and_other_days_left_alone(spark, scratch_dir, granularity):
    lake = Lake(scratch_dir, window_granularity=granularity)
    build_lake(golden.messages(spark, range(8)), lake)
    want = contents(spark, lake)
    # A day of other content, and a damaged one: silver emptied, and gold rows moved to a later window.
    for spec in map(lake.spec, (*SILVER_TABLES, GOLD)):
        values = backfill.window_partitions(spec, DAY, DAY)
        rows = read_table(spark, lake.table_path(spec), spec)
        moved = rows.selectExpr(*(f"{c} + interval 5 hours as {c}" if c.startswith("window") else c for c in spec.columns))
        replace_partitions(moved if spec.name == GOLD.name else rows.limit(0), lake.table_path(spec), spec, values)
    damaged = contents(spark, lake)
    assert damaged != want
    backfill.rebuild_days(spark, lake, dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    assert contents(spark, lake) == damaged
    for _ in range(2):
        backfill.rebuild_days(spark, lake, DAY, DAY)
        assert contents(spark, lake) == want


def test_resumed_streams_count_no_rebuilt_row_again(spark, scratch_dir):
    lake, landing = Lake(scratch_dir + "/lake"), scratch_dir + "/landing"
    golden.land(spark, landing, range(4))
    run_once(spark, landing, lake, register=False)
    # More arrives in bronze, and the rebuild counts it before the silver streams do.
    golden.land(spark, landing, range(4, 8))
    drain_bronze(spark, landing, lake)
    backfill.rebuild_days(spark, lake, DAY, DAY)
    run_once(spark, landing, lake, register=False)
    events = decode_messages(golden.messages(spark, range(8)))
    for spec in SILVER_TABLES:
        assert contents(spark, lake)[spec.name] == normalise(spark_rows(silver_from_events(events, spec)))
