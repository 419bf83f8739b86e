"""Keyed upsert, gold refresh, overwrite and inventory.

The names, e-mails and amounts in the rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, normalise, spark_rows
from tidelake.layout import Lake
from tidelake.operators.upsert import DuplicateKeyError
from tidelake.plans import duckdb_sql, maintenance
from tidelake.schema import SILVER_TRANSACTIONS
from tidelake.sources.tables import read_table, upsert_table

W0 = dt.datetime(2024, 1, 1, 10, 0)
W1 = dt.datetime(2024, 1, 1, 10, 30)
W2 = dt.datetime(2024, 1, 2, 10, 30)
HALF = dt.timedelta(minutes=30)
SCHEMA = ("customerID int, customerEmail string, customerFirstName string, "
          "customerLastName string, lastTransactionDate date, window_start timestamp, "
          "window_end timestamp, total_amount double, transaction_count bigint")


def tx_rows(spark, rows):
    return spark.createDataFrame(
        [(c, e, f, ln, d, w, w + HALF, a, n) for c, e, f, ln, d, w, a, n in rows], SCHEMA)


D = dt.date(2023, 11, 14)
# Made-up stored window rows for the tests, with null key parts.
BASE = [
    (1, "a@example.com", "Ann", "Lee", D, W0, 30.5, 2),
    (None, "d@example.com", "Sam", "Fox", D, W0, 1.0, 1),
    (1, None, "Ann", "Lee", None, W1, None, 0),
    (2, "e@example.com", "Eva", "Ito", D, W2, 3.0, 1),
]


def stored(spark, lake):
    return sorted(normalise(spark_rows(read_table(
        spark, lake.table_path(SILVER_TRANSACTIONS), SILVER_TRANSACTIONS))).elements(),
        key=repr)


def test_upsert_replaces_inserts_and_keeps_untouched(spark, scratch_dir):
    lake = Lake(scratch_dir)
    path = lake.table_path(SILVER_TRANSACTIONS)
    upsert_table(tx_rows(spark, BASE), path, SILVER_TRANSACTIONS)
    batch = tx_rows(spark, [
        (1, "a@example.com", "Ann", "Lee", D, W0, 40.0, 3),      # replaces
        (None, "d@example.com", "Sam", "Fox", D, W0, 2.0, 2),    # null key part matches null
        (1, None, "Ann", "Lee", None, W1, 5.0, 1),               # several null parts
        (3, "x@example.com", "Xi", "Wu", D, W1, 9.0, 1),         # new key
    ])
    upsert_table(batch, path, SILVER_TRANSACTIONS)
    want = tx_rows(spark, [
        (1, "a@example.com", "Ann", "Lee", D, W0, 40.0, 3),
        (None, "d@example.com", "Sam", "Fox", D, W0, 2.0, 2),
        (1, None, "Ann", "Lee", None, W1, 5.0, 1),
        (3, "x@example.com", "Xi", "Wu", D, W1, 9.0, 1),
        (2, "e@example.com", "Eva", "Ito", D, W2, 3.0, 1),
    ])
    assert stored(spark, lake) == sorted(normalise(spark_rows(want)).elements(), key=repr)
    # Replaying the same batch changes nothing.
    upsert_table(batch, path, SILVER_TRANSACTIONS)
    assert stored(spark, lake) == sorted(normalise(spark_rows(want)).elements(), key=repr)
    # An empty batch changes nothing.
    assert upsert_table(tx_rows(spark, []), path, SILVER_TRANSACTIONS) == 0
    assert stored(spark, lake) == sorted(normalise(spark_rows(want)).elements(), key=repr)


def test_upsert_rejects_duplicate_keys(spark, scratch_dir):
    lake = Lake(scratch_dir)
    dup = tx_rows(spark, [BASE[1], (None, "d@example.com", "Sam", "Fox", D, W0, 7.0, 1)])
    with pytest.raises(DuplicateKeyError):
        upsert_table(dup, lake.table_path(SILVER_TRANSACTIONS), SILVER_TRANSACTIONS)


def test_update_batches_latest_wins_even_when_null(spark, scratch_dir):
    lake = Lake(scratch_dir)
    path = lake.table_path(SILVER_TRANSACTIONS)
    upsert_table(tx_rows(spark, BASE), path, SILVER_TRANSACTIONS)
    k = BASE[0]
    updates = spark.createDataFrame(
        [(1, k[0], k[1], k[2], k[3], k[4], W0, W0 + HALF, 50.0, 4),
         (2, k[0], k[1], k[2], k[3], k[4], W0, W0 + HALF, None, 5)],
        "batch_id bigint, " + SCHEMA)
    maintenance.apply_update_batches(updates, path, SILVER_TRANSACTIONS)
    rows = read_table(spark, path, SILVER_TRANSACTIONS).where(
        (F.col("customerID") == 1) & (F.col("window_start") == W0)).collect()
    assert len(rows) == 1 and rows[0].total_amount is None and rows[0].transaction_count == 5


def test_keyed_upsert_matches_sql(spark, medium):
    assert_same_rows(maintenance.keyed_upsert(spark, medium), duckdb_sql.KEYED_UPSERT_SQL, medium)


def test_keyed_upsert_odd(spark, data_root):
    odd = str(data_root / "odd")
    assert_same_rows(maintenance.keyed_upsert(spark, odd), duckdb_sql.KEYED_UPSERT_SQL, odd)


def test_gold_refresh_matches_sql(spark, medium):
    assert_same_rows(maintenance.gold_refresh_after_upsert(spark, medium),
                     duckdb_sql.GOLD_REFRESH_AFTER_UPSERT_SQL, medium)


def test_table_overwrite(spark, medium):
    assert_same_rows(maintenance.table_overwrite(spark, medium),
                     duckdb_sql.TABLE_OVERWRITE_SQL, medium)


def test_file_inventory_counts_rows(spark, small):
    inv = maintenance.table_file_inventory(spark, small)
    rows = inv.collect()
    assert all(r.file_count >= 1 and r.total_bytes > 0 for r in rows)
    assert_same_rows(inv.select("lastTransactionDate", "row_count"),
                     duckdb_sql.TABLE_FILE_INVENTORY_ROWS_SQL, small)
