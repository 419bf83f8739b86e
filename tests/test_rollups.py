"""Rollups computed from per-window reductions equal rollups of the joined rows.

All rows here are made up for the tests: one hot customer-window with many
rows on every side, ordinary windows, null keys and null measures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import normalise, spark_rows
from tidelake.operators.gold import gold_join
from tidelake.operators.rollups import (customer_rollup, customer_rollup_no_fanout,
                                        customer_rollup_over_gold)

HALF = dt.timedelta(minutes=30)
HOT = dt.datetime(2025, 3, 3, 10, 0)
TX = ("customerID int, customerEmail string, customerFirstName string, customerLastName string, "
      "lastTransactionDate date, window_start timestamp, window_end timestamp, "
      "total_amount double, transaction_count bigint")
LOGS = ("customerID int, customerEmail string, logDate date, window_start timestamp, "
        "window_end timestamp, log_count bigint")
POSTS = ("customerID int, customerEmail string, window_start timestamp, window_end timestamp, "
         "post_count bigint")


def sides(spark, hot_rows=30):
    d = dt.date(2024, 1, 1)
    tx = [(29, f"m{i}@example.com", f"F{i % 7}", f"L{i % 5}", d + dt.timedelta(days=i),
           HOT, HOT + HALF, None if i % 9 == 0 else 1.25 * i, i % 4) for i in range(hot_rows)]
    logs = [(29, f"m{i}@example.com", d, HOT, HOT + HALF, i % 3) for i in range(hot_rows)]
    posts = [(29, f"m{i}@example.com", HOT, HOT + HALF, 1 + i % 2) for i in range(hot_rows)]
    for c in range(1, 6):
        w = HOT + c * HALF
        tx.append((c, "c@example.com", "Cold", "One", d, w, w + HALF, 10.0 * c, 1))
        logs.append((c, "c@example.com", d, w, w + HALF, 2))
        if c % 2:
            posts.append((c, "c@example.com", w, w + HALF, 1))
    tx.append((None, "n@example.com", "No", "Id", d, HOT, HOT + HALF, 5.0, 1))
    logs.append((None, "n@example.com", d, HOT, HOT + HALF, 1))
    posts.append((None, "n@example.com", HOT, HOT + HALF, 1))
    return (spark.createDataFrame(tx, TX), spark.createDataFrame(logs, LOGS),
            spark.createDataFrame(posts, POSTS))


def test_rollup_equals_rollup_of_materialised_gold(spark):
    tx, logs, posts = sides(spark)
    gold = gold_join(tx, logs, posts)
    assert gold.where(F.col("customerID") == 29).count() == 30 ** 3
    got = normalise(spark_rows(customer_rollup(tx, logs, posts)), 4)
    want = normalise(spark_rows(customer_rollup_over_gold(gold)), 4)
    assert got == want


def test_no_fanout_rollup_counts_each_window_once(spark):
    tx, logs, posts = sides(spark)
    rows = {r.customerID: r for r in customer_rollup_no_fanout(tx, logs, posts).collect()}
    assert set(rows) == {29, 1, 3, 5}
    hot = rows[29]
    assert hot.total_amount == sum(1.25 * i for i in range(30) if i % 9)
    assert hot.transaction_count == sum(i % 4 for i in range(30))
    assert hot.log_count == sum(i % 3 for i in range(30))
    assert hot.post_count == sum(1 + i % 2 for i in range(30))
    assert rows[3].total_amount == 30.0 and rows[3].post_count == 1
