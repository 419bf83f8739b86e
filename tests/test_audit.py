"""Reports that follow events through the lake."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, normalise, spark_rows
from tidelake.functions.decode import decode_messages
from tidelake.operators.gold import gold_join
from tidelake.plans import audit, duckdb_sql
from tidelake.plans.silver import silver_from_events
from tidelake.schema import MESSAGE_SCHEMA, SILVER_TABLES

TOTALS = ("count(*) gold_rows, sum(total_amount) total_amount, sum(transaction_count) transaction_count, "
          "sum(log_count) log_count, sum(post_count) post_count")


def test_field_audit_counts_every_body_once(spark, scratch_dir):
    # Made-up bodies: drifted names, nulls, wrong types, and some that are no single object.
    bodies = ['{"customerID": 1, "amount": "x"}', '{"CustomerID": 1, "amount": null}', '{}',
              '{"customerID": "null", "tags": [1, 2], "extra": null}', '[1]', 'null', '', '{"a": 1} {"b": 2}', '"text"']
    rows = [(i, "0", dt.datetime(2025, 3, 3), None, None, b.encode()) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch_dir}/messages.parquet")
    found = {r.field_name: tuple(r)[1:] for r in audit.event_field_audit(spark, scratch_dir).collect()}
    assert found["customerID"] == (True, 2, 0, 1, 1)
    assert found["amount"] == (True, 2, 1, 1, 0)
    assert found["postDate"] == (True, 4, 0, 0, 0)
    assert found["CustomerID"] == (False, 3, 0, 0, 1)
    assert found["tags"] == (False, 3, 0, 0, 1)
    assert found["extra"] == (False, 3, 1, 0, 0)
    assert len(found) == 20


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reconciliation_follows_each_days_spend(spark, data_root, name):
    folder = str(data_root / name)
    report = audit.lake_reconciliation(spark, folder)
    assert_same_rows(report.where("gold_amount is not null").select("event_date", "gold_amount"),
                     f"select cast(window_start as date) d, sum(total_amount) a from ({duckdb_sql.GOLD_FROM_MESSAGES_SQL}) "
                     "group by d having a is not null", folder)
    sums = report.agg(F.sum("message_count"), F.sum("event_count")).first()
    assert tuple(sums) == duck(folder).execute("select count(*), count(distinct body) from messages").fetchone()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_equals_gold_rebuilt_at_any_time(spark, data_root, name):
    folder = str(data_root / name)
    history = audit.gold_window_history(spark, folder).persist()
    messages = spark.read.parquet(f"{folder}/messages.parquet")
    for at in (dt.datetime(2025, 3, 12, 10, 30, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)):
        events = decode_messages(messages.where(F.col("enqueued_at") < F.lit(at)))
        gold = gold_join(*[silver_from_events(events, s) for s in SILVER_TABLES])
        want = gold.groupBy("customerID", "window_start").agg(*[F.expr(e) for e in TOTALS.split(", ")])
        served = history.where(F.col("refreshed_at") <= F.lit(at)).groupBy("customerID", "window_start").agg(
            F.max_by(F.struct("gold_rows", "total_amount", "transaction_count", "log_count", "post_count"), "version").alias("v"))
        assert normalise(spark_rows(served.select("customerID", "window_start", "v.*"))) == normalise(spark_rows(want))


def test_history_keeps_amounts_beyond_exact_cents(spark):
    # Made-up purchases, one of an absurd amount.
    rows = [(7, 3e30, "2025-03-03 10:05:00", "2025-03-03 10:06:00"), (7, 2.5, "2025-03-03 10:07:00", "2025-03-03 10:40:00")]
    events = spark.createDataFrame(rows, "customerID int, amount float, timestamp string, enqueued_at string").selectExpr(
        "*", "'a' as customerEmail", "'b' as customerFirstName", "'c' as customerLastName", "date'2025-03-03' as lastTransactionDate",
        "date'2025-03-03' as logDate", "1 as transactionID", "1 as logID", "1 as postID").selectExpr(
        "* except (timestamp, enqueued_at)", "cast(timestamp as timestamp) as timestamp", "cast(enqueued_at as timestamp) as enqueued_at")
    found = audit.window_history(events).orderBy("version").collect()
    assert [r.total_amount for r in found] == pytest.approx([3e30, 3e30]) and len(found) == 2
