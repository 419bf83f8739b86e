"""Erasing customers from a streamed lake that goes on afterwards."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import golden
from tests.compare import normalise, spark_rows
from tidelake.functions.decode import decode_messages
from tidelake.layout import Lake
from tidelake.operators.gold import gold_join
from tidelake.plans.erasure import customer_erasure, erase_customers
from tidelake.plans.silver import silver_from_events
from tidelake.schema import ALL_TABLES, BRONZE_TABLES, GOLD, SILVER_TABLES
from tidelake.sources.tables import read_table
from tidelake.streaming.pipeline import run_once
from tidelake.streaming.silver import read_change_feed


def contents(spark, lake):
    return {s.name: normalise(spark_rows(read_table(spark, lake.table_path(s), lake.spec(s)))) for s in ALL_TABLES}


def test_erased_rows_stay_away_and_kept_rows_count_once(spark, scratch_dir):
    lake, landing = Lake(scratch_dir + "/lake"), scratch_dir + "/landing"
    first, later = [0, 1, 2, 3, 4], [5, 6, 7]
    golden.land(spark, landing, first)
    run_once(spark, landing, lake, register=False)
    before = contents(spark, lake)
    customer = decode_messages(golden.messages(spark, first)).where("customerID is not null").first().customerID
    report = {r.table_name: r for r in erase_customers(spark, lake, [customer]).collect()}
    assert {t: r.rows_removed + r.rows_kept for t, r in report.items()} == {t: sum(rows.values()) for t, rows in before.items()}
    assert all(report[s.name].rows_removed > 0 for s in BRONZE_TABLES)
    for spec in ALL_TABLES:
        assert spark.read.parquet(lake.table_path(spec)).where(F.col("customerID") == customer).isEmpty()
    for spec in SILVER_TABLES:
        assert read_change_feed(spark, lake, spec).where(F.col("customerID") == customer).isEmpty()
    after = contents(spark, lake)
    again = erase_customers(spark, lake, [customer, 123456]).collect()
    assert all(r.rows_removed == 0 and r.rows_kept == report[r.table_name].rows_kept for r in again)
    assert contents(spark, lake) == after

    # The streams resume: first without news, then with messages of all customers.
    run_once(spark, landing, lake, register=False)
    assert contents(spark, lake) == after
    golden.land(spark, landing, later)
    run_once(spark, landing, lake, register=False)
    events = decode_messages(golden.messages(spark, first)).where(f"customerID is null or customerID <> {customer}").unionByName(
        decode_messages(golden.messages(spark, later)))
    silver = [silver_from_events(events, spec) for spec in SILVER_TABLES]
    found = contents(spark, lake)
    for spec, rows in zip(SILVER_TABLES, silver, strict=True):
        assert found[spec.name] == normalise(spark_rows(rows)), spec.name
    assert found[GOLD.name] == normalise(spark_rows(gold_join(*silver).select(*GOLD.columns)))


def test_customer_erasure_counts_rows_of_the_message_table(spark, small):
    report = {r.table_name: (r.rows_removed, r.rows_kept) for r in customer_erasure(spark, small).collect()}
    events = decode_messages(spark.read.parquet(f"{small}/messages.parquet"))
    gone = events.where("customerID = 29").count()
    assert gone and all(report[s.name] == (gone, events.count() - gone) for s in BRONZE_TABLES)
    silver = [silver_from_events(events, spec) for spec in SILVER_TABLES]
    for spec, rows in zip((*SILVER_TABLES, GOLD), (*silver, gold_join(*silver)), strict=True):
        gone = rows.where("customerID = 29").count()
        assert report[spec.name] == (gone, rows.count() - gone)
