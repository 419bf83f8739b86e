"""Streaming jobs over the message table compared with their DuckDB formulations."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.compare import assert_same_rows, normalise, spark_rows
from tidelake.functions.decode import decode_messages
from tidelake.layout import Lake
from tidelake.operators.gold import gold_join
from tidelake.plans import duckdb_sql, streams
from tidelake.plans.outbox import outbox_messages
from tidelake.plans.silver import silver_from_events
from tidelake.schema import BRONZE_TRANSACTIONS, MESSAGE_SCHEMA, SILVER_TABLES
from tidelake.sources.tables import read_table

CASES = [
    ("bronze_ingest_stream", streams.bronze_ingest_stream, duckdb_sql.BRONZE_INGEST_STREAM_SQL),
    ("bronze_transactions_stream", streams.bronze_transactions_stream,
     duckdb_sql.BRONZE_TRANSACTIONS_SQL),
    ("bronze_posts_stream", streams.bronze_posts_stream, duckdb_sql.BRONZE_POSTS_SQL),
    ("bronze_logs_stream", streams.bronze_logs_stream, duckdb_sql.BRONZE_LOGS_SQL),
    ("silver_transactions_stream", streams.silver_transactions_stream,
     duckdb_sql.SILVER_TRANSACTIONS_SQL),
    ("silver_logs_stream", streams.silver_logs_stream, duckdb_sql.SILVER_LOGS_SQL),
    ("silver_posts_stream", streams.silver_posts_stream, duckdb_sql.SILVER_POSTS_SQL),
    ("silver_change_feed", streams.silver_change_feed, duckdb_sql.SILVER_CHANGE_FEED_SQL),
    ("stream_late_data", streams.stream_late_data, duckdb_sql.STREAM_LATE_DATA_SQL),
    ("end_to_end_stream", streams.end_to_end_stream, duckdb_sql.GOLD_FROM_MESSAGES_SQL),
    ("stream_restart", streams.stream_restart, duckdb_sql.SILVER_TRANSACTIONS_SQL),
    ("pipeline_continuous", streams.pipeline_continuous, duckdb_sql.PIPELINE_CONTINUOUS_SQL),
]

ODD = ["bronze_ingest_stream", "stream_late_data", "end_to_end_stream"]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, small, name, job, sql):
    assert_same_rows(job(spark, small), sql, small)


def files_of_dates(df):
    return Counter(f.rsplit("/", 2)[1] for f in df.inputFiles())


def test_compaction_turns_many_files_of_a_date_into_one(spark, small, scratch_dir):
    lake = Lake(scratch_dir)
    source = streams.stream_in_slices(spark, small, lake, BRONZE_TRANSACTIONS)
    before = read_table(spark, source, BRONZE_TRANSACTIONS)
    files = before.inputFiles()
    assert max(files_of_dates(before).values()) > 1
    after = streams.compact_table(spark, source, f"{scratch_dir}/compacted", BRONZE_TRANSACTIONS)
    assert set(files_of_dates(after)) == set(files_of_dates(before))
    assert set(files_of_dates(after).values()) == {1}
    assert_same_rows(after, duckdb_sql.BRONZE_TRANSACTIONS_SQL, small)
    assert read_table(spark, source, BRONZE_TRANSACTIONS).inputFiles() == files


def test_only_the_row_cap_splits_a_date(spark, scratch_dir):
    # Made-up purchases of one date, most of them equal, and a few of another.
    rows = spark.range(50_000).selectExpr(
        "1 as customerID", "'a' as customerEmail", "'b' as customerFirstName", "'c' as customerLastName", "cast(id % 2 as int) as transactionID",
        "1.5f as amount", "if(id % 1000 = 0, date'2024-01-01', null) as lastTransactionDate", "'sale' as type", "timestamp'2024-01-01 10:00' as timestamp")
    rows.repartition(20).write.partitionBy("lastTransactionDate").parquet(f"{scratch_dir}/many")
    for cap, files in ((5_000_000, 1), (20_000, 3)):
        after = streams.compact_table(spark, f"{scratch_dir}/many", f"{scratch_dir}/{cap}", BRONZE_TRANSACTIONS, max_records=cap)
        assert sorted(files_of_dates(after).values()) == [1, files]
        assert after.exceptAll(rows.select(*after.columns)).isEmpty() and after.count() == 50_000


def test_published_purchases_and_messages_meet_in_gold(spark, small, scratch_dir):
    gold = streams.outbox_to_gold_stream(spark, small)
    outbox = spark.read.parquet(f"{small}/tx_outbox.parquet")
    messages = spark.read.parquet(f"{small}/messages.parquet").select(*MESSAGE_SCHEMA.fieldNames())
    events = decode_messages(messages.unionByName(outbox_messages(outbox).select(*MESSAGE_SCHEMA.fieldNames())))
    want = gold_join(*(silver_from_events(events, spec) for spec in SILVER_TABLES))
    assert normalise(spark_rows(gold)) == normalise(spark_rows(want.select(*gold.columns)))


def test_external_table_is_idempotent(spark, small):
    first = {r.table_name: r for r in streams.external_table(spark, small).collect()}
    assert set(first) == {"bronze_transactions", "bronze_logs", "bronze_posts",
                          "silver_transactions", "silver_logs", "silver_posts", "gold"}
    n = spark.read.parquet(f"{small}/messages.parquet").count()
    assert all(first[t].row_count == n for t in ("bronze_transactions", "bronze_logs",
                                                 "bronze_posts"))
    assert first["bronze_logs"].partition_column == "logDate"
    found = streams.catalog_find_table(spark, small, "BRONZE_TRANSACTIONS").collect()
    assert [(r.schema_name, r.table_name) for r in found] == [
        ("tidelake_bronze", "bronze_transactions")]
    assert streams.catalog_find_table(spark, small, "no_such_table").count() == 0


def test_catalog_schemas_lists_layers(spark, small):
    rows = {r.schema_name: r for r in streams.catalog_schemas(spark, small).collect()}
    assert {k: v.table_count for k, v in rows.items()} == {
        "tidelake_bronze": 3, "tidelake_silver": 3, "tidelake_gold": 1}
    n = spark.read.parquet(f"{small}/messages.parquet").count()
    assert rows["tidelake_bronze"].row_count == 3 * n


def test_stream_stream_join_equals_gold(spark, medium):
    assert_same_rows(streams.stream_gold_join(spark, medium),
                     duckdb_sql.GOLD_FROM_WINDOWS_SQL, medium)


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in ODD], ids=ODD)
def test_stream_job_on_odd_rows(spark, data_root, name, job, sql):
    odd = str(data_root / "odd")
    assert_same_rows(job(spark, odd), sql, odd)


def test_messages_stored_as_a_folder_of_files_are_all_streamed(spark, small, scratch_dir):
    spark.read.parquet(f"{small}/messages.parquet").repartition(3).write.parquet(f"{scratch_dir}/messages.parquet")
    streamed = streams.bronze_transactions_stream(spark, scratch_dir)
    assert streamed.count() == spark.read.parquet(f"{small}/messages.parquet").count()
