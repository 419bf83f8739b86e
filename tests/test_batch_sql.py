"""Batch jobs compared row for row with independent DuckDB formulations."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tidelake.plans import chain, duckdb_sql, gold, ingest, silver

CASES = [
    ("event_decode", ingest.event_decode, duckdb_sql.EVENT_DECODE_SQL),
    ("bronze_transactions", ingest.bronze_transactions, duckdb_sql.BRONZE_TRANSACTIONS_SQL),
    ("bronze_logs", ingest.bronze_logs, duckdb_sql.BRONZE_LOGS_SQL),
    ("bronze_posts", ingest.bronze_posts, duckdb_sql.BRONZE_POSTS_SQL),
    ("silver_transactions", silver.silver_transactions, duckdb_sql.SILVER_TRANSACTIONS_SQL),
    ("silver_logs", silver.silver_logs, duckdb_sql.SILVER_LOGS_SQL),
    ("silver_posts", silver.silver_posts, duckdb_sql.SILVER_POSTS_SQL),
    ("join_transactions_logs", gold.join_transactions_logs,
     duckdb_sql.JOIN_TRANSACTIONS_LOGS_SQL),
    ("gold_enriched", gold.gold_enriched, duckdb_sql.GOLD_FROM_WINDOWS_SQL),
    ("gold_customer_lookup", gold.gold_customer_lookup, duckdb_sql.GOLD_CUSTOMER_LOOKUP_SQL),
    ("customer_rollup", gold.customer_rollup, duckdb_sql.CUSTOMER_ROLLUP_SQL),
    ("customer_rollup_date_range", gold.customer_rollup_date_range,
     duckdb_sql.CUSTOMER_ROLLUP_DATE_RANGE_SQL),
    ("customer_rollup_no_fanout", gold.customer_rollup_no_fanout,
     duckdb_sql.CUSTOMER_ROLLUP_NO_FANOUT_SQL),
    ("silver_logs_incremental", silver.silver_logs_incremental, duckdb_sql.SILVER_LOGS_SQL),
    ("silver_posts_incremental", silver.silver_posts_incremental, duckdb_sql.SILVER_POSTS_SQL),
    ("silver_transactions_incremental", silver.silver_transactions_incremental,
     duckdb_sql.SILVER_TRANSACTIONS_SQL),
    ("event_decode_malformed", ingest.event_decode_malformed,
     duckdb_sql.EVENT_DECODE_MALFORMED_SQL),
    ("transactions_date_range", ingest.transactions_date_range,
     duckdb_sql.TRANSACTIONS_DATE_RANGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_medium(spark, medium, name, job, sql):
    assert_same_rows(job(spark, medium), sql, medium)


@pytest.mark.parametrize("name,job,sql", CASES[:7] + CASES[10:13],
                         ids=[c[0] for c in CASES[:7] + CASES[10:13]])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = str(data_root / "odd")
    assert_same_rows(job(spark, odd), sql, odd)


def test_rollup_from_messages(spark, small):
    assert_same_rows(chain.customer_rollup_from_messages(spark, small),
                     duckdb_sql.CUSTOMER_ROLLUP_FROM_MESSAGES_SQL, small)
