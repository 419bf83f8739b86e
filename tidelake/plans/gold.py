"""Gold and serving jobs over stored silver window tables.

The stored window tables (``tx_windows``, ``log_windows``, ``post_windows``)
are silver in its flat form: one row per group with ``window_start`` and
``window_end``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.operators.gold import gold_join, gold_join_in_slices, heavy_windows
from tidelake.operators.gold import join_transactions_logs as _join_tx_logs
from tidelake.operators.rollups import customer_any_value as _any_value
from tidelake.operators.rollups import customer_rollup as _rollup
from tidelake.operators.rollups import customer_rollup_no_fanout as _rollup_no_fanout
from tidelake.plans.ingest import DEFAULT_HIGH_DATE, DEFAULT_LOW_DATE
from tidelake.plans.inputs import new_lake, read_input
from tidelake.schema import GOLD, SERVING_COLUMNS, SILVER_LOGS, SILVER_POSTS, SILVER_TRANSACTIONS
from tidelake.session import new_run_folder
from tidelake.sources.export import export_json_records
from tidelake.sources.tables import read_table, write_table

DEFAULT_CUSTOMER = 29
# Gold rows of one customer-window that one task writes.
MOST_WINDOW_ROWS = 10_000_000


def stored_windows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored transaction, log and post window tables, in silver column order."""
    return (read_input(spark, folder, "tx_windows").select(*SILVER_TRANSACTIONS.columns),
            read_input(spark, folder, "log_windows").select(*SILVER_LOGS.columns),
            read_input(spark, folder, "post_windows").select(*SILVER_POSTS.columns))


def join_transactions_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored transaction window row with every log window row of its
    customer and window."""
    tx, logs, _ = stored_windows(spark, folder)
    return _join_tx_logs(tx, logs)


def balanced_gold_join(tx: DataFrame, logs: DataFrame, posts: DataFrame, most_rows: int = MOST_WINDOW_ROWS) -> DataFrame:
    """The gold join, after a count that finds customer-windows too large for one task.

    Adaptive execution judges a join by the bytes it reads, so it never sees that
    a window of a thousand rows on each side makes a billion.
    """
    spark = tx.sparkSession
    folder = new_run_folder(spark, "heavy-windows")
    found = heavy_windows(tx, logs, posts, most_rows)
    found.write.parquet(folder)
    heavy = spark.read.schema(found.schema).parquet(folder)
    return gold_join(tx, logs, posts) if heavy.isEmpty() else gold_join_in_slices(tx, logs, posts, heavy)


def build_gold(tx: DataFrame, logs: DataFrame, posts: DataFrame, lake: Lake) -> DataFrame:
    """Write the gold table of the three silver inputs and read it back."""
    spark = tx.sparkSession
    gold = lake.spec(GOLD)
    write_table(balanced_gold_join(tx, logs, posts), lake.table_path(gold), gold)
    return read_table(spark, lake.table_path(gold), gold)


def gold_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table (window kept) of the stored window tables."""
    return build_gold(*stored_windows(spark, folder), new_lake(spark, "gold"))


def customer_gold_rows(gold: DataFrame, customer_id: int) -> DataFrame:
    """All gold rows of one customer."""
    return gold.where(F.col("customerID") == F.lit(customer_id))


def gold_customer_lookup(spark: SparkSession, folder: str,
                         customer_id: int = DEFAULT_CUSTOMER) -> DataFrame:
    """Gold rows of one customer.

    The customer filter is pushed through the join into all three scans, so
    only that customer's row groups are read and joined.
    """
    return customer_gold_rows(gold_join(*stored_windows(spark, folder)), customer_id)


def customer_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer totals over gold, fan-out over-counting included."""
    return _rollup(*stored_windows(spark, folder))


def customer_rollup_date_range(spark: SparkSession, folder: str,
                               low: dt.date = DEFAULT_LOW_DATE,
                               high: dt.date = DEFAULT_HIGH_DATE) -> DataFrame:
    """Per-customer rollup over gold rows whose business date is in range.

    A gold row's date is its transaction row's date, so the range filters the
    transaction side before the join (and is pushed into its scan).
    """
    tx, logs, posts = stored_windows(spark, folder)
    tx = tx.where(F.col("lastTransactionDate").between(F.lit(low), F.lit(high)))
    return _rollup(tx, logs, posts)


def customer_any_value(spark: SparkSession, folder: str) -> DataFrame:
    """One value of each gold column per customer."""
    return _any_value(*stored_windows(spark, folder))


def customer_rollup_no_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer totals counting each window's measures once."""
    return _rollup_no_fanout(*stored_windows(spark, folder))


def gold_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the nine serving columns of every gold row as JSON lines."""
    tx, logs, posts = stored_windows(spark, folder)
    lake = new_lake(spark, "gold-export")
    target = lake.export("gold")
    export_json_records(gold_join(tx, logs, posts).select(*SERVING_COLUMNS), target)
    return spark.read.text(target).select(F.col("value").alias("record"))
