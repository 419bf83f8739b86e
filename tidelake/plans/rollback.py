"""Withdrawing update batches from silver and gold after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.plans.gold import build_gold, stored_windows
from tidelake.plans.inputs import new_lake, read_input
from tidelake.plans.maintenance import assert_batches_unique, refresh_gold
from tidelake.schema import GOLD, SILVER_TRANSACTIONS
from tidelake.sources.tables import read_table, table_exists
from tidelake.sources.versions import VERSION, append_version, append_versions, read_versions

DEFAULT_BATCHES = (6,)


def withdrawn_batches(spark: SparkSession, lake: Lake) -> tuple[int, ...]:
    """The numbers of all batches withdrawn from silver transactions so far."""
    path = lake.withdrawn(SILVER_TRANSACTIONS)
    return tuple(sorted({r[0] for r in spark.read.parquet(path).collect()})) if table_exists(spark, path) else ()


def current_transactions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver transactions without what withdrawn batches wrote, each row with the batch that it is from."""
    spec = lake.spec(SILVER_TRANSACTIONS)
    return read_versions(spark, lake.table_path(spec), spec, without=withdrawn_batches(spark, lake))


def withdraw_batches(spark: SparkSession, lake: Lake, logs: DataFrame, posts: DataFrame, batches: tuple[int, ...]) -> None:
    """Take back what some update batches wrote to silver transactions, and bring gold up to date.

    A group whose current row is from a withdrawn batch falls back to its row of
    the last batch that remains, or disappears.  No silver file is rewritten, and
    only the gold rows of such groups' customer-windows are replaced.  Batches
    that are unknown or already withdrawn change nothing.
    """
    wrong = current_transactions(spark, lake).where(F.col(VERSION).isin(list(batches)))
    changed = wrong.select("customerID", "window_start", "window_end").distinct().persist()
    try:
        # The rows must be found before their batches stop counting.
        changed.count()
        spark.createDataFrame([(b,) for b in batches], f"{VERSION} bigint").write.mode("append").parquet(lake.withdrawn(SILVER_TRANSACTIONS))
        refresh_gold(changed, current_transactions(spark, lake).drop(VERSION), logs, posts, lake)
    finally:
        changed.unpersist()


def versioned_transactions(spark: SparkSession, folder: str, lake: Lake) -> None:
    """Store silver transactions with every update batch as a version of its own, and gold over them."""
    spec = lake.spec(SILVER_TRANSACTIONS)
    path = lake.table_path(spec)
    tx, logs, posts = stored_windows(spark, folder)
    updates = read_input(spark, folder, "tx_window_updates")
    assert_batches_unique(updates, spec.keys)
    first = updates.agg(F.min("batch_id")).first()[0]
    append_version(tx, path, spec, (first or 0) - 1)
    append_versions(updates, path, spec, "batch_id")
    build_gold(current_transactions(spark, lake).drop(VERSION), logs, posts, lake)


def lake_batch_rollback(spark: SparkSession, folder: str, batches: tuple[int, ...] = DEFAULT_BATCHES) -> DataFrame:
    """Gold after faulty update batches were withdrawn from silver transactions."""
    lake = new_lake(spark, "rollback")
    versioned_transactions(spark, folder, lake)
    _, logs, posts = stored_windows(spark, folder)
    withdraw_batches(spark, lake, logs, posts, batches)
    return read_table(spark, lake.table_path(GOLD), lake.spec(GOLD))
