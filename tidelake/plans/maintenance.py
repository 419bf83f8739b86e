"""Table maintenance jobs: keyed upserts, gold refresh, overwrite, inventory."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.operators.upsert import DuplicateKeyError, latest_per_key
from tidelake.plans.gold import balanced_gold_join, build_gold, stored_windows
from tidelake.plans.ingest import ingest_messages
from tidelake.plans.inputs import input_path, new_lake, read_input
from tidelake.schema import BRONZE_TRANSACTIONS, CUSTOMER_WINDOW, GOLD, SILVER_TRANSACTIONS, TableSpec
from tidelake.sources.messages import read_messages
from tidelake.sources.tables import (overwrite_table, read_table, replace_groups, upsert_table,
                                     with_partition_column, write_table)


def assert_batches_unique(updates: DataFrame, keys: tuple[str, ...],
                          batch_col: str = "batch_id") -> None:
    """Reject the updates when one batch holds the same key twice."""
    dup = (updates.groupBy(batch_col, *keys).count().where(F.col("count") > 1)
           .limit(1).collect())
    if dup:
        raise DuplicateKeyError(f"batch holds key {dup[0].asDict()} more than once")


def apply_update_batches(updates: DataFrame, path: str, spec: TableSpec,
                         batch_col: str = "batch_id") -> None:
    """Merge micro-batches of new group totals into the stored table.

    The result is the same as upserting the batches one after another in
    increasing ``batch_col`` order: each key ends with the row of its latest
    batch (nulls included) and untouched stored rows stay as they are.  The
    batches are first collapsed to their latest row per key, so the table is
    read and rewritten once, whatever the number of batches.
    """
    keys = tuple(spec.keys)
    assert_batches_unique(updates, keys, batch_col)
    latest = latest_per_key(updates.select(batch_col, *spec.columns), keys, batch_col)
    upsert_table(latest, path, spec, keys=keys, check_unique=False)


def upserted_transactions(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Stored silver transactions (from ``tx_windows``) after the update batches."""
    spec = lake.spec(SILVER_TRANSACTIONS)
    path = lake.table_path(spec)
    tx, _, _ = stored_windows(spark, folder)
    write_table(tx, path, spec)
    apply_update_batches(read_input(spark, folder, "tx_window_updates"), path, spec)
    return read_table(spark, path, spec, with_partition=True)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions after merging every batch of new window totals."""
    merged = upserted_transactions(spark, folder, new_lake(spark, "keyed-upsert"))
    return merged.select(*SILVER_TRANSACTIONS.columns)


def restrict_to(df: DataFrame, groups: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` belonging to the named groups (plain equality: the
    gold key has no null parts)."""
    return df.join(groups, list(keys), "left_semi")


def refresh_gold(changed: DataFrame, tx: DataFrame, logs: DataFrame, posts: DataFrame,
                 lake: Lake) -> None:
    """Recompute the gold rows of the changed customer-windows only.

    ``changed`` names customer-windows whose silver rows changed; their gold
    rows are rebuilt from current silver and replace the stored ones.  Silver
    inputs that carry the window-date partition column are first pruned to
    the days of the changed windows (a short list, one entry per day), so a
    refresh reads only those partitions; the semi-join then keeps only the
    changed windows.  Other gold rows and partitions are left alone.
    """
    gold = lake.spec(GOLD)
    part = gold.partition_column
    groups = (changed.select(*CUSTOMER_WINDOW).where(F.col("customerID").isNotNull())
              .distinct().persist(StorageLevel.MEMORY_AND_DISK))
    # One value per day (or hour) the changed windows fall in.
    touched = [r[0] for r in with_partition_column(groups, gold)
               .select(part).distinct().collect()]

    def pruned(df: DataFrame) -> DataFrame:
        if part in df.columns:
            df = df.where(F.col(part).isin(touched))
        return restrict_to(df, groups, CUSTOMER_WINDOW)

    try:
        fresh = balanced_gold_join(pruned(tx), pruned(logs), pruned(posts))
        replace_groups(fresh, groups, lake.table_path(gold), gold, CUSTOMER_WINDOW)
    finally:
        groups.unpersist()


def gold_refresh_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Gold brought up to date after silver transactions took the update batches."""
    lake = new_lake(spark, "gold-refresh")
    tx, logs, posts = stored_windows(spark, folder)
    build_gold(tx, logs, posts, lake)
    tx_now = upserted_transactions(spark, folder, lake)
    changed = read_input(spark, folder, "tx_window_updates")
    refresh_gold(changed, tx_now, logs, posts, lake)
    return read_table(spark, lake.table_path(GOLD), lake.spec(GOLD))


def latest_batch(updates: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows of the batch with the highest id."""
    top = updates.agg(F.max(batch_col).alias(batch_col))
    return updates.join(top, [batch_col], "left_semi")


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """A silver transactions table replaced by the latest micro-batch alone."""
    lake = new_lake(spark, "overwrite")
    spec = lake.spec(SILVER_TRANSACTIONS)
    path = lake.table_path(spec)
    batch = latest_batch(read_input(spark, folder, "tx_window_updates"))
    overwrite_table(batch.select(*spec.columns), path, spec)
    return read_table(spark, path, spec)


def file_inventory(spark: SparkSession, path: str, partition_column: str) -> DataFrame:
    """Files, rows and bytes per partition of a stored table.

    Only file metadata and row counts are read, never the data columns.
    """
    files = spark.read.parquet(path).select(
        F.col(partition_column), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"))
    per_file = files.groupBy(partition_column, "file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    return per_file.groupBy(partition_column).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("rows").alias("row_count"),
        F.sum("bytes").alias("total_bytes"))


def table_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition inventory of the stored bronze transactions table."""
    lake = new_lake(spark, "inventory")
    ingest_messages(read_messages(spark, input_path(folder, "messages")), lake,
                    tables=(BRONZE_TRANSACTIONS,), quarantine=False)
    return file_inventory(spark, lake.table_path(BRONZE_TRANSACTIONS),
                          BRONZE_TRANSACTIONS.partition_column)
