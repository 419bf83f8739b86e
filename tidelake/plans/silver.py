"""The silver layer in batch: window aggregates and incremental refreshes."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.decode import decode_messages
from tidelake.layout import Lake
from tidelake.operators.aggregates import aggregate_logs, aggregate_posts, aggregate_transactions
from tidelake.operators.layers import bronze_view
from tidelake.operators.upsert import null_safe_match
from tidelake.plans.ingest import decoded_events
from tidelake.plans.inputs import input_path, new_lake
from tidelake.schema import (BRONZE_LOGS, BRONZE_POSTS, BRONZE_TRANSACTIONS, SILVER_LOGS,
                             SILVER_POSTS, SILVER_TRANSACTIONS, TableSpec)
from tidelake.sources.messages import read_messages
from tidelake.sources.tables import table_exists, upsert_table, with_partition_column
from tidelake.sources.versions import VERSION, append_version, read_versions

# Messages enqueued before this instant form the stored table; the rest arrive
# as the refresh.
DEFAULT_CUT = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)

# Which bronze view and aggregate build each silver table.
SILVER_SOURCES = {
    SILVER_TRANSACTIONS.name: (BRONZE_TRANSACTIONS, aggregate_transactions),
    SILVER_LOGS.name: (BRONZE_LOGS, aggregate_logs),
    SILVER_POSTS.name: (BRONZE_POSTS, aggregate_posts),
}


def silver_from_events(events: DataFrame, spec: TableSpec) -> DataFrame:
    bronze_spec, aggregate = SILVER_SOURCES[spec.name]
    return aggregate(bronze_view(events, bronze_spec))


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and transaction count per identity, business date and window."""
    return silver_from_events(decoded_events(spark, folder), SILVER_TRANSACTIONS)


def silver_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log count per customer, e-mail, log date and window."""
    return silver_from_events(decoded_events(spark, folder), SILVER_LOGS)


def silver_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post count per customer, e-mail and window."""
    return silver_from_events(decoded_events(spark, folder), SILVER_POSTS)


def combine_totals(delta: DataFrame, stored: DataFrame, spec: TableSpec, mark: str) -> DataFrame:
    """New totals of the groups in ``delta``: stored total plus the delta.

    ``mark`` grows from one delta to the next.  Groups whose stored mark is as
    high as the delta's, or higher, took it before and keep their totals, so
    a delta can be added again.

    Sums and counts are additive, so a group's total over all messages is
    its stored total over the earlier messages plus the total of the new
    ones; a group absent from the table starts from nothing.  A null sum
    stays null only while both parts are null.
    """
    d = delta.alias("d")
    s = stored.alias("s")
    joined = d.join(s, null_safe_match(d, s, spec.keys), "left")
    applied = F.coalesce(F.col(f"s.{mark}") >= F.col(f"d.{mark}"), F.lit(False))
    cols = []
    for c in spec.columns:
        if c in spec.measures:
            if c == "total_amount":
                before, new = F.col(f"s.{c}"), F.col(f"d.{c}")
                cents = before.try_cast("decimal(28,2)") + new.try_cast("decimal(28,2)")
                total = F.when(before.isNull(), new).when(new.isNull(), before).otherwise(
                    F.coalesce(cents.cast("double"), before + new))
            else:
                total = F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.col(f"d.{c}")
            cols.append(F.when(applied, F.col(f"s.{c}")).otherwise(total).alias(c))
        elif c == mark:
            cols.append(F.greatest(f"s.{c}", f"d.{c}").alias(c))
        else:
            cols.append(F.col(f"d.{c}").alias(c))
    return joined.select(*cols)


def add_totals(delta: DataFrame, lake: Lake, spec: TableSpec, mark: str) -> int:
    """Add the totals of new events to stored silver; returns the number of partitions touched.

    ``delta`` has one row per group that got new events, with their totals and
    ``mark``, which is stored with the group (see :func:`combine_totals`).  Each
    group's stored row is looked up in the partitions the delta touches and
    replaced by the combined total.  Other partitions are neither read nor
    written.
    """
    spark = delta.sparkSession
    spec = lake.spec(spec)
    spec = replace(spec, columns=spec.columns + (mark,))
    path = lake.table_path(spec)
    part = spec.partition_column
    delta = with_partition_column(delta, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = delta
        if table_exists(spark, path):
            # One value per calendar day the new events span.
            days = [r[0] for r in delta.select(part).distinct().collect()]
            stored = (spark.read.schema(spec.ddl()).parquet(path).where(F.col(part).isin(days))
                      .select(*spec.columns))
            batch = combine_totals(delta, stored, spec, mark)
        return upsert_table(batch, path, spec, check_unique=False)
    finally:
        delta.unpersist()


def refresh_silver(new_events: DataFrame, lake: Lake, spec: TableSpec, version: int) -> None:
    """Add newly arrived events to a silver table that is stored in versions.

    The new totals of the groups that the events touch become version
    ``version``; no stored file is rewritten.  Running a refresh again replaces
    its own version, so it adds nothing twice.  Refreshes must be numbered in the
    order of their events.
    """
    spark = new_events.sparkSession
    spec = lake.spec(spec)
    path = lake.table_path(spec)
    part = spec.partition_column
    delta = with_partition_column(silver_from_events(new_events, spec), spec).withColumn(VERSION, F.lit(version).cast("bigint"))
    delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One value per calendar day the new events span.
        days = [r[0] for r in delta.select(part).distinct().collect()]
        stored = read_versions(spark, path, spec, before=version, partitions=days)
        totals = combine_totals(delta, stored, replace(spec, columns=spec.columns + (VERSION,)), VERSION)
        append_version(totals, path, spec, version)
    finally:
        delta.unpersist()


def refreshed_table(spark: SparkSession, folder: str, lake: Lake, spec: TableSpec, cut: dt.datetime) -> str:
    """Store silver over the messages before ``cut``, refresh it with the others, and return its path."""
    messages = read_messages(spark, input_path(folder, "messages"))
    refresh_silver(decode_messages(messages.where(F.col("enqueued_at") < F.lit(cut))), lake, spec, 0)
    refresh_silver(decode_messages(messages.where(F.col("enqueued_at") >= F.lit(cut))), lake, spec, 1)
    return lake.table_path(spec)


def _incremental(spark: SparkSession, folder: str, spec: TableSpec,
                 cut: dt.datetime) -> DataFrame:
    lake = new_lake(spark, f"{spec.name}-incremental")
    path = refreshed_table(spark, folder, lake, spec, cut)
    return read_versions(spark, path, lake.spec(spec)).select(*spec.columns)


def silver_logs_incremental(spark: SparkSession, folder: str,
                            cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Stored silver logs refreshed with the messages arriving after ``cut``."""
    return _incremental(spark, folder, SILVER_LOGS, cut)


def silver_posts_incremental(spark: SparkSession, folder: str,
                             cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Stored silver posts refreshed with the messages arriving after ``cut``."""
    return _incremental(spark, folder, SILVER_POSTS, cut)


def silver_transactions_incremental(spark: SparkSession, folder: str,
                                    cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Stored silver transactions refreshed with the messages arriving after ``cut``."""
    return _incremental(spark, folder, SILVER_TRANSACTIONS, cut)
