"""Gold stream: keep gold equal to the join of current silver."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.windows import utc_date
from tidelake.layout import Lake
from tidelake.operators.gold import gold_join
from tidelake.plans.maintenance import refresh_gold
from tidelake.schema import (GOLD, SILVER_LOGS, SILVER_POSTS, SILVER_TABLES, SILVER_TRANSACTIONS,
                             TableSpec)
from tidelake.sources.tables import (empty_table, ensure_folder, read_or_empty, read_table,
                                     table_exists, with_partition_column)
from tidelake.streaming.silver import change_feed_stream
from tidelake.streaming.staging import staged
from tidelake.streaming.triggers import AVAILABLE_NOW, SILVER_LOCKS


def current_silver(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """The stored silver table, or no rows when nothing was written yet."""
    spec = lake.spec(spec)
    path = lake.table_path(spec)
    if table_exists(spark, path):
        return read_table(spark, path, spec, with_partition=True)
    return empty_table(spark, spec)


def refresh_gold_batch(changes: DataFrame, lake: Lake) -> None:
    """Replace the gold rows of the customer-windows named in ``changes``.

    Holds the locks of all silver tables, so none is rewritten while it is read.
    Duplicate change records (one window changed in several tables or
    batches) are harmless: each customer-window is recomputed once.
    """
    spark = changes.sparkSession
    with ExitStack() as held:
        for spec in SILVER_TABLES:
            held.enter_context(SILVER_LOCKS[spec.name])
        tx, logs, posts = (current_silver(spark, lake, s)
                           for s in (SILVER_TRANSACTIONS, SILVER_LOGS, SILVER_POSTS))
        refresh_gold(changes, tx, logs, posts, lake)


def _digests(rows: DataFrame) -> set[Row]:
    """The number of rows of each day and the sums of two hashes of them, which are the same in any order."""
    # A hash passes over nulls, so it is told where they are.
    values = [*rows.columns, *(F.col(c).isNull() for c in rows.columns)]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return set(rows.groupBy(utc_date(F.col("window_start")).alias("day")).agg(F.count(F.lit(1)).alias("n"), *sums).collect())


def assert_gold_current(spark: SparkSession, lake: Lake) -> None:
    """Raise an error unless stored gold equals the join of current silver, as a multiset of rows.

    Both are compared by digests of each day, so neither has to be shuffled whole.
    """
    gold = lake.spec(GOLD)
    path = lake.table_path(gold)
    stored = read_or_empty(spark, path, gold)
    joined = gold_join(*[current_silver(spark, lake, s)
                         for s in (SILVER_TRANSACTIONS, SILVER_LOGS, SILVER_POSTS)])
    if _digests(stored) != _digests(joined):
        raise ValueError(f"gold at {path} differs from the join of current silver")


def start_gold_stream(spark: SparkSession, lake: Lake,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Follow the three silver change feeds and refresh the changed gold rows.

    A customer-window whose last side arrives later is picked up when that
    side's change record arrives; a superseded silver row never survives
    because its window is recomputed from current silver.
    """
    for spec in SILVER_TABLES:
        ensure_folder(spark, lake.change_feed(spec))
    feeds = reduce(lambda a, b: a.unionByName(b),
                   [change_feed_stream(spark, lake, s) for s in SILVER_TABLES])

    def refresh(batch: DataFrame, batch_id: int) -> None:
        with staged(batch, spark, lake, "gold") as changes:
            refresh_gold_batch(changes, lake)

    return (feeds.writeStream.foreachBatch(refresh)
                 .option("checkpointLocation", lake.checkpoint("gold"))
                 .trigger(**trigger)
                 .start())


def start_gold_join_stream(tx: DataFrame, logs: DataFrame, posts: DataFrame, lake: Lake,
                           trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Gold as a three-way stream-stream inner join, for append-only inputs.

    Every row of each input is kept in join state (there is no time bound),
    and each new row is matched against all rows seen so far on the other
    sides, so the appended output is exactly the join of everything read.
    Inputs whose rows get superseded (silver under upserts) must use the
    change-feed refresh of :func:`start_gold_stream` instead.
    """
    gold = lake.spec(GOLD)
    joined = with_partition_column(gold_join(tx, logs, posts), gold)
    return (joined.writeStream.format("parquet").outputMode("append")
                  .partitionBy(gold.partition_column)
                  .option("checkpointLocation", lake.checkpoint("gold_join"))
                  .trigger(**trigger)
                  .start(lake.table_path(GOLD)))
