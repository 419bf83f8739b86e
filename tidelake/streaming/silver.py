"""Silver streams: window totals kept current as bronze grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.layout import Lake
from tidelake.plans.silver import SILVER_SOURCES, add_totals
from tidelake.schema import SILVER_LOGS, SILVER_POSTS, SILVER_TRANSACTIONS, TableSpec
from tidelake.sources.tables import table_exists, upsert_table
from tidelake.streaming.bronze import bronze_batches, bronze_commits, bronze_stream
from tidelake.streaming.staging import staged
from tidelake.streaming.triggers import AVAILABLE_NOW, SILVER_LOCKS

CHANGE_SCHEMA = "customerID int, window_start timestamp, window_end timestamp, batch_id bigint"

# Stored with a silver row: the last bronze micro-batch that it counts.
LAST_BATCH = "last_batch"

# Short names of the silver tables in the change feed.
FEED_NAMES = {
    SILVER_TRANSACTIONS.name: "transactions",
    SILVER_LOGS.name: "logs",
    SILVER_POSTS.name: "posts",
}


def record_changes(rows: DataFrame, lake: Lake, spec: TableSpec, batch_id: int) -> None:
    """Append the customer-windows of one upserted micro-batch to the feed.

    Each micro-batch writes its own folder, overwritten on replay, so a
    retried batch never duplicates its records.
    """
    changes = (rows.select("customerID", "window_start", "window_end").distinct()
               .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
    changes.write.mode("overwrite").parquet(f"{lake.change_feed(spec)}/batch={batch_id}")


def upsert_micro_batch(rows: DataFrame, spark: SparkSession, lake: Lake, spec: TableSpec,
                       batch_id: int) -> None:
    """Upsert one micro-batch of new group totals and record what changed."""
    spec = lake.spec(spec)
    with staged(rows, spark, lake, spec.name) as totals:
        with SILVER_LOCKS[spec.name]:
            touched = upsert_table(totals, lake.table_path(spec), spec, check_unique=False)
        if touched:
            record_changes(totals, lake, spec, batch_id)


def add_bronze_batches(batches: list[int], spark: SparkSession, lake: Lake, spec: TableSpec,
                       batch_id: int) -> None:
    """Add what some bronze micro-batches brought to the stored totals and record what changed.

    Each group keeps the number of the last bronze micro-batch it counted, so
    running this again after a failure adds nothing twice.
    """
    bronze_spec, aggregate = SILVER_SOURCES[spec.name]
    delta = aggregate(bronze_batches(spark, lake, bronze_spec, batches)).withColumn(LAST_BATCH, F.lit(max(batches)).cast("bigint"))
    with staged(delta, spark, lake, spec.name) as totals:
        with SILVER_LOCKS[spec.name]:
            touched = add_totals(totals, lake, spec, LAST_BATCH)
        if touched:
            record_changes(totals, lake, spec, batch_id)


def start_silver_stream(spark: SparkSession, lake: Lake, spec: TableSpec,
                        trigger: dict = AVAILABLE_NOW,
                        watermark_delay: str | None = None) -> StreamingQuery:
    """Keep the silver table current from its bronze table.

    The stream follows the bronze table's commits.  Only the new rows are
    aggregated, and their totals are added to the stored ones, so the stream
    keeps no state, whatever the number of groups, and a late event updates its
    old window.  ``watermark_delay`` instead keeps the totals of recent windows
    as state and drops events later than the delay.
    """
    if watermark_delay:
        bronze_spec, aggregate = SILVER_SOURCES[spec.name]
        events = bronze_stream(spark, lake, bronze_spec).withWatermark("timestamp", watermark_delay)
        changes = aggregate(events, event_time_window=True).writeStream.outputMode("update")
    else:
        changes = bronze_commits(spark, lake, SILVER_SOURCES[spec.name][0]).writeStream

    def apply(batch: DataFrame, batch_id: int) -> None:
        if watermark_delay:
            upsert_micro_batch(batch, spark, lake, spec, batch_id)
            return
        # One number per bronze micro-batch.
        batches = sorted({r[0] for r in batch.collect()})
        if batches:
            add_bronze_batches(batches, spark, lake, spec, batch_id)

    return (changes.foreachBatch(apply)
                   .option("checkpointLocation", lake.checkpoint(spec.name))
                   .trigger(**trigger)
                   .start())


def change_feed_stream(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """The change feed of a silver table, read as a stream by gold alone.

    Files that it has processed move to the archive, so the feed that has to be
    listed for every micro-batch doesn't grow for ever.
    """
    return (spark.readStream.schema(CHANGE_SCHEMA)
                 .option("recursiveFileLookup", "true")
                 .option("cleanSource", "archive").option("sourceArchiveDir", lake.change_archive())
                 .parquet(lake.change_feed(spec))
                 .withColumn("silver_table", F.lit(FEED_NAMES[spec.name])))


def read_change_feed(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """Everything a silver table's change feed recorded so far, archived or not."""
    folders = [path for path in (lake.change_feed(spec), lake.processed_changes(spec)) if table_exists(spark, path)]
    changes = spark.createDataFrame([], CHANGE_SCHEMA)
    if folders:
        changes = spark.read.schema(CHANGE_SCHEMA).option("recursiveFileLookup", "true").parquet(*folders)
    return changes.withColumn("silver_table", F.lit(FEED_NAMES[spec.name]))
