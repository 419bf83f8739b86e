"""Streaming jobs over a folder holding the message table, and the table and
catalog jobs that work on the lake they build.

The message table is read as a stream (its rows are in arrival order), every
layer is drained with a drain-then-stop trigger, and the job returns the
resulting table.  Each run uses a fresh lake with its own checkpoints.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.plans.chain import build_lake
from tidelake.plans.inputs import input_path, new_lake
from tidelake.plans.silver import DEFAULT_CUT
from tidelake.schema import (BRONZE_LOGS, BRONZE_POSTS, BRONZE_TABLES, BRONZE_TRANSACTIONS,
                             COLUMN_TYPES, GOLD, SILVER_LOGS, SILVER_POSTS, SILVER_TABLES,
                             SILVER_TRANSACTIONS, TableSpec)
from tidelake.sources.catalog import find_table, layer_schemas, register_lake
from tidelake.sources.messages import arrival_slices, land_messages, read_messages, stream_path
from tidelake.sources.tables import MAX_RECORDS_PER_FILE, ensure_folder, read_or_empty, read_table
from tidelake.streaming.bronze import decoded_stream, start_bronze_writers
from tidelake.streaming.gold import assert_gold_current, start_gold_join_stream
from tidelake.streaming.late import LATE_TRANSACTIONS, start_late_stream
from tidelake.streaming.pipeline import (BRONZE_OF_SILVER, await_all, drain_bronze, drain_gold,
                                         drain_silver, drain_transactions_chain, register_written,
                                         run_once, start_continuous)
from tidelake.streaming.publish import outbox_stream, start_outbox_publisher
from tidelake.streaming.silver import read_change_feed

MESSAGES_GLOB = "messages.parquet"
# Allowed event-time delay of the bounded-state silver variant.
DEFAULT_WATERMARK_DELAY = "1 hour"
# How many parts the message table is replayed in where a job needs several micro-batches.
ARRIVAL_SLICES = 4
# Arrival times that divide the rounds of the continuous run.
ROUND_STARTS = tuple(dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc) for day in (10, 17, 24))


def bronze_partition_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows per table and partition date of the three bronze tables."""
    parts = [read_table(spark, lake.table_path(s), s, with_partition=True)
             .groupBy(F.col(s.partition_column).alias("partition_date"))
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(s.name).alias("table_name"), "partition_date", "row_count")
             for s in BRONZE_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def bronze_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages into the three bronze tables; rows per partition."""
    lake = new_lake(spark, "bronze-stream")
    drain_bronze(spark, folder, lake, MESSAGES_GLOB)
    register_written(spark, lake, BRONZE_TABLES)
    return bronze_partition_counts(spark, lake)


def _bronze_one(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    lake = new_lake(spark, f"{spec.name}-stream")
    drain_bronze(spark, folder, lake, MESSAGES_GLOB, tables=(spec,))
    register_written(spark, lake, (spec,))
    return read_table(spark, lake.table_path(spec), spec)


def bronze_transactions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze transactions table after the message stream drains."""
    return _bronze_one(spark, folder, BRONZE_TRANSACTIONS)


def bronze_logs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze logs table after the message stream drains."""
    return _bronze_one(spark, folder, BRONZE_LOGS)


def bronze_posts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze posts table after the message stream drains."""
    return _bronze_one(spark, folder, BRONZE_POSTS)


def _silver_one(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    lake = new_lake(spark, f"{spec.name}-stream")
    bronze = BRONZE_OF_SILVER[spec.name]
    drain_bronze(spark, folder, lake, MESSAGES_GLOB, tables=(bronze,))
    drain_silver(spark, lake, tables=(spec,))
    register_written(spark, lake, (bronze, spec))
    return read_table(spark, lake.table_path(spec), lake.spec(spec))


def silver_transactions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silver transactions kept current from the bronze stream, after draining."""
    return _silver_one(spark, folder, SILVER_TRANSACTIONS)


def silver_logs_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silver logs kept current from the bronze stream, after draining."""
    return _silver_one(spark, folder, SILVER_LOGS)


def silver_posts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Silver posts kept current from the bronze stream, after draining."""
    return _silver_one(spark, folder, SILVER_POSTS)


def stream_silver_watermark(spark: SparkSession, folder: str,
                            delay: str = DEFAULT_WATERMARK_DELAY) -> DataFrame:
    """Silver transactions with bounded state: events later than ``delay``
    behind the latest event time seen are dropped.

    A watermark only moves between micro-batches, so the messages are replayed
    in several slices of arrival time.
    """
    lake = new_lake(spark, "watermark")
    landing = lake.scratch("landing")
    messages = read_messages(spark, input_path(folder, "messages"))
    for start, end in arrival_slices(messages, ARRIVAL_SLICES):
        if land_messages(messages, landing, start, end):
            drain_transactions_chain(spark, landing, lake, watermark_delay=delay)
    return read_or_empty(spark, lake.table_path(SILVER_TRANSACTIONS), lake.spec(SILVER_TRANSACTIONS))


def stream_restart(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Silver transactions of a chain that stopped at ``cut`` and resumed from its checkpoints."""
    lake = new_lake(spark, "restart")
    landing = lake.scratch("landing")
    messages = read_messages(spark, input_path(folder, "messages"))
    for start, end in ((None, cut), (cut, None)):
        if land_messages(messages, landing, start, end):
            drain_transactions_chain(spark, landing, lake)
    return read_or_empty(spark, lake.table_path(SILVER_TRANSACTIONS), lake.spec(SILVER_TRANSACTIONS))


def pipeline_continuous(spark: SparkSession, folder: str,
                        round_starts: tuple[dt.datetime, ...] = ROUND_STARTS) -> DataFrame:
    """The whole gold table after each round of arriving messages, with the
    writers of all seven tables running throughout.

    After each round, gold is checked against the join of current silver.
    """
    lake = new_lake(spark, "continuous")
    gold = lake.spec(GOLD)
    landing, history = lake.scratch("landing"), lake.export("gold_rounds")
    ensure_folder(spark, landing)
    messages = read_messages(spark, input_path(folder, "messages"))
    pipeline = start_continuous(spark, landing, lake, interval="1 second")
    landed = False
    try:
        for number, (start, end) in enumerate(zip((None, *round_starts), (*round_starts, None),
                                                  strict=True), 1):
            landed = land_messages(messages, landing, start, end) or landed
            if landed:
                pipeline.settle()
            assert_gold_current(spark, lake)
            (read_or_empty(spark, lake.table_path(gold), gold)
             .write.parquet(f"{history}/round={number}"))
    finally:
        pipeline.stop()
    columns = ", ".join(f"`{c}` {COLUMN_TYPES[c]}" for c in gold.columns)
    return spark.read.schema(f"{columns}, round int").parquet(history).select("round", *gold.columns)


def silver_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer-windows recorded by the three silver streams."""
    lake = new_lake(spark, "change-feed")
    drain_bronze(spark, folder, lake, MESSAGES_GLOB)
    drain_silver(spark, lake)
    feeds = reduce(lambda a, b: a.unionByName(b),
                   [read_change_feed(spark, lake, s) for s in SILVER_TABLES])
    return feeds.select("silver_table", "customerID", "window_start").distinct()


def gold_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The gold table after bronze, silver and gold streams drain."""
    lake = new_lake(spark, "gold-stream")
    run_once(spark, folder, lake, MESSAGES_GLOB)
    return read_table(spark, lake.table_path(GOLD), lake.spec(GOLD))


def window_table_stream(spark: SparkSession, folder: str, table: str,
                        spec: TableSpec) -> DataFrame:
    """A stored window table of ``folder`` read as an append-only stream."""
    schema = ", ".join(f"`{c}` {COLUMN_TYPES[c]}" for c in spec.columns)
    return spark.readStream.schema(schema).parquet(stream_path(folder, f"{table}.parquet"))


def stream_gold_join(spark: SparkSession, folder: str) -> DataFrame:
    """Gold from the stored window tables through a stream-stream join."""
    lake = new_lake(spark, "gold-join")
    query = start_gold_join_stream(
        window_table_stream(spark, folder, "tx_windows", SILVER_TRANSACTIONS),
        window_table_stream(spark, folder, "log_windows", SILVER_LOGS),
        window_table_stream(spark, folder, "post_windows", SILVER_POSTS), lake)
    await_all([query])
    return read_table(spark, lake.table_path(GOLD), lake.spec(GOLD))


def end_to_end_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All seven tables kept current from the message stream; returns gold."""
    return gold_stream(spark, folder)


def outbox_to_gold_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Gold after waiting purchases were published and joined the message stream.

    The published messages travel as ORC files; one bronze layer takes both
    streams, so events of both that share a group add up.
    """
    lake = new_lake(spark, "outbox-gold")
    landing = lake.outbox()
    await_all([start_outbox_publisher(outbox_stream(spark, folder, "tx_outbox.parquet"), landing,
                                      lake.checkpoint("publisher"), format="orc")])
    events = decoded_stream(spark, folder, MESSAGES_GLOB).unionByName(
        decoded_stream(spark, landing, format="orc"))
    await_all(start_bronze_writers(events, lake))
    drain_silver(spark, lake)
    drain_gold(spark, lake)
    return read_table(spark, lake.table_path(GOLD), lake.spec(GOLD))


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Windows that received late events, with totals including them."""
    lake = new_lake(spark, "late")
    await_all([start_late_stream(spark, folder, lake, MESSAGES_GLOB)])
    table = read_table(spark, lake.table_path(LATE_TRANSACTIONS), lake.spec(LATE_TRANSACTIONS))
    return table.where(F.col("late_count") > 0)


def compact_table(spark: SparkSession, source: str, target: str, spec: TableSpec,
                  max_records: int = MAX_RECORDS_PER_FILE) -> DataFrame:
    """Rewrite a partitioned table into few large files at a new location.

    A partition value becomes one file, or as many as ``max_records`` asks for,
    each written by a task of its own.  The source is left untouched.
    """
    part = spec.partition_column
    rows = read_table(spark, source, spec, with_partition=True).select(*spec.stored_columns())
    # Filled to nine tenths, so that an uneven share still fits a file.
    sizes = rows.groupBy(F.col(part).alias("_part")).agg(F.ceil(F.count(F.lit(1)) / (0.9 * max_records)).alias("_wanted"), F.count(F.lit(1)).alias("_rows"))
    files = F.when(F.col("_rows") <= max_records, 1).otherwise(F.col("_wanted"))
    dealt = (rows.withColumn("_row", F.monotonically_increasing_id()).join(sizes, F.col(part).eqNullSafe(F.col("_part")))
             .withColumn("_file", F.pmod("_row", files)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (dealt.repartition(tasks, part, "_file").select(*spec.stored_columns()).write.mode("overwrite")
          .option("partitionOverwriteMode", "static").option("maxRecordsPerFile", max_records).partitionBy(part).parquet(target))
    return read_table(spark, target, spec)


def stream_in_slices(spark: SparkSession, folder: str, lake: Lake, spec: TableSpec) -> str:
    """Build a bronze table from many micro-batches, which leave many small files; returns its path."""
    landing = lake.scratch("landing")
    messages = read_messages(spark, input_path(folder, "messages"))
    for start, end in arrival_slices(messages, ARRIVAL_SLICES):
        if land_messages(messages, landing, start, end):
            drain_bronze(spark, landing, lake, tables=(spec,))
    return lake.table_path(spec)


def table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze transactions written by many micro-batches, compacted to one file per date."""
    lake = new_lake(spark, "compaction")
    source = stream_in_slices(spark, folder, lake, BRONZE_TRANSACTIONS)
    target = lake.table_path("bronze_transactions_compacted", "bronze")
    return compact_table(spark, source, target, BRONZE_TRANSACTIONS)


def build_streamed_lake(spark: SparkSession, folder: str, label: str) -> Lake:
    lake = new_lake(spark, label)
    run_once(spark, folder, lake, MESSAGES_GLOB)
    return lake


def external_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the seven lake tables written by the stream; row counts by name."""
    lake = build_streamed_lake(spark, folder, "external")
    return register_lake(spark, lake)


def catalog_find_table(spark: SparkSession, folder: str,
                       table_name: str = "bronze_transactions") -> DataFrame:
    """Which layer schema holds a table of the given name."""
    build_streamed_lake(spark, folder, "find-table")
    return find_table(spark, table_name, "tidelake_*")


def catalog_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's layer schemas after a full batch run, with their tables and rows.

    Creating the schemas is idempotent; each is listed with the number of
    lake tables registered in it and their total row count, counted through
    the registered names.
    """
    lake = new_lake(spark, "schemas")
    build_lake(read_messages(spark, input_path(folder, "messages")), lake)
    registered = register_lake(spark, lake)
    listed = layer_schemas(spark, lake)
    totals = registered.groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("table_count"), F.sum("row_count").alias("row_count"))
    return listed.join(totals, ["schema_name"], "left").select(
        "schema_name", F.coalesce("table_count", F.lit(0)).alias("table_count"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"))
