"""The bronze writer: each micro-batch of messages is decoded once and appended to three tables.

A micro-batch lands in a folder of its own in every table, named by its number.
Once a folder is complete, the number is added to the table's commits, which the
silver streams follow.  A micro-batch that is run again after a failure replaces
folders that nobody has read yet, and leaves committed ones alone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.decode import decode_messages
from tidelake.layout import Lake
from tidelake.operators.layers import bronze_view
from tidelake.schema import BATCH_PARTITION, BRONZE_TABLES, TableSpec
from tidelake.sources.messages import stream_messages
from tidelake.sources.tables import MAX_RECORDS_PER_FILE, ensure_folder, table_exists
from tidelake.streaming.triggers import AVAILABLE_NOW

# Rows of one date that a single task writes, and how many source tasks share a write task where a date has more.
LARGE_DATE, TASKS_PER_FILE = 1_000_000, 16


def decoded_stream(spark: SparkSession, source: str, glob: str | None = None,
                   keep: tuple[str, ...] = (),
                   max_files_per_trigger: int | None = None, format: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Messages landing in ``source``, decoded against the fixed event schema.

    ``max_files_per_trigger`` bounds each micro-batch, which bounds the work
    (and the largest write task) of every micro-batch downstream.
    """
    messages = stream_messages(spark, source, glob, max_files_per_trigger, format, options)
    return decode_messages(messages, keep=keep)


def append_bronze_batch(events: DataFrame, lake: Lake, spec: TableSpec, batch_id: int) -> None:
    """Store the spec's view of one micro-batch, unless the table already holds it.

    Rows are shuffled by the partition date first, so a date gets one file
    however many tasks read the batch.  Creating files takes most of the time of
    such a write.  Only a date of more than ``LARGE_DATE`` rows is spread over
    several tasks, one for every ``TASKS_PER_FILE`` that read it.
    """
    spark, part = events.sparkSession, spec.partition_column
    commit = f"{lake.commits(spec)}/batch={batch_id}"
    if table_exists(spark, commit):
        return
    view = bronze_view(events, spec)
    # At most one date for every LARGE_DATE rows.
    large = [r[0] for r in view.groupBy(part).count().where(F.col("count") > LARGE_DATE).collect()]
    is_large = F.coalesce(F.col(part).isin([d for d in large if d is not None]), F.lit(None in large))
    view = (view.withColumn("_readers", F.when(is_large, F.floor(F.spark_partition_id() / TASKS_PER_FILE)))
            .repartition(part, "_readers").drop("_readers"))
    (view.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(part)
         .parquet(f"{lake.table_path(spec)}/{BATCH_PARTITION}={batch_id}"))
    spark.range(batch_id, batch_id + 1, numPartitions=1).toDF(BATCH_PARTITION).write.mode("overwrite").parquet(commit)


def start_bronze_writers(events: DataFrame, lake: Lake, trigger: dict = AVAILABLE_NOW,
                         tables: tuple[TableSpec, ...] = BRONZE_TABLES) -> list[StreamingQuery]:
    """Append a decoded stream, which may unite several sources, to the bronze tables.

    One query feeds all ``tables``, so each body is fetched and parsed once.  A
    lake must always be given the same tables, since they share a checkpoint.
    """
    for spec in tables:
        ensure_folder(events.sparkSession, lake.commits(spec))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        # One pass parses the bodies; the tables, whose cost is in their many files, are then written at once.
        batch.count()
        try:
            with ThreadPoolExecutor(len(tables)) as writers:
                list(writers.map(lambda spec: append_bronze_batch(batch, lake, spec, batch_id), tables))
        finally:
            batch.unpersist()

    name = "bronze" if tables == BRONZE_TABLES else "-".join(spec.name for spec in tables)
    return [events.writeStream.foreachBatch(append)
                  .option("checkpointLocation", lake.checkpoint(name))
                  .trigger(**trigger).start()]


def start_bronze_fanout(spark: SparkSession, source: str, lake: Lake, glob: str | None = None,
                        trigger: dict = AVAILABLE_NOW,
                        tables: tuple[TableSpec, ...] = BRONZE_TABLES,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Stream the messages of a landing folder into the bronze tables."""
    events = decoded_stream(spark, source, glob, max_files_per_trigger=max_files_per_trigger)
    return start_bronze_writers(events, lake, trigger, tables)


def bronze_commits(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """The numbers of a bronze table's complete micro-batches, as a stream."""
    ensure_folder(spark, lake.commits(spec))
    return (spark.readStream.schema(f"{BATCH_PARTITION} bigint")
                 .option("recursiveFileLookup", "true").parquet(lake.commits(spec)))


def last_commit(spark: SparkSession, lake: Lake, spec: TableSpec) -> int | None:
    """The number of the last micro-batch that a bronze table holds; None if no stream wrote it."""
    if not table_exists(spark, lake.commits(spec)):
        return None
    commits = spark.read.schema(f"{BATCH_PARTITION} bigint").option("recursiveFileLookup", "true").parquet(lake.commits(spec))
    return commits.agg(F.max(BATCH_PARTITION)).first()[0]


def bronze_batches(spark: SparkSession, lake: Lake, spec: TableSpec, batches: list[int]) -> DataFrame:
    """The rows that the given micro-batches brought to a bronze table; no other folder is read."""
    stored = spark.read.schema(f"{spec.ddl()}, {BATCH_PARTITION} bigint").parquet(lake.table_path(spec))
    return stored.where(F.col(BATCH_PARTITION).isin(batches)).select(*spec.columns)


def bronze_stream(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """A bronze table read as a stream of its files.

    A file that a later job rewrites counts as new; streams that must not see a
    row twice follow :func:`bronze_commits` instead.
    """
    return (spark.readStream.schema(f"{spec.ddl()}, {BATCH_PARTITION} bigint").parquet(lake.table_path(spec))
                 .select(*spec.columns))
