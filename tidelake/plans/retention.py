"""Moving old bronze rows to an archive while the streams carry on."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.windows import utc_date
from tidelake.layout import Lake
from tidelake.plans.erasure import partition_columns, remove_rows
from tidelake.plans.inputs import input_path, new_lake
from tidelake.plans.silver import DEFAULT_CUT
from tidelake.schema import BRONZE_TABLES
from tidelake.sources.messages import land_messages, read_messages
from tidelake.sources.tables import MAX_RECORDS_PER_FILE, cluster_by_partition, read_or_empty, table_exists
from tidelake.streaming.pipeline import run_once

DEFAULT_HORIZON = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)


def _move(spark: SparkSession, path: str, archive: str, old, label: str) -> None:
    """Copy the rows that ``old`` holds for, then take them out of the table.

    The copy has the table's partitions inside a folder for this move.  If a
    move breaks off, the next attempt copies only partitions that still hold
    such rows, in full, so nothing is lost or kept twice.
    """
    if not table_exists(spark, path):
        return
    stored = spark.read.parquet(path)
    parts = partition_columns(stored, path)
    moved = stored.where(old).withColumn("moved", F.lit(label))
    (cluster_by_partition(moved, parts[-1]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("moved", *parts).parquet(archive))
    remove_rows(spark, path, old)


def archive_bronze(spark: SparkSession, lake: Lake, horizon: dt.datetime) -> None:
    """Move bronze rows with an event time before ``horizon`` to the archive.

    Rows without a time stay.  Silver keeps its totals, and since its streams
    follow the numbers of micro-batches, they count no remaining row again; a
    late event from before the horizon adds to the stored total as ever.  The
    lake's streams must have drained and be stopped meanwhile.
    """
    label = horizon.astimezone(dt.timezone.utc).strftime("before-%Y%m%dT%H%M%S")
    for spec in BRONZE_TABLES:
        _move(spark, lake.table_path(spec), lake.archive(spec), F.col("timestamp") < F.lit(horizon), label)


def bronze_retention(spark: SparkSession, folder: str, horizon: dt.datetime = DEFAULT_HORIZON, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Archived and remaining bronze rows per event date, of a lake that took more messages after the move."""
    return row_places(spark, archived_lake(spark, folder, horizon, cut))


def archived_lake(spark: SparkSession, folder: str, horizon: dt.datetime, cut: dt.datetime) -> Lake:
    """A lake of all messages whose old bronze rows were archived when those before ``cut`` had arrived."""
    lake = new_lake(spark, "retention")
    landing = lake.scratch("landing")
    messages = read_messages(spark, input_path(folder, "messages"))
    if land_messages(messages, landing, end=cut):
        run_once(spark, landing, lake)
        archive_bronze(spark, lake, horizon)
    if land_messages(messages, landing, start=cut):
        run_once(spark, landing, lake)
    return lake


def row_places(spark: SparkSession, lake: Lake) -> DataFrame:
    """How many rows of each bronze table and event date the archive and the table hold."""
    def counted(path: str, spec, archived: bool) -> DataFrame:
        return (read_or_empty(spark, path, spec).groupBy(utc_date(F.col("timestamp")).alias("event_date")).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(spec.name).alias("table_name"), "event_date", F.lit(archived).alias("archived"), "n"))

    counts = reduce(DataFrame.unionByName, [counted(path, spec, archived) for spec in BRONZE_TABLES
                                            for path, archived in ((lake.archive(spec), True), (lake.table_path(spec), False))])
    places = [F.coalesce(F.sum(F.when(F.col("archived") == archived, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
              for name, archived in (("archived_rows", True), ("kept_rows", False))]
    return counts.groupBy("table_name", "event_date").agg(*places)
