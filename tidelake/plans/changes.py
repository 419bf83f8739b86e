"""Exporting what changed in gold since the last export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.plans.inputs import input_path, new_lake
from tidelake.schema import COLUMN_TYPES, GOLD, SERVING_COLUMNS
from tidelake.sources.messages import land_messages, read_messages
from tidelake.sources.tables import read_or_empty, table_exists
from tidelake.streaming.pipeline import run_once

DEFAULT_LAST_EXPORT = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)
_COLUMNS = ", ".join(f"`{c}` {COLUMN_TYPES[c]}" for c in SERVING_COLUMNS)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows added to and removed from a table with repeats: each as often as its number changed."""
    columns = new.columns
    counted = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1))).groupBy(*columns).agg(F.sum("_n").alias("_n"))
    return (counted.where("_n <> 0").withColumn("_copy", F.explode(F.expr("sequence(1L, abs(_n))")))
            .select(F.expr("if(_n > 0, 'added', 'removed')").alias("change"), *columns))


def export_gold_changes(spark: SparkSession, lake: Lake, number: int) -> DataFrame:
    """Write what changed in gold since export ``number - 1`` as JSON lines, and return it.

    Each export also keeps the served rows it saw, from which the next one
    starts.  Exports count up from 0, which sends every row; running one again
    replaces its files.
    """
    served, changes = lake.export("gold_served"), lake.export("gold_changes")
    now = read_or_empty(spark, lake.table_path(GOLD), lake.spec(GOLD)).select(*SERVING_COLUMNS).withColumn("total_amount", F.round("total_amount", 2))
    before, target = f"{served}/export={number - 1}", f"{changes}/export={number}"
    if number and not table_exists(spark, before):
        raise ValueError(f"export {number - 1} has not been written yet")
    now.write.mode("overwrite").parquet(f"{served}/export={number}")
    now = spark.read.schema(_COLUMNS).parquet(f"{served}/export={number}")
    found = row_changes(spark.read.schema(_COLUMNS).parquet(before) if number else now.limit(0), now)
    found.write.mode("overwrite").option("ignoreNullFields", "false").json(target)
    return spark.read.schema(f"change string, {_COLUMNS}").json(target)


def gold_change_export(spark: SparkSession, folder: str, last_export: dt.datetime = DEFAULT_LAST_EXPORT) -> DataFrame:
    """What consumers are sent of gold over all messages if their last export was at ``last_export``."""
    lake = new_lake(spark, "changes")
    landing = lake.scratch("landing")
    messages = read_messages(spark, input_path(folder, "messages"))
    for number, (start, end) in enumerate(((None, last_export), (last_export, None))):
        if land_messages(messages, landing, start, end):
            run_once(spark, landing, lake)
        found = export_gold_changes(spark, lake, number)
    return found
