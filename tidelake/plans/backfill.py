"""Rebuilding silver and gold for a range of event days from bronze."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.operators.gold import gold_join
from tidelake.plans.chain import build_lake
from tidelake.plans.inputs import input_path, new_lake
from tidelake.plans.silver import DEFAULT_CUT, SILVER_SOURCES
from tidelake.schema import GOLD, SILVER_TABLES, WINDOW_HOUR_PARTITION, TableSpec
from tidelake.sources.messages import read_messages
from tidelake.sources.tables import read_or_empty, read_table, replace_partitions, with_partition_column
from tidelake.streaming.bronze import last_commit
from tidelake.streaming.gold import current_silver
from tidelake.streaming.silver import LAST_BATCH

DEFAULT_FIRST_DAY = dt.date(2025, 3, 16)
DEFAULT_LAST_DAY = dt.date(2025, 3, 22)


def window_partitions(spec: TableSpec, first: dt.date, last: dt.date) -> list:
    """The partition values of windows that start on the UTC days ``first`` to ``last``."""
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    if spec.partition_column == WINDOW_HOUR_PARTITION:
        return [f"{day}T{hour:02}" for day in days for hour in range(24)]
    return days


def rebuild_days(spark: SparkSession, lake: Lake, first: dt.date, last: dt.date) -> None:
    """Rebuild silver and gold from bronze for windows starting on the UTC days ``first`` to ``last``.

    What the tables held for those days does not matter: lost rows come back
    and wrong ones go.  Partitions of other days are left alone, and running
    this again changes nothing.  No stream may write silver or gold meanwhile.
    Streams that resume count none of the rebuilt windows' bronze rows again.
    """
    midnight = dt.time(tzinfo=dt.timezone.utc)
    start = dt.datetime.combine(first, midnight)
    end = dt.datetime.combine(last + dt.timedelta(days=1), midnight)
    rebuilt = []
    for spec in map(lake.spec, SILVER_TABLES):
        bronze, aggregate = SILVER_SOURCES[spec.name]
        # Windows divide a day evenly, so a day's events make up its windows.
        events = read_table(spark, lake.table_path(bronze), bronze).where(
            (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        values = window_partitions(spec, first, last)
        counted = replace(spec, columns=(*spec.columns, LAST_BATCH))
        totals = aggregate(events).withColumn(LAST_BATCH, F.lit(last_commit(spark, lake, bronze)).cast("bigint"))
        replace_partitions(totals, lake.table_path(spec), counted, values)
        stored = with_partition_column(current_silver(spark, lake, spec), spec)
        rebuilt.append(stored.where(F.col(spec.partition_column).between(values[0], values[-1]))
                             .select(*spec.columns))
    gold = lake.spec(GOLD)
    replace_partitions(gold_join(*rebuilt), lake.table_path(gold), gold,
                       window_partitions(gold, first, last))


def lake_backfill(spark: SparkSession, folder: str, cut: dt.datetime = DEFAULT_CUT,
                  first: dt.date = DEFAULT_FIRST_DAY, last: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Gold after silver and gold, which lack messages from ``cut`` on, were
    rebuilt from bronze for some event days."""
    lake = new_lake(spark, "backfill")
    build_lake(read_messages(spark, input_path(folder, "messages")), lake, until=cut)
    rebuild_days(spark, lake, first, last)
    return read_or_empty(spark, lake.table_path(GOLD), lake.spec(GOLD))
