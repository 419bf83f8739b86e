"""The whole bronze -> silver -> gold chain as one batch job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.operators.rollups import customer_rollup_over_gold
from tidelake.plans.gold import build_gold
from tidelake.plans.ingest import decode_for_lake, write_bronze
from tidelake.plans.inputs import input_path, new_lake
from tidelake.plans.silver import silver_from_events
from tidelake.schema import GOLD, SILVER_LOGS, SILVER_POSTS, SILVER_TABLES, SILVER_TRANSACTIONS
from tidelake.sources.messages import read_messages
from tidelake.sources.tables import read_table, write_table


def build_lake(messages: DataFrame, lake: Lake, until: dt.datetime | None = None) -> DataFrame:
    """Write bronze, silver and gold from raw messages; returns stored gold.

    Bodies are decoded once; the decoded rows feed the three bronze tables,
    the quarantine table and the three silver aggregates.  With ``until``,
    silver and gold leave out the messages enqueued at that instant or later.
    """
    spark = messages.sparkSession
    decoded = decode_for_lake(messages)
    try:
        write_bronze(decoded, lake)
        events = decoded if until is None else decoded.where(F.col("enqueued_at") < F.lit(until))
        for spec in map(lake.spec, SILVER_TABLES):
            write_table(silver_from_events(events, spec), lake.table_path(spec), spec)
    finally:
        decoded.unpersist()
    tx, logs, posts = (read_table(spark, lake.table_path(s), s)
                       for s in (SILVER_TRANSACTIONS, SILVER_LOGS, SILVER_POSTS))
    return build_gold(tx, logs, posts, lake)


def customer_rollup_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """What each customer spent, logged and posted, from raw messages.

    Runs the whole chain in batch, materialising every layer, and rolls the
    stored gold table up per customer (fan-out over-counting included, as
    the rollup over gold defines).
    """
    lake = new_lake(spark, "chain")
    build_lake(read_messages(spark, input_path(folder, "messages")), lake)
    gold = read_table(spark, lake.table_path(GOLD), lake.spec(GOLD))
    return customer_rollup_over_gold(gold)
