"""Decoding messages and writing the bronze layer in batch."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.decode import decode_messages, is_undecodable
from tidelake.layout import Lake
from tidelake.operators.layers import bronze_view
from tidelake.plans.inputs import input_path, new_lake
from tidelake.schema import (BRONZE_LOGS, BRONZE_POSTS, BRONZE_TABLES, BRONZE_TRANSACTIONS,
                             MESSAGE_SCHEMA, TableSpec)
from tidelake.sources.messages import read_messages
from tidelake.sources.tables import read_table, write_table

BROKER_COLUMNS = ("sequence_number", "partition_id", "enqueued_at", "body")

# Inclusive business-date range of the date-range reports.
DEFAULT_LOW_DATE = dt.date(2023, 11, 14)
DEFAULT_HIGH_DATE = dt.date(2024, 1, 14)


def decoded_events(spark: SparkSession, folder: str) -> DataFrame:
    """The 17 event fields of every message row in ``folder``."""
    return decode_messages(read_messages(spark, input_path(folder, "messages")))


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """One decoded event per message row; redeliveries kept, nothing dropped."""
    return decoded_events(spark, folder)


def bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction view of every decoded message."""
    return bronze_view(decoded_events(spark, folder), BRONZE_TRANSACTIONS)


def bronze_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log view of every decoded message."""
    return bronze_view(decoded_events(spark, folder), BRONZE_LOGS)


def bronze_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post view of every decoded message (``type`` is the purchase type)."""
    return bronze_view(decoded_events(spark, folder), BRONZE_POSTS)


def decode_for_lake(messages: DataFrame) -> DataFrame:
    """Decoded messages with their broker columns, to be kept while the lake is written.

    Only bodies that gave nothing keep their bytes, for the quarantine table.
    """
    decoded = decode_messages(messages, keep=BROKER_COLUMNS)
    return (decoded.withColumn("body", F.when(is_undecodable(), F.col("body")))
                   .persist(StorageLevel.MEMORY_AND_DISK))


def write_bronze(decoded: DataFrame, lake: Lake,
                 tables: tuple[TableSpec, ...] = BRONZE_TABLES,
                 quarantine: bool = True) -> None:
    """Write bronze views (and the quarantine table) of decoded messages.

    ``decoded`` holds the broker columns and the 17 event fields.  Every
    message lands in each bronze table, undecodable ones as all-null rows.
    Messages whose body gave no field at all are also copied, with their
    broker columns, to the quarantine table for inspection.  The tables are
    written at the same time, after one pass that fills the cache.
    """
    def write_view(spec: TableSpec) -> None:
        write_table(bronze_view(decoded, spec), lake.table_path(spec), spec)

    if quarantine:
        (decoded.where(is_undecodable()).select(*BROKER_COLUMNS)
                .write.mode("overwrite").parquet(lake.quarantine()))
    with ThreadPoolExecutor(len(tables)) as writers:
        list(writers.map(write_view, tables))


def ingest_messages(messages: DataFrame, lake: Lake,
                    tables: tuple[TableSpec, ...] = BRONZE_TABLES,
                    quarantine: bool = True) -> None:
    """Decode raw messages once and write the bronze and quarantine tables."""
    if len(tables) + int(quarantine) == 1:
        write_bronze(decode_messages(messages), lake, tables, quarantine)
        return
    decoded = decode_for_lake(messages)
    try:
        write_bronze(decoded, lake, tables, quarantine)
    finally:
        decoded.unpersist()


def quarantined_messages(spark: SparkSession, lake: Lake) -> DataFrame:
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA.fields
                       if f.name in BROKER_COLUMNS)
    return spark.read.schema(schema).parquet(lake.quarantine()).select(*BROKER_COLUMNS)


def event_decode_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose body decodes to nothing, from the quarantine table.

    The same ingest run writes the bronze tables, where these messages appear
    as all-null rows.
    """
    lake = new_lake(spark, "malformed")
    ingest_messages(read_messages(spark, input_path(folder, "messages")), lake)
    return quarantined_messages(spark, lake)


def transactions_in_range(spark: SparkSession, lake: Lake, low: dt.date, high: dt.date) -> DataFrame:
    """Stored bronze transactions with a business date in ``[low, high]``.

    The predicate is on the partition column, so only the partitions in the
    range are listed and read.
    """
    df = read_table(spark, lake.table_path(BRONZE_TRANSACTIONS), BRONZE_TRANSACTIONS)
    return df.where(F.col("lastTransactionDate").between(F.lit(low), F.lit(high)))


def transactions_date_range(spark: SparkSession, folder: str,
                            low: dt.date = DEFAULT_LOW_DATE,
                            high: dt.date = DEFAULT_HIGH_DATE) -> DataFrame:
    """Bronze transactions in an inclusive business-date range."""
    lake = new_lake(spark, "date-range")
    ingest_messages(read_messages(spark, input_path(folder, "messages")), lake,
                    tables=(BRONZE_TRANSACTIONS,), quarantine=False)
    return transactions_in_range(spark, lake, low, high)


__all__ = [
    "BROKER_COLUMNS", "MESSAGE_SCHEMA", "bronze_logs", "bronze_posts", "bronze_transactions",
    "decoded_events", "event_decode", "event_decode_malformed", "ingest_messages", "write_bronze",
    "quarantined_messages", "transactions_date_range", "transactions_in_range",
]
