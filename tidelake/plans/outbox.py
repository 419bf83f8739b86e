"""Publishing outbox purchase records as event messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.decode import decode_messages
from tidelake.functions.derive import PSEUDONYM_PREFIX, PSEUDONYM_SUFFIX, derive_log_post_fields
from tidelake.functions.encode import encode_event
from tidelake.plans.inputs import new_lake, read_input
from tidelake.schema import BRONZE_TRANSACTIONS, EVENT_FIELDS, MESSAGE_SCHEMA

# Broker partitions messages are spread over, by customer.
BROKER_PARTITIONS = 16


def event_derive_fields(spark: SparkSession, folder: str, prefix: str = PSEUDONYM_PREFIX,
                        suffix: str = PSEUDONYM_SUFFIX) -> DataFrame:
    """Log message, post pseudonym and log and post dates of each outbox record."""
    outbox = read_input(spark, folder, "tx_outbox")
    return derive_log_post_fields(outbox, prefix, suffix).select(
        "outbox_id", "message", "pseudonym", "logDate", "postDate")


def outbox_messages(outbox: DataFrame, prefix: str = PSEUDONYM_PREFIX,
                    suffix: str = PSEUDONYM_SUFFIX) -> DataFrame:
    """One broker message per outbox record, with the full event as its body.

    Messages carry the customer id as partition key; the broker partition
    is derived from it.  ``outbox_id`` stays alongside as the message id.
    """
    events = derive_log_post_fields(outbox, prefix, suffix)
    key = F.col("customerID").cast("string")
    return events.select(
        F.col("outbox_id"),
        F.col("outbox_id").alias("sequence_number"),
        F.pmod(F.xxhash64(key), F.lit(BROKER_PARTITIONS)).cast("string").alias("partition_id"),
        F.current_timestamp().alias("enqueued_at"),
        key.alias("partition_key"),
        F.lit("application/json").alias("content_type"),
        encode_event(EVENT_FIELDS).cast("binary").alias("body"))


def publish_outbox(outbox: DataFrame, target: str) -> None:
    """Write the outbox's messages to a message folder, in parallel."""
    cols = ["outbox_id"] + MESSAGE_SCHEMA.fieldNames()
    outbox_messages(outbox).select(*cols).write.mode("append").parquet(target)


def published(spark: SparkSession, folder: str) -> DataFrame:
    lake = new_lake(spark, "publish")
    target = lake.outbox("messages")
    publish_outbox(read_input(spark, folder, "tx_outbox"), target)
    return spark.read.parquet(target)


def event_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox records as JSON event messages (outbox id and body text)."""
    return published(spark, folder).select("outbox_id", F.col("body").cast("string").alias("body"))


def outbox_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Published outbox messages decoded back into transaction fields."""
    return decode_messages(published(spark, folder)).select(*BRONZE_TRANSACTIONS.columns)
