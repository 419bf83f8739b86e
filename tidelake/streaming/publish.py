"""Publishing outbox records as a stream of broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelake.plans.outbox import outbox_messages
from tidelake.schema import MESSAGE_SCHEMA
from tidelake.sources.messages import stream_path
from tidelake.streaming.triggers import AVAILABLE_NOW

OUTBOX_SCHEMA = (
    "outbox_id bigint, transactionID int, customerID int, customerEmail string, "
    "customerFirstName string, customerLastName string, amount float, "
    "lastTransactionDate date, type string, logID int, status string, postID int, "
    "content string, timestamp timestamp")


def outbox_stream(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Outbox records landing as Parquet files, read as a stream."""
    return spark.readStream.schema(OUTBOX_SCHEMA).parquet(stream_path(folder, glob))


def start_outbox_publisher(outbox: DataFrame, target: str, checkpoint: str,
                           trigger: dict = AVAILABLE_NOW, format: str = "parquet",
                           options: dict[str, str] | None = None) -> StreamingQuery:
    """Append one message per outbox record to a landing folder.

    The file sink and its checkpoint publish every record exactly once; the
    landing folder has the broker's columns, so the bronze writers read it as
    their message stream.  ``format`` and ``options`` name any file sink.
    """
    messages = outbox_messages(outbox).select(*MESSAGE_SCHEMA.fieldNames())
    return (messages.writeStream.format(format).options(**(options or {}))
                    .option("checkpointLocation", checkpoint)
                    .trigger(**trigger)
                    .start(target))
