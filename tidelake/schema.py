"""Event schema and the specifications of the seven lake tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 17 fields of one customer event, in the order the producer writes them.
EVENT_SCHEMA = T.StructType([
    T.StructField("transactionID", T.IntegerType(), True),
    T.StructField("customerID", T.IntegerType(), True),
    T.StructField("customerEmail", T.StringType(), True),
    T.StructField("customerFirstName", T.StringType(), True),
    T.StructField("customerLastName", T.StringType(), True),
    T.StructField("amount", T.FloatType(), True),
    T.StructField("lastTransactionDate", T.DateType(), True),
    T.StructField("type", T.StringType(), True),
    T.StructField("logID", T.IntegerType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("message", T.StringType(), True),
    T.StructField("logDate", T.DateType(), True),
    T.StructField("postID", T.IntegerType(), True),
    T.StructField("pseudonym", T.StringType(), True),
    T.StructField("content", T.StringType(), True),
    T.StructField("postDate", T.DateType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Raw broker messages as captured to storage.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("sequence_number", T.LongType(), True),
    T.StructField("partition_id", T.StringType(), True),
    T.StructField("enqueued_at", T.TimestampType(), True),
    T.StructField("partition_key", T.StringType(), True),
    T.StructField("content_type", T.StringType(), True),
    T.StructField("body", T.BinaryType(), True),
])

# Tumbling event-time window of the silver aggregates.
WINDOW_DURATION = "30 minutes"


# SQL types of every column stored in the lake.
COLUMN_TYPES = {f.name: f.dataType.simpleString() for f in EVENT_SCHEMA.fields}
COLUMN_TYPES.update({
    "window_start": "timestamp", "window_end": "timestamp", "window_date": "date",
    "window_hour": "string",
    "total_amount": "double", "transaction_count": "bigint", "log_count": "bigint",
    "post_count": "bigint", "late_count": "bigint", "version": "bigint",
    "batch_id": "bigint", "last_batch": "bigint",
})

# Streamed bronze tables have a folder per micro-batch, which holds a folder per date.
BATCH_PARTITION = "batch_id"


@dataclass(frozen=True)
class TableSpec:
    """Columns, grain and layout of one lake table."""

    name: str
    layer: str
    columns: tuple[str, ...]
    partition_column: str | None = None
    keys: tuple[str, ...] = field(default_factory=tuple)
    measures: tuple[str, ...] = field(default_factory=tuple)

    def stored_columns(self) -> tuple[str, ...]:
        """Columns as stored: the data columns, then the partition column."""
        part = self.partition_column
        return self.columns + ((part,) if part and part not in self.columns else ())

    def ddl(self) -> str:
        """Schema of the stored table as a DDL string (never inferred on read)."""
        return ", ".join(f"`{c}` {COLUMN_TYPES[c]}" for c in self.stored_columns())


BRONZE_TRANSACTIONS = TableSpec(
    "bronze_transactions", "bronze",
    ("customerID", "customerEmail", "customerFirstName", "customerLastName",
     "transactionID", "amount", "lastTransactionDate", "type", "timestamp"),
    partition_column="lastTransactionDate")
BRONZE_LOGS = TableSpec(
    "bronze_logs", "bronze",
    ("customerID", "customerEmail", "logID", "status", "message", "logDate", "timestamp"),
    partition_column="logDate")
BRONZE_POSTS = TableSpec(
    "bronze_posts", "bronze",
    ("customerID", "customerEmail", "pseudonym", "postID", "content", "postDate", "type",
     "timestamp"),
    partition_column="postDate")

# Silver and gold are partitioned by the UTC date of window_start, a function
# of the key, so that an upsert rewrites only the partitions its keys fall in.
# Lakes fed by high-rate streams can partition by the UTC hour instead, so a
# micro-batch rewrites an hour of windows rather than a whole day.
WINDOW_PARTITION = "window_date"
WINDOW_HOUR_PARTITION = "window_hour"
WINDOW_PARTITIONS = (WINDOW_PARTITION, WINDOW_HOUR_PARTITION)

SILVER_TRANSACTIONS = TableSpec(
    "silver_transactions", "silver",
    ("customerID", "customerEmail", "customerFirstName", "customerLastName",
     "lastTransactionDate", "window_start", "window_end", "total_amount",
     "transaction_count"),
    partition_column=WINDOW_PARTITION,
    keys=("customerID", "customerEmail", "customerFirstName", "customerLastName",
          "lastTransactionDate", "window_start", "window_end"),
    measures=("total_amount", "transaction_count"))
SILVER_LOGS = TableSpec(
    "silver_logs", "silver",
    ("customerID", "customerEmail", "logDate", "window_start", "window_end", "log_count"),
    partition_column=WINDOW_PARTITION,
    keys=("customerID", "customerEmail", "logDate", "window_start", "window_end"),
    measures=("log_count",))
SILVER_POSTS = TableSpec(
    "silver_posts", "silver",
    ("customerID", "customerEmail", "window_start", "window_end", "post_count"),
    partition_column=WINDOW_PARTITION,
    keys=("customerID", "customerEmail", "window_start", "window_end"),
    measures=("post_count",))

GOLD_COLUMNS = ("customerID", "customerEmail", "customerFirstName", "customerLastName",
                "lastTransactionDate", "total_amount", "transaction_count", "log_count",
                "post_count", "window_start", "window_end")
# The nine columns served to consumers (gold without its window).
SERVING_COLUMNS = GOLD_COLUMNS[:9]
GOLD = TableSpec("gold", "gold", GOLD_COLUMNS, partition_column=WINDOW_PARTITION,
                 keys=("customerID", "window_start", "window_end"))

BRONZE_TABLES = (BRONZE_TRANSACTIONS, BRONZE_LOGS, BRONZE_POSTS)
SILVER_TABLES = (SILVER_TRANSACTIONS, SILVER_LOGS, SILVER_POSTS)
ALL_TABLES = BRONZE_TABLES + SILVER_TABLES + (GOLD,)

# Join key of the gold view: a customer and a window.
CUSTOMER_WINDOW = ("customerID", "window_start", "window_end")

ROLLUP_COLUMNS = SERVING_COLUMNS
