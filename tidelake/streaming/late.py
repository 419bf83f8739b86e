"""Late arrivals: window totals kept current with per-group late counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.money import amount_cents_sum
from tidelake.functions.windows import window_end, window_start
from tidelake.layout import Lake
from tidelake.operators.aggregates import TX_GROUP, windowed_aggregate
from tidelake.schema import SILVER_TRANSACTIONS, TableSpec
from tidelake.sources.tables import upsert_table
from tidelake.streaming.bronze import decoded_stream
from tidelake.streaming.staging import staged
from tidelake.streaming.triggers import AVAILABLE_NOW

LATE_TRANSACTIONS = TableSpec(
    "late_transactions", "silver",
    SILVER_TRANSACTIONS.columns + ("late_count",),
    partition_column=SILVER_TRANSACTIONS.partition_column,
    keys=SILVER_TRANSACTIONS.keys,
    measures=SILVER_TRANSACTIONS.measures + ("late_count",))

def late_totals(events: DataFrame) -> DataFrame:
    """Silver transaction totals plus the number of rows that arrived late.

    A row is late when the broker accepted it at or after its window's end.
    There is no watermark, so late rows are never dropped: they update the
    old window's totals like any other row.
    """
    late = F.col("enqueued_at") >= window_end(window_start(F.col("timestamp")))
    totals = windowed_aggregate(events, TX_GROUP, {
        "total_amount": amount_cents_sum(F.col("amount")),
        "transaction_count": F.count("transactionID"),
        "late_count": F.count(F.when(late, F.lit(1))),
    })
    return totals.withColumn("total_amount", F.col("total_amount").cast("double"))


def start_late_stream(spark: SparkSession, source: str, lake: Lake, glob: str | None = None,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Stream messages into the late-arrival table, upserting each micro-batch."""
    events = decoded_stream(spark, source, glob, keep=("enqueued_at",))
    spec = lake.spec(LATE_TRANSACTIONS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with staged(batch, spark, lake, spec.name) as totals:
            upsert_table(totals, lake.table_path(spec), spec, check_unique=False)

    return (late_totals(events).writeStream.outputMode("update").foreachBatch(upsert)
            .option("checkpointLocation", lake.checkpoint(LATE_TRANSACTIONS.name))
            .trigger(**trigger).start())
