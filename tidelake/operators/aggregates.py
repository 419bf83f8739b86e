"""Per-customer 30-minute window aggregates (the silver tables).

Each aggregate is algebraic (sums and counts), so Spark combines partial
aggregates on the map side before the shuffle; a hot customer is spread over
its many windows and costs one partial row per task and window.

Rows without an event time have no window.  They are grouped under a null
window and that group is dropped after the aggregation, instead of being
filtered before it: a filter on the decoded time would be pushed below the
decoding projection and make Spark parse every JSON body twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.money import amount_cents_sum
from tidelake.functions.windows import split_window, window_end, window_start
from tidelake.schema import SILVER_LOGS, SILVER_POSTS, SILVER_TRANSACTIONS, WINDOW_DURATION

TX_GROUP = ("customerID", "customerEmail", "customerFirstName", "customerLastName",
            "lastTransactionDate")
LOG_GROUP = ("customerID", "customerEmail", "logDate")
POST_GROUP = ("customerID", "customerEmail")


def windowed_aggregate(df: DataFrame, group: tuple[str, ...], aggs: dict[str, Column],
                       duration: str = WINDOW_DURATION, event_time_window: bool = False,
                       ts: str = "timestamp") -> DataFrame:
    """Aggregate per group and tumbling window; returns the group columns,
    ``window_start``, ``window_end`` and the aggregates.

    ``event_time_window`` groups by Spark's window struct instead, which a
    watermarked stream needs to evict finished windows from its state.
    """
    names = list(aggs)
    named = [c.alias(n) for n, c in aggs.items()]
    if event_time_window:
        grouped = (df.where(F.col(ts).isNotNull())
                     .groupBy(*group, F.window(F.col(ts), duration).alias("window")).agg(*named))
        return grouped.select(*group, *split_window(), *names)
    grouped = (df.groupBy(*group, window_start(F.col(ts), duration).alias("window_start"))
                 .agg(*named, F.count(ts).alias("_timed_rows")))
    return grouped.where(F.col("_timed_rows") > 0).select(
        *group, "window_start", window_end(F.col("window_start"), duration).alias("window_end"),
        *names)


def aggregate_transactions(bronze: DataFrame, duration: str = WINDOW_DURATION,
                           event_time_window: bool = False) -> DataFrame:
    """Spend and transaction count per identity, business date and window.

    ``total_amount`` sums amounts rounded to cents, exactly, and is null when
    every amount is null; ``transaction_count`` counts non-null transaction
    ids, repeats included.
    """
    agg = windowed_aggregate(
        bronze, TX_GROUP,
        {"total_amount": amount_cents_sum(F.col("amount")),
         "transaction_count": F.count("transactionID")},
        duration, event_time_window)
    return agg.withColumn("total_amount", F.col("total_amount").cast("double")).select(
        *SILVER_TRANSACTIONS.columns)


def aggregate_logs(bronze: DataFrame, duration: str = WINDOW_DURATION,
                   event_time_window: bool = False) -> DataFrame:
    """Count of non-null log ids per customer, e-mail, log date and window."""
    agg = windowed_aggregate(bronze, LOG_GROUP, {"log_count": F.count("logID")},
                             duration, event_time_window)
    return agg.select(*SILVER_LOGS.columns)


def aggregate_posts(bronze: DataFrame, duration: str = WINDOW_DURATION,
                    event_time_window: bool = False) -> DataFrame:
    """Count of non-null post ids per customer, e-mail and window.

    The post date is deliberately not a key.
    """
    agg = windowed_aggregate(bronze, POST_GROUP, {"post_count": F.count("postID")},
                             duration, event_time_window)
    return agg.select(*SILVER_POSTS.columns)
