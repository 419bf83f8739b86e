"""Per-customer rollups of the gold view.

Gold repeats every transaction row once per matching log and post row.  A sum
over gold therefore equals, per customer-window, the side's own sum times the
row counts of the other two sides; the largest value of a transaction column
over gold is its largest value over the transaction rows of windows that
exist on all three sides.  The rollups here use that identity: each side is
first reduced to one row per customer-window (partial aggregation happens
before any shuffle), the three reductions are joined one-to-one, and only
then grouped by customer.  The fan-out is never materialised, so a window with
thousands of rows on each side costs thousands of input rows, not billions of
joined ones, and the result is exactly the rollup over gold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.schema import CUSTOMER_WINDOW, ROLLUP_COLUMNS

_IDENTITY = ("customerEmail", "customerFirstName", "customerLastName", "lastTransactionDate")


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("customerID").isNotNull())


def reduce_customer_windows(tx: DataFrame, logs: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per customer-window present on all three sides.

    Columns: the key; ``tx_rows``, ``log_rows``, ``post_rows`` (row counts);
    ``tx_amount``, ``tx_count``, ``log_sum``, ``post_sum`` (side sums, null
    when every value is null); ``max_*`` and ``any_*`` of the transaction
    identity columns and ``any_*`` of every measure.
    """
    t = _keyed(tx).groupBy(*CUSTOMER_WINDOW).agg(
        F.count(F.lit(1)).alias("tx_rows"),
        F.sum("total_amount").alias("tx_amount"),
        F.sum("transaction_count").alias("tx_count"),
        *[F.max(c).alias(f"max_{c}") for c in _IDENTITY],
        *[F.any_value(c).alias(f"any_{c}") for c in _IDENTITY],
        F.any_value("total_amount").alias("any_total_amount"),
        F.any_value("transaction_count").alias("any_transaction_count"))
    lg = _keyed(logs).groupBy(*CUSTOMER_WINDOW).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sum("log_count").alias("log_sum"),
        F.any_value("log_count").alias("any_log_count"))
    ps = _keyed(posts).groupBy(*CUSTOMER_WINDOW).agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.sum("post_count").alias("post_sum"),
        F.any_value("post_count").alias("any_post_count"))
    return t.join(lg, list(CUSTOMER_WINDOW), "inner").join(ps, list(CUSTOMER_WINDOW), "inner")


def _identity_max() -> list[Column]:
    return [F.max(f"max_{c}").alias(c) for c in _IDENTITY]


def customer_rollup(tx: DataFrame, logs: DataFrame, posts: DataFrame) -> DataFrame:
    """Per-customer totals over gold, fan-out over-counting included.

    Identity columns are separate maxima (they may mix rows); each measure
    is summed once per gold row it appears in.
    """
    w = reduce_customer_windows(tx, logs, posts)
    return w.groupBy("customerID").agg(
        *_identity_max(),
        F.sum(F.col("tx_amount") * (F.col("log_rows") * F.col("post_rows"))).alias("total_amount"),
        F.sum(F.col("tx_count") * F.col("log_rows") * F.col("post_rows")).alias("transaction_count"),
        F.sum(F.col("log_sum") * F.col("tx_rows") * F.col("post_rows")).alias("log_count"),
        F.sum(F.col("post_sum") * F.col("tx_rows") * F.col("log_rows")).alias("post_count"),
    ).select(*ROLLUP_COLUMNS)


def customer_rollup_no_fanout(tx: DataFrame, logs: DataFrame, posts: DataFrame) -> DataFrame:
    """Per-customer totals counting each kept window's measures once."""
    w = reduce_customer_windows(tx, logs, posts)
    return w.groupBy("customerID").agg(
        *_identity_max(),
        F.sum("tx_amount").alias("total_amount"),
        F.sum("tx_count").alias("transaction_count"),
        F.sum("log_sum").alias("log_count"),
        F.sum("post_sum").alias("post_count"),
    ).select(*ROLLUP_COLUMNS)


def customer_any_value(tx: DataFrame, logs: DataFrame, posts: DataFrame) -> DataFrame:
    """One value of each gold column per customer, chosen independently.

    Every value returned occurs in that column in one of the customer's gold
    rows; it is null only if such a row holds null there.
    """
    w = reduce_customer_windows(tx, logs, posts)
    measures = ("total_amount", "transaction_count", "log_count", "post_count")
    return w.groupBy("customerID").agg(
        *[F.any_value(f"any_{c}").alias(c) for c in _IDENTITY + measures]
    ).select(*ROLLUP_COLUMNS)


def customer_rollup_over_gold(gold: DataFrame) -> DataFrame:
    """The same rollup computed directly over materialised gold rows."""
    return gold.groupBy("customerID").agg(
        *[F.max(c).alias(c) for c in _IDENTITY],
        F.sum("total_amount").alias("total_amount"),
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("log_count").alias("log_count"),
        F.sum("post_count").alias("post_count"),
    ).select(*ROLLUP_COLUMNS)
