"""The enriched gold view: transaction, log and post windows side by side.

Gold pairs every transaction-window row with every log-window and
post-window row of the same customer and window.  Silver is finer than this
key (e-mail, names and dates are part of its grain), so a customer-window with
t, l and p rows yields t*l*p gold rows; that fan-out is the defined result.
All three joins share the key (customerID, window_start, window_end), so each
input is shuffled once and the second join reuses the first's partitioning.
A null customerID never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.schema import CUSTOMER_WINDOW, GOLD_COLUMNS

_TX_SIDE = ("customerID", "customerEmail", "customerFirstName", "customerLastName",
            "lastTransactionDate", "window_start", "window_end", "total_amount",
            "transaction_count")


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("customerID").isNotNull())


def join_transactions_logs(tx: DataFrame, logs: DataFrame) -> DataFrame:
    """Every transaction-window row paired with every log-window row of the
    same customer and window, carrying the log row's ``log_count``."""
    t = _keyed(tx).select(*_TX_SIDE)
    lg = _keyed(logs).select(*CUSTOMER_WINDOW, "log_count")
    return t.join(lg, list(CUSTOMER_WINDOW), "inner").select(*_TX_SIDE, "log_count")


def gold_join(tx: DataFrame, logs: DataFrame, posts: DataFrame) -> DataFrame:
    """Gold rows: the three-way inner join on customer and window, fan-out kept."""
    ps = _keyed(posts).select(*CUSTOMER_WINDOW, "post_count")
    return (join_transactions_logs(tx, logs)
            .join(ps, list(CUSTOMER_WINDOW), "inner")
            .select(*GOLD_COLUMNS))


def heavy_windows(tx: DataFrame, logs: DataFrame, posts: DataFrame, most_rows: int) -> DataFrame:
    """Customer-windows with more than ``most_rows`` gold rows, and the slices to cut them into.

    ``largest`` is the side with the most rows (0 to 2), which the slices divide.
    Only counts are joined, one row per customer-window and side.
    """
    sides = [_keyed(side).groupBy(*CUSTOMER_WINDOW).agg(F.count(F.lit(1)).alias(f"n{i}")) for i, side in enumerate((tx, logs, posts))]
    counts = sides[0].join(sides[1], list(CUSTOMER_WINDOW)).join(sides[2], list(CUSTOMER_WINDOW))
    rows, most = F.expr("double(n0) * n1 * n2"), F.greatest("n0", "n1", "n2")
    return counts.where(rows > most_rows).select(
        *CUSTOMER_WINDOW, F.least(F.ceil(rows / most_rows), most).cast("int").alias("slices"),
        F.when(F.col("n0") == most, 0).when(F.col("n1") == most, 1).otherwise(2).alias("largest"))


def gold_join_in_slices(tx: DataFrame, logs: DataFrame, posts: DataFrame, heavy: DataFrame) -> DataFrame:
    """The same rows as :func:`gold_join`, with each heavy customer-window spread over several tasks.

    The rows of a heavy window's largest side are dealt to slices by their hash,
    which a repeated task gives them again, and the other sides are copied to
    every slice.  Other windows are one slice.
    """
    keys = [*CUSTOMER_WINDOW, "slice"]

    def sliced(side: DataFrame, number: int, columns: tuple[str, ...]) -> DataFrame:
        rows = _keyed(side).withColumn("row", F.xxhash64(*side.columns)).join(heavy, list(CUSTOMER_WINDOW), "left")
        own = F.when(F.col("largest") == number, F.array(F.pmod("row", F.col("slices")).cast("int")))
        return rows.select(*columns, F.explode(own.otherwise(F.expr("sequence(0, coalesce(slices, 1) - 1)"))).alias("slice"))

    joined = sliced(tx, 0, _TX_SIDE).join(sliced(logs, 1, (*CUSTOMER_WINDOW, "log_count")), keys)
    return joined.join(sliced(posts, 2, (*CUSTOMER_WINDOW, "post_count")), keys).select(*GOLD_COLUMNS)
