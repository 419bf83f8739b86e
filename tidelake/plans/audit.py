"""Reports that follow events through the lake: schema drift, spend per layer, gold's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.decode import JSON_OPTIONS, body_text, decode_messages
from tidelake.functions.money import amount_cents_sum
from tidelake.functions.windows import utc_date, window_end, window_start
from tidelake.operators.aggregates import LOG_GROUP, POST_GROUP, TX_GROUP
from tidelake.plans.chain import build_lake
from tidelake.plans.inputs import input_path, new_lake
from tidelake.schema import BRONZE_TRANSACTIONS, CUSTOMER_WINDOW, EVENT_FIELDS, GOLD, SILVER_TRANSACTIONS
from tidelake.sources.messages import read_messages
from tidelake.sources.tables import read_table

# What the history of gold needs of each event.
HISTORY_COLUMNS = tuple(dict.fromkeys((*TX_GROUP, *LOG_GROUP, *POST_GROUP, "transactionID", "amount", "logID", "postID", "timestamp", "enqueued_at")))


def event_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each field name is missing, null, rejected or accepted in message bodies.

    A field is rejected when its body holds a value that decoding turns into
    null.  Names outside the event schema are listed too, so a producer's
    misspelt or new fields show up.
    """
    messages = read_messages(spark, input_path(folder, "messages"))
    text = F.concat(F.lit("["), body_text(F.col("body")), F.lit("]"))
    raw = F.from_json(text, "array<map<string,string>>", JSON_OPTIONS)
    bodies = (decode_messages(messages, keep=("body",)).withColumn("raw", raw)
              .where(F.size("raw") == 1).withColumn("raw", F.get("raw", F.lit(0)))
              .where(F.col("raw").isNotNull()))

    decoded = F.array_compact(F.array(*[F.when(F.col(f).isNotNull(), F.lit(f)) for f in EVENT_FIELDS]))
    fields = F.array(*[F.lit(f) for f in EVENT_FIELDS])
    # A null name stands for the body itself and counts all bodies.
    names = F.array_union(F.array_union(F.map_keys("raw"), fields), F.array(F.lit(None).cast("string")))
    seen = bodies.select("raw", decoded.alias("decoded"), F.explode(names).alias("field_name"))
    value = F.element_at("raw", F.col("field_name"))
    known = F.coalesce(F.col("field_name").isin(EVENT_FIELDS), F.lit(False))
    present = F.array_contains(F.map_keys("raw"), F.col("field_name"))
    rejected = known & ~F.array_contains("decoded", F.col("field_name"))
    counts = seen.groupBy("field_name").agg(
        F.count("*").alias("rows"), F.count_if(present).alias("present"),
        F.count_if(present & value.isNull()).alias("null_count"),
        F.count_if(present & value.isNotNull() & rejected).alias("rejected_count"))

    path = new_lake(spark, "field-audit").export("field_counts")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    total = counts.where("field_name is null").select("rows").first()
    base = spark.createDataFrame([(f,) for f in EVENT_FIELDS], "field_name string")
    listed = counts.where("field_name is not null").join(base, "field_name", "full")

    def number(column: str):
        return F.coalesce(F.col(column), F.lit(0)).cast("bigint")

    return listed.select(
        "field_name", F.col("field_name").isin(EVENT_FIELDS).alias("known"),
        (F.lit(total.rows if total else 0) - number("present")).cast("bigint").alias("missing_count"),
        number("null_count").alias("null_count"), number("rejected_count").alias("rejected_count"),
        (number("present") - number("null_count") - number("rejected_count")).alias("accepted_count"))


def lake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per event date in messages, bronze, silver and gold.

    Shows what repeated messages add, what has no customer and so never
    reaches gold, and what gold's fan-out multiplies.  Silver and bronze must
    agree on every date; a difference raises an error.
    """
    lake = new_lake(spark, "reconciliation")
    messages = read_messages(spark, input_path(folder, "messages"))
    build_lake(messages, lake)
    event_date = utc_date(F.col("timestamp")).alias("event_date")
    window_date = utc_date(F.col("window_start")).alias("event_date")

    # Equal bodies decode alike, so a digest stands for a body in the shuffle.
    events = (decode_messages(messages, keep=("body",))
              .groupBy(F.unhex(F.sha2("body", 256)).alias("digest"))
              .agg(F.count("*").alias("copies"), F.first("timestamp").alias("timestamp"),
                   F.first("amount").alias("amount"))
              .groupBy(event_date).agg(F.sum("copies").alias("message_count"),
                                       F.count("*").alias("event_count"),
                                       amount_cents_sum(F.col("amount")).alias("event_amount")))
    bronze = (read_table(spark, lake.table_path(BRONZE_TRANSACTIONS), BRONZE_TRANSACTIONS)
              .groupBy(event_date).agg(amount_cents_sum(F.col("amount")).alias("bronze_amount")))
    spent = F.col("total_amount")
    silver = (read_table(spark, lake.table_path(SILVER_TRANSACTIONS), lake.spec(SILVER_TRANSACTIONS))
              .groupBy(window_date).agg(
                  amount_cents_sum(spent).alias("silver_amount"),
                  amount_cents_sum(F.when(F.col("customerID").isNull(), spent)).alias("unmatched_amount")))
    gold = (read_table(spark, lake.table_path(GOLD), lake.spec(GOLD))
            .groupBy(window_date).agg(amount_cents_sum(spent).alias("gold_amount")))

    report = events
    for layer in (bronze, silver, gold):
        layer = layer.withColumnRenamed("event_date", "_date")
        report = report.join(layer, F.col("event_date").eqNullSafe(F.col("_date")), "left").drop("_date")
    path = lake.export("reconciliation")
    report.write.parquet(path)
    report = spark.read.schema(report.schema).parquet(path)

    # Sums beyond exact cents are doubles, whose last digits depend on the order of adding.
    gap = F.abs(F.col("silver_amount") - F.col("bronze_amount"))
    same = (F.col("silver_amount").eqNullSafe(F.col("bronze_amount"))
            | F.coalesce(gap <= 1e-9 * F.abs("bronze_amount"), F.lit(False)))
    wrong = report.where(F.col("event_date").isNotNull() & ~same).first()
    if wrong:
        raise ValueError(f"silver and bronze differ on {wrong.event_date}: "
                         f"{wrong.silver_amount} and {wrong.bronze_amount}")
    return report


def window_history(arrivals: DataFrame) -> DataFrame:
    """Gold totals of each customer-window after every half hour that brought it messages.

    ``arrivals`` holds decoded events with ``enqueued_at``.  Gold pairs every
    transaction, log and post row of a customer-window, so its sums follow
    from each side's own sum and the number of rows on the other sides.  Both
    only grow, and running sums over the refreshes give every version at once,
    without rebuilding gold.
    """
    window = window_start(F.col("timestamp"))
    events = (arrivals.withColumn("window_start", window)
              .withColumn("window_end", window_end(F.col("window_start")))
              .withColumn("refreshed_at", window_end(window_start(F.col("enqueued_at"))))
              .where("window_start is not null and customerID is not null"))
    version = (*CUSTOMER_WINDOW, "refreshed_at")

    def side(group: tuple[str, ...], rows: str, **sums) -> DataFrame:
        """What one silver table gains in each refresh: its measures and its new rows."""
        keys = list(dict.fromkeys((*CUSTOMER_WINDOW, *group)))
        gained = events.groupBy(*keys, "refreshed_at").agg(*[c.alias(n) for n, c in sums.items()])
        first = F.row_number().over(Window.partitionBy(*keys).orderBy("refreshed_at")) == 1
        return (gained.withColumn("_first", first).groupBy(*version)
                .agg(F.count_if("_first").alias(rows), *[F.sum(n).alias(n) for n in sums]))

    late = F.col("enqueued_at") >= F.col("window_end")
    total = amount_cents_sum(F.col("amount"))
    exact = total.try_cast("decimal(28,2)")
    # Sums too large for exact cents go on as doubles.
    tx = side(TX_GROUP, "tx_rows", total_amount=exact, large_amount=F.when(exact.isNull(), total),
              transaction_count=F.count("transactionID"), late_count=F.count_if(late))
    logs = side(LOG_GROUP, "log_rows", log_count=F.count("logID"))
    posts = side(POST_GROUP, "post_rows", post_count=F.count("postID"))
    gained = tx.join(logs, list(version)).join(posts, list(version))

    order = Window.partitionBy(*CUSTOMER_WINDOW).orderBy("refreshed_at")
    so_far = {c: F.sum(c).over(order) for c in (
        "tx_rows", "log_rows", "post_rows", "total_amount", "large_amount", "transaction_count", "log_count", "post_count")}
    running = gained.select(*version, "late_count", F.row_number().over(order).cast("bigint").alias("version"),
                            *[c.alias(n) for n, c in so_far.items()])
    return running.selectExpr(
        "customerID", "window_start", "window_end", "version", "refreshed_at",
        "tx_rows * log_rows * post_rows as gold_rows",
        "if(large_amount is null, cast(total_amount as double), large_amount + coalesce(cast(total_amount as double), 0)) * log_rows * post_rows as total_amount",
        "transaction_count * log_rows * post_rows as transaction_count",
        "log_count * tx_rows * post_rows as log_count",
        "post_count * tx_rows * log_rows as post_count", "late_count")


def gold_window_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer-window's served totals, written as a table of its own."""
    messages = read_messages(spark, input_path(folder, "messages"))
    lake = new_lake(spark, "history")
    # Stored once, because each of the three sides would parse every body again.
    events = decode_messages(messages, keep=("enqueued_at",)).select(*HISTORY_COLUMNS)
    arrived = lake.scratch("arrived")
    events.write.parquet(arrived)
    history = window_history(spark.read.schema(events.schema).parquet(arrived))
    path = lake.table_path("gold_window_history", "gold")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)
