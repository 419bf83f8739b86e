"""A customer-window with many rows on every side is joined by several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise, spark_rows
from tidelake.operators.gold import gold_join
from tidelake.plans.gold import balanced_gold_join


@pytest.mark.parametrize("sizes", [(40, 20, 15), (2, 15, 400), (1, 120, 100)])
def test_hot_window_is_spread_and_keeps_every_row(spark, sizes):
    # Made-up silver: customer 29 is hot in one window, others have a row or two, and some rows no customer.
    def side(n, columns):
        rows = spark.range(n + 40).selectExpr(
            f"if(id < {n}, 29, if(id % 7 = 0, null, int(id - {n}) div 2)) as customerID", "concat('c', id, '@example.com') as customerEmail",
            "timestamp'2025-03-03 10:00' as window_start", "timestamp'2025-03-03 10:30' as window_end", "id")
        return rows.selectExpr("* except (id)", *columns)

    tx = side(sizes[0], ["'a' as customerFirstName", "'b' as customerLastName", "date'2025-03-03' as lastTransactionDate", "double(id) as total_amount", "id as transaction_count"])
    logs, posts = side(sizes[1], ["date'2025-03-03' as logDate", "id as log_count"]), side(sizes[2], ["id as post_count"])
    # Tables of a real size are neither joined in one task nor broadcast.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = balanced_gold_join(tx, logs, posts, most_rows=1000)
        tasks = found.where("customerID = 29").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == sizes[0] * sizes[1] * sizes[2]
    assert normalise(spark_rows(found)) == normalise(spark_rows(gold_join(tx, logs, posts)))
