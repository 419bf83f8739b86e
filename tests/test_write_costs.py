"""How often the lake parses, shuffles and writes what it takes in; all rows are made up."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.plans import audit
from tidelake.schema import BRONZE_POSTS, GOLD, SILVER_LOGS, SILVER_POSTS, SILVER_TRANSACTIONS
from tidelake.sources.messages import land_messages
from tidelake.sources.tables import read_table, write_table
from tidelake.streaming import bronze
from tidelake.streaming.gold import assert_gold_current


def posts(spark, tasks):
    date = F.when(F.col("id") % 3 > 0, F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")))
    values = {"customerID": F.col("id").cast("int"), "postDate": date}
    return spark.range(0, 1200, 1, tasks).select(
        *(values.get(c, F.lit(None).cast(t)).alias(c) for c, t in (column.strip().replace("`", "").split(" ") for column in BRONZE_POSTS.ddl().split(","))))


@pytest.mark.parametrize("large,most", [(1_000_000, 1), (100, 3)])
def test_dates_get_one_file_however_many_tasks_read_them(spark, scratch_dir, monkeypatch, large, most):
    monkeypatch.setattr(bronze, "LARGE_DATE", large)
    lake, events = Lake(scratch_dir), posts(spark, 40)
    # As in a stream's session, which has no adaptive execution.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        bronze.append_bronze_batch(events, lake, BRONZE_POSTS, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    folders = list(Path(lake.table_path(BRONZE_POSTS)).glob("batch_id=0/postDate=*"))
    files = [len(list(f.glob("*.parquet"))) for f in folders]
    assert len(folders) == 3 and max(files) <= most and (most == 1 or max(files) > 1)
    stored = read_table(spark, lake.table_path(BRONZE_POSTS), BRONZE_POSTS)
    assert stored.exceptAll(events).isEmpty() and stored.count() == 1200


def test_landing_moves_no_rows_between_files(spark, scratch_dir):
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    messages = spark.range(0, 100, 1, 1).select(
        F.col("id").alias("sequence_number"), F.lit("0").alias("partition_id"), (F.lit(start) + F.make_dt_interval(F.lit(0), F.lit(0), "id")).alias("enqueued_at"))
    landing = f"{scratch_dir}/landing"
    assert not land_messages(messages, landing, end=start)
    assert land_messages(messages, landing, start=start + dt.timedelta(minutes=10))
    files = spark.read.parquet(landing).groupBy(F.input_file_name()).agg(F.min("sequence_number"), F.max("sequence_number"), F.count("*")).collect()
    assert len(files) > 1 and sum(f[3] for f in files) == 90
    assert all(last - first + 1 == rows for _, first, last, rows in files)


def test_history_parses_bodies_once(spark, small, monkeypatch):
    plans, build = [], audit.window_history

    def watched(arrivals):
        plans.append(arrivals._jdf.queryExecution().optimizedPlan().toString())
        return build(arrivals)

    monkeypatch.setattr(audit, "window_history", watched)
    audit.gold_window_history(spark, small)
    assert len(plans) == 1 and "from_json" not in plans[0]


def test_gold_check_sees_repeats_and_moved_nulls(spark, scratch_dir, monkeypatch):
    lake, start = Lake(scratch_dir), dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    window = (start, start + dt.timedelta(minutes=30))
    for spec, row in ((SILVER_TRANSACTIONS, (1, "a", None, "b", None, *window, 1.5, 1)), (SILVER_LOGS, (1, "a", None, *window, 2)), (SILVER_POSTS, (1, "a", *window, 3))):
        columns = spark.createDataFrame([row], ", ".join(lake.spec(spec).ddl().split(", ")[: len(row)]))
        write_table(columns, lake.table_path(spec), lake.spec(spec))
    gold = lake.spec(GOLD)

    def store(*rows):
        write_table(spark.createDataFrame(rows, ", ".join(gold.ddl().split(", ")[:11])), lake.table_path(GOLD), gold)

    right = (1, "a", None, "b", None, 1.5, 1, 2, 3, *window)
    store(right)
    monkeypatch.setattr("pyspark.sql.DataFrame.exceptAll", None)
    assert_gold_current(spark, lake)
    for wrong in ([right, right], [(1, "a", "b", None, *right[4:])], [(*right[:5], 1.25, *right[6:])]):
        store(*wrong)
        with pytest.raises(ValueError, match="differs"):
            assert_gold_current(spark, lake)
