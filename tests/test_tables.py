"""Partitioned writes: hot partitions are split, every row is kept."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import normalise, spark_rows
from tidelake.functions.decode import decode_messages
from tidelake.functions.money import amount_cents_sum
from tidelake.layout import Lake
from tidelake.plans.silver import DEFAULT_CUT, refresh_silver, refreshed_table
from tidelake.schema import BRONZE_TRANSACTIONS, COLUMN_TYPES, EVENT_FIELDS, EVENT_SCHEMA, SILVER_LOGS
from tidelake.sources.messages import read_messages
from tidelake.sources.tables import read_table, upsert_table, write_table
from tidelake.sources.versions import fold_versions, read_versions

HOT = dt.date(2024, 1, 1)


def bronze_rows(spark):
    # Made-up purchases: 60 on one hot date, a few on other dates, one without a date.
    rows = [(29, "hot@example.com", "Hot", "Day", i, 1.5, HOT, "achat",
             dt.datetime(2025, 3, 3, 10, 0)) for i in range(60)]
    rows += [(i, f"c{i}@example.com", "Cold", "Day", i, 2.0, dt.date(2023, 1, 1 + i), "achat",
              dt.datetime(2025, 3, 3, 11, 0)) for i in range(5)]
    rows += [(None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(BRONZE_TRANSACTIONS.columns, (
            "int", "string", "string", "string", "int", "float", "date", "string",
            "timestamp"))))


def files_per_date(df):
    return Counter(f.rsplit("/", 2)[1] for f in df.inputFiles())


def test_a_hot_partition_is_split_and_rows_kept(spark, scratch_dir):
    nulls = [f"cast(null as {COLUMN_TYPES[c]}) {c}" for c in BRONZE_TRANSACTIONS.columns if c != "customerEmail"]
    # Rows without a date share one partition; the made-up e-mails only give them size.
    blank = spark.range(0, 40000, 1, 8).selectExpr(*nulls, "sha2(string(id), 256) customerEmail")
    src = bronze_rows(spark).unionByName(blank)
    path = scratch_dir + "/bronze_transactions"
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "256KB")
    try:
        write_table(src, path, BRONZE_TRANSACTIONS)
    finally:
        spark.conf.unset(setting)
    back = read_table(spark, path, BRONZE_TRANSACTIONS)
    assert normalise(spark_rows(back)) == normalise(spark_rows(src))
    assert files_per_date(back)["lastTransactionDate=__HIVE_DEFAULT_PARTITION__"] > 2


def test_a_written_input_is_computed_once(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    src = bronze_rows(spark)
    write_table(src.mapInPandas(count, src.schema), scratch_dir + "/t", BRONZE_TRANSACTIONS)
    assert seen.value == src.count()


def test_default_write_is_one_file_per_date(spark, scratch_dir):
    path = scratch_dir + "/t"
    write_table(bronze_rows(spark), path, BRONZE_TRANSACTIONS)
    files = files_per_date(read_table(spark, path, BRONZE_TRANSACTIONS))
    assert set(files.values()) == {1}
    assert read_table(spark, path, BRONZE_TRANSACTIONS).where(
        F.col("lastTransactionDate").isNull()).count() == 1


def test_upserts_keep_all_rows_without_success_markers(spark, scratch_dir):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        path = f"{scratch_dir}/unmarked"
        for customer in (1, 2):
            batch = spark.createDataFrame(
                [(customer, "e", dt.date(2025, 3, 3), dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 3, 0, 30), 1)],
                "customerID int, customerEmail string, logDate date, window_start timestamp, window_end timestamp, log_count bigint")
            upsert_table(batch, path, Lake(scratch_dir).spec(SILVER_LOGS))
        assert read_table(spark, path, SILVER_LOGS).count() == 2
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_very_large_amounts_stay_in_the_sum(spark):
    sums = spark.sql("select float(a) a from values (1e17), (2), (null) t(a)").agg(amount_cents_sum(F.col("a")).alias("s"))
    assert abs(sums.first().s - 1e17) < 1e10


def test_a_repeated_refresh_adds_nothing_twice(spark, scratch_dir):
    lake = Lake(scratch_dir)
    event = {"customerID": 1, "customerEmail": "e", "logID": 7, "logDate": dt.date(2025, 3, 3), "timestamp": dt.datetime(2025, 3, 3, 10)}
    events = spark.createDataFrame([tuple(event.get(f) for f in EVENT_FIELDS)], EVENT_SCHEMA)
    counts = []
    for version in (1, 1, 2, 2, 1):
        refresh_silver(events, lake, SILVER_LOGS, version)
        counts.append(read_versions(spark, lake.table_path(SILVER_LOGS), lake.spec(SILVER_LOGS)).first().log_count)
    assert counts == [1, 1, 2, 2, 2]


def test_refresh_rewrites_no_file_and_versions_fold_into_one(spark, small, scratch_dir):
    lake = Lake(scratch_dir)
    spec, cut = lake.spec(SILVER_LOGS), DEFAULT_CUT
    path = refreshed_table(spark, small, lake, spec, cut)
    files = set(spark.read.parquet(path).inputFiles())
    current = read_versions(spark, path, spec)
    assert {r.version for r in current.select("version").distinct().collect()} == {0, 1}
    refresh_silver(decode_messages(read_messages(spark, f"{small}/messages.parquet").limit(5)), lake, spec, 2)
    assert files < set(spark.read.parquet(path).inputFiles())
    fold_versions(spark, path, f"{scratch_dir}/folded", spec)
    folded = read_versions(spark, f"{scratch_dir}/folded", spec)
    assert {r.version for r in folded.select("version").distinct().collect()} == {2}
    assert normalise(spark_rows(folded.drop("version"))) == normalise(spark_rows(read_versions(spark, path, spec).drop("version")))
