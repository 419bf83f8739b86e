"""Erasing customers from every table of a lake."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.plans.inputs import new_lake
from tidelake.schema import ALL_TABLES, BRONZE_TABLES, SILVER_TABLES
from tidelake.sources.tables import MAX_RECORDS_PER_FILE, cluster_by_partition, table_exists
from tidelake.streaming.pipeline import run_once

DEFAULT_CUSTOMERS = (29,)
# Emptied partitions that are rewritten at the same time.
WRITERS = 16


def partition_columns(stored: DataFrame, path: str) -> list[str]:
    """The columns that a stored table's folders are named by, from the outside in."""
    file = stored.select("_metadata.file_path").first()
    inside = file[0].rsplit(path.rstrip("/").rpartition("/")[2] + "/", 1)[1] if file else ""
    return [step.split("=")[0] for step in inside.split("/")[:-1] if "=" in step]


def remove_rows(spark: SparkSession, path: str, gone: Column) -> tuple[int, int]:
    """Take the rows that ``gone`` holds for out of a stored table; returns how many went and how many stay.

    Rows for which ``gone`` is null stay.  Only partitions that hold such rows
    are rewritten; all columns, the partitioning and the repeats stay.  Running
    this again after a failure finishes the work.
    """
    if not table_exists(spark, path):
        return 0, 0
    stored = spark.read.parquet(path)
    parts = partition_columns(stored, path)
    gone = F.coalesce(gone, F.lit(False))
    counts = stored.groupBy(*parts).agg(F.count_if(gone).alias("_gone"), F.count_if(~gone).alias("_kept"))
    # One row per partition that has to change.
    touched = counts.where("_gone > 0").collect()
    kept = counts.agg(F.coalesce(F.sum("_kept"), F.lit(0))).first()[0]
    if not touched:
        return 0, kept
    mixed = [r for r in touched if r["_kept"]]
    if mixed:
        wanted = spark.createDataFrame([tuple(r)[: len(parts)] for r in mixed], stored.select(*parts).schema)
        match = [stored[c].eqNullSafe(wanted[c]) for c in parts]
        rows = stored.where(~gone).join(F.broadcast(wanted), match, "left_semi")
        writer = cluster_by_partition(rows, parts[-1]) if parts else rows
        (writer.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*parts).parquet(path))

    # Known to be empty when planned, which makes each write several times faster than an empty local table.
    nothing = spark.range(1).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in stored.drop(*parts).schema))

    plainly = {"partitionOverwriteMode": "static", "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

    def empty(row) -> None:
        # Dynamic overwrite only replaces partitions that get rows.
        steps = [f"{c}={'__HIVE_DEFAULT_PARTITION__' if row[c] is None else row[c]}" for c in parts]
        nothing.write.mode("overwrite").options(**plainly).parquet("/".join([path, *steps]))

    with ThreadPoolExecutor(WRITERS) as writers:
        list(writers.map(empty, [r for r in touched if not r["_kept"]]))
    return sum(r["_gone"] for r in touched), kept


def erase_customers(spark: SparkSession, lake: Lake, customers: list[int] | tuple[int, ...]) -> DataFrame:
    """Remove all rows of the given customers from the lake's seven tables, its archive and its change feeds.

    Returns one row per table with the rows removed and kept.  Rows without a
    customer stay.  The lake's streams must be stopped meanwhile and may resume
    afterwards: the silver streams follow the numbers of bronze micro-batches,
    not files, so they take rewritten files neither for new rows nor for lost
    ones, and they keep no state in which an erased customer could survive.
    """
    gone = F.col("customerID").isin(list(customers))
    for spec in SILVER_TABLES:
        remove_rows(spark, lake.change_feed(spec), gone)
        remove_rows(spark, lake.processed_changes(spec), gone)
    for spec in BRONZE_TABLES:
        remove_rows(spark, lake.archive(spec), gone)
    removed = [(spec.name, *remove_rows(spark, lake.table_path(spec), gone)) for spec in ALL_TABLES]
    return spark.createDataFrame(removed, "table_name string, rows_removed bigint, rows_kept bigint")


def customer_erasure(spark: SparkSession, folder: str, customers: tuple[int, ...] = DEFAULT_CUSTOMERS) -> DataFrame:
    """How many rows each lake table lost and kept when customers were erased from it."""
    lake = new_lake(spark, "erasure")
    run_once(spark, folder, lake, "messages.parquet")
    return erase_customers(spark, lake, customers)
