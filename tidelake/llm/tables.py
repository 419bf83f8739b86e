"""Stages of a job, written once to the shared work folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.session import new_run_folder

# Makes Spark delete the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return the stored rows.

    This cuts the lineage: a later loss of an executor repeats nothing that
    came before, and several readers compute ``df`` once.  The shuffle files of
    the write go as soon as it is done, so a job of several stages never needs
    disk for the shuffles of all.  ``by`` names a column to partition the files by.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    writer = df.write.partitionBy(by) if by else df.write
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
