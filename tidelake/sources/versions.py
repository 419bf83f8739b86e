"""Keyed tables that grow by numbered versions and never rewrite a file.

Each version holds the new rows of the keys it changes, in a folder of its own;
of every key the latest version counts.  Writing a version again replaces that
folder alone, and leaving versions out when reading takes back what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.schema import COLUMN_TYPES, TableSpec
from tidelake.sources.tables import (MAX_RECORDS_PER_FILE, cluster_by_partition, empty_table, table_exists,
                                     with_partition_column, write_table)

VERSION = "version"


def append_version(rows: DataFrame, path: str, spec: TableSpec, version: int) -> None:
    """Store ``rows``, which hold a key at most once, as one version of the table."""
    write_table(rows, f"{path}/{VERSION}={version}", spec)


def append_versions(rows: DataFrame, path: str, spec: TableSpec, version_col: str) -> None:
    """Store rows of many versions at once, each under the number in ``version_col``.

    Versions that the table already holds are replaced only where the rows have
    the same partitions, so their content should not have changed.
    """
    part = spec.partition_column
    numbered = with_partition_column(rows, spec).select(F.col(version_col).alias(VERSION), *spec.stored_columns())
    (cluster_by_partition(numbered, part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(VERSION, part).parquet(path))


def read_versions(spark: SparkSession, path: str, spec: TableSpec, before: int | None = None,
                  without: tuple[int, ...] = (), partitions: list | None = None) -> DataFrame:
    """The current row of every key, with its version.

    ``before`` and ``without`` leave out versions, as if they had never been
    written.  ``partitions`` restricts what is read to some partition values.  One
    aggregation finds the latest rows; a version that stands alone needs none.
    """
    if not table_exists(spark, path):
        return empty_table(spark, spec).withColumn(VERSION, F.lit(None).cast("bigint"))
    schema = ", ".join(f"`{c}` {COLUMN_TYPES[c]}" for c in spec.stored_columns())
    rows = spark.read.schema(f"{schema}, {VERSION} bigint").parquet(path)
    if before is not None:
        rows = rows.where(F.col(VERSION) < before)
    if without:
        rows = rows.where(~F.col(VERSION).isin(list(without)))
    if partitions is not None:
        known = F.col(spec.partition_column).isin([p for p in partitions if p is not None])
        rows = rows.where(known | F.col(spec.partition_column).isNull() if None in partitions else known)
    others = [c for c in spec.stored_columns() if c not in spec.keys]
    latest = rows.groupBy(*spec.keys).agg(F.max_by(F.struct(VERSION, *others), VERSION).alias("_row"))
    return latest.select(*spec.keys, *(F.col(f"_row.{c}").alias(c) for c in (VERSION, *others))).select(*spec.columns, VERSION)


def fold_versions(spark: SparkSession, source: str, target: str, spec: TableSpec) -> None:
    """Write the current rows of a table to a new location as a single version, numbered like the last."""
    rows = read_versions(spark, source, spec)
    last = spark.read.schema(f"{VERSION} bigint").parquet(source).agg(F.max(VERSION)).first()[0]
    append_version(rows, target, spec, last or 0)
