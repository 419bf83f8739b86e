"""Storing and maintaining lake tables as Parquet folders.

Tables are plain Parquet folders, optionally partitioned by one column.
Without a table format there is no transaction log: writes use Spark's
dynamic partition overwrite, which replaces exactly the partitions a write
produces and leaves the others alone.  The overwrite assumes a single writer
per table and is not atomic across partitions.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.windows import utc_date, utc_hour
from tidelake.operators.upsert import assert_unique_keys, merge_by_key, null_safe_match
from tidelake.schema import COLUMN_TYPES, WINDOW_HOUR_PARTITION, WINDOW_PARTITION, TableSpec

# A single output file holds at most this many rows; larger partitions are
# split into several files of bounded size.
MAX_RECORDS_PER_FILE = 5_000_000
# Smallest input adaptive execution gives a task.  Creating files costs more than
# their rows do in a small table of many dates, so it is set low unless configured.
SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table with at least one committed write.

    A batch write leaves data files or partition folders; names that begin
    with ``_`` or ``.`` are markers and unfinished writes.  A streaming file
    sink keeps a commit log in ``_spark_metadata`` that is created when the
    query starts and holds one entry per committed micro-batch.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return False
    log = jvm.org.apache.hadoop.fs.Path(path + "/_spark_metadata")
    if not fs.exists(log):
        return any(st.getPath().getName()[0] not in "_." for st in fs.listStatus(hpath))
    return any(not st.getPath().getName().startswith(".") for st in fs.listStatus(log))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and its parents) when it does not exist yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """An empty DataFrame with the spec's columns."""
    schema = ", ".join(f"`{c}` {COLUMN_TYPES[c]}" for c in spec.columns)
    return spark.createDataFrame([], schema)


def with_partition_column(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the window partition column (UTC day or hour) when the spec uses one."""
    part = spec.partition_column
    if part == WINDOW_PARTITION and part not in df.columns:
        return df.withColumn(part, utc_date(F.col("window_start")))
    if part == WINDOW_HOUR_PARTITION and part not in df.columns:
        return df.withColumn(part, utc_hour(F.col("window_start")))
    return df


def cluster_by_partition(df: DataFrame, part: str) -> DataFrame:
    """Shuffle rows so each partition value is written by as few tasks as fit.

    Adaptive execution sizes the tasks from the shuffle it has just written:
    small partition values share a task, and one that exceeds
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` is split over several,
    whatever its rows hold.  Nothing is counted beforehand.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getConf().contains(SMALLEST_TASK):
        spark.conf.set(SMALLEST_TASK, "1KB")
    return df.hint("rebalance", part)


def write_table(df: DataFrame, path: str, spec: TableSpec, mode: str = "overwrite") -> None:
    """Write ``df`` with the spec's columns and partitioning, computing it once.

    Partitioned tables get one file per partition value, or several for values
    too large for one task, and no file exceeds ``MAX_RECORDS_PER_FILE`` rows.
    Overwriting replaces the whole table.
    """
    df = with_partition_column(df, spec).select(*spec.stored_columns())
    part = spec.partition_column
    if part:
        df = cluster_by_partition(df, part)
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if part:
        writer = writer.partitionBy(part)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path)


def _overwrite_partitions(merged: DataFrame, path: str, part: str) -> None:
    """Replace the partitions present in ``merged`` (dynamic overwrite)."""
    (cluster_by_partition(merged, part).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
           .partitionBy(part).parquet(path))


def read_table(spark: SparkSession, path: str, spec: TableSpec,
               with_partition: bool = False) -> DataFrame:
    """Read a stored table; columns come back in the spec's order."""
    df = spark.read.schema(spec.ddl()).parquet(path)
    cols = list(spec.columns)
    if with_partition and spec.partition_column and spec.partition_column not in cols:
        cols.append(spec.partition_column)
    return df.select(*cols)


def upsert_table(batch: DataFrame, path: str, spec: TableSpec,
                 keys: tuple[str, ...] | None = None, check_unique: bool = True) -> int:
    """Merge ``batch`` into the stored table by key; returns touched partitions.

    Stored rows whose key (null-safe) matches a batch row are replaced, the
    other batch rows are inserted, and partitions the batch does not touch
    are neither read nor rewritten.  An empty batch changes nothing.  The
    target is created from the batch when absent.  A batch holding one key
    twice raises :class:`~tidelake.operators.upsert.DuplicateKeyError`.

    Because the partition column is a function of the key, a key's old and
    new row always live in the same partition.
    """
    spark = batch.sparkSession
    keys = tuple(keys or spec.keys)
    part = spec.partition_column
    batch = with_partition_column(batch.select(*spec.columns), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if check_unique:
            assert_unique_keys(batch, keys)
        # The distinct partition values of one batch: one per calendar day it
        # spans, a short list whatever the batch size.
        touched = [r[0] for r in batch.select(part).distinct().collect()]
        if not touched:
            return 0
        if not table_exists(spark, path):
            write_table(batch, path, spec)
            return len(touched)
        in_touched = F.col(part).isin([v for v in touched if v is not None])
        if None in touched:
            in_touched = in_touched | F.col(part).isNull()
        current = (spark.read.schema(spec.ddl()).parquet(path).where(in_touched)
                   .select(*spec.columns, part))
        _overwrite_partitions(merge_by_key(current, batch, keys), path, part)
        return len(touched)
    finally:
        batch.unpersist()


def _file_names(spark: SparkSession, folder: str) -> set[str]:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {st.getPath().getName() for st in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def replace_groups(rows: DataFrame, changed: DataFrame, path: str, spec: TableSpec,
                   group_keys: tuple[str, ...]) -> None:
    """Replace every stored row of the changed groups by ``rows``.

    ``changed`` names groups (by ``group_keys``) that must be recomputed;
    ``rows`` holds their complete new content, possibly several rows per
    group or none at all.  Stored rows of other groups stay as they are and
    untouched partitions are not rewritten.
    A partition left with no rows at all becomes empty.
    """
    spark = rows.sparkSession
    part = spec.partition_column
    changed = with_partition_column(changed.select(*group_keys).distinct(), spec)
    rows = with_partition_column(rows.select(*spec.columns), spec)
    touched = [r[0] for r in changed.select(part).distinct().collect()]
    if not touched:
        return
    if not table_exists(spark, path):
        write_table(rows, path, spec, mode="overwrite")
        return
    stored = spark.read.schema(spec.ddl()).parquet(path)
    current = stored.where(F.col(part).isin(touched)).select(*spec.columns, part)
    c = changed.alias("c")
    s = current.alias("s")
    kept = s.join(c, null_safe_match(s, c, group_keys), "left_anti")
    merged = kept.unionByName(rows.select(*spec.columns, part))
    before = {v: _file_names(spark, f"{path}/{part}={v}") for v in touched}
    _overwrite_partitions(merged, path, part)
    # Dynamic overwrite leaves the files of a partition that gets no rows.
    for value, names in before.items():
        if names and names == _file_names(spark, f"{path}/{part}={value}"):
            empty_table(spark, spec).drop(part).write.mode("overwrite").parquet(f"{path}/{part}={value}")


def replace_partitions(rows: DataFrame, path: str, spec: TableSpec, values: list) -> None:
    """Make ``rows`` the whole content of the given partitions, computing them once.

    Every row must lie in one of the partitions.  A partition without rows ends
    up empty, whatever it held; the others are neither read nor rewritten.
    """
    spark = rows.sparkSession
    part = spec.partition_column
    rows = with_partition_column(rows.select(*spec.columns), spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        filled = {r[0] for r in rows.select(part).distinct().collect()}
        if filled:
            _overwrite_partitions(rows, path, part)
    finally:
        rows.unpersist()
    # Dynamic overwrite replaces only partitions that get rows.
    for value in sorted(set(values) - filled):
        folder = f"{path}/{part}={value}"
        if table_exists(spark, folder):
            empty_table(spark, spec).drop(part).write.mode("overwrite").parquet(folder)


def read_or_empty(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The stored table, or no rows when nothing was written yet."""
    return read_table(spark, path, spec) if table_exists(spark, path) else empty_table(spark, spec)


def overwrite_table(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Create the table, or replace all of its content, with ``df``."""
    write_table(df, path, spec, mode="overwrite")
