"""Raw broker messages, read in batch or as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.schema import MESSAGE_SCHEMA

# Input of one micro-batch unless the caller sets a number of files.
BYTES_PER_TRIGGER = 256 * 2**30


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Messages stored as Parquet (a file or a folder of files)."""
    return spark.read.parquet(path).select(*MESSAGE_SCHEMA.fieldNames())


def stream_path(folder: str, glob: str | None = None) -> str:
    """What a file stream must be told to read the matching files and subfolders of a folder.

    A stream takes a plain path for a folder, so the name of a single file is
    made a pattern that only it matches.
    """
    if not glob:
        return folder
    if not any(c in glob for c in "*?[{"):
        glob = f"{glob[:-1]}[{glob[-1]}]"
    return f"{folder.rstrip('/')}/{glob}"


def stream_messages(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None, format: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Messages landing as files in ``folder``, read as a stream.

    Files are picked up in modification-time order and each is read once;
    the schema is fixed, never inferred.  ``glob`` restricts what is read to
    matching files and subfolders (for example to one table in a shared folder).
    ``format`` and ``options`` name any file source Spark has.
    """
    reader = spark.readStream.format(format).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BYTES_PER_TRIGGER))
    return reader.options(**(options or {})).load(stream_path(folder, glob))


def land_messages(messages: DataFrame, landing: str, start: dt.datetime | None = None,
                  end: dt.datetime | None = None) -> bool:
    """Replay recorded messages: append those enqueued from ``start`` up to,
    not including, ``end`` to a landing folder, as several files.

    Returns False, and writes nothing, when there are none.  The rows stay where
    they are read; only the length of a file is set, so nothing is shuffled.
    """
    if start is not None:
        messages = messages.where(F.col("enqueued_at") >= F.lit(start))
    if end is not None:
        messages = messages.where(F.col("enqueued_at") < F.lit(end))
    rows = messages.count()
    if not rows:
        return False
    files = messages.sparkSession.sparkContext.defaultParallelism
    messages.write.mode("append").option("maxRecordsPerFile", -(-rows // files)).option("compression", "zstd").parquet(landing)
    return True


def arrival_slices(messages: DataFrame, slices: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Equal spans of arrival time that together hold all messages; none when there are none."""
    micros = F.unix_micros(F.col("enqueued_at"))
    low, high = messages.agg(F.min(micros), F.max(micros)).first()
    if low is None:
        return []
    step = (high - low) // slices + 1
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    bounds = [epoch + dt.timedelta(microseconds=low + i * step) for i in range(slices + 1)]
    return list(zip(bounds, bounds[1:], strict=False))
