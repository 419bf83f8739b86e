"""Micro-batches stored before they are merged into a table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidelake.layout import Lake
from tidelake.sources.tables import delete_folder


@contextmanager
def staged(batch: DataFrame, spark: SparkSession, lake: Lake, name: str) -> Iterator[DataFrame]:
    """The rows of a micro-batch, written once and read through ``spark``.

    A stream runs its batches in a session without adaptive execution.  Read
    back through the caller's session, a merge gets its skew handling, and the
    stream's aggregation is computed once, before any lock is taken.  The files
    are removed afterwards.
    """
    folder = lake.scratch(f"{name}-{uuid.uuid4().hex}")
    batch.write.parquet(folder)
    try:
        yield spark.read.schema(batch.schema).parquet(folder)
    finally:
        delete_folder(spark, folder)
