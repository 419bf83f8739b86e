"""Running the whole chain, from landing messages to a current gold table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelake.layout import Lake
from tidelake.schema import (ALL_TABLES, BRONZE_LOGS, BRONZE_POSTS, BRONZE_TABLES,
                             BRONZE_TRANSACTIONS, SILVER_LOGS, SILVER_POSTS, SILVER_TABLES,
                             SILVER_TRANSACTIONS)
from tidelake.sources.catalog import ensure_schemas, register_table
from tidelake.sources.tables import table_exists
from tidelake.streaming.bronze import start_bronze_fanout
from tidelake.streaming.gold import start_gold_stream
from tidelake.streaming.silver import start_silver_stream
from tidelake.streaming.triggers import AVAILABLE_NOW

# Bronze table each silver table is aggregated from.
BRONZE_OF_SILVER = {
    SILVER_TRANSACTIONS.name: BRONZE_TRANSACTIONS,
    SILVER_LOGS.name: BRONZE_LOGS,
    SILVER_POSTS.name: BRONZE_POSTS,
}


def await_all(queries: list[StreamingQuery], timeout: int | None = None) -> None:
    """Wait for drain-then-stop queries to finish; re-raise a failure.

    There is no limit to the wait unless ``timeout`` (seconds) sets one.
    """
    for q in queries:
        finished = q.awaitTermination(timeout)
        if timeout is not None and not finished:
            q.stop()
            raise TimeoutError(f"stream {q.id} did not drain within {timeout}s")
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def register_written(spark: SparkSession, lake: Lake, tables=ALL_TABLES) -> None:
    """Register each table that has been written at least once."""
    ensure_schemas(spark, lake)
    for spec in tables:
        if table_exists(spark, lake.table_path(spec)):
            register_table(spark, lake, spec)


def drain_bronze(spark: SparkSession, source: str, lake: Lake, glob: str | None = None,
                 tables=BRONZE_TABLES, max_files_per_trigger: int | None = None) -> None:
    await_all(start_bronze_fanout(spark, source, lake, glob, AVAILABLE_NOW, tables,
                                  max_files_per_trigger))


def drain_silver(spark: SparkSession, lake: Lake, tables=SILVER_TABLES,
                 watermark_delay: str | None = None) -> None:
    await_all([start_silver_stream(spark, lake, spec, AVAILABLE_NOW, watermark_delay)
               for spec in tables])


def drain_gold(spark: SparkSession, lake: Lake) -> None:
    await_all([start_gold_stream(spark, lake, AVAILABLE_NOW)])


def run_once(spark: SparkSession, source: str, lake: Lake, glob: str | None = None,
             register: bool = True, max_files_per_trigger: int | None = None) -> None:
    """Drain every layer in order and stop: bronze, then silver, then gold.

    Each layer only starts once the one below has committed everything it
    read, so gold never sees half-written silver.  Checkpoints persist, so
    calling this again processes only messages that arrived since.
    """
    ensure_schemas(spark, lake)
    drain_bronze(spark, source, lake, glob, max_files_per_trigger=max_files_per_trigger)
    drain_silver(spark, lake)
    drain_gold(spark, lake)
    if register:
        register_written(spark, lake)


class ContinuousPipeline:
    """The bronze writer, the three silver streams and the gold stream, running with a processing-time trigger.

    Each follows what the layer below has committed.  Silver upserts and gold
    refreshes share locks, so gold never reads a silver partition mid-rewrite.
    All writers live in this application.
    """

    def __init__(self, spark: SparkSession, source: str, lake: Lake, glob: str | None = None,
                 interval: str = "30 seconds", max_files_per_trigger: int | None = None):
        self.spark, self.source, self.lake, self.glob = spark, source, lake, glob
        self.max_files_per_trigger = max_files_per_trigger
        self.trigger = {"processingTime": interval}
        self.queries: list[StreamingQuery] = []

    def start(self) -> "ContinuousPipeline":
        ensure_schemas(self.spark, self.lake)
        self.queries += start_bronze_fanout(self.spark, self.source, self.lake, self.glob, self.trigger,
                                            max_files_per_trigger=self.max_files_per_trigger)
        self.queries += [start_silver_stream(self.spark, self.lake, spec, self.trigger) for spec in SILVER_TABLES]
        self.queries.append(start_gold_stream(self.spark, self.lake, self.trigger))
        return self

    def settle(self) -> None:
        """Block until every layer, from the lowest up, has processed all input available now."""
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start_continuous(spark: SparkSession, source: str, lake: Lake, glob: str | None = None,
                     interval: str = "30 seconds",
                     max_files_per_trigger: int | None = None) -> ContinuousPipeline:
    """Start the whole chain continuously; stop it with ``.stop()``."""
    return ContinuousPipeline(spark, source, lake, glob, interval,
                              max_files_per_trigger=max_files_per_trigger).start()


def drain_transactions_chain(spark: SparkSession, source: str, lake: Lake,
                             glob: str | None = None,
                             watermark_delay: str | None = None) -> None:
    """Drain the bronze-to-silver transactions chain once and stop.

    Both writers keep their checkpoints in the lake, so a later call picks
    up exactly the messages that landed since: nothing counts twice, nothing
    is skipped, and silver groups the new messages do not touch keep their
    rows.  ``watermark_delay`` switches silver to its bounded-state form.
    """
    drain_bronze(spark, source, lake, glob, tables=(BRONZE_TRANSACTIONS,))
    drain_silver(spark, lake, tables=(SILVER_TRANSACTIONS,), watermark_delay=watermark_delay)
    register_written(spark, lake, (BRONZE_TRANSACTIONS, SILVER_TRANSACTIONS))
