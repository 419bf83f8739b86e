"""Column views of the decoded event stream (the bronze tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.schema import TableSpec


def bronze_view(events: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns of every decoded event; nothing filtered or cleaned.

    Undecodable messages stay as all-null rows and repeated messages stay
    repeated: bronze is the faithful record of what arrived.
    """
    return events.select(*spec.columns)
