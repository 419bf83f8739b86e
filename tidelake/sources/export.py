"""Exporting tables as JSON lines for consumers outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Nulls are written as JSON null so every record carries every key; dates as
# yyyy-MM-dd and timestamps with microseconds and offset.
EXPORT_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "compression": "none",
}


def export_json_records(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row as JSON lines files, in parallel.

    Each task writes its own file; nothing is gathered on the driver.  An
    existing export folder is left alone (the write fails) unless ``mode``
    says otherwise.
    """
    df.write.mode(mode).options(**EXPORT_OPTIONS).json(folder)
