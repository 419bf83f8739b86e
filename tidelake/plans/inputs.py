"""Locating input tables and the lake folder of one job run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.layout import Lake
from tidelake.session import new_run_folder


def input_path(folder: str, table: str) -> str:
    """Path of an input table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, table))


def new_lake(spark: SparkSession, label: str) -> Lake:
    """An empty lake in a fresh folder of the shared work area."""
    return Lake(new_run_folder(spark, label))
