"""Registering lake folders in the session catalog.

Each layer has its own schema (``<namespace>_bronze``, ``_silver``,
``_gold``) located at the layer's folder; tables are external, so dropping a
registration never touches the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.layout import Lake
from tidelake.schema import ALL_TABLES, TableSpec

LAYERS = ("bronze", "silver", "gold")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_schemas(spark: SparkSession, lake: Lake) -> list[str]:
    """Create the three layer schemas when absent; returns their names."""
    names = []
    for layer in LAYERS:
        schema = lake.schema_name(layer)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)} "
                  f"LOCATION '{lake.schema_location(layer)}'")
        names.append(schema)
    return names


def _detail(spark: SparkSession, qualified: str, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    for r in rows:
        if r[0] == name:
            return r[1]
    return None


def _same_path(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p.rstrip("/")
    return a is not None and norm(a) == norm(b)


def register_table(spark: SparkSession, lake: Lake, spec: TableSpec) -> str:
    """Register a written table folder as an external table, idempotently.

    The registration of an external table at another folder (an earlier lake)
    is replaced, which leaves that folder's files alone.  A managed table of
    that name owns its files, so it is never dropped but raises an error.  The
    partitions of a partitioned table are discovered from its folders.
    """
    spec = lake.spec(spec)
    schema = lake.schema_name(spec.layer)
    qualified = f"{_quote(schema)}.{_quote(spec.name)}"
    path = lake.table_path(spec)
    if spark.catalog.tableExists(f"{schema}.{spec.name}"):
        if _same_path(_detail(spark, qualified, "Location"), path):
            if spec.partition_column:
                spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
            else:
                spark.sql(f"REFRESH TABLE {qualified}")
            return qualified
        if _detail(spark, qualified, "Type") != "EXTERNAL":
            raise ValueError(f"{qualified} exists and is not an external table of this lake")
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{path}'")
    if spec.partition_column:
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
    return qualified


def register_lake(spark: SparkSession, lake: Lake,
                  tables: tuple[TableSpec, ...] = ALL_TABLES) -> DataFrame:
    """Register the lake's tables; one row per table with its row count.

    Row counts are taken through the registered names.
    """
    ensure_schemas(spark, lake)
    rows = []
    for spec in tables:
        qualified = register_table(spark, lake, spec)
        count = spark.table(qualified).count()
        rows.append((lake.schema_name(spec.layer), spec.name, lake.spec(spec).partition_column,
                     count))
    return spark.createDataFrame(
        rows, "schema_name string, table_name string, partition_column string, row_count bigint")


def find_table(spark: SparkSession, table_name: str, schema_pattern: str = "*") -> DataFrame:
    """Schemas holding a table of the given name, matched without regard to case."""
    found = []
    for db in spark.catalog.listDatabases(schema_pattern):
        for t in spark.catalog.listTables(db.name):
            if t.name.lower() == table_name.lower() and not t.isTemporary:
                found.append((db.name, t.name))
    return spark.createDataFrame(found, "schema_name string, table_name string")


def layer_schemas(spark: SparkSession, lake: Lake) -> DataFrame:
    """The lake's layer schemas present in the catalog."""
    rows = spark.sql(f"SHOW SCHEMAS LIKE '{lake.namespace}_*'")
    return rows.select(F.col(rows.columns[0]).alias("schema_name"))
