"""Warehouse tables addressed by name under a root folder (or any format
Spark can write).  Parquet is the default: columnar, with predicate and
column pruning at the scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    suffix = ".parquet" if fmt == "parquet" else ""
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options: str) -> DataFrame:
    """Scan the table ``name`` stored under ``root``."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(root, name, fmt))


def write_table(df: DataFrame, root: str, name: str, mode: str = "append",
                fmt: str = "parquet", partition_by: Iterable[str] = (), **options: str) -> None:
    """Write ``df`` as the table ``name`` with a save mode."""
    writer = df.write.format(fmt).mode(mode).options(**options)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(table_path(root, name, fmt))
