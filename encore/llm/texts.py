"""Helpers shared by the text operators: per-text functions and saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ..session import scratch_path

#: Rows that are Python objects at a time, and rows in a batch of results; the other rows that came
#: with them stay in Arrow's compact form.
ROWS_AT_ONCE = 256

#: Size of the row groups of saved tables. A task holds one while it writes or reads texts.
ROW_GROUP_BYTES = 32 << 20

#: Vectored reads keep a buffer outside the heap for each reading thread, as large as the largest column of texts.
PLAIN_READS = {"parquet.hadoop.vectored.io.enabled": "false"}


def text_function(build: Callable[[], Callable[..., tuple]],
                  fields: str) -> Callable[..., Column]:
    """A column function that turns each text into a struct of ``fields``.

    ``build`` runs once per task and returns the function of one row's values.
    Values travel in Arrow batches; other columns of the table stay in the JVM.
    """
    struct = StructType.fromDDL(fields)
    types = [to_arrow_type(field.dataType) for field in struct]

    def pack(rows: list[tuple]) -> pa.Array:
        parts = list(zip(*rows)) if rows else [()] * len(types)
        return pa.StructArray.from_arrays(
            [pa.array(part, kind) for part, kind in zip(parts, types)], struct.names)

    def of_many(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        work = build()
        for columns in batches:
            for start in range(0, len(columns[0]), ROWS_AT_ONCE):
                rows = zip(*[c.slice(start, ROWS_AT_ONCE).to_pylist() for c in columns])
                yield pack([work(*row) for row in rows])
        # The worker lives on after the task: what Arrow has freed goes back to the system.
        pa.default_memory_pool().release_unused()

    def of_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return of_many((batch,) for batch in batches)

    of_one.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    of_many.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    one, many = F.arrow_udf(of_one, struct), F.arrow_udf(of_many, struct)
    return lambda *columns: (one if len(columns) == 1 else many)(*columns)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """``df`` with the fields of ``struct`` as columns; fields replace columns of the same name."""
    packed = df.withColumn("__fields", struct)
    names = packed.schema["__fields"].dataType.names
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    return packed.select(*[F.col(f"`{c}`") for c in kept],
                         *[F.col("__fields")[n].alias(n) for n in names])


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back.

    For results that several later steps read: they are computed once, and a
    lost executor takes nothing with it. The folder goes when the session ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).options(**PLAIN_READS).parquet(path)
