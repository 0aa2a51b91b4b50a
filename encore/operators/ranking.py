"""Ranking over a global order without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row to a single
partition.  :func:`global_row_number` instead sorts with a range-partitioned
shuffle, numbers rows inside each partition, and adds each partition's
offset, computed from per-partition counts (one row per partition, so the
broadcast side is bounded by the partition count).  The sorted rows are
checkpointed first so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which should be total)."""
    sorted_rows = (df.orderBy(*order)
                     .withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_rows = cut_lineage(sorted_rows)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = sorted_rows.join(F.broadcast(offsets), on="_pid", how="inner")
    return ranked.withColumn(name, (F.col("_off") + local + 1).cast("long")).drop("_pid", "_mid", "_off")


def first_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows by ``order``: each task keeps its first ``n``, and these are merged."""
    return df.orderBy(*order).limit(n)


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k."""
    return first_n(df, k, order).withColumn(name, F.row_number().over(Window.orderBy(*order)))
