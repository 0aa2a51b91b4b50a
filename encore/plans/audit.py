"""Which fact rows have keys that lead to no row of a dimension.

All dimensions are checked in one pass. Fact rows and dimension members meet by (dimension,
key text), counted within each task first, so the fact is not shuffled once per dimension
and a key that many rows share does not weigh on one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import open_key_text
from ..functions.time import MS_PER_DAY, epoch_second, floor_div
from ..operators.filters import identified_events, timed_listens, with_time
from .star import LOCATION_PARTS, fact_listens

#: The dimensions of each fact, with the columns that lead there.
CHECKED = {
    "EventFact": {"SongDim": ("artist", "song"), "UserDim": ("userId",), "LocationDim": LOCATION_PARTS,
                  "DateDim": ("day",), "DateTimeDim": ("second",), "EventDim": ("sessionId", "itemInSession"),
                  "EventSessionBridge": ("sessionId", "itemInSession")},
    "SessionFact": {"SessionDim": ("userId", "sessionId")},
}
FACT_OF = {dimension: fact for fact, dimensions in CHECKED.items() for dimension in dimensions}


def keys_to(rows: DataFrame, dimensions: Iterable[str], *values: str | Column) -> DataFrame:
    """One row per row and dimension: the dimension, the text of the key, and ``values``."""
    rows = rows.withColumns({"day": floor_div("ts", MS_PER_DAY), "second": epoch_second("ts")})

    def key(dimension: str) -> Column:
        parts = CHECKED[FACT_OF[dimension]][dimension]
        text = open_key_text(*[F.col(part) for part in parts], types=tuple(rows.schema[p].dataType for p in parts))
        return F.struct(F.lit(dimension).alias("dimension"), text.alias("key"))

    return rows.select(F.inline(F.array(*[key(dimension) for dimension in dimensions])), *values)


def orphaned_keys(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Per fact and dimension: fact rows, how many of them the dimension lacks, and the times of those."""
    sessions = timed_listens(with_time(listens)).groupBy("userId", "sessionId").agg(F.min("ts").alias("ts"))
    facts = keys_to(fact_listens(listens), CHECKED["EventFact"], "ts").unionByName(
        keys_to(sessions, CHECKED["SessionFact"], "ts"))
    members = keys_to(with_time(listens), ["SongDim", "UserDim"]).unionByName(
        keys_to(with_time(page_views), ["LocationDim", "DateDim", "DateTimeDim", "EventDim"])).unionByName(
        keys_to(identified_events(with_time(page_views)), ["EventSessionBridge", "SessionDim"]))
    both = facts.withColumn("rows", F.lit(1)).unionByName(
        members.withColumns({"ts": F.lit(None).cast("long"), "rows": F.lit(0)}))
    keys = both.groupBy("dimension", "key").agg(
        F.sum("rows").alias("rows"), F.min("rows").alias("lacking"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    lacking = F.col("lacking") == 1
    # A dimension without any fact rows is reported, too.
    every = listens.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(name) for name in FACT_OF])).alias("dimension"), F.lit(0).cast("long").alias("rows"),
        F.lit(0).alias("lacking"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    fact = F.create_map(*[F.lit(text) for pair in FACT_OF.items() for text in pair])[F.col("dimension")]
    return keys.drop("key").unionByName(every).groupBy("dimension").agg(
        F.sum("rows").alias("fact_rows"), F.sum(F.when(lacking, F.col("rows")).otherwise(0)).alias("orphans"),
        F.min(F.when(lacking, F.col("first"))).alias("first_ts"), F.max(F.when(lacking, F.col("last"))).alias("last_ts"),
    ).select(fact.alias("fact"), "dimension", "fact_rows", "orphans", "first_ts", "last_ts")
