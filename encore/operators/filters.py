"""Row filters of the load path.  Each is a single predicate that Catalyst
pushes into the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Events that carry an event time; loads skip the others."""
    return df.filter(F.col(ts).isNotNull())


def timed_listens(df: DataFrame) -> DataFrame:
    """Listens that carry a duration."""
    return df.filter(F.col("duration").isNotNull())


def identified_events(df: DataFrame) -> DataFrame:
    """Events made by a known user (anonymous and guest requests dropped)."""
    return df.filter(F.col("userId").isNotNull())


def current_rows(df: DataFrame) -> DataFrame:
    """Open versions of a versioned table."""
    return df.filter(F.col("is_record_valid") == 1)
