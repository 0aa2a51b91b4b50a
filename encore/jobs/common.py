"""Shared input access for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import model
from ..sources.tables import read_table

#: Input tables and their declared schemas.
INPUTS = {
    "page_view_events": model.PAGE_VIEW_EVENTS,
    "listen_events": model.LISTEN_EVENTS,
    "auth_events": model.AUTH_EVENTS,
    "status_change_events": model.STATUS_CHANGE_EVENTS,
    "topic_messages": model.TOPIC_MESSAGES,
    "user_dim_store": model.USER_DIM,
    "session_fact_store": model.SESSION_VERSIONS,
    "event_fact_store": model.LISTEN_VERSIONS,
    "event_arrivals": model.EVENT_ARRIVALS,
}


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base``, projected to its declared columns."""
    df = read_table(spark, base, name)
    declared = INPUTS.get(name)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def page_views(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "page_view_events")


def listens(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "listen_events")
