"""Warehouse loads: bootstrap, idempotent batches, key invariants, and the
small column operators."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore.jobs.common import listens, page_views
from encore.model import LISTEN_EVENTS, STAR, STAR_TABLES, TOPIC_MESSAGES, USER_DIM
from encore.operators.columns import conform, find_events, normalize_extract, snake_case
from encore.plans import star
from encore.sources.warehouse import Warehouse
from encore.streaming import loaders as L


def test_create_tables_leaves_existing_tables_alone(spark, tmp_path):
    song = spark.createDataFrame([("a", "s", 1)], STAR["SongDim"].schema)
    Warehouse(spark, str(tmp_path)).load("test", 0, lambda state: {"SongDim": lambda: song})
    again = Warehouse(spark, str(tmp_path))
    assert again.read("SongDim").count() == 1
    for spec in STAR_TABLES:
        assert again.read(spec.name).schema == spec.schema


def test_replayed_batch_writes_once(spark, data_dir, tmp_path):
    pv = page_views(spark, os.path.join(data_dir, "odd"))
    tables = Warehouse(spark, str(tmp_path))
    load = L.dimension_load(tables, {"EventSessionBridge": star.event_session_bridge}, "w")
    load(pv, 0)
    once = sorted(map(tuple, tables.read("EventSessionBridge").collect()))
    load(pv, 0)                                    # the same batch again, after a crash
    assert sorted(map(tuple, tables.read("EventSessionBridge").collect())) == once
    load(pv, 1)                                    # a new batch with the same rows adds nothing
    assert sorted(map(tuple, tables.read("EventSessionBridge").collect())) == once
    assert len(once) == star.event_session_bridge(pv).count()


def test_conform_and_normalize(spark):
    df = spark.createDataFrame([(1, "7", "x")], "uid long, registration_ts string, extra string")
    out = conform(df, USER_DIM, renames={"uid": "userId"})
    assert out.schema == USER_DIM and out.first().registration_ts == 7
    assert snake_case("itemInSession") == "item_in_session" and snake_case("userId") == "user_id"
    le = spark.createDataFrame([tuple([None] * 3 + [1609459200123] + [None] * 15)], LISTEN_EVENTS)
    norm = normalize_extract(le)
    assert "timestamp" in norm.columns and "user_agent" not in norm.columns and "zip" not in norm.columns
    assert norm.first().timestamp.microsecond == 123000


def test_find_events_runs_many_lookups_at_once(spark, data_dir):
    pv = page_views(spark, os.path.join(data_dir, "sf0.001"))
    some = pv.filter("artist IS NOT NULL AND userId IS NOT NULL").select("userId", "artist").distinct()
    lookups = some.withColumns({"from_ts": F.lit(0).cast("long"), "to_ts": F.lit(2 ** 62)})
    got = find_events(pv, lookups).count()
    assert got == pv.filter("artist IS NOT NULL AND userId IS NOT NULL AND ts IS NOT NULL").count()
    nulls = spark.createDataFrame([(None, None, 0, 2 ** 62)], "userId long, artist string, from_ts long, to_ts long")
    assert find_events(pv, nulls).count() == 0
