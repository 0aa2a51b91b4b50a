"""Streaming loaders equal the batch builds, whatever the micro-batch split,
and restarts from the checkpoint add nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore.model import LISTEN_EVENTS, PAGE_VIEW_EVENTS
from encore.plans import star
from encore.streaming import pipeline as P
from encore.streaming.loaders import event_fact_load


def _as_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, each holding a shuffled slice of rows."""
    (df.withColumn("_part", (F.rand(11) * parts).cast("int")).repartition(parts, "_part")
       .drop("_part").write.parquet(folder))
    return folder


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_stream_dimensions_equal_batch(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    pv = spark.read.parquet(os.path.join(base, "page_view_events.parquet")).select(*PAGE_VIEW_EVENTS.fieldNames())
    src = _as_files(pv, str(tmp_path / "pv"), 3)
    got = P.stream_location_dim(spark, src, str(tmp_path / "loc"))
    assert _rows(got) == _rows(star.location_dim(pv))
    work = str(tmp_path / "bridge")
    first = P.stream_bridge(spark, src, work)
    again = P.stream_bridge(spark, src, work)  # restart: nothing new to read
    assert _rows(again) == _rows(first) == _rows(star.event_session_bridge(pv))


def test_stream_event_fact_spans_batches(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    le = spark.read.parquet(os.path.join(base, "listen_events.parquet")).select(*LISTEN_EVENTS.fieldNames())
    src = _as_files(le, str(tmp_path / "le"), 3)
    got = P.stream_event_fact(spark, src, str(tmp_path / "fact"))
    assert _rows(got.select(*sorted(got.columns))) == _rows(
        star.event_fact(le).select(*sorted(got.columns)))


def test_stream_first_seen_equals_user_dim(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    le = spark.read.parquet(os.path.join(base, "listen_events.parquet")).select(*LISTEN_EVENTS.fieldNames())
    src = _as_files(le, str(tmp_path / "le"), 3)
    got = P.stream_user_first_seen(spark, src, str(tmp_path / "users"))
    assert _rows(got) == _rows(star.user_dim(le))


def test_files_per_batch_sets_the_batches(spark, tmp_path):
    columns = {"ts": "id * 1000", "sessionId": "id % 7", "itemInSession": "id", "userId": "id % 3"}
    pv = spark.range(60).selectExpr(*[f"CAST({columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
                                      for f in PAGE_VIEW_EVENTS.fields])
    src = str(tmp_path / "pv")
    pv.repartition(6).write.parquet(src)
    batches = []
    got = P.stream_bridge(spark, src, str(tmp_path / "bridge"), on_written=batches.append, files_per_batch=3)
    assert batches == [0, 1]
    assert _rows(got) == _rows(star.event_session_bridge(pv))
