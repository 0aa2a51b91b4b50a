"""Late rows, several writers, restarts and failed loads in a running warehouse."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from encore.jobs.common import listens, page_views
from encore.model import LISTEN_EVENTS, PAGE_VIEW_EVENTS, TOPIC_MESSAGES
from encore.plans import star
from encore.plans.profiling import sample_rows
from encore.sources.archive import archive_topics, archived_rows, write_topic_archive
from encore.sources.warehouse import Warehouse
from encore.streaming import loaders as L
from encore.streaming import pipeline as P


def rows(df):
    return sorted(map(repr, df.collect()))


def test_late_rows_stay_and_repeats_go(spark, tmp_path):
    hour = 3_600_000
    names = PAGE_VIEW_EVENTS.fieldNames()

    def view(ts, item):
        return tuple({"ts": ts, "sessionId": 1, "itemInSession": item}.get(name) for name in names)

    tables = Warehouse(spark, str(tmp_path), [L.DISTINCT_VIEWS])
    load = L.distinct_load(tables, "views")
    load(spark.createDataFrame([view(50 * hour, 5), view(50 * hour, 5), view(51 * hour, 6)], PAGE_VIEW_EVENTS), 0)
    late = spark.createDataFrame([view(20 * hour, 1), view(50 * hour, 5), view(None, 2)], PAGE_VIEW_EVENTS)
    load(late, 1)
    load(late, 1)  # the same batch again, as after a stop before its commit
    load(late, 2)
    assert sorted(r.itemInSession for r in tables.read("PageViews").collect()) == [1, 2, 5, 6]


def test_repeats_are_found_across_the_files_of_a_week(spark, tmp_path):
    day = 86_400_000
    values = {"ts": f"id * {day}", "sessionId": "1", "itemInSession": "id", "artist": "IF(id % 2 = 0, 'a', NULL)",
              "song": "IF(id % 2 = 0, NULL, 'a')"}
    views = spark.range(14).selectExpr(*[f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
                                         for f in PAGE_VIEW_EVENTS.fields])
    # The same text in another column is another row.
    moved = views.withColumns({"artist": views.song, "song": views.artist})
    tables = Warehouse(spark, str(tmp_path), [L.DISTINCT_VIEWS])
    load = L.distinct_load(tables, "views")
    load(views, 0)
    assert len({path.split("cell=")[1].split("/")[0] for path in tables.read("PageViews").inputFiles()}) == 2
    load(views.union(moved).union(moved), 1)
    assert rows(tables.read("PageViews")) == rows(views.union(moved))


def test_backfill_then_stream_equals_one_build(spark, data_dir, tmp_path):
    events = listens(spark, os.path.join(data_dir, "odd"))
    early, late = events.where("ts < 1622505600000"), events.where("ts >= 1622505600000 OR ts IS NULL")
    tables = Warehouse(spark, str(tmp_path))
    L.event_fact_load(tables, "backfill")(late, 7)
    L.event_fact_load(tables, "stream")(early, 0)
    found = tables.current("EventFact")
    assert rows(found) == rows(star.event_fact(events).select(*found.columns))


def test_sample_does_not_depend_on_partitions(spark, data_dir):
    events = listens(spark, os.path.join(data_dir, "odd"))
    one, other = sample_rows(events, 300, 7), sample_rows(events.repartition(9), 300, 7)
    assert one.count() == 300 and rows(one) == rows(other) != rows(sample_rows(events, 300, 8))


def test_archive_batch_replayed_after_a_stop(spark, data_dir, tmp_path):
    sent = spark.read.parquet(os.path.join(data_dir, "sf0.001", "topic_messages.parquet"))
    for _ in range(2):
        write_topic_archive(sent, str(tmp_path), 0)
    assert rows(archived_rows(spark, str(tmp_path))) == rows(archive_topics(sent, str(tmp_path / "once")))


def test_pipeline_outlives_other_queries(spark, tmp_path):
    def start(name, **trigger):
        return (spark.readStream.format("rate").load().writeStream.format("noop").queryName(name)
                .option("checkpointLocation", str(tmp_path / name)).trigger(**trigger).start())

    start("ended", availableNow=True).awaitTermination()
    running = start("running", processingTime="1 second")
    stopped = []

    def stop():
        stopped.append(running.isActive)
        running.stop()

    from threading import Timer
    Timer(4, stop).start()
    P.await_pipeline(spark, [running])
    assert stopped == [True]


def listen(user, ts, item, session=1, artist="a", lat=1.0):
    known = {"userId": user, "ts": ts, "itemInSession": item, "sessionId": session, "artist": artist, "lat": lat,
             "lon": 1.0, "duration": 40.0}
    return tuple(known.get(name) for name in LISTEN_EVENTS.fieldNames())


def test_fact_rows_are_written_only_where_they_change(spark, tmp_path):
    day = 86_400_000
    tables = Warehouse(spark, str(tmp_path))
    load = L.event_fact_load(tables, "listens")
    batches = [
        ([listen(1, day * at, at) for at in range(1, 400, 20)], 20),  # a listen every 20 days
        ([listen(1, day * 150, 900)], 2),                             # a new one changes the gap before it
        ([listen(1, day * 150, 900), listen(2, day, 5, session=2)], 1),   # a repeat changes nothing
        ([listen(2, day * 149, 900)], 3),      # an earlier copy moves to another user: both users' gaps change
    ]
    every = []
    for number, (rows_, written) in enumerate(batches):
        before = tables.state()
        load(spark.createDataFrame(rows_, LISTEN_EVENTS), number)
        assert tables.read("EventFact", since=before.version).count() == written
        every += rows_
    fact = tables.current("EventFact")
    assert rows(fact) == rows(star.event_fact(spark.createDataFrame(every, LISTEN_EVENTS)).select(*fact.columns))


def test_compaction_with_failures_and_loads_in_between(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path))
    load = L.dimension_load(tables, {"SongDim": star.song_dim}, "songs")
    for number in range(3):
        load(spark.createDataFrame([listen(1, 5, 1, artist=f"a{number}")], LISTEN_EVENTS), number)
    before = tables.state()
    stored = rows(tables.read("SongDim"))
    with pytest.raises(Exception):
        tables.compact("SongDim", rows=tables.read("SongDim").withColumn("artist", F.raise_error(F.lit("stopped"))))
    assert rows(tables.read("SongDim")) == stored
    load(spark.createDataFrame([listen(1, 5, 1, artist="late")], LISTEN_EVENTS), 3)
    assert tables.compact("SongDim", before)[1] == 1   # what came since is left alone
    assert len(rows(tables.read("SongDim"))) == 4
    load(spark.createDataFrame([listen(1, 5, 1, artist="a1")], LISTEN_EVENTS), 4)
    assert tables.compact("SongDim")[1] == 1 and len(rows(tables.read("SongDim"))) == 4
