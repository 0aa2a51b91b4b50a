"""Profiling helpers and approximate dashboards against exact brute force."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from encore.jobs import dashboard_jobs, profile_jobs
from encore.operators.ranking import global_row_number
from encore.plans import dashboards as D
from encore.plans import star
from encore.plans.listening import numbered_artists, similar_artists


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 37).alias("a"), (F.col("id") * 7919 % 5000).alias("b"))
    ranked = global_row_number(df.repartition(5), [F.col("a").desc(), "b"]).collect()
    want = sorted(((r.a, r.b) for r in ranked), key=lambda x: (-x[0], x[1]))
    got = [(r.a, r.b) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert got == want and sorted(r["rank"] for r in ranked) == list(range(1, 5001))


def test_approx_daily_active_users_within_tolerance(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    pv = spark.read.parquet(os.path.join(base, "page_view_events.parquet"))
    exact = {r.day: r.n for r in pv.filter("ts IS NOT NULL AND userId IS NOT NULL").groupBy(
        F.to_date(F.timestamp_millis("ts")).alias("day")).agg(F.count_distinct("userId").alias("n")).collect()}
    got = {r.day: r.active_users for r in dashboard_jobs.approx_daily_active_users_job(spark, base).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert (got[day] == n) if n < 100 else abs(got[day] - n) <= 0.05 * n


def test_session_quantiles_within_rank_tolerance(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    facts = star.fact_listens(spark.read.parquet(os.path.join(base, "listen_events.parquet")))
    got = {r.level: r for r in D.approx_session_duration_quantiles(facts).collect()}
    sessions = D.session_listening(facts).join(
        facts.groupBy("userId", "sessionId").agg(
            F.min(F.struct("ts", "itemInSession", "level")).alias("f")).select(
            "userId", "sessionId", F.col("f.level").alias("level")), ["userId", "sessionId"])
    per_level = {}
    for r in sessions.collect():
        per_level.setdefault(r.level, []).append(r.session_duration)
    for level, values in per_level.items():
        values.sort()
        n = len(values)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[level][name]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (level, name)


def test_sample_is_seeded_and_sized(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    a = profile_jobs.sample_events_job(spark, base, n=50, seed=5).collect()
    b = profile_jobs.sample_events_job(spark, base, n=50, seed=5).collect()
    c = profile_jobs.sample_events_job(spark, base, n=50, seed=6).collect()
    assert len(a) == 50 and sorted(map(repr, a)) == sorted(map(repr, b)) != sorted(map(repr, c))
    everything = profile_jobs.sample_events_job(spark, base, n=10 ** 9, seed=5)
    listens = spark.read.parquet(os.path.join(base, "listen_events.parquet"))
    assert everything.count() == listens.count()


def test_artists_are_compared_by_numbers_in_the_order_of_their_names(spark):
    # Made-up listeners: four of "b", "é" and "Z", two of "a".
    heard = spark.createDataFrame([(user, artist) for artist, users in {"b": 4, "é": 4, "Z": 4, "a": 2}.items()
                                   for user in range(users)], "userId long, artist string")
    artists = numbered_artists(heard, least_fans=3)
    assert [(r.artist, r.fans) for r in artists.orderBy("number").collect()] == [("Z", 4), ("b", 4), ("é", 4)]
    likes = heard.join(artists, "artist").selectExpr("userId", "number AS artist")
    similar = similar_artists(likes, artists, best=1)
    # No names in the many pairs; all are equally similar, so the smaller name is first.
    assert dict(similar.dtypes) == {"artist": "bigint", "other": "bigint"}
    names = {r.number: r.artist for r in artists.collect()}
    assert {names[r.artist]: names[r.other] for r in similar.collect()} == {"Z": "b", "b": "Z", "é": "Z"}
