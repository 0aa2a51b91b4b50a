"""Listening-sequence flags: a hand-worked history, and the bucketed
neighbour window against a brute-force one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.model import LISTEN_EVENTS
from encore.plans import star

T0 = 1609459200000  # 2021-01-01 UTC

# A listening history made up for the test, with flags worked out by hand.
# userId, sessionId, item, ts offset, artist, lat, lon, duration ->
# moving, repeat, first, last, gap, skipped (None: dropped, no duration)
HISTORY = [
    (1, 7, 0, 900, "A", 10.0, 20.0, 200.0, (1, 0, 1, 0, 200, 0)),
    (1, 7, 1, 200100, "A", 10.0, 20.0, 29.9, (0, 1, 0, 0, 30, 1)),
    (1, 7, 2, 230000, "A", 10.0, 21.0, 30.0, (0, 1, 0, 0, 3370, 0)),
    (1, 7, 3, 260000, "C", 50.0, 50.0, None, None),
    (1, 8, 0, 3600000, "B", 11.0, 22.0, 100.0, (1, 0, 0, 1, None, 0)),
    (2, 9, 0, 5000, "B", 11.0, 22.0, 10.0, (1, 0, 1, 1, None, 1)),
]


def _listens(spark, rows):
    data = []
    for user, session, item, off, artist, lat, lon, dur, _ in rows:
        rec = dict.fromkeys(LISTEN_EVENTS.fieldNames())
        rec.update(userId=user, sessionId=session, itemInSession=item, ts=T0 + off, artist=artist,
                   song="s", lat=lat, lon=lon, duration=dur, level="free", city="c",
                   auth="Logged In", firstName="f", lastName="l", registration=0, userAgent="ua")
        data.append(tuple(rec[c] for c in LISTEN_EVENTS.fieldNames()))
    return spark.createDataFrame(data, LISTEN_EVENTS)


def test_hand_worked_history(spark):
    df = _listens(spark, HISTORY)
    # Exact repeats and arrival order must not matter.
    df = df.unionByName(df).orderBy(F.rand(7))
    got = {(r.sessionId, r.itemInSession): (r.is_moving, r.consecutive_no_song, r.is_first_listen_event,
                                            r.is_last_listen_event, r.next_listen_event_time_gap,
                                            r.is_song_skipped)
           for r in star.event_fact(df).collect()}
    want = {(s, i): e for _, s, i, *_rest, e in HISTORY if e is not None}
    assert got == want


def test_fact_is_the_same_when_every_user_is_split(spark, data_dir):
    import os
    base = os.path.join(data_dir, "odd")
    le = spark.read.parquet(os.path.join(base, "listen_events.parquet"))
    whole = star.event_fact(le)
    split = star.event_fact(le, rows_per_bucket=25)
    assert sorted(map(repr, split.collect())) == sorted(map(repr, whole.collect()))
