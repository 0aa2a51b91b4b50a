"""SCD2 refresh and event-time versioning laws.

Session and listen versions below are made up for the tests.
"""

from __future__ import annotations

from encore.model import SESSION_VERSIONS
from encore.operators.versioning import (classify_against_stored, refresh_versions,
                                         superseded_versions, version_by_time)

KEYS = ["userId", "sessionId"]
MEASURES = ["session_start_ts", "session_end_ts", "session_duration", "level"]


def _history(spark, rows):
    return spark.createDataFrame(rows, SESSION_VERSIONS)


def _current(spark, rows):
    return spark.createDataFrame(rows, "userId long, sessionId long, session_start_ts long, "
                                       "session_end_ts long, level string, session_duration double")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_seed_refresh_unchanged_then_changed(spark):
    seed = _history(spark, [(1, 7, None, None, "free", 0.0, 900, None, 1)])
    cur1 = _current(spark, [(1, 7, 900, 230000, "free", 259.9)])
    h1 = refresh_versions(seed, cur1, KEYS, MEASURES, as_of=1000)
    h2 = refresh_versions(h1, cur1, KEYS, MEASURES, as_of=2000)
    assert _sorted(h2) == _sorted(h1)  # unchanged input adds nothing
    cur3 = _current(spark, [(1, 7, 900, 3600000, "free", 359.9)])
    h3 = refresh_versions(h2, cur3, KEYS, MEASURES, as_of=3000)
    spans = [(r.record_valid_from, r.record_valid_to, r.is_record_valid)
             for r in h3.orderBy("record_valid_from").collect()]
    assert spans == [(900, 1000, 0), (1000, 3000, 0), (3000, None, 1)]


def test_two_open_versions_both_close(spark):
    hist = _history(spark, [(1, 7, 1, 2, "free", 1.0, 100, None, 1),
                            (1, 7, 1, 3, "free", 2.0, 200, None, 1),
                            (2, 8, 1, 2, "paid", 5.0, 100, None, 1)])
    cur = _current(spark, [(1, 7, 1, 4, "free", 3.0)])
    out = refresh_versions(hist, cur, KEYS, MEASURES, as_of=500)
    open_rows = out.filter("is_record_valid = 1").collect()
    assert sorted((r.userId, r.record_valid_from) for r in open_rows) == [(1, 500), (2, 100)]
    assert out.filter("userId = 1 AND record_valid_to = 500").count() == 2


def test_superseded_pairs_only_later_versions(spark):
    hist = _history(spark, [(1, 7, 1, 2, "free", 1.0, 100, None, 1),
                            (1, 7, 1, 2, "free", 1.0, 50, 100, 0)])
    inc = _history(spark, [(1, 7, 1, 2, "free", 2.0, 150, None, 1),
                           (1, 7, 1, 2, "free", 2.0, 90, None, 1)])
    rows = superseded_versions(hist, inc, KEYS).collect()
    assert [(r.old_valid_from, r.new_valid_from) for r in rows] == [(100, 150)]


def test_redelivered_listen_versions(spark):
    cols = "userId long, sessionId long, itemInSession long, timestamp long, level string, duration double"
    stored = spark.createDataFrame([(1, 7, 0, 1000, "free", 10.0)], cols)
    incoming = spark.createDataFrame([(1, 7, 0, 2000, "paid", 11.0), (1, 7, 0, 1000, "paid", 99.0),
                                      (2, 8, 0, 500, "free", 1.0)], cols)
    keys, values = ["sessionId", "itemInSession"], ["userId", "level", "duration"]
    once = version_by_time(stored, incoming, keys, "timestamp", values)
    got = sorted((r.sessionId, r.timestamp, r.level, r.record_valid_to, r.is_record_valid)
                 for r in once.collect())
    assert got == [(7, 1000, "free", 2000, 0), (7, 2000, "paid", None, 1), (8, 500, "free", None, 1)]
    again = version_by_time(once.select(*cols.replace(" long", "").replace(" string", "")
                                        .replace(" double", "").split(", ")), incoming, keys,
                            "timestamp", values)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_classify_new_changed_unchanged(spark):
    inc = spark.createDataFrame([(7, 0, 1000), (7, 1, 5), (9, 0, 1)],
                                "sessionId long, itemInSession long, ts long")
    stored = spark.createDataFrame([(7, 0, 1000, 1), (7, 0, 900, 1), (7, 1, 4, 1), (9, 0, 1, 0)],
                                   "sessionId long, itemInSession long, timestamp long, is_record_valid int")
    got = {(r.sessionId, r.itemInSession): (r.status, r.stored_timestamp) for r in
           classify_against_stored(inc, stored, ["sessionId", "itemInSession"], "ts", "timestamp").collect()}
    assert got == {(7, 0): ("unchanged", 1000), (7, 1): ("changed", 4), (9, 0): ("new", None)}


def test_refresh_before_an_open_version_fails(spark):
    import pytest
    hist = _history(spark, [(1, 7, 1, 2, "free", 1.0, 5000, None, 1)])
    cur = _current(spark, [(1, 7, 1, 3, "free", 2.0)])
    assert len(refresh_versions(hist, cur, KEYS, MEASURES, as_of=6000).collect()) == 2
    with pytest.raises(Exception, match="not after an open version"):
        refresh_versions(hist, cur, KEYS, MEASURES, as_of=4000).collect()
