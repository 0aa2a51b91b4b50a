"""Most frequent value: ties to the smallest, nulls ignored."""

from __future__ import annotations


def test_session_rollup_mode_ties(spark):
    from encore.plans.star import roll_up_sessions
    # Listens made up for the test: levels tie 2-2, places 3-1 with a null part.
    rows = [(1, 7, 100 + i, 10.0, lvl, "c", z, "s", 1.0, 2.0)
            for i, (lvl, z) in enumerate([("paid", None), ("free", None), ("paid", None), ("free", "9")])]
    df = spark.createDataFrame(rows, "userId long, sessionId long, ts long, duration double, level string, "
                                     "city string, zip string, state string, lon double, lat double")
    r = roll_up_sessions(df).first()
    assert (r.level, r.zip, r.listens, r.session_duration) == ("free", None, 4, 40.0)
