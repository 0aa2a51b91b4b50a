"""The commands in order from nothing, and stores that a repeated run leaves as they are."""

from __future__ import annotations

import os

from encore.__main__ import main
from encore.jobs.common import listens, load, page_views
from encore.jobs.listen_jobs import add_listen_versions
from encore.model import LISTEN_VERSION_STORE, PAGE_VIEW_EVENTS, STAR_TABLES
from encore.plans import star
from encore.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(repr, df.collect()))


def test_three_jobs_in_order_and_again(spark, data_dir, tmp_path):
    base, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "warehouse")
    folders = [str(tmp_path / name) for name in ("views", "listens")]
    page_views(spark, base).write.parquet(folders[0])
    listens(spark, base).write.parquet(folders[1])
    seen = []
    for _ in range(2):
        main(["create", root])
        main(["stream", *folders, root, str(tmp_path / "checkpoints"), "--once"])
        main(["refresh", root, "--as-of", "1641081600000"])
        tables = Warehouse(spark, root)
        seen.append({spec.name: tables.read(spec.name).count() for spec in STAR_TABLES})
    assert seen[0] == seen[1] and seen[0]["EventFact"] >= star.event_fact(listens(spark, base)).count()
    fact = rows(tables.current("EventFact"))
    main(["compact", root])
    assert rows(tables.current("EventFact")) == fact
    opened = tables.current("SessionFact").filter("is_record_valid = 1 AND session_start_ts IS NOT NULL")
    assert opened.count() > 0
    for key, dimension, column in (("SessionSK", "SessionDim", "SessionSK"), ("DateSK", "DateDim", "DateSK"),
                                   ("primary_s_location", "LocationDim", "LocationSK")):
        members = tables.read(dimension).select(column).withColumnRenamed(column, key)
        assert opened.join(members, key, "left_anti").count() == 0, dimension


def test_listen_versions_are_added_once(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    tables = Warehouse(spark, str(tmp_path), [LISTEN_VERSION_STORE])
    stored = load(spark, base, "event_fact_store")
    add_listen_versions(tables, stored, 0)
    before = tables.state()
    add_listen_versions(tables, stored, 1)
    assert tables.read("ListenVersions", since=before.version).count() == 0
    later = stored.limit(40).selectExpr("userId", "sessionId", "itemInSession", "timestamp + 10 timestamp", "level", "duration")
    before = tables.state()
    add_listen_versions(tables, later, 2)
    assert 0 < tables.read("ListenVersions", since=before.version).count() <= 3 * 40
    opened = tables.current("ListenVersions").filter("is_record_valid = 1").groupBy("sessionId", "itemInSession").count()
    assert opened.filter("count <> 1").count() == 0
