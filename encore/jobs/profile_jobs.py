"""Profiling and data-check jobs over the event streams and stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..plans import profiling as P
from .common import listens, load, page_views
from .listen_jobs import LISTEN_COLS, PAGE_VIEW_COLS

STREAMS = ("page_view_events", "listen_events", "auth_events", "status_change_events")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_cardinality_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct event keys against total rows in page views and listens."""
    return _union([P.key_cardinality(load(spark, base, t), t)
                   for t in ("page_view_events", "listen_events")])


def _cardinality_sql(t: str, cols: str) -> str:
    return f"""SELECT '{t}' AS table_name, count(*) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT sessionId, itemInSession FROM {t})) AS distinct_keys,
  (SELECT count(*) FROM (SELECT DISTINCT userId, sessionId, itemInSession FROM {t})) AS distinct_user_keys,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t})) AS repeated_rows
FROM {t}"""


KEY_CARDINALITY_SQL = (_cardinality_sql("page_view_events", PAGE_VIEW_COLS) + "\nUNION ALL\n"
                       + _cardinality_sql("listen_events", LISTEN_COLS))


def users_per_session_job(spark: SparkSession, base: str) -> DataFrame:
    """Users per session in page views, to check one user per session."""
    return P.users_per_session(page_views(spark, base))


USERS_PER_SESSION_SQL = """
SELECT sessionId, count(DISTINCT userId) AS users,
       coalesce(list_sort(list(DISTINCT userId) FILTER (WHERE userId IS NOT NULL)), []::BIGINT[]) AS user_ids,
       CAST(bool_or(userId IS NULL) AS INTEGER) AS has_anonymous,
       CASE WHEN count(DISTINCT userId) = 1 THEN 1 ELSE 0 END AS single_user
FROM page_view_events WHERE sessionId IS NOT NULL GROUP BY sessionId
"""


def non_null_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Non-null count of every page-view column per session."""
    return P.non_null_counts(page_views(spark, base))


NON_NULL_COUNTS_SQL = "SELECT sessionId, count(*) AS rows, " + ", ".join(
    f"count({c.strip()}) AS n_{c.strip()}" for c in PAGE_VIEW_COLS.split(",")
    if c.strip() != "sessionId") + " FROM page_view_events WHERE sessionId IS NOT NULL GROUP BY sessionId"


def gender_share_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of listen rows per gender; null gender counts only in the total."""
    return P.value_share(listens(spark, base), "gender").select("gender", "rows", "share")


GENDER_SHARE_SQL = """
SELECT gender, count(*) AS rows, count(*) / (SELECT count(*) FROM listen_events)::DOUBLE AS share
FROM listen_events WHERE gender IS NOT NULL GROUP BY gender
"""


def events_per_session_job(spark: SparkSession, base: str) -> DataFrame:
    """Page views per (user, session), ranked largest first."""
    return P.events_per_session(page_views(spark, base)).select("userId", "sessionId", "events", "rank")


EVENTS_PER_SESSION_SQL = """
SELECT userId, sessionId, count(*) AS events,
       row_number() OVER (ORDER BY count(*) DESC, userId, sessionId) AS rank
FROM page_view_events WHERE userId IS NOT NULL AND sessionId IS NOT NULL GROUP BY userId, sessionId
"""


def sessions_per_user_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sessions and events per known user."""
    return P.sessions_per_user(page_views(spark, base))


SESSIONS_PER_USER_SQL = """
SELECT userId, count(DISTINCT sessionId) AS sessions, count(*) AS events
FROM page_view_events WHERE userId IS NOT NULL GROUP BY userId
"""


def session_items_job(spark: SparkSession, base: str) -> DataFrame:
    """Item numbers of each (user, session), with the largest and the gaps."""
    return P.session_items(page_views(spark, base))


SESSION_ITEMS_SQL = """
SELECT userId, sessionId, list_sort(list(itemInSession)) AS items, max(itemInSession) AS max_item,
       greatest(max(itemInSession) + 1 - count(DISTINCT itemInSession) FILTER (WHERE itemInSession >= 0), 0) AS gaps
FROM page_view_events
WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL
GROUP BY userId, sessionId
"""


def distinct_users_per_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct users, sessions and pairs in each of the four event streams."""
    return _union([P.distinct_counts(load(spark, base, t), t) for t in STREAMS])


DISTINCT_USERS_PER_STREAM_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name,
  (SELECT count(*) FROM (SELECT DISTINCT userId FROM {t})) AS users,
  (SELECT count(*) FROM (SELECT DISTINCT sessionId FROM {t})) AS sessions,
  (SELECT count(*) FROM (SELECT DISTINCT userId, sessionId FROM {t})) AS user_sessions,
  (SELECT count(*) FROM {t}) AS rows""" for t in STREAMS)


def user_activity_span_job(spark: SparkSession, base: str) -> DataFrame:
    """Per user: first and last listen, earliest registration, span in days."""
    return P.user_activity_span(listens(spark, base))


USER_ACTIVITY_SPAN_SQL = """
SELECT userId, min(ts) AS first_ts, max(ts) AS last_ts, min(registration) AS registration,
       (max(ts) - min(ts)) / 86400000.0::DOUBLE AS span_days
FROM listen_events WHERE userId IS NOT NULL GROUP BY userId
"""

DOMAIN_COLUMNS = ("page", "method", "auth", "level", "status")


def domain_values_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values of the categorical page-view columns with row counts."""
    return P.domain_values(page_views(spark, base), DOMAIN_COLUMNS)


DOMAIN_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM page_view_events GROUP BY {c}" for c in DOMAIN_COLUMNS)

KEY_COLUMNS = {
    "page_view_events": ("ts", "sessionId", "itemInSession", "userId"),
    "listen_events": ("ts", "sessionId", "itemInSession", "userId"),
    "user_dim_store": ("userId",),
    "session_fact_store": ("userId", "sessionId"),
    "event_fact_store": ("sessionId", "itemInSession"),
}


def key_null_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Null values in each key column of the event streams and stored tables."""
    return _union([P.null_counts(load(spark, base, t), t, cols) for t, cols in KEY_COLUMNS.items()])


KEY_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 1 ELSE 0 END AS ok FROM {t}"
    for t, cols in KEY_COLUMNS.items() for c in cols)

RANGE_NUMERIC = ("ts", "registration", "duration", "itemInSession", "lon", "lat")
RANGE_TEXT = ("artist", "song", "userAgent", "city", "zip")


def column_ranges_job(spark: SparkSession, base: str) -> DataFrame:
    """Min and max of numeric listen columns and of text lengths."""
    return P.column_ranges(listens(spark, base), RANGE_NUMERIC, RANGE_TEXT)


COLUMN_RANGES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value "
     f"FROM listen_events" for c in RANGE_NUMERIC]
    + [f"SELECT '{c}', min(length({c}))::DOUBLE, max(length({c}))::DOUBLE FROM listen_events"
       for c in RANGE_TEXT])


def events_before_registration_job(spark: SparkSession, base: str) -> DataFrame:
    """Listens at or before their user's registration time."""
    return P.events_before_registration(listens(spark, base))


EVENTS_BEFORE_REGISTRATION_SQL = f"""
SELECT {LISTEN_COLS} FROM listen_events
WHERE ts IS NOT NULL AND registration IS NOT NULL AND ts <= registration
"""


def ambiguous_first_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Users whose earliest page-view time holds more than one item-zero event."""
    return P.ambiguous_first_events(page_views(spark, base))


AMBIGUOUS_FIRST_EVENTS_SQL = """
WITH k AS (SELECT * FROM page_view_events WHERE userId IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT userId, min(ts) AS first_ts FROM k GROUP BY userId)
SELECT f.userId, f.first_ts, count(*) AS first_events
FROM f JOIN k ON k.userId = f.userId AND k.ts = f.first_ts AND k.itemInSession = 0
GROUP BY f.userId, f.first_ts HAVING count(*) > 1
"""


def anonymous_session_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Known users in sessions that also hold anonymous page views."""
    return P.anonymous_session_users(page_views(spark, base))


ANONYMOUS_SESSION_USERS_SQL = """
WITH a AS (SELECT sessionId, count(*) AS anon_rows FROM page_view_events
           WHERE sessionId IS NOT NULL AND userId IS NULL GROUP BY sessionId),
u AS (SELECT sessionId, userId, count(*) AS user_rows FROM page_view_events
      WHERE sessionId IS NOT NULL AND userId IS NOT NULL GROUP BY sessionId, userId)
SELECT u.sessionId, u.userId, a.anon_rows, u.user_rows, a.anon_rows * u.user_rows AS pair_count
FROM u JOIN a USING (sessionId) WHERE a.anon_rows * u.user_rows <> 1
"""

EVENT_KEY = ("userId", "sessionId", "itemInSession")


def duplicate_event_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """(user, session, item) keys on more than one row of page views or listens."""
    return _union([P.duplicate_keys(load(spark, base, t), t, EVENT_KEY)
                   for t in ("page_view_events", "listen_events")])


DUPLICATE_EVENT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, userId, sessionId, itemInSession, count(*) AS rows FROM {t} "
    f"GROUP BY userId, sessionId, itemInSession HAVING count(*) > 1"
    for t in ("page_view_events", "listen_events"))


def listen_page_view_disagreement_job(spark: SparkSession, base: str) -> DataFrame:
    """Listens whose matching page view records a different time."""
    return P.disagreements(listens(spark, base), page_views(spark, base), EVENT_KEY, "ts",
                           "listen_ts", "page_view_ts")


LISTEN_PAGE_VIEW_DISAGREEMENT_SQL = f"""
WITH l AS (SELECT DISTINCT {LISTEN_COLS} FROM listen_events),
p AS (SELECT DISTINCT {PAGE_VIEW_COLS} FROM page_view_events)
SELECT l.userId, l.sessionId, l.itemInSession, l.ts AS listen_ts, p.ts AS page_view_ts
FROM l JOIN p ON l.userId IS NOT DISTINCT FROM p.userId
  AND l.sessionId IS NOT DISTINCT FROM p.sessionId
  AND l.itemInSession IS NOT DISTINCT FROM p.itemInSession
WHERE l.ts IS DISTINCT FROM p.ts
"""

#: Default size of the most-active-users report.
TOP_USERS = 10


def most_active_users_job(spark: SparkSession, base: str, k: int = TOP_USERS) -> DataFrame:
    """The k known users with most page views."""
    return P.most_active_users(page_views(spark, base), k)


MOST_ACTIVE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, userId) AS INTEGER) AS rank, userId,
       count(*) AS events
FROM page_view_events WHERE userId IS NOT NULL GROUP BY userId
ORDER BY count(*) DESC, userId LIMIT {TOP_USERS}
"""


def earliest_event_per_user_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole row of each user's first page view."""
    return P.earliest_event(page_views(spark, base))


EARLIEST_EVENT_PER_USER_SQL = f"""
SELECT {PAGE_VIEW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession,
     page NULLS FIRST, auth NULLS FIRST, method NULLS FIRST, status NULLS FIRST,
     level NULLS FIRST, city NULLS FIRST, zip NULLS FIRST, state NULLS FIRST,
     userAgent NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST, lastName NULLS FIRST,
     firstName NULLS FIRST, gender NULLS FIRST, registration NULLS FIRST, artist NULLS FIRST,
     song NULLS FIRST, duration NULLS FIRST) AS rn
  FROM page_view_events WHERE userId IS NOT NULL AND ts IS NOT NULL)
WHERE rn = 1
"""

#: Defaults of the sample report.
SAMPLE_SIZE, SAMPLE_SEED = 1000, 42


def sample_events_job(spark: SparkSession, base: str, n: int = SAMPLE_SIZE,
                      seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded uniform sample of n listen rows."""
    return P.sample_rows(listens(spark, base), n, seed)


def users_without_listens_job(spark: SparkSession, base: str) -> DataFrame:
    """Users who viewed pages but never listened; null counts as one user."""
    return P.users_without(page_views(spark, base), listens(spark, base))


USERS_WITHOUT_LISTENS_SQL = """
SELECT userId FROM page_view_events EXCEPT SELECT userId FROM listen_events
"""

#: Default size of the latest-listens preview.
PREVIEW_ROWS = 20


def latest_listens_preview_job(spark: SparkSession, base: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The n most recent listens."""
    return P.latest_rows(listens(spark, base), n)


LATEST_LISTENS_PREVIEW_SQL = f"""
SELECT {LISTEN_COLS} FROM listen_events WHERE ts IS NOT NULL
ORDER BY ts DESC, sessionId DESC, itemInSession DESC, artist, song, duration, auth, level, city,
  zip, state, userAgent, lon, lat, userId, lastName, firstName, gender, registration
LIMIT {PREVIEW_ROWS}
"""
