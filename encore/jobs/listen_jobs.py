"""Jobs over listens and page views: filters, keys, calendar parts,
sequence features, the listen fact and versioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqltext as q
from ..functions.keys import with_keys
from ..functions.time import calendar_parts, event_time
from ..model import LISTEN_VERSION_STORE, LISTEN_VERSIONS
from ..operators.columns import normalize_extract
from ..operators.filters import current_rows, identified_events, timed_listens, with_time
from ..operators.versioning import classify_against_stored, version_by_time, versions_as_of
from ..plans import star
from ..plans.refresh import refresh_session_fact
from ..session import scratch_path
from ..sources.warehouse import State, Warehouse
from .common import listens, load, page_views
from .star_jobs import FACT_LISTENS

LISTEN_COLS = ("artist, song, duration, ts, sessionId, auth, level, itemInSession, city, zip, "
               "state, userAgent, lon, lat, userId, lastName, firstName, gender, registration")
PAGE_VIEW_COLS = ("ts, sessionId, page, auth, method, status, level, itemInSession, city, zip, "
                  "state, userAgent, lon, lat, userId, lastName, firstName, gender, registration, "
                  "artist, song, duration")
SESSION_VERSION_COLS = ("userId, sessionId, session_start_ts, session_end_ts, level, "
                        "session_duration, record_valid_from, record_valid_to, is_record_valid")

#: The default run time of the session refresh (2022-01-02 UTC, epoch ms).
DEFAULT_AS_OF = 1_641_081_600_000


def timed_listens_job(spark: SparkSession, base: str) -> DataFrame:
    """Listens that carry a duration, unchanged, repeats included."""
    return timed_listens(listens(spark, base))


TIMED_LISTENS_SQL = f"SELECT {LISTEN_COLS} FROM listen_events WHERE duration IS NOT NULL"


def identified_page_views_job(spark: SparkSession, base: str) -> DataFrame:
    """Page views made by a known user."""
    return identified_events(page_views(spark, base))


IDENTIFIED_PAGE_VIEWS_SQL = f"SELECT {PAGE_VIEW_COLS} FROM page_view_events WHERE userId IS NOT NULL"


def current_session_versions_job(spark: SparkSession, base: str) -> DataFrame:
    """Open versions of the stored session rows."""
    return current_rows(load(spark, base, "session_fact_store"))


CURRENT_SESSION_VERSIONS_SQL = (
    f"SELECT {SESSION_VERSION_COLS} FROM session_fact_store WHERE is_record_valid = 1")

_LISTEN_KEY_NAMES = ("EventSK", "SongSK", "LocationSK", "DateSK", "DateTimeSK")


def _keyed_listens(spark: SparkSession, base: str, method: str) -> DataFrame:
    rows = with_time(listens(spark, base)).withColumns(calendar_parts("ts"))
    return with_keys(rows, list(_LISTEN_KEY_NAMES), method).select(
        "sessionId", "itemInSession", "ts", *_LISTEN_KEY_NAMES)


def listen_keys_parity_job(spark: SparkSession, base: str) -> DataFrame:
    """32-bit Murmur3 keys of every listen, equal to keys already stored in a warehouse."""
    return _keyed_listens(spark, base, "murmur")


def listen_md5_keys_job(spark: SparkSession, base: str) -> DataFrame:
    """Hexadecimal MD5 keys of every listen, as the older warehouse model stored them."""
    return _keyed_listens(spark, base, "md5")


def _md5_sql() -> str:
    cal = q.calendar_parts("ts")
    return f"""
SELECT sessionId, itemInSession, ts,
  {q.md5_key('sessionId', 'itemInSession')} AS EventSK,
  {q.md5_key('song', 'artist')} AS SongSK,
  {q.md5_key('city', 'zip', 'state', 'lon', 'lat')} AS LocationSK,
  {q.md5_key(cal['year'], cal['month'], cal['day'])} AS DateSK,
  {q.md5_key(*cal.values())} AS DateTimeSK
FROM listen_events WHERE ts IS NOT NULL
"""


LISTEN_MD5_KEYS_SQL = _md5_sql()


def listen_calendar_parts_job(spark: SparkSession, base: str) -> DataFrame:
    """Event time at whole seconds and UTC calendar parts of every listen."""
    rows = with_time(listens(spark, base))
    return rows.select("sessionId", "itemInSession", "ts", event_time("ts").alias("event_time"),
                       *[c.alias(n) for n, c in calendar_parts("ts").items()])


def _calendar_sql() -> str:
    cal = q.calendar_parts("ts")
    return (f"SELECT sessionId, itemInSession, ts, {q.event_time('ts')} AS event_time, "
            + ", ".join(f"{v} AS {k}" for k, v in cal.items())
            + " FROM listen_events WHERE ts IS NOT NULL")


LISTEN_CALENDAR_PARTS_SQL = _calendar_sql()


def normalize_extract_job(spark: SparkSession, base: str) -> DataFrame:
    """Listen extract with snake_case names and timestamps, location details dropped."""
    return normalize_extract(listens(spark, base))


NORMALIZE_EXTRACT_SQL = """
SELECT artist, song, duration, make_timestamp(ts * 1000) AS timestamp, sessionId AS session_id,
       auth, level, itemInSession AS item_in_session, city, state, userId AS user_id,
       lastName AS last_name, firstName AS first_name, gender,
       make_timestamp(registration * 1000) AS registration
FROM listen_events
"""


def listen_sequence_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-listen behaviour flags over each user's whole history."""
    flags = star.sequence_flags(star.fact_listens(listens(spark, base)))
    return flags.select("userId", "sessionId", "itemInSession", "ts", "is_moving",
                        "consecutive_no_song", "is_first_listen_event", "is_last_listen_event",
                        "next_listen_event_time_gap", "is_song_skipped")


SEQUENCE_FLAGS = f"""
SELECT *,
  CASE WHEN prev_lat = lat OR prev_lon = lon THEN 0 ELSE 1 END AS is_moving,
  CASE WHEN prev_artist = artist THEN 1 ELSE 0 END AS consecutive_no_song,
  CASE WHEN prev_ts IS NULL THEN 1 ELSE 0 END AS is_first_listen_event,
  CASE WHEN next_ts IS NULL THEN 1 ELSE 0 END AS is_last_listen_event,
  CAST(next_ts // 1000 - ts // 1000 AS INTEGER) AS next_listen_event_time_gap,
  CASE WHEN duration < 30 THEN 1 ELSE 0 END AS is_song_skipped
FROM (SELECT *,
        lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
        lag(artist) OVER w AS prev_artist, lag(ts) OVER w AS prev_ts, lead(ts) OVER w AS next_ts
      FROM ({FACT_LISTENS})
      WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession))
"""

LISTEN_SEQUENCE_FEATURES_SQL = f"""
SELECT userId, sessionId, itemInSession, ts, is_moving, consecutive_no_song,
       is_first_listen_event, is_last_listen_event, next_listen_event_time_gap, is_song_skipped
FROM ({SEQUENCE_FLAGS})
"""


def event_fact_load_job(spark: SparkSession, base: str) -> DataFrame:
    """The listen fact: keys, sequence flags, skip flag and an open version per listen."""
    return star.event_fact(listens(spark, base))


def _event_fact_sql() -> str:
    cal = q.calendar_parts("ts")
    return f"""
SELECT sessionId, itemInSession, userId,
  {q.open_key('sessionId', 'itemInSession')} AS EventSK,
  {q.open_key(*cal.values())} AS DateTimeSK,
  {q.open_key(cal['year'], cal['month'], cal['day'])} AS DateSK,
  {q.open_key('city', 'zip', 'state', 'lon', 'lat', doubles=('lon', 'lat'))} AS LocationSK,
  {q.open_key('song', 'artist')} AS SongSK,
  ts AS timestamp, level, duration, is_moving, consecutive_no_song, is_first_listen_event,
  is_last_listen_event, is_song_skipped, next_listen_event_time_gap,
  ts AS record_valid_from, CAST(NULL AS BIGINT) AS record_valid_to, 1 AS is_record_valid
FROM ({SEQUENCE_FLAGS})
"""


EVENT_FACT_LOAD_SQL = _event_fact_sql()


def match_existing_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Incoming timed listens labelled new, changed or unchanged against stored open versions."""
    incoming = (timed_listens(with_time(listens(spark, base)))
                .select("sessionId", "itemInSession", "ts").distinct())
    stored = load(spark, base, "event_fact_store")
    out = classify_against_stored(incoming, stored, ["sessionId", "itemInSession"],
                                  "ts", "timestamp")
    return out.select("sessionId", "itemInSession", "ts", "status", "stored_timestamp")


MATCH_EXISTING_EVENTS_SQL = """
WITH inc AS (SELECT DISTINCT sessionId, itemInSession, ts FROM listen_events
             WHERE ts IS NOT NULL AND duration IS NOT NULL),
st AS (SELECT sessionId, itemInSession, timestamp FROM event_fact_store WHERE is_record_valid = 1)
SELECT i.sessionId, i.itemInSession, i.ts,
  CASE WHEN max(s.timestamp) IS NULL THEN 'new'
       WHEN bool_or(s.timestamp = i.ts) THEN 'unchanged' ELSE 'changed' END AS status,
  max(s.timestamp) AS stored_timestamp
FROM inc i LEFT JOIN st s ON s.sessionId = i.sessionId AND s.itemInSession = i.itemInSession
GROUP BY i.sessionId, i.itemInSession, i.ts
"""


def session_fact_refresh_job(spark: SparkSession, base: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Whole SessionFact history after one SCD2 refresh at ``as_of``."""
    return refresh_session_fact(load(spark, base, "session_fact_store"), listens(spark, base),
                                page_views(spark, base), as_of)


SESSION_FACT_REFRESH_SQL = f"""
WITH f AS ({FACT_LISTENS}),
m AS (SELECT DISTINCT sessionId, itemInSession, userId FROM page_view_events
      WHERE ts IS NOT NULL AND userId IS NOT NULL),
j AS (SELECT m.userId, f.* EXCLUDE (userId) FROM f JOIN m USING (sessionId, itemInSession)),
r AS (SELECT userId, sessionId, min(ts) AS session_start_ts, max(ts) AS session_end_ts,
             CAST(CAST(sum(CAST(duration AS DECIMAL(38,12))) AS VARCHAR) AS DOUBLE) AS session_duration
      FROM j GROUP BY userId, sessionId),
lv AS (SELECT userId, sessionId, level FROM (
         SELECT userId, sessionId, level, row_number() OVER (PARTITION BY userId, sessionId
                ORDER BY count(*) DESC, level) AS rn
         FROM j WHERE level IS NOT NULL GROUP BY userId, sessionId, level) WHERE rn = 1),
cur AS (SELECT r.*, lv.level FROM r LEFT JOIN lv USING (userId, sessionId)),
lo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId, sessionId
         ORDER BY record_valid_from DESC, session_start_ts DESC NULLS LAST,
                  session_end_ts DESC NULLS LAST, session_duration DESC NULLS LAST,
                  level DESC NULLS LAST) AS rn
       FROM session_fact_store WHERE is_record_valid = 1) WHERE rn = 1),
ch AS (SELECT cur.* FROM cur LEFT JOIN lo USING (userId, sessionId)
       WHERE lo.userId IS NULL
          OR lo.session_start_ts IS DISTINCT FROM cur.session_start_ts
          OR lo.session_end_ts IS DISTINCT FROM cur.session_end_ts
          OR lo.session_duration IS DISTINCT FROM cur.session_duration
          OR lo.level IS DISTINCT FROM cur.level)
SELECT s.userId, s.sessionId, s.session_start_ts, s.session_end_ts, s.level, s.session_duration,
       s.record_valid_from,
       CASE WHEN c.userId IS NOT NULL AND s.is_record_valid = 1 THEN {DEFAULT_AS_OF}
            ELSE s.record_valid_to END AS record_valid_to,
       CASE WHEN c.userId IS NOT NULL AND s.is_record_valid = 1 THEN 0
            ELSE s.is_record_valid END AS is_record_valid
FROM session_fact_store s LEFT JOIN ch c ON c.userId = s.userId AND c.sessionId = s.sessionId
UNION ALL
SELECT userId, sessionId, session_start_ts, session_end_ts, level, session_duration,
       {DEFAULT_AS_OF} AS record_valid_from, CAST(NULL AS BIGINT) AS record_valid_to,
       1 AS is_record_valid
FROM ch
"""


def add_listen_versions(tables: Warehouse, incoming: DataFrame, run_id: int) -> None:
    """Add what ``incoming`` changes in the stored listen versions, without rewriting others.

    A listen seen for the first time, or with a time not stored yet, gets a version; the
    one before it gets a closed copy, which readers take instead. The same rows again add nothing.
    """
    key, columns = ["sessionId", "itemInSession"], LISTEN_VERSIONS.fieldNames()

    def changes(state: State) -> DataFrame:
        touched = tables.current("ListenVersions", state).join(incoming.select(*key).distinct(), key, "left_semi")
        chained = version_by_time(touched, incoming, key, "timestamp", ["userId", "level", "duration"])
        return chained.select(*columns).subtract(touched.select(*columns))

    tables.load("listen_versions", run_id, lambda state: {"ListenVersions": lambda: changes(state)})


def event_fact_scd2_job(spark: SparkSession, base: str) -> DataFrame:
    """Listen versions after the stored ones were taken over and the listens added."""
    incoming = timed_listens(with_time(listens(spark, base))).select(
        "userId", "sessionId", "itemInSession", F.col("ts").alias("timestamp"), "level", "duration")
    tables = Warehouse(spark, scratch_path(spark, "listen-versions"), [LISTEN_VERSION_STORE])
    add_listen_versions(tables, load(spark, base, "event_fact_store"), 0)
    add_listen_versions(tables, incoming, 1)
    return tables.current("ListenVersions")


EVENT_FACT_SCD2_SQL = """
WITH v AS (
  SELECT sessionId, itemInSession, timestamp, userId, level, duration FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, timestamp
                                 ORDER BY src, userId NULLS FIRST, level NULLS FIRST,
                                          duration NULLS FIRST) AS rn
    FROM (SELECT 0 AS src, sessionId, itemInSession, timestamp, userId, level, duration
          FROM event_fact_store
          UNION ALL
          SELECT 1, sessionId, itemInSession, ts, userId, level, duration FROM listen_events
          WHERE ts IS NOT NULL AND duration IS NOT NULL))
  WHERE rn = 1)
SELECT userId, sessionId, itemInSession, timestamp, level, duration,
       timestamp AS record_valid_from,
       lead(timestamp) OVER w AS record_valid_to,
       CASE WHEN lead(timestamp) OVER w IS NULL THEN 1 ELSE 0 END AS is_record_valid
FROM v WINDOW w AS (PARTITION BY sessionId, itemInSession ORDER BY timestamp)
"""


def session_versions_as_of_job(spark: SparkSession, base: str, at: int = DEFAULT_AS_OF) -> DataFrame:
    """Stored session versions valid at time ``at`` (a point-in-time view of the history)."""
    return versions_as_of(load(spark, base, "session_fact_store"), at)


SESSION_VERSIONS_AS_OF_SQL = f"""
SELECT {SESSION_VERSION_COLS} FROM session_fact_store
WHERE record_valid_from <= {DEFAULT_AS_OF}
  AND (record_valid_to IS NULL OR record_valid_to > {DEFAULT_AS_OF})
"""
