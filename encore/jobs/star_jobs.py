"""Jobs building the star schema from the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import sqltext as q
from ..plans import star
from .common import listens, load, page_views

_LOC_KEY = q.open_key("city", "zip", "state", "lon", "lat", doubles=("lon", "lat"))


def song_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """Song dimension: one row per distinct (artist, song) heard."""
    return star.song_dim(listens(spark, base))


SONG_DIM_SQL = f"""
SELECT artist, song, {q.open_key('song', 'artist')} AS SongSK
FROM (SELECT DISTINCT artist, song FROM listen_events WHERE ts IS NOT NULL)
"""


def location_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """Location dimension: one row per distinct place of page views."""
    return star.location_dim(page_views(spark, base))


LOCATION_DIM_SQL = f"""
SELECT city, zip, state, lon, lat, {_LOC_KEY} AS LocationSK
FROM (SELECT DISTINCT city, zip, state, lon, lat FROM page_view_events WHERE ts IS NOT NULL)
"""


def _calendar_sql(grain: int, parts: tuple[str, ...], key: str) -> str:
    cal = q.calendar_parts("m")
    cols = ", ".join(f"{cal[p]} AS {p}" for p in parts)
    return f"""
SELECT {q.open_key(*parts)} AS {key}, ts_sec AS timestamp, m AS timestamp_unix, {', '.join(parts)}
FROM (SELECT m, {q.event_time('m')} AS ts_sec, {cols}
      FROM (SELECT min(ts) AS m FROM page_view_events WHERE ts IS NOT NULL GROUP BY ts // {grain}))
"""


def date_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension: one row per UTC day with a page view."""
    return star.date_dim(page_views(spark, base))


DATE_DIM_SQL = _calendar_sql(86_400_000, ("year", "month", "day"), "DateSK")


def date_time_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """Date-time dimension: one row per UTC second with a page view."""
    return star.date_time_dim(page_views(spark, base))


DATE_TIME_DIM_SQL = _calendar_sql(
    1000, ("year", "month", "day", "hour", "minute", "second"), "DateTimeSK")


def user_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """User dimension from each user's first listen."""
    return star.user_dim(listens(spark, base))


USER_DIM_FIRST_LISTEN = """
SELECT userId, firstName, lastName, gender, registration AS registration_ts,
       city AS registration_city, zip AS registration_zip, state AS registration_state,
       lon AS registration_lon, lat AS registration_lat
FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession,
        firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST, registration NULLS FIRST,
        city NULLS FIRST, zip NULLS FIRST, state NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST) AS rn
      FROM listen_events WHERE ts IS NOT NULL AND userId IS NOT NULL)
WHERE rn = 1
"""
USER_DIM_SQL = USER_DIM_FIRST_LISTEN


def user_dim_incremental_job(spark: SparkSession, base: str) -> DataFrame:
    """Users to append to the stored user dimension; stored users never change."""
    return star.user_dim(listens(spark, base), existing=load(spark, base, "user_dim_store"))


USER_DIM_INCREMENTAL_SQL = f"""
SELECT * FROM ({USER_DIM_FIRST_LISTEN}) u
WHERE NOT EXISTS (SELECT 1 FROM user_dim_store s WHERE s.userId = u.userId)
"""


def event_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """Event dimension: attributes of every page view with a listen flag."""
    return star.event_dim(page_views(spark, base))


EVENT_DIM_SQL = f"""
SELECT sessionId, itemInSession, {q.open_key('sessionId', 'itemInSession')} AS EventSK,
       userId, userAgent, page, auth, method, status, level, is_listen_event
FROM (SELECT *, CAST(song IS NOT NULL AS INTEGER) AS is_listen_event,
        row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY ts, userId NULLS LAST,
          userAgent NULLS FIRST, page NULLS FIRST, auth NULLS FIRST, method NULLS FIRST,
          status NULLS FIRST, level NULLS FIRST, CAST(song IS NOT NULL AS INTEGER)) AS rn
      FROM page_view_events WHERE ts IS NOT NULL)
WHERE rn = 1
"""


def session_dim_job(spark: SparkSession, base: str) -> DataFrame:
    """Session dimension: one row per (user, session) of known users."""
    return star.session_dim(page_views(spark, base))


SESSION_DIM_SQL = f"""
SELECT userId, sessionId, {q.open_key('userId', 'sessionId')} AS SessionSK
FROM (SELECT DISTINCT userId, sessionId FROM page_view_events
      WHERE ts IS NOT NULL AND userId IS NOT NULL)
"""


def event_session_bridge_job(spark: SparkSession, base: str) -> DataFrame:
    """Bridge from each known-user page view to its session."""
    return star.event_session_bridge(page_views(spark, base))


EVENT_SESSION_BRIDGE_SQL = f"""
SELECT userId, sessionId, itemInSession, {q.open_key('userId', 'sessionId')} AS SessionSK,
       {q.open_key('sessionId', 'itemInSession')} AS EventSK
FROM (SELECT DISTINCT userId, sessionId, itemInSession FROM page_view_events
      WHERE ts IS NOT NULL AND userId IS NOT NULL)
"""


def session_fact_seed_job(spark: SparkSession, base: str) -> DataFrame:
    """Open placeholder SessionFact rows for sessions with a timed listen."""
    return star.session_fact_seed(listens(spark, base))


SESSION_SEED_ROWS = """
SELECT userId, sessionId, CAST(NULL AS BIGINT) AS session_start_ts,
       CAST(NULL AS BIGINT) AS session_end_ts, level, 0.0::DOUBLE AS session_duration,
       ts AS record_valid_from, CAST(NULL AS BIGINT) AS record_valid_to, 1 AS is_record_valid
FROM (SELECT *, row_number() OVER (PARTITION BY userId, sessionId
                                   ORDER BY ts, itemInSession, level NULLS FIRST) AS rn
      FROM listen_events WHERE ts IS NOT NULL AND duration IS NOT NULL AND userId IS NOT NULL)
WHERE rn = 1
"""
SESSION_FACT_SEED_SQL = SESSION_SEED_ROWS


def session_seed_incremental_job(spark: SparkSession, base: str) -> DataFrame:
    """Placeholders only for sessions with no stored SessionFact row at all."""
    return star.session_fact_seed(listens(spark, base),
                                  existing=load(spark, base, "session_fact_store"))


SESSION_SEED_INCREMENTAL_SQL = f"""
SELECT * FROM ({SESSION_SEED_ROWS}) p
WHERE NOT EXISTS (SELECT 1 FROM session_fact_store s
                  WHERE s.userId = p.userId AND s.sessionId = p.sessionId)
"""

#: Fact listens: one per (sessionId, itemInSession), smallest ts, then userId.
FACT_LISTENS = """
SELECT sessionId, itemInSession, ts, userId, artist, song, duration, level, city, zip, state, lon, lat
FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY ts, userId NULLS FIRST,
      artist NULLS FIRST, song NULLS FIRST, duration NULLS FIRST, level NULLS FIRST,
      city NULLS FIRST, zip NULLS FIRST, state NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST) AS rn
  FROM listen_events WHERE ts IS NOT NULL AND duration IS NOT NULL)
WHERE rn = 1
"""

_EXACT_DURATION = "CAST(CAST(sum(CAST(duration AS DECIMAL(38,12))) AS VARCHAR) AS DOUBLE)"


def session_rollup_job(spark: SparkSession, base: str) -> DataFrame:
    """Sessions rolled up from bridged listens: times, music seconds, level, place."""
    return star.session_rollup(star.fact_listens(listens(spark, base)), page_views(spark, base))


SESSION_ROLLUP_SQL = f"""
WITH f AS ({FACT_LISTENS}),
m AS (SELECT DISTINCT sessionId, itemInSession, userId FROM page_view_events
      WHERE ts IS NOT NULL AND userId IS NOT NULL),
j AS (SELECT m.userId, f.* EXCLUDE (userId) FROM f JOIN m USING (sessionId, itemInSession)),
agg AS (SELECT userId, sessionId, min(ts) AS session_start_ts, max(ts) AS session_end_ts,
               {_EXACT_DURATION} AS session_duration, count(*) AS listens
        FROM j GROUP BY userId, sessionId),
lv AS (SELECT userId, sessionId, level FROM (
         SELECT userId, sessionId, level, row_number() OVER (PARTITION BY userId, sessionId
                ORDER BY count(*) DESC, level) AS rn
         FROM j WHERE level IS NOT NULL GROUP BY userId, sessionId, level) WHERE rn = 1),
pl AS (SELECT userId, sessionId, city, zip, state, lon, lat FROM (
         SELECT userId, sessionId, city, zip, state, lon, lat,
                row_number() OVER (PARTITION BY userId, sessionId ORDER BY count(*) DESC,
                  city NULLS FIRST, zip NULLS FIRST, state NULLS FIRST, lon NULLS FIRST,
                  lat NULLS FIRST) AS rn
         FROM j WHERE coalesce(city, zip, state, CAST(lon AS VARCHAR), CAST(lat AS VARCHAR)) IS NOT NULL
         GROUP BY userId, sessionId, city, zip, state, lon, lat) WHERE rn = 1)
SELECT agg.userId, agg.sessionId, session_start_ts, session_end_ts, session_duration, listens,
       lv.level, pl.city, pl.zip, pl.state, pl.lon, pl.lat
FROM agg LEFT JOIN lv USING (userId, sessionId) LEFT JOIN pl USING (userId, sessionId)
"""
