"""Dashboard jobs over the listen fact and page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import dashboards as D
from ..plans import star
from .common import listens, page_views
from .listen_jobs import SEQUENCE_FLAGS
from .star_jobs import FACT_LISTENS

_HOURS = "CAST(CAST(sum(CAST(duration AS DECIMAL(38,12))) AS VARCHAR) AS DOUBLE) / 3600.0"
_DAY = "CAST(make_timestamp((ts // 86400000) * 86400000000) AS DATE)"


def daily_listening_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Listening per UTC day and level: listens, listeners, hours, skip share."""
    return D.daily_listening(star.fact_listens(listens(spark, base)))


DAILY_LISTENING_SUMMARY_SQL = f"""
SELECT {_DAY} AS day, level, count(*) AS listens, count(DISTINCT userId) AS listeners,
       {_HOURS} AS hours, avg(CASE WHEN duration < 30 THEN 1.0 ELSE 0.0 END) AS skipped_share
FROM ({FACT_LISTENS}) GROUP BY 1, 2
"""


def top_songs_per_month_job(spark: SparkSession, base: str) -> DataFrame:
    """The ten most played songs of each UTC month."""
    return D.top_songs_per_month(star.fact_listens(listens(spark, base)))


TOP_SONGS_PER_MONTH_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, artist, song, plays, listeners FROM (
  SELECT strftime({_DAY}, '%Y-%m') AS month, artist, song, count(*) AS plays,
         count(DISTINCT userId) AS listeners,
         row_number() OVER (PARTITION BY strftime({_DAY}, '%Y-%m')
                            ORDER BY count(*) DESC, artist, song) AS rank
  FROM ({FACT_LISTENS}) GROUP BY 1, 2, 3)
WHERE rank <= 10
"""


def state_listening_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Listens, listeners, music hours and moving share per state and city."""
    return D.place_listening(star.sequence_flags(star.fact_listens(listens(spark, base))))


STATE_LISTENING_SUMMARY_SQL = f"""
SELECT state, city, count(*) AS listens, count(DISTINCT userId) AS listeners, {_HOURS} AS hours,
       avg(is_moving::DOUBLE) AS moving_share
FROM ({SEQUENCE_FLAGS}) GROUP BY state, city
"""


def session_listening_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Per listening session: first and last listen, music seconds, listens, skips."""
    return D.session_listening(star.fact_listens(listens(spark, base)))


SESSION_LISTENING_SUMMARY_SQL = f"""
SELECT userId, sessionId, min(ts) AS session_start_ts, max(ts) AS session_end_ts,
       CAST(CAST(sum(CAST(duration AS DECIMAL(38,12))) AS VARCHAR) AS DOUBLE) AS session_duration,
       count(*) AS listens, count(*) FILTER (WHERE duration < 30) AS skipped
FROM ({FACT_LISTENS}) GROUP BY userId, sessionId
"""


def approx_daily_active_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active users per UTC day."""
    return D.approx_daily_active_users(page_views(spark, base))


def approx_session_duration_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90 and p99 of session music seconds per level."""
    return D.approx_session_duration_quantiles(star.fact_listens(listens(spark, base)))
