"""Reports on customers and on the loaded star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import audit, customers, listening
from .common import listens, load, page_views


def star_key_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows whose key leads to no row of a dimension, per fact and dimension."""
    return audit.orphaned_keys(listens(spark, base), page_views(spark, base))


_ORPHANS = """SELECT '{fact}' AS fact, '{dimension}' AS dimension, count(*) AS fact_rows, count(*) FILTER (d.here IS NULL) AS orphans,
  min(f.ts) FILTER (d.here IS NULL) AS first_ts, max(f.ts) FILTER (d.here IS NULL) AS last_ts
FROM {rows} f LEFT JOIN (SELECT DISTINCT {keys}, 1 AS here FROM {members}) d ON {same}"""


def _orphans(fact: str, dimension: str, members: str, *keys: str) -> str:
    return _ORPHANS.format(
        fact=fact, dimension=dimension, rows="facts" if fact == "EventFact" else "sessions", members=members,
        keys=", ".join(keys), same=" AND ".join(f"f.{key} IS NOT DISTINCT FROM d.{key}" for key in keys))


STAR_KEY_AUDIT_SQL = f"""
WITH heard AS (SELECT *, ts // 86400000 AS day, ts // 1000 AS second FROM listen_events WHERE ts IS NOT NULL),
viewed AS (SELECT *, ts // 86400000 AS day, ts // 1000 AS second FROM page_view_events WHERE ts IS NOT NULL),
known AS (SELECT * FROM viewed WHERE userId IS NOT NULL),
facts AS (SELECT * FROM heard WHERE duration IS NOT NULL QUALIFY row_number() OVER (
  PARTITION BY sessionId, itemInSession ORDER BY ts, userId NULLS FIRST, artist NULLS FIRST, song NULLS FIRST, duration,
  auth, level, city, zip NULLS FIRST, state NULLS FIRST, lon, lat) = 1),
sessions AS (SELECT userId, sessionId, min(ts) AS ts FROM heard WHERE duration IS NOT NULL GROUP BY 1, 2)
{" UNION ALL ".join([
    _orphans("EventFact", "SongDim", "heard", "artist", "song"),
    _orphans("EventFact", "UserDim", "heard", "userId"),
    _orphans("EventFact", "LocationDim", "viewed", "city", "zip", "state", "lon", "lat"),
    _orphans("EventFact", "DateDim", "viewed", "day"),
    _orphans("EventFact", "DateTimeDim", "viewed", "second"),
    _orphans("EventFact", "EventDim", "viewed", "sessionId", "itemInSession"),
    _orphans("EventFact", "EventSessionBridge", "known", "sessionId", "itemInSession"),
    _orphans("SessionFact", "SessionDim", "known", "userId", "sessionId")])}
"""


def subscription_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Each user's consecutive periods as free, paid or cancelled."""
    return customers.subscription_periods(page_views(spark, base))


SUBSCRIPTION_HISTORY_SQL = """
WITH stated AS (
  SELECT userId, ts, CASE WHEN auth = 'Cancelled' THEN 'cancelled' ELSE level END AS status FROM page_view_events
  WHERE ts IS NOT NULL AND userId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY sessionId DESC, itemInSession DESC, status DESC) = 1),
starts AS (SELECT * FROM stated
           QUALIFY lag(status) OVER (PARTITION BY userId ORDER BY ts) IS DISTINCT FROM status)
SELECT userId, status, ts AS valid_from, lead(ts) OVER w AS valid_to, CAST(lead(ts) OVER w IS NULL AS INT) AS is_current
FROM starts WINDOW w AS (PARTITION BY userId ORDER BY ts)
"""


def retention_cohorts_job(spark: SparkSession, base: str) -> DataFrame:
    """Of the users who first listened in a month, how many listened in each later month."""
    return customers.retention(listens(spark, base))


RETENTION_COHORTS_SQL = """
WITH heard AS (SELECT DISTINCT userId, date_trunc('month', epoch_ms(ts)) AS month FROM listen_events
               WHERE ts IS NOT NULL AND userId IS NOT NULL),
users AS (SELECT userId, min(month) AS cohort FROM heard GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM users GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INT) AS months_since,
       cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
FROM heard JOIN users USING (userId) JOIN sizes USING (cohort) GROUP BY 1, 2, 3
"""


def late_listening_restatement_job(spark: SparkSession, base: str) -> DataFrame:
    """Listens and hours known when each day ended, and in the end."""
    return customers.restated_days(load(spark, base, "event_arrivals"))


LATE_LISTENING_RESTATEMENT_SQL = """
WITH first AS (SELECT *, ts // 86400000 AS d FROM event_arrivals
  WHERE stream = 'listen_events' AND ts IS NOT NULL AND duration IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY arrival_ts, ts, userId, duration) = 1)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, count(*) FILTER (arrival_ts < (d + 1) * 86400000) AS listens_at_close,
       CAST(coalesce(sum(CAST(duration AS DECIMAL(38,12))) FILTER (arrival_ts < (d + 1) * 86400000), 0) AS DOUBLE) / 3600
         AS hours_at_close, count(*) AS listens_final,
       CAST(sum(CAST(duration AS DECIMAL(38,12))) AS DOUBLE) / 3600 AS hours_final, max(arrival_ts) AS complete_ts
FROM first GROUP BY d
"""


def churn_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Each active user's chance, month by month, to cancel in the next one."""
    return customers.churn_scores(page_views(spark, base))


CHURN_SCORES_SQL = """
WITH active AS (
  SELECT userId, date_trunc('month', epoch_ms(ts)) AS month, coalesce(bool_or(page = 'Downgrade'), false) AS downgrades,
         coalesce(bool_or(level = 'paid'), false) AS pays, coalesce(bool_or(auth = 'Cancelled'), false) AS cancels
  FROM page_view_events WHERE ts IS NOT NULL AND userId IS NOT NULL GROUP BY 1, 2),
users AS (SELECT a.*, CAST(coalesce(b.cancels, false) AS INT) AS churned
          FROM active a LEFT JOIN active b ON a.userId = b.userId AND b.month = a.month + INTERVAL 1 MONTH)
SELECT userId, CAST(month AS DATE) AS month, CASE WHEN month < (SELECT max(month) FROM users) THEN churned END AS churned,
  (SELECT (coalesce(sum(p.churned) FILTER (p.downgrades = k.downgrades AND p.pays = k.pays AND p.cancels = k.cancels), 0)
           + 20 * avg(p.churned)) / (20 + count(*) FILTER (
             p.downgrades = k.downgrades AND p.pays = k.pays AND p.cancels = k.cancels))
   FROM users p WHERE p.month < k.month) AS score
FROM users k WHERE month > (SELECT min(month) FROM users)
"""


def peak_concurrent_listeners_job(spark: SparkSession, base: str) -> DataFrame:
    """Per day: the most users listening at one moment, when that was, and the mean over the day."""
    return listening.concurrent_listeners(listens(spark, base))


PEAK_CONCURRENT_LISTENERS_SQL = """
WITH heard AS (
  SELECT userId, ts * 1000 AS s, ts * 1000 + CAST(round(duration * 1000000) AS BIGINT) AS e FROM listen_events
  WHERE ts IS NOT NULL AND duration IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession
                             ORDER BY ts, userId, artist NULLS FIRST, song NULLS FIRST, duration) = 1),
parts AS (SELECT userId, d, greatest(s, d * 86400000000) AS s, least(e, (d + 1) * 86400000000) AS e
          FROM (SELECT *, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM heard WHERE e > s)),
alone AS (SELECT d, e, greatest(s, max(e) OVER (PARTITION BY userId, d ORDER BY s, e
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS s FROM parts),
changes AS (SELECT d, s AS t, 1 AS change FROM alone WHERE e > s UNION ALL SELECT d, e, -1 FROM alone WHERE e > s),
counted AS (SELECT d, t, sum(sum(change)) OVER (PARTITION BY d ORDER BY t) AS n FROM changes GROUP BY d, t),
means AS (SELECT d, CAST(sum(e - s) AS DOUBLE) / 86400000000 AS mean FROM alone WHERE e > s GROUP BY d)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, CAST(n AS BIGINT) AS peak_listeners, t // 1000 AS peak_ts,
       mean AS avg_listeners
FROM counted JOIN means USING (d) QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, t) = 1
"""


def recommend_artists_job(spark: SparkSession, base: str) -> DataFrame:
    """Ten artists for each user that the user hasn't heard, from what listeners of the user's artists also hear."""
    return listening.recommended_artists(listens(spark, base))


RECOMMEND_ARTISTS_SQL = """
WITH heard AS (SELECT DISTINCT userId, artist FROM listen_events WHERE userId IS NOT NULL AND artist IS NOT NULL),
fans AS (SELECT artist, count(*) AS fans FROM heard GROUP BY 1),
common AS (SELECT a.artist, b.artist AS other, count(*) AS common FROM heard a JOIN heard b USING (userId)
           WHERE a.artist <> b.artist GROUP BY 1, 2 HAVING count(*) >= 3),
near AS (SELECT c.artist, c.other, o.fans FROM common c JOIN fans f USING (artist) JOIN fans o ON o.artist = c.other
         QUALIFY row_number() OVER (PARTITION BY c.artist ORDER BY common / (f.fans + o.fans - common) DESC, c.other) <= 10),
scores AS (SELECT userId, other AS artist, any_value(fans) AS fans, count(*) AS score FROM heard JOIN near USING (artist)
           GROUP BY 1, 2)
SELECT userId, CAST(row_number() OVER (PARTITION BY userId ORDER BY score DESC, fans DESC, artist) AS INT) AS rank, artist,
       score
FROM scores ANTI JOIN heard USING (userId, artist)
QUALIFY rank <= 10
"""
