"""Dashboard rollups over the listen fact.

All of them aggregate with partial (map-side) aggregation, so heavy users
and popular songs are reduced before the shuffle.  The approximate ones use
mergeable sketches (HyperLogLog for distinct users, a quantile summary for
percentiles) whose size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day
from .star import exact_sum

#: Sketch precision for distinct counts: 2^14 registers, about 0.8% error,
#: exact (list mode) for small counts.
HLL_LG_K = 14
#: Quantile summary accuracy: rank error about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def daily_listening(facts: DataFrame) -> DataFrame:
    """Per UTC day and level: listens, distinct listeners, music hours, skip share."""
    return facts.groupBy(utc_day("ts").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("listens"),
        F.count_distinct("userId").alias("listeners"),
        (exact_sum("duration") / 3600.0).alias("hours"),
        F.avg((F.col("duration") < 30).cast("double")).alias("skipped_share"))


def top_songs_per_month(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played (artist, song) pairs of each UTC month.

    A ``row_number() <= k`` filter lets Spark keep only the top ``k`` per
    month inside each task before the shuffle (a window group limit).
    """
    month = F.date_format(utc_day("ts"), "yyyy-MM")
    plays = facts.groupBy(month.alias("month"), "artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners"))
    order = Window.partitionBy("month").orderBy(F.col("plays").desc(), "artist", "song")
    ranked = plays.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "artist", "song", "plays", "listeners")


def place_listening(facts_with_flags: DataFrame) -> DataFrame:
    """Per (state, city): listens, listeners, music hours and share of moving listens."""
    return facts_with_flags.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("listens"),
        F.count_distinct("userId").alias("listeners"),
        (exact_sum("duration") / 3600.0).alias("hours"),
        F.avg(F.col("is_moving").cast("double")).alias("moving_share"))


def _session_aggs() -> list:
    return [F.min("ts").alias("session_start_ts"),
            F.max("ts").alias("session_end_ts"),
            exact_sum("duration").alias("session_duration"),
            F.count(F.lit(1)).alias("listens"),
            F.count_if(F.col("duration") < 30).alias("skipped")]


def session_listening(facts: DataFrame) -> DataFrame:
    """Per (user, session), straight from listens: first and last listen,
    music seconds, listens and skipped listens."""
    return facts.groupBy("userId", "sessionId").agg(*_session_aggs())


def approx_daily_active_users(page_views: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct known users per UTC day (HyperLogLog sketch)."""
    known = page_views.filter(F.col("ts").isNotNull() & F.col("userId").isNotNull())
    return known.groupBy(utc_day("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k)).alias("active_users"))


def approx_session_duration_quantiles(facts: DataFrame,
                                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of session music seconds per level.

    A session's level is that of its first listen by (ts, itemInSession),
    taken in the same aggregation as the session's measures.
    """
    first = F.min(F.struct("ts", "itemInSession", "level")).alias("_first")
    sessions = facts.groupBy("userId", "sessionId").agg(*_session_aggs(), first)
    q = F.percentile_approx("session_duration", [0.5, 0.9, 0.99], accuracy)
    return sessions.groupBy(F.col("_first.level").alias("level")).agg(q.alias("_q")).select(
        "level", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
