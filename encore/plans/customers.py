"""Reports on how customers stay, change plans, and how late their listens arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import MS_PER_DAY, floor_div, utc_day
from ..operators.filters import identified_events, timed_listens, with_time
from ..operators.first_row import first_by
from ..operators.neighbours import DEFAULT_ROWS_PER_BUCKET, with_neighbours
from .star import exact_sum


def subscription_periods(page_views: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each user's consecutive periods as free, paid or cancelled.

    Where page views of a user state different things at the same time, the one with
    the largest session, then item, then status counts.
    """
    status = F.when(F.col("auth") == "Cancelled", "cancelled").otherwise(F.col("level"))
    stated = identified_events(with_time(page_views)).select("userId", "ts", "sessionId", "itemInSession",
                                                             status.alias("status"))
    stated = first_by(stated, ["userId", "ts"], ["sessionId", "itemInSession", "status"], ["status"], last=True)
    starts = with_neighbours(stated, ["userId"], ["ts"], ["status"], rows_per_bucket, prev_name="before").filter(
        F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    periods = with_neighbours(starts.select("userId", "ts", "status"), ["userId"], ["ts"], ["ts"], rows_per_bucket,
                              next_name="after")
    return periods.select("userId", "status", F.col("ts").alias("valid_from"), F.col("after.ts").alias("valid_to"),
                          F.col("after").isNull().cast("int").alias("is_current"))


def retention(listens: DataFrame) -> DataFrame:
    """Of the users who first listened in a month, how many listened in each later month."""
    day = utc_day("ts")
    heard = identified_events(with_time(listens)).select("userId", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
    months = heard.groupBy("userId").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy(
        "cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    first_day = F.make_date((F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return active.withColumn("cohort_size", size).select(
        first_day.alias("cohort_month"), "months_since", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def churn_scores(page_views: DataFrame, weight: float = 20.0) -> DataFrame:
    """Each active user's chance, month by month, to cancel in the next one.

    Users are alike who did the same of these in a month: look at the downgrade page,
    use a paid plan, cancel. The score is the share of alike users that cancelled in the
    month after, over all earlier months whose outcome is known by then, drawn towards the
    share of all users as if ``weight`` more had that share. ``churned`` is what came true, null in
    the last month; the first month only serves to learn from.
    """
    day, traits = utc_day("ts"), ["downgrades", "pays", "cancels"]
    did = lambda condition: F.coalesce(F.max(condition.cast("int")), F.lit(0))
    active = identified_events(with_time(page_views)).groupBy(
        "userId", (F.year(day) * 12 + F.month(day) - 1).alias("month")).agg(
            did(F.col("page") == "Downgrade").alias("downgrades"), did(F.col("level") == "paid").alias("pays"),
            did(F.col("auth") == "Cancelled").alias("cancels"))
    following = Window.partitionBy("userId").orderBy("month")
    next_month, next_cancels = F.lead("month").over(following), F.lead("cancels").over(following)
    users = active.withColumn("churned", F.when(next_month == F.col("month") + 1, next_cancels).otherwise(0))
    # At most eight rows a month: small enough for one task and for a broadcast.
    groups = users.groupBy("month", *traits).agg(F.count("*").alias("n"), F.sum("churned").alias("lost"))
    past = lambda column, *keys: F.coalesce(F.sum(column).over(
        Window.partitionBy(*keys).orderBy("month").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everyone = past("lost", F.lit(0)) / past("n", F.lit(0))
    whole = Window.partitionBy(F.lit(0))
    learned = groups.select(
        "month", *traits, ((past("lost", *traits) + weight * everyone) / (past("n", *traits) + weight)).alias("score"),
        (F.col("month") == F.max("month").over(whole)).alias("is_last"),
        (F.col("month") == F.min("month").over(whole)).alias("is_first")).filter(~F.col("is_first"))
    scored = users.join(F.broadcast(learned), ["month", *traits])
    return scored.select("userId", F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias(
        "month"), F.when(~F.col("is_last"), F.col("churned")).alias("churned"), "score")


def restated_days(arrivals: DataFrame) -> DataFrame:
    """Per UTC day: listens and hours of music known when the day ended, and in the end.

    A listen counts from its first arrival on; later copies are ignored.
    """
    heard = timed_listens(with_time(arrivals.filter("stream = 'listen_events'")))
    first = first_by(heard, ["sessionId", "itemInSession"], ["arrival_ts", "ts", "userId", "duration"],
                     ["arrival_ts", "ts", "duration"])
    in_time = F.col("arrival_ts") < (floor_div("ts", MS_PER_DAY) + 1) * MS_PER_DAY
    known = first.withColumn("known", F.when(in_time, F.col("duration")).otherwise(0.0))
    return known.groupBy(utc_day("ts").alias("day")).agg(
        F.count_if(in_time).alias("listens_at_close"), (exact_sum("known") / 3600.0).alias("hours_at_close"),
        F.count("*").alias("listens_final"), (exact_sum("duration") / 3600.0).alias("hours_final"),
        F.max("arrival_ts").alias("complete_ts"))
