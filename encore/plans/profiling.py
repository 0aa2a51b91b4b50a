"""Profiling and data checks over the raw event streams.

Each function returns a DataFrame of statistics or of violating rows and
collects nothing to the driver.  Group keys follow SQL: rows with a null key
are dropped where a check is about known users or sessions, and kept as a
group of their own where a check says so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.first_row import first_by
from ..operators.ranking import first_n, global_row_number, top_k


def key_cardinality(df: DataFrame, table: str) -> DataFrame:
    """Rows against distinct event keys, distinct user keys and distinct rows.

    Whole rows are grouped once (repeats collapse map-side); the key counts
    are then taken over the distinct rows only.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return rows.agg(
        F.sum("_n").alias("total_rows"),
        F.count_distinct(F.struct("sessionId", "itemInSession")).alias("distinct_keys"),
        F.count_distinct(F.struct("userId", "sessionId", "itemInSession")).alias("distinct_user_keys"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    ).select(F.lit(table).alias("table_name"),
             F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
             "distinct_keys", "distinct_user_keys",
             (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("_distinct_rows")).cast("long")
             .alias("repeated_rows"))


def users_per_session(df: DataFrame) -> DataFrame:
    """Users per session: count, sorted ids, anonymous presence, single-user flag."""
    per = df.filter(F.col("sessionId").isNotNull()).groupBy("sessionId").agg(
        F.sort_array(F.collect_set("userId")).alias("user_ids"),
        F.max(F.col("userId").isNull().cast("int")).alias("has_anonymous"))
    return per.select("sessionId", F.size("user_ids").cast("long").alias("users"), "user_ids",
                      "has_anonymous",
                      F.when(F.size("user_ids") == 1, 1).otherwise(0).alias("single_user"))


def non_null_counts(df: DataFrame, by: str = "sessionId") -> DataFrame:
    """Rows and non-null count of every other column per group."""
    others = [c for c in df.columns if c != by]
    return df.filter(F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in others])


def value_share(df: DataFrame, col: str) -> DataFrame:
    """Rows and share of all rows per non-null value; nulls count only in the total."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    # The total is a scalar subquery: computed once and inlined, so the
    # groups are never gathered into one partition.
    total = df.select(F.count(F.lit(1))).scalar()
    return (counts.filter(F.col(col).isNotNull())
                  .withColumn("share", F.col("rows") / total))


def events_per_session(df: DataFrame) -> DataFrame:
    """Events per (user, session), ranked largest first across all sessions."""
    counts = (df.filter(F.col("userId").isNotNull() & F.col("sessionId").isNotNull())
                .groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("events")))
    return global_row_number(counts, [F.col("events").desc(), "userId", "sessionId"])


def sessions_per_user(df: DataFrame) -> DataFrame:
    """Distinct sessions and events per known user."""
    return df.filter(F.col("userId").isNotNull()).groupBy("userId").agg(
        F.count_distinct("sessionId").alias("sessions"), F.count(F.lit(1)).alias("events"))


def session_items(df: DataFrame) -> DataFrame:
    """Item numbers of each session (repeats kept), the largest, and missing numbers.

    Repeats are counted per item first, so a session's list is built from its
    distinct items and their counts rather than from every raw row.
    """
    items = (df.filter(F.col("userId").isNotNull() & F.col("sessionId").isNotNull()
                       & F.col("itemInSession").isNotNull())
               .groupBy("userId", "sessionId", "itemInSession").agg(F.count(F.lit(1)).alias("_n")))
    per = items.groupBy("userId", "sessionId").agg(
        F.sort_array(F.collect_list(F.struct("itemInSession", "_n"))).alias("_items"),
        F.max("itemInSession").alias("max_item"),
        F.count_if(F.col("itemInSession") >= 0).alias("_present"))
    expanded = F.flatten(F.transform(
        "_items", lambda x: F.array_repeat(x["itemInSession"], x["_n"].cast("int"))))
    return per.select(
        "userId", "sessionId", expanded.alias("items"),
        "max_item",
        F.greatest(F.col("max_item") + 1 - F.col("_present"), F.lit(0)).cast("long").alias("gaps"))


def distinct_counts(df: DataFrame, table: str) -> DataFrame:
    """Distinct users, sessions and (user, session) pairs, null counting as a value.

    Rows are first reduced to distinct (user, session) pairs with counts, so
    the distinct counts run over pairs rather than raw events.
    """
    pairs = df.groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.agg(
        F.count_distinct(F.struct("userId")).alias("users"),
        F.count_distinct(F.struct("sessionId")).alias("sessions"),
        F.count(F.lit(1)).alias("user_sessions"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
    ).select(F.lit(table).alias("table_name"), "users", "sessions", "user_sessions", "rows")


def user_activity_span(df: DataFrame) -> DataFrame:
    """Per user: first and last event time, earliest registration, span in days."""
    return df.filter(F.col("userId").isNotNull()).groupBy("userId").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("registration").alias("registration"),
    ).withColumn("span_days", (F.col("last_ts") - F.col("first_ts")) / F.lit(86_400_000.0))


def domain_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values (as text) of categorical columns with their row counts."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=list(cols), variableColumnName="column_name", valueColumnName="value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Null values per column, with ``ok`` = 1 when there are none."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot(ids=[], values=list(cols), variableColumnName="column_name",
                        valueColumnName="nulls")
    return long.select(F.lit(table).alias("table_name"), "column_name", "nulls",
                       F.when(F.col("nulls") == 0, 1).otherwise(0).alias("ok"))


def column_ranges(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Min and max of numeric columns and of text lengths (in characters), as doubles."""
    values = {c: F.col(c).cast("double") for c in numeric}
    values.update({c: F.length(c).cast("double") for c in text})
    wide = df.agg(*[F.struct(F.min(v).alias("lo"), F.max(v).alias("hi")).alias(c)
                    for c, v in values.items()])
    long = wide.unpivot(ids=[], values=list(values), variableColumnName="column_name",
                        valueColumnName="_r")
    return long.select("column_name", F.col("_r.lo").alias("min_value"),
                       F.col("_r.hi").alias("max_value"))


def events_before_registration(df: DataFrame) -> DataFrame:
    """Events at or before their user's registration time."""
    return df.filter(F.col("ts").isNotNull() & F.col("registration").isNotNull()
                     & (F.col("ts") <= F.col("registration")))


def ambiguous_first_events(df: DataFrame) -> DataFrame:
    """Users whose earliest event time holds more than one item-zero event."""
    known = df.filter(F.col("userId").isNotNull() & F.col("ts").isNotNull())
    per_time = known.groupBy("userId", "ts").agg(
        F.count_if(F.col("itemInSession") == 0).alias("_zero"))
    first = per_time.groupBy("userId").agg(F.min(F.struct("ts", "_zero")).alias("_f"))
    return (first.select("userId", F.col("_f.ts").alias("first_ts"),
                         F.col("_f._zero").alias("first_events"))
                 .filter(F.col("first_events") > 1))


def anonymous_session_users(df: DataFrame) -> DataFrame:
    """Known users of sessions that also hold anonymous events.

    ``pair_count`` = anonymous rows x the user's rows, kept when not 1.
    """
    counts = (df.filter(F.col("sessionId").isNotNull())
                .groupBy("sessionId", "userId").agg(F.count(F.lit(1)).alias("_n")))
    in_session = Window.partitionBy("sessionId")
    anon = F.sum(F.when(F.col("userId").isNull(), F.col("_n"))).over(in_session)
    out = counts.withColumn("anon_rows", anon).filter(
        F.col("userId").isNotNull() & (F.col("anon_rows") > 0))
    out = out.select("sessionId", "userId", "anon_rows", F.col("_n").alias("user_rows"),
                     (F.col("anon_rows") * F.col("_n")).alias("pair_count"))
    return out.filter(F.col("pair_count") != 1)


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Keys (nulls matching nulls) that occur on more than one row."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
              .filter(F.col("rows") > 1)
              .select(F.lit(table).alias("table_name"), *keys, "rows"))


def disagreements(left: DataFrame, right: DataFrame, keys: Sequence[str], col: str,
                  left_name: str, right_name: str) -> DataFrame:
    """Pairs of distinct rows equal on ``keys`` (null-safe) whose ``col`` differs null-safely."""
    l = left.distinct().select(*keys, F.col(col).alias(left_name))
    r = right.distinct().select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(col).alias(right_name))
    cond = [l[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    joined = l.join(r, on=cond, how="inner")
    return (joined.filter(~F.col(left_name).eqNullSafe(F.col(right_name)))
                  .select(*keys, left_name, right_name))


def most_active_users(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known users with most events, ties to the smaller id."""
    counts = (df.filter(F.col("userId").isNotNull())
                .groupBy("userId").agg(F.count(F.lit(1)).alias("events")))
    ranked = top_k(counts, k, [F.col("events").desc(), F.col("userId")])
    return ranked.select(F.col("rank").cast("int"), "userId", "events")


def earliest_event(df: DataFrame, key: str = "userId",
                   order: Sequence[str] = ("ts", "sessionId", "itemInSession")) -> DataFrame:
    """The whole row of each key's first event."""
    rows = df.filter(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
    first = first_by(rows, [key], list(order), [c for c in df.columns if c != key])
    return first.select(*df.columns)


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``min(n, rows)`` rows drawn uniformly without replacement of row positions.

    Rows are ordered by a seeded hash of their content and, for repeated rows,
    of the number of the repeat.  So the same seed and rows give the same
    sample, however the input is split into files and tasks.

    No task holds ``n`` rows: counts per range of hashes (4,096 of them) tell
    which ranges are taken whole, and only the one where the sample ends is sorted.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    single = counted.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n")))).drop("_n")
    text = F.to_json(F.struct(F.lit(seed).alias("_seed"), "_i", *df.columns))
    hashed = single.withColumn("_u", F.md5(text)).withColumn("_range", F.substring("_u", 1, 3))
    ranges = hashed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    upto = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_left", F.lit(n) - F.coalesce(F.sum("_size").over(upto), F.lit(0)))
    near = hashed.join(F.broadcast(ranges.filter("_left > 0")), on="_range")
    last = global_row_number(near.filter("_size > _left"), ["_u"], "_place").filter("_place <= _left")
    return near.filter("_size <= _left").select(*df.columns).unionByName(last.select(*df.columns))


def users_without(left: DataFrame, right: DataFrame, key: str = "userId") -> DataFrame:
    """Distinct keys of ``left`` absent from ``right``; null is a value (EXCEPT DISTINCT)."""
    return left.select(key).subtract(right.select(key))


def latest_rows(df: DataFrame, n: int, order: Sequence[str] = ("ts", "sessionId", "itemInSession")) -> DataFrame:
    """The ``n`` most recent rows, ties broken by the remaining order columns."""
    rows = df.filter(F.col(order[0]).isNotNull())
    rest = [c for c in df.columns if c not in order]
    return first_n(rows, n, [*[F.col(c).desc() for c in order], *[F.col(c).asc() for c in rest]])
