"""Star-schema builders.

Each builder turns a batch of events into the rows of one table.  Given the
stored table as ``existing``, it returns only the rows to append (new keys),
which is how both the batch jobs and the streaming loaders use it.

Decisions that differ from a naive build, and why:

* Keys are 60-bit open keys by default (see :mod:`encore.functions.keys`).
* "First" rows are chosen by an explicit order, (ts, sessionId,
  itemInSession) and then the other columns, never by arrival.
* Repeated deliveries are removed before loading, so a re-delivered page
  view never inflates a session.
* Anonymous requests (null ``userId``) reach the event, location and
  calendar dimensions but never the user dimension, sessions or the bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.flags import is_listen_event, is_song_skipped
from ..functions.keys import with_keys
from ..functions.time import calendar_parts, epoch_second, event_time, floor_div, MS_PER_DAY
from ..model import SESSION_FACT
from ..operators.filters import identified_events, timed_listens, with_time
from ..operators.first_row import first_by, nulls_last
from ..operators.neighbours import DEFAULT_ROWS_PER_BUCKET, with_neighbours
from ..operators.versioning import new_rows, open_version

LISTEN_ORDER = ("ts", "sessionId", "itemInSession")
LOCATION_PARTS = ("city", "zip", "state", "lon", "lat")


def _append_only(rows: DataFrame, existing: DataFrame | None, keys: tuple[str, ...]) -> DataFrame:
    return rows if existing is None else new_rows(rows, existing, keys)


def song_dim(listens: DataFrame, existing: DataFrame | None = None, key_method: str = "open") -> DataFrame:
    """One row per distinct (artist, song) heard, compared exactly."""
    songs = with_time(listens).select("artist", "song").distinct()
    songs = _append_only(songs, existing, ("artist", "song"))
    return with_keys(songs, ["SongSK"], key_method).select("artist", "song", "SongSK")


def location_dim(page_views: DataFrame, existing: DataFrame | None = None,
                 key_method: str = "open") -> DataFrame:
    """One row per distinct place of page views, anonymous views included."""
    places = with_time(page_views).select(*LOCATION_PARTS).distinct()
    places = _append_only(places, existing, LOCATION_PARTS)
    return with_keys(places, ["LocationSK"], key_method).select(*LOCATION_PARTS, "LocationSK")


def _calendar_dim(page_views: DataFrame, grain_ms: int, parts: tuple[str, ...], key: str,
                  existing: DataFrame | None, key_method: str) -> DataFrame:
    grains = (with_time(page_views)
              .groupBy(floor_div("ts", grain_ms).alias("_grain"))
              .agg(F.min("ts").alias("timestamp_unix")))
    grains = grains.select(
        event_time("timestamp_unix").alias("timestamp"), "timestamp_unix",
        *[c.alias(n) for n, c in calendar_parts("timestamp_unix", parts).items()])
    grains = _append_only(grains, existing, parts)
    return with_keys(grains, [key], key_method).select(key, "timestamp", "timestamp_unix", *parts)


def date_dim(page_views: DataFrame, existing: DataFrame | None = None, key_method: str = "open") -> DataFrame:
    """One row per UTC day with a page view; ``timestamp_unix`` is that day's first event."""
    return _calendar_dim(page_views, MS_PER_DAY, ("year", "month", "day"), "DateSK",
                         existing, key_method)


def date_time_dim(page_views: DataFrame, existing: DataFrame | None = None,
                  key_method: str = "open") -> DataFrame:
    """One row per UTC second with a page view."""
    return _calendar_dim(page_views, 1000, ("year", "month", "day", "hour", "minute", "second"),
                         "DateTimeSK", existing, key_method)


def user_dim(listens: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Per user, names, gender, registration and the place of the first listen.

    Every attribute comes from the same row: the user's first listen by
    (ts, sessionId, itemInSession), then by the attributes themselves.
    """
    users = identified_events(with_time(listens))
    attrs = ["firstName", "lastName", "gender", "registration", *LOCATION_PARTS]
    first = first_by(users, ["userId"], LISTEN_ORDER, attrs)
    first = first.select(
        "userId", "firstName", "lastName", "gender",
        F.col("registration").alias("registration_ts"),
        *[F.col(p).alias(f"registration_{p}") for p in LOCATION_PARTS])
    return _append_only(first, existing, ("userId",))


def event_dim(page_views: DataFrame, existing: DataFrame | None = None, key_method: str = "open") -> DataFrame:
    """Request attributes of every page view, one row per (sessionId, itemInSession).

    Among rows sharing the pair, the smallest ``ts`` wins, then the smallest
    ``userId`` with nulls last.
    """
    attrs = ["userId", "userAgent", "page", "auth", "method", "status", "level"]
    rows = with_time(page_views).withColumn("is_listen_event", is_listen_event())
    events = first_by(rows, ["sessionId", "itemInSession"],
                      [F.col("ts"), *nulls_last("userId")], [*attrs, "is_listen_event"])
    events = _append_only(events, existing, ("sessionId", "itemInSession"))
    return with_keys(events, ["EventSK"], key_method).select(
        "sessionId", "itemInSession", "EventSK", *attrs, "is_listen_event")


def session_dim(page_views: DataFrame, existing: DataFrame | None = None,
                key_method: str = "open") -> DataFrame:
    """One row per (userId, sessionId) of known users."""
    sessions = identified_events(with_time(page_views)).select("userId", "sessionId").distinct()
    sessions = _append_only(sessions, existing, ("userId", "sessionId"))
    return with_keys(sessions, ["SessionSK"], key_method).select("userId", "sessionId", "SessionSK")


def event_session_bridge(page_views: DataFrame, existing: DataFrame | None = None,
                         key_method: str = "open") -> DataFrame:
    """One row per known-user page view: its session key and event key."""
    keys = ("userId", "sessionId", "itemInSession")
    pairs = identified_events(with_time(page_views)).select(*keys).distinct()
    pairs = _append_only(pairs, existing, keys)
    return with_keys(pairs, ["SessionSK", "EventSK"], key_method).select(*keys, "SessionSK", "EventSK")


#: Columns a fact listen carries: key, order, measures, and the parts of its keys.
FACT_COLUMNS = ("sessionId", "itemInSession", "ts", "userId", "artist", "song", "duration", "level",
                "city", "zip", "state", "lon", "lat")


def fact_listens(listens: DataFrame) -> DataFrame:
    """The listens a fact holds: timed, with a time, one per (sessionId, itemInSession).

    Among rows sharing the pair the smallest ``ts`` wins, then the smallest
    ``userId``, then the remaining fact columns; exact repeats count once.
    Only :data:`FACT_COLUMNS` are read, so the scan prunes everything else.
    """
    rows = timed_listens(with_time(listens)).select(*FACT_COLUMNS)
    return first_by(rows, ["sessionId", "itemInSession"], ["ts", "userId"], list(FACT_COLUMNS[2:]))


def sequence_flags(listens: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Behaviour flags over each user's whole listening history.

    Per user, in (ts, sessionId, itemInSession) order:
    ``is_moving`` 0 when latitude *or* longitude equals the previous listen's
    (one equal axis suffices), else 1, and 1 on the first listen;
    ``consecutive_no_song`` 1 when the artist equals the previous one exactly;
    ``is_first_listen_event``/``is_last_listen_event`` on the ends;
    ``next_listen_event_time_gap`` next whole second minus this one, null last;
    ``is_song_skipped`` 1 below 30 seconds.
    """
    rows = with_neighbours(listens, ["userId"], list(LISTEN_ORDER), ["ts", "lat", "lon", "artist"],
                           rows_per_bucket=rows_per_bucket, prev_name="_pv", next_name="_nx")
    return rows.withColumns({**neighbour_flags("_pv", "_nx"), "is_song_skipped": is_song_skipped()}).drop("_pv", "_nx")


def neighbour_flags(before: str, after: str, listen: str = "") -> dict[str, F.Column]:
    """The flags that depend on the listens ``before`` and ``after`` a listen.

    ``listen`` is the prefix of the listen's own place and artist (``"old."`` for a struct ``old``).
    """
    same_place = (F.col(f"{before}.lat") == F.col(f"{listen}lat")) | (F.col(f"{before}.lon") == F.col(f"{listen}lon"))
    return {
        "is_moving": F.when(F.coalesce(same_place, F.lit(False)), F.lit(0)).otherwise(F.lit(1)),
        "consecutive_no_song": F.when(F.coalesce(F.col(f"{before}.artist") == F.col(f"{listen}artist"), F.lit(False)),
                                      F.lit(1)).otherwise(F.lit(0)),
        "is_first_listen_event": F.when(F.col(before).isNull(), F.lit(1)).otherwise(F.lit(0)),
        "is_last_listen_event": F.when(F.col(after).isNull(), F.lit(1)).otherwise(F.lit(0)),
        "next_listen_event_time_gap": (epoch_second(f"{after}.ts") - epoch_second("ts")).cast("int"),
    }


FACT_KEYS = ("EventSK", "DateTimeSK", "DateSK", "LocationSK", "SongSK")


def event_fact(listens: DataFrame, key_method: str = "open",
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The listen fact: one open row per timed listen with keys and flags."""
    return fact_rows(sequence_flags(fact_listens(listens), rows_per_bucket), key_method)


def fact_rows(rows: DataFrame, key_method: str = "open") -> DataFrame:
    """Fact columns (keys, version) of fact listens that carry their sequence flags."""
    rows = rows.withColumns(calendar_parts("ts"))
    rows = with_keys(rows, list(FACT_KEYS), key_method)
    rows = open_version(rows.withColumn("timestamp", F.col("ts")), "ts")
    return rows.select(
        "sessionId", "itemInSession", "userId", *FACT_KEYS, "timestamp", "level", "duration",
        "is_moving", "consecutive_no_song", "is_first_listen_event", "is_last_listen_event",
        "is_song_skipped", "next_listen_event_time_gap", "record_valid_from", "record_valid_to",
        "is_record_valid")


def session_fact_seed(listens: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """An open placeholder version for each session with a timed listen.

    Level and ``record_valid_from`` come from the session's first listen by
    (ts, itemInSession); measures stay empty until the session refresh.
    ``existing`` holds stored versions: sessions with any stored row, open or
    closed, get no placeholder.
    """
    rows = identified_events(timed_listens(with_time(listens)))
    first = first_by(rows, ["userId", "sessionId"], ["ts", "itemInSession"], ["ts", "level"])
    seeds = open_version(first, "ts").select(
        "userId", "sessionId",
        F.lit(None).cast("long").alias("session_start_ts"),
        F.lit(None).cast("long").alias("session_end_ts"),
        "level", F.lit(0.0).alias("session_duration"),
        "record_valid_from", "record_valid_to", "is_record_valid")
    return _append_only(seeds, existing, ("userId", "sessionId"))


def session_placeholders(seeds: DataFrame) -> DataFrame:
    """SessionFact rows of new sessions: the day and second of the first listen, the place still open."""
    rows = with_keys(seeds.withColumns(calendar_parts("record_valid_from")), ["SessionSK", "DateSK", "DateTimeSK"])
    return rows.withColumn("primary_s_location", F.lit(None).cast("long")).select(*SESSION_FACT.fieldNames())


def bridge_members(page_views: DataFrame) -> DataFrame:
    """Which sessions each event belongs to: (sessionId, itemInSession) -> userId."""
    return (identified_events(with_time(page_views))
            .select("sessionId", "itemInSession", "userId").distinct())


def exact_sum(col: str) -> F.Column:
    """Sum of a double column through exact decimal arithmetic.

    A double sum depends on the order rows arrive in, so re-running a
    rollup could change the last bits and open spurious SCD2 versions.
    Summing as decimals makes the result independent of partitioning.
    """
    return F.sum(F.col(col).cast("decimal(38,12)")).cast("double")


def attach_sessions(facts: DataFrame, members: DataFrame, on: list[str]) -> DataFrame:
    """Give each fact listen the session(s) the bridge assigns it to.

    ``members`` maps the event key (``on``) to ``userId`` and ``sessionId``;
    listens without a bridge row drop out.  The listen's own ``userId`` is
    replaced by the bridge's.
    """
    return facts.drop("userId", *[c for c in ("sessionId",) if c not in on]).join(
        members, on=on, how="inner")


def roll_up_sessions(joined: DataFrame, with_place: bool = True) -> DataFrame:
    """Session measures of bridged listens (columns ``ts``, ``duration``, ``level``
    and, with ``with_place``, the place parts).

    One lineage, no collected lists: the listens are reduced to one row per
    (session, level, place) with partial sums; two windows total those
    counts per level and per place (spilling to disk if a session holds
    many values); one grouped ``min`` per session then picks the most
    frequent level and place (largest count, ties to the smallest value,
    nulls ignored) alongside the other measures.
    """
    keys = ["userId", "sessionId"]
    place_parts = list(LOCATION_PARTS) if with_place else []
    pre = joined.groupBy(*keys, "level", *place_parts).agg(
        F.min("ts").alias("_start"), F.max("ts").alias("_end"),
        F.sum(F.col("duration").cast("decimal(38,12)")).alias("_dur"),
        F.count(F.lit(1)).alias("_n"))
    pre = pre.withColumn("_nl", F.sum("_n").over(Window.partitionBy(*keys, "level")))
    aggs = [F.min("_start").alias("session_start_ts"), F.max("_end").alias("session_end_ts"),
            F.sum("_dur").cast("double").alias("session_duration"),
            F.sum("_n").alias("listens"),
            F.min(F.when(F.col("level").isNotNull(),
                         F.struct((-F.col("_nl")).alias("_neg"), "level"))).alias("_level")]
    cols = [*keys, "session_start_ts", "session_end_ts", "session_duration", "listens",
            F.col("_level.level").alias("level")]
    if with_place:
        pre = pre.withColumn("_np", F.sum("_n").over(Window.partitionBy(*keys, *place_parts)))
        present = F.lit(False)
        for p in place_parts:
            present = present | F.col(p).isNotNull()
        aggs.append(F.min(F.when(present, F.struct((-F.col("_np")).alias("_neg"), *place_parts)))
                    .alias("_place"))
        cols += [F.col(f"_place.{p}").alias(p) for p in place_parts]
    return pre.groupBy(*keys).agg(*aggs).select(*cols)


def session_rollup(facts: DataFrame, page_views: DataFrame, with_place: bool = True) -> DataFrame:
    """Roll listens up to the sessions the page-view bridge assigns them to.

    ``facts`` are fact listens (one per (sessionId, itemInSession)).  A listen
    belongs to every known user whose page view has the same sessionId and
    itemInSession; listens without one are left out.  Measures per session:
    start and end are the first and last listen time, duration the seconds of
    music (not end minus start), level and place the most frequent values,
    ties going to the smallest (nulls ignored).
    """
    joined = attach_sessions(facts, bridge_members(page_views), ["sessionId", "itemInSession"])
    return roll_up_sessions(joined, with_place)
