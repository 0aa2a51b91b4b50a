"""Data model: event schemas, stored-table schemas and the star schema.

All event times (``ts``, ``registration``, ``*_ts``, ``timestamp`` and the
``record_valid_*`` columns) are epoch milliseconds held as ``long``.
Schemas are fixed, flat and fully nullable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L, I, D, S, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BinaryType()


def schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Columns every event stream carries, in declared order.
SHARED_TAIL = (("itemInSession", L), ("city", S), ("zip", S), ("state", S), ("userAgent", S),
               ("lon", D), ("lat", D), ("userId", L), ("lastName", S), ("firstName", S),
               ("gender", S), ("registration", L))

AUTH_EVENTS = schema(("ts", L), ("sessionId", L), ("level", S), *SHARED_TAIL, ("success", S))

PAGE_VIEW_EVENTS = schema(
    ("ts", L), ("sessionId", L), ("page", S), ("auth", S), ("method", S), ("status", I),
    ("level", S), *SHARED_TAIL, ("artist", S), ("song", S), ("duration", D))

LISTEN_EVENTS = schema(
    ("artist", S), ("song", S), ("duration", D), ("ts", L), ("sessionId", L), ("auth", S),
    ("level", S), *SHARED_TAIL)

STATUS_CHANGE_EVENTS = schema(("ts", L), ("sessionId", L), ("auth", S), ("level", S), *SHARED_TAIL)

#: Topic name -> payload schema of its messages.
TOPIC_SCHEMAS = {
    "page_view_events": PAGE_VIEW_EVENTS,
    "listen_events": LISTEN_EVENTS,
    "auth_events": AUTH_EVENTS,
    "status_change_events": STATUS_CHANGE_EVENTS,
}

#: Raw message layout, as a Kafka source delivers it.
TOPIC_MESSAGES = schema(("topic", S), ("partition", I), ("offset", L),
                        ("timestamp", T.TimestampType()), ("key", B), ("value", B))

USER_DIM = schema(
    ("userId", L), ("firstName", S), ("lastName", S), ("gender", S), ("registration_ts", L),
    ("registration_city", S), ("registration_zip", S), ("registration_state", S),
    ("registration_lon", D), ("registration_lat", D))

#: Stored session versions, exported with their natural key.
SESSION_VERSIONS = schema(
    ("userId", L), ("sessionId", L), ("session_start_ts", L), ("session_end_ts", L),
    ("level", S), ("session_duration", D), ("record_valid_from", L), ("record_valid_to", L),
    ("is_record_valid", I))

#: Stored listen versions, exported with their natural key.
LISTEN_VERSIONS = schema(
    ("userId", L), ("sessionId", L), ("itemInSession", L), ("timestamp", L), ("level", S),
    ("duration", D), ("record_valid_from", L), ("record_valid_to", L), ("is_record_valid", I))

#: Delivered page views and listens with the time at which they reached the warehouse.
EVENT_ARRIVALS = schema(
    ("sessionId", L), ("itemInSession", L), ("stream", S), ("userId", L), ("ts", L), ("level", S), ("duration", D),
    ("arrival_ts", L))

SONG_DIM = schema(("artist", S), ("song", S), ("SongSK", L))
LOCATION_DIM = schema(("city", S), ("zip", S), ("state", S), ("lon", D), ("lat", D),
                      ("LocationSK", L))
DATE_DIM = schema(("DateSK", L), ("timestamp", T.TimestampType()), ("timestamp_unix", L),
                  ("year", I), ("month", I), ("day", I))
DATE_TIME_DIM = schema(("DateTimeSK", L), ("timestamp", T.TimestampType()),
                       ("timestamp_unix", L), ("year", I), ("month", I), ("day", I),
                       ("hour", I), ("minute", I), ("second", I))
EVENT_DIM = schema(("sessionId", L), ("itemInSession", L), ("EventSK", L), ("userId", L),
                   ("userAgent", S), ("page", S), ("auth", S), ("method", S), ("status", I),
                   ("level", S), ("is_listen_event", I))
SESSION_DIM = schema(("userId", L), ("sessionId", L), ("SessionSK", L))
EVENT_SESSION_BRIDGE = schema(("userId", L), ("sessionId", L), ("itemInSession", L),
                              ("SessionSK", L), ("EventSK", L))
EVENT_FACT = schema(
    ("sessionId", L), ("itemInSession", L), ("userId", L), ("EventSK", L), ("DateTimeSK", L),
    ("DateSK", L), ("LocationSK", L), ("SongSK", L), ("timestamp", L), ("level", S),
    ("duration", D), ("is_moving", I), ("consecutive_no_song", I),
    ("is_first_listen_event", I), ("is_last_listen_event", I), ("is_song_skipped", I),
    ("next_listen_event_time_gap", I), ("record_valid_from", L), ("record_valid_to", L),
    ("is_record_valid", I))
#: Session versions with the keys of their most frequent day, second and place.
SESSION_FACT = schema(("SessionSK", L), ("DateSK", L), ("DateTimeSK", L), ("primary_s_location", L),
                      *[(f.name, f.dataType) for f in SESSION_VERSIONS.fields])


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its name, schema and natural key.

    ``cluster`` is the SQL expression, over the number of ``{cells}``, by which
    its files are kept apart, so that a look-up reads only some of them.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    cluster: str | None = None


#: The ten tables of the star schema.
STAR_TABLES = (
    TableSpec("SongDim", SONG_DIM, ("artist", "song")),
    TableSpec("LocationDim", LOCATION_DIM, ("city", "zip", "state", "lon", "lat")),
    TableSpec("DateDim", DATE_DIM, ("year", "month", "day")),
    TableSpec("DateTimeDim", DATE_TIME_DIM, ("year", "month", "day", "hour", "minute", "second")),
    TableSpec("UserDim", USER_DIM, ("userId",)),
    TableSpec("EventDim", EVENT_DIM, ("sessionId", "itemInSession")),
    TableSpec("SessionDim", SESSION_DIM, ("userId", "sessionId")),
    TableSpec("EventSessionBridge", EVENT_SESSION_BRIDGE, ("userId", "sessionId", "itemInSession")),
    TableSpec("EventFact", EVENT_FACT, ("sessionId", "itemInSession")),
    TableSpec("SessionFact", SESSION_FACT, ("userId", "sessionId", "record_valid_from")),
)

STAR = {spec.name: spec for spec in STAR_TABLES}

#: Length of the periods by which a user's listens are counted and compared. Files are kept
#: apart by several of them: short periods spare comparisons, but would make many small files.
PERIOD_MS = 16 * 86_400_000
PERIODS_PER_FILE = 4

#: What the listen fact is derived from: each listen with all that its row, keys and
#: choice among copies need. A row with ``retired`` takes back the one at its place.
LISTEN_HISTORY = TableSpec("ListenHistory", schema(
    ("userId", L), ("ts", L), ("sessionId", L), ("itemInSession", L), ("artist", S), ("song", S), ("duration", D),
    ("auth", S), ("level", S), ("city", S), ("zip", S), ("state", S), ("userAgent", S), ("lon", D), ("lat", D),
    ("retired", T.BooleanType())), ("userId", "ts", "sessionId", "itemInSession"),
    f"concat_ws('-', pmod(hash(userId), {{cells}}), floor(ts / {PERIODS_PER_FILE * PERIOD_MS}))")

#: Where each listen stands in the history: the first of its copies.
LISTEN_PLACES = TableSpec("ListenPlaces", schema(("sessionId", L), ("itemInSession", L), ("ts", L), ("userId", L)),
                          ("sessionId", "itemInSession"), "pmod(hash(sessionId), {cells})")

#: Changes in the number of listens of each user and period.
LISTEN_PERIODS = TableSpec("ListenPeriods", schema(("userId", L), ("period", L), ("listens", L)),
                           ("userId", "period"), "pmod(hash(userId), {cells})")

#: All that a warehouse holds: the star, and what its loaders look up.
WAREHOUSE_TABLES = (*STAR_TABLES, LISTEN_HISTORY, LISTEN_PLACES, LISTEN_PERIODS)

#: Every version of each listen, by event time.
LISTEN_VERSION_STORE = TableSpec("ListenVersions", LISTEN_VERSIONS, ("sessionId", "itemInSession", "timestamp"))

#: Messages handed to a topic, where no broker takes them.
OUTBOX = TableSpec("Outbox", schema(("topic", S), ("key", B), ("value", B)), ())
