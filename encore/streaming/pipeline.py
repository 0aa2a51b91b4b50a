"""The streaming star-schema load and single-table streaming jobs.

``run_star_pipeline`` starts one query per event stream (reading each
source once): the page-view query loads six tables, the listen query four.
Queries are independent, so a fact can land before its dimensions and the
model is eventually consistent; the session refresh later corrects
rollups.  ``await_pipeline`` returns when any query stops and re-raises its
error, so a failure never goes unnoticed while the other query keeps running.

The ``stream_*`` functions run one loader over a folder of event files
until it is drained and return the resulting table; they are what a
backfill or a test runs.  ``files_per_batch`` sets how many files make up a
micro-batch, so that a large folder of moderate files still takes few batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import model
from ..plans import star
from ..sources.archive import archived_rows, write_topic_archive
from ..sources.messages import decode_topic, quarantine
from ..sources.warehouse import Warehouse
from . import loaders as L
from .listen_fact import kept, listen_changes

#: Columns of the quarantine table.
QUARANTINE = model.TableSpec("Quarantine", model.schema(
    ("topic", model.S), ("partition", model.I), ("offset", model.L), ("timestamp", model.T.TimestampType()),
    ("value", model.B), ("reason", model.S)), ("topic", "partition", "offset"))
MESSAGE_TABLES = (*model.WAREHOUSE_TABLES, QUARANTINE)


PAGE_VIEW_BUILDERS = {
    "LocationDim": star.location_dim, "DateDim": star.date_dim, "DateTimeDim": star.date_time_dim,
    "EventDim": star.event_dim, "SessionDim": star.session_dim, "EventSessionBridge": star.event_session_bridge}
LISTEN_BUILDERS = {"SongDim": star.song_dim, "UserDim": star.user_dim}


def page_view_load(warehouse: Warehouse, writer: str = "page_views") -> L.BatchLoad:
    return L.dimension_load(warehouse, PAGE_VIEW_BUILDERS, writer)


def listen_load(warehouse: Warehouse, writer: str = "listens",
                stored_sessions: DataFrame | None = None) -> L.BatchLoad:
    def load(batch: DataFrame, batch_id: int) -> None:
        with listen_changes(warehouse, batch) as changes:
            warehouse.load(writer, batch_id, lambda state: {
                **changes.fact_and_history(state), **L.new_members(warehouse, state, batch, LISTEN_BUILDERS),
                "SessionFact": lambda: L.new_sessions(warehouse, state, batch, stored_sessions)})
    return load


def message_load(warehouse: Warehouse, writer: str = "messages",
                 stored_sessions: DataFrame | None = None) -> L.BatchLoad:
    """Load a batch of raw multi-topic messages: quarantine what cannot be
    loaded, decode the rest and load page views and listens into the star."""
    page_views = page_view_load(warehouse, writer=f"{writer}_page_views")
    listens = listen_load(warehouse, writer=f"{writer}_listens", stored_sessions=stored_sessions)
    ids = ["topic", "partition", "offset"]

    def load(batch: DataFrame, batch_id: int) -> None:
        with kept() as keep:
            rejected = keep(quarantine(batch))
            warehouse.load(writer, batch_id, lambda state: {"Quarantine": lambda: rejected})
            good = batch.join(rejected.select(*ids), on=ids, how="left_anti")
            # Six and eight tables are built from these, so each topic is parsed once.
            page_views(keep(decode_topic(good, "page_view_events")), batch_id)
            listens(keep(decode_topic(good, "listen_events")), batch_id)
    return load


def run_message_pipeline(messages: DataFrame, warehouse: str, checkpoints: str,
                         available_now: bool = False,
                         stored_sessions: DataFrame | None = None) -> StreamingQuery:
    """One query over the raw topic feed (read once) that keeps the star loaded."""
    tables = Warehouse(messages.sparkSession, warehouse, MESSAGE_TABLES)
    return L.run_batches(messages, message_load(tables, stored_sessions=stored_sessions),
                         f"{checkpoints}/messages", "messages", available_now=available_now)


def run_star_pipeline(page_views: DataFrame, listens: DataFrame, warehouse: str,
                      checkpoints: str, available_now: bool = False,
                      stored_sessions: DataFrame | None = None) -> list[StreamingQuery]:
    """Start the two queries that keep all ten star tables loaded."""
    tables = Warehouse(page_views.sparkSession, warehouse)
    return [
        L.run_batches(page_views, page_view_load(tables), f"{checkpoints}/page_views", "page_views",
                      available_now=available_now),
        L.run_batches(listens, listen_load(tables, stored_sessions=stored_sessions),
                      f"{checkpoints}/listens", "listens", available_now=available_now),
    ]


def await_pipeline(spark: SparkSession, queries: list[StreamingQuery], drain: bool = False) -> None:
    """Block until any of ``queries`` stops (or, with ``drain``, until all have stopped).

    A query's failure is re-raised after the others are stopped.
    """
    try:
        if drain:
            for q in queries:
                q.awaitTermination()
        else:
            while not any(q.awaitTermination(1) for q in queries):
                pass
    finally:
        errors = [q.exception() for q in queries if not q.isActive and q.exception()]
        for q in queries:
            if q.isActive:
                q.stop()
    if errors:
        raise RuntimeError(f"streaming query failed: {errors[0]}")


def table_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows per star table (the latest row per listen for EventFact)."""
    tables = Warehouse(spark, warehouse)
    state, frames = tables.state(), []
    for spec in model.STAR_TABLES:
        rows = tables.current(spec.name, state) if spec.name == "EventFact" else tables.read(spec.name, state)
        frames.append(rows.agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(spec.name).alias("table_name"), "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def stream_dimension(spark: SparkSession, source: str, schema, builder, name: str,
                     work: str, on_written=None, files_per_batch: int = 1) -> DataFrame:
    """Load one dimension from event files until drained, restartable; return the table."""
    tables = Warehouse(spark, f"{work}/warehouse", [model.STAR[name]])
    events = L.file_stream(spark, source, schema, max_files_per_trigger=files_per_batch)
    _drain(L.run_batches(events, L.dimension_load(tables, {name: builder}, "stream"),
                         f"{work}/checkpoint", "stream", on_written=on_written))
    return tables.read(name)


def stream_song_dim(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """SongDim from listen files: each distinct song once across batches."""
    return stream_dimension(spark, source, model.LISTEN_EVENTS, star.song_dim,
                            "SongDim", work, files_per_batch=files_per_batch)


def stream_location_dim(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """LocationDim from page-view files: each place once across batches and restarts."""
    return stream_dimension(spark, source, model.PAGE_VIEW_EVENTS, star.location_dim,
                            "LocationDim", work, files_per_batch=files_per_batch)


def stream_date_time_dim(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """DateTimeDim from page-view files: each observed second once."""
    return stream_dimension(spark, source, model.PAGE_VIEW_EVENTS, star.date_time_dim,
                            "DateTimeDim", work, files_per_batch=files_per_batch)


def stream_bridge(spark: SparkSession, source: str, work: str, on_written=None,
                  files_per_batch: int = 1) -> DataFrame:
    """EventSessionBridge from page-view files, restartable from ``work``'s checkpoint."""
    return stream_dimension(spark, source, model.PAGE_VIEW_EVENTS, star.event_session_bridge,
                            "EventSessionBridge", work, on_written, files_per_batch)


def stream_event_fact(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """EventFact from listen files, windows spanning each user's whole history;
    returns the latest row per listen."""
    tables = Warehouse(spark, f"{work}/warehouse")
    events = L.file_stream(spark, source, model.LISTEN_EVENTS, max_files_per_trigger=files_per_batch)
    _drain(L.run_batches(events, L.event_fact_load(tables, "event_fact"),
                         f"{work}/checkpoint", "event_fact"))
    return tables.current("EventFact")


def stream_user_first_seen(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """First-seen user state from listen files; returns the final state."""
    seen = model.TableSpec("UserFirstSeen", model.USER_DIM, ("userId",))
    tables = Warehouse(spark, f"{work}/warehouse", [seen, model.STAR["UserDim"]])
    events = L.file_stream(spark, source, model.LISTEN_EVENTS, max_files_per_trigger=files_per_batch)
    _drain(L.run_first_seen(events, tables, f"{work}/checkpoint"))
    return tables.current("UserFirstSeen")


def stream_session_placeholders(spark: SparkSession, source: str, work: str,
                                stored: DataFrame | None = None, files_per_batch: int = 1) -> DataFrame:
    """SessionFact placeholders from listen files, skipping sessions already stored."""
    tables = Warehouse(spark, f"{work}/warehouse", [model.STAR["SessionFact"]])
    events = L.file_stream(spark, source, model.LISTEN_EVENTS, max_files_per_trigger=files_per_batch)
    _drain(L.run_batches(events, L.placeholder_load(tables, "placeholders", stored),
                         f"{work}/checkpoint", "placeholders"))
    return tables.read("SessionFact").select(*model.SESSION_VERSIONS.fieldNames())


def stream_dedupe(spark: SparkSession, source: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Page views without repeats; a late row that repeats none is kept."""
    tables = Warehouse(spark, f"{work}/warehouse", [L.DISTINCT_VIEWS])
    events = L.file_stream(spark, source, model.PAGE_VIEW_EVENTS, max_files_per_trigger=files_per_batch)
    _drain(L.run_batches(events, L.distinct_load(tables, "page_views"), f"{work}/checkpoint", "page_views"))
    return tables.read("PageViews")


def stream_star_load(spark: SparkSession, page_view_source: str, listen_source: str, work: str,
                     stored_sessions: DataFrame | None = None,
                     files_per_batch: tuple[int, int] = (1, 1)) -> DataFrame:
    """Run the full two-stream load until both sources are drained; rows per table."""
    views, heard = files_per_batch
    queries = run_star_pipeline(L.file_stream(spark, page_view_source, model.PAGE_VIEW_EVENTS, max_files_per_trigger=views),
                                L.file_stream(spark, listen_source, model.LISTEN_EVENTS, max_files_per_trigger=heard),
                                f"{work}/warehouse", f"{work}/checkpoints", available_now=True,
                                stored_sessions=stored_sessions)
    await_pipeline(spark, queries, drain=True)
    return table_counts(spark, f"{work}/warehouse")


def stream_message_load(spark: SparkSession, source: str, work: str,
                        stored_sessions: DataFrame | None = None, files_per_batch: int = 1) -> DataFrame:
    """Run the raw-message load over message files until drained; rows per table,
    the quarantine included."""
    messages = L.file_stream(spark, source, model.TOPIC_MESSAGES, max_files_per_trigger=files_per_batch)
    query = run_message_pipeline(messages, f"{work}/warehouse", f"{work}/checkpoints",
                                 available_now=True, stored_sessions=stored_sessions)
    _drain(query)
    bad = Warehouse(spark, f"{work}/warehouse", MESSAGE_TABLES).read("Quarantine")
    quarantined = bad.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("Quarantine").alias("table_name"), "rows")
    return table_counts(spark, f"{work}/warehouse").unionByName(quarantined)


def archive_topic_stream(spark: SparkSession, messages: DataFrame, out_root: str,
                         checkpoint: str) -> DataFrame:
    """Drain a multi-topic message stream into one headed CSV data set per topic.

    Each micro-batch writes its decoded, non-corrupt messages to a folder of
    its own, so a batch replayed after a stop adds nothing.  Returns rows per topic.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        write_topic_archive(batch, out_root, batch_id)

    _drain(L.run_batches(messages, load, checkpoint, "archive"))
    return archived_rows(spark, out_root)
