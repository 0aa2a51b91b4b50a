"""Micro-batch loaders of the star schema.

Every loader is a ``foreachBatch`` callback around a batch plan from
:mod:`encore.plans.star`: the batch is de-duplicated, compared with the
stored table (new keys only) and loaded once.  State lives in the tables rather
than in the stream, so late rows are never lost and a restart from the checkpoint
resumes exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import model
from ..functions.time import MS_PER_DAY, instant
from ..operators.versioning import new_rows
from ..plans import star
from ..session import cut_lineage
from ..sources.warehouse import State, Warehouse
from .listen_fact import listen_changes

BatchLoad = Callable[[DataFrame, int], None]


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = 1, **options: str) -> DataFrame:
    """Typed events arriving as files in ``folder`` (one micro-batch per file by default)."""
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_batches(stream: DataFrame, load: BatchLoad, checkpoint: str, name: str,
                available_now: bool = True, on_written: Callable[[int], None] | None = None,
                processing_time: str | None = None, mode: str = "append") -> StreamingQuery:
    """Start a restartable query that hands each micro-batch to ``load``.

    The batch is cached while ``load`` writes one or more tables from it; the result of
    a stateful query (``mode`` "update") is checkpointed, so that its state moves on once.
    ``on_written`` runs after the writes and before the batch commits (for
    metrics or alerts).
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch) if mode == "update" else batch.persist()
        try:
            load(batch, batch_id)
            if on_written is not None:
                on_written(batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.outputMode(mode).foreachBatch(each_batch).queryName(name)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def dimension_load(warehouse: Warehouse, builders: dict[str, Callable[..., DataFrame]], writer: str) -> BatchLoad:
    """Append only the batch's rows whose key the tables do not hold yet."""
    def load(batch: DataFrame, batch_id: int) -> None:
        warehouse.load(writer, batch_id, lambda state: new_members(warehouse, state, batch, builders))
    return load


def new_members(warehouse: Warehouse, state: State, batch: DataFrame,
                builders: dict[str, Callable[..., DataFrame]]) -> dict[str, Callable[[], DataFrame]]:
    """For each dimension, a function that gives the rows of ``batch`` it lacks."""
    def of(name: str) -> Callable[[], DataFrame]:
        return lambda: builders[name](batch, existing=warehouse.read(name, state))
    return {name: of(name) for name in builders}


def new_sessions(warehouse: Warehouse, state: State, batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """A SessionFact placeholder for each session whose first timed listen is in ``batch``."""
    existing = warehouse.read("SessionFact", state).select("userId", "sessionId")
    if stored is not None:
        existing = existing.unionByName(stored.select("userId", "sessionId"))
    return star.session_placeholders(star.session_fact_seed(batch, existing=existing))


def placeholder_load(warehouse: Warehouse, writer: str, stored: DataFrame | None = None) -> BatchLoad:
    """Insert a SessionFact placeholder when a session's first timed listen arrives."""
    def load(batch: DataFrame, batch_id: int) -> None:
        warehouse.load(writer, batch_id, lambda state: {
            "SessionFact": lambda: new_sessions(warehouse, state, batch, stored)})
    return load


def event_fact_load(warehouse: Warehouse, writer: str) -> BatchLoad:
    """Keep the listen fact equal to a one-shot build over all listens so far."""
    def load(batch: DataFrame, batch_id: int) -> None:
        with listen_changes(warehouse, batch) as changes:
            warehouse.load(writer, batch_id, changes.fact_and_history)
    return load


def with_lateness(stream: DataFrame, delay: str = "2 minutes", ts: str = "ts",
                  name: str = "event_time") -> DataFrame:
    """Declare event time (``ts`` in epoch ms) and how late its rows may arrive."""
    return stream.withColumn(name, instant(ts)).withWatermark(name, delay)


def first_seen_state(stream: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Streaming aggregation keeping each user's attributes from their earliest listen.

    Event time is ``ts`` with ``delay`` of declared lateness.  The grouping
    key holds no event time, so no state is evicted and no late row is lost;
    the state holds one row per user.
    """
    attrs = ["firstName", "lastName", "gender", "registration", *star.LOCATION_PARTS]
    events = with_lateness(stream.filter(F.col("ts").isNotNull() & F.col("userId").isNotNull()),
                           delay)
    first = events.groupBy("userId").agg(
        F.min(F.struct("ts", "sessionId", "itemInSession", *attrs)).alias("_f"))
    return first.select(
        "userId", F.col("_f.firstName").alias("firstName"), F.col("_f.lastName").alias("lastName"),
        F.col("_f.gender").alias("gender"), F.col("_f.registration").alias("registration_ts"),
        *[F.col(f"_f.{p}").alias(f"registration_{p}") for p in star.LOCATION_PARTS])


def run_first_seen(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                   writer: str = "first_seen", available_now: bool = True) -> StreamingQuery:
    """Keep first-seen users as state: each batch's updated users go to ``UserFirstSeen``,
    and those new to the dimension to ``UserDim``."""
    def load(updates: DataFrame, batch_id: int) -> None:
        warehouse.load(writer, batch_id, lambda state: {
            "UserFirstSeen": lambda: updates,
            "UserDim": lambda: new_rows(updates, warehouse.read("UserDim", state), ["userId"])})

    return run_batches(first_seen_state(stream), load, checkpoint, writer, available_now, mode="update")


#: Page views without repeats, each week's apart.
DISTINCT_VIEWS = model.TableSpec("PageViews", model.PAGE_VIEW_EVENTS, tuple(model.PAGE_VIEW_EVENTS.fieldNames()),
                                 f"floor(ts / {7 * MS_PER_DAY})")


def distinct_load(warehouse: Warehouse, writer: str, name: str = DISTINCT_VIEWS.name) -> BatchLoad:
    """Append the batch's rows that the table does not hold yet, repeats counted once.

    A repeat has the same event time, so only the stored rows of the weeks that a
    batch touches are read, and no row is dropped for being late.
    """
    columns = warehouse.specs[name].schema.fieldNames()

    # Two hashes over all values, in both orders; hashes pass over nulls, so those are told apart first.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    hashes = [F.xxhash64(nulls, *columns).alias("_a"), F.xxhash64(*reversed(columns), nulls).alias("_b")]

    def load(batch: DataFrame, batch_id: int) -> None:
        def new(state: State) -> DataFrame:
            # The look-up and the choice among repeats both use the one shuffle of the batch.
            fresh = batch.select(*columns, *hashes).repartition("_a", "_b")
            if state.folders[name]:
                stored = warehouse.read(name, state, near=batch).select(*hashes)
                fresh = fresh.join(stored.hint("shuffle_hash"), ["_a", "_b"], "left_anti")
            return fresh.dropDuplicates(["_a", "_b"])
        warehouse.load(writer, batch_id, lambda state: {name: lambda: new(state)})
    return load
