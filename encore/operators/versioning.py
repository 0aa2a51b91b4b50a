"""Insert-only loads and slowly changing dimensions of type 2.

Plain Parquet tables have no ``MERGE``.  The SCD2 operators are therefore
pure functions from (stored history, incoming rows) to the new history; a
loader appends only the rows that changed.  Validity intervals are
half-open ``[record_valid_from, record_valid_to)`` in epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .first_row import first_by
from .neighbours import DEFAULT_ROWS_PER_BUCKET, with_neighbours


def new_rows(batch: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (the insert-only load step).

    Keys compare null-safely, so a null part is a value of its own.  Only the
    key columns of ``existing`` are scanned, and they are first reduced to
    the keys the batch brings: a micro-batch's distinct keys are small, so
    Spark broadcasts them and the stored table is filtered where it is read
    instead of being shuffled.
    """
    keys = list(keys)
    probe = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct()
    stored = existing.select(*[F.col(k).alias(f"_s_{k}") for k in keys])
    stored = stored.join(probe, on=[F.col(f"_s_{k}").eqNullSafe(F.col(f"_b_{k}")) for k in keys],
                         how="left_semi")
    return batch.join(stored, on=[batch[k].eqNullSafe(F.col(f"_s_{k}")) for k in keys],
                      how="left_anti")


def open_version(df: DataFrame, valid_from: str | Column | int) -> DataFrame:
    """Stamp rows as open versions starting at ``valid_from``."""
    start = F.lit(valid_from) if isinstance(valid_from, int) else (
        F.col(valid_from) if isinstance(valid_from, str) else valid_from)
    return df.withColumns({
        "record_valid_from": start.cast("long"),
        "record_valid_to": F.lit(None).cast("long"),
        "is_record_valid": F.lit(1),
    })


def close_version(df: DataFrame, valid_to: str | Column | int) -> DataFrame:
    """Close versions at ``valid_to``."""
    end = F.lit(valid_to) if isinstance(valid_to, int) else (
        F.col(valid_to) if isinstance(valid_to, str) else valid_to)
    return df.withColumns({"record_valid_to": end.cast("long"), "is_record_valid": F.lit(0)})


def combine_versions(closed: DataFrame, opened: DataFrame) -> DataFrame:
    """Bag union of two version sets, matched by column name."""
    return closed.unionByName(opened)


def superseded_versions(existing: DataFrame, incoming: DataFrame, keys: Sequence[str],
                        valid_from: str = "record_valid_from") -> DataFrame:
    """Pairs of an open stored version and an incoming version that replaces it.

    An incoming version replaces every open stored version of its key that
    started earlier.  Returns the keys, ``old_valid_from`` and ``new_valid_from``.
    """
    keys = list(keys)
    old = existing.filter(F.col("is_record_valid") == 1).select(
        *keys, F.col(valid_from).alias("old_valid_from"))
    new = incoming.select(*keys, F.col(valid_from).alias("new_valid_from"))
    return (old.join(new, on=keys, how="inner")
               .filter(F.col("new_valid_from") > F.col("old_valid_from"))
               .select(*keys, "old_valid_from", "new_valid_from"))


def classify_against_stored(incoming: DataFrame, stored: DataFrame, keys: Sequence[str],
                            time_col: str, stored_time_col: str) -> DataFrame:
    """Label incoming rows ``new``, ``unchanged`` or ``changed`` against open versions.

    ``new``: no open stored version has the key; ``unchanged``: one has the
    same time; ``changed``: otherwise.  ``stored_<time>`` is the greatest time
    among the open versions of the key.  Two look-ups (an exact match and a
    per-key maximum) keep a key with many versions from multiplying rows.
    """
    keys = list(keys)
    open_rows = stored.filter(F.col("is_record_valid") == 1)
    latest = open_rows.groupBy(*keys).agg(F.max(stored_time_col).alias("_stored_max"))
    exact = (open_rows.select(*keys, F.col(stored_time_col).alias(time_col)).distinct()
                      .withColumn("_same", F.lit(True)))
    out = (incoming.join(latest, on=keys, how="left")
                   .join(exact, on=[*keys, time_col], how="left"))
    status = (F.when(F.col("_stored_max").isNull(), F.lit("new"))
                .when(F.col("_same"), F.lit("unchanged"))
                .otherwise(F.lit("changed")))
    return out.withColumns({"status": status, f"stored_{stored_time_col}": F.col("_stored_max")}) \
              .drop("_stored_max", "_same")


def refresh_changes(history: DataFrame, current: DataFrame, keys: Sequence[str],
                    measures: Sequence[str], as_of: int) -> DataFrame:
    """The rows an SCD2 refresh changes: closed copies of superseded versions
    and the new open versions.

    Per key, ``current`` is compared null-safely on ``measures`` with the open
    version that started last.  Equal: nothing changes.  Different, or the key
    has no open version: every open version of the key closes at ``as_of`` and
    a new version opens at ``as_of``.  An append-only store appends exactly
    these rows; readers take the latest row per (key, ``record_valid_from``).
    """
    keys, measures = list(keys), list(measures)
    latest_open = (history.filter(F.col("is_record_valid") == 1)
                          .groupBy(*keys)
                          .agg(F.max(F.struct("record_valid_from", *measures)).alias("_open")))
    equal = F.lit(True)
    for m in measures:
        equal = equal & F.col(f"_open.{m}").eqNullSafe(F.col(m))
    changed = (current.join(latest_open, on=keys, how="left")
                      .filter(F.col("_open").isNull() | ~equal))
    # A new version must start after the version it supersedes; otherwise
    # the history would hold an inverted interval, so the run fails.
    start = F.when(F.col("_open.record_valid_from") >= F.lit(as_of), F.raise_error(F.lit(
        f"refresh time {as_of} is not after an open version it supersedes"))).otherwise(
        F.lit(as_of)).cast("long")
    cols = history.columns
    closed = close_version(
        history.filter(F.col("is_record_valid") == 1).join(changed.select(*keys), on=keys,
                                                           how="left_semi"), as_of).select(*cols)
    opened = open_version(changed, start).drop("_open").select(*cols)
    return combine_versions(closed, opened)


def refresh_versions(history: DataFrame, current: DataFrame, keys: Sequence[str],
                     measures: Sequence[str], as_of: int) -> DataFrame:
    """The whole history after an SCD2 refresh (see :func:`refresh_changes`).

    Keys absent from ``current`` keep their rows, and repeating a refresh
    with the same input changes nothing.
    """
    keys = list(keys)
    changes = refresh_changes(history, current, keys, measures, as_of)
    closed_keys = changes.filter(F.col("is_record_valid") == 0).select(
        *keys, "record_valid_from").distinct().withColumn("_closed", F.lit(True))
    kept = (history.join(closed_keys, on=[*keys, "record_valid_from"], how="left")
                   .filter(F.col("_closed").isNull() | (F.col("is_record_valid") != 1))
                   .drop("_closed"))
    return combine_versions(kept.select(*history.columns), changes)


def versions_as_of(history: DataFrame, at: int) -> DataFrame:
    """The versions valid at time ``at``: ``record_valid_from <= at`` and
    ``at < record_valid_to`` (an open version has no end)."""
    return history.filter((F.col("record_valid_from") <= F.lit(at))
                          & (F.col("record_valid_to").isNull() | (F.col("record_valid_to") > F.lit(at))))


def version_by_time(stored: DataFrame, incoming: DataFrame, keys: Sequence[str],
                    time_col: str, values: Sequence[str],
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """SCD2 keyed by event time: the full version history of every key.

    A version is identified by (key, ``time_col``).  Stored versions are kept
    once each; every incoming time not yet stored for its key adds a version.
    Versions of a key are then chained by time: ``record_valid_from`` is the
    version's time, ``record_valid_to`` the next version's time, and only the
    last version is open.  A re-delivered copy of a stored version changes
    nothing, so the operator is idempotent.
    """
    keys, values = list(keys), list(values)
    cols = [*keys, time_col, *values]
    both = (stored.select(*cols, F.lit(0).alias("_src"))
                  .unionByName(incoming.select(*cols, F.lit(1).alias("_src"))))
    # One row per version: a stored version wins over an incoming copy, then
    # the smallest remaining values.
    versions = first_by(both, [*keys, time_col], ["_src", *values], values)
    chained = with_neighbours(versions, keys, [time_col], [time_col],
                              rows_per_bucket=rows_per_bucket, next_name="_nx")
    return chained.select(
        *cols,
        F.col(time_col).alias("record_valid_from"),
        F.col(f"_nx.{time_col}").alias("record_valid_to"),
        F.when(F.col("_nx").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_record_valid"))
