"""Column-level operators: conforming to a schema, normalising extracts,
and equality look-ups."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import instant


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename, cast and order columns to ``schema``; absent columns become null."""
    renames = renames or {}
    source = {renames.get(c, c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        if field.name in source:
            cols.append(F.col(source[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def snake_case(name: str) -> str:
    """``itemInSession`` -> ``item_in_session``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()


def normalize_extract(df: DataFrame, time_cols: Sequence[str] = ("ts", "registration"),
                      drop: Sequence[str] = ("zip", "lon", "lat", "user_agent"),
                      renames: dict[str, str] | None = None) -> DataFrame:
    """Analysis-friendly extract: snake_case names, epoch-ms columns as timestamps.

    ``ts`` is renamed ``timestamp``; columns named in ``drop`` (after
    renaming) are left out.  Values are otherwise unchanged.
    """
    renames = {"ts": "timestamp", **(renames or {})}
    cols = []
    for c in df.columns:
        name = renames.get(c, snake_case(c))
        if name in drop:
            continue
        value = instant(c) if c in time_cols else F.col(c)
        cols.append(value.alias(name))
    return df.select(*cols)


def find_events(df: DataFrame, lookups: DataFrame, time_col: str = "ts") -> DataFrame:
    """Rows matching any look-up: equal on the look-up's key columns and
    ``from_ts <= time < to_ts``.

    ``lookups`` has the key columns (for example ``userId`` and ``artist``)
    plus ``from_ts`` and ``to_ts``.  Many look-ups run as one join; a null
    in a look-up matches nothing.  Rows come back unchanged, repeats kept.
    """
    keys = [c for c in lookups.columns if c not in ("from_ts", "to_ts")]
    matched = df.join(lookups, on=keys, how="inner").filter(
        (F.col(time_col) >= F.col("from_ts")) & (F.col(time_col) < F.col("to_ts")))
    return matched.select(*df.columns)
