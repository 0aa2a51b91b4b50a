"""Surrogate keys.

A key hashes the text of its natural-key parts, so facts and dimensions
agree on keys without any look-up.  Three encodings are offered:

``open``    (default) 60-bit key: the first 15 hex digits of the MD5 of an
            unambiguous text, ``<byte length>:<text>`` per part and ``~``
            for a null part.  ``("a_b", "c")`` and ``("a", "b_c")`` get
            different keys, and nulls are kept apart from empty text.
``murmur``  Spark's 32-bit Murmur3 (seed 42) of the parts joined by ``_``
            with nulls skipped, widened to ``long``: the integer keys an
            existing warehouse already holds.
``md5``     the 32-digit hexadecimal MD5 of the same ``_``-joined text.

The 32-bit keys collide (a collision silently merges two rows), so they are
offered for parity with stored data only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Natural-key parts of each surrogate key, in hashing order.
RECIPES: dict[str, tuple[str, ...]] = {
    "SongSK": ("song", "artist"),
    "LocationSK": ("city", "zip", "state", "lon", "lat"),
    "DateSK": ("year", "month", "day"),
    "DateTimeSK": ("year", "month", "day", "hour", "minute", "second"),
    "EventSK": ("sessionId", "itemInSession"),
    "SessionSK": ("userId", "sessionId"),
}


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _part_text(col: Column, dtype: T.DataType | None) -> Column:
    # -0.0 and 0.0 are equal values and must give equal keys.
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def open_key_text(*parts: Column, types: tuple[T.DataType | None, ...] | None = None) -> Column:
    """Prefix-free text of the parts: equal exactly when all parts are equal."""
    types = types or (None,) * len(parts)
    pieces = []
    for part, dtype in zip(parts, types):
        text = _part_text(part, dtype)
        pieces.append(F.when(text.isNull(), F.lit("~"))
                      .otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.concat(*pieces)


def open_key(*parts: Column, types: tuple[T.DataType | None, ...] | None = None) -> Column:
    """60-bit key from the MD5 of :func:`open_key_text`."""
    digest = F.md5(open_key_text(*parts, types=types))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def joined_text(*parts: Column) -> Column:
    """Parts rendered as text and joined by ``_``, nulls skipped."""
    return F.concat_ws("_", *[p.cast("string") for p in parts])


def murmur_key(*parts: Column) -> Column:
    """32-bit Murmur3 of :func:`joined_text`, widened to ``long``."""
    return F.hash(joined_text(*parts)).cast("long")


def md5_key(*parts: Column) -> Column:
    """Hexadecimal MD5 of :func:`joined_text`."""
    return F.md5(joined_text(*parts))


def surrogate_key(df: DataFrame, name: str, method: str = "open",
                  parts: tuple[str, ...] | None = None) -> Column:
    """Key ``name`` over the columns of ``df`` named by its recipe."""
    parts = parts or RECIPES[name]
    cols = [F.col(p) for p in parts]
    if method == "open":
        types = tuple(df.schema[p].dataType for p in parts)
        return open_key(*cols, types=types)
    if method == "murmur":
        return murmur_key(*cols)
    if method == "md5":
        return md5_key(*cols)
    raise ValueError(f"unknown key method {method!r}")


def with_keys(df: DataFrame, names: tuple[str, ...] | list[str], method: str = "open") -> DataFrame:
    """Add the named surrogate keys to ``df`` in one projection."""
    return df.withColumns({name: surrogate_key(df, name, method) for name in names})
