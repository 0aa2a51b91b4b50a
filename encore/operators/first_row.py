"""One row per key, chosen by an explicit order.

``first_by`` is a plain grouped ``min`` over a struct whose leading fields
are the order columns.  Unlike a ``row_number`` window it aggregates
partially on the map side, so a key holding a large share of all rows is
reduced before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(col: str) -> list[Column]:
    """Order fields placing nulls of ``col`` after its values."""
    return [F.col(col).isNull().alias(f"_nl_{col}"), F.col(col)]


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             values: Sequence[str] | None = None, last: bool = False) -> DataFrame:
    """For each key, the values of the row that sorts first by ``order``.

    ``order`` fields compare left to right with nulls first; ties are broken
    by the remaining ``values`` so the choice never depends on arrival.
    Returns ``keys`` followed by ``values`` (by default every other column).
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [o for o in order if isinstance(o, str)]
    if values is None:
        values = [c for c in df.columns if c not in keys]
    tie = [c for c in values if c not in order_names]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(c).alias(f"_v_{c}") for c in tie]
    for c in values:
        if c in order_names and c not in tie:
            fields.append(F.col(c).alias(f"_v_{c}"))
    agg = F.max if last else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first._v_{c}").alias(c) for c in values])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows (re-deliveries) counted once."""
    return df.distinct()
