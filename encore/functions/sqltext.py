"""DuckDB text of the key and time expressions, for SQL statements of results.

Each helper renders the same value as its Spark counterpart in
:mod:`encore.functions.keys` and :mod:`encore.functions.time`, so a query
can be stated in plain SQL and compared with its DataFrame plan.
"""

from __future__ import annotations


def part_text(expr: str, is_double: bool = False) -> str:
    if is_double:
        expr = f"(CASE WHEN {expr} = 0 THEN 0.0::DOUBLE ELSE {expr} END)"
    return f"CAST({expr} AS VARCHAR)"


def open_key(*parts: str, doubles: tuple[str, ...] = ()) -> str:
    """DuckDB form of :func:`encore.functions.keys.open_key`."""
    pieces = []
    for p in parts:
        t = part_text(p, p in doubles)
        pieces.append(f"(CASE WHEN {t} IS NULL THEN '~' ELSE strlen({t})::VARCHAR || ':' || {t} END)")
    text = " || ".join(pieces)
    return f"('0x' || substr(md5({text}), 1, 15))::BIGINT"


def md5_key(*parts: str) -> str:
    return "md5(concat_ws('_', " + ", ".join(f"CAST({p} AS VARCHAR)" for p in parts) + "))"


def epoch_second(ms: str) -> str:
    return f"(({ms}) // 1000)"


def utc_day(ms: str) -> str:
    return f"CAST(make_timestamp((({ms}) // 86400000) * 86400000000) AS DATE)"


def event_time(ms: str) -> str:
    return f"make_timestamp((({ms}) // 1000) * 1000000)"


def calendar_parts(ms: str) -> dict[str, str]:
    t = event_time(ms)
    return {
        "year": f"CAST(year({t}) AS INTEGER)",
        "month": f"CAST(month({t}) AS INTEGER)",
        "day": f"CAST(day({t}) AS INTEGER)",
        "hour": f"CAST(hour({t}) AS INTEGER)",
        "minute": f"CAST(minute({t}) AS INTEGER)",
        "second": f"CAST(second({t}) AS INTEGER)",
    }
