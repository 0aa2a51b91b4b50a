"""Message decoding, quarantine, publishing and file round trips."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import types as T

from encore.model import LISTEN_EVENTS, TOPIC_SCHEMAS
from encore.sources.csv import read_csv, write_csv


def _strict(value: bytes, schema: T.StructType):
    """Brute-force decoder: None when corrupt, else field -> exact value or None."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in schema.fields:
        v = obj.get(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            bits = 63 if isinstance(f.dataType, T.LongType) else 31
            ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** bits <= v < 2 ** bits
            v = v if ok else None
        elif isinstance(f.dataType, T.DoubleType):
            v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        elif v is not None and not isinstance(v, str):
            v = json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else (
                v if isinstance(v, str) else json.dumps(v))
        out[f.name] = v
    return out


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Rows made up for the test: commas, quotes, spaces, newlines, empty text, zeros.
    rows = [("a,b", ' "q" ', "", "00501", -0.0), (None, "line\nbreak", "  ", None, 1e-4),
            ("Ñandú 👍", "back\\slash", None, "0", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, zip string, d double")
    folder = str(tmp_path / "csv")
    write_csv(df, folder)
    write_csv(df, folder)
    back = read_csv(spark, folder, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(list(map(tuple, df.collect())) * 2, key=repr)
    first_lines = [open(os.path.join(folder, f)).readline() for f in os.listdir(folder)
                   if f.endswith(".csv")]
    assert first_lines and all(line.startswith("a,b,c,zip,d") for line in first_lines)


def test_large_csv_extracts_are_split_into_files(spark, tmp_path):
    folder = str(tmp_path / "csv")
    write_csv(spark.range(0, 600_000, 1, 1), folder)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 3
    assert read_csv(spark, folder, spark.range(1).schema).distinct().count() == 600_000


def test_message_lateness_counts(spark, data_dir):
    from collections import Counter
    from datetime import datetime, timezone

    from encore.plans.lateness import message_lateness
    path = os.path.join(data_dir, "sf0.01", "topic_messages.parquet")
    totals, late = Counter(), Counter()
    for m in pq.read_table(path).to_pylist():
        want = _strict(m["value"], TOPIC_SCHEMAS[m["topic"]]) if m["topic"] in TOPIC_SCHEMAS else None
        if want is None or want["ts"] is None:
            continue
        day = datetime.fromtimestamp(want["ts"] // 86_400_000 * 86_400, tz=timezone.utc).date()
        appended = int(m["timestamp"].timestamp() * 1000)
        totals[(m["topic"], day)] += 1
        late[(m["topic"], day)] += appended - want["ts"] > 120_000
    got = message_lateness(spark.read.parquet(path)).collect()
    assert {(r.topic, r.day): r.messages for r in got} == dict(totals)
    assert {(r.topic, r.day): r.late_messages for r in got} == {k: late[k] for k in totals}
