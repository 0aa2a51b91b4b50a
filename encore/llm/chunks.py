"""Substring deduplication by content-defined chunks.

Texts are cut where a rolling hash of the last bytes is lowest among its
neighbours. A cut depends on nearby bytes only, so a passage that two texts
share has the same chunks in both, whatever stands before it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import saved, text_function, with_fields

#: One random number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32)

#: A cut has the lowest hash of so many bytes to either side; chunks are about twice as long.
REACH = 24

#: Repeated chunks count from so many bytes in a row. Short lines that many texts have stay.
LEAST_RUN = 100


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the last 32 bytes: hash = 2 * hash + GEAR[byte]."""
    hashes = GEAR[data]
    for power in range(5):
        step = 1 << power
        hashes[step:] += hashes[:-step] << np.uint32(step)
    return hashes


def lowest(hashes: np.ndarray, length: int) -> np.ndarray:
    """At each place, the lowest of ``length`` hashes from there on; places past the end count as highest."""
    low = np.concatenate([hashes, np.full(length, 0xFFFFFFFF, np.uint32)])
    done = 1
    while done < length:
        step = min(done, length - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return low[:len(hashes)]


def cut_places(data: bytes) -> list[int]:
    """Starts of the chunks of UTF-8 text, and its end."""
    if not data:
        return [0]
    values = np.frombuffer(data, np.uint8)
    hashes = gear_hashes(values)
    after = lowest(hashes, REACH + 1)
    before = lowest(hashes[::-1], REACH + 1)[::-1]
    cut = (hashes == after) & (hashes == before)
    cut[1:] &= hashes[1:] != hashes[:-1]
    cut[1:] &= (values[1:] & 0xC0) != 0x80  # never inside a character
    places = np.flatnonzero(cut)
    return [0, *places[places > 0].tolist(), len(data)]


def chunks(text: str | None) -> tuple:
    """Digest, start and end of each chunk of a text, in bytes."""
    data = (text or "").encode("utf-8", "replace")
    places = cut_places(data)
    return ([{"digest": xxhash.xxh3_64_intdigest(data[start:end]) - (1 << 63), "start": start, "end": end}
             for start, end in zip(places, places[1:])],)


def long_runs(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Neighbouring chunks joined to runs, without those shorter than ``LEAST_RUN``."""
    runs: list[tuple[int, int]] = []
    for start, end in zip(sorted(starts), sorted(ends)):
        if runs and start == runs[-1][1]:
            runs[-1] = (runs[-1][0], end)
        else:
            runs.append((start, end))
    return [run for run in runs if run[1] - run[0] >= LEAST_RUN]


def cut_runs(text: str | None, starts: list[int] | None, ends: list[int] | None) -> tuple:
    data = (text or "").encode("utf-8", "replace")
    runs = long_runs(starts or [], ends or [])
    if not runs:
        return text, len(data), 0, 0, hashlib.sha256(data).hexdigest()
    edges = [0, *[place for run in runs for place in run], len(data)]
    kept = b"".join(data[start:end] for start, end in zip(edges[::2], edges[1::2]))
    return kept.decode(), len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()


def without_repeated_chunks(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with runs of chunks cut that a document with a smaller ``key`` has too.

    The text column holds what is kept. Adds ``n_bytes``, ``n_removed`` (bytes),
    ``n_spans`` and ``kept_sha256``. The first document with a chunk keeps it, and
    a chunk that only one document repeats stays. Null and empty texts have no
    chunks. Rows with the same key don't count as different documents, and rows
    with a null key stay whole.
    """
    new = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in new])
    cut = text_function(lambda: chunks, "chunks array<struct<digest:long,start:int,end:int>>")
    rows = saved(docs.where(F.col(f"`{key}`").isNotNull())
                 .select(F.col(f"`{key}`").alias("id"), cut(F.col(f"`{text}`")).alias("c"))
                 .select("id", F.explode("c.chunks").alias("c")).select("id", "c.*"), "chunks")
    owners = (rows.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where(F.col("first") < F.col("last")).select("digest", "first"))
    repeated = (rows.join(owners, "digest").where(F.col("id") > F.col("first")).groupBy(F.col("id").alias("__id"))
                .agg(F.collect_set("start").alias("__starts"), F.collect_set("end").alias("__ends")))
    clean = text_function(lambda: cut_runs, f"`{text}` string, n_bytes long, n_removed long, n_spans long, "
                                            "kept_sha256 string")
    joined = docs.join(repeated, F.col(f"`{key}`") == F.col("__id"), "left")
    return with_fields(joined, clean(F.col(f"`{text}`"), F.col("__starts"), F.col("__ends"))).drop(*repeated.columns)
