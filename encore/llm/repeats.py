"""Exact substring deduplication by refined suffix buckets.

Removes each byte that a string of 50 bytes covers which also starts in an
earlier document. Sorting all suffixes of a corpus would move many times its
size, so only places around shared anchors are sorted: an anchor is a string of
20 bytes with the lowest hash of some 50-byte string around it, and equal
50-byte strings have equal anchors. Around shared anchors, places are put into
buckets by their first 8 bytes. Sorting places by their bucket and that of a later
place gives the buckets of longer strings, which serve the next step in turn, until
only equal 50-byte strings share a bucket.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import saved, text_function, with_fields

LENGTH, GRAM = 50, 20

#: Places in a 50-byte string where its anchor can begin.
REACH = LENGTH - GRAM + 1

#: About so many anchors, and so many bytes around them, meet in one task.
ANCHORS_PER_GROUP, PLACES_PER_GROUP = 2_000_000, 60_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit bucket number for each pair of them."""
    mixed = left * _MIX
    mixed ^= mixed >> np.uint64(31)
    mixed += right
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(29)
    return mixed


def slide(pick: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``length`` neighbouring values."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the anchors of a text."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    done = 1
    for step in (1, 2, 4, 2, 10):  # strings of 2, 4, 8, 10 and 20 bytes
        hashes = (hashes[:-step] * _MIX) ^ (hashes[step:] + (hashes[:-step] >> np.uint64(29)))
        done += step
    hashes *= _MIX
    hashes ^= hashes >> np.uint64(32)
    lowest = slide(np.minimum, hashes, REACH)
    edge = np.zeros(REACH - 1, np.uint64)
    places = np.flatnonzero(hashes == slide(np.maximum, np.concatenate([edge, lowest, edge]), REACH))
    return hashes[places], places.astype(np.int32)


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def mark(data: bytes) -> int:
    """What is added to places in a text, so that rows with one id and several texts stay apart."""
    return (zlib.crc32(data) >> 1) << 32


def anchor_blocks(groups: int):
    """Sends the anchors of each batch of (id, text) to ``groups`` groups by their hash.

    Of anchors that several texts of a batch share, only those of the first go there:
    the others are known to be shared, and come out under group -1.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = []
            for text in batch.column(1).to_pylist():
                data = encoded(text)
                own, at = anchors(data)
                found.append((own, at + np.int64(mark(data))))
            if not found:
                continue
            hashes = np.concatenate([h for h, _ in found])
            places = np.concatenate([p for _, p in found])
            owners = np.repeat(ids, [len(h) for h, _ in found])
            order = np.lexsort((owners, hashes))
            hashes, places, owners = hashes[order], places[order], owners[order]
            starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
            sizes = np.diff(np.append(starts, len(hashes)))
            first = owners == np.repeat(owners[starts], sizes)
            shared = np.repeat(np.logical_or.reduceat(~first, starts) if len(starts) else starts > 0, sizes)
            group = np.where(first, (hashes % np.uint64(groups)).astype(np.int64), -1)
            rows = []
            for number in np.unique(group[first | shared]).tolist():
                own = np.flatnonzero((group == number) & (first | shared))
                rows.append((number, hashes[own].tobytes(), owners[own].tobytes(), places[own].tobytes(),
                             np.packbits(shared[own]).tobytes()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                ["group", "hashes", "owners", "places", "shared"])
    return work


def shared_anchors(group: pd.DataFrame) -> pd.DataFrame:
    """The places of a group's anchors that occur in two documents."""
    hashes = np.frombuffer(b"".join(group["hashes"]), np.uint64)
    owners = np.frombuffer(b"".join(group["owners"]), np.int64)
    places = np.frombuffer(b"".join(group["places"]), np.int64)
    known = np.concatenate([np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own) // 8).astype(bool)
                            for bits, own in zip(group["shared"], group["owners"])])
    if group["group"].iloc[0] >= 0:
        order = np.lexsort((owners, hashes))
        starts = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]]))
        sizes = np.diff(np.append(starts, len(order)))
        several = owners[order[starts]] != owners[order[starts + sizes - 1]]
        known = known.copy()
        known[order[np.repeat(several, sizes)]] = True
    order = np.flatnonzero(known)
    order = order[np.lexsort((places[order], owners[order]))]  # neighbours that are alike take less disk
    return pd.DataFrame({"id": owners[order], "place": places[order]})


def surroundings(groups: int):
    """Sends the bytes around shared anchors, with their document and place, to ``groups`` groups."""
    before, width = REACH - 1, REACH - 1 + LENGTH

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = []
            for row, id_ in enumerate(batch.column(0).to_pylist()):
                data = encoded(batch.column(1)[row].as_py())
                places = np.unique(batch.column(2)[row].values.to_numpy()) - mark(data)
                places = places[(places >= 0) & (places < len(data))]
                # 0xFF is in no UTF-8 text: strings that reach past an end match nothing.
                padded = np.frombuffer(b"\xff" * before + data + b"\xff" * LENGTH, np.uint8)
                around = np.lib.stride_tricks.sliding_window_view(padded, width)[places]
                grams = np.ascontiguousarray(around[:, before:before + 16]).view(np.uint64)
                number = (join(grams[:, 0], grams[:, 1]) >> np.uint64(8)) % np.uint64(groups)
                parts.append((number.astype(np.int64), around, np.full(len(places), id_), places + mark(data)))
            if parts:
                number, around, ids, places = [np.concatenate(column) for column in zip(*parts)]
                rows = [(n, around[own].tobytes(), ids[own].tobytes(), places[own].tobytes())
                        for n in np.unique(number).tolist() for own in [np.flatnonzero(number == n)]]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                    ["group", "around", "owners", "places"])
    return work


def ranked(values: np.ndarray) -> np.ndarray:
    """The rank of each value among the different ones, found by sorting."""
    return np.unique(values, return_inverse=True)[1].reshape(values.shape).astype(np.uint64)


def refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of longer strings: places share one if they, and those ``offset`` later, did before."""
    return ranked((buckets[:, :-offset] << np.uint64(32)) | buckets[:, offset:])


def repeated_places(group: pd.DataFrame) -> pd.DataFrame:
    """Ranges of places where a 50-byte string starts that an earlier document has too."""
    width = REACH - 1 + LENGTH
    around = np.frombuffer(b"".join(group["around"]), np.uint8).reshape(-1, width)
    owners = np.frombuffer(b"".join(group["owners"]), np.int64)
    places = np.frombuffer(b"".join(group["places"]), np.int64)
    # Copies have equal surroundings: these are looked at once, with their first document.
    _, one, member = np.unique(around.view(f"S{width}")[:, 0], return_index=True, return_inverse=True)
    around = around[one]
    earliest = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(earliest, member, owners)
    outside = np.cumsum(around == 0xFF, axis=1, dtype=np.int32)
    outside = np.pad(outside, ((0, 0), (1, 0)))
    whole = outside[:, LENGTH:] == outside[:, :-LENGTH]
    grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(around, 8, axis=1)).view(np.uint64)[:, :, 0]
    buckets = ranked(grams)
    for offset in (8, 16, 18):  # from strings of 8 bytes to those of 16, 32 and 50
        buckets = refine(buckets, offset)
    first = np.full(int(buckets.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, buckets[whole], np.broadcast_to(earliest[:, None], whole.shape)[whole])
    first = np.where(whole, first[buckets], np.iinfo(np.int64).max)
    found = []
    for at in range(0, len(owners), 16_384):
        own = slice(at, at + 16_384)
        repeated = np.pad(first[member[own]] < owners[own, None], ((0, 0), (1, 1)))
        row, start = np.nonzero(repeated[:, 1:] & ~repeated[:, :-1])
        _, end = np.nonzero(~repeated[:, 1:] & repeated[:, :-1])
        shift = places[own][row] - (REACH - 1)
        found.append(pd.DataFrame({"id": owners[own][row], "start": shift + start, "end": shift + end - 1 + LENGTH}))
    return pd.concat(found).sort_values(["id", "start"])


def cut_bytes(text: str | None, starts: list[int] | None, ends: list[int] | None) -> tuple:
    """Size, removed bytes and runs, and what is left of a text."""
    data = encoded(text)
    ranges = np.array([starts or [], ends or []], np.int64) - mark(data)
    starts, ends = ranges[:, (ranges[0] >= 0) & (ranges[0] < len(data))]
    if not len(starts):
        return len(data), 0, 0, hashlib.sha256(data).hexdigest(), data
    removed = np.zeros(len(data) + 1, np.int64)
    np.add.at(removed, starts, 1)
    np.add.at(removed, ends, -1)
    gone = np.concatenate([[False], np.cumsum(removed[:-1]) > 0, [False]])
    kept = np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes()
    return (len(data), len(data) - len(kept), int(np.count_nonzero(gone[1:] & ~gone[:-1])),
            hashlib.sha256(kept).hexdigest(), kept)


def without_repeated_strings(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with the bytes of each text that no earlier document has in a 50-byte string.

    Texts are taken as UTF-8; documents are ordered by ``key``, a whole number.
    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and ``kept`` (the remaining bytes; a cut can fall inside a
    character). Strings are judged on the input. Null texts and texts of fewer
    than 50 bytes lose nothing, nor do rows with a null key. Rows with the same
    key are one document, also where their texts differ: they take nothing from each other.
    """
    rows = docs.where(F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = rows.mapInArrow(anchor_blocks(1 + size // (16 * ANCHORS_PER_GROUP)),
                             "group long, hashes binary, owners binary, places binary, shared binary")
    salt = F.when(F.col("group") < 0, F.monotonically_increasing_id()).otherwise(0)
    shared = saved(blocks.withColumn("salt", salt).groupBy("group", "salt").applyInPandas(
        lambda group: shared_anchors(group), "id long, place long"), "anchors")
    total = shared.count()
    lists = shared.groupBy("id").agg(F.collect_list("place").alias("places"))
    around = rows.join(lists, "id").select("id", "text", "places").mapInArrow(
        surroundings(1 + total // PLACES_PER_GROUP), "group long, around binary, owners binary, places binary")
    spans = saved(around.groupBy("group").applyInPandas(repeated_places, "id long, start long, end long"), "spans")
    spans = spans.groupBy(F.col("id").alias("__id")).agg(F.collect_list("start").alias("__starts"),
                                                         F.collect_list("end").alias("__ends"))
    clean = text_function(lambda: cut_bytes, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                             "kept binary")
    joined = docs.join(spans, F.col(f"`{key}`") == F.col("__id"), "left")
    return with_fields(joined, clean(F.col(f"`{text}`"), F.col("__starts"), F.col("__ends"))).drop(*spans.columns)
