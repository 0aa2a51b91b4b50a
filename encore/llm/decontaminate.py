"""Benchmark decontamination: finds test passages in training texts and cuts them out."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import saved, text_function, with_fields

#: Words of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: The same over UTF-8 bytes: A-Z become a-z, and all that is in no word becomes a space.
NORMAL = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

#: Windows that one scan sends to every worker; more windows take more scans.
WINDOWS_PER_SCAN = 500_000


def item_windows(items: DataFrame, item: str, text: str, length: int) -> DataFrame:
    """Each distinct (item, window) of ``length`` words; a shorter item is one window."""
    lowered = F.translate(F.col(f"`{text}`"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")
    last = F.greatest(F.lit(1), F.size("words") - length + 1)
    return (items.select(F.col(f"`{item}`").cast("string").alias("item"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item", "words", F.explode(F.sequence(F.lit(1), last)).alias("at"))
            .select("item", F.array_join(F.slice("words", F.col("at"), length), " ").alias("window"))
            .distinct())


class WindowScanner:
    """Looks up the windows of a text in a set of test windows."""

    def __init__(self, rows: list[tuple[str | None, str]]):
        self.index: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], list[str | None]] = {}
        for item, window in rows:
            words = window.encode().split(b" ")
            key = tuple(self.index.setdefault(word, len(self.index) + 1) for word in words)
            self.items.setdefault(key, []).append(item)
        self.lengths = sorted({len(key) for key in self.items})

    def scan(self, text: str | None, hits: list[int], items: list[str | None]) -> tuple:
        """Number of words; the hit word ranges and items, joined with those given."""
        words = (text or "").encode("utf-8", "replace").translate(NORMAL).split()
        # Words that occur in no test window are 0, so only runs of other words need a look-up.
        known = np.fromiter(map(self.index.get, words, repeat(0)), np.int64, len(words))
        before = np.concatenate([[0], np.cumsum(known > 0)])
        covered = np.zeros(len(words) + 1, np.int64)
        for start, end in zip(hits[::2], hits[1::2]):
            covered[start] += 1
            covered[end] -= 1
        found = set(items)
        for length in self.lengths:
            if length <= len(words):
                for at in np.flatnonzero(before[length:] - before[:-length] == length).tolist():
                    owners = self.items.get(tuple(known[at:at + length].tolist()))
                    if owners:
                        found.update(owners)
                        covered[at] += 1
                        covered[at + length] -= 1
        if not found:
            return len(words), [], []
        hit = np.concatenate([[False], np.cumsum(covered[:-1]) > 0, [False]])
        edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
        return len(words), edges, sorted(found, key=lambda i: (i is not None, i))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", length: int = 10) -> DataFrame:
    """``docs`` with what each text shares with the texts of ``benchmark``.

    Words are compared with A-Z in lower case. A window is ``length`` consecutive
    words of an item; an item of fewer words is one window. Adds ``n_words``,
    ``hits`` (starts and ends, in turn, of the word ranges that windows cover)
    and ``items`` (ids, as strings, of items with a window in the text).
    Null and empty texts have no words and no hits; so do all texts if the
    benchmark is empty. Repeated items count once, repeated documents each.

    A scan holds at most ``WINDOWS_PER_SCAN`` windows in each worker; a larger
    benchmark is taken in several scans, with the table saved between them.
    """
    windows = saved(item_windows(benchmark, item, item_text, length), "windows")
    scans = max(1, -(-windows.count() // WINDOWS_PER_SCAN))
    part = F.pmod(F.xxhash64("item", "window"), F.lit(scans))
    names = [c for c in docs.columns if c.lower() not in ("n_words", "hits", "items")]
    docs = docs.select(*[F.col(f"`{c}`") for c in names],
                       F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for number in range(scans):
        rows = [tuple(row) for row in windows.where(part == number).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(rows)

        def build(shared=shared):
            return WindowScanner(shared.value).scan

        leaks = text_function(build, "n_words long, hits array<int>, items array<string>")
        docs = with_fields(docs, leaks(F.col(f"`{text}`"), F.col("hits"), F.col("items")))
        if number + 1 < scans:
            docs = saved(docs, "leaks")
            shared.unpersist()
    return docs


def cut_words(text: str, hits: list[int]) -> str:
    """``text`` without the word ranges in ``hits``."""
    spans = [match.span() for match in WORD.finditer(text)]
    parts, last = [], 0
    for start, end in zip(hits[::2], hits[1::2]):
        parts.append(text[last:spans[start][0]])
        last = spans[end - 1][1]
    return "".join(parts) + text[last:]


def without_leaks(found: DataFrame, text: str = "text", most: float = 0.5) -> DataFrame:
    """The result of ``find_leaks`` with leaked passages cut out of the texts.

    Documents of which the passages are more than ``most`` of all words are left out.
    """
    n_hit = hit_words(F.col("hits"))
    cut = text_function(lambda: lambda value, hits: (cut_words(value, hits) if hits else value,), "cut string")
    kept = found.where(n_hit <= most * F.col("n_words"))
    return kept.withColumn(text, F.when(F.size("hits") > 0, cut(F.col(f"`{text}`"), F.col("hits"))["cut"])
                           .otherwise(F.col(f"`{text}`")))


def hit_words(hits: Column) -> Column:
    """How many words lie in the ranges of ``hits``."""
    lengths = F.transform(hits, lambda edge, at: F.when(at % 2 == 1, edge).otherwise(-edge))
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, edge: total + edge)
