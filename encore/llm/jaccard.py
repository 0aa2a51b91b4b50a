"""N-gram Jaccard join: groups of documents whose word n-grams are nearly the same.

All sets list their n-grams in one order, common ones last. Two similar sets
then share an n-gram among the first few of both, which gives groups of
candidates; a prefix tree finds the exact links inside each group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .texts import saved, text_function
from .trie import classes

#: Common n-grams that every worker knows. They only order the sets: results don't depend on them.
COMMON = 500_000

#: Texts whose n-grams a worker counts at a time.
COUNTED = 2_000

#: Up to so many sets that share an early n-gram are compared by their counts; more are one candidate group.
COMPARED = 1_000

#: Fewest and most parts in which the n-grams of a set are counted, to tell different sets apart cheaply.
#: Between them a part holds four to eight n-grams, so that long texts differ as clearly as short ones.
LEAST_PARTS, MOST_PARTS = 128, 8_192

#: N-grams that one task holds at a time; larger candidate groups are taken in pairs of parts.
GRAMS_PER_TASK = 4_000_000


def gram_hashes(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text, A-Z in lower case.

    Words end at white space. A text with fewer words than ``length`` is one n-gram.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    grams = np.full(max(0, len(words) - length + 1) if words else 0, length, np.uint64)
    for at in range(length):
        grams = (grams ^ hashes[at:at + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams).view(np.int64)


def common_grams(docs: DataFrame, text: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common n-grams of ``docs``, sorted, and their counts.

    Every few texts tell the n-grams that several of them have.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED):
                sets = [gram_hashes(value, length) for value in batch.column(0).slice(start, COUNTED).to_pylist()]
                grams, counts = np.unique(np.concatenate(sets), return_counts=True)
                often = counts >= 4
                yield pa.RecordBatch.from_arrays([pa.array(grams[often]), pa.array(counts[often])], ["gram", "n"])
        pa.default_memory_pool().release_unused()

    rows = (docs.select(F.col(f"`{text}`")).mapInArrow(count, "gram long, n long").groupBy("gram")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(COMMON).toPandas().sort_values("gram"))
    return rows["gram"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def describe_sets(docs: DataFrame, text: str, length: int, percent: int) -> DataFrame:
    """``docs`` with ``n_grams``, ``digest`` of the whole set, ``counts`` and ``first`` n-grams.

    ``first`` is so long that two sets with the wanted similarity share one of
    them. ``counts`` tells how many n-grams fall into each of some parts.
    """
    common = docs.sparkSession.sparkContext.broadcast(common_grams(docs, text, length))

    def build():
        known, often = common.value

        def work(value: str | None) -> tuple:
            grams = gram_hashes(value, length)
            size = len(grams)
            if not size:
                return 0, None, None, None
            weights = np.zeros(size, np.int64)
            if len(known):
                places = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                weights = np.where(known[places] == grams, often[places], 0)
            first = np.lexsort((grams, weights))[:size + (-percent * size // 100) + 1]
            parts = min(max(LEAST_PARTS, 1 << (size // 8).bit_length()), MOST_PARTS)
            counts = np.minimum(np.bincount((grams >> 40) % parts, minlength=parts), 255).astype(np.uint8)
            return size, hashlib.md5(grams.tobytes()).digest(), counts.tobytes(), grams[first].tolist()

        return work

    fields = text_function(build, "n_grams long, digest binary, counts binary, first array<long>")
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(*kept, fields(F.col(f"`{text}`")).alias("s")).select(*kept, "s.*")


def fold(counts: np.ndarray, parts: int) -> np.ndarray:
    """Rows of counts, summed up to ``parts`` parts."""
    return counts.reshape(len(counts), -1, parts).sum(1, dtype=np.int32)


def compare_counts(percent: int):
    """Joins, inside each list of (id, n_grams, counts), the sets that may be similar.

    Two sets differ at least by what their sizes and their counts differ, so most
    pairs of different texts need no closer look.
    """

    def work(members: list[dict]) -> tuple:
        ids = np.array([m["id"] for m in members])
        sizes = np.array([m["n_grams"] for m in members])
        widths = np.array([len(m["counts"]) for m in members])
        row, tables = np.zeros(len(members), np.int64), {}
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            row[own] = np.arange(len(own))
            tables[width] = np.frombuffer(b"".join(members[i]["counts"] for i in own), np.uint8).reshape(-1, width)
        links, unseen = [], np.ones(len(members), bool)
        for start in range(len(members)):
            reached = [start] if unseen[start] else []
            unseen[start] = False
            while reached:
                one = reached.pop()
                total = sizes + sizes[one]
                most = total - 2 * -(-percent * total // (100 + percent))
                able = unseen & (np.abs(sizes - sizes[one]) <= most)
                for width in np.unique(widths[able]).tolist():
                    others = np.flatnonzero(able & (widths == width))
                    parts = min(width, int(widths[one]))
                    mine = fold(tables[int(widths[one])][row[one]][None], parts)
                    apart = np.abs(fold(tables[width][row[others]], parts) - mine).sum(1)
                    near = others[apart <= most[others]]
                    links += [{"a": int(other), "b": int(ids[one])} for other in ids[near]]
                    reached.extend(near.tolist())
                    unseen[near] = False
        return (links,)

    return text_function(lambda: work, "links array<struct<a:long,b:long>>")


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component): groups of sets that hold all similar pairs between them."""
    rows = sets.select(F.explode("first").alias("gram"), "id")
    repeated = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")).where("n > 1")
    rows = saved(rows.join(repeated.hint("merge"), "gram"), "early")
    together = rows.where(F.col("n") > COMPARED).select(F.col("id").alias("a"), F.col("low").alias("b"))
    # Neighbouring n-grams are mostly shared by the same sets, which are compared once.
    lists = (rows.where(F.col("n") <= COMPARED).groupBy("gram").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .select("ids").distinct())
    lists = (lists.select(F.xxhash64("ids").alias("list"), F.explode("ids").alias("id"))
             .join(sets.select("id", "n_grams", "counts"), "id").groupBy("list")
             .agg(F.collect_list(F.struct("id", "n_grams", "counts")).alias("members")))
    compared = lists.select(F.explode(compare_counts(percent)("members")["links"]).alias("l")).select("l.a", "l.b")
    return components(together.union(compared))


def similar_texts(members: DataFrame, length: int, percent: int) -> DataFrame:
    """Links (a, b) between the similar texts of each candidate group.

    ``members`` has ``id``, ``text``, ``component`` and ``n_grams``. A group too large
    for one task is cut into parts; each pair of parts then is a task.
    """
    total = members.groupBy("component").agg(F.sum("n_grams").alias("total"))
    parts = F.ceil(F.col("total") * 2 / GRAMS_PER_TASK).cast("int")
    parts = F.when(F.col("total") > GRAMS_PER_TASK, parts).otherwise(1)
    placed = (members.join(saved(total.select("component", parts.alias("parts")), "parts"), "component")
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least("part", other).alias("i"), F.greatest("part", other).alias("j")))
    pairs = F.filter(pairs, lambda pair: (pair.i != pair.j) | (F.col("parts") == 1))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids = group["id"].to_numpy()
        found = classes([gram_hashes(value, length) for value in group["text"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[found]})

    return (placed.select("component", "id", "text", F.explode(pairs).alias("pair"))
            .groupBy("component", "pair").applyInPandas(link, "a long, b long").where("a != b"))


def similar_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 3,
                   percent: int = 90) -> DataFrame:
    """The group of each document: ``key``, ``n_grams`` and ``component_id``.

    Two documents link when the intersection of their sets of word n-grams is at
    least ``percent`` per cent of the union; ``component_id`` is the smallest
    ``key`` that links reach. Documents without words link with nothing and keep
    their own key. Equal texts always share a group, and so do rows with the same
    key. Rows with a null key come back with a null group.
    """
    docs = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    sets = saved(describe_sets(docs, "text", length, percent), "sets")
    known = sets.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
    # Equal sets are compared once, through the row with the smallest key.
    distinct = saved(known.groupBy("digest").agg(F.min_by(F.struct("id", "n_grams", "counts", "first"), "id").alias("s"))
                     .select("digest", "s.*"), "distinct")
    groups = candidate_groups(distinct, percent)
    sizes = distinct.groupBy("id").agg(F.max("n_grams").alias("n_grams"))
    members = saved(groups.withColumnRenamed("node", "id").join(sizes, "id"), "members")
    links = similar_texts(docs.join(members, "id"), length, percent)
    found = saved(components(links), "components")
    owner = distinct.select("digest", F.col("id").alias("low"))
    rows = sets.select("id", "n_grams", "digest").join(owner, "digest", "left")
    rows = rows.join(found, rows["low"] == found["node"], "left")
    return rows.select(F.col("id").alias(key), "n_grams",
                       F.when(F.col("id").isNotNull(), F.coalesce("component", "low", "id")).alias("component_id"))
