"""Ranked search: the best documents for each of many queries, all answered in one pass.

Queries share words, and often the same sets of words. Those sets are found first.
For each document their part of the score is added up once and then used for every
query that holds them: the queries form a graph of partial sums, not a list.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .texts import saved, text_function

#: Queries answered in one pass over the documents. More are taken in several passes.
QUERIES_AT_ONCE = 2000
#: Partial sums that a task holds at a time.
SUMS_AT_ONCE = 4_000_000

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower())


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with repeats."""
    return text.translate(TERM_BYTES).split() if text else []


class SharedSums(NamedTuple):
    """How the scores of all queries follow from those of single terms.

    Sum number ``i`` (counted on from the terms) is that of the earlier sums in
    ``parts[i]``. A query's score is the sum of those in ``queries``.
    """

    parts: list[list[int]]
    queries: list[list[int]]


def share_sums(queries: list[Counter], n_terms: int) -> SharedSums:
    """Find the sets of terms that several queries hold, largest savings first."""
    parts: list[list[int]] = []

    def new_sum(members: list[int]) -> int:
        parts.append(members)
        return n_terms + len(parts) - 1

    # Terms that exactly the same queries hold, equally often, always go together.
    holders = defaultdict(list)
    for number, query in enumerate(queries):
        for term, times in query.items():
            holders[term].append((number, times))
    together = defaultdict(list)
    for term, where in holders.items():
        together[tuple(where)].append(term)
    held: list[set[int]] = [set() for _ in queries]
    repeated: list[list[int]] = [[] for _ in queries]
    for where, terms in together.items():
        part = terms[0] if len(terms) == 1 else new_sum(sorted(terms))
        for number, times in where:
            held[number].add(part)
            repeated[number] += [part] * (times - 1)

    # Then join the pairs that most queries hold, until no two queries share one.
    while True:
        pairs = Counter(pair for query in held for pair in combinations(sorted(query), 2))
        common = [pair for pair, times in pairs.most_common() if times > 1]
        if not common:
            break
        where = defaultdict(set)
        for number, query in enumerate(held):
            for part in query:
                where[part].add(number)
        for left, right in common:
            both = where[left] & where[right]
            if len(both) > 1:
                joined = new_sum([left, right])
                for number in both:
                    held[number] = held[number] - {left, right} | {joined}
                where[left] -= both
                where[right] -= both
    return SharedSums(parts, [sorted(query) + more for query, more in zip(held, repeated)])


class Scorer:
    """Scores batches of documents for all queries and keeps the best ones of each."""

    def __init__(self, sums: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, best: int):
        self.sums, self.weights, self.best = sums, weights, best
        self.n_docs, self.n_terms = n_docs, n_terms
        self.least = np.ones(len(sums.queries), np.int64)
        self.found = [np.zeros((3, 0), np.int64)]
        self.step = max(1, SUMS_AT_ONCE // (len(weights) + len(sums.parts) + len(sums.queries)))

    def add(self, ids: np.ndarray, lengths: np.ndarray, owners: np.ndarray, terms: np.ndarray,
            times: np.ndarray) -> None:
        """Documents, and what they hold: for each (document, term) how often."""
        norms = 75 + 25 * lengths * self.n_docs // self.n_terms
        values = self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norms[owners]))
        for start in range(0, len(ids), self.step):
            end = min(start + self.step, len(ids))
            here = slice(*np.searchsorted(owners, (start, end)))
            self.score(ids[start:end], terms[here], owners[here] - start, values[here])

    def score(self, ids: np.ndarray, terms: np.ndarray, owners: np.ndarray, values: np.ndarray) -> None:
        known = len(self.weights)
        sums = np.zeros((known + len(self.sums.parts), len(ids)), np.int64)
        sums[terms, owners] = values
        for number, members in enumerate(self.sums.parts, known):
            np.add.reduce(sums[members], axis=0, out=sums[number])
        scores = np.stack([sums[parts].sum(axis=0) for parts in self.sums.queries])
        queries, places = np.nonzero(scores >= self.least[:, None])
        self.found.append(np.stack([queries, ids[places], scores[queries, places]]))
        if sum(part.shape[1] for part in self.found) > SUMS_AT_ONCE // 10:
            self.keep_best()

    def keep_best(self) -> np.ndarray:
        """(query, document, score) of the best documents so far; others need at least the last one's score."""
        queries, ids, scores = found = np.concatenate(self.found, axis=1)
        found = found[:, np.lexsort((ids, -scores, queries))]
        firsts = np.searchsorted(found[0], np.arange(len(self.least)))
        ranks = np.arange(found.shape[1]) - firsts[found[0]]
        found = found[:, ranks < self.best]
        last = ranks[ranks < self.best] == self.best - 1
        self.least[found[0][last]] = found[2][last]
        self.found = [found]
        return found


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    A document scores for each term of the item, repeats included, the more the
    rarer the term is, the more often it holds it and the shorter it is (BM25 in
    whole numbers). Only scores above 0 count; equal ones go by ``doc_id``, which must be
    a whole number. Texts without terms, null ones too, find nothing and are not
    found. Documents without an id count in the statistics only; repeated rows are
    documents, and items, of their own. Other columns are not read.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    queries = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    schema = StructType.fromDDL(
        f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    ranked, block = [], []
    for item in queries.toLocalIterator():
        block.append((item.item_id, Counter(terms_of(item.text))))
        if len(block) == QUERIES_AT_ONCE:
            ranked.append(rank_for(texts, block, schema, best))
            block = []
    if block or not ranked:
        ranked.append(rank_for(texts, block, schema, best))
    result = ranked[0]
    for more in ranked[1:]:
        result = result.unionByName(more)
    return result


def rank_for(texts: DataFrame, items: list[tuple], schema: StructType, best: int) -> DataFrame:
    """:func:`rank_documents` for a bounded number of items."""
    items = [(item_id, counted) for item_id, counted in items if counted]
    numbers = {term: number for number, term in enumerate(sorted({t for _, counted in items for t in counted}))}

    def build():
        def work(text: bytes | None) -> tuple:
            terms = terms_of(text)
            held = Counter(filter(numbers.__contains__, terms))
            return len(terms), [numbers[term] for term in held], list(held.values())
        return work

    count = text_function(build, "length long, terms array<int>, times array<long>")
    counted = saved(texts.select("doc_id", count("text").alias("c")).select("doc_id", "c.*").where("length > 0"), "terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.sum("length")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    if not holding:
        return texts.sparkSession.createDataFrame([], schema)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(term, 0) + 1)))
                        for term in range(len(numbers))], np.int64)
    sums = share_sums([Counter({numbers[term]: times for term, times in counted.items()}) for _, counted in items],
                      len(numbers))
    ids = [item_id for item_id, _ in items]
    found = StructType.fromDDL(f"item int, item_id {schema['item_id'].dataType.simpleString()}, doc_id long, score long")
    arrow = to_arrow_schema(found)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sums, weights, n_docs, n_terms, best)
        for batch in batches:
            doc_ids, lengths, terms, times = batch.columns
            owners = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
            scorer.add(doc_ids.to_numpy(), lengths.to_numpy(), owners, terms.flatten().to_numpy(),
                       times.flatten().to_numpy())
        queries, doc_ids, scores = scorer.keep_best()
        yield pa.RecordBatch.from_arrays(
            [pa.array(queries, pa.int32()), pa.array([ids[q] for q in queries], arrow.field("item_id").type),
             pa.array(doc_ids), pa.array(scores)], schema=arrow)

    matching = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (matching.select(F.col("doc_id").cast("long"), "length", "terms", "times").mapInArrow(score, found)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))
