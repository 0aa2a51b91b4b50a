"""Similarity links inside one group of n-gram sets, found with a prefix tree."""

from __future__ import annotations

import numpy as np


class _Node:
    __slots__ = ("run", "children", "ends", "least", "most", "member", "mixed")

    def __init__(self, run: np.ndarray, size: int, member: int):
        self.run, self.children, self.ends = run, {}, []
        self.least = self.most = size
        self.member, self.mixed = member, False


class PrefixTree:
    """Sets of numbers in one order, with shared beginnings stored once.

    A search walks down all branches at once and carries the overlap so far. It
    leaves a branch when the elements that remain on either side can no longer
    give enough overlap, or when all sets below already belong to the class of
    the set that is looked up: links are sought between classes only.
    """

    def __init__(self, percent: int, count: int):
        self.percent = percent
        self.root = _Node(np.empty(0, np.int64), 0, -1)
        self.parents = list(range(count))

    def find(self, one: int) -> int:
        while self.parents[one] != one:
            self.parents[one] = self.parents[self.parents[one]]
            one = self.parents[one]
        return one

    def join(self, one: int, other: int) -> None:
        one, other = self.find(one), self.find(other)
        self.parents[max(one, other)] = min(one, other)

    def needed(self, size: int, other: int) -> int:
        """The least overlap of two sets that are similar enough."""
        return -(-self.percent * (size + other) // (100 + self.percent))

    def link(self, member: int, ranks: np.ndarray, size: int, mark: np.ndarray) -> None:
        """Join ``member`` with the class of every similar set in the tree."""
        mark[ranks] = True
        todo = [(self.root, 0, 0)]
        while todo:
            node, overlap, passed = todo.pop()
            for other, other_size in node.ends:
                if overlap >= self.needed(size, other_size):
                    self.join(member, other)
            for child in node.children.values():
                if not child.mixed and self.find(child.member) == self.find(member):
                    continue
                least = max(child.least, -(-self.percent * size // 100))
                if least > child.most or 100 * size < self.percent * least:
                    continue
                shared = overlap + int(np.count_nonzero(mark[child.run]))
                done = passed + len(child.run)
                left = len(ranks) - int(np.searchsorted(ranks, child.run[-1], "right"))
                if shared + min(left, child.most - done) >= self.needed(size, least):
                    todo.append((child, shared, done))
        mark[ranks] = False

    def add(self, member: int, ranks: np.ndarray, size: int) -> None:
        node, rest = self.root, ranks
        while len(rest):
            child = node.children.get(int(rest[0]))
            if child is None:
                child = node.children[int(rest[0])] = _Node(rest, size, member)
                node, rest = child, rest[:0]
                break
            length = min(len(rest), len(child.run))
            differ = np.flatnonzero(child.run[:length] != rest[:length])
            same = int(differ[0]) if len(differ) else length
            if same < len(child.run):
                upper = _Node(child.run[:same], child.least, child.member)
                upper.most, upper.mixed = child.most, child.mixed
                child.run = child.run[same:]
                upper.children[int(child.run[0])] = child
                node.children[int(rest[0])] = child = upper
            child.least, child.most = min(child.least, size), max(child.most, size)
            child.mixed = child.mixed or self.find(child.member) != self.find(member)
            node, rest = child, rest[same:]
        node.ends.append((member, size))


def classes(sets: list[np.ndarray], percent: int, known: list[int] | None = None) -> list[int]:
    """The class of each set: the first position that similarity links reach.

    Two sets link when the intersection is at least ``percent`` per cent of the
    union. Sets hold distinct values; empty ones link with nothing. ``known``
    may give classes that are already joined, as positions.
    """
    tree = PrefixTree(percent, len(sets))
    for member, other in enumerate(known or ()):
        tree.join(member, other)
    if not sets:
        return []
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Frequent values come first, so that similar sets share long beginnings;
    # values of a single set can't add to an overlap and are left out.
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    shared = counts[places] > 1
    mark = np.zeros(len(values) + 1, bool)
    start = 0
    for member, values in enumerate(sets):
        own = slice(start, start + len(values))
        start += len(values)
        ranks = np.sort(rank[places[own][shared[own]]])
        if len(ranks):
            tree.link(member, ranks, len(values), mark)
            tree.add(member, ranks, len(values))
    return [tree.find(member) for member in range(len(sets))]
