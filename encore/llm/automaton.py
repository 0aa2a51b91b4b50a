"""Regular expressions compiled to deterministic automata over bytes.

Supports literals, ``\\xHH`` and escaped characters, classes, groups (also
``(?i:...)`` for either case of A-Z), ``|``, ``?``, ``*``, ``+`` and ``{n,}``.
Patterns hold ASCII characters only.
"""

from __future__ import annotations

from collections import defaultdict

#: In a row of transitions, the place after the 256 bytes holds the rules that match here.
MATCHED = 256


class _Parser:
    """Turns a pattern into nested tuples: set, cat, alt, opt, star."""

    def __init__(self, pattern: str):
        self.pattern, self.at, self.fold = pattern, 0, False

    def peek(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return options[0] if len(options) == 1 else ("alt", *options)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() and self.peek() not in "|)":
            part = self.atom()
            while self.peek() and self.peek() in "?*+{":
                mark = self.take()
                if mark == "?":
                    part = ("opt", part)
                elif mark == "*":
                    part = ("star", part)
                else:
                    least = 1
                    if mark == "{":
                        end = self.pattern.index(",}", self.at)
                        least, self.at = int(self.pattern[self.at:end]), end + 2
                    part = ("cat", *[part] * least, ("star", part))
            parts.append(part)
        return ("cat", *parts)

    def atom(self) -> tuple:
        char = self.take()
        if char == "(":
            fold = self.fold
            for opening, folded in (("?:", fold), ("?i:", True)):
                if self.pattern.startswith(opening, self.at):
                    self.at += len(opening)
                    self.fold = folded
            inner = self.choice()
            self.take()
            self.fold = fold
            return inner
        if char == "[":
            members: set[int] = set()
            while self.peek() != "]":
                low = high = self.code(self.take())
                if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                    self.take()
                    high = self.code(self.take())
                members.update(range(low, high + 1))
            self.take()
            return ("set", self.cases(members))
        return ("set", self.cases({self.code(char)}))

    def code(self, char: str) -> int:
        if char != "\\":
            return ord(char)
        char = self.take()
        if char != "x":
            return ord(char)
        self.at += 2
        return int(self.pattern[self.at - 2:self.at], 16)

    def cases(self, codes: set[int]) -> frozenset[int]:
        if self.fold:
            codes = codes | {ord(chr(c).swapcase()) for c in codes if chr(c).isalpha()}
        return frozenset(codes)


def _reversed(tree: tuple) -> tuple:
    if tree[0] == "set":
        return tree
    parts = [_reversed(part) for part in tree[1:]]
    return (tree[0], *(parts[::-1] if tree[0] == "cat" else parts))


def _shortest(tree: tuple) -> tuple:
    """``tree`` without what its end may repeat or leave out: where it first matches, so does this."""
    if tree[0] == "cat":
        parts = list(tree[1:])
        while parts and parts[-1][0] in ("star", "opt"):
            parts.pop()
        return ("cat", *parts[:-1], *map(_shortest, parts[-1:]))
    return ("alt", *map(_shortest, tree[1:])) if tree[0] == "alt" else tree


class _Graph:
    """A nondeterministic automaton with free steps, one accepting state for each rule."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Append ``tree`` behind ``start``; the state where it ends."""
        kind, *parts = tree
        if kind == "set":
            here, end = self.state(), self.state()
            self.free[start].append(here)
            self.moves[here] = (parts[0], end)
            return end
        if kind == "cat":
            for part in parts:
                start = self.add(part, start)
            return start
        end = self.state()
        if kind == "star":
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(parts[0], loop)].append(loop)
            self.free[loop].append(end)
            return end
        for part in parts:
            self.free[self.add(part, start)].append(end)
        if kind == "opt":
            self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for state in self.free[todo.pop()]:
                if state not in found:
                    found.add(state)
                    todo.append(state)
        return frozenset(found)


def compile_rules(patterns: list[str], search: bool = False, backwards: bool = False) -> list:
    """The starting row of one minimal automaton for all patterns.

    A row lists the next row for each byte, and at ``MATCHED`` the numbers of
    the patterns that match up to here (an empty tuple if none does). Without
    ``search`` matches begin where the scan begins, and ``None`` stands for
    "no match can follow". With ``search`` matches begin anywhere, and each is
    told once, at its first possible end. ``backwards`` reads the text from its end.
    """
    graph = _Graph()
    start = graph.state()
    ends = {}
    for number, pattern in enumerate(patterns):
        tree = _Parser(pattern).choice()
        if search:
            tree = _shortest(tree)
        ends[graph.add(_reversed(tree) if backwards else tree, start)] = number

    # Subset construction: a state is the set of places that the patterns can have reached.
    first = graph.closure({start})
    numbers, todo, steps = {first: 0}, [first], []
    for places in todo:
        targets: dict[int, set[int]] = defaultdict(set)
        for place in places:
            if graph.moves[place]:
                codes, target = graph.moves[place]
                for code in codes:
                    targets[code].add(target)
        row = [-1] * 256
        seen: dict[frozenset[int], int] = {}
        for code in range(256) if search else targets:
            reached = frozenset(targets.get(code, ()))
            if reached not in seen:
                state = graph.closure(set(reached) | ({start} if search else set()))
                if state not in numbers:
                    numbers[state] = len(numbers)
                    todo.append(state)
                seen[reached] = numbers[state]
            row[code] = seen[reached]
        steps.append(row)
    matched = [tuple(sorted(ends[place] for place in places if place in ends)) for places in todo]

    # Minimisation: split blocks of states until all of a block step into the same blocks.
    block, count = [0] * len(todo), 0
    keys: list = matched
    while len(set(keys)) > count:
        count = len(set(keys))
        order = {key: n for n, key in enumerate(dict.fromkeys(keys))}
        block = [order[key] for key in keys]
        keys = [(block[s], *[block[t] if t >= 0 else -1 for t in steps[s]]) for s in range(len(todo))]

    rows: list[list] = [[None] * 257 for _ in range(count)]
    for state, row in enumerate(steps):
        rows[block[state]][:] = [rows[block[t]] if t >= 0 else None for t in row] + [matched[state]]
    return rows[block[0]]
