"""Ranked search, conversation repair and personal data against brute force, on small invented rows."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
from collections import Counter

import pytest

from encore.llm import conversations, personal_data, ranking

WORDS = ["Tea", "tea", "of", "the", "naïve", "x9", "a_b", "Ünder", "river", "stone", "moss"]


def invented(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def plain_ranking(docs, items, best):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, counts, sum(counts.values())) for doc_id, counts in held if counts]
    total, among = sum(n for *_, n in held), Counter(t for _, counts, _ in held for t in counts)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, counts, n in held:
            m = 75 + 25 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * among[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if counts[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows)


def test_ranking_equals_brute_force(spark, monkeypatch):
    docs = [(i, invented(i // 3, i % 40)) for i in range(120)] + [(500, None), (501, ""), (None, "moss moss"), (502, "moss " * 999)]
    items = [(i, invented(-i, 3 * i)) for i in range(12)] + [(90, None), (91, "unheard"), (92, "tea river"), (93, "river tea")]
    sent = spark.createDataFrame([(i, text, "other") for i, text in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (2000, 5):  # one pass, and several
        monkeypatch.setattr(ranking, "QUERIES_AT_ONCE", at_once)
        found = ranking.rank_documents(sent.repartition(7), asked, best=6)
        assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 6)
    assert ranking.rank_documents(sent.limit(0), asked).count() == ranking.rank_documents(sent, asked.limit(0)).count() == 0


def test_shared_sums_add_up():
    rng = random.Random(5)
    queries = [Counter(rng.choices(range(30), k=rng.randint(1, 25))) for _ in range(40)]
    sums = ranking.share_sums(queries, 30)
    values = [rng.randint(0, 999) for _ in range(30)]
    for members in sums.parts:
        values.append(sum(values[part] for part in members))
    assert [sum(values[part] for part in parts) for parts in sums.queries] == [
        sum(values[term] * times for term, times in query.items()) for query in queries]
    additions = sum(len(parts) - 1 for parts in sums.parts + sums.queries)
    assert additions < 0.8 * sum(query.total() - 1 for query in queries)


def cheapest(turns):
    """The first of the cheapest edits, by trying all in order of their cost."""
    ahead, seen = [(0, "", 0, conversations.NOTHING)], set()
    while True:
        cost, letters, at, state = heapq.heappop(ahead)
        if at == len(turns) and state in (conversations.NOTHING, conversations.ANSWERED):
            return letters
        if (at, state) not in seen:
            seen.add((at, state))
            heapq.heappush(ahead, (cost + 2, letters + "I", at, conversations.NEXT[state]))
            for letter, more, to in conversations.choices(turns[at], state) if at < len(turns) else ():
                heapq.heappush(ahead, (cost + more, letters + letter, at + 1, to))


def test_edits_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(1500):
        turns = [(rng.choice(["s", "u", "a", "x", ""]), rng.choice([None, None, *conversations.FAULTS]))
                 for _ in range(rng.randint(0, 14))]
        assert "".join(letter for letter, _ in conversations.cheapest_edits(turns)) == cheapest(turns)


def test_repaired_conversations(spark):
    """The chat turns are made up for the test."""
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 5, "user", "And"), (2, 6, "user", " \n"),
        (3, None, None, None), (None, 1, "assistant", "So."), (4, 1, "user", "One."), (4, 2, None, "Two."),
    ]
    sent = spark.createDataFrame([(*turn, 0) for turn in turns], "conv_id long, turn long, role string, text string, edit int")
    edits = {}
    for row in conversations.repair_turns(sent.repartition(3)).orderBy("conv_id", "step").collect():
        edits.setdefault(row.conv_id, []).append((row.edit, row.role, row.text))
    assert edits[1] == [("K", "system", "Be kind."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")]
    assert edits[2] == [("K", "user", "Why?"), ("D", "user", None), ("R", "assistant", "And"), ("D", "user", None)]
    assert edits[3] == [("D", None, None)]
    assert edits[None] == [("I", "user", ""), ("K", "assistant", "So.")]
    assert edits[4] == [("K", "user", "One."), ("R", "assistant", "Two.")]
    report = {row.conv_id: row for row in conversations.repair_report(sent).collect()}
    two = report[2]
    assert tuple(two)[1:8] == (4, 1, 1, 1, 3, 9, "KDRD")
    assert two.repaired_sha256 == hashlib.sha256(b"user:Why?\nassistant:And").hexdigest()
    assert conversations.repair_report(sent.limit(0)).count() == 0


def test_a_long_conversation(spark):
    sent = spark.range(30_000).selectExpr("7 conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role",
                                          "concat('Turn ', id, '.') text")
    row = conversations.repair_report(sent).first()
    assert row.cost == sum({"K": 0, "D": 3, "I": 2, "R": 2}[letter] for letter in row.audit) == 20_000


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def test_open_data_equals_plain_patterns():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("ab12345678900..@@+- ()é", k=rng.randint(0, 60)))
        found = []
        for kind, pattern in enumerate(PATTERNS):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                twice = "".join(str(int(d) * (1 + at % 2)) if int(d) * (1 + at % 2) < 10 else str(int(d) * 2 - 9)
                                for at, d in enumerate(reversed(digits)))
                if (kind == 0 or kind == 1 and all(int(part) <= 255 for part in match[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and sum(map(int, twice)) % 10 == 0
                        or kind == 3 and 10 <= len(digits) <= 15):
                    found.append((match.start(), kind, match.end()))
        assert personal_data.find_spans(text)[0] == sorted(found)


@pytest.mark.parametrize("text, hidden", [  # all addresses and numbers are made up for the test
    ("Write to john dot smith at example dot com now", "john dot smith at example dot com"),
    ("Ask anna (at) example [dot] org.", "anna (at) example [dot] org"),
    ("Ask jоhn@examplе.com.", "jоhn@examplе.com"),
    ("Ask jo​hn@exam​ple.com.", "jo​hn@exam​ple.com"),
    ("Call plus four nine one seven zero one two three four five six.", "plus four nine one seven zero one two three four five six"),
    ("Card 4111.1111.1111.1111 is fake", "4111.1111.1111.1111"),
    ("Host 10[.]0[.]0[.]7", "10[.]0[.]0[.]7"),
    ("We met at the point of no return. It was one of two or three.", None),
    ("Find us at example.com", None), ("naïve café, 5 o’clock – fine", None),
])
def test_disguises(text, hidden):
    spans, found = personal_data.find_spans(text)
    assert [text[start:end] for start, _, end in found] == ([hidden] if hidden else [])


def test_personal_data_column(spark):
    """The address is made up for the test."""
    rows = [(1, "Mail: me@example.com, or me at example dot com!", 5), (2, None, 5), (3, "", 5), (1, "a", None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "id long, text string, personal int"), mask=True)
    told = {(row.id, row.text): [tuple(span) for span in row.personal] for row in found.collect()}
    assert told == {(1, "Mail: [email], or [email]!"): [("email", 6, 20, False), ("email", 25, 46, True)],
                    (2, None): [], (3, ""): [], (1, "a"): []}
