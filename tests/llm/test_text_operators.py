"""Each text operator against a brute-force version, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from encore.llm import (chunks, decontaminate, jaccard, licenses, pieces, quality, repeats, secret_scan, toxicity,
                        urls)
from encore.llm.texts import saved
from encore.llm.trie import classes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def invented(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéghiklmnorst") for _ in range(rng.randint(2, 9))) for _ in range(words))


def texts() -> list[str | None]:
    base = invented(1, 300)
    return [base, base, base.replace(" ", "  ", 5), invented(2, 80) + " " + base[400:900] + "\n" + invented(3, 80),
            None, "", " \n ", "a", "one two", "one two", "the the the " * 40, invented(4, 60) + "\n" + base[:330],
            "漢字テキスト " * 30, base[:49], base[10:60], invented(5, 3000), invented(5, 3000) + " end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en", "de"][i % 3], "s", 1, "other") for i, text in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "without an id", None, None, None, None)], SCHEMA).repartition(5)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect() if row["doc_id"] is not None}


def test_measures_equal_a_plain_count(docs):
    found = by_id(quality.measure(docs))
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        repeated = {at + k for at, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_pieces_equal_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    found = by_id(pieces.encode_texts(docs, model))
    for i, text in enumerate(texts()):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[i].ids == ids
        assert found[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    with open(model, "rb") as file:
        own = pieces.PieceTokenizer(file.read())
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice("   \n\tabcdeéthing▁.,漢🤷\x00") for _ in range(rng.randrange(30)))
        assert own.encode(text) == library.encode(text, add_bos=True, add_eos=True)
        ids = [rng.choice([rng.randrange(260), rng.randrange(32000)]) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("per_scan", [1_000_000, 20])
def test_leaks_and_their_removal(spark, docs, monkeypatch, per_scan):
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_SCAN", per_scan)
    words = texts()[0].split()
    items = [(1, " ".join(words[50:65]).upper().replace("É", "é")), (2, "One, two"), (3, None), (4, ""), (5, invented(9, 20))]
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = by_id(found)
    assert rows[0].hits == [50, 65] and rows[0]["items"] == ["1"]
    assert rows[8].hits == [0, 2] and rows[8]["items"] == ["2"]
    assert rows[4].hits == [] and rows[15].hits == []
    clean = by_id(decontaminate.without_leaks(found))
    assert 8 not in clean and clean[15].text == texts()[15]
    assert clean[0].text.split() == words[:50] + words[65:]


def test_words_with_capitals_are_cut_in_place():
    text = "It IS, a \u00c9t\u00e9 TEST: of Capital 9th words"
    n_words, hits, _ = decontaminate.WindowScanner([("1", "test of capital")]).scan(text, [], [])
    assert (n_words, hits) == (9, [4, 7])
    assert decontaminate.cut_words(text, hits) == "It IS, a \u00c9t\u00e9  9th words"


def test_secrets_equal_regular_expressions():
    """All keys here are made up for the test."""
    scanner = secret_scan.SecretScanner(secret_scan.RULES)
    basic = [re.compile(secret_scan.RULES[0].pattern.replace("(?i:(", "(").replace("key))", "key)"), re.I | re.A),
             re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]{24,}")]
    parts = ["password", "Secret", "TOKEN", "api_key", '"', "'", " ", ":", "=", "abc", "abcdef12", "AKIA",
             "A1B2C3D4E5F6G7H8", "0123456789ab", "deadbeefdead", "é", "\n", ","]
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        expected = sorted((m.start(), n, m.end()) for n, pattern in enumerate(basic) for m in pattern.finditer(text)
                          if len(m[(2, 0, 0)[n]]) >= (6, 20, 24)[n])
        assert [span for span in scanner.scan(text) if span[1] < 3] == expected, text


def test_secrets_are_redacted(spark):
    rows = [(1, "é token = abcdefgh, ok"), (2, None), (3, "clean")]  # made up for the test
    found = by_id(secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), redacted=True))
    assert found[1].text == "é [assign], ok" and found[2].text is None and found[3].text == "clean"


def test_whole_private_keys_are_redacted():
    """The keys are random characters, made up for the test."""
    rng = random.Random(3)
    scanner = secret_scan.scanner(secret_scan.RULES)
    lines = ["".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghij0123456789+/") for _ in range(n))
             for n in (64, 64, 64, 21)]
    attributes = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    for name in ("PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"):
        first, last = f"-----BEGIN {name}-----", f"-----END {name}-----"
        for line_break in ("\n", "\r\n", "\\n", "\n    ", '" +\n "'):
            body = line_break.join(lines) + "=="
            key = f"{first}{line_break}{body}{line_break}{last}"
            spans = scanner.scan(f"é {key}, {key} end")
            assert secret_scan.redact(f"é {key}, {key} end", spans, secret_scan.RULES) == \
                "é [private_key], [private_key] end"
        for cut in (f"{first}\n{attributes}" + "\n".join(lines), f"{first}\\n" + "\\n".join(lines[:2])):
            assert secret_scan.redact(cut, scanner.scan(cut), secret_scan.RULES) == "[private_key]"
        text = f"It starts with {first}\nand then - as always - comes the key."
        assert secret_scan.redact(text, scanner.scan(text), secret_scan.RULES) == text.replace(first, "[private_key]")


def test_kernel_and_gapped_insults():
    """The labelled texts are made up for the test."""
    rng = random.Random(1)
    clean = [invented(rng.randrange(10**9), 40) for _ in range(200)]
    insults = ["blockhead", "nitwit"]
    toxic = [f"{invented(rng.randrange(10**9), 20)} {rng.choice(insults)} {invented(rng.randrange(10**9), 20)}"
             for _ in range(60)]
    model = toxicity.fit([*clean, *toxic, None], [0] * 200 + [1] * 60 + [0])
    landmarks = toxicity.Landmarks(model.landmarks)

    def score(text: str | None) -> float:
        words = toxicity.words_of(text)
        landmarks.learn(words)
        return float(model.score(landmarks.describe(words)))

    fresh = invented(77, 40)
    assert score(fresh) < 0.5 and score(None) < 0.5
    for insult in ("blockhead", "n-itwit", "b l o c k h e a d", "Nitwits"):
        assert score(f"{fresh} {insult} {fresh}") > 0.5, insult


def test_insults_with_punctuation_between_all_letters():
    """The labelled texts are made up for the test."""
    insults = ["blockhead", "nitwit", "oaf"]
    clean = [invented(i, 40) for i in range(200)]
    toxic = [f"{invented(1000 + i, 20)} {insults[i % 3]} {invented(2000 + i, 20)}" for i in range(90)]
    model = toxicity.fit(clean + toxic, [0] * 200 + [1] * 90)
    landmarks = toxicity.Landmarks(model.landmarks)

    def score(text: str) -> float:
        words = toxicity.words_of(text)
        landmarks.learn(words)
        return float(model.score(landmarks.describe(words)))

    fresh = invented(77, 40)
    assert score(fresh) < 0.5 and score(".".join(fresh)) < 0.5
    for insult in insults:
        for between in ("", ".", "-", "_", "*", "--", "._.", " "):
            assert score(f"{fresh} {between.join(insult)} {fresh}") >= 0.7, (insult, between)


def test_chunks_resist_shifts(docs):
    found = by_id(chunks.without_repeated_chunks(docs))
    assert found[0].n_removed == 0 and found[1].n_removed == found[1].n_bytes and found[1].text == ""
    assert found[3].n_removed > 200 and found[11].n_removed > 100
    assert found[15].n_removed == 0 and found[4].text is None


@pytest.mark.parametrize("size", [60_000, 50])
def test_repeated_strings_equal_brute_force(docs, monkeypatch, size):
    monkeypatch.setattr(repeats, "PLACES_PER_GROUP", size)
    monkeypatch.setattr(repeats, "ANCHORS_PER_GROUP", size)
    first: dict[bytes, int] = {}
    data = [(text or "").encode() for text in texts()]
    for i, text in enumerate(data):
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    found = by_id(repeats.without_repeated_strings(docs))
    for i, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            gone[at:at + 50] |= first[text[at:at + 50]] < i
        assert bytes(found[i].kept) == bytes(b for b, g in zip(text, gone) if not g), i


def test_repeated_strings_of_rows_that_share_an_id(spark):
    one, two, own = invented(1, 30), invented(2, 30), invented(3, 4)
    rows = [(1, one), (2, f"{own} {one}"), (2, two), (2, two), (2, None), (3, two), (None, two)]
    found = repeats.without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in found) == sorted(
        [(1, one), (2, own + " "), (2, two), (2, two), (2, ""), (3, ""), (0, two)])


def test_url_rules(spark):
    rows = [("http://A.example.net/en/1", "example.net/en/", "allow"), ("http://example.net/fr", "net/", "block"),
            ("http://x.org/fr/?a", "org/fr/", "allow"), ("http://casino-x.org/a", None, "block"),
            ("http://b.org/free/win", None, "block"), ("http://b.org/freewin", None, "allow"),
            ("http://planet/", None, "allow"), ("net/", None, "allow"), (None, None, "allow"), ("", None, "allow")]
    pages = spark.createDataFrame([(i, row[0], "x") for i, row in enumerate(rows)], "page_id int, url string, Host string")
    found = {row.page_id: (row.rule, row.verdict) for row in urls.judge_urls(pages).collect()}
    assert found == {i: row[1:] for i, row in enumerate(rows)}


def test_license_notices(spark):
    names = list(licenses.NOTICES)
    rows = [(i, f"{invented(i, 30 + i)}\n{licenses.NOTICES[names[i % len(names)]]}\n{invented(i + 99, 20)}")
            for i in range(70)]
    rows += [(100, invented(1, 90)), (101, None), (102, ""), (103, "MIT"), (104, "licensed under")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    right = {(i, names[i % len(names)]) for i in range(70)}
    assert {(row.doc_id, row.license) for row in found} <= right and len(found) >= 68
    assert len(found) == len({(row.doc_id, row.license) for row in found})


def test_license_texts_as_files_have_them(spark):
    """Wording and comment marks differ a little from the standard texts."""
    gnu = """# {0} is free software; you can redistribute it and/or modify
# it under the terms of the GNU {1} Public License as published by
# the Free Software Foundation; either version {2} of the License, or
# (at your option) any later version."""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *  - Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 *  - Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
{} * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY EXPRESS OR IMPLIED
 * WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
 * MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
    third = """ *  - Neither the name of the University nor the names of its contributors may
 *    be used to endorse or promote products derived from this software without
 *    specific prior written permission.\n"""
    mit = """// Permission is hereby granted, free of charge, to any person obtaining a copy of
// this software and associated documentation files, to deal in the Software without
// restriction, including without limitation the rights to use, copy, modify, merge,
// publish, distribute, sublicense, and/or sell copies of the Software, and to permit
// persons to whom the Software is furnished to do so, subject to the following conditions:
// The above copyright notice and this permission notice shall be included in all copies."""
    cases = [(mit, "MIT"), (bsd.format(""), "BSD-2-Clause"), (bsd.format(third), "BSD-3-Clause"),
             (gnu.format("Tool", "General", 2), "GPL-2.0"), (gnu.format("Tool", "General", 3), "GPL-3.0"),
             (gnu.format("Tool", "Lesser General", 3), "LGPL-3.0"), (gnu.format("Tool", "Affero General", 3), "AGPL-3.0")]
    rows = [(i, f"{invented(i, 30 + i)}\n{notice}\n{invented(i + 99, 20)}") for i, (notice, _) in enumerate(cases)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id, row.license) for row in found) == [(i, name) for i, (_, name) in enumerate(cases)]


def test_prefix_tree_equals_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        base = rng.choice(60, 25, replace=False)
        sets = [np.unique(np.concatenate([base[rng.random(25) > 0.05], rng.choice(60, rng.integers(0, 3))]))
                for _ in range(rng.integers(1, 12))]
        assert classes(sets, 90) == groups([set(s.tolist()) for s in sets], 90)


def groups(sets: list[set], percent: int) -> list[int]:
    found = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


@pytest.mark.parametrize("grams", [4_000_000, 100])
def test_similar_groups_equal_brute_force(spark, monkeypatch, grams):
    monkeypatch.setattr(jaccard, "GRAMS_PER_TASK", grams)
    monkeypatch.setattr(jaccard, "COMPARED", grams // 20)
    rng = random.Random(2)
    rows: list[str | None] = [None, "", "one", "one", "one two"]
    for family in range(4):
        words = invented(family, 120).split()
        rows += [" ".join("new" if rng.random() < 0.01 else word for word in words) for _ in range(8)]
    docs = spark.createDataFrame([*enumerate(rows), (None, "one")], "doc_id long, text string").repartition(3)
    found = by_id(jaccard.similar_groups(docs, length=3, percent=90))
    split = [(text or "").split() for text in rows]
    sets = [{tuple(w[at:at + 3]) for at in range(max(1, len(w) - 2))} if w else set() for w in split]
    assert [found[i].component_id for i in range(len(rows))] == groups(sets, 90)
    assert [found[i].n_grams for i in range(len(rows))] == [len(s) for s in sets]


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [quality.judge(quality.measure(none)), pieces.encode_texts(none, model),
               decontaminate.find_leaks(none, none.select(F.col("doc_id").alias("item_id"), "text")),
               secret_scan.scan_secrets(none), toxicity.score_texts(none, toxicity.fit([], [])),
               chunks.without_repeated_chunks(none), repeats.without_repeated_strings(none),
               licenses.find_licenses(none), jaccard.similar_groups(none)]
    assert [result.count() for result in results] == [0] * len(results)


def test_saved_texts_are_read_in_small_parts(spark):
    import pyarrow.parquet as pq
    line = "concat(sha2(CAST(id AS STRING), 512), sha2(CAST(-id AS STRING), 512))"
    texts = saved(spark.range(0, 300_000, numPartitions=1).selectExpr("id", f"{line} AS text"), "test")
    parts = [pq.ParquetFile(path.removeprefix("file://")).num_row_groups for path in texts.inputFiles()]
    assert sum(parts) > 1
    assert texts.count() == 300_000
