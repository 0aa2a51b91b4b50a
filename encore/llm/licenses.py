"""License scans: which license notices a text holds, and where.

MinHash bands over overlapping windows of words retrieve the notices that may
occur in a text; the exact share of their shingles then decides. All steps are
DataFrame expressions. Texts without any of the shingles that a notice cannot do
without are passed over before the bands are computed; that loses no match.

A window has 12 shingles and starts every 6, so it shares at least 4 of them with
each notice here that the text holds. Each of the 12 bands then agrees with a
chance of a third or more, and all of them miss in less than one window of 100.
Longer notices have many windows, of which one is enough.

Notices of related licenses differ in a few words only. Where several match the
same place, the one with the most shingles there counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import saved

#: Short notices by the identifier of their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
}

#: How files name a license of the GNU family: by identifier, its name and version.
GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """

#: Standard texts, file headers and openings of longer licenses, each with its identifier.
TEXTS = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", _BSD + """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
     EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
     FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""),
    ("BSD-3-Clause", _BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be
     used to endorse or promote products derived from this software without specific prior written permission."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/
     TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
     MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal
     entity that creates, contributes to the creation of, or owns Covered Software."""),
    *[(license, f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     {name} Public License as published by the Free Software Foundation, either version {version} of the License, or
     (at your option) any later version.""") for license, name, version in GNU],
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
     General Public License version 2 as published by the Free Software Foundation."""),
    *[(license, f"""GNU {name} PUBLIC LICENSE Version {version}, {date} Free Software Foundation, Inc.""")
      for (license, name, version), date in zip(GNU, (
          "June 1991 Copyright (C) 1989, 1991", "29 June 2007 Copyright (C) 2007", "February 1999 Copyright (C) 1991, 1999",
          "29 June 2007 Copyright (C) 2007", "19 November 2007 Copyright (C) 2007"))],
)

#: Shingles from one window to the next, which is half a window, and number of bands.
STEP, BANDS = 6, 12


#: What separates words.
NO_WORD = r"[^\p{L}\p{N}]+"


def shingles(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words, in order; words are runs of letters and digits."""
    words = F.filter(F.split(F.lower(text), NO_WORD), lambda word: word != "")
    return F.transform(F.array(words), lambda w: F.transform(
        F.when(F.size(w) > 1, F.sequence(F.lit(0), F.size(w) - 2)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1))))[0]


def bands(hashes: Column) -> Column:
    """The lowest shingle of each window under each of the band orders, marked with its band."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - 1, F.lit(0)), F.lit(STEP))

    def band(number: int) -> Column:
        order = F.xxhash64(F.lit(number))
        # A window is two neighbouring steps, so the lowest of each step serves two windows.
        steps = F.transform(starts, lambda at: F.least(*[F.get(hashes, at + k).bitwiseXOR(order) for k in range(STEP)]))
        return F.transform(F.array(steps), lambda low: F.transform(low, lambda value, i: F.shiftleft(
            F.least(value, F.get(low, i + 1)), 4).bitwiseOR(F.lit(number))))[0]

    return F.when(F.size(hashes) > 0, F.flatten(F.array(*[band(n) for n in range(BANDS)])))


def telling_shingles(spark: SparkSession, notices: list[tuple[str, str]], least: float) -> list[int]:
    """Shingles of which each text that holds a notice has at least one.

    A text may lack some of a notice's shingles, so one more than that are taken from
    each notice: those of the longest words, which other texts rarely have.
    """
    rows = spark.createDataFrame(notices, "license string, notice string")
    words = F.filter(F.split(F.lower("notice"), NO_WORD), lambda word: word != "")
    pairs = rows.select(F.monotonically_increasing_id().alias("at"), shingles(F.col("notice")).alias("own"),
                        words.alias("words")).select("at", F.posexplode("own").alias("i", "shingle"), "words")
    letters = F.length(F.get("words", F.col("i"))) + F.length(F.get("words", F.col("i") + 1))
    sized = pairs.groupBy("at", "shingle").agg(F.max(letters).alias("letters"))
    ranked = sized.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("letters", "shingle")), asc=False).alias("own"))
    # The margin keeps rounding of the product from taking one shingle too few.
    missing = F.size("own") - F.ceil(F.size("own") * F.lit(least) - 1e-9).cast("int")
    chosen = ranked.select(F.explode(F.slice("own", F.lit(1), missing + 1)).alias("one"))
    return [row[0] for row in chosen.select("one.shingle").distinct().collect()]


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    rows = spark.createDataFrame(notices, "license string, notice string").select(
        "license", shingles(F.col("notice")).alias("own"))
    return saved(rows.select("*", F.array_distinct(bands(F.col("own"))).alias("keys")), "notices")


def clearest(found: Column) -> Column:
    """Of matches sorted from the most shingles: one for each license, none where another has more."""
    return F.filter(found, lambda match, i: ~F.exists(F.slice(found, 1, i), lambda other: (
        (other.license == match.license) | ((other.shared > match.shared) & (other.start < match.end)
                                            & (match.start < other.end)))))


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text",
                  least: float = 0.8) -> DataFrame:
    """One row for each document and license notice in it.

    Keeps the columns of ``docs`` but the text, and adds ``license``,
    ``containment`` (the share of the notice's shingles that stand together in
    the text, at least ``least``) and ``first_word`` (where the best match begins,
    from 0). Texts without a notice, null and empty ones have no row; repeated
    rows give repeated matches. ``notices`` maps names to texts of two words or
    more, as many as fit into a query; without it, those of ``NOTICES`` and ``TEXTS`` count.
    """
    listed = [*NOTICES.items(), *TEXTS] if notices is None else [*notices.items()]
    table = notice_table(docs.sparkSession, listed)
    telling = telling_shingles(docs.sparkSession, listed, least)
    keys = table.select(F.explode("keys").alias("key")).distinct().collect()
    known = F.array(*[F.lit(row["key"]) for row in keys]).cast("array<bigint>")
    kept = [c for c in docs.columns if c != text and c.lower() not in ("license", "containment", "first_word")]
    names = [F.col(f"`{c}`") for c in kept]
    rows = docs.select(*names, shingles(F.col(f"`{text}`")).alias("__all"))
    # The row number also keeps Spark from moving the filter, and with it the bands, before this step.
    possible = F.exists("__all", lambda shingle: shingle.isin(telling))
    rows = rows.select("*", F.when(possible, F.array_intersect(bands(F.col("__all")), known)).alias("__keys"),
                       F.monotonically_increasing_id().alias("__row")).where(F.size("__keys") > 0)
    near = rows.join(F.broadcast(table), F.arrays_overlap("__keys", "keys")).drop("__keys", "keys")
    places = F.filter(F.sequence(F.lit(1), F.size("__all")),
                      lambda at: F.array_contains("own", F.get(F.col("__all"), at - 1)))
    matches = F.transform(places, lambda at: F.struct(
        (F.size(F.array_intersect(F.slice("__all", at, F.size("own")), F.col("own")))
         / F.size(F.array_distinct("own"))).alias("share"), (1 - at).alias("back")))
    best = near.withColumn("__best", F.array_max(matches)).where(F.col("__best.share") >= least)
    start = -F.col("__best.back")
    match = F.struct((F.col("__best.share") * F.size(F.array_distinct("own"))).alias("shared"),
                     F.col("__best.share").alias("containment"), start.alias("start"),
                     (start + F.size("own")).alias("end"), "license")
    found = best.groupBy("__row").agg(*[F.first(name).alias(f"__{i}") for i, name in enumerate(names)],
                                      F.sort_array(F.collect_list(match), asc=False).alias("__found"))
    return found.withColumn("__match", F.explode(clearest(F.col("__found")))).select(
        *[F.col(f"__{i}").alias(name) for i, name in enumerate(kept)], "__match.license", "__match.containment",
        F.col("__match.start").alias("first_word"))
