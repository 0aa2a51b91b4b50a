"""Quality rules whose limits adapt to each language and source.

``measure`` describes each text by a few numbers, ``judge`` compares them with
limits drawn from quantile sketches of the documents of the same language and
source. Both are DataFrame expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import saved

SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"

#: Measures that speak against a text when high, and the least spread for each:
#: where nearly all texts of a group are alike, small differences mean nothing.
LEAST_SPREADS = {"symbol_share": 0.01, "dup_line_share": 0.06, "repeat_share": 0.06, "word_length": 0.1}

#: A limit lies so many spreads above the median; the spread goes from the 5th percentile to the median.
SPREADS = 6.0

#: Groups with fewer documents take the limits of their language, or those of all documents.
LEAST_GROUP = 100


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text; columns of the same names are replaced.

    ``n_words`` words between white space, ``word_chars`` characters in them,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words inside windows of three
    words that occur twice or more in the text, and the shares that ``judge``
    compares. A null text counts as an empty one; all its measures are 0.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *LEAST_SPREADS)
    rows = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names],
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"))
    rows = rows.withColumns({
        "__words": F.split(F.btrim("__text", F.lit(SPACES)), SPACE_CLASS + "+"),
        "__lines": F.filter(F.split("__text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": (F.length("__text") - F.length(F.regexp_replace("__text", r"[#*$%&|<>]+", ""))).cast("long"),
    }).drop("__text")
    joined = F.length(F.array_join("__words", ""))
    rows = rows.withColumns({
        "word_chars": joined.cast("long"),
        "n_words": F.when(joined > 0, F.size("__words")).otherwise(0).cast("long"),
        "__n_lines": F.size("__lines"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__bits": F.length(F.bin(F.size("__words"))),
    }).drop("__lines")
    rows = _repeated_words(rows)
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return rows.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "__n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }).drop("__n_lines")


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` from ``__words``.

    Each window becomes one integer, its hash above its position, so that sorting
    brings equal windows together; neighbours are then compared word by word.
    """
    words, codes, bits = F.col("__words"), F.col("__codes"), F.col("__bits")
    at = lambda code: code.bitwiseAND(F.expr("shiftleft(1L, __bits) - 1")).cast("int")

    def code(i: Column) -> Column:
        window = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.call_function("shiftleft", window, bits).bitwiseOR(i.cast("long"))

    def same(one: Column, other: Column) -> Column:
        equal = F.call_function("shiftright", one.bitwiseXOR(other), bits) == 0
        for k in range(3):
            equal = equal & (F.get(words, at(one) + k) == F.get(words, at(other) + k))
        return F.coalesce(equal, F.lit(False))

    starts = F.when(F.size(words) > 2, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("__codes", F.sort_array(F.transform(starts, code)))
    repeated = F.filter(codes, lambda code, i: same(code, F.get(codes, i - 1)) | same(code, F.get(codes, i + 1)))
    rows = rows.withColumn("__at", F.sort_array(F.transform(repeated, at))).drop("__codes", "__words", "__bits")
    new = F.transform("__at", lambda p, i: F.least(F.lit(3), F.coalesce(p - F.get(F.col("__at"), i - 1), F.lit(3))))
    count = F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)
    return rows.withColumn("n_repeat_words", count).drop("__at")


def limits(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The limit of each measure for each language and source (``__lang``, ``__source``).

    Quantile sketches are built where the rows lie and merged for each group, so
    a source that holds much of the corpus costs no more than its share.
    """
    keyed = measured.select(F.coalesce(F.col(f"`{lang}`"), F.lit("")).alias("__lang"),
                            F.coalesce(F.col(f"`{source}`"), F.lit("")).alias("__source"), *LEAST_SPREADS)
    names = list(LEAST_SPREADS)
    sketches = saved(keyed.rollup("__lang", "__source").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("level"),
        *[F.percentile_approx(name, [0.05, 0.5], 1000).alias(name) for name in names]), "sketches")
    bounds = [(F.col(name)[1] + SPREADS * F.greatest(F.lit(least), F.col(name)[1] - F.col(name)[0])).alias(name)
              for name, least in LEAST_SPREADS.items()]
    enough = (F.col("n") >= LEAST_GROUP) | (F.col("level") == 3)
    packed = sketches.select("__lang", "__source", "level", F.when(enough, F.struct(*bounds)).alias("own"))
    groups = packed.where("level = 0").drop("level")
    langs = packed.where("level = 1").select("__lang", F.col("own").alias("of_lang"))
    overall = packed.where("level = 3").select(F.col("own").alias("of_all"))
    merged = groups.join(langs, "__lang").join(F.broadcast(overall))
    chosen = F.coalesce("own", "of_lang", "of_all")
    return merged.select("__lang", "__source", *[chosen[name].alias(f"__{name}") for name in names])


def judge(measured: DataFrame, lang: str = "lang", source: str = "source",
          least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """The result of ``measure`` with ``base_failed`` and ``kept`` for each document.

    ``base_failed`` texts have fewer than ``least_words`` words, or more than the
    share ``most_repeated`` of them in repeated windows. The rest sets the limits of
    each language and source, and those with no measure above them are kept. A null
    language or source counts as an empty one. ``measured`` is read twice, so
    save it first.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    known = saved(limits(measured.where(~failed), lang, source), "limits")
    key = (F.coalesce(measured[f"`{lang}`"], F.lit("")) == known["__lang"]) \
        & (F.coalesce(measured[f"`{source}`"], F.lit("")) == known["__source"])
    high = F.lit(False)
    for name in LEAST_SPREADS:
        high = high | (F.col(name) > F.col(f"__{name}"))
    rows = measured.drop("base_failed", "kept").join(known, key, "left")
    return rows.withColumns({"base_failed": failed, "kept": ~failed & ~F.coalesce(high, F.lit(False))}).drop(
        *known.columns)
