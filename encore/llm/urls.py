"""URL filters: host rules, then a weighted vocabulary of terms."""

from __future__ import annotations

from functools import reduce

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import text_function, with_fields

#: (verdict, host and path): a rule fits its host and all subdomains, for paths that start with its path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: One of these in a URL is enough to block it.
STRICT_TERMS = ("adult", "casino", "escort", "gambling", "hentai", "porn", "porno", "sex", "viagra", "xxx")

#: Several different ones of these block a URL.
SOFT_TERMS = ("ads", "bet", "bets", "bonus", "cams", "cheap", "dating", "farm", "free", "girls", "hot", "jackpot",
              "loan", "loans", "pills", "poker", "replica", "slots", "spam", "track", "win", "winner")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty where it is null or has no ``://``."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """Rule and verdict of the longest rule that fits, null where none does."""
    ordered = sorted(rules, key=lambda rule: (-len(rule[1]), rule[0] != "block", rule[1]))

    def pick(value: int) -> Column:
        empty = F.lit(None).cast("string")
        return reduce(lambda rest, rule: F.when(fits(host, path, rule[1]), rule[value]).otherwise(rest),
                      reversed(ordered), empty)

    return pick(1), pick(0)


def fits(host: Column, path: Column, rule: str) -> Column:
    name, slash, start = rule.partition("/")
    return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)


class TermCounter:
    """Counts vocabulary terms that stand alone, between characters that are no letters or digits."""

    def __init__(self, strict: tuple[str, ...], soft: tuple[str, ...]):
        self.automaton = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            self.automaton.add_word(term, (term, term in strict))
        self.automaton.make_automaton()

    def count(self, url: str | None) -> tuple[int, int]:
        """Number of strict hits, and of distinct soft terms."""
        text = (url or "").lower()
        strict, soft = 0, set()
        for last, (term, is_strict) in self.automaton.iter(text):
            start = last - len(term) + 1
            if not (text[start - 1:start].isalnum() or text[last + 1:last + 2].isalnum()):
                if is_strict:
                    strict += 1
                else:
                    soft.add(term)
        return strict, len(soft)


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
               strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS,
               least_soft: int = 2) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for each URL.

    The longest fitting rule decides, and ``block`` between equal ones. Where no
    rule fits, one strict term or ``least_soft`` different soft terms block the
    URL. Adds ``n_strict`` and ``n_soft`` too. A null or empty URL, or one
    without ``://``, has an empty host and path, so no rule fits it. Repeated rows
    are judged each; columns that have one of the new names are replaced.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    counter = text_function(lambda: TermCounter(strict, soft).count, "n_strict int, n_soft int")
    fields = with_fields(pages, F.struct(host.alias("host"), path.alias("path")))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = with_fields(fields, F.struct(rule.alias("rule"), verdict.alias("verdict")))
    counted = with_fields(judged, counter(F.col(f"`{url}`")))
    blocked = (F.col("n_strict") > 0) | (F.col("n_soft") >= least_soft)
    return counted.withColumn("verdict", F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")))
