"""Secret scans: all rules in one pass over the bytes of each text."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .automaton import MATCHED, compile_rules
from .texts import text_function, with_fields


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long ``group`` of a match must be to count.

    The pattern must be one for which no match can begin inside the unfinished
    start of another, and for which the longest match is the greedy one.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: What follows the first line of a private key: all up to its last line or, where that
#: is missing, its attributes and runs of base64. Line breaks can be escaped, as in JSON.
_LINE = r"(?:[\x0A\x0D]|\\[nr])+[\x09\x20]*"
_SPACE = r"""(?:[\x09\x0A\x0D\x20"',>#*]|\\[nrt])+"""
_KEY_NAME = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_TO_LAST_LINE = rf"(?:-?[\x00-\x2C\x2E-\xFF])*-----(?:-)*END {_KEY_NAME}"
_CUT_SHORT = (rf"(?:{_LINE}[A-Z][A-Za-z-]*:\x20(?:-?[\x20-\x2C\x2E-\x5B\x5D-\x7E])+)*"
              rf"(?:{_SPACE}[A-Za-z0-9+/=]{{16,}})+(?:{_SPACE}[A-Za-z0-9+/=]+)?")

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", rf"-----BEGIN {_KEY_NAME}(?:{_TO_LAST_LINE}|{_CUT_SHORT})?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=60),
    Rule("git_token", r"gh[opsu]_[A-Za-z0-9]+", least=40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
)


class SecretScanner:
    """Finds leftmost non-overlapping matches of each rule, in one pass for all rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        patterns = [rule.pattern for rule in rules]
        self.search = compile_rules(patterns, search=True)
        self.forwards = [compile_rules([p]) for p in patterns]
        self.backwards = [compile_rules([p], backwards=True) for p in patterns]
        self.exact = [re.compile(p.encode()) for p in patterns]

    @staticmethod
    def reach(row: list, data: bytes, steps: range) -> int | None:
        """The last place in ``steps`` up to which the automaton matches."""
        found = None
        for at in steps:
            row = row[data[at]]
            if row is None:
                break
            if row[MATCHED]:
                found = at
        return found

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of each secret, in characters, in order."""
        data = text.encode("utf-8", "surrogatepass")
        after = [0] * len(self.rules)
        found = []
        row = self.search
        for at, byte in enumerate(data):
            row = row[byte]
            if row[MATCHED]:
                for n in row[MATCHED]:
                    if at < after[n]:
                        continue
                    start = self.reach(self.backwards[n], data, range(at, after[n] - 1, -1))
                    if start is None:
                        continue
                    end = self.reach(self.forwards[n], data, range(start, len(data))) + 1
                    after[n] = end
                    rule = self.rules[n]
                    match = self.exact[n].fullmatch(data, start, end)
                    if len(match[rule.group]) >= rule.least:
                        found.append((start, n, end))
        if found and len(data) > len(text):
            found = [(len(data[:start].decode("utf-8", "surrogatepass")), n,
                      len(data[:end].decode("utf-8", "surrogatepass"))) for start, n, end in found]
        return sorted(found)


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> SecretScanner:
    """The scanner of a set of rules, kept for later tasks of the same worker."""
    return SecretScanner(rules)


def redact(text: str, spans: list[tuple[int, int, int]], rules: tuple[Rule, ...]) -> str:
    """``text`` with each secret replaced by its kind in brackets; overlapping ones become one."""
    parts, last = [], 0
    for start, n, end in spans:
        if start >= last:
            parts.append(f"{text[last:start]}[{rules[n].kind}]")
        last = max(last, end)
    return "".join(parts) + text[last:]


def scan_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
                 redacted: bool = False) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) for each text.

    Positions count characters, ends are exclusive; the order is by start, then
    by the order of ``rules``. With ``redacted`` each text that holds a secret is
    rewritten with the secrets replaced. A null or empty text has no secrets and
    stays as it is; repeated rows are scanned each for itself.
    """
    rules = tuple(rules)

    def build():
        find = scanner(rules)

        def work(value: str | None) -> tuple:
            spans = find.scan(value) if value else []
            listed = [(rules[n].kind, start, end) for start, n, end in spans]
            if not redacted:
                return (listed,)
            return listed, redact(value, spans, rules) if spans else value

        return work

    fields = "secrets array<struct<kind:string,start:int,end:int>>"
    if redacted:
        fields += f", `{text}` string"
    return with_fields(docs, text_function(build, fields)(F.col(f"`{text}`"))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() != "secrets"], "secrets")
