"""Personal data in texts, also where it is disguised.

Addresses and numbers are looked for twice: in the text as it is, and in a plain
version of it, where look-alike characters, spelled digits and words for ``@`` and
``.`` are replaced. The replacements keep their places in the text, so what is
found in the plain version is told in positions of the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import text_function, with_fields

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]
#: A part of the text, start to end, and what stands for it in the plain version.
Edit = tuple[int, int, str]


def address_start(text: str, end: int, least: int = 0) -> int:
    """Where the characters that an address may hold before its ``@`` begin."""
    while end > least and text[end - 1] in LOCAL:
        end -= 1
    return end


def emails(text: str) -> Iterator[Span]:
    at, after = text.find("@"), 0
    while at >= 0:
        start = address_start(text, at, after)
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            after = domain.end()
            yield start, after
        at = text.find("@", max(at + 1, after))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def plain_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, number of the kind, end) of all that is written openly."""
    for start, end in emails(text):
        yield start, 0, end
    for found in IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            yield found.start(), 1, found.end()
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.start(), 2, found.end()
    for found in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(char.isdigit() for char in found[0]) <= 15:
            yield found.start(), 3, found.end()


class Plain:
    """A text after replacements, with the way back to places in the text before them."""

    def __init__(self, text: str, edits: Iterable[Edit]):
        parts, self.starts, self.sources, at, length = [], [], [], 0, 0
        for start, end, new in edits:
            for piece, source in ((text[at:start], (at, None)), (new, (start, end))):
                if piece:
                    self.starts.append(length)
                    self.sources.append(source)
                    parts.append(piece)
                    length += len(piece)
            at = end
        self.starts.append(length)
        self.sources.append((at, None))
        self.text = "".join(parts) + text[at:]

    def source(self, start: int, end: int) -> Span:
        """The part of the earlier text that ``start`` to ``end`` stands for."""
        first, last = (bisect_right(self.starts, at) - 1 for at in (start, end - 1))
        begin, replaced = self.sources[first]
        if replaced is None:
            begin += start - self.starts[first]
        finish, replaced = self.sources[last]
        return begin, finish + end - self.starts[last] if replaced is None else replaced


#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТУХІЈЅαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijsdhlABEKMHOPCTYXIJSaeikvoptuxABEZHIKMNOPTYX"))
#: Characters without a width, which can be put between letters unseen.
UNSEEN = "".join(map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))


@cache
def lookalike(char: str) -> str | None:
    """The ASCII character that ``char`` stands for, if any: a look-alike, a form of one, or a digit."""
    if char in UNSEEN:
        return ""
    if char in LOOKALIKES:
        return LOOKALIKES[char]
    if unicodedata.category(char) == "Nd":
        return str(unicodedata.digit(char))
    if unicodedata.category(char) in ("Pd", "Zs"):
        return "-" if unicodedata.category(char) == "Pd" else " "
    form = unicodedata.decomposition(char).split(" ")
    if form[0] in ("<wide>", "<narrow>", "<font>", "<small>") and len(form) == 2 and int(form[1], 16) < 128:
        return chr(int(form[1], 16))
    return None


def lookalikes(text: str) -> list[Edit]:
    if text.isascii():
        return []
    known = {char for char in set(text) if char > "\x7f" and lookalike(char) is not None}
    return [(at, at + 1, lookalike(char)) for at, char in enumerate(text) if char in known] if known else []


#: Digits in English, German, French and Spanish.
DIGITS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for digit, word in enumerate(words.split())}
DIGIT_WORD = rf"(?:{'|'.join(sorted(DIGITS, key=len, reverse=True))})"
SPELLED = re.compile(rf"\b(?:plus[ ,-]{{1,3}})?(?:{DIGIT_WORD}[ ,.-]{{1,3}}){{6,}}{DIGIT_WORD}\b", re.IGNORECASE)
SPELLED_PART = re.compile(r"plus[ ,-]+|[^\W\d_]+|[ ,.-]+", re.IGNORECASE)


def spelled_digits(text: str) -> list[Edit]:
    """Seven spelled digits or more in a row; a "plus" before them begins a phone number."""
    edits = []
    for run in SPELLED.finditer(text):
        for part in SPELLED_PART.finditer(text, run.start(), run.end()):
            word = part[0].lower()
            edits.append((part.start(), part.end(), DIGITS.get(word, "+" if word.startswith("plus") else " ")))
    return edits


AT = re.compile(r" ?[(\[{<] ?(?:at|@|arroba) ?[)\]}>] ?| (?:at|arroba|@) ", re.IGNORECASE)
OPEN_DOT, BARE_DOT = r" ?[(\[{<] ?(?:dot|\.|punkt|punto|point) ?[)\]}>] ?", r" (?:dot|punkt|punto|point) "
DOT = re.compile(rf"{OPEN_DOT}|{BARE_DOT}", re.IGNORECASE)
HOST = re.compile(rf"[A-Za-z0-9-]++(?:(?:\.|{OPEN_DOT}|{BARE_DOT})[A-Za-z0-9-]++)+", re.IGNORECASE)
#: Only with these endings are words such as "at" and "dot", without brackets, taken for an address.
ENDINGS = frozenset("com org net edu gov info biz io eu de at ch fr es it nl uk us mx ar".split())
NUMBERS = re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:(?:\.|{OPEN_DOT}|{BARE_DOT})[0-9]{{1,3}}){{3}}(?![0-9])",
                     re.IGNORECASE)
GROUPS = re.compile(r"(?<![0-9])[0-9]{4}(?:[^0-9A-Za-z]{1,3}[0-9]{4}){3}(?![0-9])")
BETWEEN = re.compile(r"[^0-9]+")


def disguised_marks(text: str) -> list[Edit]:
    """Words and brackets for ``@`` and ``.`` in addresses, and odd marks between the groups of a card number."""
    edits: dict[int, Edit] = {}

    def put(found: re.Match, new: str) -> None:
        edits[found.start()] = (found.start(), found.end(), new)

    for at in AT.finditer(text):
        host = HOST.match(text, at.end())
        start = address_start(text, at.start())
        if host is None or start == at.start():
            continue
        dots = list(DOT.finditer(text, host.start(), host.end()))
        bare = at[0].strip().isalpha()
        if (bare or any(dot[0].strip().isalpha() for dot in dots)) and (
                bare and not dots or re.split(r"[^A-Za-z0-9-]+", host[0])[-1].lower() not in ENDINGS):
            continue
        put(at, "@")
        for dot in dots:
            put(dot, ".")
        # Dots before the "at": the longest is eleven characters long.
        while dot := next((d for d in DOT.finditer(text, max(start - 11, 0), start) if d.end() == start), None):
            put(dot, ".")
            start = address_start(text, dot.start())
    for pattern, new in ((NUMBERS, "."), (GROUPS, " ")):
        for found in pattern.finditer(text):
            for between in BETWEEN.finditer(text, found.start(), found.end()):
                put(between, new)
    merged, last = [], 0
    for edit in sorted(edits.values()):
        if edit[0] >= last:
            merged.append(edit)
            last = edit[1]
    return merged


def find_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, number of the kind, end) of what is written openly, and of what is only found in the plain version."""
    spans = sorted(plain_spans(text))
    steps, plain = [], text
    for transducer in (lookalikes, spelled_digits, disguised_marks):
        edits = transducer(plain)
        if edits:
            steps.append(Plain(plain, edits))
            plain = steps[-1].text
    hidden = []
    if steps:
        known = [[(start, end) for start, kind, end in spans if kind == k] for k in range(len(KINDS))]
        for start, kind, end in plain_spans(plain):
            for step in reversed(steps):
                start, end = step.source(start, end)
            near = known[kind][max(bisect_right(known[kind], (start, len(text))) - 1, 0):][:1]
            if not any(first <= start and end <= last for first, last in near):
                hidden.append((start, kind, end))
    return spans, sorted(hidden)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping ones become one."""
    parts, last = [], 0
    for start, kind, end in sorted(spans):
        if start >= last:
            parts.append(f"{text[last:start]}[{KINDS[kind]}]")
        last = max(last, end)
    return "".join(parts) + text[last:]


def find_personal_data(docs: DataFrame, text: str = "text", mask: bool = False) -> DataFrame:
    """``docs`` with ``personal``: an array of (kind, start, end, disguised) for each text.

    Positions count characters of the text as it is, ends are exclusive; the order
    is by start, then by kind (email, ip, card, phone). What is written openly is
    always listed. A disguised find is listed where no open one of its kind covers
    it. With ``mask`` the texts are rewritten with all finds replaced. A null or
    empty text has none and stays as it is; repeated rows are read each for itself.
    """
    def build():
        def work(value: str | None) -> tuple:
            spans, hidden = find_spans(value) if value else ([], [])
            every = sorted([(*span, False) for span in spans] + [(*span, True) for span in hidden])
            listed = [(KINDS[kind], start, end, disguised) for start, kind, end, disguised in every]
            return (listed, masked(value, spans + hidden) if listed else value) if mask else (listed,)
        return work

    fields = "personal array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    if mask:
        fields += f", `{text}` string"
    return with_fields(docs, text_function(build, fields)(F.col(f"`{text}`"))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() != "personal"], "personal")
