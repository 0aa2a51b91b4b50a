"""SentencePiece encoding and decoding for merge-type (BPE) models.

The encoder does not replay merges over the text. It takes the longest
vocabulary piece at each position and steps back when two adjacent pieces do
not belong together. Two pieces belong together when merging their joined
characters gives just these two again. A text has exactly one sequence in which
all neighbours do, and it is the one that merging the whole text would give, so
a position from which no piece leads on never has to be tried twice.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .texts import text_function, with_fields

SPACE = "▁"

#: Encoded words that a worker keeps in each of two generations. When the newer is full, it
#: replaces the older one, so frequent words stay.
WORDS_KEPT = 80_000

#: Checked pairs of pieces that a worker keeps; a full cache starts anew.
PAIRS_KEPT = 400_000

#: Longer words are encoded each time they occur.
CACHED_LENGTH = 64

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTokenizer:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        reader = SentencePieceProcessor(model_proto=model)
        count = reader.get_piece_size()
        self.special = {i for i in range(count) if reader.is_control(i) or reader.is_unknown(i)}
        self.begin, self.end, self.unknown = reader.bos_id(), reader.eos_id(), reader.unk_id()
        self.bytes = [0] * 256
        self.ids, self.scores, self.output = {}, {}, []
        for i in range(count):
            piece = reader.id_to_piece(i)
            if reader.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.output.append(bytes([int(piece[3:5], 16)]))
            elif i in self.special:
                self.output.append(b" \xe2\x81\x87 " if i == self.unknown else b"")
            else:
                self.ids[piece], self.scores[piece] = i, reader.get_score(i)
                self.output.append(piece.replace(SPACE, " ").encode())
        self.spaced = {i for piece, i in self.ids.items() if piece[0] == SPACE}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        # The longest piece that each piece begins with, so that a failed match can be shortened.
        self.shorter = {piece: next((n for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.ids), 1)
                        for piece in self.ids if len(piece) > 1}
        # Merges never cross a place that lies inside no piece, so words can be encoded alone.
        alphabet = set("".join(self.ids))
        alone = "".join(re.escape(c) for c in "\n\r\t" if c not in alphabet)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            self.words = re.compile("(?s:.+)")
        else:
            self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|[{alone}]" * bool(alone))
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging, the best-scored pair first."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joined characters of two pieces gives the two again."""
        pair = (left, right)
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= PAIRS_KEPT:
                self.pairs.clear()
            found = self.pairs[pair] = self.merge(left + right) == [left, right]
        return found

    def split(self, word: str) -> list[str]:
        """The pieces of ``word``; a character without a piece stands alone."""
        longest = [1] * len(word)
        for last, length in self.automaton.iter(word):
            longest[last - length + 1] = length  # matches from one start come in order of length
        failed = bytearray(len(word) + 1)
        pieces: list[str] = []
        at, size, shorter = 0, len(word), self.shorter
        length = longest[0]
        while at < size:
            while length:
                piece = word[at:at + length]
                if not failed[at + length] and (not pieces or self.compatible(pieces[-1], piece)):
                    pieces.append(piece)
                    at += length
                    length = longest[at] if at < size else 0
                    break
                length = shorter.get(piece, 0)
            else:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
                length = shorter.get(piece, 0)
        return pieces

    def word(self, word: str) -> bytes:
        """The ids of one word as little-endian 32-bit integers."""
        found = self.known.get(word)
        if found is None:
            packed = self.packed
            found = self.older.get(word) or b"".join(
                [packed.get(piece) or self.spelled(piece) for piece in self.split(word)])
            if len(word) <= CACHED_LENGTH:
                if len(self.known) >= WORDS_KEPT:
                    self.older, self.known = self.known, {}
                self.known[word] = found
        return found

    def spelled(self, character: str) -> bytes:
        """The ids of a character without a piece: one for each of its bytes."""
        return b"".join((self.bytes[b] or self.unknown).to_bytes(4, "little")
                        for b in character.encode("utf-8", "replace"))

    def encode_bytes(self, text: str) -> bytes:
        words = self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known = self.known
        return b"".join([self.begin.to_bytes(4, "little"),
                         *[known.get(word) or self.word(word) for word in words],
                         self.end.to_bytes(4, "little")])

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` with the begin and end ids around them."""
        return integers(self.encode_bytes(text)).tolist()

    def decode(self, ids: list[int] | array) -> str:
        """The text of ``ids``; a byte that is no part of a character gives U+FFFD."""
        if len(ids) > 1 and ids[0] == self.begin and ids[-1] == self.end:
            ids = ids[1:-1]
        runs = [ids]
        if not self.special.isdisjoint(ids):  # bytes on both sides of a special id form no character
            runs = [list(run) for _, run in groupby(ids, self.special.__contains__)]
        text = "".join(b"".join(map(self.output.__getitem__, run)).decode("utf-8", "each_byte")
                       for run in runs)
        first = next((i for i in ids if self.output[i]), None)
        return text[1:] if first in self.spaced else text


def integers(data: bytes) -> array:
    """Little-endian 32-bit integers as an array."""
    values = array("I", data)
    if array("I", b"\1\0\0\0")[0] != 1:
        values.byteswap()
    return values


@lru_cache(maxsize=1)
def tokenizer(model: bytes) -> PieceTokenizer:
    """The tokenizer of a model, kept with its caches for later tasks of the same worker."""
    return PieceTokenizer(model)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text",
                 with_ids: bool = True) -> DataFrame:
    """``docs`` with the token ids of each text and digests of ids and decoded text.

    Adds ``ids`` (array of int, unless ``with_ids`` is false), ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8). A null text counts as an
    empty one, which has the begin and end ids only. Repeated rows stay, and
    columns that have one of these names are replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def build():
        tokens = tokenizer(model.value)

        def work(value: str | None) -> tuple:
            data = tokens.encode_bytes(value or "")
            ids = integers(data)
            decoded = tokens.decode(ids)
            row = (len(ids), hashlib.sha256(data).hexdigest(),
                   hashlib.sha256(decoded.encode("utf-8", "replace")).hexdigest())
            return (np.frombuffer(data, "<i4"), *row) if with_ids else row

        return work

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    encoded = text_function(build, ("ids array<int>, " if with_ids else "") + fields)
    return with_fields(docs, encoded(F.col(f"`{text}`")))
