"""Toxicity scores from a string-kernel support vector machine.

The kernel counts common subsequences of characters, and gaps only make them
weigh less, so an insult is still found with a letter put in or left out. Words
are also read without their punctuation, which may thus stand between all letters
at no loss. Other letters between all letters are too much: to let them weigh
less would raise the scores of clean texts.
A text is described by its kernel values against a few landmarks: strings that
mark toxic texts among the labelled ones.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import text_function, with_fields

#: Characters in a common subsequence, and the weight of each place that it spans.
ORDER, DECAY = 4, 0.5

#: Longer words are read in overlapping windows of this length.
WINDOW = 32

#: Kernel values below this are no evidence and count as 0.
LEAST_VALUE = 0.1

#: Single characters with spaces between them are read as one word.
SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")

#: What a word is also read without: punctuation between letters.
PUNCTUATION = re.compile(r"(?<=[^\W_])[\W_]+(?=[^\W_])")

#: Stands before each word, so that beginnings of words can be told from the rest.
START = "\x02"

#: So many landmarks are looked for in each toxic text.
DEPTH = 3

#: Words a worker remembers; then it starts anew.
CACHE_SIZE = 400_000


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    text = (text or "").lower()
    return {*text.split(), *[run.replace(" ", "") for run in SPACED.findall(text)]}


def codes(strings: list[str], length: int) -> np.ndarray:
    """Character codes, one row for each string, filled up with zeros."""
    return np.array(strings, f"<U{length}").view(np.uint32).reshape(len(strings), length)


def letters(rows: np.ndarray) -> np.ndarray:
    """Which of 32 groups of characters each row holds, as bits."""
    return np.bitwise_or.reduce(np.where(rows > 0, np.uint32(1) << (rows & 31), np.uint32(0)), axis=1)


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The subsequence kernel of each pair of rows.

    Sums ``DECAY`` to the power of the places spanned, over all common
    subsequences of ``ORDER`` characters.
    """
    def gaps(size: int) -> np.ndarray:
        distance = np.subtract.outer(np.arange(size), np.arange(size))
        return np.where(distance > 0, DECAY ** np.maximum(distance - 1.0, 0), 0).astype(np.float32)

    before, after = gaps(left.shape[1]), gaps(right.shape[1])
    # Pairs lie on the last axis, so that each step is a few large matrix products.
    first, second = left.T[:, None, :], right.T[None, :, :]
    same = ((first == second) & (first > 0)) * np.float32(DECAY ** 2)
    ending = same
    for _ in range(ORDER - 1):
        ending = same * (before @ (after @ ending).reshape(len(before), -1)).reshape(same.shape)
    return ending.sum((0, 1))


class Landmarks:
    """Kernel values of words against a list of strings, relative to those of the strings themselves."""

    def __init__(self, strings: list[str]):
        self.strings = strings
        self.rows = codes(strings, max(map(len, strings), default=1))
        self.own = kernel(self.rows, self.rows)
        self.letters = letters(self.rows)
        # A common subsequence has ORDER characters, less those that the string repeats.
        repeats = np.count_nonzero(self.rows, axis=1) - np.bitwise_count(self.letters)
        self.least = np.maximum(ORDER - repeats, 1)
        self.seen: set[str] = set()
        self.values: dict[str, np.ndarray] = {}

    def learn(self, words: set[str]) -> None:
        """Compute the values of new words, many at a time."""
        if len(self.seen) > CACHE_SIZE:
            self.seen.clear()
            self.values.clear()
        new = words - self.seen
        self.seen |= words
        forms = [(word, START + form) for word in new for form in {word, PUNCTUATION.sub("", word)}]
        pieces = [(word, form[at:at + WINDOW]) for word, form in forms if len(form) >= ORDER
                  for at in range(0, max(1, len(form) - WINDOW // 2), WINDOW // 2)]
        pieces.sort(key=lambda piece: len(piece[1]))
        for start in range(0, len(pieces), 4096):
            part = pieces[start:start + 4096]
            rows = codes([piece for _, piece in part], len(part[-1][1]))
            shared = np.bitwise_count(letters(rows)[:, None] & self.letters[None, :])
            # A landmark with few different characters can share no more than those.
            word, landmark = np.nonzero(shared >= self.least[None, :])
            for at in range(0, len(word), 16384):
                w, m = word[at:at + 16384], landmark[at:at + 16384]
                values = np.minimum(kernel(rows[w], self.rows[m]) / self.own[m], 1)
                for i in np.flatnonzero(values >= LEAST_VALUE):
                    vector = self.values.setdefault(part[w[i]][0], np.zeros(len(self.strings), np.float32))
                    vector[m[i]] = max(vector[m[i]], values[i])

    def describe(self, words: set[str]) -> np.ndarray:
        """For each landmark, the highest value among ``words``."""
        found = [self.values[word] for word in self.values.keys() & words] if len(words) > len(self.values) \
            else [self.values[word] for word in words if word in self.values]
        return np.max(found, axis=0) if found else np.zeros(len(self.strings), np.float32)


class ToxicityModel(NamedTuple):
    """Landmarks with the weights of a linear machine on their mapped kernel values."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(3 * (values @ self.weights + self.bias), -30, 30)))


def choose_landmarks(texts: list[set[str]], toxic: np.ndarray, most: int) -> list[str]:
    """Strings that many toxic and hardly any other texts have in their words.

    Takes the one that is new to the most toxic texts, again and again.
    """
    def grams(words: set[str], size: int) -> set[str]:
        return {word[at:at + size] for word in words for at in range(len(word) - size + 1)}

    texts = [{START + word for word in words} for words in texts]
    marked = np.flatnonzero(toxic)
    least = max(5, len(marked) // 100)
    rate = len(marked) / max(1, len(texts) - len(marked))
    found: dict[str, set[int]] = {}
    within: dict[str, set[str]] = {}
    for size in range(ORDER, ORDER + 4):
        counts = Counter(gram for i in marked for gram in grams(texts[i], size))
        often = {gram for gram, n in counts.items() if n >= least}
        others = Counter(gram for i in np.flatnonzero(~toxic) for gram in grams(texts[i], size) & often)
        good = {gram for gram in often if others[gram] * rate * 20 < counts[gram]}
        for i in marked:
            for word in texts[i]:
                for gram in grams({word}, size) & good:
                    found.setdefault(gram, set()).add(int(i))
                    within.setdefault(gram, set()).add(word)
    chosen: list[str] = []
    covered: Counter[int] = Counter()
    while found and len(chosen) < most:
        # Of strings that mark nearly as many texts, the longest is the clearest.
        top = max(map(len, found.values()))
        best = max((gram for gram in found if len(found[gram]) >= 0.9 * top), key=lambda g: (len(g), len(found[g]), g))
        chosen.append(best)
        covered.update(found[best])
        done = {i for i in found[best] if covered[i] >= DEPTH}
        known = within[best]
        found = {gram: left for gram, of in found.items() if len(left := of - done) >= least
                 and 2 * len(within[gram] & known) < len(within[gram])}
    return chosen


def fit(texts: list[str | None], toxic: list[int], most_landmarks: int = 64) -> ToxicityModel:
    """Train on labelled texts: a linear support vector machine on Nyström features."""
    sets, marks = [words_of(text) for text in texts], np.array(toxic, bool)
    strings = choose_landmarks(sets, marks, most_landmarks) if marks.any() and not marks.all() else []
    if not strings:
        return ToxicityModel([], np.zeros(0), -1.0)
    landmarks = Landmarks(strings)
    landmarks.learn(set().union(*sets))
    values = np.array([landmarks.describe(words) for words in sets], np.float64)
    # Nyström map: the inverse square root of the landmarks' own kernel matrix.
    pairs = np.indices((len(strings), len(strings))).reshape(2, -1)
    own = kernel(landmarks.rows[pairs[0]], landmarks.rows[pairs[1]]).reshape(len(strings), -1)
    own /= np.sqrt(np.outer(landmarks.own, landmarks.own))
    size, basis = np.linalg.eigh(own + 0.1 * np.eye(len(strings)))
    mapping = basis @ np.diag(np.maximum(size, 0.1) ** -0.5) @ basis.T
    mapped, signs = values @ mapping, np.where(marks, 1.0, -1.0)
    share = np.where(marks, 0.5 / marks.sum(), 0.5 / (~marks).sum())  # both classes weigh the same
    weights, bias = np.zeros(len(strings)), 0.0
    for step in range(2000):  # squared hinge loss
        slack = np.maximum(0, 1 - signs * (mapped @ weights + bias)) * signs * share
        weights += 0.2 * (mapped.T @ slack - 1e-4 * weights)
        bias += 0.2 * slack.sum()
    return ToxicityModel(strings, mapping @ weights, float(bias))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 1_000) -> DataFrame:
    """The texts of at most ``sample`` documents of each label (0 and 1), to train on.

    They are chosen from ``labels`` alone, by a hash of ``doc_id``, and only their ids are
    sent to where the documents are read, so no other text moves.
    """
    named = labels.select("doc_id", F.col(f"`{label}`").alias(label)).where("doc_id IS NOT NULL")
    chosen = [named.where(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
              for value in (0, 1)]
    return docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", sample: int = 1_000,
          longest: int = 20_000) -> ToxicityModel:
    """Fit a model on at most ``sample`` texts of each label, of up to ``longest`` characters.

    The choice follows a hash of the text, so it is the same each time.
    """
    rows = (labelled.where(F.length(F.col(f"`{text}`")) <= longest)
            .select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").alias("label")))
    chosen = [row for value in (0, 1) for row in
              rows.where(F.col("label") == value).orderBy(F.xxhash64("text"), "text").limit(sample).collect()]
    return fit([row["text"] for row in chosen], [row["label"] for row in chosen])


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for the toxicity of each whole text.

    Null and empty texts have the score of a text without any sign of it. A column
    of that name is replaced; repeated rows have equal scores.
    """
    def build():
        landmarks = Landmarks(model.landmarks)

        def work(value: str | None) -> tuple:
            words = words_of(value)
            if model.landmarks:
                landmarks.learn(words)
            return (float(model.score(landmarks.describe(words))),)

        return work

    return with_fields(docs, text_function(build, "score double")(F.col(f"`{text}`")))
