"""Personal data in text: exact rules plus a conditional random field over word shapes.

The rules find e-mail addresses, IP addresses, card and phone numbers in the
forms they are always written in. The linear-chain field is trained on a small
labelled table and adds spans in other forms that look and stand like labelled
ones. It never moves a rule's span, and never brings back a value whose
check digits or parts a rule has rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.llm.frames import map_batches, schema_with

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match always takes a digit run from its start, so no start inside a run needs a try.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CARD_LENGTH = 14
FIT_DOCUMENTS = 400
"""Documents in the labelled table that the queries derive."""

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, found from each @."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_LETTERS:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def rule_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the rules in order, and the values that they rejected."""
    good: list[Span] = [("email", *s) for s in emails(text)]
    bad: list[Span] = []
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        (good if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts) else bad).append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        (good if CARD_LENGTH <= len(digits) <= 19 and luhn(digits) else bad).append(("card", *m.span()))
    for m in PHONE.finditer(text):
        n = sum(c.isdigit() for c in m[0])
        (good if 10 <= n <= 15 else bad).append(("phone", *m.span()))
    return in_order(good), bad


def rejected(bad: list[Span]) -> list[Span]:
    """Values that a rule has judged; shorter numbers were never card numbers to begin with."""
    return [s for s in bad if s[0] != "card" or s[2] - s[1] >= CARD_LENGTH]


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


WORD = re.compile(r"\S+")
LETTER_RUN, DIGIT_RUN = re.compile(r"[^\W\d_]+"), re.compile(r"[0-9]+")
TRIM = "\"'.,;:!?[]{}<>|*#$%&="


def shape(word: str) -> str:
    """Letters as a, digits as a figure for the length of their run, other signs but final stops as they are."""
    word = DIGIT_RUN.sub(lambda m: str(min(9, len(m[0]))), word[:64].rstrip(",.;:!?"))
    return LETTER_RUN.sub("a", word)[:16]


class Field:
    """A linear-chain conditional random field: label 0 is other text, then ``KINDS``.

    A word's features are its shape, its number of digits, and the shapes of
    the words on both sides.
    """

    LABELS = len(KINDS) + 1
    KNOWN_WORDS = 500_000

    def __init__(self, shapes: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.shapes, self.weights, self.moves = shapes, weights, moves
        self.words: dict[str, int] = {}

    def __reduce__(self):
        return Field, (self.shapes, self.weights, self.moves)

    def codes(self, words: list[str]) -> np.ndarray:
        """Shape number and digit count of each word as one number; 0 for unseen shapes."""
        known = self.words
        if len(known) > self.KNOWN_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = 8 * self.shapes.get(shape(w), 0) + min(7, (sum(map(str.isdigit, w)) + 2) // 3)
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def features(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows of the weight table for each word; ``first`` marks where sequences begin."""
        return feature_rows(codes, first, len(self.shapes) + 1)

    def decode(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best labels of many sequences at once (Viterbi).

        Sequences are taken longest first, so that those still running at
        any step stand together.
        """
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
        first = np.zeros(len(codes), bool)
        first[starts] = True
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        rows = self.features(codes, first)
        worth = sum(self.weights[r] for r in rows)
        back = np.zeros((len(codes), self.LABELS), np.int8)
        running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        score = worth[starts]
        last = np.zeros(len(starts), np.int64)
        for t in range(1, int(lengths[0])):
            n = running[t]
            last[n : running[t - 1]] = score[n : running[t - 1]].argmax(axis=1)
            step = score[:n, :, None] + self.moves
            best = step.argmax(axis=1)
            back[starts[:n] + t] = best
            score[:n] = np.take_along_axis(step, best[:, None], 1)[:, 0] + worth[starts[:n] + t]
        last[: running[-1]] = score[: running[-1]].argmax(axis=1)
        labels = np.zeros(len(codes), np.int8)
        for t in range(int(lengths[0]) - 1, -1, -1):
            n = running[t]
            at = starts[:n] + t
            labels[at] = last[:n]
            last[:n] = back[at, last[:n]]
        return labels


def feature_rows(codes: np.ndarray, first: np.ndarray, shapes: int) -> tuple[np.ndarray, ...]:
    own, digits = codes >> 3, codes & 7
    before = np.where(first, 0, np.roll(own, 1))
    after = np.where(np.roll(first, -1), 0, np.roll(own, -1))
    if len(after):
        after[-1] = 0
    return own, shapes + before, 2 * shapes + after, 3 * shapes + digits


def fit(labelled: list[tuple[str, list[Span]]], steps: int = 120, context: int = 12) -> Field | None:
    """Train on (text, spans) rows by gradient ascent on the conditional likelihood.

    Each span is learned with ``context`` words on both sides, and so is each
    unlabelled word with a digit. Without spans there is no field.
    """
    stretches: list[tuple[list[str], list[int]]] = []
    for text, spans in labelled:
        words = [m for m in WORD.finditer(text)]
        starts = np.array([m.start() for m in words])
        labels = np.zeros(len(words), int)
        around = [(0, 2 * context)] if words else []
        for kind, a, b in spans:
            i, j = int(np.searchsorted(starts, a, side="right")) - 1, int(np.searchsorted(starts, b))
            labels[max(0, i) : j] = KINDS.index(kind) + 1
            around.append((max(0, i - context), j + context))
        for i, w in enumerate(words):
            if not labels[i] and i >= around[-1][1] and DIGIT_RUN.search(w[0]):
                around.append((max(0, i - context), i + context))
        stretches += [([m[0] for m in words[a:b]], labels[a:b].tolist()) for a, b in around]
    if not any(any(labels) for _, labels in stretches):
        return None
    shapes = {s: i + 1 for i, s in enumerate(sorted({shape(w) for words, _ in stretches for w in words}))}
    k, size = Field.LABELS, len(shapes) + 1
    field = Field(shapes, np.zeros((3 * size + 8, k)), np.zeros((k, k)))
    field.weights[0, 0] = 4.0  # shapes that the table doesn't show are other text unless much speaks against it
    n, longest = len(stretches), max(len(words) for words, _ in stretches)
    rows, gold, real = np.zeros((4, n, longest), int), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (words, labels) in enumerate(stretches):
        first = np.zeros(len(words), bool)
        first[:1] = True
        rows[:, i, : len(words)] = field.features(field.codes(words), first)
        gold[i, : len(words)], real[i, : len(words)] = labels, True
    truth, truth_moves = np.zeros_like(field.weights), np.zeros((k, k))
    for r in rows:
        np.add.at(truth, (r[real], gold[real]), 1)
    both = real[:, 1:]
    np.add.at(truth_moves, (gold[:, :-1][both], gold[:, 1:][both]), 1)
    prior = field.weights.copy()
    speed = [np.zeros_like(field.weights), np.zeros((k, k))]
    for _ in range(steps):
        worth = field.weights[rows].sum(axis=0)
        expected, moved = expectations(worth, field.moves, real)
        slope = truth.copy()
        for r in rows:
            for label in range(k):
                slope[:, label] -= np.bincount(r[real], expected[..., label][real], len(slope))
        for table, g, s in ((field.weights, slope - 0.5 * (field.weights - prior), speed[0]), (field.moves, truth_moves - moved - 0.5 * field.moves, speed[1])):
            s += g * g  # AdaGrad
            table += 0.5 * g / np.sqrt(s + 1e-9)
    return field


def expectations(worth: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word and expected label changes (forward-backward)."""
    n, longest, k = worth.shape
    grow = np.exp(worth - worth.max(axis=2, keepdims=True))
    change = np.exp(moves)
    ahead, behind = np.zeros_like(grow), np.ones_like(grow)
    ahead[:, 0] = grow[:, 0] / grow[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, longest):
        x = (ahead[:, t - 1] @ change) * grow[:, t]
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        x = (behind[:, t + 1] * grow[:, t + 1]) @ change.T
        behind[:, t] = np.where(real[:, t + 1, None], x / x.sum(axis=1, keepdims=True), 1)
    expected = ahead * behind
    expected /= expected.sum(axis=2, keepdims=True)
    pair = ahead[:, :-1, :, None] * change * (behind[:, 1:] * grow[:, 1:])[:, :, None]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    return expected, pair[real[:, 1:]].sum(axis=0)


def added_spans(texts: list[str], taken: list[list[Span]], field: Field) -> list[list[Span]]:
    """What the field finds in each text outside the spans already taken."""
    out: list[list[Span]] = [[] for _ in texts]
    words = [WORD.findall(t) for t in texts]
    full = [i for i, w in enumerate(words) if w]
    if not full:
        return out
    lengths = np.array([len(words[i]) for i in full])
    labels = field.decode(field.codes([w for i in full for w in words[i]]), lengths)
    for i, own in zip(full, np.split(labels, np.cumsum(lengths)[:-1]), strict=True):
        if not own.any():
            continue
        places = [m.span() for m in WORD.finditer(texts[i])]
        edges = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if own[a]:
                start, end = places[a][0], places[b - 1][1]
                value = texts[i][start:end]
                start += len(value) - len(value.lstrip(TRIM))
                end -= len(value) - len(value.rstrip(TRIM))
                if start < end and all(end <= s or e <= start for _, s, e in taken[i]):
                    out[i].append((KINDS[own[a] - 1], start, end))
    return out


def find_personal_data(docs: DataFrame, field: Field | None, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start, end (code points) and whether a rule found it.

    Whole texts are read; a null text has no spans. Sorted by start, then kind.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    where = docs.columns.index(text)
    kind = "array<struct<kind:string,start:long,end:long,by_rule:boolean>>"
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())]

    def find(batches):
        for b in batches:
            texts = [t or "" for t in b.column(where).to_pylist()]
            ruled = [rule_spans(t) for t in texts]
            more = added_spans(texts, [g + rejected(r) for g, r in ruled], shared.value) if shared.value else [[]] * len(texts)
            found = [
                [dict(zip(("kind", "start", "end", "by_rule"), (*s, s not in new), strict=True)) for s in in_order(good + new)]
                for (good, _), new in zip(ruled, more, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.list_(pa.struct(fields)))], [*b.schema.names, "spans_"])

    return map_batches(docs, find, schema_with(docs, f"spans_ {kind}")).toDF(*docs.columns, "spans")


def fit_on(docs: DataFrame, most: int = FIT_DOCUMENTS, longest: int = 1 << 15) -> Field | None:
    """Train on a small labelled table made from ``docs``: rule spans are its labels.

    At most ``most`` different texts that hold an @ or a digit, in the order of
    their hash, none longer than ``longest`` bytes. The hashes are chosen first,
    so only the chosen texts reach Spark's driver.
    """
    able = docs.select("text", F.xxhash64("text").alias("digest")).where((F.octet_length("text") <= longest) & F.col("text").rlike("[@0-9]"))
    chosen = able.select("digest").distinct().orderBy("digest").limit(most)
    rows = able.join(F.broadcast(chosen), "digest").groupBy("digest").agg(F.min("text").alias("text")).orderBy("digest").collect()
    return fit([(r.text, rule_spans(r.text)[0]) for r in rows])
