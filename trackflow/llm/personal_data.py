"""Find personal data: fixed patterns for regular forms, a conditional random field for others.

The patterns settle e-mail and IP addresses, card and phone numbers in their usual form. A
linear-chain conditional random field over word shapes, trained on the small labelled table below,
finds forms they can't express, such as ``name [at] host [dot] net`` or local phone numbers. Its
labels are found by Viterbi's algorithm for many lines of text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Digits before a match would belong to it, so no match starts behind one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Made-up sentences; {kind|text} marks personal data in forms that the patterns miss. Regular forms
#: are left unmarked, since the patterns settle them.
LABELLED = (
    "write to {email|anna [at] example [dot] net} for details",
    "mail {email|j.doe (at) example.org} today",
    "contact: {email|sam_lee [at] mail.example.com}, or come by",
    "reach {email|info (at) example (dot) com} any time",
    "the address {email|k22 [at] example [dot] org} is new",
    "call {phone|(555) 010-4477} after six",
    "phone {phone|555-010-2390} or leave a note",
    "her number is {phone|555.010.8812}, ask for Ann",
    "fax {phone|(555) 010 7719} is off",
    "dial {phone|555 010 3345} now",
    "paid with {card|4000.1234.5678.9010} last week",
    "card {card|4000/1234/5678/9010} was used",
    "host {ip|10[.]20[.]30[.]40} did not answer",
    "blocked {ip|172[.]16[.]4[.]9} again",
    "a plain line of words without any of it",
    "It was, they said, (almost) done; and then it rained.",
    "see [1] and [2] for more (at length) on this",
    "in 1998 some 250 people met at 10:30 in room 12",
    "version 2.14.3 came out on 2021-03-04, not 04/05/2021",
    "order 88213 cost 1,299.50 and weighed 12.5 kg",
    "pages 10-20, items 3.1 and 4.2, lines 100-250",
    "mail bob@example.com or ann.lee@example.org soon",
    "from 10.1.2.3 to 192.168.10.20 and back",
    "the number 4000123456789010 was printed",
    "call +1 (555) 010-4477 or +44 20 7946 0000 instead",
    "token = \"0a1b2c3d4e5f\" and password=abc123def",
    "a | b | c || d *** e !! f %%% g $$$ h ### i &&& j",
    "ISBN 978-3-16-148410-0 is on shelf 555",
    "the (first) [second] part (of) it",
    "[note] see (below) [here]",
)
LABELS = ("", *(f"{at}-{kind}" for kind in KINDS for at in "BI"))
EPOCHS, LEARNING_RATE, PENALTY = 300, 0.1, 0.003
KNOWN_WORDS = 100_000  # whose shapes each worker remembers
OUTSIDE = ".,;:!?\"'"
BRACKETED = re.compile(r"[\[(][A-Za-z]{2,3}[\])]")
RUNS = re.compile(r"[^\W\d_]+|[0-9]+")


def _email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, an at sign and a dotted domain, in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Regular forms as (kind, start, end), by kind and start."""
    spans = [("email", *s) for s in _email_spans(text)] if "@" in text else []
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def word_shape(word: str) -> str:
    """The word without outer punctuation, letters as one ``x`` and digits as how many there are.

    Short bracketed words, which often stand for signs, stay as they are; digits between brackets
    are not counted.
    """
    word = word.strip(OUTSIDE)
    if BRACKETED.fullmatch(word):
        return word.lower()
    return RUNS.sub(lambda m: "x" if not m[0].isdigit() else "n" if "[" in word else str(min(len(m[0]), 9)), word)


class ShapeField:
    """The random field: a weight for each label and shape of a word and of its neighbours, and for
    each pair of successive labels. Shapes that training never saw can't be personal data."""

    def __init__(self, shapes: dict[str, int]) -> None:
        n, k = len(shapes) + 2, len(LABELS)  # 0: no word there, 1: an unknown shape
        self.shapes, self.known = shapes, {}
        self.here, self.before, self.after, self.moves = (np.zeros(s) for s in ((n, k), (n, k), (n, k), (k, k)))

    def ids(self, words: list[str]) -> list[int]:
        plain, known = self.shapes["x"], self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in words:
            if not word.isalpha() and word not in known:
                known[word] = self.shapes.get(word_shape(word), 1)
        return [plain if w.isalpha() else known[w] for w in words]

    def emissions(self, ids: np.ndarray) -> np.ndarray:
        """Label scores of (words, lines), 0 where a line has ended."""
        edge = np.zeros((1, ids.shape[1]), ids.dtype)
        return self.here[ids] + self.before[np.vstack([edge, ids[:-1]])] + self.after[np.vstack([ids[1:], edge])]

    def decode(self, lines: list[list[int]]) -> list[np.ndarray]:
        """The best label sequence of each line, by Viterbi's algorithm for all lines in step."""
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        lengths = np.array([len(lines[i]) for i in order])
        live = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")  # lines that have a word there
        offsets = np.concatenate([[0], np.cumsum(live)])
        flat = np.zeros(offsets[-1], np.int32)
        for row, i in enumerate(order):
            flat[offsets[:len(lines[i])] + row] = lines[i]
        best, back = None, []
        for t in range(len(live)):
            n = live[t]
            now = flat[offsets[t]:offsets[t + 1]]
            score = self.here[now].copy()
            if t:
                steps = best[:n, :, None] + self.moves
                back.append(steps.argmax(axis=1).astype(np.int8))
                score += steps.max(axis=1) + self.before[flat[offsets[t - 1]:offsets[t - 1] + n]]
            else:
                score += self.before[0]
            following = np.zeros(n, np.int32)
            if t + 1 < len(live):
                following[:live[t + 1]] = flat[offsets[t + 1]:offsets[t + 2]]
            score += self.after[following]
            if t:
                final[:n] = score
            else:
                final = score
            best = final
        labels = np.zeros(offsets[-1], np.int8)
        state = final.argmax(axis=1)
        for t in range(len(live) - 1, -1, -1):
            n = live[t]
            labels[offsets[t]:offsets[t + 1]] = state[:n]
            if t:
                state[:n] = back[t - 1][np.arange(n), state[:n]]
        found: list[np.ndarray] = [np.empty(0)] * len(lines)
        for row, i in enumerate(order):
            found[i] = labels[offsets[:len(lines[i])] + row]
        return found


def _training_rows() -> tuple[list[list[str]], list[list[int]]]:
    rows, labels = [], []
    for sentence in LABELLED:
        words, tags = [], []
        for part in re.split(r"(\{[^}]*\})", sentence):
            kind, _, text = part[1:-1].partition("|") if part.startswith("{") else ("", "", part)
            if part.startswith("{") or not words or not part or part[0].isspace():
                new = text.split()
            else:  # punctuation that touches personal data belongs to its last word
                first, _, rest = text.partition(" ")
                words[-1] += first
                new = rest.split()
            words += new
            tags += [LABELS.index(f"{'BI'[i > 0]}-{kind}") if kind else 0 for i in range(len(new))]
        rows.append(words)
        labels.append(tags)
    return rows, labels


@lru_cache(maxsize=1)
def trained_field() -> ShapeField:
    """Fit the field to the labelled table by gradient ascent on its conditional likelihood."""
    sentences, labels = _training_rows()
    shapes = sorted({word_shape(w) for s in sentences for w in s} | {"x"})
    field = ShapeField({s: i + 2 for i, s in enumerate(shapes)})
    weights = (field.here, field.before, field.after, field.moves)
    squares = [np.full_like(w, 1e-8) for w in weights]
    data = [(np.array(field.ids(s)), np.array(y)) for s, y in zip(sentences, labels)]
    for _ in range(EPOCHS):
        slopes = [-PENALTY * w for w in weights]
        for x, y in data:
            e = field.emissions(x[:, None])[:, 0]
            ahead, behind = np.zeros_like(e), np.zeros_like(e)
            ahead[0] = e[0]
            for t in range(1, len(x)):
                ahead[t] = e[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + field.moves, axis=0)
            for t in range(len(x) - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(field.moves + (e[t + 1] + behind[t + 1]), axis=1)
            whole = np.logaddexp.reduce(ahead[-1])
            miss = np.eye(len(LABELS))[y] - np.exp(ahead + behind - whole)
            np.add.at(slopes[0], x, miss)
            np.add.at(slopes[1], np.r_[0, x[:-1]], miss)
            np.add.at(slopes[2], np.r_[x[1:], 0], miss)
            for t in range(1, len(x)):
                slopes[3][y[t - 1], y[t]] += 1
                slopes[3] -= np.exp(ahead[t - 1][:, None] + field.moves + (e[t] + behind[t]) - whole)
        for w, s, q in zip(weights, slopes, squares):
            q += s * s
            w += LEARNING_RATE * s / np.sqrt(q)
    field.here[1, 1:] = -1e3
    return field


def field_spans(texts: list[str], field: ShapeField) -> list[list[tuple[str, int, int]]]:
    """The spans that the field labels in each text, line by line."""
    lines = []
    for i, text in enumerate(texts):
        at = 0
        for line in text.split("\n"):
            if line and not line.isspace():
                lines.append((i, at, line))
            at += len(line) + 1
    spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    if not lines:
        return spans
    words = [line.split() for _, _, line in lines]
    for (i, at, _), own, labels in zip(lines, words, field.decode([field.ids(w) for w in words])):
        if labels.any():
            spans[i] += _labelled_runs(texts[i], at, own, labels)
    return spans


def _labelled_runs(text: str, at: int, words: list[str], labels: np.ndarray) -> Iterator[tuple[str, int, int]]:
    kind, start, end = "", 0, 0
    for word, label in zip(words, labels):
        at = text.index(word, at)
        tag = LABELS[label]
        if kind and tag != f"I-{kind}":
            yield kind, start, end
            kind = ""
        if tag:
            if not kind:
                kind, start = tag[2:], at + len(word) - len(word.lstrip(OUTSIDE))
            end = at + len(word.rstrip(OUTSIDE))
        at += len(word)
    if kind:
        yield kind, start, end


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("regular", pa.bool_())])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for each document (doc_id, text): kind, start and end in code points (end
    exclusive) and whether a pattern found it, ordered by kind and start.

    Spans of the random field that touch a pattern's are left out. Null and empty texts have none;
    repeated rows come out as often as they came in.
    """
    field = trained_field()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for text, more in zip(texts, field_spans(texts, field)):
                regular = pattern_spans(text)
                new = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in regular)]
                found = [(*s, True) for s in regular] + [(*s, False) for s in new]
                found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "end", "regular"), s)) for s in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(SPAN))], names=["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, spans array<struct<kind string, start bigint, end bigint, regular boolean>>")


def personal_data_digest(documents: DataFrame) -> DataFrame:
    """Counts of regular forms per kind, a digest of where they lie, and all spans as text."""
    regular = F.filter("spans", lambda s: s["regular"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(regular, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(documents).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(regular), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
