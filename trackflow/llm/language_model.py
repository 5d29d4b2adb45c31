"""Score texts by a hidden Markov language model.

A state emits a code, and a code a word: the most frequent words have codes of their own, all others
share one with words of the same ending. Words are drawn within a code by their smoothed share of
the training words, so the model covers any vocabulary with emission tables of fixed size.
Baum-Welch trains the states: each task adds up expected counts over its part of the corpus, Spark
sums them, and the next round starts from the new probabilities. A text's likelihood is exact, from
the scaled forward recursion over all its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.corpus import WORD_PATTERN, stored, text_or_empty

STATES = 8
ROUNDS = 10
OWN_CODES = 4096  # for the most frequent words
ENDING_CODES = 2048
ENDING_BYTES = 3
END = OWN_CODES + ENDING_CODES
N_CODES = END + 1
#: Each task knows the counts of at most this many words without a code of their own.
COUNTED_WORDS = 1 << 17
#: Training sees texts in stretches of this many words, each started anew.
STRETCH = 256
#: Stretches whose recursions run side by side; a worker holds several arrays of all their words and states.
STRETCHES_AT_ONCE = 500
#: Words of the overall distribution added to each state's emissions, and the seed of the first ones.
PRIOR_WORDS = 20.0
SEED = 5
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words_of(text: Column) -> Column:
    """The text's words with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                                F.lit(WORD_PATTERN), F.lit(0))


@dataclass(frozen=True)
class Vocabulary:
    """Figures of the training words: ``total`` with one end per text, ``distinct`` with the end."""

    total: int
    distinct: int
    ends: int
    own: dict[bytes, int]
    own_counts: np.ndarray
    code_shares: np.ndarray
    counted: dict[bytes, int]

    def log_share(self, count: np.ndarray) -> np.ndarray:
        """log10 of a word's smoothed share of the training words, given its count there."""
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def count_words(training: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """All training words with their counts as a written table (word, n), and the figures that
    scoring needs of them. Only the most frequent words, one sum per code and one for each count reach
    the driver."""
    counts = stored(training.select(F.explode(words_of(text_or_empty())).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "words")
    ends = training.count()
    sums = counts.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    total, distinct = (sums["n"] or 0) + ends, sums["distinct"] + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(OWN_CODES).collect()
    own = {r["word"].encode(): i for i, r in enumerate(top)}
    data = F.encode("word", "utf-8")
    ending = F.crc32(F.substring(data, -ENDING_BYTES, ENDING_BYTES)) % ENDING_CODES
    scale = 1 / (total + 0.5 * (distinct + 1))
    # One unseen word per ending keeps a share, as in the smoothed distribution.
    shares = np.full(N_CODES, 0.5 * scale)
    for r in counts.groupBy(ending.cast("int").alias("code")).agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        shares[OWN_CODES + r["code"]] += r["mass"] * scale
    for i, r in enumerate(top):
        share = (r["n"] + 0.5) * scale
        shares[i] = share
        shares[OWN_CODES + zlib.crc32(r["word"].encode()[-ENDING_BYTES:]) % ENDING_CODES] -= share
    shares[END] = (ends + 0.5) * scale
    least, words = None, 0
    for r in sorted(counts.groupBy("n").agg(F.count("*").alias("words")).collect(), reverse=True):
        words += r["words"]
        if words > COUNTED_WORDS:
            break
        least = r["n"]
    frequent = counts.where(F.col("n") >= least).collect() if least else []
    counted = {w: r["n"] for r in frequent if (w := r["word"].encode()) not in own}
    return counts, Vocabulary(total, distinct, ends, own, np.array([r["n"] for r in top], dtype=float), shares, counted)


def encoded(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add to each document ``codes`` (16-bit numbers, the end included), ``counted`` and ``counted_gain``,
    the number of words without a code of their own whose counts are at hand and what these add to the
    score, and ``rare``, all other words. The text itself is left out."""
    place_of = {w: i for i, w in enumerate([*vocabulary.own, *vocabulary.counted])}
    code_of = np.array([*vocabulary.own.values(), *(OWN_CODES + zlib.crc32(w[-ENDING_BYTES:]) % ENDING_CODES for w in vocabulary.counted), END], "<i2")
    gain_of = np.concatenate([np.zeros(len(vocabulary.own)), np.log10(np.array([*vocabulary.counted.values()], float) * 2 + 1), [0]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings: dict[bytes, int] = {}
        for batch in batches:
            codes, counted, gains, rare = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = text.encode("utf-8", "replace").translate(LOWER).split()
                places = [place_of.get(w, -1) for w in words]
                others = [w for w, place in zip(words, places) if place < 0]
                for w in others:
                    if w[-ENDING_BYTES:] not in endings:
                        endings[w[-ENDING_BYTES:]] = OWN_CODES + zlib.crc32(w[-ENDING_BYTES:]) % ENDING_CODES
                places = np.array([*places, -1])
                row = code_of[places]
                row[:-1][places[:-1] < 0] = [endings[w[-ENDING_BYTES:]] for w in others]
                codes.append(row.tobytes())
                counted.append(np.count_nonzero(places >= n_own))
                gains.append(gain_of[places].sum())
                rare.append(others)
            rest = [batch.column(n) for n in kept]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(codes, "binary"), pa.array(counted, "int64"), pa.array(gains, "double"),
                                                    pa.array(rare, pa.list_(pa.binary()))], names=[*kept, "codes", "counted", "counted_gain", "rare"])

    n_own = len(vocabulary.own)
    kept = [c for c in documents.columns if c != "text"]
    fields = "".join(f"`{c}` {documents.schema[c].dataType.simpleString()}, " for c in kept)
    return documents.select(*kept, text_or_empty().alias("text")).mapInArrow(encode, f"{fields}codes binary, counted long, counted_gain double, rare array<binary>")


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities of first states, of moves between states, and of codes by state (code, state)."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def _in_step(self, rows: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Order of the rows by falling length, and for each step the codes of those still going."""
        order = np.argsort([-len(r) for r in rows], kind="stable")
        lengths = np.array([len(rows[i]) for i in order])
        live = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        starts = np.concatenate([[0], np.cumsum(live)])
        flat = np.empty(starts[-1], np.int16)
        for place, i in enumerate(order):
            flat[starts[:len(rows[i])] + place] = rows[i]
        return order, [flat[a:b] for a, b in zip(starts, starts[1:])]

    def log_likelihoods(self, rows: list[np.ndarray]) -> np.ndarray:
        """Natural log likelihood of each row of codes, by the scaled forward recursion."""
        order, steps = self._in_step(rows)
        found = np.zeros(len(rows))
        ahead = np.broadcast_to(self.start, (len(rows), STATES))
        for t, codes in enumerate(steps):
            ahead = (ahead[:len(codes)] @ self.moves if t else ahead) * self.emits[codes]
            scale = ahead.sum(axis=1)
            found[:len(codes)] += np.log(scale)
            ahead = ahead / scale[:, None]
        out = np.empty(len(rows))
        out[order] = found
        return out

    def expected_counts(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, moves and emissions of these rows, by the forward-backward recursion."""
        _, steps = self._in_step(rows)
        aheads, scales = [], []
        ahead = np.broadcast_to(self.start, (len(rows), STATES))
        for t, codes in enumerate(steps):
            ahead = (ahead[:len(codes)] @ self.moves if t else ahead) * self.emits[codes]
            scales.append(ahead.sum(axis=1, keepdims=True))
            ahead = ahead / scales[-1]
            aheads.append(ahead)
        behind = np.ones((len(steps[-1]), STATES))
        moved, shares = np.zeros((STATES, STATES)), [aheads[-1]]
        for t in range(len(steps) - 2, -1, -1):
            n = len(steps[t + 1])
            following = self.emits[steps[t + 1]] * behind / scales[t + 1]
            moved += aheads[t][:n].T @ following
            behind = np.ones((len(steps[t]), STATES))
            behind[:n] = following @ self.moves.T
            shares.append(aheads[t] * behind)
        codes, weights = np.concatenate(steps[::-1]), np.concatenate(shares)
        emitted = np.stack([np.bincount(codes, weights[:, k], N_CODES) for k in range(STATES)], axis=1)
        return shares[-1].sum(axis=0), moved * self.moves, emitted


def train(codes: DataFrame, vocabulary: Vocabulary) -> HiddenMarkovModel:
    """Baum-Welch over all rows of ``codes``. A corpus without rows leaves the first, seeded guess."""
    overall = vocabulary.code_shares.clip(1e-12)
    overall = overall / overall.sum()
    random = np.random.default_rng(SEED)
    emits = overall[:, None] * np.exp(random.normal(0, 0.5, (N_CODES, STATES)))
    model = HiddenMarkovModel(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1)),
                              emits / emits.sum(axis=0))
    sizes = np.cumsum([STATES, STATES * STATES])
    for _ in range(ROUNDS):
        sums = np.zeros(STATES + STATES * STATES + N_CODES * STATES)
        for i, value in codes.mapInArrow(_counting(model), "i int, value double").groupBy("i").agg(F.sum("value")).collect():
            sums[i] = value
        start, moves, emits = np.split(sums, sizes)
        moves = moves.reshape(STATES, STATES) + 1e-3
        emits = emits.reshape(N_CODES, STATES) + PRIOR_WORDS * overall[:, None]
        model = HiddenMarkovModel((start + 1e-3) / (start + 1e-3).sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def _rows(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(b, "<i2") for b in batch.column("codes").to_pylist()]


def _counting(model: HiddenMarkovModel):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(STATES + STATES * STATES + N_CODES * STATES)
        for batch in batches:
            rows = [row[i:i + STRETCH] for row in _rows(batch) for i in range(0, len(row), STRETCH)]
            for first in range(0, len(rows), STRETCHES_AT_ONCE):
                sums += np.concatenate([part.ravel() for part in model.expected_counts(rows[first:first + STRETCHES_AT_ONCE])])
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places, "int32"), pa.array(sums[places])], names=["i", "value"])

    return count


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents (doc_id, text) where ``held_out`` is false and score all of them.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (log10 probability by word shares alone) and score (by the model). Null
    texts are empty ones, which have their end alone; repeated rows come out as often as they came in.
    """
    texts = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), text_or_empty().alias("text"))
    counts, vocabulary = count_words(texts.where("not held_out"))
    coded = stored(encoded(texts.withColumn("row", F.monotonically_increasing_id()), vocabulary), "codes")
    model = train(coded.where("not held_out").select("codes"), vocabulary)
    # Frequent words are looked up in the tasks; the rare ones meet their counts in a join without hot keys.
    rare = (coded.select("row", F.explode("rare").alias("data")).select("row", F.decode("data", "utf-8").alias("word"))
            .join(counts, "word").groupBy("row").agg(F.count("*").alias("seen"), F.sum(F.log10(F.col("n") * 2 + 1)).alias("gain")))
    likely = coded.select("row", "doc_id", "held_out", "counted", "counted_gain", "codes").mapInArrow(
        _scoring(model, vocabulary), f"row long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
        "n_tokens long, n_common long, base double, lift double")
    base = F.col("base") + F.coalesce("gain", F.lit(0.0))
    return likely.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"), base.alias("base_score"), (base + F.col("lift")).alias("score"))


def _scoring(model: HiddenMarkovModel, vocabulary: Vocabulary):
    """Per document: the base score as if its rare words were unseen, and what the states add to it."""
    unseen = float(vocabulary.log_share(np.zeros(1))[0])
    base_of = np.full(N_CODES, unseen)
    base_of[:len(vocabulary.own_counts)] = vocabulary.log_share(vocabulary.own_counts)
    base_of[END] = vocabulary.log_share(np.array([vocabulary.ends]))[0]
    share_of, ends_known = np.log10(vocabulary.code_shares.clip(1e-300)), vocabulary.ends > 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch)
            if not rows:
                continue
            tokens = np.array([len(r) for r in rows])
            common = [np.count_nonzero(r < OWN_CODES) for r in rows] + batch.column("counted").to_numpy() + ends_known
            lift = model.log_likelihoods(rows) / np.log(10) - [share_of[r].sum() for r in rows]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "held_out")), pa.array(tokens, "int64"), pa.array(common, "int64"),
                 pa.array([base_of[r].sum() for r in rows] + batch.column("counted_gain").to_numpy()), pa.array(lift)],
                names=["row", "doc_id", "held_out", "n_tokens", "n_common", "base", "lift"])

    return score
