"""Near-duplicate documents by Order MinHash, checked by aligning their texts.

A document is its sequence of five-word shingles, each labelled with how often it occurred before.
Every hash function samples the two smallest of them and keeps their order in the text, so documents
agree in a sample when they share passages in the same order. Documents that agree in a band of
samples are aligned, and are near-duplicates if the shingles that match in order make up at least
``SIMILARITY`` of all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm.corpus import possibly_in, stored, text_or_empty
from trackflow.llm.groups import similar_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, SAMPLES_PER_BAND = 16, 2
_random = np.random.default_rng(11)
FACTORS = _random.integers(1 << 62, size=BANDS * SAMPLES_PER_BAND, dtype=np.uint64) * 2 + 1
PLACES = _random.integers(1 << 62, size=SHINGLE_WORDS + 3, dtype=np.uint64) * 2 + 1
HASHED_AT_ONCE = 1 << 20


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's five-word runs in order. A shorter text is one run."""
    words = text.encode("utf-8", "replace").split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1)
    if len(words) < SHINGLE_WORDS:
        return np.array([(hashes * PLACES[:len(words)]).sum(dtype=np.uint64)])
    n = len(words) - SHINGLE_WORDS + 1
    return sum(hashes[i:i + n] * PLACES[i] for i in range(SHINGLE_WORDS))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _labelled(runs: np.ndarray) -> np.ndarray:
    """The runs' hashes, changed by how often the same run occurred before."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    places = np.arange(len(runs))
    before = np.empty(len(runs), np.uint64)
    before[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return _mixed(runs + before * PLACES[-1])


def bands(text: str) -> np.ndarray:
    """One bucket number per band."""
    runs = labelled_shingles(text)
    samples = np.empty(len(FACTORS), np.uint64)
    step = max(1, HASHED_AT_ONCE // len(runs))
    for first in range(0, len(FACTORS), step):
        factors = FACTORS[first:first + step]
        values = runs * factors[:, None]
        rows = np.arange(len(factors))
        one = values.argmin(axis=1)
        values[rows, one] = np.iinfo(np.uint64).max
        two = values.argmin(axis=1)
        samples[first:first + step] = _mixed(runs[np.minimum(one, two)] * PLACES[0] + runs[np.maximum(one, two)])
    grouped = samples.reshape(BANDS, SAMPLES_PER_BAND)
    return _mixed((grouped * PLACES[:SAMPLES_PER_BAND]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def aligned_share(a: str, b: str, least: float = SIMILARITY) -> float:
    """Shingles of both texts that an alignment matches, as a share of all; exact if ``least`` or more.

    Texts that alike can't be shifted against each other by more than a band of places, so only
    matches within the band count. One bit per place of ``b`` carries the alignment along.
    """
    x, y = shingles(a), shingles(b)
    n = min(len(x), len(y))
    differ = np.flatnonzero(x[:n] != y[:n])
    head = int(differ[0]) if len(differ) else n
    differ = np.flatnonzero(x[len(x) - n + head:][::-1] != y[len(y) - n + head:][::-1])
    tail = int(differ[0]) if len(differ) else n - head
    band = int((len(x) + len(y)) * (1 - least) / (1 + least)) + 1
    x, y = x[head:len(x) - tail].tolist(), y[head:len(y) - tail].tolist()
    total, matched = len(x) + len(y) + 2 * (head + tail), head + tail
    if x and y and abs(len(x) - len(y)) <= band:
        places: dict[int, int] = {}
        for j, run in enumerate(y):
            places[run] = places.get(run, 0) | 1 << j
        full = (1 << len(y)) - 1
        near, free = (1 << 2 * band + 1) - 1, full
        for i, run in enumerate(x):
            if run in places:
                window = near << i - band if i >= band else near >> band - i
                match = free & places[run] & window
                free = (free + match | free - match) & full
        matched += len(y) - free.bit_count()
    return matched / (total - matched)


def labelled_shingles(text: str) -> np.ndarray:
    """The text's shingles, each different. An alignment matches no more than two texts share of them."""
    return _labelled(shingles(text))


def near_duplicate(a: str, b: str) -> bool:
    return aligned_share(a, b) >= SIMILARITY


def _banded(documents: DataFrame) -> DataFrame:
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = np.unique(batch.column("key").to_numpy(), return_index=True)
            buckets = [bands(t) for t in batch.column("text").take(pa.array(places)).to_pylist()]
            keys = np.repeat(keys, BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(buckets) if buckets else [], "int64"), pa.array(keys, "int64")], names=["bucket", "key"])

    return documents.select("key", "text").mapInArrow(band, "bucket long, key long")


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.xxhash64("text"))


def _classes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents as (doc_id, key, class) and classes as (class, kept), kept being the document
    (no_id, doc_id, key) that stays."""
    keyed = _keyed(documents)
    groups = similar_groups(_banded(keyed), keyed, near_duplicate, labelled_shingles, SIMILARITY).withColumnRenamed("component", "group")
    members = stored(keyed.select("doc_id", "key").join(groups, "key", "left")
                     .select("doc_id", "key", F.coalesce("group", "key").alias("class")), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    return members, stored(members.groupBy("class").agg(first.alias("kept")), "kept")


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every document: the smallest doc_id among its near-duplicates, or
    its own.

    Equal texts are always in one class, null texts count as empty. Documents are near-duplicates
    through others, too. Repeated rows come out as often as they came in.
    """
    members, kept = _classes(documents)
    return members.join(kept, "class").select("doc_id", F.col("kept.doc_id").alias("class_id"))


def without_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class with all its columns: the one with the smallest doc_id. Of
    repeated rows one stays."""
    members, kept = _classes(documents)
    stays = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("key") == F.col("kept.key"))
    settled = stored(members.join(kept, "class").groupBy(F.col("doc_id").alias("of_id"), F.col("key").alias("of_key"))
                     .agg(F.bool_or(stays).alias("stays"), F.count("*").alias("n")).where("not stays or n > 1"), "settled")
    key = F.xxhash64(text_or_empty())
    touched = possibly_in(settled.select("of_key"))(key)
    rows = documents.where(touched).select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), key.alias("key"))
    decided = rows.join(settled, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("key") == F.col("of_key")), "left")
    left = decided.where("stays is null or stays").dropDuplicates(["id", "key"]).select("row.*")
    return documents.where(~touched).union(left)
