"""Remove near-repeated lines from a corpus, keeping one line of each group.

Every line gets a MinHash signature of its character shingles. Lines that agree in one of many short
bands are compared exactly, and lines alike form groups, through others too. The first line of a
group in corpus order stays; all others are cut from their documents.

Signatures take longer shingles than the comparison: unlike lines of one language have many short
ones in common, but hardly any long ones, so few of them meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.corpus import possibly_in, stored, text_or_empty
from trackflow.llm.groups import similar_groups

#: A shingle is this many successive characters. A line of 39 or more stays alike when one in it changes.
SHINGLE_CHARS = 4
SIMILARITY = 0.8
#: Characters of a signature's shingle. Scattered edits that leave a similarity of 0.8 to shingles of four
#: characters leave 0.64 to those of eight; such lines share a band with odds of 99 %.
BAND_CHARS = 8
BANDS, HASHES_PER_BAND = 16, 3
FACTORS = np.random.default_rng(23).integers(1 << 31, size=(BANDS, HASHES_PER_BAND), dtype=np.uint32) * 2 + 1
#: Lines are hashed in stretches of about this many characters, which fit a processor's cache.
STRETCH = 1 << 15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def char_runs(text: str) -> np.ndarray:
    """Every SHINGLE_CHARS successive characters as a number; shorter text is filled up with zeros."""
    codes = np.frombuffer(text.ljust(SHINGLE_CHARS, "\0").encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    return _mixed(pairs[:-2] * np.uint64(0x9E3779B97F4A7C15) + pairs[2:])


def _band_runs(text: str) -> np.ndarray:
    """Every BAND_CHARS successive characters of a text with at least as many, as a number."""
    halves = char_runs(text)
    return _mixed(halves[:-SHINGLE_CHARS] * np.uint64(0x9E3779B97F4A7C15) + halves[SHINGLE_CHARS:])


def line_bands(lines: list[str]) -> np.ndarray:
    """Bucket numbers (lines, BANDS)."""
    out = np.empty((len(lines), BANDS), np.uint64)
    first = 0
    while first < len(lines):
        last, size = first, 0
        while last < len(lines) and (last == first or size < STRETCH):
            size += len(lines[last])
            last += 1
        padded = [line.ljust(BAND_CHARS, "\0") for line in lines[first:last]]
        ends = np.cumsum([len(line) for line in padded])
        starts = np.r_[0, ends[:-1]]
        values = (_band_runs("".join(padded)) >> np.uint64(32)).astype(np.uint32)
        # Every second stretch of values spans two lines and is left out.
        edges = np.column_stack([starts, ends - BAND_CHARS + 1]).ravel()[:-1]
        for band in range(BANDS):
            joined = np.full(last - first, band, np.uint64)
            for factor in FACTORS[band]:
                joined = _mixed(joined + np.minimum.reduceat(values * factor, edges)[::2])
            out[first:last, band] = joined
        first = last
    return out.view(np.int64)


def line_shingles(line: str) -> np.ndarray:
    """The line's different shingles, in order of their numbers."""
    return np.unique(char_runs(line))


def similar_lines(a: str, b: str) -> bool:
    """Whether the exact Jaccard similarity of two lines' shingles reaches SIMILARITY."""
    x, y = line_shingles(a), line_shingles(b)
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both >= SIMILARITY * (len(x) + len(y) - both)


def _lines() -> Column:
    return F.split("text", "\n")


def _visible(line: Column) -> Column:
    return line.rlike(r"\S")


def _banded(documents: DataFrame) -> DataFrame:
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = np.unique(batch.column("key").to_numpy(), return_index=True)
            lines = batch.column("line").take(pa.array(places)).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(line_bands(lines).ravel()), pa.array(np.repeat(keys, BANDS))], names=["bucket", "key"])

    return documents.select("key", "line").mapInArrow(band, "bucket long, key long")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_key, removed)``: the places (from 0) of the lines that each document loses.

    Lines are ordered by doc_id (nulls last), then by a hash of the document's text, then by place;
    the first of each group stays. Lines without visible characters are never removed.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text")).withColumn("text_key", F.xxhash64("text"))
    exploded = (texts.select("doc_id", "text_key", F.posexplode(_lines()).alias("place", "line")).where(_visible(F.col("line")))
                .withColumn("key", F.xxhash64("line")))
    groups = similar_groups(_banded(exploded), exploded.select("key", F.col("line").alias("text")), similar_lines,
                            line_shingles, SIMILARITY)
    placed = stored(exploded.select("doc_id", "text_key", "place", "key").join(groups, "key", "left")
                    .select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "place").alias("at"),
                            F.coalesce("component", "key").alias("group")), "lines")
    first = stored(placed.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first_lines")
    return (placed.join(first, "group").where("at != first").groupBy("at.doc_id", "at.text_key")
            .agg(F.collect_set("at.place").alias("removed")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without their repeated lines.

    Documents that keep no visible character are left out, unless they had none before. Rows equal in
    doc_id and text are one document, which comes out as often as it came in. Null texts stay null.
    """
    return _cleaned(documents).select("row.*")


def _cleaned(documents: DataFrame) -> DataFrame:
    """(row, lines, removed): the cleaned documents with how many lines they had and lost."""
    cut = stored(repeated_lines(documents), "removed_lines").withColumnsRenamed({"doc_id": "cut_id", "text_key": "cut_key"})
    n_lines = F.coalesce(F.size("lines"), F.lit(0)).cast("bigint").alias("lines")
    touched = possibly_in(cut.select("cut_key"))(F.xxhash64(text_or_empty()))
    same = F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.col("key") == F.col("cut_key"))
    met = documents.where(touched).select(F.struct("*").alias("row"), F.xxhash64(text_or_empty()).alias("key")).join(
        cut.withColumnRenamed("removed", "places"), same, "left").withColumn("lines", F.split("row.text", "\n"))
    places = F.sort_array(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places")))
    rest = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    cleaned = met.withColumn("rest", F.when(F.col("places").isNull(), F.col("row.text")).otherwise(rest))
    changed = (cleaned.where(F.col("places").isNull() | _visible(F.col("rest")))
               .select(F.struct(*[F.col("rest").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]).alias("row"),
                       n_lines, F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("bigint").alias("removed")))
    untouched = documents.where(~touched).select(F.struct("*").alias("row"), _lines().alias("lines"))
    return untouched.select("row", n_lines, F.lit(0).cast("bigint").alias("removed")).union(changed)


def line_dedup_report(documents: DataFrame) -> DataFrame:
    """doc_id, n_lines and n_removed of the cleaned documents with their remaining text."""
    return _cleaned(documents).select("row.doc_id", F.col("lines").alias("n_lines"), F.col("removed").alias("n_removed"), "row.text")
