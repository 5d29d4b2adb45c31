"""Groups of similar items: candidates from shared buckets, checked pairs, distributed union-find.

Items have 64-bit keys hashed from their content, so equal items are one. Among a billion different
items the odds that any two share a key are about one in forty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.corpus import possibly_in, stored

#: Items of each bucket that all others are compared with in the first rounds, and how many times more
#: there are in each further one.
CENTRES, GROWTH = 3, 64
#: After the first round, buckets with at most this many items are compared whole.
FEW = 64
#: Odds that texts just alike miss each other when crowded buckets are dealt anew, and about how likely
#: they are to share any one of the new buckets.
MISSED, SHARED = 1e-3, 0.26
HASHED_AT_ONCE = 1 << 20
#: 64-bit words of a text's outline. It tells unlike texts of up to about a thousand parts apart.
OUTLINE_WORDS = 8


def components(links: DataFrame) -> DataFrame:
    """``(key, component)`` for every key of ``links`` (a, b): the smallest key it is connected with.

    Every round merges each key into its smallest neighbour and carries the links over. Keys are
    hashes, so neighbours are in random order and the links shrink by a constant factor a round.
    """
    links = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    merges = [links.select(F.col("a").alias("from"), F.col("a").alias("into")).limit(0)]
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))
        merges.append(stored(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("into")).withColumnRenamed("a", "from"), "merges"))
        first, second = merges[-1].toDF("a", "into_a"), merges[-1].toDF("b", "into_b")
        links = stored(links.join(first, "a").join(second, "b").where("into_a != into_b")
                       .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(), "links")
    # Followed from the last round, which has the fewest keys, back to the first, which has all.
    merged = merges.pop()
    while len(merges) > 1:
        merged = merges.pop().join(merged.toDF("into", "last"), "into", "left").select("from", F.coalesce("last", "into").alias("into"))
    return stored(merged.toDF("key", "component"), "components")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (key, component) after new links between keys, which may be in none so far."""
    first, second = groups.toDF("a", "of_a"), groups.toDF("b", "of_b")
    merges = components(links.join(first, "a", "left").join(second, "b", "left")
                        .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))
    before = groups.join(merges.toDF("component", "into"), "component", "left").select("key", F.coalesce("into", "component").alias("component"))
    return stored(before.union(merges.join(groups.select("key"), "key", "left_anti")), "groups")


def similar_groups(buckets: DataFrame, items: DataFrame, alike: Callable[[str, str], bool],
                   parts: Callable[[str], np.ndarray], least: float) -> DataFrame:
    """``(key, component)`` of all keys that are alike another, directly or through others.

    ``buckets`` (bucket, key) has the candidates: keys that share a bucket. ``items`` (key, text) has
    the texts that ``alike`` compares. In each round some centres of every bucket are compared with
    its other keys. Centres are the keys that meet most others over all buckets: of many copies of one
    text, that is the text they come from. Compared centres leave, and so do buckets whose keys are
    all in one group. Rounds end when no bucket holds two groups, so no candidate is left out.

    Texts that only have a frequent passage in common would fill a bucket with pairs. The keys of
    crowded buckets that the first round leaves are therefore dealt anew by MinHash values of their
    ``parts``, into equally many buckets however many crowded ones held a key: ``alike`` must imply that
    the different parts of two texts have a Jaccard similarity of ``least`` or more. Texts that never
    shared a bucket before aren't compared, nor are those whose outlines show that they are less similar.
    """
    shared = _shared(buckets)
    keys = shared.select("key").distinct()
    texts = stored(items.where(possibly_in(keys)("key")).join(keys, "key").dropDuplicates(["key"]).select("key", "text"), "texts")
    outlines = stored(_outlined(texts, parts), "outlines")
    left, right, compare = texts.toDF("a", "text_a"), texts.toDF("b", "text_b"), _comparing(alike)
    members = _weighted(shared).withColumns({"component": F.col("key"), "few": F.lit(False)})
    groups = members.select("key", "component").limit(0)
    centres, dealt = CENTRES, False
    while not members.isEmpty():
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("met"), "key"))
        chosen = stored(members.withColumn("place", place)
                        .where(F.col("place") <= F.when(F.col("few"), FEW).otherwise(centres))
                        .select("bucket", F.col("key").alias("centre"), F.col("component").alias("of")), "centres")
        drawn, centre = members.join(outlines, "key"), chosen.join(outlines.toDF("centre", "centre_outline"), "centre")
        pairs = (drawn.join(centre, "bucket").where("component != of").where(_possibly_alike("outline", "centre_outline", least))
                 .select(F.least("centre", "key").alias("a"), F.greatest("centre", "key").alias("b")).distinct())
        if dealt:
            pairs = (pairs.join(together.toDF("a", "of_a"), "a").join(together.toDF("b", "of_b"), "b")
                     .where(F.arrays_overlap("of_a", "of_b")).select("a", "b"))
        found = stored(pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
                       .mapInArrow(compare, "a long, b long"), "found")
        if not found.isEmpty():
            groups = _joined(groups, found)
        rest = members.join(chosen.select("bucket", F.col("centre").alias("key")), ["bucket", "key"], "left_anti")
        members = _mixed(rest, groups)
        if dealt:
            centres *= GROWTH
        elif not members.isEmpty():
            members, dealt = _dealt_anew(members, texts, groups, parts, least), True
            together = stored(shared.join(members.select("key").distinct(), "key").groupBy("key").agg(F.collect_list("bucket").alias("of")), "together")
    return groups


def _shared(buckets: DataFrame) -> DataFrame:
    """The different rows of the buckets that hold different keys."""
    # One shuffle of narrow rows finds them; all others go at once.
    inside = Window.partitionBy("bucket").orderBy("key")
    return stored(buckets.repartition("bucket").distinct()
                  .withColumns({"before": F.lag("key").over(inside), "after": F.lead("key").over(inside)})
                  .where("before is not null or after is not null").select("bucket", "key"), "shared")


def _weighted(shared: DataFrame) -> DataFrame:
    """Add ``met``: how many keys each key meets over all its buckets."""
    sizes = stored(shared.groupBy("bucket").agg(F.count("*").alias("met")), "sizes")
    return stored(shared.join(shared.join(sizes, "bucket").groupBy("key").agg(F.sum("met").alias("met")), "key"), "members")


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their present component, of buckets that hold more than one."""
    placed = stored(members.drop("component").join(groups, "key", "left")
                    .withColumn("component", F.coalesce("component", "key")), "rest")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return stored(placed.join(mixed.select("bucket"), "bucket"), "members")


def _dealt_anew(members: DataFrame, texts: DataFrame, groups: DataFrame, parts: Callable[[str], np.ndarray], least: float) -> DataFrame:
    """The members of buckets with at most FEW keys, and those of all others in new buckets."""
    sizes = stored(members.groupBy("bucket").agg((F.count("*") <= FEW).alias("few")), "crowded")
    few = members.drop("few").join(sizes.where("few"), "bucket")
    crowded = stored(members.join(sizes.where("not few"), "bucket").select("key").distinct(), "crowded_keys")
    if crowded.isEmpty():
        return few
    anew = _weighted(_shared(_by_parts(texts.join(crowded, "key"), parts, least))).withColumn("few", F.lit(False))
    return stored(few.unionByName(_mixed(anew, groups)), "members")


def _by_parts(texts: DataFrame, parts: Callable[[str], np.ndarray], least: float) -> DataFrame:
    """``(bucket, key)``: every text in one bucket for each band of MinHash values of its parts.

    Bands are as long and as many as texts of similarity ``least`` need to share one: 23 of six values
    each for 0.8, which texts of similarity 0.3 share with odds of 2 %.
    """
    length = max(1, round(math.log(SHARED) / math.log(least)))
    bands = math.ceil(math.log(MISSED) / math.log1p(-least ** length))
    factors = np.random.default_rng(41).integers(1 << 62, size=bands * length, dtype=np.uint64) * 2 + 1

    def buckets(text: str) -> np.ndarray:
        own = parts(text)
        step = max(1, HASHED_AT_ONCE // len(own))
        smallest = np.concatenate([(own * factors[i:i + step, None]).min(axis=1) for i in range(0, len(factors), step)])
        mixed = np.arange(bands, dtype=np.uint64)
        for values in smallest.reshape(bands, length).T:
            mixed = (mixed ^ (mixed >> np.uint64(31)) ^ values) * np.uint64(0x9E3779B97F4A7C15)
        return mixed.view(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = np.concatenate([buckets(text) for text in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.repeat(batch.column("key").to_numpy(), bands))],
                                                 names=["bucket", "key"])

    return texts.select("key", "text").mapInArrow(deal, "bucket long, key long")


def _outlined(texts: DataFrame, parts: Callable[[str], np.ndarray]) -> DataFrame:
    """``(key, outline)``: how many parts each text has, and a bit for each of many sets of possible parts,
    which says whether the text has an odd number of them."""
    bits = OUTLINE_WORDS * 64
    words = [f"odd_{i}" for i in range(OUTLINE_WORDS)]

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odd, sizes = np.zeros((len(batch), bits), np.uint8), np.zeros(len(batch), np.int64)
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = parts(text)
                places = (own * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(bits)
                odd[row], sizes[row] = np.bincount(places.astype(np.int64), minlength=bits) & 1, len(own)
            packed = np.packbits(odd, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes), *map(pa.array, packed.T.copy())], names=["key", "size", *words])

    fields = "".join(f", {word} long" for word in words)
    return texts.select("key", "text").mapInArrow(outline, f"key long, size long{fields}").select("key", F.struct("size", *words).alias("outline"))


def _possibly_alike(a: str, b: str, least: float) -> Column:
    """False only for outlines of texts whose parts have a Jaccard similarity below ``least``.

    Where the bits of two texts differ, at least one part is in one text only, and similar texts have
    few such parts for their size.
    """
    differing = sum(F.bit_count(F.col(f"{a}.odd_{i}").bitwiseXOR(F.col(f"{b}.odd_{i}"))) for i in range(OUTLINE_WORDS))
    return differing <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * ((1 - least) / (1 + least)) + 1e-6


def _comparing(alike: Callable[[str, str], bool]):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([alike(a, b) for a, b in pairs], pa.bool_()))

    return compare
