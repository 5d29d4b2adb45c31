"""What playlists tell about tracks: which are listed together, what to add, which genre fits.

``contents`` always has one row per (playlist_id, track_id).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.functions.vocab import genre_index, genre_name
from trackflow.llm.corpus import ranked, stored

#: Rows of the contents for every pair of blocks that tracks are dealt into.
BLOCK = 50_000
WEIGHT_TOLERANCE = 1e-9


def _top(rows: DataFrame, key: str, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of each key, with their ``rank`` from 1."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)


def listed_together(contents: DataFrame, k: int = 10) -> DataFrame:
    """``(track_id, rank, other_id, shared, overlap)``: each track's ``k`` partners with the largest
    share of common playlists, among those it shares at least two with.

    Tracks are numbered in the order of their ids and dealt into blocks. Every pair of blocks is one
    group, which counts the common playlists of its tracks where they lie: pairs are never shuffled,
    only the numbers of each playlist's tracks, once for every block, and the best partners.
    """
    # Tracks on one playlist have no partners.
    lists = contents.groupBy("track_id").agg(F.count("*").alias("lists")).where("lists > 1").select("track_id")
    tracks = stored(ranked(lists, "track_id").withColumn("rank", F.col("rank").cast("int")), "tracks")
    members = stored(contents.join(tracks, "track_id").select(F.xxhash64("playlist_id").alias("playlist"), F.col("rank").alias("track")), "members")
    # With the root of the members, what is copied and what a group holds both grow slowly.
    blocks = max(1, math.ceil(math.sqrt(members.count() / BLOCK)))
    sizes = members.groupBy("playlist").agg(F.count("*").alias("size"))
    parts = stored(members.withColumn("block", F.col("track") % blocks).groupBy("playlist", "block").agg(F.collect_list("track").alias("tracks"))
                   .join(sizes, "playlist"), "parts")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = parts.select("playlist", "size", "tracks", F.col("block").alias("of"), every.alias("among"), F.lit(True).alias("asks"))
    others = parts.select("playlist", "size", "tracks", every.alias("of"), F.col("block").alias("among"), F.lit(False).alias("asks"))
    # The groups are small to shuffle but not to count, so each gets a task.
    best = asking.union(others).repartition(blocks * blocks, "of", "among").groupBy("of", "among").applyInArrow(
        _best_partners(blocks, k), "track int, other int, shared long, overlap double")
    first = _top(best, "track", k, F.desc("overlap"), F.col("other"))
    return (first.join(tracks.toDF("track_id", "track"), "track").join(tracks.toDF("other_id", "other"), "other")
            .select("track_id", "rank", "other_id", "shared", "overlap"))


def _best_partners(blocks: int, k: int) -> Callable[[pa.Table], pa.Table]:
    """For each track of one block its ``k`` best partners among those of another, from the parts of
    all playlists (playlist, size, tracks) that lie in the asking block and in the other."""
    def flat(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = parts.column("tracks").combine_chunks()
        return np.repeat(np.arange(len(parts)), column.value_lengths().to_numpy()), column.flatten().to_numpy()

    def best(parts: pa.Table) -> pa.Table:
        asks = parts.column("asks")
        asking, others = parts.filter(asks), parts.filter(pc.invert(asks))
        found = [(np.empty(0, np.int32),) * 2 + (np.empty(0, np.int64), np.empty(0))]
        if len(asking) and len(others):
            among = others.column("among")[0].as_py()
            held = [part.values.to_numpy() // blocks for part in others.column("tracks").combine_chunks()]
            other_lists = np.bincount(flat(others)[1] // blocks)
            place = dict(zip(others.column("playlist").to_pylist(), range(len(others))))
            held.append(np.empty(0, np.int32))
            at = np.array([place.get(p, len(held) - 1) for p in asking.column("playlist").to_pylist()])
            size = asking.column("size").to_numpy()
            rows, tracks = flat(asking)
            # Each track's playlists, its longest one last.
            order = np.lexsort((rows, size[rows], tracks))
            rows, tracks = rows[order], tracks[order]
            ends = np.flatnonzero(np.r_[tracks[1:] != tracks[:-1], True]) + 1
            starts = np.r_[0, ends[:-1]]
            on_longest, longest = np.zeros(len(other_lists), bool), -1
            for i in np.argsort(rows[ends - 1], kind="stable"):
                *shorter, last = at[rows[starts[i]:ends[i]]]
                if last != longest:
                    on_longest[:], longest = False, last
                    on_longest[held[last]] = True
                # A partner shares two playlists, so one that isn't the longest: the tracks of one huge
                # playlist aren't all paired.
                met = np.concatenate([held[p] for p in shorter])
                if len(met) * 8 > len(other_lists):
                    counts = np.bincount(met, minlength=len(other_lists))
                    other = np.flatnonzero(counts)
                    shared = counts[other]
                else:
                    other, shared = np.unique(met, return_counts=True)
                shared = shared + on_longest[other]
                partner = (shared > 1) & (other * blocks + among != tracks[starts[i]])
                other, shared = other[partner], shared[partner]
                overlap = shared / (ends[i] - starts[i] + other_lists[other] - shared)
                if len(other) > k:
                    near = overlap >= np.partition(overlap, -k)[-k]
                    other, shared, overlap = other[near], shared[near], overlap[near]
                first = np.lexsort((other, -overlap))[:k]
                found.append((np.full(len(first), tracks[starts[i]], np.int32), (other[first] * blocks + among).astype(np.int32), shared[first], overlap[first]))
        return pa.table(dict(zip(("track", "other", "shared", "overlap"), map(np.concatenate, zip(*found)))))

    return best


def suggested(contents: DataFrame, partners: DataFrame, k: int = 10) -> DataFrame:
    """``(playlist_id, rank, track_id, votes)``: the ``k`` tracks that most tracks of a playlist have as
    partner (track_id, other_id) and that it doesn't list yet.

    There are many more votes than tracks on playlists, so votes are shuffled as two numbers, once and
    together with the tracks listed already. Tracks are numbered in the order of their ids.
    """
    def numbered(column: str) -> DataFrame:
        ids = stored(ranked(contents.select(column).distinct(), column), column)
        return ids.select(column, F.col("rank").cast("int").alias("number"))

    tracks, playlists = numbered("track_id"), numbered("playlist_id")
    listed = stored(contents.join(tracks, "track_id").withColumnRenamed("number", "track").join(playlists, "playlist_id")
                    .select(F.col("number").alias("playlist"), "track"), "listed")
    choices = (partners.select("track_id", "other_id").join(tracks.toDF("track_id", "track"), "track_id")
               .join(tracks.toDF("other_id", "other"), "other_id").groupBy("track").agg(F.collect_list("other").alias("others")))
    votes = listed.join(choices, "track").select("playlist", F.explode("others").alias("track"), F.lit(False).alias("has"))
    new = (votes.union(listed.select("playlist", "track", F.lit(True))).groupBy("playlist", "track")
           .agg(F.count("*").alias("votes"), F.bool_or("has").alias("has")).where("not has"))
    best = _top(new, "playlist", k, F.desc("votes"), F.col("track"))
    return (best.join(tracks.toDF("track_id", "track"), "track").join(playlists.toDF("playlist_id", "playlist"), "playlist")
            .select("playlist_id", "rank", "track_id", "votes"))


def genre_mix(contents: DataFrame, genres: DataFrame) -> DataFrame:
    """``(playlist_id, genre, tracks, share)`` over the playlist's tracks that have a genre (id, genre)."""
    per = contents.join(genres.withColumnRenamed("id", "track_id"), "track_id").groupBy("playlist_id", "genre").agg(F.count("*").alias("tracks"))
    total = F.sum("tracks").over(Window.partitionBy("playlist_id"))
    return per.select("playlist_id", "genre", "tracks", (F.col("tracks") / total).alias("share"))


def guessed_genres(contents: DataFrame, mix: DataFrame) -> DataFrame:
    """``(track_id, genre, confidence)``: the genre with the largest summed share over a track's playlists.

    Weights within the tolerance of the largest tie and go to the lower genre index. Tracks on no
    playlist with a known mix have no row.
    """
    weights = (contents.join(mix.select("playlist_id", genre_index(F.col("genre")).alias("index"), "share"), "playlist_id")
               .groupBy("track_id", "index").agg(F.sum("share").alias("weight")))
    per_track = weights.groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("index", "weight"))).alias("all"),
                                                F.max("weight").alias("largest"), F.sum("weight").alias("total"))
    best = F.filter("all", lambda w: w["weight"] >= F.col("largest") - WEIGHT_TOLERANCE)[0]
    return per_track.select("track_id", genre_name(best["index"]).alias("genre"), (best["weight"] / F.col("total")).alias("confidence"))
