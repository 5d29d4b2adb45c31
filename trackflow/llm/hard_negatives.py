"""Mine hard negatives: rows of another label that an anchor scores almost as high as a positive one.

The search is exact and shares its work among similar anchors. Anchors are clustered by direction. No
member of a cluster can score a row higher than its own length times the row's, times the cosine of
the angle between row and centre less the cluster's widest angle. Each shard's rows are sorted by that
bound once per cluster; every member then walks down the same list, and stops where the bound shows
that nothing further down can belong to its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.corpus import stored

#: Vector components in a shard, which a task holds in memory.
SHARD_VALUES = 1 << 21
#: Anchors that the clusters' centres are fitted to, and how many of them there are to a centre.
CENTRE_SAMPLE, ANCHORS_PER_CENTRE = 4096, 32
#: Rows that a walk looks at in one step.
STEP = 2048
#: Components are rounded down to whole steps of 1/SCALE, so scores are exact integers.
SCALE = 256
SCORED = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def usable_rows(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of all rows that have an id, a label and only finite components.

    Vectors are of whole numbers. Shorter ones are filled up with zeros. Of rows with the same id, the
    one with the smallest label, then vector, stands for all.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                  .select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
                  .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "rows")
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Unit vectors that the sample's directions gather around."""
    directions, _ = _directions(sample)
    centres = directions[np.random.default_rng(0).choice(len(directions), count, replace=False)]
    for _ in range(rounds):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        moved, lengths = _directions(sums)
        centres = np.where(lengths[:, None] > 0, moved, centres)
    return centres


def clustered(anchors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The anchors with their cluster and its ``radius`` (the widest angle to the centre), and the centres."""
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(CENTRE_SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return anchors.withColumns({"cluster": F.lit(0), "radius": F.lit(0.0)}), np.zeros((1, 1))
    centres = fit_centres(_matrix(sample["vector"]), -(-sample.num_rows // ANCHORS_PER_CENTRE))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions, lengths = _directions(_matrix(batch.column("vector")))
            cosines = directions @ centres.T
            angle = np.where(lengths > 0, np.arccos(np.clip(cosines.max(axis=1), -1, 1)), 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cosines.argmax(axis=1), pa.int32()), pa.array(angle)],
                                             names=["vec_id", "label", "vector", "cluster", "angle"])

    near = stored(anchors.select("vec_id", "label", "vector").mapInArrow(
        assign, "vec_id long, label long, vector array<long>, cluster int, angle double"), "anchors")
    widest = near.groupBy("cluster").agg(F.max("angle").alias("radius"))  # one row per centre
    return near.drop("angle").join(F.broadcast(widest), "cluster"), centres


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids, ties to the smaller id."""
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class Shard:
    """Some of the rows, sorted anew for each cluster of anchors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.directions, self.lengths = _directions(vectors)
        self.cluster, self.order, self.bounds = None, None, None

    def sort_for(self, cluster: int, centre: np.ndarray, radius: float) -> None:
        """Put the rows that members of the cluster may score highest first."""
        if self.cluster != cluster:
            angles = np.arccos(np.clip(self.directions @ centre, -1, 1)) - radius - 1e-7
            bounds = self.lengths * np.cos(np.maximum(angles, 0))
            self.cluster, self.order = cluster, np.argsort(-bounds)
            self.bounds = bounds[self.order]

    def walk(self, anchor: dict, vector: np.ndarray, k: int, same_label: bool, share: tuple[int, int]) -> list[tuple]:
        """For each of the anchor's positives, the k best rows of another label whose score is within
        ``share`` percent of the positive's; with ``same_label``, the k best rows of its own."""
        length = float(np.sqrt((vector ** 2).sum()))
        wanted = [(None, None, -np.inf, np.inf)] if same_label else [
            (p["vec_id"], p["score"], -(-share[0] * p["score"] // 100), share[1] * p["score"] // 100) for p in anchor["positives"]]
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in wanted]
        open_ones = [i for i, (_, _, low, high) in enumerate(wanted) if low <= high]
        for first in range(0, len(self.order), STEP):
            bound = self.bounds[first] * length * (1 + 1e-9)
            open_ones = [i for i in open_ones if bound >= wanted[i][2] and (len(best[i][0]) < k or bound >= best[i][0][-1])]
            if not open_ones:
                break
            rows = self.order[first:first + STEP]
            scores = self.vectors[rows] @ vector
            fits = ((self.labels[rows] == anchor["label"]) == same_label) & (self.ids[rows] != anchor["vec_id"])
            for i in open_ones:
                inside = fits & (scores >= wanted[i][2]) & (scores <= wanted[i][3])
                if inside.any():
                    best[i] = _best(np.concatenate((best[i][0], scores[inside])), np.concatenate((best[i][1], self.ids[rows[inside]])), k)
        return [(anchor["vec_id"], positive, score, int(row), int(s)) for (positive, score, _, _), found in zip(wanted, best)
                for s, row in zip(*found)]


def _walks(rows: DataFrame, anchors: DataFrame, centres: np.ndarray, k: int, same_label: bool, share: tuple[int, int]) -> DataFrame:
    """Every anchor's results over all shards, the k best of each positive."""
    longest = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("d")).first()
    shards = max(1, -(-longest.n * (longest.d or 1) // SHARD_VALUES))
    own = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "label", "vector",
                      F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("radius"),
                      F.lit(None).cast("array<struct<vec_id:long,score:long>>").alias("positives"))
    # The rows stay in one task per shard and the anchors come to them, cluster by cluster.
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), *own.columns[1:])
    dealt = own.unionByName(asked).repartitionById(shards, "shard").sortWithinPartitions(F.asc_nulls_first("cluster"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, shard = [], None
        for batch in batches:
            rows_here = batch.column("cluster").null_count
            parts.append(batch.slice(0, rows_here))
            if rows_here == batch.num_rows:
                continue
            if shard is None:
                table = pa.Table.from_batches(parts)
                shard = Shard(table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"]) if table.num_rows else np.zeros((0, len(centres[0]))))
            here = batch.slice(rows_here)
            vectors = _matrix(here.column("vector"))
            found = []
            for vector, anchor in zip(vectors, here.select(["vec_id", "label", "cluster", "radius", "positives"]).to_pylist()):
                shard.sort_for(anchor["cluster"], centres[anchor["cluster"]], anchor["radius"])
                found += shard.walk(anchor, vector, k, same_label, share)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 5)],
                                             names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = dealt.drop("shard").mapInArrow(search, SCORED)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the rows of its label with the highest inner products. For each of them,
    its hard negatives are the best rows of other labels that score between ``share`` percent of it;
    those above are likely to be unlabelled positives. Equal scores come by ascending id. ``anchors``
    are rows of ``vectors`` (vec_id, embedding, label). Rows without id, label or vector, or with null
    or non-finite components take no part. A row is never its own partner. An anchor without positives,
    or a positive without rows in its range, gives no rows.
    """
    rows = usable_rows(vectors)
    near, centres = clustered(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"))
    none = F.lit(None).cast("array<struct<vec_id:long,score:long>>")
    own = stored(_walks(rows, near.withColumn("positives", none), centres, positives, True, share)
                 .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")), "positives")
    with_own = near.join(own.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    return _walks(rows, with_own, centres, negatives, False, share).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
