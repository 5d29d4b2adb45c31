"""Approximate nearest neighbours by inner product, from hierarchical small-world graphs.

Vectors are dealt into shards of bounded size. Each shard gets a graph whose levels are stored as
flat neighbour arrays; nodes are in random order and each level holds the first part of the level
below. Queries go to every shard in blocks, and the shards' best are merged. An added component
makes all vectors equally long, so that the largest inner product is also the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackflow.llm.corpus import stored

SHARD_ROWS = 10_000
QUERY_BLOCK = 4096
DEGREE = 24
#: Candidates kept while a node is placed and while a query is answered.
BUILD_WIDTH, SEARCH_WIDTH = 64, 96
EXPANDED_AT_ONCE = 4
AT_ONCE = 512


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one level for many queries in step: (nodes, nearness), nearest first.

    ``entries`` has each query's first nodes. Missing places hold node -1 with nearness -inf.
    """
    n = len(queries)
    seen = np.zeros((n, len(vectors) + 1), bool)  # the last column takes the missing neighbours
    each = np.arange(n)[:, None]

    def near(nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.where(nodes < 0, -np.inf, np.einsum("qnd,qd->qn", vectors[nodes], queries[rows]))

    nodes = np.full((n, width), -1, np.int32)
    nearness = np.full((n, width), -np.inf, np.float32)
    nodes[:, :entries.shape[1]] = entries
    nearness[:, :entries.shape[1]] = near(entries, np.arange(n))
    seen[each, entries] = True
    done = nodes < 0
    active = np.arange(n)
    while len(active):
        open_nearness = np.where(done[active], -np.inf, nearness[active])
        pick = np.argpartition(-open_nearness, EXPANDED_AT_ONCE, axis=1)[:, :EXPANDED_AT_ONCE]
        rows = np.arange(len(active))[:, None]
        usable = open_nearness[rows, pick] > -np.inf
        going = usable.any(axis=1)
        active, pick, usable = active[going], pick[going], usable[going]
        if not len(active):
            break
        done[active[:, None], pick] = True
        found = np.where(usable[:, :, None], links[nodes[active[:, None], pick]], -1).reshape(len(active), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        all_nodes = np.concatenate([nodes[active], found], axis=1)
        all_near = np.concatenate([nearness[active], near(found, active)], axis=1)
        all_done = np.concatenate([done[active], found < 0], axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        rows = np.arange(len(active))[:, None]
        nodes[active], nearness[active], done[active] = all_nodes[rows, best], all_near[rows, best], all_done[rows, best]
    order = np.argsort(-nearness, axis=1, kind="stable")
    return nodes[each, order], nearness[each, order]


def _spread(vectors: np.ndarray, nodes: np.ndarray, nearness: np.ndarray) -> np.ndarray:
    """Choose up to DEGREE of each row's candidates (nearest first) that lie nearer to the row's own
    vector than to any chosen before; the nearest others fill what is left."""
    own = vectors[nodes]
    between = np.einsum("qad,qbd->qab", own, own)
    chosen = np.zeros(nodes.shape, bool)
    closest = np.full(nodes.shape, -np.inf)
    for place in range(nodes.shape[1]):
        take = (nodes[:, place] >= 0) & (nearness[:, place] > closest[:, place]) & (chosen.sum(axis=1) < DEGREE)
        chosen[:, place] = take
        closest = np.where(take[:, None], np.maximum(closest, between[:, place]), closest)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :DEGREE]
    picked = np.take_along_axis(nodes, order, axis=1)
    if picked.shape[1] < DEGREE:
        picked = np.pad(picked, ((0, 0), (0, DEGREE - picked.shape[1])), constant_values=-1)
    return picked


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbour arrays (nodes, 2 * DEGREE) of each level, the smallest level first.

    Nodes are placed in growing batches: each finds its neighbours in the graph so far and in its
    own batch, and they link back to it.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 4 * DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size + 1, 2 * DEGREE), -1, np.int32)  # the last row stands for a missing node
        start = 0
        while start < size:
            stop = min(size, start + max(min(start, AT_ONCE), 4 * DEGREE))
            batch = vectors[start:stop]
            inside = batch @ batch.T
            np.fill_diagonal(inside, -np.inf)
            k = min(len(batch), DEGREE)
            peers = np.argsort(-inside, axis=1)[:, :k]
            nodes, nearness = (peers + start).astype(np.int32), np.take_along_axis(inside, peers, axis=1)
            nodes[nearness == -np.inf] = -1
            if start:
                older, close = _search(vectors[:start], links, batch, _entries(vectors, levels, batch, start), min(BUILD_WIDTH, max(start, EXPANDED_AT_ONCE + 1)))
                nodes, nearness = np.concatenate([nodes, older], axis=1), np.concatenate([nearness, close], axis=1)
                order = np.argsort(-nearness, axis=1, kind="stable")
                nodes, nearness = np.take_along_axis(nodes, order, axis=1), np.take_along_axis(nearness, order, axis=1)
            links[start:stop, :DEGREE] = _spread(vectors, nodes, nearness)
            _link_back(vectors, links, start, stop)
            start = stop
        levels.append(links)
    return levels


def _link_back(vectors: np.ndarray, links: np.ndarray, start: int, stop: int) -> None:
    """Add the batch's nodes to their neighbours' lists; full lists keep a spread of the nearest."""
    sources = np.repeat(np.arange(start, stop, dtype=np.int32), DEGREE)
    targets = links[start:stop, :DEGREE].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    changed, first, count = np.unique(targets, return_index=True, return_counts=True)
    if not len(changed):
        return
    place = np.arange(len(targets)) - np.repeat(first, count)
    new = np.full((len(changed), min(count.max(), 4 * DEGREE)), -1, np.int32)
    fits = place < new.shape[1]
    new[np.repeat(np.arange(len(changed)), count)[fits], place[fits]] = sources[fits]
    both = np.sort(np.concatenate([links[changed], new], axis=1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    nearness = np.where(both < 0, -np.inf, np.einsum("qnd,qd->qn", vectors[both], vectors[changed]))
    order = np.argsort(-nearness, axis=1, kind="stable")
    both, nearness = np.take_along_axis(both, order, axis=1), np.take_along_axis(nearness, order, axis=1)
    roomy = (both >= 0).sum(axis=1) <= 2 * DEGREE
    links[changed[roomy]] = both[roomy][:, :2 * DEGREE]
    full = ~roomy
    if full.any():
        kept = np.full((full.sum(), 2 * DEGREE), -1, np.int32)
        kept[:, :DEGREE] = _spread(vectors, both[full], nearness[full])
        links[changed[full]] = kept


def _entries(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, below: int) -> np.ndarray:
    """Nodes where the next level's search starts: the nearest that the levels above find."""
    entries = np.zeros((len(queries), 1), np.int32)
    for links in levels:
        nodes, _ = _search(vectors[:len(links) - 1], links, queries, entries, 2 * EXPANDED_AT_ONCE)
        entries = np.sort(np.where(nodes[:, :EXPANDED_AT_ONCE] < below, nodes[:, :EXPANDED_AT_ONCE], -1), axis=1)
        entries[:, 1:][entries[:, 1:] == entries[:, :-1]] = -1
        entries[(entries < 0).all(axis=1), 0] = 0
    return entries


def search_graph(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
    """The nodes nearest to each query, about ``width`` of them, nearest first; -1 where there are fewer."""
    found = []
    for first in range(0, len(queries), AT_ONCE):
        part = queries[first:first + AT_ONCE]
        found.append(_search(vectors, levels[-1], part, _entries(vectors, levels[:-1], part, len(vectors)), width)[0])
    return np.concatenate(found)


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """Index (vec_id, embedding) as one written row per shard: dimension, shard, shards, ids (up to
    ``copies`` smallest per distinct vector), vectors, and the levels' neighbour arrays.

    Equal vectors are one node, however many rows share it. Vectors of each dimension have shards of
    their own. Rows without id and unusable vectors are left out.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    first = Window.partitionBy("vector").orderBy("vec_id")
    nodes = stored(usable.distinct().withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= copies)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "nodes")
    counts = nodes.groupBy(F.size("vector").alias("dimension")).agg(
        F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).alias("longest"))
    dealt = nodes.withColumn("dimension", F.size("vector")).join(F.broadcast(counts), "dimension").withColumn(
        "shard", F.pmod(F.xxhash64("vector"), F.col("shards")).cast("int"))

    def index(key: tuple, table: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(table.num_rows)
        table = table.take(pa.array(order))
        own = np.array(table.column("vector").to_pylist())
        rest = np.sqrt(np.maximum(table.column("longest")[0].as_py() - (own ** 2).sum(axis=1), 0))
        levels = build_graph(np.column_stack([own, rest]).astype(np.float32))
        return pa.table({"dimension": [key[0].as_py()], "shard": [key[1].as_py()], "shards": [table.column("shards")[0].as_py()],
                         "longest": [table.column("longest")[0].as_py()], "ids": [table.column("ids").to_pylist()],
                         "vectors": [own.tobytes()], "levels": [[level.tobytes() for level in levels]]}, schema=INDEX)

    built = dealt.groupBy("dimension", "shard").applyInArrow(
        index, "dimension int, shard int, shards int, longest double, ids array<array<bigint>>, vectors binary, levels array<binary>")
    return stored(built, "index")


INDEX = pa.schema({"dimension": pa.int32(), "shard": pa.int32(), "shards": pa.int32(), "longest": pa.float64(),
                   "ids": pa.list_(pa.list_(pa.int64())), "vectors": pa.binary(), "levels": pa.list_(pa.binary())})


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k largest inner products found for each query among
    all other vectors, nearest first, ties to the smaller id.

    Both inputs have (vec_id, embedding). Null, zero and non-finite vectors take no part; a query
    finds only vectors of its own dimension and never its own id. Scores are exact, in double
    precision.
    """
    index = build_index(vectors, k + 1)
    asked = stored(queries.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).distinct()
                   .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    grouped = (asked.groupBy(F.size("vector").alias("dimension"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "vector")).alias("asked")))
    # Every shard meets every block of the queries; both are few beside the rows they stand for.
    pairs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition("shard", "block").join(grouped, ["dimension", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _shard_best(batch.slice(i, 1), k)

    found = pairs.select("dimension", "ids", "vectors", "levels", "asked").mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _shard_best(row: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Each query's k best rows of one shard."""
    dimension = row.column("dimension")[0].as_py()
    own = np.frombuffer(row.column("vectors")[0].as_py()).reshape(-1, dimension)
    ids = row.column("ids")[0].as_py()
    levels = [np.frombuffer(level, np.int32).reshape(-1, 2 * DEGREE) for level in row.column("levels")[0].as_py()]
    asked = row.column("asked")[0].as_py()
    queries = np.array([q["vector"] for q in asked])
    nodes = search_graph(own.astype(np.float32), levels, queries.astype(np.float32), max(SEARCH_WIDTH, 2 * k))
    out: list[tuple[int, int, float]] = []
    for query, vector, near in zip(asked, queries, nodes):
        near = near[near >= 0]
        scores = (own[near] * vector).sum(axis=1)
        rows = [(-score, vec_id) for score, node in zip(scores.tolist(), near) for vec_id in ids[node] if vec_id != query["vec_id"]]
        out += [(query["vec_id"], vec_id, -score) for score, vec_id in sorted(rows)[:k]]
    columns = zip(*out) if out else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                      names=["query_id", "vec_id", "score"])
