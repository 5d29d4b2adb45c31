"""Random-forest scoring from a node table, entirely as built-in Spark expressions.

A forest is stored as rows (model_id, tree_id, node_id, feature, threshold, left_id, right_id,
class_weights). Node 0 is each tree's root; a row goes left when ``value <= threshold``. Leaves
hold per-class weights, normalised to sum 1; the class totals over all trees form a soft vote and
the largest total wins (totals within 1e-9 tie and go to the lower class index).

Scoring compiles one model into flat per-node arrays (one slot per node) and walks every tree
for a whole Arrow batch at once with vectorised numpy: only the feature columns cross to Python,
and choosing the winner, decoding and joining stay in the JVM. The model's nodes pass through the
driver, some trees at a time; a large forest is scored in several parts whose totals are added up.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.functions.vocab import GENRES, MODEL_FEATURES, genre_name

TIE_TOLERANCE = 1e-9
# Nodes that are compiled into one part; only a single larger tree exceeds it.
PART_NODES = 2_000_000
PROBLEM_SCHEMA = "model_id string, tree_id int, node_id int, problem string"
NODE_COLUMNS = ["model_id", "tree_id", "node_id", "feature", "threshold", "left_id", "right_id", "class_weights"]


def _is_null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def check_tree(nodes: pd.DataFrame, n_classes: int = len(GENRES),
               features: list[str] = MODEL_FEATURES) -> tuple[list[tuple[int, str]], int]:
    """Problems of one tree's node rows as (node_id, problem), and the tree's depth."""
    problems: list[tuple[int, str]] = []
    rows = {}
    for r in nodes.itertuples(index=False):
        rows.setdefault(int(r.node_id), r)
    if 0 not in rows:
        problems.append((0, "missing root node 0"))
    children: dict[int, tuple[int, int]] = {}
    for nid, r in rows.items():
        split_parts = [not _is_null(r.feature), not _is_null(r.threshold), not _is_null(r.left_id), not _is_null(r.right_id)]
        weights = r.class_weights
        has_weights = weights is not None and not (isinstance(weights, float) and math.isnan(weights))
        if all(split_parts) and not has_weights:
            if r.feature not in features:
                problems.append((nid, f"unknown feature {r.feature!r}"))
            for c in (int(r.left_id), int(r.right_id)):
                if c not in rows:
                    problems.append((nid, f"child {c} does not exist"))
            children[nid] = (int(r.left_id), int(r.right_id))
        elif not any(split_parts) and has_weights:
            w = [float(x) if x is not None else float("nan") for x in list(weights)]
            if len(w) != n_classes:
                problems.append((nid, f"leaf has {len(w)} class weights, not {n_classes}"))
            elif any(math.isnan(x) or x < 0 for x in w):
                problems.append((nid, "leaf has a negative or null class weight"))
            elif sum(w) <= 0:
                problems.append((nid, "leaf weights sum to zero"))
        else:
            problems.append((nid, "node is neither a complete split nor a leaf"))
    depth = 0
    if 0 in rows:
        seen: set[int] = set()
        frontier = [(0, 0)]
        while frontier:
            nxt = []
            for nid, d in frontier:
                if nid in seen:
                    problems.append((nid, "node reached more than once (shared node or cycle)"))
                    continue
                seen.add(nid)
                depth = max(depth, d)
                for c in children.get(nid, ()):
                    if c in rows:
                        nxt.append((c, d + 1))
            frontier = nxt
        for nid in rows:
            if nid not in seen:
                problems.append((nid, "node not reachable from node 0"))
    return problems, depth


def _problems_of_group(pdf: pd.DataFrame) -> pd.DataFrame:
    problems, _ = check_tree(pdf)
    return pd.DataFrame({
        "model_id": pd.Series([pdf["model_id"].iloc[0]] * len(problems), dtype="object"),
        "tree_id": pd.Series([int(pdf["tree_id"].iloc[0])] * len(problems), dtype="int32"),
        "node_id": pd.Series([p[0] for p in problems], dtype="int32"),
        "problem": pd.Series([p[1] for p in problems], dtype="object"),
    })


def forest_problems(forest: DataFrame) -> DataFrame:
    """Every problem of every tree: (model_id, tree_id, node_id, problem). Each tree is one group."""
    return forest.select(*NODE_COLUMNS).groupBy("model_id", "tree_id").applyInPandas(_problems_of_group, PROBLEM_SCHEMA)


def forest_summary(forest: DataFrame) -> DataFrame:
    """Per model: trees, nodes (rows) and whether the model can be used for scoring."""
    sizes = forest.groupBy("model_id").agg(F.countDistinct("tree_id").alias("trees"), F.count(F.lit(1)).alias("nodes"))
    bad = forest_problems(forest).select("model_id").distinct().withColumn("bad", F.lit(True))
    return (sizes.join(bad, "model_id", "left")
                 .select("model_id", "trees", "nodes", F.col("bad").isNull().alias("valid")))


@dataclass
class CompiledForest:
    """One model as flat per-node arrays (trees laid out one after another in tree_id order)."""

    model_id: str
    features: list[str]
    roots: list[int]
    feature_index: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    leaf_probs: list[list[float] | None]
    depth: int
    n_classes: int = len(GENRES)
    others: list["CompiledForest"] = field(default_factory=list)

    @property
    def parts(self) -> list["CompiledForest"]:
        """This part and those with the forest's other trees."""
        return [self, *self.others]

    @cached_property
    def arrays(self) -> tuple[np.ndarray, ...]:
        """Feature index, threshold, left and right child, and class shares (zero for splits) of all
        nodes, made once where the model is used."""
        none = [0.0] * self.n_classes
        return (np.asarray(self.feature_index, np.int64), np.asarray(self.threshold, np.float64),
                np.asarray(self.left, np.int64), np.asarray(self.right, np.int64),
                np.array([none if p is None else p for p in self.leaf_probs]))


class InvalidModelError(ValueError):
    pass


def compile_forest(forest: DataFrame, model_id: str, part_nodes: int = PART_NODES) -> CompiledForest:
    """Check model ``model_id`` and compile it; raises :class:`InvalidModelError` on any problem."""
    nodes = forest.where(F.col("model_id") == F.lit(model_id)).select(*NODE_COLUMNS)
    sizes = {r["tree_id"]: r["count"] for r in nodes.groupBy("tree_id").count().orderBy("tree_id").collect()}
    if not sizes:
        raise InvalidModelError(f"model {model_id!r} has no nodes")
    groups, room = [], 0
    for tree_id, size in sizes.items():
        if size > room:
            groups.append([])
            room = part_nodes
        groups[-1].append(tree_id)
        room -= size
    first, *others = [_compile_trees(nodes if len(groups) == 1 else nodes.where(F.col("tree_id").isin(trees)), model_id) for trees in groups]
    first.others = others
    return first


def _compile_trees(nodes: DataFrame, model_id: str) -> CompiledForest:
    pdf = nodes.toPandas().drop_duplicates(subset=["tree_id", "node_id"]).sort_values(["tree_id", "node_id"])
    problems, depth = [], 0
    for tree_id, tree in pdf.groupby("tree_id", sort=True):
        p, d = check_tree(tree)
        problems += [(int(tree_id), nid, msg) for nid, msg in p]
        depth = max(depth, d)
    if problems:
        shown = "; ".join(f"tree {t} node {nid}: {msg}" for t, nid, msg in problems[:20])
        raise InvalidModelError(f"model {model_id!r} is invalid ({len(problems)} problems): {shown}")
    used = sorted({f for f in pdf["feature"].dropna()}, key=MODEL_FEATURES.index)
    slot = {}
    for i, r in enumerate(pdf.itertuples(index=False)):
        slot[(int(r.tree_id), int(r.node_id))] = i
    feat_idx, thr, left, right, probs = [], [], [], [], []
    for r in pdf.itertuples(index=False):
        t = int(r.tree_id)
        if _is_null(r.feature):
            w = [float(x) for x in r.class_weights]
            s = sum(w)
            feat_idx.append(-1)
            thr.append(0.0)
            left.append(-1)
            right.append(-1)
            probs.append([x / s for x in w])
        else:
            feat_idx.append(used.index(r.feature))
            thr.append(float(r.threshold))
            left.append(slot[(t, int(r.left_id))])
            right.append(slot[(t, int(r.right_id))])
            probs.append(None)
    roots = [slot[(int(t), 0)] for t in sorted(pdf["tree_id"].unique())]
    return CompiledForest(model_id, used, roots, feat_idx, thr, left, right, probs, depth)


def _walk(model: CompiledForest, x: np.ndarray) -> np.ndarray:
    """Class totals for a batch of feature rows ``x`` (rows x features), trees summed in order."""
    fidx, thr, left, right, probs = model.arrays
    rows = np.arange(x.shape[0])
    totals = np.zeros((x.shape[0], model.n_classes))
    for root in model.roots:
        node = np.full(x.shape[0], root, dtype=np.int64)
        for _ in range(model.depth):
            f = fidx[node]
            split = f >= 0
            value = x[rows, np.where(split, f, 0)]
            node = np.where(split, np.where(value <= thr[node], left[node], right[node]), node)
        totals += probs[node]
    return totals


def class_totals(model: CompiledForest) -> Column:
    """Soft-vote totals per class, computed in Arrow batches from the model's features, bound by name.

    Only the feature columns travel to Python; each part of the model travels once with its function.
    """
    found = [_part_totals(part)(F.lit(0), *feature_inputs(part)) for part in model.parts]
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), found)


def _part_totals(part: CompiledForest):
    @F.pandas_udf("array<double>")
    def totals(rows: pd.Series, *columns: pd.Series) -> pd.Series:
        return pd.Series(list(_walk(part, _values(columns, len(rows)))))

    return totals


def _values(columns: Iterable[pd.Series], rows: int) -> np.ndarray:
    """Feature columns as a matrix of doubles."""
    return np.column_stack([np.zeros((rows, 0)), *[c.to_numpy(dtype=np.float64, na_value=np.nan) for c in columns]])


def feature_inputs(model: CompiledForest) -> list[Column]:
    """The model's inputs bound by name, as doubles."""
    return [F.col(f).cast("double") for f in model.features]


OVER_SCHEMA = "prediction int, predictions array<int>, lowest double, highest double"
#: Rows that are scored over all values at once.
OVER_ROWS = 1000


def _walk_over(part: CompiledForest, x: np.ndarray, feature: str, values: np.ndarray) -> np.ndarray:
    """Class totals (rows, values, classes) of one part at every one of the ascending ``values``.

    All values walk down a tree together, and part only at splits on ``feature``.
    """
    fidx, thr, left, right, probs = part.arrays
    varied = part.features.index(feature) if feature in part.features else -2
    steps = np.zeros((len(x), len(values) + 1, part.n_classes))
    for root in part.roots:
        row, node = np.arange(len(x)), np.full(len(x), root, np.int64)
        low, high = np.zeros(len(x), np.int64), np.full(len(x), len(values), np.int64)  # the values that came here
        while len(row):
            leaf = fidx[node] < 0
            np.add.at(steps, (row[leaf], low[leaf]), probs[node[leaf]])
            np.add.at(steps, (row[leaf], high[leaf]), -probs[node[leaf]])
            row, node, low, high = row[~leaf], node[~leaf], low[~leaf], high[~leaf]
            parting = fidx[node] == varied
            goes_left = x[row, np.where(parting, 0, fidx[node])] <= thr[node]
            border = np.where(parting, np.searchsorted(values, thr[node], side="right"), np.where(goes_left, len(values), 0))
            ends, starts = np.minimum(high, border), np.maximum(low, border)
            to_left, to_right = low < ends, starts < high
            row, node, low, high = (np.concatenate(pair) for pair in (
                (row[to_left], row[to_right]), (left[node[to_left]], right[node[to_right]]), (low[to_left], starts[to_right]), (ends[to_left], high[to_right])))
    return steps.cumsum(axis=1)[:, :-1]


def score_over(df: DataFrame, model: CompiledForest, feature: str, values: Iterable[float], usual: float) -> DataFrame:
    """Score every row at each of the ascending ``values`` of ``feature``, whatever the row has there.

    Adds ``over``: the prediction at the ``usual`` value, all different predictions, and the lowest and
    highest total that the usual prediction reaches.
    """
    values = np.array(list(values), np.float64)
    at_usual = int(np.flatnonzero(values == usual)[0])
    names = sorted({f for part in model.parts for f in part.features} - {feature}, key=MODEL_FEATURES.index)

    @F.pandas_udf(OVER_SCHEMA)
    def over(all_rows: pd.Series, *columns: pd.Series) -> pd.DataFrame:
        by_name = dict(zip(names, columns))
        found = []
        for first in range(0, len(all_rows), OVER_ROWS):
            rows = min(OVER_ROWS, len(all_rows) - first)
            here = {name: column.iloc[first:first + rows] for name, column in by_name.items()} | {feature: pd.Series(np.zeros(rows))}
            totals = sum(_walk_over(part, _values([here[f] for f in part.features], rows), feature, values) for part in model.parts)
            best = (totals >= totals.max(axis=2, keepdims=True) - TIE_TOLERANCE).argmax(axis=2)
            usually = totals[np.arange(rows), :, best[:, at_usual]]
            found += zip(best[:, at_usual], map(np.unique, best), usually.min(axis=1), usually.max(axis=1))
        return pd.DataFrame(found, columns=["prediction", "predictions", "lowest", "highest"])

    return df.withColumn("over", over(F.lit(0), *[F.col(name).cast("double") for name in names]))


def _first_at_least(totals: Column, bound: Column, skip: Column | None = None) -> Column:
    flags = F.transform(totals, lambda t, i: (t >= bound) & (F.lit(True) if skip is None else i != skip))
    return (F.array_position(flags, True) - 1).cast("int")


def score(df: DataFrame, model: CompiledForest, with_runner_up: bool = False) -> DataFrame:
    """Add ``totals``, ``prediction`` (class index) and ``score`` (its total) to every row.

    Inputs must be non-null; callers drop or report rows with missing features first.
    """
    missing = [f for part in model.parts for f in part.features if f not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features {missing}")
    scored = df.withColumn("totals", class_totals(model))
    best = F.array_max("totals")
    scored = scored.withColumn("prediction", _first_at_least(F.col("totals"), best - TIE_TOLERANCE))
    scored = scored.withColumn("score", F.element_at("totals", F.col("prediction") + 1))
    if with_runner_up:
        others = F.filter("totals", lambda t, i: i != F.col("prediction"))
        second = F.array_max(others)
        scored = (scored.withColumn("runner_up_index", _first_at_least(F.col("totals"), second - TIE_TOLERANCE, F.col("prediction")))
                        .withColumn("margin", F.when(F.col("score") - second <= TIE_TOLERANCE, F.lit(0.0))
                                    .otherwise(F.col("score") - second)))
    return scored


def decode(df: DataFrame, index_col: str = "prediction", out: str = "genre") -> DataFrame:
    """Genre name for a class index column; an index outside 0-9 fails the query."""
    return df.withColumn(out, genre_name(F.col(index_col)))


def save_model(forest: DataFrame, model_id: str, path: str, replace: bool = False) -> None:
    """Check a model and store its node rows at ``path``; an earlier save there is replaced only
    with ``replace``."""
    compile_forest(forest, model_id)
    (forest.where(F.col("model_id") == F.lit(model_id)).select(*NODE_COLUMNS)
           .repartition(1).write.mode("overwrite" if replace else "errorifexists").parquet(path))


def load_model(spark, path: str) -> DataFrame:
    from trackflow.sources.tables import SCHEMAS

    return spark.read.schema(SCHEMAS["genre_forest"]).parquet(path)
