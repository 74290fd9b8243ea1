"""Boosted trees grown leaf by leaf from distributed gradient histograms.

Features are cut into at most 255 bins once, and the binned rows are stored.
Every tree then starts as one leaf, and the leaf with the largest gain is split
until the tree has its number of leaves.  A split needs the sums of gradients,
curvatures and rows per feature and bin of the new leaves: the smaller one is
counted in a pass over the rows, the larger one is its parent less the smaller
one.  A pass counts the children of all leaves that may still be split, so a
tree takes about as many passes as it is deep.

The Spark driver holds histograms of one tree's leaves only: their size depends
on leaves, features and bins, not on rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.expressions import zero_filled
from riskfold.operators.boosting import NODE_TABLE_SCHEMA, balanced_weights

#: Partial histograms of more tasks than this are summed up on the executors first.
DIRECT_PARTS = 32

#: Bins counted by one task: every task returns whole histograms, so small tables are left in few parts.
TASK_BINS = 3_000_000

#: Scores are stored again after so many trees; the trees since then are walked anew in each pass.
STORE_EVERY = 20

_LEAF = -2


@dataclass
class Growth:
    """Settings of the trees: their number of leaves, step size and limits on a leaf."""

    leaves: int = 31
    learning_rate: float = 0.1
    min_rows: int = 20
    min_curvature: float = 1e-3


@dataclass
class Leaf:
    """A node with its histogram ``(features, bins, [gradient, curvature, rows])`` and best split."""

    sums: np.ndarray
    histogram: np.ndarray
    gain: float = 0.0
    feature: int = _LEAF
    bin: int = 0
    children: tuple[int, int] | None = None
    taken: bool = field(default=False)


def feature_cuts(df: DataFrame, features: Sequence[str], max_bins: int = 255) -> list[np.ndarray]:
    """Ascending cut points of each feature, all values of the table: at most ``max_bins`` - 1, evenly filled."""
    shares = [i / (max_bins - 1) for i in range(max_bins)]
    found = df.select(*[zero_filled(f"`{f}`").alias(f"x{i}") for i, f in enumerate(features)]).approxQuantile(
        [f"x{i}" for i in range(len(features))], shares, 0.25 / max_bins)
    return [np.unique(values)[:-1] for values in found]


def binned_rows(df: DataFrame, label: str, features: Sequence[str], cuts: Sequence[np.ndarray]) -> DataFrame:
    """Labelled rows as ``y``, balancing weight ``w``, ``score`` 0 and ``bins``, one byte a feature."""
    named = [f"x{i}" for i in range(len(features))]
    rows = balanced_weights(df.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("y"), *[zero_filled(f"`{f}`").alias(n) for f, n in zip(features, named, strict=True)]), "y")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            bins = np.column_stack([np.searchsorted(c, pdf[n].to_numpy(np.float64), "left") for c, n in zip(cuts, named, strict=True)])
            yield pd.DataFrame({"y": pdf["y"], "w": pdf["__w"], "score": 0.0, "bins": [row.tobytes() for row in bins.astype(np.uint8)]})

    return rows.mapInPandas(run, "y double, w double, score double, bins binary")


def best_split(histogram: np.ndarray, growth: Growth) -> tuple[float, int, int]:
    """Gain, feature and bin of the best split of a leaf: rows up to the bin go left. Gain 0: none is allowed."""
    left = np.cumsum(histogram, axis=1)
    everything = left[:, -1:, :]
    right = everything - left
    allowed = ((left[..., 2] >= growth.min_rows) & (right[..., 2] >= growth.min_rows)
               & (left[..., 1] >= growth.min_curvature) & (right[..., 1] >= growth.min_curvature))
    worth = lambda s: s[..., 0] ** 2 / np.maximum(s[..., 1], 1e-300)
    gain = np.where(allowed, worth(left) + worth(right) - worth(everything), 0.0)
    at = int(np.argmax(gain))
    return float(gain.flat[at]), at // gain.shape[1], at % gain.shape[1]


def _nested(nodes: list[Leaf], values: np.ndarray, inner) -> tuple | float:
    """A tree for ``reached_values``, as nested ``(feature, bin, left, right)``: nodes that aren't ``inner`` are leaves with the given values."""
    built: list = [float(v) for v in values]
    for i in reversed(range(len(nodes))):  # children come after their parent
        if inner(nodes[i]):
            left, right = nodes[i].children
            built[i] = (nodes[i].feature, int(nodes[i].bin), built[left], built[right])
    return built[0]


def reached_values(bins: np.ndarray, tree: tuple | float) -> np.ndarray | float:
    """The value of the leaf that each row reaches; ``bins`` has a line for each feature."""
    if not isinstance(tree, tuple):
        return tree
    feature, last, left, right = tree
    return np.where(bins[feature] <= last, reached_values(bins, left), reached_values(bins, right))


def _summed(bins: np.ndarray, score: np.ndarray, trees: list) -> np.ndarray:
    total = np.zeros(len(score))
    for tree in trees:
        total += reached_values(bins, tree)
    return score + total


def _bins(batch: pa.RecordBatch, n_features: int) -> np.ndarray:
    """The bins of a batch, a line for each feature."""
    return np.ascontiguousarray(np.frombuffer(b"".join(batch.column("bins").to_pylist()), np.uint8).reshape(-1, n_features).T)


def leaf_histograms(rows: DataFrame, recent: list, tree: tuple | float | None, slots: int, n_features: int, n_bins: int, parts: int) -> np.ndarray:
    """Histograms of the leaves of ``tree`` whose values are 0 to ``slots`` - 1, in one pass.

    ``recent`` are the finished trees that the stored scores don't include yet.
    """
    shape = (slots, n_features, n_bins, 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            bins = _bins(batch, n_features)
            y, w, score = (batch.column(c).to_numpy() for c in ("y", "w", "score"))
            p = 1.0 / (1.0 + np.exp(-_summed(bins, score, recent)))
            gradient, curvature, first = w * (p - y), w * p * (1.0 - p), np.zeros(len(y), np.int64)
            if tree is not None:
                slot = np.broadcast_to(reached_values(bins, tree), len(y))
                here = np.flatnonzero(slot >= 0)
                bins, gradient, curvature, first = bins[:, here], gradient[here], curvature[here], slot[here].astype(np.int64) * n_bins
            for f in range(n_features):
                at = first + bins[f]
                for i, values in enumerate((gradient, curvature, None)):
                    total[:, f, :, i] += np.bincount(at, values, slots * n_bins).reshape(slots, n_bins)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(part.as_py()) for batch in batches for part in batch.column("sums"))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = rows.mapInArrow(run, "sums binary")
    while parts > DIRECT_PARTS:
        parts = -(-parts // max(DIRECT_PARTS, 2))
        sums = sums.repartition(parts).mapInArrow(add, "sums binary")
    return sum((np.frombuffer(r["sums"]) for r in sums.collect()), np.zeros(math.prod(shape))).reshape(shape)


def grow_tree(count, growth: Growth) -> list[Leaf]:
    """Grow one tree; ``count(tree, slots)`` gives the histograms of its marked leaves. Node 0 is the root.

    Splits are taken strictly by gain, so counting children ahead never changes the tree.
    """
    def leaf(histogram: np.ndarray) -> Leaf:
        return Leaf(histogram[0].sum(axis=0), histogram, *best_split(histogram, growth))

    nodes = [leaf(count(None, 1)[0])]
    open_, n_leaves = [0], 1
    while n_leaves < growth.leaves:
        open_ = [i for i in open_ if nodes[i].gain > 0]
        if not open_:
            break
        open_.sort(key=lambda i: (-nodes[i].gain, i))
        if nodes[open_[0]].children is None:
            ahead = [i for i in open_[: growth.leaves - n_leaves] if nodes[i].children is None]
            smaller = {}
            for i in ahead:
                parent, nodes[i].children = nodes[i], (len(nodes), len(nodes) + 1)
                rows_left = parent.histogram[parent.feature, : parent.bin + 1, 2].sum()
                smaller[i] = int(rows_left > parent.sums[2] - rows_left)
                nodes += [Leaf(parent.sums, parent.histogram)] * 2
            marks = np.full(len(nodes), -1.0)
            for slot, i in enumerate(ahead):
                marks[nodes[i].children[smaller[i]]] = slot
            counted = count(_nested(nodes, marks, lambda n: n.children is not None), len(ahead))
            for histogram, i in zip(counted, ahead, strict=True):
                few, many = nodes[i].children[smaller[i]], nodes[i].children[1 - smaller[i]]
                nodes[few], nodes[many] = leaf(histogram), leaf(nodes[i].histogram - histogram)
        best = nodes[open_.pop(0)]
        best.taken = True
        open_ += best.children
        n_leaves += 1
    return nodes


def _with_scores(rows: DataFrame, recent: list, n_features: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = _summed(_bins(batch, n_features), batch.column("score").to_numpy(), recent)
            yield pa.RecordBatch.from_arrays([batch.column("y"), batch.column("w"), pa.array(score), batch.column("bins")], ["y", "w", "score", "bins"])

    return rows.mapInArrow(run, rows.schema)


def train_leafwise(df: DataFrame, label: str, features: Sequence[str], run: str, model_name: str, trees: int = 100,
                   growth: Growth | None = None, max_bins: int = 255) -> DataFrame:
    """Train class-balanced boosted trees on the labelled rows; returns the stored node table.

    Null and infinite values count as 0.  Intermediate rows and the table
    ``node_table`` go below the new folder ``run``.  Growth ends early when no
    leaf can be split; a table that allows no split gives single leaves.
    """
    spark, growth = df.sparkSession, growth or Growth()
    if not features:
        raise ValueError("training needs at least one feature")
    labelled = df.where(F.col(label).isNotNull())
    cuts = feature_cuts(labelled, features, max_bins)
    n_bins = max(len(c) for c in cuts) + 1
    tasks = labelled.count() * len(features) // TASK_BINS + 1
    binned_rows(df, label, features, cuts).repartition(tasks).write.parquet(f"{run}/binned/0")
    rows = spark.read.parquet(f"{run}/binned/0")
    parts, recent, table = rows.rdd.getNumPartitions(), [], []
    for number in range(trees):
        count = lambda tree, slots: leaf_histograms(rows, recent, tree, slots, len(features), n_bins, parts)
        nodes = grow_tree(count, growth)
        values = np.array([-growth.learning_rate * n.sums[0] / max(n.sums[1], growth.min_curvature) for n in nodes])
        recent.append(_nested(nodes, values, lambda n: n.taken))
        table += _node_rows(model_name, number, nodes, values, features, cuts)
        if not nodes[0].taken:
            break
        if len(recent) == STORE_EVERY and number + 1 < trees:
            path = f"{run}/binned/{number + 1}"
            _with_scores(rows, recent, len(features)).write.parquet(path)
            rows, recent = spark.read.parquet(path), []
            parts = rows.rdd.getNumPartitions()
    return _saved(spark, table, f"{run}/node_table")


def _saved(spark: SparkSession, table: list[tuple], path: str) -> DataFrame:
    spark.createDataFrame(table, NODE_TABLE_SCHEMA).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def _node_rows(model_name: str, number: int, nodes: list[Leaf], values: np.ndarray, features: Sequence[str], cuts: Sequence[np.ndarray]) -> list[tuple]:
    """The nodes that belong to the finished tree, as rows of a node table."""
    out, queue = [], [0]
    while queue:
        i = queue.pop()
        n, cover = nodes[i], float(nodes[i].sums[2])
        if n.taken:
            queue += n.children
            out.append((model_name, number, i, features[n.feature], float(cuts[n.feature][n.bin]), *n.children, None, cover))
        else:
            out.append((model_name, number, i, None, None, None, None, float(values[i]), cover))
    return out
