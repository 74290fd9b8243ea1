"""Boosted-tree ensembles stored as node tables, and what is computed from them.

A node table has one row per node: ``model_name, tree_id, node_id,
left_child, right_child, feature, threshold, leaf_value, cover``.  A row
goes left when its value is at most the threshold; leaves hold log-odds
contributions; ``cover`` counts the training rows reaching a node.

* Scoring compiles each tree into one nested ``CASE WHEN`` expression,
  so the whole ensemble runs inside whole-stage code generation with no
  Python and no join.
* Split counts and cumulative shares are plain aggregations and windows
  over the node table.
* Shapley attributions (path-dependent TreeSHAP) need per-row work that
  no built-in expresses; they run as an Arrow-batched ``mapInArrow``
  over the rows, vectorised with NumPy over each batch, with the small
  tree structure shipped in the closure.

A model is a fixed, small artefact (its size does not grow with the
scored data); it is collected once and its node count is checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskfold.operators.aggregate import first_per_key

MAX_NODES = 500_000

#: Rows explained at a time, so that a task's memory doesn't depend on the size of its batches.
SHAP_ROWS = 1_000


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float


@dataclass
class Ensemble:
    name: str
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        """Distinct split features, in code-point order."""
        return sorted({n.feature for t in self.trees.values() for n in t.values()
                       if n.feature is not None and n.left is not None and n.threshold is not None})


def model_nodes(nodes: DataFrame, model_name: str) -> DataFrame:
    """One model's nodes, copies of a node removed."""
    return first_per_key(nodes.where(F.col("model_name") == model_name), ["model_name", "tree_id", "node_id"])


def load_ensemble(nodes: DataFrame, model_name: str) -> Ensemble:
    """Collect one model.  A node with both children is an inner node; any
    other node is a leaf whose missing value counts as 0.  An inner node with
    no feature name or no threshold cannot send a row left, so rows go right
    there, in scoring and in attributions alike."""
    rows = model_nodes(nodes, model_name).limit(MAX_NODES + 1).collect()
    if len(rows) > MAX_NODES:
        raise ValueError(f"model {model_name!r} has more than {MAX_NODES} nodes")
    if not rows:
        raise ValueError(f"no model named {model_name!r} in the node table")
    ens = Ensemble(model_name)
    for r in rows:
        inner = r["left_child"] is not None and r["right_child"] is not None
        ens.trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["node_id"], r["feature"] if inner else None, r["threshold"] if inner else None,
            r["left_child"] if inner else None, r["right_child"] if inner else None,
            None if inner else float(r["leaf_value"] or 0.0), float(r["cover"]))
    for tid, tree in ens.trees.items():
        if 0 not in tree:
            raise ValueError(f"model {model_name!r}, tree {tid}: no root node 0")
        for n in tree.values():
            for child in (n.left, n.right):
                if child is not None and child not in tree:
                    raise ValueError(f"model {model_name!r}, tree {tid}: node {n.node_id} points to missing node {child}")
    return ens


# ----------------------------------------------------------------- scoring

def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def _flat_trees(ens: Ensemble, index: dict[str, int]) -> list[tuple]:
    """Per tree: arrays of feature index (-1: go right, -2: leaf), threshold, children, leaf value."""
    out = []
    for tid in sorted(ens.trees):
        tree = ens.trees[tid]
        ids = sorted(tree)
        pos = {nid: i for i, nid in enumerate(ids)}
        feat = np.full(len(ids), -2, dtype=np.int64)
        thr = np.zeros(len(ids))
        left = np.zeros(len(ids), dtype=np.int64)
        right = np.zeros(len(ids), dtype=np.int64)
        value = np.zeros(len(ids))
        for nid, n in tree.items():
            i = pos[nid]
            if n.left is None:
                value[i] = float(n.leaf_value or 0.0)
                continue
            feat[i] = -1 if n.feature is None or n.threshold is None else index[n.feature]
            thr[i] = float(n.threshold) if n.threshold is not None else 0.0
            left[i], right[i] = pos[n.left], pos[n.right]
        out.append((pos[0], feat, thr, left, right, value))
    return out


def log_odds_batch(x: np.ndarray, flat: list[tuple]) -> np.ndarray:
    """Sum of reached leaf values for every row of ``x``, all rows walked together."""
    total = np.zeros(x.shape[0])
    rows = np.arange(x.shape[0])
    for root, feat, thr, left, right, value in flat:
        node = np.full(x.shape[0], root, dtype=np.int64)
        while True:
            f = feat[node]
            inner = f != -2
            if not inner.any():
                break
            xv = np.where(f >= 0, x[rows, np.maximum(f, 0)], np.nan)
            go_left = inner & (f >= 0) & (xv <= thr[node])
            node = np.where(inner, np.where(go_left, left[node], right[node]), node)
        total += value[node]
    return total


def with_log_odds(df: DataFrame, ens: Ensemble, value_of, keep: Sequence[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) plus the ensemble's ``log_odds``.

    The trees are walked with NumPy for whole Arrow batches, whatever the size of the model.
    """
    keep = list(df.columns if keep is None else keep)
    feats = ens.features
    flat = _flat_trees(ens, {f: i for i, f in enumerate(feats)})
    cols = [f"__x{i}" for i in range(len(feats))]
    inputs = df.select(*[F.col(f"`{c}`") for c in keep], *[value_of(f).alias(c) for f, c in zip(feats, cols)])
    schema = StructType([f for f in inputs.schema.fields if f.name in set(keep)]
                        + [StructField("log_odds", DoubleType())])

    def run(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64, na_value=np.nan) if cols else np.zeros((len(pdf), 0))
            out = pdf[keep].copy()
            out["log_odds"] = log_odds_batch(x, flat)
            yield out

    return inputs.mapInPandas(run, schema)


def score(df: DataFrame, ens: Ensemble, keep: Sequence[str], value_of, threshold: float = 0.4,
          strict: bool = False) -> DataFrame:
    """``keep`` columns plus log-odds, probability and the decision at ``threshold``
    (at least the threshold, or strictly above it when ``strict``)."""
    scored = with_log_odds(df, ens, value_of, keep)
    p = sigmoid(F.col("log_odds"))
    decide = (p > F.lit(threshold)) if strict else (p >= F.lit(threshold))
    return scored.select(*keep, "log_odds", p.alias("probability"), decide.cast("int").alias("prediction"))


def zero_filled_value(name: str) -> Column:
    """Model input from a table column, null as 0."""
    return F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0))


# -------------------------------------------------------------- importance

def split_importance(nodes: DataFrame) -> DataFrame:
    """Nodes splitting on each feature per model; a feature split twice on a
    path counts twice, copies of a node count once, and a node without both
    children is a leaf, as in scoring."""
    inner = first_per_key(nodes, ["model_name", "tree_id", "node_id"]).where(
        F.col("feature").isNotNull() & F.col("left_child").isNotNull() & F.col("right_child").isNotNull())
    return inner.groupBy("model_name", "feature").agg(F.count(F.lit(1)).alias("splits"))


def cumulative_share(importance: DataFrame, threshold: float = 95.0, group: str = "model_name",
                     item: str = "feature", weight: str = "splits") -> DataFrame:
    """Rank by weight (ties by name), percent and running percent of the total;
    kept while the running percent is at most ``threshold``."""
    order = Window.partitionBy(group).orderBy(F.desc(weight), F.col(item))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(weight).over(Window.partitionBy(group))
    cum = F.sum(weight).over(running)
    pct = F.lit(100.0) * F.col(weight) / total
    cum_pct = F.lit(100.0) * cum / total
    return importance.select(
        group, item, F.row_number().over(order).alias("rank"), weight,
        pct.alias("percent"), cum_pct.alias("cumulative_percent"),
        (cum_pct <= F.lit(float(threshold))).alias("kept"))


# ------------------------------------------------------------------- TreeSHAP

@dataclass
class _Leaf:
    value: float
    features: list[int]                     # distinct features on the path
    conditions: list[list[tuple[float, bool]]]  # per feature: (threshold, went_left)
    absent_weight: list[float]              # per feature: product of cover ratios


def _leaves(ens: Ensemble, index: dict[str, int]) -> list[_Leaf]:
    out: list[_Leaf] = []
    for tid in sorted(ens.trees):
        tree = ens.trees[tid]

        def walk(nid, path):
            n = tree[nid]
            if n.left is None:
                feats: dict[int, list] = {}
                ratio: dict[int, float] = {}
                for f, thr, left, r in path:
                    feats.setdefault(f, []).append((thr, left))
                    ratio[f] = ratio.get(f, 1.0) * r
                order = list(feats)
                out.append(_Leaf(float(n.leaf_value or 0.0), order, [feats[f] for f in order],
                                 [ratio[f] for f in order]))
                return
            if n.feature is None or n.threshold is None:
                walk(n.right, path)
                return
            f = index[n.feature]
            for child, left in ((n.left, True), (n.right, False)):
                r = tree[child].cover / n.cover if n.cover else 0.0
                walk(child, path + [(f, float(n.threshold), left, r)])

        walk(0, [])
    return out


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([factorial(k) * factorial(d - k - 1) / factorial(d) for k in range(d)])


def shap_batch(x: np.ndarray, leaves: list[_Leaf], n_features: int) -> np.ndarray:
    """Exact path-dependent Shapley values for a batch of rows.

    For one leaf, the expected contribution when only the features in S
    are known is ``value * prod_{j in S} a_j * prod_{j not in S} b_j``:
    ``a_j`` is 1 when the row satisfies every split on j along the path,
    ``b_j`` the product of j's cover ratios.  The Shapley value of such a
    product game is ``value * (a_i - b_i) * sum_k w(k) e_k``, where
    ``e_k`` is the coefficient of ``z^k`` in ``prod_{j != i} (b_j + a_j z)``,
    evaluated for all rows at once.
    """
    rows = x.shape[0]
    phi = np.zeros((rows, n_features))
    for leaf in leaves:
        d = len(leaf.features)
        if d == 0:
            continue
        a = np.ones((rows, d))
        for j, conds in enumerate(leaf.conditions):
            xj = x[:, leaf.features[j]]
            ok = np.ones(rows, dtype=bool)
            for thr, left in conds:
                le = xj <= thr  # NaN compares false: it goes right
                ok &= le if left else ~le
            a[:, j] = ok
        b = np.asarray(leaf.absent_weight)
        w = _shapley_weights(d)
        for i in range(d):
            poly = np.zeros((rows, d))
            poly[:, 0] = 1.0
            deg = 0
            for j in range(d):
                if j == i:
                    continue
                nxt = poly * b[j]
                nxt[:, 1:deg + 2] += poly[:, 0:deg + 1] * a[:, j:j + 1]
                poly = nxt
                deg += 1
            phi[:, leaf.features[i]] += leaf.value * (a[:, i] - b[i]) * (poly @ w)
    return phi


def expected_value(ens: Ensemble) -> float:
    """Log-odds with no feature known: leaves weighted by cover."""
    index = {f: i for i, f in enumerate(ens.features)}
    return float(sum(leaf.value * float(np.prod(leaf.absent_weight)) for leaf in _leaves(ens, index)))


def shap_values(df: DataFrame, ens: Ensemble, key: str, value_of) -> DataFrame:
    """One row per input row and model feature: ``key, feature, value, phi, base``."""
    feats = ens.features
    index = {f: i for i, f in enumerate(feats)}
    leaves = _leaves(ens, index)
    base = expected_value(ens)
    keyed = df.select(F.col(key).alias("__key"), *[value_of(f).alias(f"f{i}") for i, f in enumerate(feats)])
    cols = [f"f{i}" for i in range(len(feats))]

    def lists(table: np.ndarray) -> pa.Array:
        ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel(), from_pandas=True))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SHAP_ROWS):
                part = batch.slice(start, SHAP_ROWS)
                x = np.empty((part.num_rows, len(cols)))
                for i, c in enumerate(cols):
                    x[:, i] = part.column(c).to_numpy(zero_copy_only=False)
                phi = shap_batch(x, leaves, len(feats))
                yield pa.RecordBatch.from_arrays([part.column("__key"), lists(phi), lists(x)], ["__key", "phi", "vals"])

    out = keyed.mapInArrow(run, "__key bigint, phi array<double>, vals array<double>")
    names = F.array(*[F.lit(f) for f in feats])
    return out.select(F.col("__key").alias(key), F.explode(F.arrays_zip(
        names.alias("feature"), F.col("vals").alias("value"), F.col("phi").alias("phi"))).alias("z")).select(
        key, "z.feature", "z.value", "z.phi", F.lit(base).alias("base"))


# ------------------------------------------------------- explanation views

def top_attributions(expl: DataFrame, key: str, k: int = 6) -> DataFrame:
    """The ``k`` features with the largest |phi| per row, ties by feature name."""
    w = Window.partitionBy(key).orderBy(F.desc(F.abs("phi")), F.col("feature"))
    return (expl.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(key, "rank", "feature", "phi", "value"))


def waterfall(expl: DataFrame, key: str, shown: int = 10) -> DataFrame:
    """Steps from the base value to the score.  With more than ``shown``
    features, the ``shown - 1`` largest are kept and the rest merged into
    one ``'<k> other features'`` step, which comes first; shown features
    follow from the smallest |phi| to the largest.

    Every window and the merge group by ``key`` (a subset of the merge's
    keys), so the whole job needs one shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.desc(F.abs("phi")), F.col("feature"))
    ranked = expl.select(key, "feature", "value", "phi", "base",
                         F.row_number().over(w).alias("__r"),
                         F.count(F.lit(1)).over(Window.partitionBy(key)).alias("__total"))
    merged = F.col("__total") > shown
    bucket = F.when(merged & (F.col("__r") >= shown), F.lit(shown)).otherwise(F.col("__r"))
    g = ranked.groupBy(key, bucket.alias("__b")).agg(
        F.first("__total").alias("__total"), F.count(F.lit(1)).alias("__n"), F.sum("phi").alias("phi"),
        F.first("feature").alias("feature"), F.first("value").alias("value"), F.first("base").alias("base"))
    is_rest = (F.col("__total") > shown) & (F.col("__b") == shown)
    step = F.when(F.col("__total") > shown, F.lit(shown) - F.col("__b") + 1).otherwise(
        F.col("__total") - F.col("__b") + 1).cast("int")
    steps = g.select(
        key, step.alias("step"),
        F.when(is_rest, F.concat(F.col("__n").cast("string"), F.lit(" other features"))).otherwise(F.col("feature")).alias("feature"),
        F.when(is_rest, F.lit(None).cast("double")).otherwise(F.col("value")).alias("value"),
        "phi", "base")
    before = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("phi").over(before), F.lit(0.0))
    return steps.select(key, "step", "feature", "value", "phi", start.alias("start")).withColumn(
        "end", F.col("start") + F.col("phi"))


def global_attribution(expl: DataFrame) -> DataFrame:
    """Mean |phi| per feature over all explained rows."""
    return expl.groupBy("feature").agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
