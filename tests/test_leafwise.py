"""Leaf-wise boosted trees: every split is the best one by brute force, and leaves are split in order of gain."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskfold.operators import leafwise
from riskfold.operators import trees as tr


def made_up_rows(n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = np.round(rng.normal(size=(n, 3)), 1)
    y = (x[:, 0] * x[:, 1] + 0.5 * rng.normal(size=n) > 0.4).astype(int)
    return x, y


def brute_force_tree(x, y, w, score, growth):
    """Node rows (feature, threshold, leaf value, cover) of the best-first tree, by trying every value of every feature."""
    p = 1 / (1 + np.exp(-score))
    g, h = w * (p - y), w * p * (1 - p)

    def best(rows):
        found = (0.0, None, None, None, None)
        worth = lambda r: g[r].sum() ** 2 / h[r].sum()
        for j in range(x.shape[1]):
            for value in np.unique(x[rows, j])[:-1]:
                left, right = rows[x[rows, j] <= value], rows[x[rows, j] > value]
                if min(len(left), len(right)) >= growth.min_rows:
                    gain = worth(left) + worth(right) - worth(rows)
                    if gain > found[0] + 1e-9:
                        found = (gain, j, value, left, right)
        return found

    leaves, inner = [(best(np.arange(len(y))), np.arange(len(y)))], []
    while len(leaves) < growth.leaves and max(b[0] for b, _ in leaves) > 0:
        at = max(range(len(leaves)), key=lambda i: leaves[i][0][0])
        (_, j, value, left, right), rows = leaves.pop(at)
        inner.append((j, value, len(rows)))
        leaves += [(best(left), left), (best(right), right)]
    for _, rows in leaves:
        score[rows] -= growth.learning_rate * g[rows].sum() / h[rows].sum()
    return sorted(inner)


@pytest.mark.parametrize("direct", [32, 1])
def test_trees_equal_brute_force(spark, tmp_path, monkeypatch, direct):
    monkeypatch.setattr(leafwise, "DIRECT_PARTS", direct)
    monkeypatch.setattr(leafwise, "STORE_EVERY", 2)
    monkeypatch.setattr(leafwise, "TASK_BINS", 200)
    x, y = made_up_rows()
    df = spark.createDataFrame([(i, int(t), *map(float, r)) for i, (r, t) in enumerate(zip(x, y))], "id long, t long, x0 double, x1 double, x2 double")
    growth = leafwise.Growth(leaves=7, min_rows=15)
    nodes = leafwise.train_leafwise(df.repartition(5), "t", ["x0", "x1", "x2"], str(tmp_path / "run"), "m", trees=3, growth=growth)
    got = {}
    for r in nodes.where("feature IS NOT NULL").collect():
        got.setdefault(r.tree_id, []).append((int(r.feature[1]), r.threshold, r.cover))
    score, w = np.zeros(len(y)), np.where(y == 1, (y == 0).sum() / (y == 1).sum(), 1.0)
    assert [sorted(got[i]) for i in range(3)] == [brute_force_tree(x, y, w, score, growth) for _ in range(3)]
    scored = tr.score(df, tr.load_ensemble(nodes, "m"), ["id"], tr.zero_filled_value).orderBy("id").collect()
    np.testing.assert_allclose([r.log_odds for r in scored], score, atol=1e-9)


def test_tables_without_splits(spark, tmp_path):
    few = spark.createDataFrame([(1, 1.0), (0, 2.0), (None, 3.0)], "t long, x double")
    nodes = leafwise.train_leafwise(few, "t", ["x"], str(tmp_path / "few"), "m").collect()
    assert [(n.feature, n.leaf_value, n.cover) for n in nodes] == [(None, 0.0, 2.0)]
    same = few.withColumn("x", F.lit(None).cast("double"))
    assert leafwise.train_leafwise(same, "t", ["x"], str(tmp_path / "same"), "m").count() == 1
    assert leafwise.train_leafwise(few.where("false"), "t", ["x"], str(tmp_path / "none"), "m").count() == 1


def test_rows_reach_the_leaf_of_their_bins():
    tree = (1, 4, (0, 2, 10.0, 20.0), 30.0)
    bins = np.array([[2, 3, 0], [4, 0, 5]], np.uint8)
    assert leafwise.reached_values(bins, tree).tolist() == [10.0, 20.0, 30.0]
    assert leafwise.reached_values(bins, 7.0) == 7.0
