"""Node-table scoring and exact tree Shapley values."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from riskfold.operators import trees as tr

# A two-tree ensemble worked by hand: base -1; for income 1500, credit 20000
# and annuity 700 the log-odds are 2 and the attributions 2.25, 0.1875, 0.5625.
FIXED_NODES = [
    ("m", 0, 0, "AMT_INCOME_TOTAL", 4000.0, 1, 2, None, 128.0),
    ("m", 0, 1, "AMT_INCOME_TOTAL", 2000.0, 3, 4, None, 32.0),
    ("m", 0, 2, "AMT_CREDIT", 15000.0, 5, 6, None, 96.0),
    ("m", 0, 3, None, None, None, None, 1.5, 8.0),
    ("m", 0, 4, None, None, None, None, 0.5, 24.0),
    ("m", 0, 5, None, None, None, None, -2.0, 48.0),
    ("m", 0, 6, None, None, None, None, -1.0, 48.0),
    ("m", 1, 0, "AMT_ANNUITY", 600.0, 1, 2, None, 128.0),
    ("m", 1, 1, None, None, None, None, -0.25, 96.0),
    ("m", 1, 2, None, None, None, None, 0.5, 32.0),
]
NODE_SCHEMA = ("model_name string, tree_id int, node_id int, feature string, threshold double, "
               "left_child int, right_child int, leaf_value double, cover double")


def fixed(spark):
    return tr.load_ensemble(spark.createDataFrame(FIXED_NODES, NODE_SCHEMA), "m")


def test_fixed_ensemble_scores_and_attributions(spark):
    ens = fixed(spark)
    df = spark.createDataFrame([(1, 1500.0, 20000.0, 700.0)], "SK_ID_CURR long, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double")
    s = tr.score(df, ens, ["SK_ID_CURR"], tr.zero_filled_value).first()
    assert s.log_odds == 2.0 and s.prediction == 1
    phi = {r.feature: (r.phi, r.base) for r in tr.shap_values(df, ens, "SK_ID_CURR", tr.zero_filled_value).collect()}
    assert phi == {"AMT_INCOME_TOTAL": (2.25, -1.0), "AMT_CREDIT": (0.1875, -1.0), "AMT_ANNUITY": (0.5625, -1.0)}


def test_split_counts_and_cumulative_share(spark):
    nodes = spark.createDataFrame(FIXED_NODES + FIXED_NODES[:1], NODE_SCHEMA)
    got = {r.feature: r.splits for r in tr.split_importance(nodes).collect()}
    assert got == {"AMT_INCOME_TOTAL": 2, "AMT_CREDIT": 1, "AMT_ANNUITY": 1}
    imp = spark.createDataFrame([("m", f, s) for f, s in (("a", 50), ("b", 30), ("c", 15), ("d", 5))] +
                                [("n", "x", 96), ("n", "y", 4)], "model_name string, feature string, splits long")
    kept = {(r.model_name, r.feature): r.kept for r in tr.cumulative_share(imp).collect()}
    assert [kept[("m", f)] for f in "abcd"] == [True, True, True, False]
    assert not kept[("n", "x")] and not kept[("n", "y")]


def random_ensemble(rng, n_trees=3, depth=4, n_features=5):
    nodes = []
    for t in range(n_trees):
        counter = [0]

        def grow(d, cover):
            nid = counter[0]
            counter[0] += 1
            if d == depth or cover < 4:
                nodes.append(("r", t, nid, None, None, None, None, float(rng.normal()), float(cover)))
                return
            f = f"f{rng.integers(n_features)}"
            thr = float(rng.normal())
            left_cover = int(rng.integers(1, cover))
            row = ["r", t, nid, f, thr, None, None, None, float(cover)]
            nodes.append(row)
            row[5] = counter[0]
            grow(d + 1, left_cover)
            row[6] = counter[0]
            grow(d + 1, cover - left_cover)

        grow(0, 200)
    return [tuple(n) for n in nodes]


def brute_force_shapley(ens, x, index):
    feats = ens.features

    def v(known):
        total = 0.0
        for tree in ens.trees.values():
            def walk(nid):
                n = tree[nid]
                if n.left is None:
                    return n.leaf_value
                if n.feature in known:
                    return walk(n.left if x[index[n.feature]] <= n.threshold else n.right)
                return (tree[n.left].cover * walk(n.left) + tree[n.right].cover * walk(n.right)) / n.cover
            total += walk(0)
        return total

    out = {}
    m = len(feats)
    for f in feats:
        others = [g for g in feats if g != f]
        s = 0.0
        for k in range(m):
            for sub in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                s += w * (v(set(sub) | {f}) - v(set(sub)))
        out[f] = s
    return out, v(set())


def test_shapley_values_equal_brute_force_on_random_trees(spark):
    rng = np.random.default_rng(11)
    nodes = random_ensemble(rng)
    ens = tr.load_ensemble(spark.createDataFrame(nodes, NODE_SCHEMA), "r")
    feats = ens.features
    index = {f: i for i, f in enumerate(feats)}
    xs = rng.normal(size=(6, len(feats)))
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(xs)],
                               "k long, " + ", ".join(f"{f} double" for f in feats))
    got = {}
    for r in tr.shap_values(df, ens, "k", tr.zero_filled_value).collect():
        got.setdefault(r.k, {})[r.feature] = (r.phi, r.base)
    scores = {r.k: r.log_odds for r in tr.score(df, ens, ["k"], tr.zero_filled_value).collect()}
    for i, row in enumerate(xs):
        want, base = brute_force_shapley(ens, row, index)
        for f in feats:
            assert math.isclose(got[i][f][0], want[f], abs_tol=1e-9)
            assert math.isclose(got[i][f][1], base, abs_tol=1e-9)
        assert math.isclose(base + sum(p for p, _ in got[i].values()), scores[i], abs_tol=1e-9)


def test_waterfall_ends_at_the_score_and_top_k(spark):
    rows = [(1, f"f{i:02d}", float(i), float((-1) ** i * i), 0.5) for i in range(1, 13)]
    rows += [(2, "a", 1.0, 0.25, 0.5), (2, "b", 2.0, -0.25, 0.5)]
    expl = spark.createDataFrame(rows, "k long, feature string, value double, phi double, base double")
    wf = {}
    for r in tr.waterfall(expl, "k").collect():
        wf.setdefault(r.k, []).append(r)
    one = sorted(wf[1], key=lambda r: r.step)
    assert len(one) == 10 and one[0].feature == "3 other features" and one[0].value is None
    assert one[-1].feature == "f12" and math.isclose(one[-1].end, 0.5 + sum(r[3] for r in rows[:12]))
    two = sorted(wf[2], key=lambda r: r.step)
    # Equal |phi|: ties break by name, so "a" ranks first and is drawn last.
    assert [r.feature for r in two] == ["b", "a"] and math.isclose(two[-1].end, 0.5)
    top = tr.top_attributions(expl, "k", 2).where(F.col("k") == 2).orderBy("rank").collect()
    assert [r.feature for r in top] == ["a", "b"]


def test_scores_equal_a_walk_of_each_tree(spark):
    rng = np.random.default_rng(21)
    nodes = random_ensemble(rng, n_trees=6, depth=5)
    ens = tr.load_ensemble(spark.createDataFrame(nodes, NODE_SCHEMA), "r")
    feats = ens.features
    xs = rng.normal(size=(50, len(feats)))
    rows = [(i, *[None if (i + j) % 7 == 0 else float(v) for j, v in enumerate(row)]) for i, row in enumerate(xs)]
    df = spark.createDataFrame(rows, "k long, " + ", ".join(f"{f} double" for f in feats))
    by_id = {}
    for n in spark.createDataFrame(nodes, NODE_SCHEMA).collect():
        by_id[n.tree_id, n.node_id] = n
    for r in tr.score(df, ens, ["k"], tr.zero_filled_value).collect():
        values, total = dict(zip(feats, rows[r.k][1:])), 0.0
        for tree in {t for t, _ in by_id}:
            node = by_id[tree, 0]
            while node.left_child is not None:
                node = by_id[tree, node.left_child if (values[node.feature] or 0.0) <= node.threshold else node.right_child]
            total += node.leaf_value
        assert math.isclose(r.log_odds, total, abs_tol=1e-12)


def test_attributions_do_not_depend_on_rows_taken_at_a_time(spark, monkeypatch):
    node = lambda i, f, t, left, right, value, cover: tr.Node(i, f, t, left, right, value, cover)
    ens = tr.Ensemble("m", {0: {0: node(0, "a", 2.0, 1, 2, None, 10.0), 1: node(1, None, None, None, None, -1.0, 4.0), 2: node(2, None, None, None, None, 1.0, 6.0)}})
    df = spark.createDataFrame([(i, float(i)) for i in range(7)], "k long, a double").coalesce(1)
    monkeypatch.setattr(tr, "SHAP_ROWS", 3)
    rows = sorted((r.k, r.feature, r.value, round(r.phi, 9)) for r in tr.shap_values(df, ens, "k", tr.zero_filled_value).collect())
    assert rows == [(i, "a", float(i), -1.2 if i <= 2 else 0.8) for i in range(7)]
