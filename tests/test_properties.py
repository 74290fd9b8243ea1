"""Property tests on generated inputs: statistics, quantiles and quotas."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskfold.operators.aggregate import stat_expr
from riskfold.operators.quantiles import exact_quantiles
from riskfold.operators.sample import class_quotas

values = st.one_of(st.none(), st.floats(allow_nan=False, min_value=-1e6, max_value=1e6),
                   st.sampled_from([float("inf"), float("-inf"), 0.0]))
groups = st.lists(st.tuples(st.integers(0, 3), values), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def reference(vals, stat):
    v = pd.Series([x for x in vals if x is not None and not math.isnan(x)], dtype=float)
    if stat == "SUM":
        with np.errstate(invalid="ignore"):
            s = float(np.sum(v.to_numpy())) if len(v) else 0.0
        return None if math.isnan(s) else s
    if not len(v):
        return None
    if stat == "MIN":
        return v.min()
    if stat == "MAX":
        return v.max()
    if stat == "MEAN":
        with np.errstate(invalid="ignore"):
            m = float(np.mean(v.to_numpy()))
        return None if math.isnan(m) else m
    if len(v) < 2 or np.isinf(v).any():
        return None
    return v.var(ddof=1)


@SETTINGS
@given(groups)
def test_statistics_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "k int, x double")
    out = df.groupBy("k").agg(*[stat_expr(df, "x", s).alias(s) for s in ("MIN", "MAX", "MEAN", "SUM", "VAR")]).collect()
    by_key = pd.DataFrame(rows, columns=["k", "x"]).groupby("k").x.apply(list)
    for r in out:
        for s in ("MIN", "MAX", "MEAN", "SUM", "VAR"):
            want, got = reference(by_key[r.k], s), r[s]
            if want is None:
                assert got is None, (s, by_key[r.k], got)
            elif math.isinf(want):
                assert got == want
            else:
                assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-6), (s, got, want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5).map(float)), min_size=1, max_size=60),
       st.lists(st.floats(0, 1), min_size=1, max_size=4))
def test_exact_quantiles_equal_numpy(spark, rows, probs):
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, buckets=3, rank_directly_below=4).collect()}
    for g, part in pd.DataFrame(rows, columns=["g", "v"]).groupby("g"):
        want = np.quantile(part.v.to_numpy(), probs, method="linear")
        assert got[g].n == len(part)
        assert np.allclose([got[g][f"q{i}"] for i in range(len(probs))], want, atol=1e-12)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 5), st.integers(1, 10_000), min_size=1, max_size=4),
       st.sampled_from([0.1, 0.25, 0.5]))
def test_quotas_add_up_and_stay_proportional(counts, fraction):
    q = class_quotas(counts, fraction)
    total = sum(counts.values())
    n = total - math.ceil(round((1 - fraction) * total, 6))
    assert sum(q.values()) == n
    for c, k in counts.items():
        assert abs(q[c] - n * k / total) < 1
