"""Jobs over the sample tables against straightforward pandas computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from riskfold.plans import feature_jobs, profile_jobs
from riskfold.plans.features import BUREAU_SPEC, PREVIOUS_SPEC
from tests.compare import assert_frames_match


def table(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def numeric(df):
    return [c for c in df.columns if c not in ("SK_ID_CURR", "TARGET") and df[c].dtype.kind in "if"]


def pandas_stat(s: pd.Series, stat: str):
    v = s.dropna()
    if stat == "MIN":
        return v.min() if len(v) else None
    if stat == "MAX":
        return v.max() if len(v) else None
    if stat == "MEAN":
        m = v.mean() if len(v) else None
        return None if m is None or (isinstance(m, float) and math.isnan(m)) else m
    if stat == "SUM":
        x = v.sum()
        return None if isinstance(x, float) and math.isnan(x) else x
    if stat == "VAR":
        if len(v) < 2 or np.isinf(v).any():
            return None
        return v.var(ddof=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_binary_features_and_class_frequencies(spark, base):
    train = table(base, "application_train")
    got = profile_jobs.binary_features(spark, base).toPandas()
    cols = [c for c in train.columns if c not in ("SK_ID_CURR", "TARGET")]
    want = pd.DataFrame({"column_name": cols, "distinct_values": [train[c].dropna().nunique() for c in cols]})
    want["is_binary"] = want.distinct_values == 2
    assert_frames_match(got, want, ["column_name"])
    binary = [c for c in numeric(train) if train[c].dropna().nunique() == 2]
    lab = train[train.TARGET.notna()]
    rows = []
    for c in binary:
        for t, part in lab.groupby("TARGET"):
            shares = part[c].fillna(0).astype(float).value_counts(normalize=True)
            rows += [(c, int(t), float(v), float(s)) for v, s in shares.items()]
    want = pd.DataFrame(rows, columns=["feature", "TARGET", "value", "share"])
    got = profile_jobs.class_frequencies(spark, base).toPandas()
    assert_frames_match(got, want, ["feature", "TARGET", "value"])


def test_class_box_stats(spark, base):
    train = table(base, "application_train")
    other = [c for c in numeric(train) if train[c].dropna().nunique() != 2]
    rows = []
    for c in other:
        for t, part in train[train.TARGET.notna()].groupby("TARGET"):
            v = part[c].dropna().astype(float).to_numpy()
            if not len(v):
                continue
            q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
            lo = v[v >= q1 - 1.5 * (q3 - q1)].min()
            hi = v[v <= q3 + 1.5 * (q3 - q1)].max()
            rows.append((c, int(t), len(v), q1, med, q3, min(q1, lo), max(q3, hi)))
    want = pd.DataFrame(rows, columns=["feature", "TARGET", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker"])
    got = profile_jobs.class_box_stats(spark, base).toPandas()
    assert_frames_match(got, want, ["feature", "TARGET"], rel=1e-12)


def test_radar_bivariate_and_missing(spark, base):
    train = table(base, "application_train")
    got = profile_jobs.radar_profile(spark, base).toPandas()
    rows = []
    for a in profile_jobs.RADAR_AXES:
        x = train[a].astype(float)
        lo, hi = x.min(), x.max()
        scaled = (x - lo) / (hi - lo) if hi != lo else x.where(x.isna(), 0.0)
        rows += [(k, a, s, scaled.mean()) for k, s in zip(train.SK_ID_CURR, scaled)]
    want = pd.DataFrame(rows, columns=["SK_ID_CURR", "axis", "scaled_value", "population_mean"])
    assert_frames_match(got, want, ["SK_ID_CURR", "axis"], rel=1e-9)

    x, y = train.AMT_CREDIT.astype(float), train.AMT_ANNUITY.astype(float)
    ok = np.isfinite(x) & np.isfinite(y)
    def bins(v):
        fin = v[np.isfinite(v)]
        lo, hi = fin.min(), fin.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        return np.minimum(np.floor((v - lo) / ((hi - lo) / 30)), 29)
    cells = pd.DataFrame({"x_bin": bins(x)[ok].astype(int), "y_bin": bins(y)[ok].astype(int), "c": train.TARGET[ok]})
    want = cells.groupby(["x_bin", "y_bin"]).agg(rows=("c", "size"), mean_colour=("c", "mean")).reset_index()
    got = profile_jobs.bivariate_profile(spark, base).toPandas()
    assert_frames_match(got, want, ["x_bin", "y_bin"])

    test = table(base, "application_test")
    apps = pd.concat([train, test], ignore_index=True)
    got = profile_jobs.missing_report(spark, base).toPandas()
    got_lists = {k: list(v) for k, v in zip(got.SK_ID_CURR, got.missing_features)}
    for _, r in apps.iterrows():
        want_list = [c for c in test.columns if pd.isna(r[c])]
        assert got_lists[r.SK_ID_CURR] == want_list


def test_bureau_and_previous_statistics(spark, base):
    bureau, bb = table(base, "bureau"), table(base, "bureau_balance")
    per_loan = bb.groupby("SK_ID_BUREAU").MONTHS_BALANCE.agg(["min", "max", "size"])
    per_loan.columns = ["MONTHS_BALANCE_MIN", "MONTHS_BALANCE_MAX", "MONTHS_BALANCE_SIZE"]
    loans = bureau.join(per_loan, on="SK_ID_BUREAU")
    loans = bureau.merge(per_loan, left_on="SK_ID_BUREAU", right_index=True, how="left")
    got = feature_jobs.bureau_features(spark, base).toPandas()
    rows = []
    for key, part in loans.groupby("SK_ID_CURR"):
        for prefix, seg in (("BURO_", part), ("ACTIVE_", part[part.CREDIT_ACTIVE == "Active"]),
                            ("CLOSED_", part[part.CREDIT_ACTIVE == "Closed"])):
            for col, stats in BUREAU_SPEC:
                for s in stats:
                    v = pandas_stat(seg[col].astype(float), s) if len(seg) else None
                    rows.append((key, f"{prefix}{col}_{s}", v))
    want = pd.DataFrame(rows, columns=["SK_ID_CURR", "feature", "value"])
    assert_frames_match(got, want, ["SK_ID_CURR", "feature"])

    prev = table(base, "previous_application")
    a, c = prev.AMT_APPLICATION.astype(float), prev.AMT_CREDIT.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        prev["APP_CREDIT_PERC"] = np.where(c == 0, np.where(a > 0, np.inf, np.where(a < 0, -np.inf, np.nan)), a / c)
    got = feature_jobs.previous_features(spark, base).toPandas()
    rows = []
    for key, part in prev.groupby("SK_ID_CURR"):
        for prefix, seg in (("PREV_", part), ("APPROVED_", part[part.NAME_CONTRACT_STATUS == "Approved"]),
                            ("REFUSED_", part[part.NAME_CONTRACT_STATUS == "Refused"])):
            for col, stats in PREVIOUS_SPEC:
                for s in stats:
                    v = pandas_stat(seg[col].astype(float), s) if len(seg) else None
                    rows.append((key, f"{prefix}{col}_{s}", v))
    want = pd.DataFrame(rows, columns=["SK_ID_CURR", "feature", "value"])
    assert_frames_match(got, want, ["SK_ID_CURR", "feature"], rel=1e-8)


def test_card_features_and_category_shares(spark, base):
    cards = table(base, "credit_card_balance")
    nums = [c for c in cards.columns if c not in ("SK_ID_CURR", "SK_ID_PREV") and cards[c].dtype.kind in "if"]
    rows = []
    for key, part in cards.groupby("SK_ID_CURR"):
        for c in nums:
            for s in ("MIN", "MAX", "MEAN", "SUM", "VAR"):
                rows.append((key, f"CC_{c}_{s}", pandas_stat(part[c].astype(float), s)))
        rows.append((key, "CC_COUNT", float(len(part))))
    want = pd.DataFrame(rows, columns=["SK_ID_CURR", "feature", "value"])
    got = feature_jobs.card_features(spark, base).toPandas()
    assert_frames_match(got, want, ["SK_ID_CURR", "feature"], rel=1e-8)

    rows = []
    for name, prefix in (("bureau", "BURO_"), ("previous_application", "PREV_"), ("pos_cash_balance", "POS_")):
        t = table(base, name)
        for c in [c for c in t.columns if t[c].dtype == object]:
            shares = t.groupby("SK_ID_CURR")[c].value_counts(normalize=True, dropna=False)
            for (k, level), s in shares.items():
                level = None if pd.isna(level) else level
                rows.append((name, k, c, level, f"{prefix}{c}_{'nan' if level is None else level}_MEAN", s))
    want = pd.DataFrame(rows, columns=["source", "SK_ID_CURR", "column_name", "level", "feature_name", "share"])
    got = feature_jobs.history_category_shares(spark, base).toPandas()
    assert_frames_match(got, want, ["source", "SK_ID_CURR", "column_name", "level"])
