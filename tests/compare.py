"""Frame comparison for tests: same keys, same values within a tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA
    b_missing = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> None:
    assert sorted(got.columns) == sorted(want.columns), (sorted(got.columns), sorted(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.astype(object).where(got.notna(), None)
    w = want.astype(object).where(want.notna(), None)
    merged = g.merge(w, on=keys, how="outer", suffixes=("_got", "_want"), indicator=True)
    unmatched = merged[merged["_merge"] != "both"]
    assert unmatched.empty, unmatched.head()
    bad = []
    for c in got.columns:
        if c in keys:
            continue
        for x, y, k in zip(merged[f"{c}_got"], merged[f"{c}_want"], merged[keys].itertuples(index=False)):
            if not _same(x, y, rel):
                bad.append((c, tuple(k), x, y))
    assert not bad, bad[:10]
