"""Exact-size stratified sampling, repeatable for a seed.

Class quotas follow ``n = N - ceil((1 - f) N)`` split across classes by
largest remainder (ties to the smaller class value).  Rows are ranked by
a seeded hash of their key.  Rather than ranking each class in one task,
the job counts rows per (class, hash bucket), keeps whole buckets below
the cut and ranks only the one bucket per class that straddles it.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.operators.aggregate import first_per_key

BUCKET_BITS = 16


def class_quotas(counts: dict, fraction: float) -> dict:
    """Rows to draw per class for an exact, proportion-keeping sample."""
    total = sum(counts.values())
    if total == 0:
        return {c: 0 for c in counts}
    f = Fraction(fraction).limit_denominator(10**9)
    n = total - math.ceil((1 - f) * total)
    base = {c: (n * k) // total for c, k in counts.items()}
    order = sorted(counts, key=lambda c: (-((n * counts[c]) % total), c))
    for c in order[: n - sum(base.values())]:
        base[c] += 1
    return base


def stratified_sample(df: DataFrame, key: str, label: str, fraction: float = 0.1,
                      seed: int = 42) -> DataFrame:
    """Seeded sample of ``fraction`` of the labelled rows with exact class sizes.

    Repeated keys are reduced to one row first, so no key is drawn twice and
    every hash bucket holds distinct keys.
    """
    labelled = first_per_key(df.where(F.col(label).isNotNull()).select(key, label), [key])
    ranked = (labelled.withColumn("h", F.xxhash64(F.lit(seed), F.col(key)))
              .withColumn("bucket", F.shiftrightunsigned(F.col("h"), 64 - BUCKET_BITS)))
    per_bucket = ranked.groupBy(label, "bucket").agg(F.count(F.lit(1)).alias("c")).collect()
    counts: dict = {}
    buckets: dict = {}
    for r in per_bucket:
        counts[r[label]] = counts.get(r[label], 0) + r["c"]
        buckets.setdefault(r[label], []).append((r["bucket"], r["c"]))
    quotas = class_quotas(counts, fraction)
    conds, edges = [], []
    for cls, items in buckets.items():
        need, taken, cut, k = quotas[cls], 0, None, 0
        for b, c in sorted(items):
            if taken + c > need:
                cut, k = b, need - taken
                break
            taken += c
        in_class = F.col(label) == F.lit(cls)
        if cut is None:
            conds.append(in_class)
        else:
            edges.append(in_class & (F.col("bucket") == cut))
            conds.append(in_class & ((F.col("bucket") < cut) | ((F.col("bucket") == cut) & (F.col("rn") <= k))))
    if not conds:
        return labelled.limit(0)
    ranked = ranked.withColumn("rn", F.lit(None).cast("int"))
    if edges:
        # Only the bucket straddling each class's cut is ranked.
        is_edge = _any(edges)
        w = Window.partitionBy(label, "bucket").orderBy("h", key)
        edge = ranked.where(is_edge).drop("rn").withColumn("rn", F.row_number().over(w))
        ranked = ranked.where(~is_edge).unionByName(edge)
    return ranked.where(_any(conds)).select(key, label)


def _any(conds):
    out = conds[0]
    for x in conds[1:]:
        out = out | x
    return out
