"""Exact quantiles by distributed range refinement (radix selection).

``percentile`` keeps every distinct value of a group in one aggregation
buffer, and a window ranks a whole group in one task; neither survives a
group holding a third of a large table.  Here each needed rank is found
by repeatedly cutting its group's current value range into equal-width
buckets, counting the values per bucket in one shuffle (partial
aggregation, so a hot group costs one row per bucket per task), and
keeping the bucket that holds the rank.  A bucket whose values are all
equal ends the search; one with few enough rows is ranked directly.
The buckets of the lowest and highest value always differ, so every round
narrows the range.  Infinite values are only counted, never searched.
With a rank tolerance the search ends at a bucket that spans less than that
share of its group, which in a small group is a single value.
Only the per-bucket counts (targets x buckets) reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 512
INF = float("inf")
RANK_DIRECTLY_BELOW = 50_000


def _bucket(v, lo, hi, buckets):
    width = hi / F.lit(float(buckets)) - lo / F.lit(float(buckets))
    return F.least(F.greatest(F.floor((v - lo) / width), F.lit(0)), F.lit(buckets - 1)).cast("int")


def exact_quantiles(vals: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], buckets: int = BUCKETS,
                    rank_directly_below: int = RANK_DIRECTLY_BELOW, tolerance: float = 0.0) -> DataFrame:
    """Per group: ``n`` and, for each p, the linear-interpolation quantile at
    position ``p (n - 1)`` of the sorted non-null values (column ``q<i>``).

    A ``tolerance`` above 0 allows ranks to be off by that share of the group.
    """
    spark = vals.sparkSession
    groups = list(groups)
    v = vals.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("v"))
    finite = F.abs("v") < INF
    stats = v.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("v") == -INF).alias("low"),
                                   F.count_if(finite).alias("finite"), F.min(F.when(finite, F.col("v"))).alias("lo"),
                                   F.max(F.when(finite, F.col("v"))).alias("hi")).collect()
    v = v.where(finite)

    # One target per (group, needed rank); ranks shared by two quantiles are found once.
    targets: dict[int, dict] = {}
    per_group = []
    for g in stats:
        key = tuple(g[c] for c in groups)
        ranks = {}
        for p in probs:
            pos = p * (g["n"] - 1)
            r0 = int(math.floor(pos))
            ranks.setdefault(r0, None)
            if pos > r0:
                ranks.setdefault(r0 + 1, None)
        for r in ranks:
            tid = len(targets)
            ranks[r] = tid
            done = (-INF if r < g["low"] else INF if r >= g["low"] + g["finite"]
                    else g["lo"] if g["lo"] == g["hi"] else None)
            targets[tid] = {"key": key, "r": r, "lo": g["lo"], "hi": g["hi"], "below": g["low"],
                            "result": done, "direct": False, "enough": tolerance * g["n"]}
        per_group.append((key, g["n"], ranks))

    target_schema = ", ".join(f"`{c}` {vals.schema[c].dataType.simpleString()}" for c in groups)
    target_schema += ", tid bigint, lo double, hi double, k bigint"

    def frame(items):
        rows = [(*t["key"], tid, float(t["lo"]), float(t["hi"]), int(t["r"] - t["below"]))
                for tid, t in items]
        return F.broadcast(spark.createDataFrame(rows, target_schema))

    cond = [F.col(f"v.{c}").eqNullSafe(F.col(f"t.{c}")) for c in groups]
    while True:
        active = [(tid, t) for tid, t in targets.items() if t["result"] is None and not t["direct"]]
        if not active:
            break
        j = (v.alias("v").join(frame(active).alias("t"),
                               cond + [F.col("v.v") >= F.col("t.lo"), F.col("v.v") <= F.col("t.hi")])
             .select("t.tid", F.col("v.v"), _bucket(F.col("v.v"), F.col("t.lo"), F.col("t.hi"), buckets).alias("b")))
        counts = j.groupBy("tid", "b").agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"),
                                           F.max("v").alias("mx")).collect()
        by_tid: dict[int, list] = {}
        for row in counts:
            by_tid.setdefault(row["tid"], []).append(row)
        for tid, t in active:
            k = t["r"] - t["below"]
            seen = 0
            for row in sorted(by_tid.get(tid, []), key=lambda x: x["b"]):
                if seen + row["c"] > k:
                    t["below"] += seen
                    t["lo"], t["hi"] = row["mn"], row["mx"]
                    if row["mn"] == row["mx"] or row["c"] <= t["enough"]:
                        t["result"] = row["mn"]
                    elif row["c"] <= rank_directly_below:
                        t["direct"] = True
                    break
                seen += row["c"]
    leftover = [(tid, t) for tid, t in targets.items() if t["result"] is None]
    if leftover:
        j = (v.alias("v").join(frame(leftover).alias("t"),
                               cond + [F.col("v.v") >= F.col("t.lo"), F.col("v.v") <= F.col("t.hi")])
             .select("t.tid", "t.k", F.col("v.v")))
        w = Window.partitionBy("tid").orderBy("v")
        for row in j.withColumn("rn", F.row_number().over(w) - 1).where(F.col("rn") == F.col("k")).collect():
            targets[row["tid"]]["result"] = row["v"]

    out = []
    for key, n, ranks in per_group:
        qs = []
        for p in probs:
            pos = p * (n - 1)
            r0 = int(math.floor(pos))
            a = targets[ranks[r0]]["result"]
            if pos > r0:
                b = targets[ranks[r0 + 1]]["result"]
                qs.append(a if a == b else a + (pos - r0) * (b - a))
            else:
                qs.append(float(a))
        out.append((*key, n, *qs))
    schema = ", ".join(f"`{c}` {vals.schema[c].dataType.simpleString()}" for c in groups)
    schema += ", n bigint, " + ", ".join(f"q{i} double" for i in range(len(probs)))
    return spark.createDataFrame(out, schema)
