"""Population profiles of a wide table: the tables behind univariate,
per-class and bivariate charts.

Per-column statistics are computed for all columns in one wide
aggregation and unpivoted afterwards; only jobs that need per-value
counts (distinct values, frequencies, bins) unpivot the rows first, and
those aggregate partially before the shuffle.  Small fitted constants
(ranges, means) go back into expressions as literals rather than joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.functions.expressions import INF, clamp_bin
from riskfold.operators.aggregate import numeric_columns
from riskfold.operators.quantiles import exact_quantiles

BINS = 30


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
         name: str = "feature", value: str = "value", cast: str | None = "double") -> DataFrame:
    """Rows of ``(ids..., name, value)``, one per input row and column."""
    vals = [F.col(f"`{c}`").cast(cast) if cast else F.col(f"`{c}`") for c in cols]
    wide = df.select(*ids, *[x.alias(c) for x, c in zip(vals, cols)])
    return wide.unpivot(list(ids), list(cols), name, value)


def is_finite(c) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


# ----------------------------------------------------------- distinctness

def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, distinct_values, is_binary)``: exact distinct non-null
    values per column, strings compared exactly and numbers by value."""
    numeric = set(numeric_columns(df))
    parts = []
    num = [c for c in cols if c in numeric]
    txt = [c for c in cols if c not in numeric]
    # Numbers stay doubles so values compare by value (-0.0 equals 0.0).
    for group, cast in ((num, "double"), (txt, "string")):
        if group:
            vals = melt(df, [], group, "column_name", "v", cast).where(F.col("v").isNotNull())
            parts.append(vals.distinct().groupBy("column_name")
                         .agg(F.count(F.lit(1)).alias("distinct_values")))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))
            .withColumn("is_binary", F.col("distinct_values") == 2))


def binary_columns(df: DataFrame, cols: Sequence[str]) -> list[str]:
    flags = {r["column_name"]: r["is_binary"] for r in distinct_counts(df, cols).collect()}
    return [c for c in cols if flags.get(c)]


# ------------------------------------------------------------ per class

def class_frequencies(df: DataFrame, cols: Sequence[str], target: str = "TARGET") -> DataFrame:
    """Share of each value within each label class, nulls counted as 0."""
    labelled = df.where(F.col(target).isNotNull())
    long = melt(labelled, [target], cols).select("feature", target, F.coalesce("value", F.lit(0.0)).alias("value"))
    counts = long.groupBy("feature", target, "value").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("feature", target)
    return counts.select("feature", target, "value", (F.col("k") / F.sum("k").over(w)).alias("share"))


def class_means(df: DataFrame, cols: Sequence[str], target: str = "TARGET") -> DataFrame:
    """Non-null count and mean of every column within each label class."""
    aggs = []
    for c in cols:
        aggs += [F.count(F.col(f"`{c}`")).alias(f"n|{c}"), F.avg(F.col(f"`{c}`").cast("double")).alias(f"m|{c}")]
    wide = df.where(F.col(target).isNotNull()).groupBy(target).agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"`n|{c}`").alias("n_values"),
                        F.col(f"`m|{c}`").alias("mean")) for c in cols]
    return wide.select(target, F.explode(F.array(*entries)).alias("s")).select(
        "s.feature", target, "s.n_values", "s.mean")


def class_box_stats(df: DataFrame, cols: Sequence[str], target: str = "TARGET") -> DataFrame:
    """Exact quartiles and box-plot whiskers per column and label class.

    Quartiles interpolate linearly at position ``p (n - 1)``; whiskers are
    the furthest values within 1.5 IQR, never inside the box.
    """
    long = (melt(df.where(F.col(target).isNotNull()), [target], cols)
            .where(F.col("value").isNotNull()))
    q = exact_quantiles(long, ["feature", target], "value", [0.25, 0.5, 0.75])
    q = q.select("feature", target, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                 F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select("feature", target, (F.col("q1") - 1.5 * iqr).alias("lf"), (F.col("q3") + 1.5 * iqr).alias("uf"))
    reach = (long.join(F.broadcast(fences), ["feature", target])
             .groupBy("feature", target)
             .agg(F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("lw"),
                  F.max(F.when(F.col("value") <= F.col("uf"), F.col("value"))).alias("uw")))
    return q.join(reach, ["feature", target]).select(
        "feature", target, "n", "q1", "median", "q3",
        F.least("q1", "lw").alias("lower_whisker"), F.greatest("q3", "uw").alias("upper_whisker"))


def approx_class_box_stats(df: DataFrame, cols: Sequence[str], target: str = "TARGET",
                           tolerance: float = 0.005) -> DataFrame:
    """Approximate quartiles per column and class, whose ranks are off by at
    most ``tolerance`` of the class size; small classes come out exact."""
    long = (melt(df.where(F.col(target).isNotNull()), [target], cols)
            .where(F.col("value").isNotNull()))
    q = exact_quantiles(long, ["feature", target], "value", [0.25, 0.5, 0.75], tolerance=tolerance)
    return q.select("feature", target, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))


def class_weights(df: DataFrame, target: str = "TARGET") -> DataFrame:
    """Rows per label class and the weight that balances class 1 against class 0."""
    counts = df.where(F.col(target).isNotNull()).groupBy(target).agg(F.count(F.lit(1)).alias("rows"))
    zero = F.sum(F.when(F.col(target) == 0, F.col("rows"))).over(Window.partitionBy())
    return counts.select(target, "rows",
                         F.when(F.col(target) == 1, zero / F.col("rows")).otherwise(F.lit(1.0)).alias("weight"))


# ------------------------------------------------------------ univariate

def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-null level of each string column, ranked largest first."""
    long = melt(df, [], cols, "column_name", "level", "string").where(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.col("level"))
    return counts.withColumn("rank", F.row_number().over(w))


def finite_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Min and max of the finite values of each column, from one aggregation."""
    aggs = []
    for c in cols:
        x = F.col(f"`{c}`").cast("double")
        fx = F.when(is_finite(x), x)
        aggs += [F.min(fx).alias(f"lo|{c}"), F.max(fx).alias(f"hi|{c}")]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in cols:
        lo, hi = row[f"lo|{c}"], row[f"hi|{c}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        out[c] = (float(lo), float(hi))
    return out


def histogram(df: DataFrame, cols: Sequence[str], bins: int = BINS) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each column's finite min
    and max; the last bin holds the maximum, empty bins count 0."""
    spark = df.sparkSession
    ranges = finite_ranges(df, cols)
    if not ranges:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    entries = []
    for c, (lo, hi) in ranges.items():
        x = F.col(f"`{c}`").cast("double")
        b = F.when(is_finite(x), clamp_bin(x, F.lit(lo), F.lit((hi - lo) / bins), bins))
        entries.append(F.struct(F.lit(c).alias("column_name"), b.alias("bin")))
    binned = df.select(F.explode(F.array(*entries)).alias("s")).select("s.*").where(F.col("bin").isNotNull())
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    frame = spark.createDataFrame(
        [(c, i, lo + i * ((hi - lo) / bins), lo + (i + 1) * ((hi - lo) / bins))
         for c, (lo, hi) in ranges.items() for i in range(bins)],
        "column_name string, bin int, lower double, upper double")
    return (frame.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def bivariate_profile(df: DataFrame, x: str, y: str, colour: str, bins: int = BINS) -> DataFrame:
    """Count and mean colour per non-empty cell of a ``bins`` x ``bins`` grid."""
    ranges = finite_ranges(df, [x, y])
    if x not in ranges or y not in ranges:
        return df.sparkSession.createDataFrame([], "x_bin int, y_bin int, rows bigint, mean_colour double")
    (xlo, xhi), (ylo, yhi) = ranges[x], ranges[y]
    xc, yc = F.col(f"`{x}`").cast("double"), F.col(f"`{y}`").cast("double")
    cells = df.where(is_finite(xc) & is_finite(yc)).select(
        clamp_bin(xc, F.lit(xlo), F.lit((xhi - xlo) / bins), bins).alias("x_bin"),
        clamp_bin(yc, F.lit(ylo), F.lit((yhi - ylo) / bins), bins).alias("y_bin"),
        F.col(f"`{colour}`").cast("double").alias("c"))
    return cells.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias("rows"), F.avg("c").alias("mean_colour"))


def radar_profile(df: DataFrame, axes: Sequence[str], key: str = "SK_ID_CURR") -> DataFrame:
    """Each row's min-max scaled value per axis beside the scaled population mean."""
    if len(axes) < 3:
        raise ValueError("a radar profile needs at least three axes")
    aggs = []
    for a in axes:
        aggs += [F.min(F.col(a).cast("double")).alias(f"lo|{a}"), F.max(F.col(a).cast("double")).alias(f"hi|{a}")]
    st = df.agg(*aggs).collect()[0]

    def scaled(a):
        lo, hi = st[f"lo|{a}"], st[f"hi|{a}"]
        x = F.col(a).cast("double")
        if lo is None or lo == hi:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(lo)) / F.lit(hi - lo)

    means = df.agg(*[F.avg(scaled(a)).alias(a) for a in axes]).collect()[0]
    entries = [F.struct(F.lit(a).alias("axis"), scaled(a).alias("scaled_value"),
                        F.lit(means[a]).cast("double").alias("population_mean")) for a in axes]
    return df.select(key, F.explode(F.array(*entries)).alias("s")).select(key, "s.*")


def missing_report(df: DataFrame, cols: Sequence[str], key: str = "SK_ID_CURR") -> DataFrame:
    """Which of ``cols`` are null per row, in column order."""
    names = F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in cols]))
    return df.select(key, names.alias("missing_features")).select(
        key, (F.size("missing_features") > 0).alias("has_missing"),
        F.size("missing_features").alias("n_missing"), "missing_features")


def filled_by_group(df: DataFrame, cols: Sequence[str], by: str) -> dict[object, list[int]]:
    """Per value of ``by`` its rows, followed by the filled rows of each column, counted in one pass."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), *[F.expr(f"count(`{c}`)").alias(f"c{i}") for i, c in enumerate(cols)])
    return {row[0]: list(row[1:]) for row in counts.collect()}


def fill_rates(df: DataFrame, cols: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Filled rows, all rows and fill rate per column; kept when the rate is
    at least ``threshold``.  An infinite value counts as filled.

    One aggregation counts every column; its single result row (one count
    per column) becomes the per-column table.
    """
    aggs = [F.expr(f"count(`{c}`)").alias(f"c{i}") for i, c in enumerate(cols)]
    row = df.agg(F.count(F.lit(1)).alias("n"), *aggs).collect()[0]
    n = row["n"]
    rows = [(c, row[f"c{i}"], n, (row[f"c{i}"] / n) if n else None,
             bool(n) and row[f"c{i}"] / n >= threshold) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, filled bigint, rows bigint, fill_rate double, kept boolean")
