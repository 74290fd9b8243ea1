"""Hand-worked cases for the numeric and encoding rules of the feature recipes."""

import math

import pytest
from pyspark.sql import functions as F

from riskfold.functions.expressions import guarded_divide, positive_part
from riskfold.operators.aggregate import stat_expr
from riskfold.operators.profile import fill_rates, histogram
from riskfold.plans import features as fx

INF = float("inf")


def test_division_keeps_signed_infinity(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(guarded_divide("a", "b")).collect()]
    assert got == [INF, -INF, None, None, 1.5]


def test_group_with_infinity(spark):
    df = spark.createDataFrame([(1, 1.0), (1, INF)], "k int, x double")
    row = df.groupBy("k").agg(*[stat_expr(df, "x", s).alias(s) for s in ("MAX", "MEAN", "SUM", "VAR")]).first()
    assert (row.MAX, row.MEAN, row.SUM, row.VAR) == (INF, INF, INF, None)


def test_infinities_of_both_signs_are_undefined(spark):
    df = spark.createDataFrame([(1, -INF), (1, INF)], "k int, x double")
    row = df.groupBy("k").agg(*[stat_expr(df, "x", s).alias(s) for s in ("MIN", "MEAN", "SUM", "VAR")]).first()
    assert (row.MIN, row.MEAN, row.SUM, row.VAR) == (-INF, None, None, None)


def test_days_late_and_early(spark):
    df = spark.createDataFrame([(-10.0, -7.0), (-10.0, -12.0), (-10.0, None)], "due double, paid double")
    late = F.col("paid") - F.col("due")
    got = [(r[0], r[1]) for r in df.select(positive_part(late), positive_part(-late)).collect()]
    assert got == [(3.0, 0.0), (0.0, 2.0), (0.0, 0.0)]


def test_all_missing_group(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "k int, x double")
    row = df.groupBy("k").agg(stat_expr(df, "x", "SUM").alias("s"), stat_expr(df, "x", "MEAN").alias("m"),
                              stat_expr(df, "x", "SIZE").alias("n"), stat_expr(df, "x", "NUNIQUE").alias("u")).first()
    assert (row.s, row.m, row.n, row.u) == (0.0, None, 2, 0)


def test_empty_segment_sum_is_null_but_null_debt_sums_to_zero(spark):
    rows = [(1, 10, "Closed", 5.0), (2, 20, "Active", None)]
    bureau = spark.createDataFrame(rows, "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, AMT_CREDIT_SUM_DEBT double")
    for c in ["DAYS_CREDIT", "DAYS_CREDIT_ENDDATE", "DAYS_CREDIT_UPDATE", "CREDIT_DAY_OVERDUE", "AMT_CREDIT_MAX_OVERDUE",
              "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM_LIMIT", "AMT_ANNUITY", "CNT_CREDIT_PROLONG"]:
        bureau = bureau.withColumn(c, F.lit(1.0))
    bb = spark.createDataFrame([(10, -1, "C")], "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    out = {r.SK_ID_CURR: r for r in fx.bureau_features_wide(bureau, bb).collect()}
    assert out[1]["ACTIVE_AMT_CREDIT_SUM_DEBT_SUM"] is None
    assert out[2]["ACTIVE_AMT_CREDIT_SUM_DEBT_SUM"] == 0.0
    assert out[2]["BURO_MONTHS_BALANCE_SIZE_SUM"] == 0
    assert out[1]["BURO_MONTHS_BALANCE_SIZE_SUM"] == 1


def test_fill_rate_counts_infinity_as_filled(spark):
    df = spark.createDataFrame([(1.0,), (INF,), (2.0,), (3.0,), (None,)], "x double")
    row = fill_rates(df, ["x"], 0.8).first()
    assert (row.filled, row.rows, row.fill_rate, row.kept) == (4, 5, 0.8, True)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (30.0,)], "x double")
    counts = {r.bin: r["count"] for r in histogram(df, ["x"]).collect()}
    assert len(counts) == 30 and counts[0] == 1 and counts[29] == 1 and sum(counts.values()) == 2
    const = {r.bin: (r.lower, r.upper, r["count"]) for r in histogram(spark.createDataFrame([(7.0,)], "x double"), ["x"]).collect()}
    assert math.isclose(const[0][0], 6.5) and math.isclose(const[29][1], 7.5)


def test_two_level_status_share_is_a_mean_of_means(spark):
    bureau = spark.createDataFrame([(1, 10), (1, 11)], "SK_ID_CURR long, SK_ID_BUREAU long")
    bb = spark.createDataFrame([(10, 0, "A"), (10, -1, "A"), (10, -2, "A"), (11, 0, "B")],
                               "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    got = {r.level: r.share for r in fx.bureau_balance_status_shares(bureau, bb).collect()}
    assert got == {"A": 0.5, "B": 0.5}
