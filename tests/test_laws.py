"""Laws the jobs' results obey on the sample tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskfold.plans import feature_jobs, profile_jobs


def test_shares_sum_to_one(spark, odd):
    shares = feature_jobs.history_category_shares(spark, odd)
    sums = shares.groupBy("source", "SK_ID_CURR", "column_name").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    status = feature_jobs.bureau_balance_status_shares(spark, odd)
    assert status.groupBy("SK_ID_CURR").agg(F.sum("share").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    freq = profile_jobs.class_frequencies(spark, odd)
    assert freq.groupBy("feature", "TARGET").agg(F.sum("share").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_counts_add_up(spark, odd):
    train = pd.read_parquet(f"{odd}/application_train.parquet")
    hist = profile_jobs.histogram(spark, odd).toPandas()
    for col, part in hist.groupby("column_name"):
        assert len(part) == 30
        assert part["count"].sum() == np.isfinite(train[col].astype(float)).sum()
    vc = profile_jobs.value_counts(spark, odd).toPandas()
    for col, part in vc.groupby("column_name"):
        assert part["count"].sum() == train[col].notna().sum()
    coverage = feature_jobs.history_coverage(spark, odd)
    assert coverage.count() == coverage.select("SK_ID_CURR").distinct().count()
    for c in ("bureau_rows", "previous_rows", "pos_rows", "instal_rows", "card_rows"):
        assert coverage.where(F.col(c) == 0).count() == 0


def test_deltas_are_never_both_positive(spark, odd):
    d = feature_jobs.installment_payment_deltas(spark, odd)
    assert d.where(F.col("DPD").isNull() | F.col("DBD").isNull()).count() == 0
    assert d.where((F.col("DPD") > 0) & (F.col("DBD") > 0)).count() == 0
    assert d.count() == spark.read.parquet(f"{odd}/installments_payments.parquet").count()
