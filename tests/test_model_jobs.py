"""The model jobs end to end: what they select, store and apply."""

import math
import random

import pytest
from pyspark.sql import functions as F
from riskfold.plans import feature_jobs
from riskfold.sources.tables import read_table


def made_up_applicants(spark):
    """Applicants made up for the tests, the last 30 without a label."""
    rnd = random.Random(4)
    rows = [(i, int(rnd.random() < 0.3) if i < 300 else None, rnd.gauss(0, 1), None if i % 9 == 0 else float("inf") if i == 5 else rnd.random()) for i in range(330)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET long, a double, b double")


def test_capped_build_uses_the_first_rows_of_each_input(spark, sf001):
    capped = feature_jobs.row_cap(spark, sf001, n=20)
    first = [r[0] for r in read_table(spark, sf001, "application_train").select("SK_ID_CURR").orderBy("SK_ID_CURR").limit(20).collect()]
    assert sorted(r[0] for r in capped.select("SK_ID_CURR").collect()) == first
