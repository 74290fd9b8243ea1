"""Held-out default risk, and the audit of references between tables; all rows are made up for the tests."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskfold.operators.profile import fill_rates
from riskfold.plans import audit_jobs


def test_faults_of_history_rows(spark):
    known = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    loans = spark.createDataFrame([(10, 1), (20, 2), (90, 9)], "SK_ID_PREV long, SK_ID_CURR long")
    rows = spark.createDataFrame([(10, 1), (10, 2), (30, 1), (30, 7), (90, 9), (None, 1), (10, None)], "SK_ID_PREV long, SK_ID_CURR long")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in audit_jobs.linked_rows(rows, known, loans, "SK_ID_PREV").collect()}
    assert got == {(10, 1): (False, False, False), (10, 2): (False, True, False), (30, 1): (True, False, False), (30, 7): (True, False, True),
                   (90, 9): (False, False, True), (None, 1): (True, False, False), (10, None): (False, True, True)}
    without = audit_jobs.linked_rows(rows.select("SK_ID_PREV"), known, loans, "SK_ID_PREV")
    assert {r[0]: tuple(r)[1:] for r in without.where(F.col("SK_ID_PREV").isNotNull()).collect()} == {
        10: (False, False, False), 30: (True, False, False), 90: (False, False, True)}
