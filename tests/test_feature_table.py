"""The wide feature table agrees with the per-history jobs it is built from."""

import math
import re

import pandas as pd
import pytest

from riskfold.plans import feature_jobs
from riskfold.functions.expressions import sanitize_name
from riskfold.plans.features import applicants
from riskfold.sources.tables import read_table


@pytest.fixture(scope="module")
def wide(spark, odd):
    return feature_jobs.build_feature_table(spark, odd).toPandas().set_index("SK_ID_CURR")


def test_one_row_per_applicant_and_null_counts_without_history(spark, odd, wide):
    cov = feature_jobs.history_coverage(spark, odd).toPandas().set_index("SK_ID_CURR")
    assert wide.index.is_unique and len(wide) == len(cov)
    for col, name in (("POS_COUNT", "pos_rows"), ("INSTAL_COUNT", "instal_rows"), ("CC_COUNT", "card_rows")):
        got = wide[col]
        want = cov[name]
        assert ((got.isna() & want.isna()) | (got == want)).all()


def test_wide_statistics_equal_long_jobs(spark, odd, wide):
    for job in (feature_jobs.bureau_features, feature_jobs.previous_features, feature_jobs.card_features):
        long = job(spark, odd).toPandas()
        long = long[long.SK_ID_CURR.isin(wide.index)]
        for r in long.sample(min(len(long), 400), random_state=0).itertuples():
            got = wide.loc[r.SK_ID_CURR, r.feature]
            if r.value is None or (isinstance(r.value, float) and math.isnan(r.value)):
                assert pd.isna(got), (r.feature, got)
            else:
                assert math.isclose(float(got), r.value, rel_tol=1e-9, abs_tol=1e-12), (r.feature, got, r.value)


def test_wide_shares_equal_long_shares(spark, odd, wide):
    vocab = feature_jobs.one_hot_vocabulary(spark, odd).toPandas()
    shares = feature_jobs.history_category_shares(spark, odd).toPandas()
    source_table = {"bureau": "bureau", "previous_application": "previous_application", "pos_cash_balance": "pos_cash_balance"}
    prefixes = {"bureau": "BURO_", "previous_application": "PREV_", "pos_cash_balance": "POS_"}
    keyed = {(r.source, r.SK_ID_CURR, r.column_name, r.level): r.share for r in shares.itertuples()}
    applicants_with_rows = {(r.source, r.SK_ID_CURR) for r in shares.itertuples()}
    checked = 0
    for v in vocab[vocab.table_name.isin(list(source_table))].itertuples():
        level = None if v.level is None or (isinstance(v.level, float) and math.isnan(v.level)) else v.level
        col = f"{prefixes[v.table_name]}{v.clean_name}_MEAN"
        for (src, key) in list(applicants_with_rows)[:50]:
            if src != v.table_name or key not in wide.index:
                continue
            want = keyed.get((src, key, v.column_name, level), 0.0)
            assert math.isclose(float(wide.loc[key, col]), want, abs_tol=1e-12), (col, key)
            checked += 1
    assert checked > 0
    assert sanitize_name("NAME_CONTRACT_TYPE_Cash loans") == "NAME_CONTRACT_TYPE_Cashloans"


def test_joins_carry_packed_columns(spark, odd, tmp_path, capsys):
    train = read_table(spark, odd, "application_train")
    tables = {n: read_table(spark, odd, n) for n in feature_jobs.HISTORY_TABLES}
    feature_jobs.fit_one_hot_vocabulary(spark, {"application_train": train, **{n: tables[n] for n in feature_jobs.VOCABULARY_TABLES[1:]}}).write.parquet(f"{tmp_path}/vocabulary")
    codes = feature_jobs.fit_flag_codes(train, ["FLAG_OWN_CAR", "FLAG_OWN_REALTY"], "SK_ID_CURR")
    apps = applicants(train, read_table(spark, odd, "application_test"))
    feature_jobs.assemble_feature_table(spark, apps, tables, spark.read.parquet(f"{tmp_path}/vocabulary"), codes).explain("formatted")
    joined = re.findall(r"(?:Sort|BroadcastExchange) *\nInput \[(\d+)\]: \[SK_ID_CURR", capsys.readouterr().out)
    assert len(joined) >= 5 and max(map(int, joined)) <= 7
