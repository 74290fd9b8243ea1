"""Plan checks: feature recipes stay in the JVM and shuffle a bounded number of times."""


import pytest

from riskfold.plans import features as fx
from riskfold.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name,build,max_shuffles", [
    ("installments", lambda s, d: fx.installment_features(read_table(s, d, "installments_payments")), 2),
    ("pos", lambda s, d: fx.pos_features(read_table(s, d, "pos_cash_balance")), 1),
    ("previous", lambda s, d: fx.previous_features_wide(read_table(s, d, "previous_application")), 1),
    ("cards", lambda s, d: fx.card_features_wide(read_table(s, d, "credit_card_balance")), 1),
    ("bureau", lambda s, d: fx.bureau_features_wide(read_table(s, d, "bureau"), read_table(s, d, "bureau_balance")), 4),
])
def test_recipes_have_no_python_and_few_shuffles(spark, sf001, name, build, max_shuffles):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(build(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not any(n in text for n in PYTHON_NODES), text
    assert text.count("Exchange hashpartitioning") <= max_shuffles, text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = fx.pos_features(read_table(spark, sf001, "pos_cash_balance"))
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "CNT_INSTALMENT" not in scan and "SK_ID_PREV" not in scan


def test_category_shares_shuffle_no_column_names(spark):
    """Null applicants and levels count like others, and so do repeated rows."""
    rows = [(1, "a", None), (1, "a", "x"), (1, "b", "x"), (1, "b", "x"), (None, None, ""), (None, "a", "")]
    df = fx.category_shares_long(spark.createDataFrame(rows, "SK_ID_CURR long, KIND string, `ODD.NAME` string"), "loans", "L_")
    exchanges = [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("column_name" in line for line in exchanges)
    assert df.columns == ["source", "SK_ID_CURR", "column_name", "level", "feature_name", "share"]
    assert {tuple(r) for r in df.collect()} == {
        ("loans", 1, "KIND", "a", "L_KIND_a_MEAN", 0.5), ("loans", 1, "KIND", "b", "L_KIND_b_MEAN", 0.5),
        ("loans", 1, "ODD.NAME", None, "L_ODD.NAME_nan_MEAN", 0.25), ("loans", 1, "ODD.NAME", "x", "L_ODD.NAME_x_MEAN", 0.75),
        ("loans", None, "KIND", None, "L_KIND_nan_MEAN", 0.5), ("loans", None, "KIND", "a", "L_KIND_a_MEAN", 0.5),
        ("loans", None, "ODD.NAME", "", "L_ODD.NAME__MEAN", 1.0)}
