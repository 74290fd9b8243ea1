"""Feature jobs over a folder of raw extracts: each takes ``(spark, base_dir)``
and returns the job's result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators.aggregate import to_long
from riskfold.operators.encode import fit_flag_codes, fit_vocabulary, vocabulary_levels
from riskfold.plans import features as fx
from riskfold.session import new_run_dir
from riskfold.sources import delimited
from riskfold.sources.delimited import read_delimited, write_delimited
from riskfold.sources.tables import declared_columns
from riskfold.sources.tables import load_raw_tables as _load_raw
from riskfold.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def flag_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of the car and realty flags by first appearance over both
    applicant tables in ascending id order."""
    apps = fx.applicants(_t(spark, base_dir, "application_train"), _t(spark, base_dir, "application_test"))
    return fit_flag_codes(apps, fx.FLAG_COLUMNS, fx.KEY)


def application_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant of both tables: flag codes, employment days with the "not employed" sentinel
    cleared, and five affordability ratios.  The flag codes are stored, for use on later applicants, and
    applied as read back."""
    apps = fx.applicants(_t(spark, base_dir, "application_train"), _t(spark, base_dir, "application_test"))
    codes = new_run_dir(spark, "application_features") + "/flag_codes"
    fit_flag_codes(apps, fx.FLAG_COLUMNS, fx.KEY).write.parquet(codes)
    return fx.application_features(apps, spark.read.parquet(codes))


def installment_payment_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payment row: paid share, unpaid amount, and days paid late or early (0 when not positive
    or unknown)."""
    d = fx.installment_payment_deltas(_t(spark, base_dir, "installments_payments"))
    return d.select("SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER",
                    "PAYMENT_PERC", "PAYMENT_DIFF", "DPD", "DBD")


def installment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: lateness, shortfall and paid-share statistics over instalment payments,
    distinct schedule versions and the row count."""
    return fx.installment_features(_t(spark, base_dir, "installments_payments"))


def pos_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: largest and mean months, overdue days and row counts of point-of-sale and
    cash loan snapshots."""
    return fx.pos_features(_t(spark, base_dir, "pos_cash_balance"))


def bureau_balance_per_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per external loan: earliest and latest reported month and the number of monthly status rows.
    """
    return fx.bureau_balance_per_loan(_t(spark, base_dir, "bureau_balance"))


def bureau_balance_status_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant and status level: the unweighted mean over their external loans of each loan's
    share of months in that status."""
    return fx.bureau_balance_status_shares(_t(spark, base_dir, "bureau"), _t(spark, base_dir, "bureau_balance"))


def bureau_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: 27 statistics of external loans for all, active and closed loans, one row per
    statistic."""
    wide = fx.bureau_features_wide(_t(spark, base_dir, "bureau"), _t(spark, base_dir, "bureau_balance"))
    return to_long(wide, [fx.KEY], fx.bureau_feature_names())


def previous_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: 30 statistics of earlier applications for all, approved and refused ones, one
    row per statistic."""
    wide = fx.previous_features_wide(_t(spark, base_dir, "previous_application"))
    return to_long(wide, [fx.KEY], fx.previous_feature_names())


def card_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: five statistics of every numeric card statement column and the statement
    count, one row per statistic."""
    cards = _t(spark, base_dir, "credit_card_balance")
    return to_long(fx.card_features_wide(cards), [fx.KEY], fx.card_feature_names(cards))


def card_status_indicator_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant and card contract status level: the five statistics of the 0/1 status
    indicator."""
    return fx.card_status_indicator_stats(_t(spark, base_dir, "credit_card_balance"))


def history_category_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: the share of their bureau, previous-application and POS rows in each category
    level."""
    parts = [fx.category_shares_long(_t(spark, base_dir, name), name, prefix)
             for name, prefix in fx.HISTORY_SHARE_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant: rows in each history table, null when none, as the feature table's left joins
    see them."""
    apps = fx.applicants(_t(spark, base_dir, "application_train"), _t(spark, base_dir, "application_test"))
    histories = {
        "bureau_rows": _t(spark, base_dir, "bureau"),
        "previous_rows": _t(spark, base_dir, "previous_application"),
        "pos_rows": _t(spark, base_dir, "pos_cash_balance"),
        "instal_rows": _t(spark, base_dir, "installments_payments"),
        "card_rows": _t(spark, base_dir, "credit_card_balance"),
    }
    return fx.history_coverage(apps, histories)


# ------------------------------------------------------ fitted encodings

VOCABULARY_TABLES = ["application_train", "bureau", "bureau_balance", "previous_application",
                     "pos_cash_balance", "credit_card_balance"]

# String columns that are not one-hot encoded: gender is dropped, flags are coded.
NOT_ONE_HOT = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]


def factorize_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the flag code mapping and save it as a table."""
    out = new_run_dir(spark, "factorize_flags") + "/flag_codes"
    flag_codes(spark, base_dir).write.parquet(out)
    return spark.read.parquet(out)


def fit_one_hot_vocabulary(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Vocabulary of every one-hot encoded string column of the given tables."""
    return fit_vocabulary(spark, tables, exclude=NOT_ONE_HOT)


def one_hot_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the one-hot vocabulary of every string column and save it as a table."""
    vocab = fit_one_hot_vocabulary(spark, {n: _t(spark, base_dir, n) for n in VOCABULARY_TABLES})
    out = new_run_dir(spark, "one_hot_vocabulary") + "/vocabulary"
    vocab.write.parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------- the feature table

def assemble_feature_table(spark: SparkSession, apps: DataFrame, tables: dict[str, DataFrame],
                           vocab: DataFrame, codes: DataFrame) -> DataFrame:
    """One wide row per applicant: encoded application columns left-joined
    to the bureau, previous, POS, instalment and card summaries."""
    lv = {n: vocabulary_levels(vocab, n) for n in VOCABULARY_TABLES}
    app = fx.application_encoded(apps, codes, lv["application_train"])
    parts = [
        fx.bureau_features_wide(tables["bureau"], tables["bureau_balance"], lv["bureau"], lv["bureau_balance"]),
        fx.previous_features_wide(tables["previous_application"], lv["previous_application"]),
        fx.pos_features(tables["pos_cash_balance"], lv["pos_cash_balance"]),
        fx.installment_features(tables["installments_payments"]),
        fx.card_features_wide(tables["credit_card_balance"], lv["credit_card_balance"]),
    ]
    # The joins carry one packed column for each side, not hundreds.
    pack = lambda side, name: side.select(fx.KEY, F.struct(*[F.col(f"`{c}`") for c in side.columns if c != fx.KEY]).alias(name))
    names = [f"side{i}" for i in range(len(parts) + 1)]
    out = pack(app, names[0])
    for p, name in zip(parts, names[1:], strict=True):
        out = out.join(pack(p, name), fx.KEY, "left")
    return out.select(fx.KEY, *[f"{name}.*" for name in names])


def write_feature_table(spark: SparkSession, apps: DataFrame, tables: dict[str, DataFrame],
                        job: str, vocabulary_apps: DataFrame | None = None) -> DataFrame:
    """Fit encodings, build the feature table and store it with its encodings.

    Application levels are fitted on ``vocabulary_apps`` (the labelled
    applicant table) when given, so new applicants never add columns.
    """
    run = new_run_dir(spark, job)
    vocab_src = {"application_train": vocabulary_apps if vocabulary_apps is not None else apps}
    vocab_src.update({n: tables[n] for n in VOCABULARY_TABLES if n != "application_train"})
    fit_one_hot_vocabulary(spark, vocab_src).write.parquet(run + "/vocabulary")
    fit_flag_codes(apps, fx.FLAG_COLUMNS, fx.KEY).write.parquet(run + "/flag_codes")
    vocab = spark.read.parquet(run + "/vocabulary")
    codes = spark.read.parquet(run + "/flag_codes")
    assemble_feature_table(spark, apps, tables, vocab, codes).write.parquet(run + "/features")
    return spark.read.parquet(run + "/features")


HISTORY_TABLES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance",
                  "installments_payments", "credit_card_balance"]


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold applicants and their five credit histories into one stored wide table."""
    train = _t(spark, base_dir, "application_train")
    apps = fx.applicants(train, _t(spark, base_dir, "application_test"))
    tables = {n: _t(spark, base_dir, n) for n in HISTORY_TABLES}
    return write_feature_table(spark, apps, tables, "build_feature_table", train)


# Order that defines the "first" rows of each extract for a capped debug run.
CAP_ORDER = {
    "application_train": ["SK_ID_CURR"],
    "bureau": ["SK_ID_BUREAU", "SK_ID_CURR"],
    "bureau_balance": ["SK_ID_BUREAU", "MONTHS_BALANCE"],
    "previous_application": ["SK_ID_PREV", "SK_ID_CURR"],
    "pos_cash_balance": ["SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE"],
    "installments_payments": ["SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER"],
    "credit_card_balance": ["SK_ID_CURR", "SK_ID_PREV", "MONTHS_BALANCE"],
}


def first_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in a stated, total order (keys, then every column).

    Planned as a top-k: each task keeps its own first ``n`` before one merge.
    """
    rest = [c for c in df.columns if c not in order]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order + rest]).limit(n)


def row_cap(spark: SparkSession, base_dir: str, n: int = 10_000) -> DataFrame:
    """Debug run: build the feature table from the first ``n`` rows of each input."""
    run, capped = new_run_dir(spark, "row_cap_inputs"), {}
    for name, order in CAP_ORDER.items():  # stored, as both the vocabulary and the features read them
        first_rows(_t(spark, base_dir, name), order, n).write.parquet(f"{run}/{name}")
        capped[name] = spark.read.parquet(f"{run}/{name}")
    apps = capped.pop("application_train")
    return write_feature_table(spark, apps, capped, "row_cap")


def load_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store each raw extract as a typed table and count rows in and out."""
    return _load_raw(spark, base_dir, new_run_dir(spark, "load_raw_tables"))


def load_csv_extracts(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Store the comma-separated extracts ``<csv_dir>/<table>`` as typed tables and report their missing and malformed fields."""
    return delimited.load_csv_extracts(spark, csv_dir, new_run_dir(spark, "load_csv_extracts"))


# ------------------------------------------------------------- text export

APPLICATION_FEATURES_SCHEMA = (
    "SK_ID_CURR bigint, TARGET bigint, FLAG_OWN_CAR int, FLAG_OWN_REALTY int, DAYS_EMPLOYED bigint, "
    "DAYS_EMPLOYED_PERC double, INCOME_CREDIT_PERC double, INCOME_PER_PERSON double, "
    "ANNUITY_INCOME_PERC double, PAYMENT_RATE double"
)


def export_features_csv(spark: SparkSession, base_dir: str, sep: str = ";") -> DataFrame:
    """Write the applicant features as delimited text (header, id first) and read them back."""
    out = new_run_dir(spark, "export_features_csv") + "/application_features"
    write_delimited(application_features(spark, base_dir), out, sep)
    return read_delimited(spark, out, APPLICATION_FEATURES_SCHEMA, sep)


# ------------------------------------------------------- reference SQL
# The same results stated in plain SQL (DuckDB dialect, tables as views
# under their own names), used to test the jobs above.

INSTALLMENT_PAYMENT_DELTAS_SQL = """
SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER,
       CASE WHEN AMT_INSTALMENT = 0 THEN
            CASE WHEN AMT_PAYMENT > 0 THEN 'inf'::DOUBLE WHEN AMT_PAYMENT < 0 THEN '-inf'::DOUBLE END
            ELSE AMT_PAYMENT / AMT_INSTALMENT END AS PAYMENT_PERC,
       AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF,
       CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END::DOUBLE AS DPD,
       CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0 END::DOUBLE AS DBD
FROM installments_payments
"""

INSTALLMENT_FEATURES_SQL = """
WITH d AS (""" + INSTALLMENT_PAYMENT_DELTAS_SQL.replace(
    "SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER,",
    "SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION, AMT_INSTALMENT, AMT_PAYMENT, DAYS_ENTRY_PAYMENT,") + """),
s AS (
SELECT SK_ID_CURR,
       count(DISTINCT NUM_INSTALMENT_VERSION)::BIGINT AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
       max(DPD) AS INSTAL_DPD_MAX, avg(DPD) AS INSTAL_DPD_MEAN, coalesce(sum(DPD), 0) AS INSTAL_DPD_SUM,
       max(DBD) AS INSTAL_DBD_MAX, avg(DBD) AS INSTAL_DBD_MEAN, coalesce(sum(DBD), 0) AS INSTAL_DBD_SUM,
       max(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MAX, avg(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_MEAN,
       coalesce(sum(PAYMENT_PERC), 0) AS INSTAL_PAYMENT_PERC_SUM, var_samp(PAYMENT_PERC) AS INSTAL_PAYMENT_PERC_VAR,
       max(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MAX, avg(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_MEAN,
       coalesce(sum(PAYMENT_DIFF), 0) AS INSTAL_PAYMENT_DIFF_SUM, var_samp(PAYMENT_DIFF) AS INSTAL_PAYMENT_DIFF_VAR,
       max(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MAX, avg(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MEAN,
       coalesce(sum(AMT_INSTALMENT), 0) AS INSTAL_AMT_INSTALMENT_SUM,
       min(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MIN, max(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MAX,
       avg(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN, coalesce(sum(AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM,
       max(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MAX, avg(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
       coalesce(sum(DAYS_ENTRY_PAYMENT), 0) AS INSTAL_DAYS_ENTRY_PAYMENT_SUM,
       count(*)::BIGINT AS INSTAL_COUNT
FROM d GROUP BY SK_ID_CURR)
SELECT * REPLACE (
  CASE WHEN isnan(INSTAL_PAYMENT_PERC_MEAN) THEN NULL ELSE INSTAL_PAYMENT_PERC_MEAN END AS INSTAL_PAYMENT_PERC_MEAN,
  CASE WHEN isnan(INSTAL_PAYMENT_PERC_SUM) THEN NULL ELSE INSTAL_PAYMENT_PERC_SUM END AS INSTAL_PAYMENT_PERC_SUM,
  CASE WHEN isnan(INSTAL_PAYMENT_PERC_VAR) THEN NULL ELSE INSTAL_PAYMENT_PERC_VAR END AS INSTAL_PAYMENT_PERC_VAR)
FROM s
"""

POS_FEATURES_SQL = """
SELECT SK_ID_CURR,
       max(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MAX, avg(MONTHS_BALANCE) AS POS_MONTHS_BALANCE_MEAN,
       count(*)::BIGINT AS POS_MONTHS_BALANCE_SIZE,
       max(SK_DPD) AS POS_SK_DPD_MAX, avg(SK_DPD) AS POS_SK_DPD_MEAN,
       max(SK_DPD_DEF) AS POS_SK_DPD_DEF_MAX, avg(SK_DPD_DEF) AS POS_SK_DPD_DEF_MEAN,
       count(*)::BIGINT AS POS_COUNT
FROM pos_cash_balance GROUP BY SK_ID_CURR
"""

BUREAU_BALANCE_PER_LOAN_SQL = """
SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN, max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
       count(*)::BIGINT AS MONTHS_BALANCE_SIZE
FROM bureau_balance GROUP BY SK_ID_BUREAU
"""

BUREAU_BALANCE_STATUS_SHARES_SQL = """
WITH per_loan AS (
  SELECT SK_ID_BUREAU, STATUS AS level, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY SK_ID_BUREAU) AS s
  FROM bureau_balance GROUP BY SK_ID_BUREAU, STATUS),
loans AS (
  SELECT b.SK_ID_CURR, count(*) AS n FROM bureau b
  WHERE b.SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau_balance) GROUP BY b.SK_ID_CURR)
SELECT b.SK_ID_CURR, p.level, 'BURO_STATUS_' || coalesce(p.level, 'nan') || '_MEAN_MEAN' AS feature_name,
       sum(p.s) / any_value(l.n) AS share
FROM per_loan p JOIN bureau b USING (SK_ID_BUREAU) JOIN loans l ON l.SK_ID_CURR = b.SK_ID_CURR
GROUP BY b.SK_ID_CURR, p.level
"""

HISTORY_COVERAGE_SQL = """
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)
SELECT a.SK_ID_CURR,
       (SELECT count(*) FROM bureau t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS bureau_rows,
       (SELECT count(*) FROM previous_application t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS previous_rows,
       (SELECT count(*) FROM pos_cash_balance t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS pos_rows,
       (SELECT count(*) FROM installments_payments t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS instal_rows,
       (SELECT count(*) FROM credit_card_balance t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS card_rows
FROM apps a
"""
# Counts of zero are reported as null: "no rows" as the left joins see it.
HISTORY_COVERAGE_SQL = (
    "SELECT SK_ID_CURR, nullif(bureau_rows, 0) AS bureau_rows, nullif(previous_rows, 0) AS previous_rows, "
    "nullif(pos_rows, 0) AS pos_rows, nullif(instal_rows, 0) AS instal_rows, nullif(card_rows, 0) AS card_rows "
    "FROM (" + HISTORY_COVERAGE_SQL + ")"
)

APPLICATION_FEATURES_SQL = """
WITH apps AS (
  SELECT SK_ID_CURR, TARGET, FLAG_OWN_CAR, FLAG_OWN_REALTY, DAYS_EMPLOYED, DAYS_BIRTH, AMT_INCOME_TOTAL,
         AMT_CREDIT, CNT_FAM_MEMBERS, AMT_ANNUITY FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, NULL, FLAG_OWN_CAR, FLAG_OWN_REALTY, DAYS_EMPLOYED, DAYS_BIRTH, AMT_INCOME_TOTAL,
         AMT_CREDIT, CNT_FAM_MEMBERS, AMT_ANNUITY FROM application_test),
car AS (SELECT FLAG_OWN_CAR AS v, (row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1)::INT AS code
        FROM apps WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR),
realty AS (SELECT FLAG_OWN_REALTY AS v, (row_number() OVER (ORDER BY min(SK_ID_CURR)) - 1)::INT AS code
           FROM apps WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY),
c AS (SELECT a.*, nullif(DAYS_EMPLOYED, 365243) AS de FROM apps a)
SELECT SK_ID_CURR, TARGET::BIGINT AS TARGET,
       coalesce((SELECT code FROM car WHERE v = c.FLAG_OWN_CAR), -1) AS FLAG_OWN_CAR,
       coalesce((SELECT code FROM realty WHERE v = c.FLAG_OWN_REALTY), -1) AS FLAG_OWN_REALTY,
       de AS DAYS_EMPLOYED,
       CASE WHEN DAYS_BIRTH = 0 THEN CASE WHEN de > 0 THEN 'inf'::DOUBLE WHEN de < 0 THEN '-inf'::DOUBLE END
            ELSE de / DAYS_BIRTH END AS DAYS_EMPLOYED_PERC,
       CASE WHEN AMT_CREDIT = 0 THEN CASE WHEN AMT_INCOME_TOTAL > 0 THEN 'inf'::DOUBLE WHEN AMT_INCOME_TOTAL < 0 THEN '-inf'::DOUBLE END
            ELSE AMT_INCOME_TOTAL / AMT_CREDIT END AS INCOME_CREDIT_PERC,
       CASE WHEN CNT_FAM_MEMBERS = 0 THEN CASE WHEN AMT_INCOME_TOTAL > 0 THEN 'inf'::DOUBLE WHEN AMT_INCOME_TOTAL < 0 THEN '-inf'::DOUBLE END
            ELSE AMT_INCOME_TOTAL / CNT_FAM_MEMBERS END AS INCOME_PER_PERSON,
       CASE WHEN AMT_INCOME_TOTAL = 0 THEN CASE WHEN AMT_ANNUITY > 0 THEN 'inf'::DOUBLE WHEN AMT_ANNUITY < 0 THEN '-inf'::DOUBLE END
            ELSE AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_INCOME_PERC,
       CASE WHEN AMT_CREDIT = 0 THEN CASE WHEN AMT_ANNUITY > 0 THEN 'inf'::DOUBLE WHEN AMT_ANNUITY < 0 THEN '-inf'::DOUBLE END
            ELSE AMT_ANNUITY / AMT_CREDIT END AS PAYMENT_RATE
FROM c
"""

CARD_STATUS_INDICATOR_STATS_SQL = """
WITH levels AS (SELECT DISTINCT NAME_CONTRACT_STATUS AS level FROM credit_card_balance
                WHERE NAME_CONTRACT_STATUS IS NOT NULL UNION ALL SELECT NULL),
n AS (SELECT SK_ID_CURR, count(*) AS n FROM credit_card_balance GROUP BY SK_ID_CURR),
k AS (SELECT n.SK_ID_CURR, l.level, n.n,
             (SELECT count(*) FROM credit_card_balance c
              WHERE c.SK_ID_CURR = n.SK_ID_CURR AND c.NAME_CONTRACT_STATUS IS NOT DISTINCT FROM l.level) AS k
      FROM n, levels l)
SELECT SK_ID_CURR, level, 'CC_NAME_CONTRACT_STATUS_' || coalesce(level, 'nan') AS feature_name,
       (k = n)::INT AS "MIN", (k > 0)::INT AS "MAX", k / n AS "MEAN", k::BIGINT AS "SUM",
       CASE WHEN n > 1 THEN k * (n - k) / (n * (n - 1.0)) END AS "VAR"
FROM k
"""


def _duck_stat(col: str, stat: str, pred: str | None = None) -> str:
    """One statistic in DuckDB SQL with the job's rules for empty and undefined values."""
    flt = f" FILTER (WHERE {pred})" if pred else ""
    x = f"{col}::DOUBLE"
    e = {
        "MIN": f"min({x}){flt}",
        "MAX": f"max({x}){flt}",
        "MEAN": f"avg({x}){flt}",
        "SUM": f"coalesce(sum({x}){flt}, 0)",
        "VAR": f"var_samp({x}){flt}",
    }[stat]
    e = f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END"
    if pred:
        e = f"CASE WHEN count(*) FILTER (WHERE {pred}) > 0 THEN {e} END"
    return e


def _duck_segmented(spec, prefix: str, segments) -> list[str]:
    cols = [f"{_duck_stat(c, s)} AS {prefix}{c}_{s}" for c, ss in spec for s in ss]
    for seg_prefix, col, value in segments:
        cols += [f"{_duck_stat(c, s, f'{col} = ' + repr(value))} AS {seg_prefix}{c}_{s}"
                 for c, ss in spec for s in ss]
    return cols


BUREAU_FEATURES_SQL = f"""
WITH bb AS (SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN,
                   max(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX, count(*) AS MONTHS_BALANCE_SIZE
            FROM bureau_balance GROUP BY SK_ID_BUREAU),
loans AS (SELECT b.*, bb.MONTHS_BALANCE_MIN, bb.MONTHS_BALANCE_MAX, bb.MONTHS_BALANCE_SIZE
          FROM bureau b LEFT JOIN bb USING (SK_ID_BUREAU)),
w AS (SELECT SK_ID_CURR, {', '.join(_duck_segmented(fx.BUREAU_SPEC, 'BURO_', fx.BUREAU_SEGMENTS))}
      FROM loans GROUP BY SK_ID_CURR)
FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
"""

PREVIOUS_FEATURES_SQL = f"""
WITH p AS (SELECT *, CASE WHEN AMT_CREDIT = 0 THEN
                         CASE WHEN AMT_APPLICATION > 0 THEN 'inf'::DOUBLE WHEN AMT_APPLICATION < 0 THEN '-inf'::DOUBLE END
                         ELSE AMT_APPLICATION / AMT_CREDIT END AS APP_CREDIT_PERC
           FROM previous_application),
w AS (SELECT SK_ID_CURR, {', '.join(_duck_segmented(fx.PREVIOUS_SPEC, 'PREV_', fx.PREVIOUS_SEGMENTS))}
      FROM p GROUP BY SK_ID_CURR)
FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
"""

# Numeric statement columns of the card table, other than its two keys.
_CARD_NUMERIC = [c for c, t in declared_columns("credit_card_balance")
                 if t in ("BIGINT", "DOUBLE") and c not in fx.CARD_KEYS]

CARD_FEATURES_SQL = f"""
WITH w AS (SELECT SK_ID_CURR,
           {', '.join(f'{_duck_stat(c, s)} AS CC_{c}_{s}' for c in _CARD_NUMERIC for s in ('MIN', 'MAX', 'MEAN', 'SUM', 'VAR'))},
           count(*)::DOUBLE AS CC_COUNT
           FROM credit_card_balance GROUP BY SK_ID_CURR)
FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (SK_ID_CURR))))
"""

HISTORY_CATEGORY_SHARES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS source, SK_ID_CURR, '{c}' AS column_name, {c} AS level, "
    f"'{prefix}{c}_' || coalesce({c}, 'nan') || '_MEAN' AS feature_name, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY SK_ID_CURR) AS share "
    f"FROM {table} GROUP BY SK_ID_CURR, {c}"
    for table, prefix in fx.HISTORY_SHARE_SOURCES
    for c, t in declared_columns(table) if t == "STRING")

FACTORIZE_FLAGS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, v AS level, (row_number() OVER (ORDER BY first_id) - 1)::INT AS code
FROM (SELECT {c} AS v, min(SK_ID_CURR) AS first_id
      FROM (SELECT SK_ID_CURR, {c} FROM application_train UNION ALL SELECT SK_ID_CURR, {c} FROM application_test)
      WHERE {c} IS NOT NULL GROUP BY {c})
UNION ALL SELECT '{c}', NULL, -1""" for c in fx.FLAG_COLUMNS)

# The text round trip must give back exactly the applicant features.
EXPORT_FEATURES_CSV_SQL = APPLICATION_FEATURES_SQL

LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows_read, count(*)::BIGINT AS rows_written FROM {t}"
    for t in ("application_train", "application_test", "bureau", "bureau_balance", "previous_application",
              "pos_cash_balance", "installments_payments", "credit_card_balance"))
