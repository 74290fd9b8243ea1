"""Applicant population profiles, selection statistics and sampling over a
folder of raw extracts; each job takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import profile as pf
from riskfold.operators.aggregate import numeric_columns, string_columns
from riskfold.operators.ranks import distribution_distances
from riskfold.operators.sample import stratified_sample as _stratified
from riskfold.operators.scale import fit_standard, standard_columns
from riskfold.plans.features import KEY, applicants
from riskfold.session import new_run_dir
from riskfold.sources.tables import declared_columns, read_table

TARGET = "TARGET"

# Default axes of the radar profile.
RADAR_AXES = ["CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
              "REGION_POPULATION_RELATIVE", "DAYS_BIRTH", "DAYS_EMPLOYED"]


def _train(spark, base_dir):
    return read_table(spark, base_dir, "application_train")


def feature_columns(df: DataFrame) -> list[str]:
    """Numeric applicant columns, excluding the key and the label."""
    return numeric_columns(df, exclude=[KEY, TARGET])


def binary_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-null values of every applicant column and whether there are exactly two."""
    df = _train(spark, base_dir)
    cols = [c for c in df.columns if c not in (KEY, TARGET)]
    return pf.distinct_counts(df, cols)


def _split_binary(df):
    cols = feature_columns(df)
    binary = set(pf.binary_columns(df, cols))
    return [c for c in cols if c in binary], [c for c in cols if c not in binary]


def class_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each value within each label class, for the binary numeric applicant columns (nulls
    as 0)."""
    df = _train(spark, base_dir)
    binary, _ = _split_binary(df)
    return pf.class_frequencies(df, binary, TARGET)


def class_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles and box-plot whiskers per label class, for the non-binary numeric applicant
    columns."""
    df = _train(spark, base_dir)
    _, other = _split_binary(df)
    return pf.class_box_stats(df, other, TARGET)


def approx_class_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate per-class quartiles of the non-binary numeric applicant columns, for populations
    too large to sort."""
    df = _train(spark, base_dir)
    _, other = _split_binary(df)
    return pf.approx_class_box_stats(df, other, TARGET)


def class_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null count and mean of every numeric applicant column within each label class."""
    df = _train(spark, base_dir)
    return pf.class_means(df, feature_columns(df), TARGET)


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled applicants per class and the weight that balances the minority class."""
    return pf.class_weights(_train(spark, base_dir), TARGET)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and rank of every level of every string applicant column."""
    df = _train(spark, base_dir)
    return pf.value_counts(df, string_columns(df))


def histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of every numeric applicant column in 30 equal-width bins between its finite minimum
    and maximum."""
    df = _train(spark, base_dir)
    return pf.histogram(df, feature_columns(df))


def bivariate_profile(spark: SparkSession, base_dir: str, x: str = "AMT_CREDIT",
                      y: str = "AMT_ANNUITY", colour: str = TARGET) -> DataFrame:
    """Two applicant columns binned on a 30 x 30 grid with the count and mean of a third per cell.
    """
    return pf.bivariate_profile(_train(spark, base_dir), x, y, colour)


def radar_profile(spark: SparkSession, base_dir: str, axes=None) -> DataFrame:
    """Each labelled applicant's min-max scaled values on the chosen axes beside the scaled
    population mean."""
    return pf.radar_profile(_train(spark, base_dir), axes or RADAR_AXES, KEY)


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant of both tables: whether any application field is missing and which, in column
    order."""
    test = read_table(spark, base_dir, "application_test")
    apps = applicants(_train(spark, base_dir), test)
    return pf.missing_report(apps, [c for c in test.columns], KEY)


def fill_rate_narrowed(df: DataFrame, rates: DataFrame, keep=(KEY, TARGET)) -> DataFrame:
    """The table cut to the key, the label and the columns marked kept in ``rates``."""
    kept = {r["column_name"] for r in rates.where("kept").collect()}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in keep or c in kept])


def fill_rate_select(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Fill rate of every applicant column; the table narrowed to the key, the
    label and the columns filled at least ``threshold`` is stored."""
    df = _train(spark, base_dir)
    run = new_run_dir(spark, "fill_rate_select")
    pf.fill_rates(df, [c for c in df.columns if c not in (KEY, TARGET)], threshold).write.parquet(run + "/rates")
    rates = spark.read.parquet(run + "/rates")
    fill_rate_narrowed(df, rates).write.parquet(run + "/narrowed")
    return rates


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """z-scores per applicant and feature; the fitted means and deviations are saved."""
    df = _train(spark, base_dir)
    cols = feature_columns(df)
    stats = fit_standard(df, cols)
    stats.write.parquet(new_run_dir(spark, "standardize_features") + "/scaler")
    z = standard_columns(stats)
    entries = [F.struct(F.lit(c).alias("feature"), z[c].alias("z")) for c in cols]
    return df.select(KEY, F.explode(F.array(*entries)).alias("s")).select(KEY, "s.feature", "s.z")


def applicant_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per applicant column: missing shares of known and new applicants and the distance between their values."""
    new = read_table(spark, base_dir, "application_test")
    path = new_run_dir(spark, "applicant_drift") + "/counts"
    return distribution_distances(_train(spark, base_dir), new, [c for c in new.columns if c != KEY], path)


def stratified_sample(spark: SparkSession, base_dir: str, fraction: float = 0.1,
                      seed: int = 42) -> DataFrame:
    """A seeded sample of the labelled applicants with exact, proportion-keeping class sizes."""
    return _stratified(_train(spark, base_dir), KEY, TARGET, fraction, seed)


def lookup_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applicant ids named in scoring requests, resolved to the table that knows them."""
    req = read_table(spark, base_dir, "scoring_requests")
    ids = req.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    known = (_train(spark, base_dir).select(KEY, F.lit("train").alias("found_in"))
             .unionByName(read_table(spark, base_dir, "application_test").select(KEY, F.lit("test").alias("found_in"))))
    return ids.join(known, KEY, "left")


# ------------------------------------------------------- reference SQL
# The same results stated in plain SQL (DuckDB dialect, tables as views
# under their own names), used to test the jobs above.

def _numeric_application_columns() -> list[str]:
    return [c for c, t in declared_columns("application_train")
            if t in ("BIGINT", "DOUBLE") and c not in (KEY, TARGET)]


def _string_application_columns() -> list[str]:
    return [c for c, t in declared_columns("application_train") if t == "STRING"]


CLASS_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, TARGET, count({c})::BIGINT AS n_values, avg({c}) AS mean "
    f"FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET"
    for c in _numeric_application_columns())

CLASS_WEIGHTS_SQL = """
SELECT TARGET, count(*)::BIGINT AS rows,
       CASE WHEN TARGET = 1 THEN (SELECT count(*) FROM application_train WHERE TARGET = 0) / count(*)
            ELSE 1.0 END AS weight
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""

VALUE_COUNTS_SQL = "SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, level)::INT AS rank FROM (" + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS level, count(*)::BIGINT AS count FROM application_train "
        f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in _string_application_columns()) + ")"

FILL_RATE_SELECT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS filled, count(*)::BIGINT AS rows, "
    f"count({c}) / count(*) AS fill_rate, count({c}) / count(*) >= 0.8 AS kept FROM application_train"
    for c, _ in declared_columns("application_train") if c not in (KEY, TARGET))

HISTOGRAM_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH r AS (SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo,
                    CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi
             FROM application_train WHERE isfinite({c}::DOUBLE)),
  b AS (SELECT least(floor(({c} - r.lo) / ((r.hi - r.lo) / 30)), 29)::INT AS bin, count(*) AS n
        FROM application_train, r WHERE isfinite({c}::DOUBLE) GROUP BY 1)
  SELECT '{c}' AS column_name, g.bin::INT AS bin, r.lo + g.bin * ((r.hi - r.lo) / 30) AS lower,
         r.lo + (g.bin + 1) * ((r.hi - r.lo) / 30) AS upper, coalesce(b.n, 0)::BIGINT AS count
  FROM r, (SELECT range AS bin FROM range(30)) g LEFT JOIN b ON b.bin = g.bin
  WHERE r.lo IS NOT NULL)""" for c in _numeric_application_columns())

LOOKUP_APPLICANTS_SQL = """
SELECT r.SK_ID_CURR,
       CASE WHEN r.SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_train) THEN 'train'
            WHEN r.SK_ID_CURR IN (SELECT SK_ID_CURR FROM application_test) THEN 'test' END AS found_in
FROM (SELECT DISTINCT SK_ID_CURR FROM scoring_requests WHERE SK_ID_CURR IS NOT NULL) r
"""

BINARY_FEATURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS distinct_values, "
    f"count(DISTINCT {c}) = 2 AS is_binary FROM application_train"
    for c, _ in declared_columns("application_train") if c not in (KEY, TARGET))

CLASS_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, TARGET, coalesce({c}, 0)::DOUBLE AS value, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY TARGET) AS share "
    f"FROM application_train WHERE TARGET IS NOT NULL "
    f"AND (SELECT count(DISTINCT {c}) FROM application_train) = 2 GROUP BY TARGET, coalesce({c}, 0)"
    for c in _numeric_application_columns())

RADAR_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT t.SK_ID_CURR, '{a}' AS axis,
       CASE WHEN r.lo = r.hi THEN CASE WHEN t.{a} IS NOT NULL THEN 0.0 END
            ELSE (t.{a} - r.lo) / (r.hi - r.lo) END AS scaled_value,
       (SELECT avg(CASE WHEN r2.lo = r2.hi THEN 0.0 ELSE (u.{a} - r2.lo) / (r2.hi - r2.lo) END)
        FROM application_train u,
             (SELECT min({a})::DOUBLE AS lo, max({a})::DOUBLE AS hi FROM application_train) r2
        WHERE u.{a} IS NOT NULL) AS population_mean
FROM application_train t,
     (SELECT min({a})::DOUBLE AS lo, max({a})::DOUBLE AS hi FROM application_train) r""" for a in RADAR_AXES)

STANDARDIZE_FEATURES_SQL = " UNION ALL ".join(f"""
SELECT SK_ID_CURR, '{c}' AS feature,
       CASE WHEN s.sd = 0 THEN 0.0 ELSE (z.v - s.m) / s.sd END AS z
FROM (SELECT SK_ID_CURR, CASE WHEN {c} IS NULL OR isinf({c}::DOUBLE) THEN 0.0 ELSE {c}::DOUBLE END AS v
      FROM application_train) z,
     (SELECT avg(v) AS m, stddev_pop(v) AS sd
      FROM (SELECT CASE WHEN {c} IS NULL OR isinf({c}::DOUBLE) THEN 0.0 ELSE {c}::DOUBLE END AS v
            FROM application_train)) s""" for c in _numeric_application_columns())

BIVARIATE_PROFILE_SQL = """
WITH r AS (
  SELECT CASE WHEN min(AMT_CREDIT) = max(AMT_CREDIT) THEN min(AMT_CREDIT) - 0.5 ELSE min(AMT_CREDIT) END AS xlo,
         CASE WHEN min(AMT_CREDIT) = max(AMT_CREDIT) THEN max(AMT_CREDIT) + 0.5 ELSE max(AMT_CREDIT) END AS xhi
  FROM application_train WHERE isfinite(AMT_CREDIT)),
s AS (
  SELECT CASE WHEN min(AMT_ANNUITY) = max(AMT_ANNUITY) THEN min(AMT_ANNUITY) - 0.5 ELSE min(AMT_ANNUITY) END AS ylo,
         CASE WHEN min(AMT_ANNUITY) = max(AMT_ANNUITY) THEN max(AMT_ANNUITY) + 0.5 ELSE max(AMT_ANNUITY) END AS yhi
  FROM application_train WHERE isfinite(AMT_ANNUITY))
SELECT least(floor((AMT_CREDIT - xlo) / ((xhi - xlo) / 30)), 29)::INT AS x_bin,
       least(floor((AMT_ANNUITY - ylo) / ((yhi - ylo) / 30)), 29)::INT AS y_bin,
       count(*)::BIGINT AS rows, avg(TARGET::DOUBLE) AS mean_colour
FROM application_train, r, s
WHERE isfinite(AMT_CREDIT) AND isfinite(AMT_ANNUITY)
GROUP BY 1, 2
"""

CLASS_BOX_STATS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH v AS (SELECT TARGET, {c}::DOUBLE AS x FROM application_train WHERE TARGET IS NOT NULL AND {c} IS NOT NULL),
  q AS (SELECT TARGET, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3 FROM v GROUP BY TARGET)
  SELECT '{c}' AS feature, q.TARGET, q.n, q.q1, q.median, q.q3,
         least(q.q1, min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1))) AS lower_whisker,
         greatest(q.q3, max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1))) AS upper_whisker
  FROM q JOIN v USING (TARGET)
  WHERE (SELECT count(DISTINCT {c}) FROM application_train) <> 2
  GROUP BY q.TARGET, q.n, q.q1, q.median, q.q3)""" for c in _numeric_application_columns())


def _drift_sql(column: str, kind: str) -> str:
    """Shares of nulls and the distance between known and new values of one column."""
    share = "count(*) FILTER ({0}) / nullif((SELECT count({1}) FROM {2}), 0)"
    if kind == "STRING":
        known, new = (share.format(f"side = {i}", column, t) for i, t in enumerate(("application_train", "application_test")))
        distance = f"SELECT sum(d) / 2 FROM (SELECT abs({known} - {new}) AS d FROM v GROUP BY x)"
    else:
        known, new = (f"(SELECT count(*) FROM v WHERE side = {i} AND v.x <= u.x) / nullif((SELECT count({column}) FROM {t}), 0)"
                      for i, t in enumerate(("application_train", "application_test")))
        distance = f"SELECT max(abs({known} - {new})) FROM (SELECT DISTINCT x FROM v) u"
    return f"""
SELECT * FROM (
  WITH v AS (SELECT 0 AS side, {column} AS x FROM application_train WHERE {column} IS NOT NULL
             UNION ALL SELECT 1, {column} FROM application_test WHERE {column} IS NOT NULL)
  SELECT '{column}' AS column_name, (SELECT 1 - count({column}) / count(*) FROM application_train) AS known_missing,
         (SELECT 1 - count({column}) / count(*) FROM application_test) AS new_missing, ({distance}) AS distance)"""


APPLICANT_DRIFT_SQL = " UNION ALL ".join(_drift_sql(c, t) for c, t in declared_columns("application_test") if c != KEY)
