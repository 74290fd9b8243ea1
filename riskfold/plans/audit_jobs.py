"""Checks of the raw extracts before features are built; each job takes ``(spark, base_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans.feature_jobs import HISTORY_TABLES
from riskfold.plans.features import KEY
from riskfold.session import new_run_dir
from riskfold.sources.tables import read_table

#: What can be wrong with a history row's references.
FAULTS = ("unknown_loan", "other_applicant", "unknown_applicant")

#: Where a history's loans are listed, and the column that names them.
LOANS = {"bureau_balance": ("bureau", "SK_ID_BUREAU")} | {
    name: ("previous_application", "SK_ID_PREV") for name in ("pos_cash_balance", "installments_payments", "credit_card_balance")}


def linked_rows(rows: DataFrame, applicants: DataFrame, loans: DataFrame | None = None, loan_key: str | None = None) -> DataFrame:
    """All rows of a history with one boolean column for each fault.

    ``applicants`` has the known ids, each once; ``loans`` has each loan's id
    and applicant once.  Rows without an applicant column belong to the
    applicant of their loan, and only the loan can be at fault if it isn't
    known.
    """
    own, found = KEY in rows.columns, F.lit(True)
    applicant, other = F.col(KEY), F.lit(False)
    out = rows
    if loans is not None:
        out = out.join(loans.select(F.col(loan_key).alias("__loan"), F.col(KEY).alias("__owner")), F.col(loan_key) == F.col("__loan"), "left")
        found = F.col("__loan").isNotNull()
        applicant = F.col(KEY if own else "__owner")
        other = found & ~F.col(KEY).eqNullSafe(F.col("__owner")) if own else other
    out = out.withColumn("__applicant", applicant)
    out = out.join(applicants.select(F.col(KEY).alias("__known")), F.col("__applicant") == F.col("__known"), "left")
    stranger = F.col("__known").isNull() & (F.lit(own) | found)
    return out.select(*[rows[c] for c in rows.columns], (~found).alias("unknown_loan"), other.alias("other_applicant"), stranger.alias("unknown_applicant"))


def audit_history_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per history table, how many rows refer to a loan or applicant that isn't known, or to someone else's loan.

    Rows with a fault would be lost in training or credited to the wrong
    applicant.  Every table is stored in two parts, ``verdict=accepted`` and
    ``verdict=rejected``, with the faults of each row; repeated rows are kept
    and counted.
    """
    run = new_run_dir(spark, "audit_history_links")
    known = read_table(spark, base_dir, "application_train").select(KEY).union(read_table(spark, base_dir, "application_test").select(KEY)).distinct()
    rejected = reduce(lambda a, b: a | b, map(F.col, FAULTS))
    reports = []
    for name in HISTORY_TABLES:
        rows, loans, loan_key = read_table(spark, base_dir, name), None, None
        if name in LOANS:
            source, loan_key = LOANS[name]
            loans = read_table(spark, base_dir, source).groupBy(loan_key).agg(F.min(KEY).alias(KEY))
        linked_rows(rows, known, loans, loan_key).withColumn("verdict", F.when(rejected, "rejected").otherwise("accepted")).write.partitionBy(
            "verdict").parquet(f"{run}/{name}")
        stored = spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, "
                                   f"{', '.join(f'{f} boolean' for f in FAULTS)}, verdict string").parquet(f"{run}/{name}")
        # Equal rows have equal faults, so one grouping gives the repeats and all counts.
        different = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("times"))
        count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("times"))), F.lit(0)).cast("long")
        reports.append(different.agg(
            count(F.lit(True)).alias("rows"), F.coalesce(F.sum(F.col("times") - 1), F.lit(0)).cast("long").alias("repeats"),
            *[count(F.col(f)).alias(f) for f in FAULTS], count(F.col("verdict") == "rejected").alias("rejected")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def _history_sql(name: str) -> str:
    source, key = LOANS.get(name, (None, None))
    own = name != "bureau_balance"
    loan = f"LEFT JOIN (SELECT {key} AS loan, min({KEY}) AS owner FROM {source} GROUP BY ALL) l ON h.{key} = l.loan" if source else ""
    unknown = "l.loan IS NULL" if source else "false"
    other = f"l.loan IS NOT NULL AND l.owner IS DISTINCT FROM h.{KEY}" if source and own else "false"
    applicant = f"h.{KEY}" if own else "l.owner"
    stranger = f"NOT EXISTS (FROM known k WHERE k.id = {applicant})" + ("" if own else " AND l.loan IS NOT NULL")
    return f"""
SELECT '{name}' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeats,
       count(*) FILTER (a) AS unknown_loan, count(*) FILTER (b) AS other_applicant, count(*) FILTER (c) AS unknown_applicant,
       count(*) FILTER (a OR b OR c) AS rejected
FROM (SELECT {unknown} AS a, {other} AS b, {stranger} AS c FROM {name} h {loan})"""


AUDIT_HISTORY_LINKS_SQL = f"""
WITH known AS (SELECT {KEY} AS id FROM application_train UNION SELECT {KEY} FROM application_test)
{' UNION ALL '.join(map(_history_sql, HISTORY_TABLES))}"""
