"""Typed loading, key checks and the delimited-text round trip."""

import pytest

from riskfold.plans import feature_jobs
from riskfold.sources.tables import read_table

INF = float("inf")


def test_missing_key_column_names_the_table(spark, tmp_path):
    path = str(tmp_path / "bureau.parquet")
    spark.createDataFrame([(1.0,)], "DAYS_CREDIT double").write.parquet(path)
    with pytest.raises(ValueError, match="bureau"):
        read_table(spark, str(tmp_path), "bureau")


def test_export_round_trip_on_sample(spark, sf001):
    back = feature_jobs.export_features_csv(spark, sf001)
    direct = feature_jobs.application_features(spark, sf001)
    assert back.count() == direct.count()
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_load_raw_tables_keeps_every_row(spark, odd):
    out = feature_jobs.load_raw_tables(spark, odd).collect()
    assert len(out) == 8 and all(r.rows_read == r.rows_written for r in out)


def test_request_bodies_validate(spark):
    from riskfold.operators.requests import SCORING_FIELDS, request_bodies, validate

    cols = ", ".join(f"{n} {k}" for n, k, _ in SCORING_FIELDS[:40])
    row = tuple([None] * 40)
    df = spark.createDataFrame([(7, *row)], "SK_ID_CURR long, " + cols)
    bodies = request_bodies(df).withColumnRenamed("SK_ID_CURR", "request_id")
    out = validate(bodies).first()
    assert out.valid and out.record.Taux_Paiement == 0.0 and out.record.Revenu_Par_Personne == 0.0


def test_command_line_knows_every_job():
    from riskfold.__main__ import JOBS, find_job

    assert len(set(JOBS)) == len(JOBS)
    for name in JOBS:
        assert callable(find_job(name))
