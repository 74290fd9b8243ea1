"""Request validation rules, and the scoring stream against the batch job."""

import json
import math
import os

from pyspark.sql import functions as F

from riskfold.operators.requests import SCORING_FIELDS, validate
from riskfold.plans import request_jobs


def base_record():
    """A minimal valid request: every required field, no optional one (made up for the test)."""
    rec = {}
    for name, kind, default in SCORING_FIELDS:
        if default is None:
            rec[name] = 1 if kind == "bigint" else 0.5
    return rec


def check(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    return {r.request_id: r for r in validate(df).collect()}


def test_defaults_nulls_and_coercions(spark):
    ok = base_record()
    cases = [
        json.dumps(ok),                                                       # 0 optional fields default
        json.dumps({**ok, "Taux_Paiement": None}),                            # 1 explicit null
        json.dumps({**ok, "Jours_Depuis_Naissance": 2.5}),                    # 2 fractional integer
        json.dumps({**ok, "Taux_Paiement": "1.5"}),                           # 3 number as a string
        json.dumps({**ok, "Jours_Depuis_Naissance": " -23635", "Montant_Credit": " 12.5"}),  # 4 spaces
        json.dumps({**ok, "Statut_Familial_Marie": "yes", "Contrat_Type_Pret_Renouvelable": "TRUE"}),  # 5
        json.dumps({**ok, "Statut_Familial_Marie": "oui"}),                   # 6 not a boolean word
        "[" + json.dumps(ok) + "]",                                           # 7 wrapped in an array
        json.dumps(ok)[:40],                                                  # 8 truncated
        "",                                                                   # 9 empty
        json.dumps({k: v for k, v in ok.items() if k != "Prix_Biens"}),       # 10 required missing
        json.dumps({**ok, "Montant_Credit": "deux cent mille"}),              # 11 words
        json.dumps({**ok, "Montant_Credit": [3.0]}),                          # 12 array value
        json.dumps({**ok, "Score_Externe_3": float("nan"), "Unknown": "x"}),  # 13 NaN, unknown key
        json.dumps({**ok, "Jours_Depuis_Naissance": -9676.0, "Evaluation_Regionale_Client_Ville": "3"}),  # 14
        json.dumps({**ok, "Evaluation_Regionale_Client_Ville": None}),        # 15 null in an optional field
    ]
    out = check(spark, cases)
    assert out[0].valid and out[0].record.Evaluation_Regionale_Client_Ville == 0
    assert out[0].record.Contrat_Type_Pret_Renouvelable is False and out[0].record.Max_Credit_Bureau == 0.0
    assert not out[1].valid and out[1].errors == ["Taux_Paiement: null"]
    assert not out[2].valid
    assert out[3].valid and out[3].record.Taux_Paiement == 1.5
    assert out[4].valid and out[4].record.Jours_Depuis_Naissance == -23635 and out[4].record.Montant_Credit == 12.5
    assert out[5].valid and out[5].record.Statut_Familial_Marie is True and out[5].record.Contrat_Type_Pret_Renouvelable is True
    assert not out[6].valid
    for i in (7, 8, 9):
        assert not out[i].valid and out[i].errors == ["body: not a JSON object"]
    assert not out[10].valid and out[10].errors == ["Prix_Biens: missing"]
    assert not out[11].valid and not out[12].valid
    assert out[13].valid and math.isnan(out[13].record.Score_Externe_3)
    assert out[14].valid and out[14].record.Jours_Depuis_Naissance == -9676
    assert out[14].record.Evaluation_Regionale_Client_Ville == 3
    assert not out[15].valid


def test_stream_equals_batch_and_monitor_counts(spark, sf001):
    batch = request_jobs.score_requests_batch(spark, sf001)
    stream = request_jobs.score_requests_stream(spark, sf001)
    assert batch.count() == stream.count() > 0
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
    assert stream.groupBy("request_id").count().where("count > 1").count() == 0
    hours = request_jobs.scoring_monitor_hourly(spark, sf001)
    totals = hours.agg(F.sum("requests"), F.sum("rejected")).first()
    checked = request_jobs.validate_requests(spark, sf001)
    assert totals[0] == checked.count() == spark.read.parquet(os.path.join(sf001, "scoring_requests.parquet")).select("request_id").distinct().count()
    assert totals[1] == checked.where("not valid").count()
    assert hours.where("rejected > requests").count() == 0


def python_rule(kind, raw):
    """The lenient coercion rules written out in plain Python, as the test's oracle."""
    if raw is None:
        return "null"
    if isinstance(raw, (list, dict)):
        return None
    if kind == "double":
        if isinstance(raw, bool):
            return None
        if isinstance(raw, (int, float)):
            return float(raw)
        t = raw.strip()
        low = t.lower()
        if low in ("inf", "+inf", "infinity", "+infinity"):
            return float("inf")
        if low in ("-inf", "-infinity"):
            return float("-inf")
        if low in ("nan", "+nan", "-nan"):
            return float("nan")
        import re
        return float(t) if re.fullmatch(r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)", t) else None
    if kind == "bigint":
        if isinstance(raw, bool):
            return None
        if isinstance(raw, int):
            return raw
        if isinstance(raw, float):
            return int(raw) if raw.is_integer() else None
        import re
        t = raw.strip()
        return int(t.split(".")[0]) if re.fullmatch(r"[+-]?\d+(\.0*)?", t) else None
    if isinstance(raw, bool):
        return raw
    if isinstance(raw, int):
        return {0: False, 1: True}.get(raw)
    if isinstance(raw, str):
        low = raw.lower()
        if low in ("true", "t", "y", "yes", "on", "1"):
            return True
        if low in ("false", "f", "n", "no", "off", "0"):
            return False
    return None


def test_coercion_matches_the_written_rules(spark):
    # Made-up field values covering the accepted and rejected spellings.
    doubles = ["1.5", " 2", "1.", ".5", "+3", "-4e2", "1E-3", "inf", "-Infinity", "NaN", "abc", "", " ",
               "1,5", "0x10", "1.5d", 7, -2.25, None, [1.0]]
    ints = ["12", " -3 ", "+4", "5.0", "5.", "5.5", "1e3", "abc", 6, 7.0, 7.5, None, True]
    bools = ["yes", "YES", "y", "on", "1", "0", "off", "no", "N", "oui", "true ", 1, 0, 2, True, False, None]
    bodies = []
    ok = base_record()
    cases = [("Taux_Paiement", "double", v) for v in doubles] + \
            [("Jours_Depuis_Naissance", "bigint", v) for v in ints] + \
            [("Statut_Familial_Marie", "boolean", v) for v in bools]
    for name, _, v in cases:
        bodies.append(json.dumps({**ok, name: v}))
    out = check(spark, bodies)
    for i, (name, kind, v) in enumerate(cases):
        want = python_rule(kind, v)
        row = out[i]
        if want is None or want == "null":
            assert not row.valid, (name, v, row.errors)
        else:
            assert row.valid, (name, v, row.errors)
            got = getattr(row.record, name)
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(got)
            else:
                assert got == want, (name, v, got, want)


def test_new_applicants_are_scored_from_their_features(spark, sf001):
    from riskfold.plans import feature_jobs
    from riskfold.plans.features import REQUEST_FEATURES
    from riskfold.sources.tables import read_table

    assert list(REQUEST_FEATURES) == [name for name, _, _ in SCORING_FIELDS]
    rows = {r.SK_ID_CURR: r for r in request_jobs.request_new_applicants(spark, sf001).collect()}
    new = read_table(spark, sf001, "application_test").collect()
    assert sorted(rows) == sorted(r.SK_ID_CURR for r in new)
    assert all(r.valid and not r.errors and r.prediction == int(r.probability >= 0.4) for r in rows.values())
    paid = {r.SK_ID_CURR: r for r in feature_jobs.installment_features(spark, sf001).collect()}
    for r in new:
        body = json.loads(rows[r.SK_ID_CURR].body)
        assert body["Montant_Credit"] == r.AMT_CREDIT and body["Jours_Depuis_Naissance"] == r.DAYS_BIRTH
        assert body["Statut_Familial_Marie"] == (r.NAME_FAMILY_STATUS == "Married")
        total = paid[r.SK_ID_CURR].INSTAL_AMT_PAYMENT_SUM if r.SK_ID_CURR in paid else None
        assert math.isclose(body["Somme_Paiements"], total or 0.0)
