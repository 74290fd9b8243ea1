"""Request validation and scoring jobs; each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import trees as tr
from riskfold.operators.requests import request_bodies, validate
from riskfold.plans.features import KEY, request_fields
from riskfold.session import new_run_dir
from riskfold.sources.tables import read_table, table_path
from riskfold.streaming import scoring as st

REQUEST_MODEL = "request_v1"
THRESHOLD = 0.4
HISTORIES = ("bureau", "bureau_balance", "previous_application", "pos_cash_balance", "installments_payments")


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct request with its validity and error messages."""
    req = read_table(spark, base_dir, "scoring_requests")
    return st.without_retries(validate(req)).select("request_id", "SK_ID_CURR", "channel", "sent_at", "received_at",
                                "valid", "errors")


def score_requests_batch(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """One-off batch equivalent of the scoring stream."""
    ens = tr.load_ensemble(read_table(spark, base_dir, "model_trees"), REQUEST_MODEL)
    req = read_table(spark, base_dir, "scoring_requests")
    return st.validate_and_score(req, ens, threshold).where("valid").select(*st.RESULT_COLUMNS)


def request_new_applicants(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD,
                           model: str = REQUEST_MODEL) -> DataFrame:
    """Write a scoring request for every new applicant, then validate and score the requests.

    One row per applicant: the request's JSON body, its validity and errors,
    the default probability and the decision.
    """
    applicants = read_table(spark, base_dir, "application_test")
    requests = new_run_dir(spark, "request_new_applicants") + "/requests"
    fields = request_fields(applicants, {name: read_table(spark, base_dir, name) for name in HISTORIES})
    request_bodies(fields).withColumn("request_id", F.col(KEY).cast("string")).write.parquet(requests)
    ens = tr.load_ensemble(read_table(spark, base_dir, "model_trees"), model)
    scored = st.validate_and_score(spark.read.parquet(requests), ens, threshold)
    return scored.select(KEY, "body", "valid", "errors", "probability", "prediction")


def score_requests_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                          threshold: float = THRESHOLD, model: str = REQUEST_MODEL) -> DataFrame:
    """Run the scoring stream over the request log until it is drained and return the results table.

    With the ``run_dir`` of an earlier run the stream goes on where that one
    stopped; without one it starts afresh.
    """
    ens = tr.load_ensemble(read_table(spark, base_dir, "model_trees"), model)
    run = run_dir or new_run_dir(spark, "score_requests_stream")
    source = st.request_stream(spark, table_path(base_dir, "scoring_requests"))
    st.start_scoring(source, ens, run + "/outcomes", run + "/checkpoint", threshold).awaitTermination()
    return st.results(spark, run + "/outcomes")


def scoring_monitor_hourly(spark: SparkSession, base_dir: str, run_dir: str | None = None,
                           threshold: float = THRESHOLD, model: str = REQUEST_MODEL) -> DataFrame:
    """Run the hourly monitor over the request log and return the current hours; ``run_dir`` as for the scoring stream."""
    ens = tr.load_ensemble(read_table(spark, base_dir, "model_trees"), model)
    run = run_dir or new_run_dir(spark, "scoring_monitor_hourly")
    source = st.request_stream(spark, table_path(base_dir, "scoring_requests"))
    st.start_monitor(source, ens, run + "/updates", run + "/checkpoint", threshold).awaitTermination()
    return st.current_hours(spark, run + "/updates")
