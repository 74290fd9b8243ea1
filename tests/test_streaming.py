"""The streaming jobs cover every distinct request once, in whatever order requests arrive."""

import os

from pyspark.sql import functions as F

from riskfold.plans import request_jobs
from riskfold.sources.tables import read_table
from riskfold.streaming import scoring as st


def deliver(base, rows):
    """Add part files to the request log, as a collector would."""
    rows.coalesce(2).write.mode("append").parquet(os.path.join(base, "scoring_requests.parquet"))


def test_jobs_resume_and_count_requests_however_late(spark, data_root, tmp_path):
    source, base = os.path.join(data_root, "sf0.1"), str(tmp_path / "base")
    requests = read_table(spark, source, "scoring_requests")
    read_table(spark, source, "model_trees").write.parquet(os.path.join(base, "model_trees.parquet"))
    cut = requests.agg(F.max("received_at") - F.expr("INTERVAL 4 DAYS")).first()[0]
    runs = str(tmp_path / "scoring"), str(tmp_path / "monitor")

    deliver(base, requests.where(F.col("received_at") >= cut))
    newest = request_jobs.score_requests_stream(spark, base, runs[0]).count()
    hours = {r.hour: r.requests for r in request_jobs.scoring_monitor_hourly(spark, base, runs[1]).collect()}
    # Then everything older, with some of the first rows sent again.
    deliver(base, requests.where(F.col("received_at") < cut).unionByName(requests.where(F.col("received_at") >= cut).limit(5)))
    results = request_jobs.score_requests_stream(spark, base, runs[0])
    batch = request_jobs.score_requests_batch(spark, source)
    assert results.count() > newest > 0
    assert results.exceptAll(batch).count() == 0 and batch.exceptAll(results).count() == 0

    distinct = requests.select("request_id").distinct().count()
    quarantine = st.quarantine(spark, runs[0] + "/outcomes")
    assert results.count() + quarantine.count() == distinct
    assert quarantine.where(F.size("errors") == 0).count() == 0 and "body" in quarantine.columns
    after = {r.hour: r.requests for r in request_jobs.scoring_monitor_hourly(spark, base, runs[1]).collect()}
    assert sum(after.values()) == distinct and len(after) > len(hours)
