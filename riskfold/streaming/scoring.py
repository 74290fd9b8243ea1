"""Continuous validation and scoring of JSON requests, and an hourly monitor.

Both jobs read the request log as a file stream and share the stateless
validate-and-score projection with the batch job, so a stream and a
one-off batch over the same rows give the same answer.

* Scoring writes every distinct request once to an outcomes table, divided
  into valid ones (the results) and invalid ones (the quarantine, with body
  and errors).  One query with Spark's file sink writes both, and the sink's
  log makes them exactly-once across restarts.
* Retries (exact copies of a request) are dropped by ``request_id``.  The ids
  seen are kept as long as the checkpoint, so a request counts however late it
  arrives.
* The monitor keeps one aggregate per hour of sending time in
  checkpointed state and emits updated hours each micro-batch, so late
  requests still land in their own hour.  Every micro-batch's updates
  are appended under its batch id; the current table is the latest
  update of each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfold.operators import trees as tr
from riskfold.operators.aggregate import first_per_key
from riskfold.operators.requests import record_value, validate
from riskfold.sources.tables import schema_of

REQUEST_KEY = "request_id"
RESULT_COLUMNS = ["request_id", "SK_ID_CURR", "sent_at", "received_at", "log_odds", "probability", "prediction"]


QUARANTINE_COLUMNS = ["request_id", "SK_ID_CURR", "channel", "sent_at", "received_at", "body", "errors"]


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log at ``path``, one Parquet file or a folder that part files arrive in."""
    reader = spark.readStream.schema(schema_of("scoring_requests"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    # A file stream takes a single file only as a match of a pattern.
    return reader.parquet(f"{folder}/{{{name}}}")


def without_retries(requests: DataFrame) -> DataFrame:
    """Drop repeated request ids; a stream remembers all ids in its checkpointed state."""
    if requests.isStreaming:
        return requests.dropDuplicates([REQUEST_KEY])
    return first_per_key(requests, [REQUEST_KEY])


def validate_and_score(requests: DataFrame, ens: tr.Ensemble, threshold: float = 0.4) -> DataFrame:
    """Distinct requests with validation columns plus log-odds, probability and
    decision (null when invalid).

    Retries are dropped after validation: the de-duplication is a barrier the
    optimiser cannot push a filter on ``valid`` through, so the validation
    rules are evaluated once per row instead of being copied into the filter.
    """
    checked = without_retries(validate(requests))
    feats = {f: f"__x{i}" for i, f in enumerate(ens.features)}
    # Model inputs become plain columns first; each tree node then reads a
    # column rather than unpacking the record again.
    inputs = checked.select("*", *[record_value(f).alias(c) for f, c in feats.items()])
    scored = tr.with_log_odds(inputs, ens, lambda f: F.col(feats[f]), checked.columns)
    lo = F.when(F.col("valid"), F.col("log_odds"))
    p = tr.sigmoid(F.col("log_odds"))
    return (scored.withColumn("log_odds", lo).withColumn("probability", p)
            .withColumn("prediction", (F.col("probability") >= F.lit(threshold)).cast("int")))


def start_scoring(requests: DataFrame, ens: tr.Ensemble, outcomes_path: str, checkpoint_dir: str, threshold: float = 0.4,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the query that appends every distinct request to the outcomes table."""
    scored = validate_and_score(requests, ens, threshold)
    columns = dict.fromkeys([*RESULT_COLUMNS, *QUARANTINE_COLUMNS])
    w = (scored.select(*columns, F.when(F.col("valid"), "scored").otherwise("rejected").alias("outcome"))
         .writeStream.format("parquet").outputMode("append").partitionBy("outcome")
         .option("checkpointLocation", checkpoint_dir).option("path", outcomes_path))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
    return w.start()


def results(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Scored requests of an outcomes table."""
    return spark.read.parquet(outcomes_path).where("outcome = 'scored'").select(*RESULT_COLUMNS)


def quarantine(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Rejected requests of an outcomes table, with their body and errors."""
    return spark.read.parquet(outcomes_path).where("outcome = 'rejected'").select(*QUARANTINE_COLUMNS)


def hourly_summary(scored: DataFrame) -> DataFrame:
    """Requests, rejections, predicted defaults and mean probability per hour sent."""
    # Whole UTC hours from epoch seconds, whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    return scored.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("valid") & (F.col("prediction") == 1)).alias("predicted_default"),
        F.avg("probability").alias("mean_probability"))


def start_monitor(requests: DataFrame, ens: tr.Ensemble, updates_path: str, checkpoint_dir: str,
                  threshold: float = 0.4, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    summary = hourly_summary(validate_and_score(requests, ens, threshold))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(updates_path)

    w = (summary.writeStream.outputMode("update").foreachBatch(write_updates)
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def current_hours(spark: SparkSession, updates_path: str) -> DataFrame:
    """The latest update of each hour; a replayed micro-batch repeats identical rows."""
    u = spark.read.parquet(updates_path)
    w = Window.partitionBy("hour").orderBy(F.desc("batch_id"))
    latest = u.withColumn("rn", F.dense_rank().over(w)).where(F.col("rn") == 1)
    return first_per_key(latest.select("hour", "requests", "rejected", "predicted_default", "mean_probability"),
                         ["hour"])
