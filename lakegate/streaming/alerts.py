"""Hourly threshold alerts over monitoring datapoints as they arrive.

Datapoints (and failed-run writes of the run ledger) are read as file streams
and aggregated per alert and UTC hour with an event-time watermark: a
datapoint may arrive up to ``late_bound`` after its timestamp and still count;
state for older hours is dropped. Exact repeated datapoints are removed with
``dropDuplicatesWithinWatermark`` before aggregating, and failed runs are
deduplicated per (job, hour) so each hour counts distinct jobs.

Each micro-batch emits the hours it updated (update mode) into an alert-state
table, partitioned by stream and batch; the fired alerts are the latest state
of every (alert, hour) that crosses its threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from lakegate.datasets import OPS_METRICS_SCHEMA, RUN_EVENTS_SCHEMA
from lakegate.operators.audit import DEFAULT_DQ_LIMIT, fired, utc_hour
from lakegate.sources.files import _writer

DEFAULT_LATE_BOUND = "6 hours"


@dataclass
class AlertPaths:
    root: str

    @property
    def state(self) -> str:
        return f"{self.root}/hourly"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_checkpoint/{stream}"


def metric_alert_kind() -> F.Column:
    metric = F.col("metric")
    return (
        F.when((metric == "Errors") & (F.col("dimension") == "validator"), F.lit("validator_errors"))
        .when(metric == "WriteFailures", F.lit("write_failures"))
        .when(metric == "DQFailurePercent", F.lit("dq_failure_high"))
    )


def hourly_metrics(datapoints: DataFrame, late_bound: str) -> DataFrame:
    clean = datapoints.filter(F.col("value").isNotNull() & ~F.isnan("value")).withWatermark("ts", late_bound)
    clean = clean.dropDuplicatesWithinWatermark()
    tagged = clean.withColumn("alert", metric_alert_kind()).filter(F.col("alert").isNotNull())
    hourly = tagged.groupBy(F.window("ts", "1 hour").alias("w"), "alert").agg(
        F.sum("value").alias("_sum"), F.max("value").alias("_max")
    )
    return hourly.select("alert", F.col("w.start").alias("window_start"), "_sum", "_max", F.lit(None).cast("long").alias("_jobs"))


def hourly_failed_runs(events: DataFrame, late_bound: str) -> DataFrame:
    failed = events.filter(F.col("status") == "FAILED").withWatermark("written_at", late_bound)
    failed = failed.withColumn("_hour", utc_hour(F.col("written_at"))).dropDuplicatesWithinWatermark(["job_id", "_hour"])
    hourly = failed.groupBy(F.window("written_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("_jobs"))
    return hourly.select(
        F.lit("run_failed").alias("alert"),
        F.col("w.start").alias("window_start"),
        F.lit(None).cast("double").alias("_sum"),
        F.lit(None).cast("double").alias("_max"),
        "_jobs",
    )


def _sink(paths: AlertPaths, stream: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("stream", F.lit(stream)).withColumn("batch", F.lit(batch_id).cast("long"))
        _writer(out, "partitions").partitionBy("stream", "batch").parquet(paths.state)

    return write


def start_alert_streams(
    spark: SparkSession,
    metrics_path: str,
    events_path: str,
    paths: AlertPaths,
    late_bound: str = DEFAULT_LATE_BOUND,
    files_per_batch: int = 1,
) -> list[StreamingQuery]:
    """Start the datapoint and failed-run streams; each drains what is available."""
    metrics = spark.readStream.schema(OPS_METRICS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(metrics_path)
    events = spark.readStream.schema(RUN_EVENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(events_path)
    queries = []
    for name, frame in (("metrics", hourly_metrics(metrics, late_bound)), ("runs", hourly_failed_runs(events, late_bound))):
        q = (
            frame.writeStream.outputMode("update")
            .foreachBatch(_sink(paths, name))
            .option("checkpointLocation", paths.checkpoint(name))
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    return queries


def fired_alerts(spark: SparkSession, paths: AlertPaths, dq_limit: float = DEFAULT_DQ_LIMIT) -> DataFrame:
    """Alerts that fire on the latest state of every (alert, hour) emitted so far."""
    try:
        state = spark.read.parquet(paths.state)
    except AnalysisException:
        return spark.createDataFrame([], "alert string, window_start timestamp, value double")
    latest = Window.partitionBy("alert", "window_start").orderBy(F.col("batch").desc())
    current = state.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1)
    return fired(current, dq_limit)
