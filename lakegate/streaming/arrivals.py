"""Incremental validation of arriving files with Structured Streaming.

Object-created notices are read as a file stream. Each micro-batch
(``foreachBatch``) deduplicates its notices, keeps for every supported key the
newest announced version that is newer than the version already processed for
that key, validates that version's records and routes them to the zones, then
records the processed versions in the zone manifest, appends a failure metric
row per file with invalid records, and rewrites the running totals table.

Exactly-once effects under retries: zone folders and manifest rows are written
with partition overwrite keyed by file version and batch id, so a batch that
is replayed after a failure rewrites the same content; the stream checkpoint
records which notice files were consumed, so a restart neither loses nor
repeats them. A version older than, or equal to, one already processed changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from lakegate.datasets import LANDED_OBJECTS_SCHEMA
from lakegate.operators import quality
from lakegate.operators.arrivals import is_supported
from lakegate.operators.validate import validate
from lakegate.operators.versions import with_suffix
from lakegate.sources import zones
from lakegate.sources.files import _writer
from lakegate.sources.tables import RecordTables

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("valid_records", T.LongType()),
        T.StructField("invalid_records", T.LongType()),
        T.StructField("dq_score", T.DoubleType()),
    ]
)


@dataclass
class ArrivalPaths:
    """Where the arrival stream keeps its state and results."""

    root: str

    @property
    def zones(self) -> zones.ZoneLayout:
        return zones.ZoneLayout(f"{self.root}/zones")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def totals(self) -> str:
        return f"{self.root}/totals"


def newest_unprocessed(notices: DataFrame, processed: DataFrame) -> DataFrame:
    """Per supported key, the newest announced version, if newer than the processed one."""
    supported = notices.dropDuplicates(["notice_id"]).filter(is_supported(F.col("object_key")))
    newest = supported.groupBy(F.col("object_key").alias("source_file")).agg(F.max("event_time").alias("uploaded_at"))
    done = processed.withColumnRenamed("uploaded_at", "_done")
    fresh = newest.join(done, "source_file", "left").filter(
        F.col("_done").isNull() | (F.col("uploaded_at") > F.col("_done"))
    )
    return fresh.select("source_file", "uploaded_at")


def running_totals(spark: SparkSession, layout: zones.ZoneLayout) -> DataFrame:
    """Valid and invalid records over the current version of every processed file, and the score."""
    return zones.zone_totals(spark, layout)


class ArrivalBatch:
    """The ``foreachBatch`` handler of the arrival stream."""

    def __init__(self, spark: SparkSession, tables: RecordTables, paths: ArrivalPaths):
        self.spark = spark
        self.tables = tables
        self.paths = paths

    def __call__(self, notices: DataFrame, batch_id: int) -> None:
        layout = self.paths.zones
        # A batch that failed half way may be in the manifest already; it is done again in full.
        processed = zones.processed_versions(self.spark, layout, besides=batch_id)
        # One row per file version: small, and read by three datasets' joins.
        versions = newest_unprocessed(notices, processed).cache()
        try:
            if versions.isEmpty():
                return
            # Files stored at other times needn't be read: these bounds are compared with the statistics in Parquet files.
            micros = versions.select(F.unix_micros("uploaded_at").alias("at"))
            times = [F.timestamp_micros(F.lit(at)) for at in micros.agg(F.min("at"), F.max("at")).first()]
            in_time = F.col("uploaded_at").between(*times)
            arrived = {
                d: with_suffix(df, d.suffix).where(in_time).join(versions, ["source_file", "uploaded_at"], "left_semi")
                for d, df in self.tables.items()
            }
            # Records that arrived together are stored together, so a single task may read them all; many validate them.
            validated = {d: validate(df.repartition("source_file", "uploaded_at", "record_pos"), d) for d, df in arrived.items()}
            # The metrics come from the records as stored on the way, so that each is validated once.
            validated = zones.write_zones(validated, layout, mode="partitions", batch=batch_id)
            metrics = quality.validation_failure_metrics(quality.tag(validated)).withColumn("batch", F.lit(batch_id).cast("long"))
            _writer(metrics, "partitions").partitionBy("batch").parquet(self.paths.metrics)
            running_totals(self.spark, layout).write.mode("overwrite").parquet(self.paths.totals)
        finally:
            versions.unpersist()


def start_arrival_stream(
    spark: SparkSession,
    notices_path: str,
    tables: RecordTables,
    paths: ArrivalPaths,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start validating and routing files as their notices land in ``notices_path``."""
    notices = (
        spark.readStream.schema(LANDED_OBJECTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(notices_path)
    )
    writer = notices.writeStream.foreachBatch(ArrivalBatch(spark, tables, paths)).option(
        "checkpointLocation", paths.checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, paths: ArrivalPaths) -> DataFrame:
    try:
        return spark.read.schema(TOTALS_SCHEMA).parquet(paths.totals)
    except AnalysisException:
        return spark.createDataFrame([(0, 0, 0.0)], TOTALS_SCHEMA)
