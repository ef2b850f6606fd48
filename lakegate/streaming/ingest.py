"""Validation of stored files as they arrive, read from their bodies.

The stream delivers whole files as bytes, each version once. A micro-batch reads only
the files in it: it splits them into records, judges each record and writes it whole,
with fields that no rule knows, to the validated or the error zone in its file's format.
Error records also carry the rule that they failed.

A version takes effect if it is readable and newer than the one processed so far. It then
replaces both sides of its file, also where a side is now empty. What a batch writes is
partitioned by file version or by batch, so a batch that is repeated after a failure writes
the same again. The stream's checkpoint tells which files were read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakegate.datasets import CUSTOMERS, DATASETS, FEEDBACK, FILE_BODIES_SCHEMA, PURCHASES, Dataset
from lakegate.functions import documents
from lakegate.operators.arrivals import is_supported
from lakegate.operators.quality import VALIDATION_METRIC, VALIDATION_NAMESPACE
from lakegate.operators.validate import validate
from lakegate.session import cut_lineage
from lakegate.sources import zones
from lakegate.sources.files import FOLDER, XML_ROOT, XML_ROW, _writer, ordered_by_file
from lakegate.sources.integrity import EMPTY, NOT_UTF8, UNPARSABLE

#: What is read from a file: why it can't be processed, or its records. ``text`` is a record as
#: it stands in the file, ``fields`` the values by name (JSON elements are read by their rules).
PARSED = "status string, header string, records array<struct<text: string, fields: map<string, string>>>"


@dataclass
class IngestPaths:
    """Where the stream keeps its state and results."""

    root: str

    @property
    def zones(self) -> zones.ZoneLayout:
        return zones.ZoneLayout(f"{self.root}/zones")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def records(self) -> str:
        """Where each record went and why."""
        return f"{self.root}/records"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"


def parse(key: str, body: bytes) -> tuple[str | None, str | None, list | None]:
    """Split one file into records by the format that its key names."""
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return NOT_UTF8, None, None
    if not text.strip():
        return EMPTY, None, None
    try:
        if key.endswith(CUSTOMERS.suffix):
            return None, None, documents.xml_elements(text, XML_ROW)
        if key.endswith(PURCHASES.suffix):
            return None, None, [(element, None) for element in documents.json_elements(text)]
        return None, *documents.csv_rows(text)
    except documents.Unreadable:
        return UNPARSABLE, None, None


def _judged(records: DataFrame, dataset: Dataset) -> DataFrame:
    """The records of one dataset with ``reject_reason`` and the names of their fields."""
    rows = records.where(F.col("source_file").endswith(dataset.suffix))
    if dataset is PURCHASES:
        rows = rows.withColumn("element", F.col("text"))
        names = F.coalesce(F.json_object_keys("text"), F.array().cast("array<string>"))
    else:
        required = ("CustomerID", "Name", "City") if dataset is CUSTOMERS else ("CustomerID", "Rating", "Feedback")
        rows = rows.select("*", *(F.col("fields")[name].alias(name) for name in required))
        names = F.map_keys("fields")
    return validate(rows, dataset).select(
        "source_file", "uploaded_at", "record_pos", "text", "reject_reason", F.array_sort(F.array_distinct(names)).alias("fields")
    )


def _side_lines(records: DataFrame, headers: DataFrame, dataset: Dataset, zone: str) -> DataFrame:
    """The lines of one side's files: their records in order, between what the format has before and after them."""
    valid, reason = zone == zones.VALIDATED, F.col("reject_reason")
    side = records.where(reason.isNull() if valid else reason.isNotNull())
    files = side.select("source_file", "uploaded_at").distinct()
    text, around = F.col("text"), []
    if dataset is CUSTOMERS:
        end = f"</{XML_ROW}>"
        noted = F.concat(text.substr(F.lit(1), F.length(text) - len(end)), F.lit("<reject_reason>"), reason, F.lit(f"</reject_reason>{end}"))
        around = [files.select("*", F.lit(at).alias("record_pos"), F.lit(tag).alias("value")) for at, tag in ((0, f"<{XML_ROOT}>"), (2**31 - 1, f"</{XML_ROOT}>"))]
    elif dataset is PURCHASES:
        noted = F.to_json(F.struct("reject_reason", text.alias("element")))
        text = F.translate(text, "\r\n", "  ")
    else:
        noted = F.concat(reason, F.lit(","), text)
        header = F.col("header") if valid else F.concat(F.lit("reject_reason,"), "header")
        around = [files.join(headers, ["source_file", "uploaded_at"]).select("source_file", "uploaded_at", F.lit(0).alias("record_pos"), header.alias("value"))]
    lines = side.select("source_file", "uploaded_at", "record_pos", (text if valid else noted).alias("value"))
    return reduce(DataFrame.unionByName, [lines, *around])


def _write_side(lines: DataFrame, path: str) -> None:
    """One text file for each source file, with its lines in order; other files in ``path`` stay."""
    _writer(ordered_by_file(lines).select(FOLDER, "value"), "partitions").partitionBy(FOLDER).text(path)


def _metrics(files: DataFrame, failed: Column) -> DataFrame:
    return files.where(failed).select(
        F.lit(VALIDATION_NAMESPACE).alias("namespace"),
        F.lit(VALIDATION_METRIC).alias("metric"),
        F.lit(1.0).alias("value"),
        F.lit("Count").alias("unit"),
        "source_file",
        F.col("uploaded_at").alias("event_time"),
        F.coalesce("status", F.lit("invalid_records")).alias("cause"),
    )


def parsed_files(files: DataFrame) -> DataFrame:
    """What each supported file holds. Bodies that arrived together in one table file are parsed by many tasks."""
    arrived = files.where(is_supported(F.col("object_key"))).repartition("object_key", "stored_at")
    parsed = F.udf(lambda key, body: parse(key, body), PARSED)("object_key", "body").alias("parsed")
    arrived = arrived.select(F.col("object_key").alias("source_file"), F.col("stored_at").alias("uploaded_at"), parsed)
    return arrived.select("source_file", "uploaded_at", "parsed.*")


def ingest_batch(files: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Route the records of the files in one micro-batch."""
    spark, layout, version = files.sparkSession, paths.zones, ["source_file", "uploaded_at"]
    # Each body is parsed once; a version that was delivered again is the same.
    arrived = cut_lineage(parsed_files(files)).dropDuplicates(version)

    # A batch that failed half way may be in the manifest already; it is done again in full.
    done = zones.processed_versions(spark, layout, besides=batch_id).withColumnRenamed("uploaded_at", "done")
    readable = arrived.where("status is null").groupBy("source_file").agg(F.max("uploaded_at").alias("uploaded_at"))
    newest = readable.join(done, "source_file", "left").where("done is null or uploaded_at > done").drop("done")
    current = arrived.join(newest, version, "left_semi")
    records = current.select(*version, F.posexplode("records").alias("at", "record"))
    records = records.select(*version, (F.col("at") + 1).alias("record_pos"), "record.*")

    judged = {d: cut_lineage(_judged(records, d)) for d in DATASETS}
    for dataset, rows in judged.items():
        for zone in zones.ZONES:
            _write_side(_side_lines(rows, current.select(*version, "header"), dataset, zone), layout.path(zone, dataset))
    batch = F.lit(batch_id).cast("long").alias("batch")
    zone = F.when(F.col("reject_reason").isNull(), zones.VALIDATED).otherwise(zones.ERROR).alias("zone")
    every = reduce(DataFrame.unionAll, [rows.select(F.lit(d.name).alias("dataset"), "*", zone, batch) for d, rows in judged.items()])
    _writer(every.drop("text"), "partitions").partitionBy("batch").parquet(paths.records)

    # Files without records count too: they replace what an earlier version left.
    counts = every.groupBy(*version).agg(F.count("*").alias("records"), F.count("reject_reason").alias("invalid"))
    counted = arrived.select(*version, "status").join(counts, version, "left").na.fill(0, ["records", "invalid"])
    metrics = _metrics(counted, F.col("status").isNotNull() | (F.col("invalid") > 0))
    _writer(metrics.select("*", batch), "partitions").partitionBy("batch").parquet(paths.metrics)
    dataset = F.element_at(F.create_map(*(F.lit(x) for d in DATASETS for x in (d.suffix, d.name))), F.regexp_extract("source_file", r"\.[^.]*\z", 0))
    sides = F.stack(F.lit(2), F.lit(zones.VALIDATED), F.col("records") - F.col("invalid"), F.lit(zones.ERROR), F.col("invalid"))
    manifest = counted.join(newest, version, "left_semi").select(dataset.alias("dataset"), *version, sides.alias("zone", "records"), batch)
    # Last, since a version counts as processed from here on.
    _writer(manifest, "partitions").partitionBy("batch").parquet(layout.manifest)


def start_ingest(spark: SparkSession, bodies: str, paths: IngestPaths, files_per_batch: int = 16, available_now: bool = True) -> StreamingQuery:
    """Start routing the files whose bodies arrive as Parquet under ``bodies``: those there now, or every minute."""
    arriving = spark.readStream.schema(FILE_BODIES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(bodies)
    writer = arriving.writeStream.foreachBatch(lambda files, batch_id: ingest_batch(files, batch_id, paths))
    writer = writer.option("checkpointLocation", paths.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def routed_records(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Every record of the versions in force: its place in its file, its zone, the rule it failed and its fields."""
    records = spark.read.parquet(paths.records)
    current = records.join(zones.processed_versions(spark, paths.zones), ["source_file", "uploaded_at"], "left_semi")
    return current.select(F.col("source_file").alias("object_key"), "record_pos", "zone", "reject_reason", "fields")
