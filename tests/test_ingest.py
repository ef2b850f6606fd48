"""The ingest stream on made-up files: restarts, newer versions, broken files and repeated batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lakegate.datasets import  FILE_BODIES_SCHEMA
from lakegate.sources import files
from lakegate.streaming import ingest

XML, JSON, CSV = "raw/customer_details/c.xml", "raw/purchases/p.json", "raw/feedback/f.csv"
CUSTOMER = "<Customer><CustomerID>{}</CustomerID><Name>A</Name><City>B</City><Tier><Level>gold</Level></Tier></Customer>"
PURCHASE = '{{"CustomerID": {}, "Amount": 1.50,\n "Product": "Mug", "Date": "2024-01-05", "Lines": [1, 2]}}'


def day(number):
    return dt.datetime(2024, 1, number)


def land(spark, folder, name, rows):
    bodies = [(key, day(at), bytearray(body, "utf-8")) for key, at, body in rows]
    spark.createDataFrame(bodies, FILE_BODIES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def routed(spark, paths):
    rows = ingest.routed_records(spark, paths).collect()
    return sorted((r.object_key, r.record_pos, r.zone, r.reject_reason or "", ",".join(r.fields)) for r in rows)


def test_bodies_stored_together_are_parsed_by_many_tasks(spark):
    bodies = [(f"raw/purchases/{i}.json", day(1), bytearray(b"[1, 2]")) for i in range(60)]
    stored = spark.createDataFrame(bodies, FILE_BODIES_SCHEMA).coalesce(1)
    # Spark would otherwise merge so few rows into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = ingest.parsed_files(stored).select("records", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [len(r.records) for r in rows] == [2] * 60 and len({r.task for r in rows}) > 4
