"""Two arrivals, a restart, a redelivery and a late old version give the batch result."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakegate.datasets import LANDED_OBJECTS_SCHEMA, PURCHASES
from lakegate.operators.validate import validate
from lakegate.sources.tables import RecordTables
from lakegate.streaming import arrivals
from tests.records import customers, feedback, purchases

T1 = dt.datetime(2024, 1, 1, 9, 0, 0)
T2 = dt.datetime(2024, 2, 1, 9, 0, 0)


def notices(spark, rows, folder, name):
    df = spark.createDataFrame(
        [(nid, key, "ObjectCreated:Put", 10, f"e{nid}", at, at + dt.timedelta(seconds=d)) for nid, key, at, d in rows],
        LANDED_OBJECTS_SCHEMA,
    )
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_batch_that_failed_after_the_manifest_is_done_again(spark, monkeypatch):
    tables = RecordTables(
        customers(spark, [("x", "A", "B")], at=T1), purchases(spark, [], at=T1), feedback(spark, [], at=T1)
    )
    folder = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp")
    notices(spark, [(1, "raw/customer_details/c.xml", T1, 1)], folder, "a")
    batch = spark.read.parquet(os.path.join(folder, "a"))
    paths = arrivals.ArrivalPaths(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"))
    handler = arrivals.ArrivalBatch(spark, tables, paths)

    def fail(*args):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(arrivals.quality, "validation_failure_metrics", fail)
        with pytest.raises(RuntimeError):
            handler(batch, 0)
    handler(batch, 0)
    totals = arrivals.read_totals(spark, paths).first()
    assert (totals["valid_records"], totals["invalid_records"]) == (0, 1)
    assert spark.read.parquet(paths.metrics).count() == 1


def test_records_stored_together_are_validated_by_many_tasks(spark, monkeypatch):
    none = feedback(spark, []), customers(spark, [])
    tables = RecordTables(none[1], purchases(spark, [str(i) for i in range(400)], at=T1).coalesce(1), none[0])
    landing, tasks = tempfile.mkdtemp(prefix="run-landing-", dir="/tmp"), {}
    notices(spark, [(1, "raw/purchases/p.json", T1, 1)], landing, "a")

    def counted(df, dataset):
        tasks[dataset] = df.select(F.spark_partition_id()).distinct().count()
        return validate(df, dataset)

    monkeypatch.setattr(arrivals, "validate", counted)
    # Spark would otherwise merge so few rows into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        paths = arrivals.ArrivalPaths(tempfile.mkdtemp(prefix="run-stream-", dir="/tmp"))
        arrivals.ArrivalBatch(spark, tables, paths)(spark.read.parquet(landing + "/a"), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks[PURCHASES] > 4
    assert arrivals.read_totals(spark, paths).first()["invalid_records"] == 400
