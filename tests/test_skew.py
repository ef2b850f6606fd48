"""A customer holding a third of all purchases: shuffle joins with split skewed partitions stay exact."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakegate.datasets import CUSTOMER_DETAILS_SCHEMA, FEEDBACK_SCHEMA, PURCHASES_SCHEMA
from lakegate.operators import conform
from lakegate.plans.golden import GoldenBuild
from lakegate.sources.tables import RecordTables

T0 = dt.datetime(2024, 1, 1)
SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skew_conf(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_customer(spark, skew_conf):
    n = 3000
    customers = spark.createDataFrame(
        [("raw/customer_details/c.xml", i, T0, str(i), f"N{i}", f"City{i % 5}", None, None, None) for i in range(1, 51)],
        CUSTOMER_DETAILS_SCHEMA,
    )
    # Made-up purchases: customer 1 holds every third one; a few are duplicates of a key.
    ids = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50 + 1)
    element = F.to_json(F.struct(
        ids.alias("CustomerID"),
        (F.col("id") % 97 + 1).alias("Amount"),
        F.concat(F.lit("P"), (F.col("id") % 40).cast("string")).alias("Product"),
        F.date_format(F.date_add(F.lit("2024-01-01"), (F.col("id") % 200).cast("int")), "yyyy-MM-dd").alias("Date"),
    ))
    purchases = spark.range(n).select(
        F.lit("raw/purchases/p.json").alias("source_file"), (F.col("id") + 1).cast("int").alias("record_pos"),
        F.lit(T0).alias("uploaded_at"), element.alias("element"),
    )
    feedback = spark.createDataFrame(
        [("raw/feedback/f.csv", i + 1, T0, str(1 if i < 3 else i), "4", f"note {i % 4} good", None) for i in range(30)],
        FEEDBACK_SCHEMA,
    )
    b = GoldenBuild(spark, RecordTables(customers, purchases.select(*[f.name for f in PURCHASES_SCHEMA]), feedback))
    golden = b.golden

    rows = [(r["id"],) for r in spark.range(n).collect()]
    seen, spend = {}, {}
    for (i,) in rows:
        cust = 1 if i % 3 == 0 else i % 50 + 1
        key = (cust, f"P{i % 40}", i % 200)
        if key not in seen:
            seen[key] = i % 97 + 1
            spend[cust] = spend.get(cust, 0) + (i % 97 + 1)
    purchases_per = {}
    for (cust, _, _) in seen:
        purchases_per[cust] = purchases_per.get(cust, 0) + 1
    feedback_per = {1: 3}
    for i in range(3, 30):
        feedback_per[i] = feedback_per.get(i, 0) + 1
    want_rows = sum(purchases_per.get(c, 0) * feedback_per.get(c, 0) for c in range(1, 51))
    assert golden.count() == want_rows
    got_spend = {r["CustomerID"]: r["TotalSpend"] for r in b.purchase_roll.collect()}
    assert got_spend == {c: float(v) for c, v in spend.items()}
    hot = golden.filter("CustomerID = 1").select("PurchaseCount", "FeedbackCount").distinct().collect()
    assert [(r[0], r[1]) for r in hot] == [(purchases_per[1], 3)]


@pytest.mark.parametrize("rows", [2_000, 20_000, 80_000])
def test_tasks_stay_level_as_one_customer_grows(spark, monkeypatch, rows):
    """However many purchases customer 1 has, no task joins many more than one part's share."""
    monkeypatch.setattr(conform, "ROWS_PER_PART", 1_000)
    monkeypatch.setattr(conform, "SAMPLED", 1.0)
    settings = {"spark.sql.shuffle.partitions": "400", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        purchases = spark.range(rows).select(
            F.when(F.col("id") < 50, F.col("id")).otherwise(1).alias("customer_key"),
            F.concat(F.lit("P"), "id").alias("Product"),
            F.lit(T0.date()).alias("PurchaseDate"),
        )
        busy = conform.busy_keys(purchases, "customer_key")
        assert [(r.customer_key, r._parts) for r in busy.collect()] == [(1, rows // 1000)]
        keys = spark.range(40).select(F.col("id").alias("customer_key"))
        known = conform.known_only(purchases, keys, busy=busy, by=("Product", "PurchaseDate"))
        city = conform.with_city(purchases, keys.withColumn("City", F.lit("Oslo")), busy)
        for joined in (known, city):
            per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
            # Two or three parts may fall into one of the 400 tasks.
            assert sum(per_task) == rows - 10 and max(per_task) < 5_000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_no_busy_customer_needs_no_parts(spark):
    assert conform.busy_keys(spark.range(100).select(F.lit(1).alias("customer_key")), "customer_key") is None


def test_golden_table_is_the_same_with_busy_keys(spark, monkeypatch):
    tables = RecordTables.from_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plain = GoldenBuild(spark, tables)
    assert plain.busy_customers is None and plain.golden.count() > 0
    monkeypatch.setattr(conform, "ROWS_PER_PART", 5)
    monkeypatch.setattr(conform, "SAMPLED", 1.0)
    split = GoldenBuild(spark, tables)
    assert split.busy_customers is not None and split.frequent_texts is not None
    assert split.golden.exceptAll(plain.golden).isEmpty() and plain.golden.exceptAll(split.golden).isEmpty()
    rows = conform.attach_sentiment(split.complete_rows, split.labels, split.frequent_texts)
    assert rows.exceptAll(plain.golden).isEmpty() and rows.count() == plain.golden.count()
