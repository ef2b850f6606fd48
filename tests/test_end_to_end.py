"""The whole build on three small files of made-up records, checked by hand."""

import pytest
from pyspark.sql import functions as F

from lakegate.operators import quality
from lakegate.plans.golden import GoldenBuild
from tests.records import record_tables

CUSTOMERS = [
    ("1", "Ada", "Paris"),
    (" 2 ", "Bo", "Oslo"),
    ("3", "Cy", "Lima"),
    ("4", "Di", "Rome"),
    ("1", "Ada Again", "Nice"),
    ("X5", "Ed", "Bern"),
    ("6", "  ", "Kyiv"),
    ("7", "Flo", None),
]
PURCHASES = [
    '{"CustomerID": 1,   "Amount": 100.0, "Product": "Laptop", "Date": "2024-01-05"}',
    '{"CustomerID": 1,   "Amount": 20.5,  "Product": "Mouse",  "Date": "2024-02-10"}',
    '{"CustomerID": 1,   "Amount": 25.0,  "Product": "Mouse",  "Date": "2024-02-10"}',
    '{"CustomerID": "2", "Amount": "40",  "Product": "Desk",   "Date": "2024-03-01"}',
    '{"CustomerID": 3,   "Amount": 10,    "Product": "Pen",    "Date": "2024-03-02"}',
    '{"CustomerID": 99,  "Amount": 5,     "Product": "Pen",    "Date": "2024-03-03"}',
    '{"CustomerID": 2,   "Amount": 0,     "Product": "Lamp",   "Date": "2024-03-04"}',
    '{"CustomerID": 2,   "Amount": 9,     "Product": " ",      "Date": "2024-03-05"}',
    '{"CustomerID": 2,   "Amount": 9,     "Product": "Lamp",   "Date": "2023-02-29"}',
    '{"Amount": 9, "Product": "Lamp", "Date": "2024-03-06"}',
]
FEEDBACK = [
    ("1", "5", "Great product, love it"),
    ("1", "2", "Terrible support"),
    ("1", "4", "Great product, love it"),
    ("2", "3", "Arrived on Tuesday"),
    ("99", "4", "Good value"),
    ("2", "6", "Too good"),
    ("2", "4.0", "Fine"),
    ("2", "3"),
    ("x", "3", "Fine"),
]


@pytest.fixture(scope="module")
def build(spark):
    tables = record_tables(spark, CUSTOMERS, PURCHASES, FEEDBACK)
    return GoldenBuild(spark, tables)


def test_validation_counts(build):
    counts = {d.name: (df.filter("reject_reason IS NULL").count(), df.filter("reject_reason IS NOT NULL").count())
              for d, df in build.validated_all.items()}
    assert counts == {"customer_details": (5, 3), "purchases": (6, 4), "feedback": (5, 4)}
    score = quality.dq_score(quality.tag(build.validated_all)).first()
    assert score["valid_records"] == 16 and score["invalid_records"] == 11
    assert score["dq_score"] == pytest.approx(16 / 27 * 100)


def test_clean_inputs(build):
    assert build.customers.count() == 4
    assert build.purchases.count() == 4
    assert build.feedback.count() == 3
    assert build.clean_record_count().first()["record_count"] == 11
    first = build.customers.filter("customer_key = 1").first()
    assert first["Name"] == "Ada" and first["City"] == "Paris"


def test_rollups(build):
    profiles = {r["CustomerID"]: r for r in build.profiles.collect()}
    assert profiles[1]["TotalSpend"] == 120.5 and profiles[1]["PurchaseCount"] == 2
    assert str(profiles[1]["LastPurchaseDate"]) == "2024-02-10"
    assert profiles[1]["AvgRating"] == 3.5 and profiles[1]["FeedbackCount"] == 2
    assert (profiles[2]["TotalSpend"], profiles[2]["PurchaseCount"], profiles[2]["AvgRating"]) == (40.0, 1, 3.0)
    assert profiles[3]["TotalSpend"] == 10.0 and profiles[3]["AvgRating"] is None
    assert profiles[4]["TotalSpend"] is None and profiles[4]["FeedbackCount"] is None


def test_wide_and_golden(build):
    assert build.wide.count() == 7
    assert build.complete_rows.count() == 5
    golden = build.golden
    assert golden.count() == 5
    # Rows per customer equal PurchaseCount x FeedbackCount.
    bad = golden.groupBy("CustomerID", "PurchaseCount", "FeedbackCount").count().filter(
        F.col("count") != F.col("PurchaseCount") * F.col("FeedbackCount")
    )
    assert bad.count() == 0
    spend = golden.select("CustomerID", "TotalSpend").distinct().agg(F.sum("TotalSpend")).first()[0]
    assert spend == 160.5
    assert golden.agg(F.sum("Amount")).first()[0] == 281.0  # the fan-out makes a plain sum wrong


def test_labels(build):
    own = build.labels.join(build.feedback.select("Feedback"), "Feedback", "left_semi")
    labels = {r["Feedback"]: r["Sentiment"] for r in own.collect()}
    assert labels == {"Great product, love it": "Positive", "Terrible support": "Negative", "Arrived on Tuesday": "Neutral"}

