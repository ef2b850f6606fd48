"""Validation queries over the raw record tables: per-rule flags, validators and the quarantine split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.datasets import CUSTOMERS, FEEDBACK, PURCHASES
from lakegate.functions.rules import digit_key, int_in_range, non_blank
from lakegate.operators import validate as v
from lakegate.session import work_folder
from lakegate.sources import zones
from lakegate.sources.tables import RecordTables

LINEAGE = ["source_file", "uploaded_at", "record_pos"]


def _tables(spark: SparkSession, tables_dir: str) -> RecordTables:
    return RecordTables.from_folder(spark, tables_dir)


def validate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = v.validate_customers(_tables(spark, tables_dir).customers)
    return out.select(*LINEAGE, "CustomerID", "Name", "City", "customer_key", "reject_reason")


def validate_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = v.validate_purchases(_tables(spark, tables_dir).purchases)
    return out.select(
        *LINEAGE, "customer_key", "Amount", "Product", "PurchaseRawDate", "PurchaseDate", "reject_reason"
    )


def validate_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = v.validate_feedback(_tables(spark, tables_dir).feedback)
    return out.select(*LINEAGE, "customer_key", "Rating", "Feedback", "reject_reason")


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split every record of the three tables, write both sides to their zones and return all records."""
    validated = {dataset: v.validate(df, dataset) for dataset, df in _tables(spark, tables_dir).items()}
    layout = zones.ZoneLayout(work_folder(spark, "quarantine_split"))
    return v.quarantine_split(zones.write_zones(validated, layout))


def rule_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    customers = v.customer_rules(t.customers).select(F.lit(CUSTOMERS.name).alias("dataset"), *LINEAGE, F.col("_present").alias("present"))
    purchases = v.purchase_rules(t.purchases).select(F.lit(PURCHASES.name).alias("dataset"), *LINEAGE, F.col("_present").alias("present"))
    feedback = v.feedback_rules(t.feedback).select(F.lit(FEEDBACK.name).alias("dataset"), *LINEAGE, F.col("_present").alias("present"))
    return reduce(DataFrame.unionByName, [customers, purchases, feedback])


def rule_digits_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    parts = []
    for dataset, df, strip in ((CUSTOMERS, t.customers, True), (FEEDBACK, t.feedback, False)):
        ok, value = digit_key(F.col("CustomerID"), strip=strip)
        parts.append(
            df.select(F.lit(dataset.name).alias("dataset"), *LINEAGE, "CustomerID", ok.alias("ok"), value.alias("value"))
        )
    return parts[0].unionByName(parts[1])


def rule_non_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    parts = [
        t.customers.select(F.lit(CUSTOMERS.name).alias("dataset"), *LINEAGE, F.lit(field).alias("field"), non_blank(F.col(field)).alias("ok"))
        for field in ("Name", "City")
    ]
    parts.append(
        t.feedback.select(F.lit(FEEDBACK.name).alias("dataset"), *LINEAGE, F.lit("Feedback").alias("field"), non_blank(F.col("Feedback")).alias("ok"))
    )
    return reduce(DataFrame.unionByName, parts)


def rule_positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = v.purchase_rules(_tables(spark, tables_dir).purchases)
    return checked.select(*LINEAGE, F.col("_amount_ok").alias("ok"), F.col("_amount").alias("amount"))


def rule_int_range(spark: SparkSession, tables_dir: str, lo: int = 1, hi: int = 5) -> DataFrame:
    ok, value = int_in_range(F.col("Rating"), lo, hi)
    return _tables(spark, tables_dir).feedback.select(*LINEAGE, "Rating", ok.alias("ok"), value.alias("value"))


def rule_valid_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = v.purchase_rules(_tables(spark, tables_dir).purchases)
    return checked.select(*LINEAGE, F.col("_raw_date").alias("raw_date"), F.col("_date_ok").alias("ok"))


def parse_purchase_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = v.purchase_rules(_tables(spark, tables_dir).purchases)
    return checked.select(*LINEAGE, F.col("_raw_date").alias("PurchaseRawDate"), F.col("_date").alias("PurchaseDate"))
