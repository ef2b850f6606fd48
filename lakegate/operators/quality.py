"""Data-quality measures over validated records.

Inputs are validator outputs (rows with ``reject_reason``), tagged with their
dataset. Every measure is a grouped aggregate with partial aggregation, so
the shuffle carries one row per group and map task rather than the records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.datasets import CUSTOMERS, FEEDBACK, PURCHASES, Dataset


VALIDATION_NAMESPACE = "DataLake/Validation"
VALIDATION_METRIC = "ValidationFailures"


def is_valid() -> Column:
    return F.col("reject_reason").isNull()


def score(valid: Column, invalid: Column) -> Column:
    """valid / (valid + invalid) x 100, or 0.0 when there are no records."""
    return F.coalesce(F.try_divide(valid * F.lit(100.0), valid + invalid), F.lit(0.0)).cast("double")


def tag(validated: dict[Dataset, DataFrame], *cols: str) -> DataFrame:
    """Union of the validated datasets, keeping lineage, reason and the given columns."""
    parts = [
        df.select(F.lit(d.name).alias("dataset"), "source_file", "uploaded_at", "record_pos", "reject_reason", *cols)
        for d, df in validated.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def counts(df: DataFrame) -> list[Column]:
    return [
        F.count_if(is_valid()).cast("long").alias("valid_records"),
        F.count_if(~is_valid()).cast("long").alias("invalid_records"),
    ]


def version_counts(records: DataFrame) -> DataFrame:
    """Valid and invalid records of every version of every file."""
    return records.groupBy("source_file", "uploaded_at").agg(*counts(records))


def dq_score(records: DataFrame) -> DataFrame:
    """One row: valid and invalid record counts and the overall score."""
    totals = records.agg(*counts(records))
    return totals.withColumn("dq_score", score(F.col("valid_records"), F.col("invalid_records")))


def zone_record_totals(records: DataFrame) -> DataFrame:
    """Per dataset: records bound for the validated zone and for the error zone."""
    return records.groupBy("dataset").agg(*counts(records))


def dq_score_per_file(records: DataFrame) -> DataFrame:
    per_file = records.groupBy("dataset", "source_file", "uploaded_at").agg(*counts(records))
    return per_file.withColumn("dq_score", score(F.col("valid_records"), F.col("invalid_records")))


def quarantine_reason_summary(records: DataFrame) -> DataFrame:
    """Per dataset and reason: quarantined records and the number of files they come from."""
    invalid = records.filter(~is_valid())
    return invalid.groupBy("dataset", "reject_reason").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("source_file").alias("files")
    )


def validation_failure_metrics(records: DataFrame) -> DataFrame:
    """One metric row per file version with at least one invalid record."""
    per_file = records.groupBy("source_file", "uploaded_at").agg(F.count_if(~is_valid()).alias("_invalid"))
    return per_file.filter(F.col("_invalid") > 0).select(
        F.lit(VALIDATION_NAMESPACE).alias("namespace"),
        F.lit(VALIDATION_METRIC).alias("metric"),
        F.lit(1.0).alias("value"),
        F.lit("Count").alias("unit"),
        "source_file",
        F.col("uploaded_at").alias("event_time"),
    )


def _count_rows(df: DataFrame, dataset: Dataset, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(dataset.name).alias("dataset"), name)


def record_reconciliation(
    records: DataFrame, deduplicated: dict[Dataset, DataFrame], kept: dict[Dataset, DataFrame]
) -> DataFrame:
    """Per dataset: raw = invalid + valid, and valid = duplicate + orphan + kept."""
    base = records.groupBy("dataset").agg(F.count(F.lit(1)).alias("raw_records"), *counts(records))
    dedup_counts = reduce(
        DataFrame.unionByName, [_count_rows(df, d, "dedup_records") for d, df in deduplicated.items()]
    )
    kept_counts = reduce(DataFrame.unionByName, [_count_rows(df, d, "kept_records") for d, df in kept.items()])
    joined = base.join(dedup_counts, "dataset", "left").join(kept_counts, "dataset", "left")
    dedup_n = F.coalesce(F.col("dedup_records"), F.lit(0))
    kept_n = F.coalesce(F.col("kept_records"), F.lit(0))
    return joined.select(
        "dataset",
        "raw_records",
        "invalid_records",
        "valid_records",
        (F.col("valid_records") - dedup_n).cast("long").alias("duplicate_records"),
        (dedup_n - kept_n).cast("long").alias("orphan_records"),
        kept_n.cast("long").alias("kept_records"),
    )


def duplicate_key_conflicts(validated: dict[Dataset, DataFrame]) -> DataFrame:
    """Dedup keys whose valid records disagree in the fields deduplication discards."""
    shapes = {
        CUSTOMERS.name: (F.lit(None).cast("string"), F.lit(None).cast("date"), F.struct("Name", "City")),
        PURCHASES.name: (F.col("Product"), F.col("PurchaseDate"), F.col("Amount")),
        FEEDBACK.name: (F.col("Feedback"), F.lit(None).cast("date"), F.col("Rating")),
    }
    parts = []
    for dataset, df in validated.items():
        item, item_date, variant = shapes[dataset.name]
        valid = df.filter(is_valid()).select(
            F.lit(dataset.name).alias("dataset"),
            "customer_key",
            item.alias("item"),
            item_date.alias("item_date"),
            F.to_json(F.struct(variant.alias("v"))).alias("variant"),
        )
        parts.append(valid)
    allv = reduce(DataFrame.unionByName, parts)
    # Count per (key, variant) first: a busy key is reduced map-side before the
    # per-key count of variants.
    per_variant = allv.groupBy("dataset", "customer_key", "item", "item_date", "variant").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_variant.groupBy("dataset", "customer_key", "item", "item_date").agg(
        F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.filter(F.col("variants") >= 2)


FOLDER_MONTH = r"\Araw/[^/]+/([0-9]{4})/([0-9]{2})/"


def late_file_uploads(files: DataFrame) -> DataFrame:
    """Files uploaded in a later month than the ``yyyy/MM`` folder of their key.

    ``files`` holds ``(dataset, source_file, uploaded_at)`` per file version.
    """
    year = F.regexp_extract("source_file", FOLDER_MONTH, 1)
    month = F.regexp_extract("source_file", FOLDER_MONTH, 2)
    folder = F.when(year != "", F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))
    tagged = files.withColumn("folder_month", folder)
    months_late = (F.year(F.to_date("uploaded_at")) * 12 + F.month(F.to_date("uploaded_at"))) - (
        F.year("folder_month") * 12 + F.month("folder_month")
    )
    return tagged.withColumn("months_late", months_late.cast("int")).filter(F.col("months_late") >= 1).select(
        "dataset", "source_file", "folder_month", "uploaded_at", "months_late"
    )


def purchase_backfills(valid_purchases: DataFrame, days: int = 90) -> DataFrame:
    """Per purchase file: valid purchases dated more than ``days`` before the upload."""
    lag = F.datediff(F.to_date("uploaded_at"), F.col("PurchaseDate"))
    per_file = valid_purchases.groupBy("source_file", "uploaded_at").agg(
        F.count(F.lit(1)).alias("valid_records"),
        F.count_if(lag > days).alias("backfilled_records"),
        F.min(F.when(lag > days, F.col("PurchaseDate"))).alias("oldest_purchase_date"),
    )
    return per_file.filter(F.col("backfilled_records") > 0)
