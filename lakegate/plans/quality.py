"""Data-quality queries over the processed records (current version of each supported file)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegate.datasets import CUSTOMERS, FEEDBACK, PURCHASES
from lakegate.operators import drift, quality
from lakegate.plans.golden import GoldenBuild, build
from lakegate.session import work_folder
from lakegate.sources.metrics import append_metrics, read_metrics
from lakegate.sources.tables import RecordTables


def _records(b: GoldenBuild, *cols: str) -> DataFrame:
    return quality.tag(b.validated_all, *cols)


def dq_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_score(_records(build(spark, tables_dir)))


def zone_record_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.zone_record_totals(_records(build(spark, tables_dir)))


def dq_score_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dq_score_per_file(_records(build(spark, tables_dir)))


def quarantine_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quarantine_reason_summary(_records(build(spark, tables_dir)))


def validation_failure_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a metric row for each file with invalid records to a metrics table, and return the table."""
    path = work_folder(spark, "metrics")
    append_metrics(quality.validation_failure_metrics(_records(build(spark, tables_dir))), path)
    return read_metrics(spark, path).drop("month")


def record_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = build(spark, tables_dir)
    deduplicated = {CUSTOMERS: b.customers, PURCHASES: b.deduplicated(PURCHASES), FEEDBACK: b.deduplicated(FEEDBACK)}
    kept = {CUSTOMERS: b.customers, PURCHASES: b.purchases, FEEDBACK: b.feedback}
    return quality.record_reconciliation(_records(b), deduplicated, kept)


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_key_conflicts(build(spark, tables_dir).validated_all)


def late_file_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current supported files uploaded in a later month than their folder names."""
    b = build(spark, tables_dir)
    files = [df.select(F.lit(d.name).alias("dataset"), "source_file", "uploaded_at").distinct() for d, df in b.records.items()]
    return quality.late_file_uploads(reduce(DataFrame.unionByName, files))


def purchase_backfills(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Purchase files whose valid purchases include ones dated more than ``days`` before the upload."""
    return quality.purchase_backfills(build(spark, tables_dir).valid(PURCHASES), days)


def purchase_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields and value types of all purchase records and since when, to notice a sender's format change."""
    return drift.schema_drift(RecordTables.from_folder(spark, tables_dir).purchases)
