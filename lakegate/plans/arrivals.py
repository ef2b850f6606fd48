"""Queries over the object-created notices of the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.operators import arrivals
from lakegate.sources.tables import read_table


def _notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_objects")


def dedupe_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.dedupe_notifications(_notices(spark, tables_dir))


def current_object_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.current_object_versions(_notices(spark, tables_dir))


def scan_zone_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.scan_zone_by_format(_notices(spark, tables_dir))


def unsupported_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.unsupported_arrivals(_notices(spark, tables_dir))


def notice_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.notice_delivery_lag(_notices(spark, tables_dir))
