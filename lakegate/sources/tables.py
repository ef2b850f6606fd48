"""Record tables stored as Parquet, read with declared schemas.

The three record tables hold each raw file's records as a reader sees them,
one row per record with its lineage, every field raw text. Reading them with a
declared schema avoids an inference pass and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakegate.datasets import CUSTOMERS, FEEDBACK, PURCHASES, TABLE_SCHEMAS, Dataset
from lakegate.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class RecordTables:
    """The raw records of the three datasets."""

    customers: DataFrame
    purchases: DataFrame
    feedback: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RecordTables":
        return cls(
            customers=read_table(spark, folder, CUSTOMERS.name),
            purchases=read_table(spark, folder, PURCHASES.name),
            feedback=read_table(spark, folder, FEEDBACK.name),
        )

    def of(self, dataset: Dataset) -> DataFrame:
        return {CUSTOMERS.name: self.customers, PURCHASES.name: self.purchases, FEEDBACK.name: self.feedback}[
            dataset.name
        ]

    def items(self):
        return [(d, self.of(d)) for d in (CUSTOMERS, PURCHASES, FEEDBACK)]
