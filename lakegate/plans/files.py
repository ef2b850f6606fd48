"""File sinks: validated records written in their source format and read back.

Each sink writes the valid records of the current version of each supported
file into a fresh folder, one folder per source file with the records in
file order, and returns the folder as read back, so the round trip itself is
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegate.datasets import CUSTOMERS, FEEDBACK, PURCHASES
from lakegate.operators.validate import valid_side, validate
from lakegate.operators.versions import processed
from lakegate.session import work_folder
from lakegate.sources import files
from lakegate.sources.tables import RecordTables


def _valid(spark: SparkSession, tables_dir: str, dataset) -> DataFrame:
    table = RecordTables.from_folder(spark, tables_dir).of(dataset)
    return valid_side(validate(processed(table, dataset), dataset))


def sink_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "sinks/xml")
    files.write_xml(_valid(spark, tables_dir, CUSTOMERS), out, extra=files.CUSTOMER_NESTED)
    back = files.read_xml(spark, out, extra=files.CUSTOMER_NESTED)
    return back.select("source_file", "record_pos", *files.CUSTOMER_FIELDS, *files.CUSTOMER_NESTED)


def sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "sinks/json")
    files.write_json_lines(_valid(spark, tables_dir, PURCHASES), out)
    return files.read_json_lines(spark, out).select("source_file", "record_pos", "element")


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "sinks/csv")
    valid = _valid(spark, tables_dir, FEEDBACK).drop("Rating").withColumnRenamed("RawRating", "Rating")
    files.write_csv(valid, out)
    return files.read_csv(spark, out).select("source_file", "record_pos", *files.FEEDBACK_FIELDS)
