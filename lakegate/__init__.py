"""lakegate: validate, quarantine, conform and publish customer data on Spark.

Raw customer profiles (XML), purchases (JSON arrays) and feedback (CSV) land in a
raw zone. lakegate checks every record against declared rules, routes valid and
invalid records to their zones, scores data quality, deduplicates and joins the
three datasets into one golden analytics table with per-customer rollups and a
sentiment label, and publishes it to files or a JDBC database, together with
run-audit, alert and report tables.

Everything is expressed with Spark DataFrames and Structured Streaming:

- ``lakegate.functions``  Column-level rules and scalar functions.
- ``lakegate.operators``  DataFrame -> DataFrame building blocks.
- ``lakegate.sources``    readers and writers for tables, files, zones and JDBC.
- ``lakegate.plans``      named end-to-end queries and jobs over a table folder.
- ``lakegate.streaming``  incremental versions of the arrival and alert jobs.
"""

from lakegate.datasets import CUSTOMERS, FEEDBACK, PURCHASES, DATASETS, Dataset

__all__ = ["CUSTOMERS", "FEEDBACK", "PURCHASES", "DATASETS", "Dataset"]
