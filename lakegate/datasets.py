"""Declared shape and rules of the three raw datasets.

Each dataset is one preset of the same description: the table that holds its raw
records, the file suffix that selects its format, its raw string fields, the
fields its validator requires, and the key that deduplication keeps unique.
Every raw record carries its lineage: the object key it came from
(``source_file``), the time that version of the file was stored
(``uploaded_at``) and its 1-based position in that version (``record_pos``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LINEAGE = ("source_file", "uploaded_at", "record_pos")

# First-arrival order used by every deduplication step.
ARRIVAL_ORDER = ("uploaded_at", "source_file", "record_pos")


@dataclass(frozen=True)
class Dataset:
    name: str
    suffix: str
    fmt: str
    raw_fields: tuple[str, ...]
    dedup_key: tuple[str, ...]

    @property
    def table(self) -> str:
        return self.name


CUSTOMERS = Dataset(
    name="customer_details",
    suffix=".xml",
    fmt="xml",
    raw_fields=("CustomerID", "Name", "City", "Email"),
    dedup_key=("customer_key",),
)

PURCHASES = Dataset(
    name="purchases",
    suffix=".json",
    fmt="json",
    raw_fields=("element",),
    dedup_key=("customer_key", "Product", "PurchaseDate"),
)

FEEDBACK = Dataset(
    name="feedback",
    suffix=".csv",
    fmt="csv",
    raw_fields=("CustomerID", "Rating", "Feedback", "Channel"),
    dedup_key=("customer_key", "Feedback"),
)

DATASETS = (CUSTOMERS, PURCHASES, FEEDBACK)
BY_NAME = {d.name: d for d in DATASETS}
BY_SUFFIX = {d.suffix: d for d in DATASETS}


def _lineage_fields() -> list[T.StructField]:
    return [
        T.StructField("source_file", T.StringType()),
        T.StructField("record_pos", T.IntegerType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]


ADDRESS = T.StructType(
    [
        T.StructField("Street", T.StringType()),
        T.StructField("PostalCode", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

# Declared schemas of the record tables: raw values stay strings so that a bad
# value survives into quarantine; nothing is inferred.
CUSTOMER_DETAILS_SCHEMA = T.StructType(
    _lineage_fields()
    + [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Email", T.StringType()),
        T.StructField("Phones", T.ArrayType(T.StringType())),
        T.StructField("Address", ADDRESS),
    ]
)

PURCHASES_SCHEMA = T.StructType(_lineage_fields() + [T.StructField("element", T.StringType())])

FEEDBACK_SCHEMA = T.StructType(
    _lineage_fields()
    + [
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Rating", T.StringType()),
        T.StructField("Feedback", T.StringType()),
        T.StructField("Channel", T.StringType()),
    ]
)

LANDED_OBJECTS_SCHEMA = T.StructType(
    [
        T.StructField("notice_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RUN_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("dq_score", T.DoubleType()),
        T.StructField("error_count", T.LongType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("xml_path", T.StringType()),
        T.StructField("json_path", T.StringType()),
        T.StructField("csv_path", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

OPS_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("namespace", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

TONE_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("rater", T.StringType()),
    ]
)

FILE_BODIES_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("stored_at", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

TABLE_SCHEMAS = {
    "customer_details": CUSTOMER_DETAILS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "feedback": FEEDBACK_SCHEMA,
    "landed_objects": LANDED_OBJECTS_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
    "ops_metrics": OPS_METRICS_SCHEMA,
    "tone_labels": TONE_LABELS_SCHEMA,
    "file_bodies": FILE_BODIES_SCHEMA,
}
