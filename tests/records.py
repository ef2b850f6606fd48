"""Small record tables built inside tests."""

import datetime as dt

from lakegate.datasets import CUSTOMER_DETAILS_SCHEMA, FEEDBACK_SCHEMA, PURCHASES_SCHEMA
from lakegate.sources.tables import RecordTables

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def customers(spark, rows, source="raw/customer_details/c.xml", at=T0):
    data = [(source, i + 1, at, *(list(r) + [None] * (4 - len(r))), None, None) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, CUSTOMER_DETAILS_SCHEMA)


def purchases(spark, elements, source="raw/purchases/p.json", at=T0):
    return spark.createDataFrame([(source, i + 1, at, e) for i, e in enumerate(elements)], PURCHASES_SCHEMA)


def feedback(spark, rows, source="raw/feedback/f.csv", at=T0):
    data = [(source, i + 1, at, *(list(r) + [None] * (4 - len(r)))) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, FEEDBACK_SCHEMA)


def record_tables(spark, c, p, f) -> RecordTables:
    return RecordTables(customers(spark, c), purchases(spark, p), feedback(spark, f))
