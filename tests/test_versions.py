"""The latest upload of each file is in force; suffixes select datasets case-sensitively."""

import datetime as dt

from lakegate.datasets import CUSTOMERS
from lakegate.operators.versions import processed
from tests.records import customers

T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 3, 1)


def test_reupload_replaces_and_suffix_selects(spark):
    old = customers(spark, [("1", "A", "B"), ("2", "C", "D")], source="raw/customer_details/a.xml", at=T1)
    new = customers(spark, [("1", "A", "B")], source="raw/customer_details/a.xml", at=T2)
    upper = customers(spark, [("3", "E", "F")], source="raw/customer_details/b.XML", at=T1)
    other = customers(spark, [("4", "G", "H")], source="raw/customer_details/c.xml", at=T1)
    rows = processed(old.unionByName(new).unionByName(upper).unionByName(other), CUSTOMERS)
    got = sorted((r["source_file"], r["uploaded_at"], r["CustomerID"]) for r in rows.collect())
    assert got == [("raw/customer_details/a.xml", T2, "1"), ("raw/customer_details/c.xml", T1, "4")]
