"""Edge cases of the record rules, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from lakegate.operators.validate import validate_customers, validate_feedback, validate_purchases
from tests.records import customers, feedback, purchases


def reasons(df):
    return [r["reject_reason"] for r in df.orderBy("record_pos").collect()]


def test_customer_ids(spark):
    rows = [
        (" 2 ", "Bo", "Oslo"),  # surrounding spaces are stripped
        ("007", "Di", "Rome"),  # leading zeros allowed
        ("²", "Su", "Bern"),  # superscript two
        ("１２", "Fw", "Kyiv"),  # full-width digits
        ("99999999999999999999", "Big", "Lima"),  # beyond 64 bits
        ("-2", "Ne", "Nice"),
        ("2.0", "Fr", "Oslo"),
        ("", "Em", "Oslo"),
        (" 12\t", "Nb", "Oslo"),  # no-break space and tab around the id
    ]
    out = validate_customers(customers(spark, rows))
    assert reasons(out) == [None, None, "bad_id", "bad_id", "bad_id", "bad_id", "bad_id", "bad_id", None]
    keys = [r["customer_key"] for r in out.orderBy("record_pos").collect()]
    assert keys[0] == 2 and keys[1] == 7 and keys[8] == 12


def test_customer_rule_order_and_blanks(spark):
    rows = [
        (None, "A", "B"),
        ("1", None, "B"),
        ("x", "A", None),  # missing beats a bad id
        ("1", "\t  ", "B"),  # tabs and no-break spaces are blank
        ("1", "A", "   "),
        ("1", "A", "B"),
    ]
    out = validate_customers(customers(spark, rows))
    assert reasons(out) == ["missing_field", "missing_field", "missing_field", "blank_name", "blank_city", None]


@pytest.mark.parametrize(
    "element,reason",
    [
        ('{"CustomerID": 1, "Amount": 100.0, "Product": "Laptop", "Date": "2024-01-05"}', None),
        ('{"CustomerID": "2", "Amount": "40", "Product": "Desk", "Date": "2024-1-5"}', None),
        ('{"CustomerID": 3, "Amount": "1e2", "Product": "Pen", "Date": "2024-03-02"}', None),
        ('{"CustomerID": 3, "Amount": 0.001, "Product": "Pen", "Date": "2024-03-02"}', None),
        ('{"CustomerID": " 2 ", "Amount": 1, "Product": "P", "Date": "2024-01-05"}', "bad_id"),
        ('{"CustomerID": -2, "Amount": 1, "Product": "P", "Date": "2024-01-05"}', "bad_id"),
        ('{"CustomerID": 2.0, "Amount": 1, "Product": "P", "Date": "2024-01-05"}', "bad_id"),
        ('{"CustomerID": "²", "Amount": 1, "Product": "P", "Date": "2024-01-05"}', "bad_id"),
        ('{"CustomerID": 12345678901234567890, "Amount": 1, "Product": "P", "Date": "2024-01-05"}', "bad_id"),
        ('{"Amount": 9, "Product": "Lamp", "Date": "2024-03-06"}', "bad_id"),
        ('{"CustomerID": 2, "Amount": 0, "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": -1, "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": null, "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": "abc", "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": "1d", "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": "NaN", "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": "inf", "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": true, "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": "1_0", "Product": "Lamp", "Date": "2024-03-04"}', "bad_amount"),
        ('{"CustomerID": 2, "Amount": 9, "Product": " ", "Date": "2024-03-05"}', "bad_product"),
        ('{"CustomerID": 2, "Amount": 9, "Product": 123, "Date": "2024-03-05"}', "bad_product"),
        ('{"CustomerID": 2, "Amount": 9, "Product": "Lamp", "Date": "2023-02-29"}', "bad_date"),
        ('{"CustomerID": 2, "Amount": 9, "Product": "Lamp", "Date": "0000-01-05"}', "bad_date"),
        ('{"CustomerID": 2, "Amount": 9, "Product": "Lamp", "Date": "2024-01-05 x"}', "bad_date"),
        ('{"CustomerID": 2, "Amount": 9, "Product": "Lamp", "Date": "2024"}', "bad_date"),
        ('{"CustomerID": 2, "Amount": 9, "Product": "Lamp", "Date": "05/01/2024"}', "bad_date"),
        ('{"CustomerID": 2, "Amount": 9, "Product": "Lamp", "Date": "2024-001-05"}', "bad_date"),
        ('{"CustomerID": 2, "Amount": 9, "Product": "Lamp", "Date": 20240105}', "bad_date"),
        ('{"CustomerID": -0, "Amount": 9, "Product": "Lamp", "Date": "2024-03-04"}', "bad_id"),
        ('{"CustomerID": 0, "Amount": 9, "Product": "Lamp", "Date": "2024-03-04"}', None),
        ('{"CustomerID": 2, "CustomerID": 3, "Amount": 9, "Product": "Lamp", "Date": "2024-03-04"}', None),
        ("5", "not_object"),
        ("null", "not_object"),
        ('"see attached"', "not_object"),
        ("[1, 2]", "not_object"),
        ('{"CustomerID": 2, "Amount": 9', "not_object"),  # made-up truncated element
    ],
)
def test_purchase_rules(spark, element, reason):
    out = validate_purchases(purchases(spark, [element])).first()
    assert out["reject_reason"] == reason


def test_purchase_typed_values(spark):
    out = validate_purchases(
        purchases(spark, ['{"CustomerID": "007", "Amount": "2e2", "Product": "Pen", "Date": "2024-1-5", "Extra": [1]}'])
    ).first()
    assert out["customer_key"] == 7 and out["Amount"] == 200.0
    assert out["PurchaseRawDate"] == "2024-1-5" and str(out["PurchaseDate"]) == "2024-01-05"


@pytest.mark.parametrize(
    "row,reason",
    [
        (("1", "5", "Great"), None),
        (("1", " 4 ", "ok"), None),
        (("1", "+4", "ok"), None),
        (("1", "0", "ok"), "bad_rating"),
        (("1", "6", "ok"), "bad_rating"),
        (("1", "4.0", "ok"), "bad_rating"),
        (("1", "", "ok"), "bad_rating"),
        (("1", "five", "ok"), "bad_rating"),
        (("1", None, "ok"), "bad_rating"),
        (("1", "3"), "blank_feedback"),  # row cut short after the rating
        (("1", "3", " \t"), "blank_feedback"),
        ((" 1", "3", "ok"), "bad_id"),
        (("u1", "3", "ok"), "bad_id"),
        (("x", "3", "Fine"), "bad_id"),
    ],
)
def test_feedback_rules(spark, row, reason):
    out = validate_feedback(feedback(spark, [row])).first()
    assert out["reject_reason"] == reason


def test_feedback_keeps_text(spark):
    text = '  Line one,\nline "two"  '
    out = validate_feedback(feedback(spark, [("5", "2", text)])).first()
    assert out["Feedback"] == text and out["Rating"] == 2 and out["customer_key"] == 5


def test_filter_on_reason_does_not_reparse(spark):
    """The valid-side filter applies to computed reasons, not to re-inlined rules."""
    df = validate_purchases(purchases(spark, ['{"CustomerID": 1, "Amount": 1, "Product": "P", "Date": "2024-01-01"}']))
    plan = df.filter(F.col("reject_reason").isNull())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") <= 1


def test_an_id_is_converted_once(spark):
    checked = validate_purchases(purchases(spark, ['{"CustomerID": 7, "Amount": 1, "Product": "P", "Date": "2024-01-05"}']))
    assert checked.first()["customer_key"] == 7
    optimized = checked._jdf.queryExecution().optimizedPlan().toString()
    assert sum(part.split(")")[0].count("LongType") for part in optimized.split("try_variant_get(")[1:]) == 1
