"""Record validation and the quarantine split.

Each validator keeps every input row and adds ``reject_reason``: the first rule
that fails, in a fixed order, or null when all pass. Rules are native Column
expressions evaluated in one projection, so validation is a map-only stage
with no shuffle; the valid and the quarantine side are two filters of the same
plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegate.datasets import CUSTOMERS, FEEDBACK, PURCHASES, Dataset
from lakegate.functions import jsonvalue as jv
from lakegate.functions.rules import digit_key, int_in_range, non_blank, parse_ymd_date

LINEAGE_COLS = ["source_file", "uploaded_at", "record_pos"]


def _others(df: DataFrame, *checked: str) -> list[str]:
    """The columns that no rule looks at; they are carried along, so that records stay whole."""
    return [c for c in df.columns if c not in (*LINEAGE_COLS, *checked)]


def evaluate_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add columns computed exactly once per row.

    A filter on a projected column is normally pushed below the projection by
    substituting the column's expression, so a filter on ``reject_reason``
    would re-evaluate every rule, and parse the JSON again, inside the scan's
    filter. A one-element ``inline`` generator is a boundary the optimizer does
    not push such filters through, so the rules run once and filters apply to
    their results.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose check is False, else null."""
    expr = None
    for name, ok in rules:
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr


def customer_rules(df: DataFrame) -> DataFrame:
    """Adds the rule outcomes of customer records as columns."""
    id_ok, key = digit_key(F.col("CustomerID"), strip=True)
    return df.select(
        "*",
        (F.col("CustomerID").isNotNull() & F.col("Name").isNotNull() & F.col("City").isNotNull()).alias("_present"),
        id_ok.alias("_id_ok"),
        key.alias("_key"),
        non_blank(F.col("Name")).alias("_name_ok"),
        non_blank(F.col("City")).alias("_city_ok"),
    )


def validate_customers(df: DataFrame) -> DataFrame:
    """Customer rules in order: required children, digits id (stripped), name, city."""
    checked = customer_rules(df)
    reason = first_failure(
        [
            ("missing_field", F.col("_present")),
            ("bad_id", F.col("_id_ok")),
            ("blank_name", F.col("_name_ok")),
            ("blank_city", F.col("_city_ok")),
        ]
    )
    out = evaluate_once(
        checked, [F.when(F.col("_id_ok"), F.col("_key")).alias("customer_key"), reason.alias("reject_reason")]
    )
    return out.select(
        *LINEAGE_COLS,
        "CustomerID",
        "Name",
        "City",
        *_others(df, "CustomerID", "Name", "City"),
        "customer_key",
        "reject_reason",
    )


PURCHASE_FIELDS = ("CustomerID", "Amount", "Product", "Date")


def purchase_rules(df: DataFrame) -> DataFrame:
    """Adds the rule outcomes and typed values of purchase elements as columns.

    Built in stages (parse, fields, values, verdicts) so each step refers to
    columns of the previous one rather than repeating field lookups.
    """
    jv.keep_repeated_keys(df.sparkSession)
    parsed = evaluate_once(df, [F.try_parse_json(F.col("element")).alias("_json")])
    fields = jv.with_json_fields(parsed, "element", "_json", PURCHASE_FIELDS)
    values = fields.select("*", jv.integer_value("CustomerID").alias("_integer_id")).select(
        "*",
        jv.digit_id_value("CustomerID", F.col("_integer_id"), F.col("element")).alias("_key"),
        jv.amount_value("Amount").alias("_amount_value"),
        parse_ymd_date(jv.field_text("Date")).alias("_date"),
    )
    amount_ok = jv.positive_amount_ok(F.col("_amount_value"))
    return values.select(
        "*",
        F.coalesce(F.col("_key").isNotNull(), F.lit(False)).alias("_id_ok"),
        amount_ok.alias("_amount_ok"),
        F.when(amount_ok, F.col("_amount_value")).alias("_amount"),
        non_blank(jv.field_text("Product")).alias("_product_ok"),
        jv.field_text("Product").alias("_product"),
        jv.field_text("Date").alias("_raw_date"),
        F.coalesce(F.col("_date").isNotNull(), F.lit(False)).alias("_date_ok"),
        reduce(lambda a, b: a & b, [jv.has_key(n) for n in PURCHASE_FIELDS]).alias("_present"),
    )


def validate_purchases(df: DataFrame) -> DataFrame:
    """Purchase rules in order: object, id, amount, product, date; typed values for valid rows."""
    checked = purchase_rules(df)
    reason = first_failure(
        [
            ("not_object", F.col("_is_object")),
            ("bad_id", F.col("_id_ok")),
            ("bad_amount", F.col("_amount_ok")),
            ("bad_product", F.col("_product_ok")),
            ("bad_date", F.col("_date_ok")),
        ]
    )
    valid = reason.isNull()
    out = evaluate_once(
        checked,
        [
            F.when(F.col("_id_ok"), F.col("_key")).alias("customer_key"),
            F.when(valid, F.col("_amount")).alias("Amount"),
            F.when(valid, F.col("_product")).alias("Product"),
            F.when(valid, F.col("_raw_date")).alias("PurchaseRawDate"),
            F.when(valid, F.col("_date")).alias("PurchaseDate"),
            reason.alias("reject_reason"),
        ],
    )
    return out.select(
        *LINEAGE_COLS,
        "element",
        *_others(df, "element"),
        "customer_key",
        "Amount",
        "Product",
        "PurchaseRawDate",
        "PurchaseDate",
        "reject_reason",
    )


def feedback_rules(df: DataFrame) -> DataFrame:
    id_ok, key = digit_key(F.col("CustomerID"))
    rating_ok, rating = int_in_range(F.col("Rating"), 1, 5)
    return df.select(
        "*",
        id_ok.alias("_id_ok"),
        key.alias("_key"),
        rating_ok.alias("_rating_ok"),
        rating.alias("_rating"),
        non_blank(F.col("Feedback")).alias("_text_ok"),
        (F.col("CustomerID").isNotNull() & F.col("Rating").isNotNull() & F.col("Feedback").isNotNull()).alias(
            "_present"
        ),
    )


def validate_feedback(df: DataFrame) -> DataFrame:
    """Feedback rules in order: digits id (not stripped), rating 1..5, non-blank text."""
    checked = feedback_rules(df)
    reason = first_failure(
        [
            ("bad_id", F.col("_id_ok")),
            ("bad_rating", F.col("_rating_ok")),
            ("blank_feedback", F.col("_text_ok")),
        ]
    )
    valid = reason.isNull()
    out = evaluate_once(
        checked,
        [
            F.when(valid, F.col("_key")).alias("customer_key"),
            F.when(valid, F.col("_rating")).alias("_typed_rating"),
            reason.alias("reject_reason"),
        ],
    )
    return out.select(
        *LINEAGE_COLS,
        "CustomerID",
        F.col("Rating").alias("RawRating"),
        "Feedback",
        *_others(df, "CustomerID", "Rating", "Feedback"),
        "customer_key",
        F.col("_typed_rating").alias("Rating"),
        "reject_reason",
    )


VALIDATORS = {
    CUSTOMERS.name: validate_customers,
    PURCHASES.name: validate_purchases,
    FEEDBACK.name: validate_feedback,
}


def validate(df: DataFrame, dataset: Dataset) -> DataFrame:
    return VALIDATORS[dataset.name](df)


def raw_record_json(dataset: Dataset) -> Column:
    """The record's original values: the element text, or a JSON object of the raw string fields."""
    if dataset is PURCHASES:
        return F.col("element")
    fields = [F.col(c) if c != "Rating" else F.col("RawRating").alias("Rating") for c in dataset.raw_fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def quarantine_split(validated: dict[Dataset, DataFrame]) -> DataFrame:
    """One row per record with its side ('valid' or 'quarantine'), reason and original values."""
    parts = []
    for dataset, df in validated.items():
        parts.append(
            df.select(
                F.lit(dataset.name).alias("dataset"),
                *LINEAGE_COLS,
                F.when(F.col("reject_reason").isNull(), "valid").otherwise("quarantine").alias("side"),
                "reject_reason",
                raw_record_json(dataset).alias("raw"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def valid_side(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject_reason").isNull())


def quarantine_side(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reject_reason").isNotNull())
