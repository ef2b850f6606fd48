"""Conforming the clean datasets: referential filter, rollups and the customer join.

All joins are equi-joins, mostly on the customer key. No large side is forced to
broadcast: customers can be many, so Spark picks the strategy. A few busy accounts hold
a large share of purchases, and a few texts a large share of feedback. ``busy_keys``
finds them; their rows are then joined by key and part, in as many parts as they have
rows for, with the other side repeated for each part. All other keys have one part.
Rollups are aggregated before they are joined, and joined at customer grain before the
purchase x feedback fan-out, so the fan-out only happens once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.operators.sums import UNIT, exact_total, with_units
from lakegate.session import cut_lineage

#: A task joins about so many rows of one key at most.
ROWS_PER_PART = 1_000_000
#: The share of rows in which busy keys are looked for. It decides how work is dealt out, never a result.
SAMPLED = 0.01

WIDE_COLUMNS = [
    "CustomerID",
    "Name",
    "City",
    "Amount",
    "Product",
    "PurchaseRawDate",
    "PurchaseDate",
    "Rating",
    "Feedback",
]
ROLLUP_COLUMNS = ["TotalSpend", "PurchaseCount", "LastPurchaseDate", "AvgRating", "FeedbackCount"]
GOLDEN_COLUMNS = WIDE_COLUMNS + ROLLUP_COLUMNS + ["Sentiment"]


def distinct_keys(customers: DataFrame, key: str = "customer_key") -> DataFrame:
    return customers.select(key).distinct()


def busy_keys(sampled: DataFrame, key: str) -> DataFrame | None:
    """The keys with more rows than one task should join, and in how many parts to join theirs.

    ``sampled`` is a share of ``SAMPLED`` of all rows. Of these there are at least
    ``ROWS_PER_PART`` for each busy key, so that the result is small enough to
    broadcast whatever the size of the table. Null if there is no busy key.
    """
    parts = F.ceil(F.col("count") / (SAMPLED * ROWS_PER_PART)).cast("int").alias("_parts")
    busy = cut_lineage(sampled.where(F.col(key).isNotNull()).groupBy(key).count().select(key, parts).where("_parts > 1"))
    return None if busy.isEmpty() else busy


def _dealt(df: DataFrame, busy: DataFrame | None, key: str, *by: str) -> DataFrame:
    """Adds ``_part``: the part of its key that a row belongs to, by the columns that tell a key's rows apart."""
    if busy is None:
        return df.withColumn("_part", F.lit(0))
    parts = F.coalesce("_parts", F.lit(1))
    marked = df.join(F.broadcast(busy.withColumnRenamed(busy.columns[0], key)), key, "left")
    return marked.select(*df.columns, F.pmod(F.xxhash64(*by), parts).cast("int").alias("_part"))


def _for_each_part(df: DataFrame, busy: DataFrame | None, key: str) -> DataFrame:
    if busy is None:
        return df.withColumn("_part", F.lit(0))
    parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    marked = df.join(F.broadcast(busy.withColumnRenamed(busy.columns[0], key)), key, "left")
    return marked.select(*df.columns, F.explode(parts).alias("_part"))


def known_only(
    facts: DataFrame, keys: DataFrame, key: str = "customer_key", busy: DataFrame | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Rows whose customer is known: a semi join, so no row is repeated.

    ``by`` names columns that tell a ``busy`` customer's rows apart.
    """
    known = _for_each_part(keys.select(key), busy, key)
    return _dealt(facts, busy, key, *by).join(known, [key, "_part"], "left_semi").select(facts.columns)


def with_city(purchases: DataFrame, customers: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Known customers' purchases with the customer's city."""
    parts = _dealt(purchases, busy, "customer_key", "Product", "PurchaseDate")
    cities = _for_each_part(customers.select("customer_key", "City"), busy, "customer_key")
    return parts.join(cities, ["customer_key", "_part"]).drop("_part")


def purchase_rollup(purchases: DataFrame) -> DataFrame:
    """Per customer: total spend, number of purchases and last purchase date."""
    units = with_units(purchases, "Amount").groupBy(F.col("customer_key").alias("CustomerID"), UNIT).agg(
        F.sum("_amount").alias("_amount"), F.count("*").alias("purchases"), F.max("PurchaseDate").alias("last")
    )
    return units.groupBy("CustomerID").agg(
        exact_total().alias("TotalSpend"),
        F.sum("purchases").alias("PurchaseCount"),
        F.max("last").alias("LastPurchaseDate"),
    )


def feedback_rollup(feedback: DataFrame) -> DataFrame:
    """Per customer: average rating and number of feedback rows with text."""
    return feedback.groupBy(F.col("customer_key").alias("CustomerID")).agg(
        F.avg("Rating").cast("double").alias("AvgRating"),
        F.count("Feedback").alias("FeedbackCount"),
    )


def customer_profiles(customers: DataFrame, purchase_roll: DataFrame, feedback_roll: DataFrame) -> DataFrame:
    """One row per customer with both rollups; customers without activity keep nulls."""
    c = customers.select(F.col("customer_key").alias("CustomerID"), "Name", "City")
    return c.join(purchase_roll, "CustomerID", "left").join(feedback_roll, "CustomerID", "left")


def _purchase_side(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        F.col("customer_key").alias("CustomerID"), "Amount", "Product", "PurchaseRawDate", "PurchaseDate"
    )


def _feedback_side(feedback: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return feedback.select(F.col("customer_key").alias("CustomerID"), "Rating", "Feedback", *extra)


def join_customer_details(
    customers: DataFrame, purchases: DataFrame, feedback: DataFrame, busy: DataFrame | None = None
) -> DataFrame:
    """Every purchase of a customer paired with every feedback row; customers lacking either keep nulls.

    ``purchases`` and ``feedback`` are those of known customers. Customers without
    purchases are joined apart, so that a busy customer's purchases can be spread.
    If the feedback is labelled, its ``Sentiment`` comes last.
    """
    labels = tuple(c for c in feedback.columns if c == "Sentiment")
    c = customers.select(F.col("customer_key").alias("CustomerID"), "Name", "City")
    bought, notes = _purchase_side(purchases), _feedback_side(feedback, labels)
    parts = _dealt(bought, busy, "CustomerID", "Product", "PurchaseDate")
    parts = parts.join(_for_each_part(c, busy, "CustomerID"), ["CustomerID", "_part"])
    buyers = parts.join(_for_each_part(notes, busy, "CustomerID"), ["CustomerID", "_part"], "left").drop("_part")
    others = c.join(bought.select("CustomerID").distinct(), "CustomerID", "left_anti").join(notes, "CustomerID", "left")
    return buyers.unionByName(others, allowMissingColumns=True).select(*WIDE_COLUMNS, *labels)


def attach_rollups(
    wide: DataFrame, purchase_roll: DataFrame, feedback_roll: DataFrame, busy: DataFrame | None = None
) -> DataFrame:
    """Repeat each customer's rollups on all their rows."""
    rolls = _for_each_part(purchase_roll.join(feedback_roll, "CustomerID", "full"), busy, "CustomerID")
    parts = _dealt(wide, busy, "CustomerID", "Product", "PurchaseDate", "Feedback")
    return parts.join(rolls, ["CustomerID", "_part"], "left").select(*wide.columns, *ROLLUP_COLUMNS)


def drop_incomplete_rows(wide: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column (or in ``subset``)."""
    return wide.dropna(how="any", subset=subset)


def attach_sentiment(wide: DataFrame, labels: DataFrame, frequent: DataFrame | None = None) -> DataFrame:
    """Join each row with the stored label of exactly its own feedback text, or ``Unknown``; ``frequent`` has the busy texts.

    The other columns tell the rows with a text apart, whether they are feedback or pairs with purchases.
    """
    parts = _dealt(wide, frequent, "Feedback", *(c for c in wide.columns if c != "Feedback"))
    known = _for_each_part(labels.select("Feedback", "Sentiment"), frequent, "Feedback")
    label = F.coalesce("Sentiment", F.lit("Unknown")).alias("Sentiment")
    return parts.join(known, ["Feedback", "_part"], "left").select(*wide.columns, label)


def complete_customers(customers: DataFrame, purchase_roll: DataFrame, feedback_roll: DataFrame) -> DataFrame:
    """Customers with at least one known purchase and one known feedback row, with their rollups.

    This is the customer grain of the golden table: inner joins select exactly
    the customers whose fan-out rows survive ``drop_incomplete_rows``.
    """
    c = customers.select(F.col("customer_key").alias("CustomerID"), "Name", "City")
    return c.join(purchase_roll, "CustomerID").join(feedback_roll, "CustomerID")


def fan_out(
    complete: DataFrame, purchases: DataFrame, labelled_feedback: DataFrame, busy: DataFrame | None = None
) -> DataFrame:
    """Pair each complete customer's purchases with their labelled feedback rows."""
    parts = _dealt(_purchase_side(purchases), busy, "CustomerID", "Product", "PurchaseDate")
    with_purchases = parts.join(_for_each_part(complete, busy, "CustomerID"), ["CustomerID", "_part"])
    notes = _for_each_part(_feedback_side(labelled_feedback, ("Sentiment",)), busy, "CustomerID")
    rows = with_purchases.join(notes, ["CustomerID", "_part"])
    return rows.select(*GOLDEN_COLUMNS)
