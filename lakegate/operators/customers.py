"""What is known of each customer over time, and how valuable they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakegate.operators.ordering import running_sum

PROFILE_COLUMNS = ["Name", "City", "TotalSpend", "PurchaseCount", "LastPurchaseDate", "AvgRating", "FeedbackCount"]
SCORES = 5


def _worse(customers: DataFrame, value: str, chunk: Column) -> DataFrame:
    """``worse``: for each distinct ``value``, how many customers have a smaller one."""
    counts = customers.groupBy(value).agg(F.count("*").alias("n"))
    summed = running_sum(counts, order=[value], chunk=chunk, values=["n"])
    return summed.select(value, (F.col("running_n") - F.col("n")).alias("worse"))


def rfm_scores(purchase_roll: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought.

    A score tells which fifth of all customers is worse; equal values score alike.
    Customers are counted per distinct value first, and these are ordered in
    chunks, so no task ranks all customers.
    """
    total = F.struct(F.count("*").alias("customers"), F.max("LastPurchaseDate").alias("last_date"))
    overall = purchase_roll.agg(total).scalar()
    scored = purchase_roll.withColumn("recency_days", F.date_diff(overall["last_date"], "LastPurchaseDate"))
    for name, value, chunk in [
        ("recency_score", "LastPurchaseDate", F.col("LastPurchaseDate")),
        ("frequency_score", "PurchaseCount", F.floor(1000 * F.log2("PurchaseCount"))),
        ("monetary_score", "TotalSpend", F.floor(1000 * F.log2("TotalSpend"))),
    ]:
        score = 1 + F.floor(SCORES * F.col("worse") / overall["customers"])
        scored = scored.join(_worse(purchase_roll, value, chunk), value).withColumn(name, score.cast("int")).drop("worse")
    return scored.select("CustomerID", "recency_days", "recency_score", "frequency_score", "monetary_score")


def customer_history(records: DataFrame) -> DataFrame:
    """Each customer's name, city and e-mail with the time from which and until which they held.

    ``records`` are valid customer records. Of a customer's records stored at the
    same time the last counts. Details that come back after a change are a new
    version; the latest version has no ``valid_to``.
    """
    details = F.struct("Name", "City", "Email")
    last = F.max_by(details, F.struct("source_file", "record_pos"))
    states = records.groupBy("customer_key", "uploaded_at").agg(last.alias("details"))
    by_time = Window.partitionBy("customer_key").orderBy("uploaded_at")
    before = states.select("*", F.lag("details").over(by_time).alias("before"))
    changes = before.where(~F.col("details").eqNullSafe(F.col("before")))
    return changes.select(
        "customer_key",
        F.row_number().over(by_time).alias("version"),
        "details.*",
        F.col("uploaded_at").alias("valid_from"),
        F.lead("uploaded_at").over(by_time).alias("valid_to"),
    )


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers whose profile was added, removed or changed, with the profile as it is now."""
    old = before.select("CustomerID", F.struct(*PROFILE_COLUMNS).alias("old"))
    new = after.select("CustomerID", F.struct(*PROFILE_COLUMNS).alias("new"))
    both = old.join(new, "CustomerID", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select("CustomerID", change.alias("change"), "new.*")
