"""Dashboard tables over the golden build.

The golden table repeats every customer's rollups on each of their
purchase x feedback rows, so a plain sum over it is wrong. Each report
therefore works at its own grain — customer or feedback row — taken from the
clean inputs of the golden table before the fan-out, which is the same data
without the P x F blow-up. ``*_from_golden`` variants undo the fan-out of an
already built golden table with a distinct at the report's grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.operators.conform import with_city
from lakegate.operators.sums import UNIT, exact_total, with_units


def total_spend_by_city(customers: DataFrame) -> DataFrame:
    """``customers``: one row per golden customer with City and TotalSpend."""
    units = with_units(customers.select("City", "TotalSpend"), "TotalSpend").groupBy("City", UNIT).agg(
        F.sum("_amount").alias("_amount"), F.count("*").alias("n")
    )
    return units.groupBy("City").agg(F.sum("n").alias("customers"), exact_total().alias("total_spend"))


def monthly_spend_by_city(customers: DataFrame, purchases: DataFrame, busy: DataFrame | None = None) -> DataFrame:
    """Spend, purchases and distinct buyers per city and month; ``month`` is its first day."""
    bought = with_city(purchases, customers, busy).select("City", F.trunc("PurchaseDate", "month").alias("month"), "customer_key", "Amount")
    # A buyer's purchases of a month are one row for each unit; the buyer counts with the lowest.
    buyer = with_units(bought, "Amount").groupBy("City", "month", "customer_key", UNIT).agg(
        F.sum("_amount").alias("_amount"), F.count("*").alias("purchases")
    )
    lowest = F.min(UNIT).over(Window.partitionBy("City", "month", "customer_key"))
    units = buyer.withColumn("counts", F.col(UNIT) == lowest).groupBy("City", "month", UNIT).agg(
        F.sum("_amount").alias("_amount"), F.sum("purchases").alias("purchases"), F.count_if("counts").alias("buyers")
    )
    return units.groupBy("City", "month").agg(
        exact_total().alias("spend"), F.sum("purchases").alias("purchases"), F.sum("buyers").alias("buyers")
    )


def avg_rating_by_city(feedback_rows: DataFrame) -> DataFrame:
    """``feedback_rows``: one row per golden (CustomerID, Feedback) with City and Rating."""
    return feedback_rows.groupBy("City").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("Rating").cast("double").alias("avg_rating")
    )


def sentiment_distribution(feedback_rows: DataFrame) -> DataFrame:
    """``feedback_rows``: one row per golden (CustomerID, Feedback) with Sentiment."""
    counts = feedback_rows.groupBy("Sentiment").agg(F.count(F.lit(1)).alias("n"))
    # One row per label, so the total is a window over at most a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("Sentiment", "n", (F.col("n") / total).cast("double").alias("share"))


def total_spend_from_golden(golden: DataFrame) -> DataFrame:
    return total_spend_by_city(golden.select("CustomerID", "City", "TotalSpend").distinct())


def avg_rating_from_golden(golden: DataFrame) -> DataFrame:
    return avg_rating_by_city(golden.select("CustomerID", "Feedback", "City", "Rating").distinct())


def sentiment_from_golden(golden: DataFrame) -> DataFrame:
    return sentiment_distribution(golden.select("CustomerID", "Feedback", "Sentiment").distinct())


def approx_distinct_buyers_by_city(customers: DataFrame, purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per city with a HyperLogLog++ sketch per city."""
    buyers = purchases.select("customer_key").join(customers.select("customer_key", "City"), "customer_key")
    return buyers.groupBy("City").agg(F.approx_count_distinct("customer_key", rsd).alias("buyers"))


def approx_spend_percentiles_by_city(profiles: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer total spend per city."""
    spenders = profiles.filter(F.col("TotalSpend").isNotNull())
    q = F.percentile_approx("TotalSpend", [0.5, 0.9, 0.99], accuracy)
    out = spenders.groupBy("City").agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
    return out.select(
        "City",
        "customers",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
