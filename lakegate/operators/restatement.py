"""What was known of a month's purchases when it ended, against what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegate.operators.dedup import first_arrival
from lakegate.operators.sums import UNIT, exact_total, with_units

DAY = 86_400_000_000
NOW = 2**63 - 1


def with_time_in_force(records: DataFrame) -> DataFrame:
    """Adds ``_from`` and ``_until``, in microseconds: when the row's file version was stored and when the next was."""
    versions = records.select("source_file", "uploaded_at").distinct()
    later = F.lead("uploaded_at").over(Window.partitionBy("source_file").orderBy("uploaded_at"))
    times = versions.select(
        "source_file",
        "uploaded_at",
        F.unix_micros("uploaded_at").alias("_from"),
        F.coalesce(F.unix_micros(later), F.lit(NOW)).alias("_until"),
    )
    return records.join(times, ["source_file", "uploaded_at"])


def month_close_restatement(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases and spend for each month, as they stood at its close and as they stand now.

    Both tables are valid records of all file versions with their time in force. A
    month closes when the next begins, in UTC. Each purchase is looked at twice, at
    its month's close and now, so that one pass covers all months; at either time
    only the versions then in force count, and only customers known by then.
    """
    month = F.trunc("PurchaseDate", "month")
    close = F.unix_date(F.add_months(month, 1)).cast("long") * DAY
    in_force = (F.col("_from") < F.col("_at")) & (F.col("_until") >= F.col("_at"))
    seen = purchases.select("*", month.alias("month"), F.explode(F.array(close, F.lit(NOW))).alias("_at")).where(in_force)
    first = first_arrival(
        seen.select("customer_key", "Product", "PurchaseDate", "_at", "month", "Amount", "uploaded_at", "source_file", "record_pos"),
        ["customer_key", "Product", "PurchaseDate", "_at"],
    )
    # Summed for each customer first, so that a busy one takes few rows in the join.
    spent = with_units(first, "Amount").groupBy("customer_key", "month", "_at", UNIT).agg(
        F.sum("_amount").alias("_amount"), F.count("*").alias("n")
    )
    # Of the times with one end the longest covers the others, so that few rows are left for each customer.
    known = customers.groupBy("customer_key", "_until").agg(F.min("_from").alias("_from"))
    spent = spent.alias("s").join(known.alias("k"), (F.col("s.customer_key") == F.col("k.customer_key")) & in_force, "left_semi")
    totals = spent.groupBy("month", "_at", UNIT).agg(F.sum("_amount").alias("_amount"), F.sum("n").alias("n"))
    totals = totals.groupBy("month", "_at").agg(F.sum("n").alias("n"), exact_total().alias("spend"))
    now = F.col("_at") == NOW

    def only(which, value: str, zero):
        return F.coalesce(F.max(F.when(which, F.col(value))), F.lit(zero))

    return totals.groupBy("month").agg(
        only(~now, "n", 0).alias("purchases_at_close"),
        only(now, "n", 0).alias("purchases_now"),
        only(~now, "spend", 0.0).alias("spend_at_close"),
        only(now, "spend", 0.0).alias("spend_now"),
    )
