"""Approximate reports against brute-force answers, within their stated tolerances."""

import math

from lakegate.plans import golden
from tests.conftest import tables


def test_spend_percentiles_within_one_percent_of_rank(spark):
    folder = tables("sf0.01")
    by_city = {}
    for r in golden.report_customer_profiles(spark, folder).filter("TotalSpend IS NOT NULL").collect():
        by_city.setdefault(r["City"], []).append(r["TotalSpend"])
    got = {r["City"]: r for r in golden.approx_spend_percentiles_by_city(spark, folder).collect()}
    assert set(got) == set(by_city)
    for city, values in by_city.items():
        values.sort()
        n, tol = len(values), max(1, math.ceil(0.01 * len(values)))
        assert got[city]["customers"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            window = values[max(1, target - tol) - 1 : min(n, target + tol)]
            assert got[city][col] in window


def test_distinct_buyers_within_tolerance(spark):
    folder = tables("sf0.01")
    b = golden.build(spark, folder)
    exact = {
        r["City"]: r["count"]
        for r in b.purchases.select("customer_key").distinct().join(b.customers, "customer_key").groupBy("City").count().collect()
    }
    got = {r["City"]: r["buyers"] for r in golden.approx_distinct_customers_by_city(spark, folder).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= max(2, 0.05 * n)

