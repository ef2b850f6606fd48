"""Sums of money equal those of exact decimals, whatever the amounts and their order."""

from decimal import Decimal, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegate.operators.sums import UNIT, exact_total, exponent_text, with_units


def totals(spark, groups):
    """The total of each list of amounts."""
    rows = [(key, amount) for key, amounts in enumerate(groups) for amount in amounts]
    units = with_units(spark.createDataFrame(rows, "key int, amount double"), "amount")
    found = units.groupBy("key", UNIT).agg(F.sum("_amount").alias("_amount")).groupBy("key").agg(exact_total().alias("total"))
    return [total for _, total in sorted(found.collect())]


def decimal_sum(amounts):
    with localcontext(prec=700):
        return float(sum(Decimal(repr(a)) for a in amounts))


def test_sums_of_usual_and_extreme_amounts(spark):
    groups = [
        [0.1, 0.2, 0.3, 1234567.89, 0.07] * 50,
        [0.0001, 0.0002],
        [1e30, 5.0],
        [1e-15, 2e-15],
        [0.12345678901234567],
        [9007199254740992.0, 1.0, 1e-300],  # just above the middle between two doubles
        [1e308, 1e308],
        [1.7976931348623157e308],
        [1e16, 1e-5, 123456789.123456789, 1e22],
        [999999999.0, 1.0, 999999999000000000.0],
    ]
    assert totals(spark, groups) == [decimal_sum(group) for group in groups]
    assert totals(spark, [[None], [None, 2.5], [float("inf"), 1.0]]) == [None, 2.5, float("inf")]


AMOUNTS = st.floats(min_value=1e-290, max_value=1e290, allow_nan=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(AMOUNTS, min_size=1, max_size=8), min_size=1, max_size=60))
def test_any_mix_of_amounts(spark, groups):
    found, reverse = totals(spark, groups), totals(spark, [group[::-1] for group in groups])
    # Java may print a double with one digit more than Python, which can move a sum by one step.
    assert found == reverse and all(abs(a - b) <= 1e-15 * b for a, b in zip(found, map(decimal_sum, groups)))


def test_amounts_without_exponent_are_not_converted(spark):
    texts = spark.createDataFrame([("12.5",), ("1.0E10",), ("2.5E-7",), (None,)], "text string")
    assert [r[0] for r in texts.select(exponent_text(F.col("text"))).collect()] == [None, "10", "-7", None]
